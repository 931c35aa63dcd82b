"""Random positions of rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import range_count

#: Rows that one task orders at a time.
BIN_ROWS = 500_000


def fraction(*values: Column) -> Column:
    """A reproducible random number in [0, 1) from the hash of ``values``."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0 ** -53)


def random_places(rows: DataFrame, group: str, noise: Column, ties: Sequence[str], total: int,
                  name: str = "place") -> DataFrame:
    """Add each row's 0-based position, without gaps, in a random order of its group.

    ``group`` is a column without nulls, ``noise`` a random long value; rows with
    equal noise are ordered by ``ties``.  A group is cut into bins of consecutive noise, at least as many
    as the session has shuffle partitions, so that a large group is spread over
    tasks and no bin has more than about BIN_ROWS of the ``total`` rows."""
    bins = max(range_count(rows), -(-total // BIN_ROWS))
    binned = rows.withColumn("_noise", noise).withColumn(
        "_bin", F.floor(F.shiftrightunsigned("_noise", 11) * F.lit(2.0 ** -53) * bins))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = binned.groupBy(group, "_bin").agg(F.count("*").alias("_rows")) \
        .select(group, "_bin", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    own = Window.partitionBy(group, "_bin").orderBy("_noise", *ties)
    return binned.withColumn("_own", F.row_number().over(own) - 1).join(offsets, [group, "_bin"]) \
        .withColumn(name, F.col("_offset") + F.col("_own")).drop("_noise", "_bin", "_own", "_offset")
