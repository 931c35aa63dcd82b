"""Order-dependent results (positions, running sums) without a window that
holds a whole group in one task.

A group is cut into ranges of its order, so one large group is spread over
several tasks: positions use Spark's range partitioning on (group, order);
running sums over an integer order use ranges of consecutive values, which
need no sampling.  Each range is numbered or summed on its own; the
per-range totals (one row per group and range) give each range the offset of
the ranges before it in its group, and the offsets are joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root


def range_count(df: DataFrame) -> int:
    """How many ranges to cut rows into: the session's shuffle width (sized
    for the data by whoever runs the job) and at least the cluster's cores."""
    spark = df.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(width, spark.sparkContext.defaultParallelism)


#: Range offsets that are sent to all tasks; more of them are joined instead.
MOST_OFFSETS = 100_000


def global_positions(df: DataFrame, group: str, order_cols: Sequence[str], n_ranges: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row inside its ``group`` by
    ``order_cols`` (which must be unique within a group).

    Rows are shuffled once, into ranges, and written to the shared checkpoint
    folder: numbering and offsets both read this copy, so the input is not computed
    twice and lost executors do not change it.  The result keeps the ranges as its
    partitions, sorted."""
    shared_root(df.sparkSession)
    keys = [group, *order_cols]
    # the id counts a partition's rows in order below bit 33 and holds its number above
    ranged = df.repartitionByRange(n_ranges or range_count(df), *keys).sortWithinPartitions(*keys) \
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    number = F.shiftright("_place", 33)
    parts = ranged.groupBy(F.col(group).alias("_group"), number.alias("_range")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_group", "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    known = offsets.limit(MOST_OFFSETS + 1).collect()
    if len(known) <= MOST_OFFSETS:
        offsets = F.broadcast(df.sparkSession.createDataFrame(known, offsets.schema))
    same = ranged[group].eqNullSafe(offsets["_group"]) & (F.shiftright(ranged["_place"], 33) == offsets["_range"])
    return ranged.join(offsets, same).withColumn("position", F.col("_place") + F.col("_offset")).select(*df.columns, "position")


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, values: Mapping[str, Column],
                 chunk: int = 4096) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that expression over
    the rows of the same group up to and including this one in ``order_col``
    order.  ``order_col`` is an integer that is unique within a group, so a
    group is cut into ranges of ``chunk`` consecutive values (at most
    ``chunk`` rows each) without sampling the data.  Nulls are skipped; the
    sum is null while every value so far is null."""
    names = list(values)
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / chunk))
    staged = ranged.select("*", *[values[k].alias(f"_v_{k}") for k in names])
    local = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = []
    for k in names:
        v = F.col(f"_v_{k}")
        sums += [F.sum(F.coalesce(v, F.lit(0))).over(local).alias(f"_s_{k}"), F.count(v).over(local).alias(f"_c_{k}")]
    local_sums = staged.select("*", *sums)
    totals = staged.groupBy(*group_cols, "_range").agg(
        *[agg for k in names for agg in (F.sum(F.coalesce(F.col(f"_v_{k}"), F.lit(0))).alias(f"_ts_{k}"),
                                         F.count(F.col(f"_v_{k}")).alias(f"_tc_{k}"))])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_range", *[
        agg for k in names for agg in (F.coalesce(F.sum(f"_ts_{k}").over(before), F.lit(0)).alias(f"_os_{k}"),
                                       F.coalesce(F.sum(f"_tc_{k}").over(before), F.lit(0)).alias(f"_oc_{k}"))])
    joined = local_sums.join(offsets, [*group_cols, "_range"])
    out = joined.select("*", *[
        F.when(F.col(f"_c_{k}") + F.col(f"_oc_{k}") > 0, F.col(f"_s_{k}") + F.col(f"_os_{k}")).alias(k)
        for k in names])
    helpers = ["_range"] + [f"_{p}_{k}" for k in names for p in ("v", "s", "c", "os", "oc")]
    return out.drop(*helpers)
