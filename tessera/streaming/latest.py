"""A table of the newest row per key that a stream keeps up to date.

Every batch adds its changes and rewrites nothing.  A change carries its place in
the order of changes, and readers take the last one per key, so changes may come
late, twice or in other batches and the table is the same.  A deletion is a change
as well: it stays on record, and an older write that comes after it brings nothing
back.

Every few batches all changes so far are folded into one row per key, from where
later reads start.  A fold counts once its ``_SUCCESS`` marker is there; one that was
cut short is passed over.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.streaming import core


def newest(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The last change of each key, by the columns ``order``."""
    last = F.max_by(F.struct(*changes.columns), F.struct(*order)).alias("last")
    return changes.groupBy(F.col(key).alias("_key")).agg(last).select("last.*")


@dataclass(frozen=True)
class LatestTable:
    """Changes of rows with ``schema`` under ``root``, newest by ``order`` for each ``key``."""

    root: str
    schema: StructType
    key: str
    order: tuple[str, ...]
    fold_every: int = 50

    def _last_fold(self, spark: SparkSession) -> tuple[int, str | None]:
        """(last batch in it, folder) of the newest whole fold; (-1, None) before the first."""
        folds = core.child_names(spark, f"{self.root}/folds")
        for name in sorted(folds, reverse=True):
            folder = f"{self.root}/folds/{name}"
            if core.exists(spark, f"{folder}/_SUCCESS"):
                return int(name.partition("-")[0]), folder
        return -1, None

    def read(self, spark: SparkSession) -> DataFrame:
        """The last change of every key so far, deletions included."""
        batch_id, folder = self._last_fold(spark)
        rows = spark.read.schema(self.schema).parquet(folder) if folder else spark.createDataFrame([], self.schema)
        if core.exists(spark, f"{self.root}/changes"):
            stored = StructType([*self.schema.fields]).add("batch_id", "long").add("attempt", "string")
            later = spark.read.schema(stored).parquet(f"{self.root}/changes").where(F.col("batch_id") > batch_id)
            rows = rows.unionByName(later.select(*self.schema.names))
        return newest(rows, self.key, self.order)

    def batch_writer(self, changes: Callable[[DataFrame], DataFrame]):
        """A ``foreachBatch`` function that stores what ``changes`` makes of a batch."""
        def fold(batch_id: int) -> None:
            if (batch_id + 1) % self.fold_every == 0:
                spark = SparkSession.active()
                self.read(spark).write.parquet(f"{self.root}/folds/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

        return core.idempotent_batch_writer(f"{self.root}/changes", changes, fold)
