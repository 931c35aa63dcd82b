"""Stream sources, topics, subscriptions and idempotent sinks.

A *topic* is a folder of Parquet message files that a stream reads as files
arrive.  A *subscription* is a name under a subscriptions folder that owns
one checkpoint and one sink; two subscriptions to one topic each see every
message.  Both are created only when missing, so setting them up again is
harmless.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.session import path_exists

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none when it is missing."""
    jpath, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def ensure_folder(spark: SparkSession, path: str) -> bool:
    """Create ``path`` when it is missing; True when it was created now."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        return False
    fs.mkdirs(jpath)
    return True


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a
    one-file pattern (a file stream needs a folder or a pattern)."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A file stream over ``path`` with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def once_per_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row of each ``key``, however late it comes; later copies
    (redeliveries) are dropped.

    Every key stays in the query's state, which grows with the stream: run long
    streams with a state store on disk (``spark.sql.streaming.stateStore.providerClass``
    set to Spark's RocksDB provider)."""
    return stream.dropDuplicates([key])


@dataclass(frozen=True)
class Subscription:
    """A named reader of a topic with its own checkpoint and sink."""

    root: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.folder}/messages"

    def ensure(self, spark: SparkSession) -> bool:
        """Create the subscription folder if missing; True when new."""
        created = ensure_folder(spark, self.folder)
        log.info("subscription %s %s", self.name, "created" if created else "exists")
        return created


def write_files(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, name: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> StreamingQuery:
    """Start a streaming sink.  The default Parquet file sink is exactly-once
    (its commit log records each batch after the files are written); another
    format (``kafka`` with ``kafka.bootstrap.servers`` and ``topic`` options,
    for instance) gets ``options`` and no ``path``."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**(options or {}))
    if fmt == "parquet":
        writer = writer.option("path", sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    """A new folder for one attempt at storing batch ``batch_id``; attempt
    names sort in the order they were made."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"


def idempotent_batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                            after_write: Callable[[int], None] | None = None):
    """A ``foreachBatch`` function that stores each attempt at a batch in a
    new folder ``<sink>/batch_id=<n>/attempt=<a>`` and deletes nothing.  A
    replayed batch (same offsets, so the same rows) gets a second attempt;
    :func:`read_batches` reads only the newest attempt of every batch, so the
    batch counts once.  ``transform`` may read the batch several times: it is
    kept until the write is done.  ``after_write`` runs after the write and
    before Spark records the batch as done."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist() if transform else batch
        try:
            out = transform(kept) if transform else kept
            out.write.mode("errorifexists").parquet(batch_folder(sink, batch_id))
        finally:
            if transform:
                kept.unpersist()
        if after_write:
            after_write(batch_id)
    return write


def write_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a stream that hands each of its batches to ``write``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the newest attempt of every batch, with ``batch_id``."""
    stored = spark.read.parquet(sink)
    newest = stored.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(newest, ["batch_id", "attempt"])


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Everything written by :func:`idempotent_batch_writer` (empty if nothing)."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    return _stored(spark, sink).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_latest_batch(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows of the newest batch written by :func:`idempotent_batch_writer`
    (a complete-mode snapshot, for instance)."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    stored = _stored(spark, sink)
    last = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, "batch_id").select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def cancel(query: StreamingQuery) -> None:
    """Stop a running query cleanly; its checkpoint keeps the progress."""
    if query.isActive:
        query.stop()
    query.awaitTermination()
