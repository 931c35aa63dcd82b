"""Streaming jobs run over the stored tables: each reads its table as a file
stream, runs until everything present has been processed (``availableNow``),
and returns what its sink holds.

On a live system the same functions in ``tessera.streaming.jobs`` run with a
processing-time trigger until cancelled; the folders here are new for every
run unless ``work_dir`` is given, in which case a second call resumes from
the checkpoints there.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.plans import tabular
from tessera.session import new_work_dir, table
from tessera.streaming import core
from tessera.streaming import jobs as S

log = logging.getLogger(__name__)

LANDING_BUCKET = "landing-zone-7f3a"
SUBSCRIPTION = "line-counter"


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return work_dir or new_work_dir(spark, purpose)


def publish_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     bucket: str = LANDING_BUCKET) -> DataFrame:
    """Messages published for new objects: ``event_id, value``."""
    work = _work(spark, work_dir, "publish")
    events = core.read_stream(spark, _table_path(tables_dir, "object_events"), S.EVENT_SCHEMA)
    core.run_to_end(S.publish_arrivals(spark, events, f"{work}/topic", f"{work}/checkpoint", bucket))
    return spark.read.parquet(f"{work}/topic").select("event_id", "value")


def subscribe(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
              name: str = SUBSCRIPTION) -> DataFrame:
    """Messages of the topic as delivered once to subscription ``name``."""
    sub = core.Subscription(_work(spark, work_dir, "subscriptions"), name)
    messages = core.read_stream(spark, _table_path(tables_dir, "topic_messages"), S.MESSAGE_SCHEMA)
    core.run_to_end(S.subscribe(spark, messages, sub))
    return spark.read.parquet(sub.sink).select("message_id", "publish_time", "data")


class InjectedFailure(RuntimeError):
    """Raised on purpose after a batch is stored and before it is acknowledged."""


def consume(spark: SparkSession, tables_dir: str, work_dir: str | None = None, name: str = "payload-text",
            fail_batch: int | None = 0) -> DataFrame:
    """Decode every message once, surviving a failure between storing a batch
    and acknowledging it.

    With ``fail_batch`` set, that batch fails right after its rows are stored;
    the job then restarts from the checkpoint, which replays the batch and
    stores it again in the same place.  Returns ``message_id, text``."""
    sub = core.Subscription(_work(spark, work_dir, "consume"), name)
    path = _table_path(tables_dir, "topic_messages")

    def fail_once(batch_id: int) -> None:
        if batch_id == fail_batch:
            raise InjectedFailure(f"stopping after storing batch {batch_id}")

    first = S.consume(spark, core.read_stream(spark, path, S.MESSAGE_SCHEMA), sub, S.decode_payload,
                      after_write=fail_once if fail_batch is not None else None)
    try:
        core.run_to_end(first)
    except Exception as exc:  # the injected stop surfaces as a streaming error
        if fail_batch is None or "stopping after storing batch" not in str(exc):
            raise
        log.warning("consumer stopped before acknowledging; restarting from the checkpoint")
        again = S.consume(spark, core.read_stream(spark, path, S.MESSAGE_SCHEMA), sub, S.decode_payload)
        core.run_to_end(again)
    return core.read_batches(spark, sub.sink, StructType.fromDDL("message_id string, text string"))


def stream_object_line_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              bucket: str = LANDING_BUCKET) -> DataFrame:
    """LF counts of newly written objects as their notifications arrive."""
    work = _work(spark, work_dir, "object-line-counts")
    events = core.read_stream(spark, _table_path(tables_dir, "object_events"), S.EVENT_SCHEMA)
    objects = table(spark, tables_dir, "text_objects").select("name", "content")
    core.run_to_end(S.stream_object_line_counts(events, objects, f"{work}/counts", f"{work}/checkpoint", bucket))
    return core.read_batches(spark, f"{work}/counts", StructType.fromDDL("event_id string, name string, n_lines long"))


def stream_message_line_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               name: str = SUBSCRIPTION) -> DataFrame:
    """Line counts of the objects named by topic messages, per message."""
    sub = core.Subscription(_work(spark, work_dir, "message-line-counts"), name)
    messages = core.read_stream(spark, _table_path(tables_dir, "topic_messages"), S.MESSAGE_SCHEMA)
    objects = table(spark, tables_dir, "text_objects").select("name", "content")
    core.run_to_end(S.stream_message_line_counts(spark, messages, objects, sub))
    return core.read_batches(spark, sub.sink, StructType.fromDDL("message_id string, name string, n_lines long"))


def stream_publish_then_subscribe(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  name: str = SUBSCRIPTION, bucket: str = LANDING_BUCKET) -> DataFrame:
    """The whole arrival chain: notifications of new objects become messages of a
    stored topic, and subscription ``name`` counts the lines of the object that each
    message names.

    Publisher and subscriber have a checkpoint each and only share the topic, so
    either can stop and resume without the other.  Returns ``event_id, name, n_lines``."""
    work = _work(spark, work_dir, "arrival-chain")
    events = core.read_stream(spark, _table_path(tables_dir, "object_events"), S.EVENT_SCHEMA)
    core.run_to_end(S.publish_arrivals(spark, events, f"{work}/topic", f"{work}/publisher", bucket))
    sub = core.Subscription(f"{work}/subscriptions", name)
    messages = core.read_stream(spark, f"{work}/topic", S.ARRIVAL_SCHEMA)
    core.run_to_end(S.stream_message_line_counts(
        spark, messages, lambda: table(spark, tables_dir, "text_objects").select("name", "content"), sub,
        id_col="event_id", payload="value"))
    return core.read_batches(spark, sub.sink, StructType.fromDDL("event_id string, name string, n_lines long"))


def stream_bucket_line_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              bucket: str = LANDING_BUCKET) -> DataFrame:
    """The objects that are in the bucket now, since when, and their LF counts."""
    work = _work(spark, work_dir, "bucket-contents")
    contents = S.bucket_contents(f"{work}/contents")
    events = core.read_stream(spark, _table_path(tables_dir, "object_events"), S.EVENT_SCHEMA)
    core.run_to_end(S.stream_bucket_contents(
        events, lambda: table(spark, tables_dir, "text_objects").select("name", "content"), contents, f"{work}/checkpoint", bucket))
    return contents.read(spark).where("stored").select("name", F.col("event_time").alias("written_at"), "n_lines")


def stream_time_of_day_histogram(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The tolerant histogram kept up to date as log files arrive; malformed
    lines go to ``<work>/quarantine``.  Returns the latest counts."""
    work = _work(spark, work_dir, "stream-histogram")
    path = _table_path(tables_dir, "log_lines")
    bad = S.stream_quarantine(core.read_stream(spark, path, S.LOG_SCHEMA, max_files_per_trigger),
                              f"{work}/quarantine", f"{work}/checkpoints/quarantine")
    counts = S.stream_histogram(core.read_stream(spark, path, S.LOG_SCHEMA, max_files_per_trigger),
                                f"{work}/counts", f"{work}/checkpoints/counts")
    core.run_to_end(bad)
    core.run_to_end(counts)
    return S.latest_counts(spark, f"{work}/counts")


def stream_predict(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                   model_dir: str | None = None) -> DataFrame:
    """Measurement rows scored as they arrive by the saved tabular model.

    Without ``model_dir`` the tabular job is fitted and saved first."""
    if model_dir is None:
        job = tabular.FittedJob(spark, tables_dir)
        model_dir = job.model_dir
        job.close()
    work = _work(spark, work_dir, "stream-predict")
    model = PipelineModel.load(model_dir)
    rows = core.read_stream(spark, _table_path(tables_dir, tabular.TABLE), S.MEASUREMENT_SCHEMA)
    core.run_to_end(S.stream_predict(model, rows, tabular.POSITIONAL_NAMES, tabular.SHORT_FEATURES, "id",
                                     f"{work}/predictions", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/predictions").select(
        "specimen_id", F.col("prediction").cast("int").alias("prediction"), "predicted_label")


def stream_predict_from_topic(spark: SparkSession, topic: str, model_dir: str, work_dir: str | None = None) -> DataFrame:
    """Measurement messages of the ``topic`` folder, scored as they arrive by the saved
    tabular model.  Messages that can't be scored are in ``<work>/dead_letters``.

    Returns ``specimen_id, predicted_label``."""
    work = _work(spark, work_dir, "predict-from-topic")
    messages = core.read_stream(spark, topic, S.KEYED_SCHEMA)
    core.run_to_end(S.stream_predict_messages(PipelineModel.load(model_dir), messages, tabular.SHORT_FEATURES,
                                              f"{work}/predictions", f"{work}/dead_letters", f"{work}/checkpoint"))
    log.warning("messages that could not be scored: %d",
                core.read_batches(spark, f"{work}/dead_letters", S.KEYED_SCHEMA).count())
    return core.read_batches(spark, f"{work}/predictions", StructType.fromDDL("specimen_id long, predicted_label string"))


# DuckDB statements stating the same results over the stored tables.
PUBLISH_ARRIVALS_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, encode(name) AS value FROM object_events
WHERE event_type = 'OBJECT_FINALIZE' AND bucket = '{LANDING_BUCKET}'"""

SUBSCRIBE_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, data FROM topic_messages"""

CONSUME_SQL = """
SELECT DISTINCT ON (message_id) message_id, try(decode(data)) AS text FROM topic_messages"""

_OBJECT_BYTES_SQL = """
WITH b AS (SELECT name, content, regexp_extract_all(hex(content), '..') AS bytes FROM text_objects),
c AS (SELECT name, try(decode(content)) IS NOT NULL AS valid,
        list_count(list_filter(bytes, lambda x: x = '0A')) AS n_lf,
        list_count(list_filter(bytes, lambda x: x = '0D')) AS n_cr,
        list_count(list_filter(list_zip(bytes, bytes[2:]), lambda p: p[1] = '0D' AND p[2] = '0A')) AS n_crlf,
        CASE WHEN len(bytes) > 0 AND bytes[len(bytes)] NOT IN ('0A', '0D') THEN 1 ELSE 0 END AS tail
      FROM b)
"""

STREAM_OBJECT_LINE_COUNTS_SQL = _OBJECT_BYTES_SQL + f"""
, e AS (SELECT DISTINCT ON (event_id) event_id, name FROM object_events
        WHERE event_type = 'OBJECT_FINALIZE' AND bucket = '{LANDING_BUCKET}')
SELECT e.event_id, e.name, CASE WHEN c.valid THEN c.n_lf END AS n_lines FROM e LEFT JOIN c USING (name)"""

STREAM_PUBLISH_THEN_SUBSCRIBE_SQL = _OBJECT_BYTES_SQL + f"""
, e AS (SELECT DISTINCT ON (event_id) event_id, name FROM object_events
        WHERE event_type = 'OBJECT_FINALIZE' AND bucket = '{LANDING_BUCKET}')
SELECT e.event_id, e.name, c.n_lf + c.n_cr - c.n_crlf + c.tail AS n_lines FROM e LEFT JOIN c USING (name)"""

STREAM_BUCKET_LINE_COUNTS_SQL = _OBJECT_BYTES_SQL + f"""
, e AS (SELECT name, event_type, event_time, row_number() OVER (
          PARTITION BY name ORDER BY event_time DESC, generation DESC, encode(event_id) DESC) AS place
        FROM object_events WHERE bucket = '{LANDING_BUCKET}'
        AND event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE', 'OBJECT_ARCHIVE'))
SELECT e.name, e.event_time AT TIME ZONE 'UTC' AS written_at, CASE WHEN c.valid THEN c.n_lf END AS n_lines
FROM e LEFT JOIN c USING (name) WHERE e.place = 1 AND e.event_type = 'OBJECT_FINALIZE'"""

STREAM_MESSAGE_LINE_COUNTS_SQL = _OBJECT_BYTES_SQL + """
, m AS (SELECT DISTINCT ON (message_id) message_id, try(decode(data)) AS name FROM topic_messages)
SELECT m.message_id, m.name, c.n_lf + c.n_cr - c.n_crlf + c.tail AS n_lines
FROM m LEFT JOIN c ON m.name = c.name AND m.name <> ''"""
