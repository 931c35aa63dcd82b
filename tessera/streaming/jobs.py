"""The streaming jobs, each a function from streams (and static tables) to a
started :class:`StreamingQuery`.

The per-row work is the same column expressions the batch jobs use, so a
stream and a batch run over the same rows give the same results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.text import utf8_text
from tessera.operators import lines as LC
from tessera.operators import logs as L
from tessera.streaming import core
from tessera.streaming.latest import LatestTable, newest

EVENT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("event_id", "string"), ("event_type", "string"), ("bucket", "string"), ("name", "string"),
        ("generation", "long"), ("event_time", "timestamp"), ("publish_time", "timestamp")]]})

MESSAGE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("message_id", "string"), ("publish_time", "timestamp"), ("delivered_at", "timestamp"),
        ("delivery_attempt", "integer"), ("ordering_key", "string"), ("data", "binary")]]})

LOG_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("path", "string"), ("line_no", "long"), ("value", "string")]]})

MEASUREMENT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("specimen_id", "long"), ("sepal_length", "double"), ("sepal_width", "double"),
        ("petal_length", "double"), ("petal_width", "double"), ("species", "string")]]})

#: A message of the arrivals topic, as :func:`publish_arrivals` writes it.
ARRIVAL_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("event_id", "string"), ("value", "binary"), ("publish_time", "timestamp")]]})

#: A keyed message as a broker delivers it.
KEYED_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": "binary", "nullable": True, "metadata": {}} for n in ("key", "value")]})

NEW_OBJECT = "OBJECT_FINALIZE"
REMOVED_OBJECT = ("OBJECT_DELETE", "OBJECT_ARCHIVE")


def new_object_notices(events: DataFrame, bucket: str) -> DataFrame:
    """Notifications of newly written objects in ``bucket``, each event once."""
    fresh = events.where((F.col("event_type") == NEW_OBJECT) & (F.col("bucket") == bucket))
    return core.once_per_key(fresh, "event_id")


def publish_arrivals(spark: SparkSession, events: DataFrame, topic: str, checkpoint: str, bucket: str,
                     available_now: bool = True, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish one message per new-object notification into the ``topic``
    folder: ``event_id``, ``value`` (the object name as UTF-8 bytes) and
    ``publish_time``.  The topic folder is created only if it does not exist.

    With ``fmt='kafka'`` the messages go to a broker instead (``key`` is the
    event id, ``value`` the name); the broker's topic must exist."""
    messages = new_object_notices(events, bucket).select(
        "event_id", F.encode(F.col("name"), "UTF-8").alias("value"), "publish_time")
    if fmt == "kafka":
        keyed = messages.select(F.encode(F.col("event_id"), "UTF-8").alias("key"), "value")
        return core.write_files(keyed, topic, checkpoint, available_now, fmt=fmt, options=options)
    core.ensure_folder(spark, topic)
    return core.write_files(messages, topic, checkpoint, available_now)


def subscribe(spark: SparkSession, messages: DataFrame, subscription: core.Subscription,
              available_now: bool = True) -> StreamingQuery:
    """Deliver every message of a topic once to a named subscription:
    ``message_id, publish_time, data`` as first delivered."""
    subscription.ensure(spark)
    once = core.once_per_key(messages, "message_id").select("message_id", "publish_time", "data")
    return core.write_files(once, subscription.sink, subscription.checkpoint, available_now)


def consume(spark: SparkSession, messages: DataFrame, subscription: core.Subscription,
            work: Callable[[DataFrame], DataFrame], after_write: Callable[[int], None] | None = None,
            available_now: bool = True) -> StreamingQuery:
    """Run ``work`` on each message once and store its rows.

    A batch is stored in a new folder and only then acknowledged (recorded in
    the commit log).  A batch that fails in between is replayed from the same
    offsets on restart and stored as a second attempt of the same batch;
    readers take one attempt per batch, so nothing counts twice."""
    subscription.ensure(spark)
    writer = core.idempotent_batch_writer(subscription.sink, work, after_write)
    return core.write_batches(core.once_per_key(messages, "message_id"), writer, subscription.checkpoint, available_now)


def decode_payload(batch: DataFrame) -> DataFrame:
    """The work of :func:`consume` in the message job: strict UTF-8 text of
    each payload, null when it is not valid UTF-8."""
    return batch.select("message_id", utf8_text(F.col("data")).alias("text"))


#: Stored objects (name, content): a table, or a function that every batch calls
#: to see the objects as they are then.
Objects = DataFrame | Callable[[], DataFrame]


def with_line_counts(batch: DataFrame, objects: Objects, count: Callable[[DataFrame], DataFrame], id_col: str) -> DataFrame:
    """Add ``n_lines`` of the object that each row's ``name`` names, by the rule ``count``.

    It is null where no object has the name.  Only objects that the batch names are
    read.  A row without a name looks up a key of its own that no object has, so that
    such rows don't meet in one task."""
    counts = count(LC.named_objects(objects() if callable(objects) else objects, batch))
    key = F.when(F.col("name") != "", F.col("name")).otherwise(F.concat(F.lit("\0"), F.col(id_col)))
    return batch.withColumn("_key", key).join(counts.select(F.col("name").alias("_key"), "n_lines"), "_key", "left").drop("_key")


def stream_object_line_counts(events: DataFrame, objects: Objects, sink: str, checkpoint: str, bucket: str,
                              available_now: bool = True) -> StreamingQuery:
    """For each new-object notification, the LF count of the named object's
    content (null when there is no such object or it is not UTF-8)."""
    notices = new_object_notices(events, bucket).select("event_id", "name")
    writer = core.idempotent_batch_writer(
        sink, lambda batch: with_line_counts(batch, objects, LC.object_line_counts, "event_id"))
    return core.write_batches(notices, writer, checkpoint, available_now)


def stream_message_line_counts(spark: SparkSession, messages: DataFrame, objects: Objects, subscription: core.Subscription,
                               available_now: bool = True, id_col: str = "message_id", payload: str = "data",
                               after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Subscriber: each message's payload names an object; store the object's
    line count as a line reader sees it (null for a payload that is not UTF-8,
    empty, or names no object).  A message counts as delivered once its row is
    stored; redeliveries add none."""
    subscription.ensure(spark)
    named = core.once_per_key(messages, id_col).select(id_col, utf8_text(F.col(payload)).alias("name"))
    writer = core.idempotent_batch_writer(
        subscription.sink, lambda batch: with_line_counts(batch, objects, LC.file_line_counts, id_col), after_write)
    return core.write_batches(named, writer, subscription.checkpoint, available_now)


def bucket_contents(root: str) -> LatestTable:
    """The table of :func:`stream_bucket_contents`: the latest event of every object."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
            ("name", "string"), ("event_time", "timestamp"), ("generation", "long"), ("event_id", "string"),
            ("stored", "boolean"), ("n_lines", "long")]]})
    return LatestTable(root, schema, "name", ("event_time", "generation", "event_id"))


def stream_bucket_contents(events: DataFrame, objects: Objects, contents: LatestTable, checkpoint: str, bucket: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep ``contents`` up to date as objects are written, replaced and removed.

    Each batch adds the last event of every object that it mentions, with the LF
    count of the object if that event wrote it.  An event that comes late loses to
    the newer one on record; the query itself holds no state."""
    changes = events.where((F.col("bucket") == bucket) & F.col("event_type").isin(NEW_OBJECT, *REMOVED_OBJECT)).select(
        "name", "event_time", "generation", "event_id", (F.col("event_type") == NEW_OBJECT).alias("stored"))

    def count(batch: DataFrame) -> DataFrame:
        last = newest(batch, contents.key, contents.order)
        written = with_line_counts(last.where("stored"), objects, LC.object_line_counts, "event_id")
        return written.unionByName(last.where("not stored"), allowMissingColumns=True)

    return core.write_batches(changes, contents.batch_writer(count), checkpoint, available_now)


def stream_quarantine(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Malformed log lines (``path, line_no, value``) into a quarantine folder."""
    bad = L.malformed_lines(lines.select("path", "line_no", "value"))
    return core.write_files(bad, sink, checkpoint, available_now)


def stream_histogram(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of well-formed lines per bucket, kept in the query's
    state; after each batch the whole (small) table is stored under its batch
    id (a replayed batch stores the same snapshot again)."""
    counts = L.time_of_day_histogram(lines.select("value"), strict=False)
    ws = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
          .foreachBatch(core.idempotent_batch_writer(sink)))
    ws = ws.trigger(availableNow=True) if available_now else ws.trigger(processingTime="10 seconds")
    return ws.start()


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest stored snapshot of :func:`stream_histogram`."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "bucket", "type": "string", "nullable": True, "metadata": {}},
        {"name": "n", "type": "long", "nullable": True, "metadata": {}}]})
    return core.read_latest_batch(spark, sink, schema)


def stream_predict(model: PipelineModel, rows: DataFrame, names: list[str], features: list[str], id_col: str,
                   sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score arriving rows with a fitted tabular pipeline.

    The label-index stage is left out: scoring needs no label, and a row with
    an unseen or missing class must still be scored.  Rows with a missing
    feature are not scored."""
    scorer = scoring_model(model)
    renamed = rows.toDF(*names)
    complete = renamed.where(F.greatest(*[F.col(c).isNull() for c in features]) == F.lit(False))
    out = scorer.transform(complete).select(F.col(id_col).alias("specimen_id"),
                                            F.col("prediction").cast("int").alias("prediction"),
                                            "predicted_label")
    return core.write_files(out, sink, checkpoint, available_now)


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its first (label index) stage."""
    return PipelineModel(stages=list(model.stages[1:]))


def numbers_in(value: Column, count: int) -> Column:
    """The ``count`` numbers that a payload holds as UTF-8 text with commas between
    them; null when it holds anything else."""
    pieces = F.split(utf8_text(value), ",", -1)
    numbers = F.transform(pieces, lambda p: F.when(p.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"), p.cast("double")))
    whole = (F.size(pieces) == count) & F.forall(numbers, lambda n: F.coalesce(F.abs(n) < float("inf"), F.lit(False)))
    return F.when(whole, numbers)


def stream_predict_messages(model: PipelineModel, messages: DataFrame, features: list[str], sink: str, dead_letters: str,
                            checkpoint: str, available_now: bool = True,
                            after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Score measurements that arrive as messages (``key``, ``value``).

    The key is the specimen's id and the value its measurements in the order of
    ``features``.  ``sink`` gets ``specimen_id, predicted_label``; messages without as
    many numbers go to ``dead_letters`` as they are.  A batch is acknowledged once both
    are stored."""
    scorer = scoring_model(model)

    def score(batch: DataFrame) -> DataFrame:
        rows = batch.where("numbers is not null").select(
            utf8_text(F.col("key")).try_cast("bigint").alias("specimen_id"), *[F.col("numbers")[i].alias(c) for i, c in enumerate(features)])
        return scorer.transform(rows).select("specimen_id", "predicted_label")

    set_aside = core.idempotent_batch_writer(dead_letters, lambda batch: batch.where("numbers is null").select("key", "value"))
    store = core.idempotent_batch_writer(sink, score, after_write)

    def write(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        store(batch, batch_id)

    read = messages.select("key", "value", numbers_in(F.col("value"), len(features)).alias("numbers"))
    return core.write_batches(read, write, checkpoint, available_now)
