"""Streaming jobs: stream equals batch, restarts lose and double nothing,
subscriptions are independent, failed batches are stored once."""

from __future__ import annotations

import dataclasses
import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oracle import assert_same, normalized
from tessera.operators.lines import named_objects
from tessera.plans import streams as jobs
from tessera.plans import tabular
from tessera.streaming import core
from tessera.streaming import jobs as S


@pytest.fixture()
def log_parts(spark, small_dir, tmp_path):
    """The small log table split into one Parquet file per log file, written
    into a staging folder; tests move files into the watched folder."""
    staging, watched = str(tmp_path / "staging"), str(tmp_path / "watched")
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    lines.repartition(6, "path").write.parquet(staging)
    os.makedirs(watched)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, watched, files, lines


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_two_subscriptions_each_get_every_message(spark, small_dir, tmp_path):
    a = jobs.subscribe(spark, small_dir, str(tmp_path), name="first")
    b = jobs.subscribe(spark, small_dir, str(tmp_path), name="second")
    ids = spark.read.parquet(f"{small_dir}/topic_messages.parquet").select("message_id").distinct()
    assert a.count() == b.count() == ids.count()
    assert a.select("message_id").distinct().count() == a.count()
    again = jobs.subscribe(spark, small_dir, str(tmp_path), name="first")
    assert again.count() == a.count()


def test_consume_after_failure_equals_clean_run(spark, mid_dir, tmp_path):
    failed = jobs.consume(spark, mid_dir, str(tmp_path / "a"), fail_batch=0)
    clean = jobs.consume(spark, mid_dir, str(tmp_path / "b"), fail_batch=None)
    assert _rows(failed) == _rows(clean)
    assert failed.select("message_id").distinct().count() == failed.count()
    # the failed attempt's files are kept, not deleted; only one attempt is read
    attempts = os.listdir(tmp_path / "a" / "payload-text" / "messages" / "batch_id=0")
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2


def test_publish_drops_redeliveries_and_other_events(spark, odd_dir, tmp_path):
    got = jobs.publish_arrivals(spark, odd_dir, str(tmp_path))
    events = spark.read.parquet(f"{odd_dir}/object_events.parquet").where(
        (F.col("event_type") == "OBJECT_FINALIZE") & (F.col("bucket") == jobs.LANDING_BUCKET))
    assert got.count() == events.select("event_id").distinct().count()
    sample = got.join(events.dropDuplicates(["event_id"]), "event_id").select(
        (F.col("value") == F.encode("name", "UTF-8")).alias("same")).agg(F.min("same")).first()[0]
    assert sample is True


def test_stream_predict_equals_batch_scoring(spark, mid_dir, tmp_path):
    job = tabular.FittedJob(spark, mid_dir, model_dir=str(tmp_path / "model"))
    streamed = jobs.stream_predict(spark, mid_dir, str(tmp_path / "s"), model_dir=job.model_dir)
    scorer = S.scoring_model(job.model)
    rows = tabular.read_table(spark, mid_dir).toDF(*tabular.POSITIONAL_NAMES).dropna(subset=tabular.SHORT_FEATURES)
    batch = scorer.transform(rows).select(F.col("id").alias("specimen_id"),
                                          F.col("prediction").cast("int").alias("prediction"),
                                          "predicted_label")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_redeliveries_across_batches_are_dropped(spark, mid_dir, tmp_path):
    topic = str(tmp_path / "topic")
    msgs = spark.read.parquet(f"{mid_dir}/topic_messages.parquet")
    # five files in delivery order, so a redelivery may land in a later batch
    ordered = msgs.withColumn("part", F.floor(F.percent_rank().over(Window.orderBy("delivered_at")) * 5).cast("int"))
    ordered.write.partitionBy("part").parquet(topic)
    sub = core.Subscription(str(tmp_path / "subs"), "batched")
    stream = core.read_stream(spark, topic, S.MESSAGE_SCHEMA, max_files_per_trigger=1)
    core.run_to_end(S.subscribe(spark, stream, sub))
    got = spark.read.parquet(sub.sink)
    assert got.count() == got.select("message_id").distinct().count()
    assert got.count() == msgs.select("message_id").distinct().count()


def test_live_subscriber_stops_cleanly(spark, small_dir, tmp_path):
    sub = core.Subscription(str(tmp_path), "live")
    stream = core.read_stream(spark, jobs._table_path(small_dir, "topic_messages"), S.MESSAGE_SCHEMA)
    query = S.subscribe(spark, stream, sub, available_now=False)
    query.processAllAvailable()
    core.cancel(query)
    assert not query.isActive and query.exception() is None
    n = spark.read.parquet(sub.sink).count()
    again = S.subscribe(spark, core.read_stream(spark, jobs._table_path(small_dir, "topic_messages"),
                                                S.MESSAGE_SCHEMA), sub)
    core.run_to_end(again)
    assert spark.read.parquet(sub.sink).count() == n


def test_late_rows_are_not_lost(spark, mid_dir, tmp_path):
    """Newest files first, one file per batch, with a restart in between."""
    def arrive(name: str, schema, run, key: str, wanted) -> None:
        staging, watched = tmp_path / f"{name}-staging", tmp_path / f"{name}-watched"
        rows = spark.read.parquet(f"{mid_dir}/{name}.parquet")
        rows.repartitionByRange(4, F.col("publish_time").desc()).write.parquet(str(staging))
        files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
        assert len(files) == 4
        os.makedirs(watched)
        for part in (files[:2], files[2:]):
            for f in part:
                os.rename(staging / f, watched / f)
                core.run_to_end(run(core.read_stream(spark, str(watched), schema, 1)))
        expected = {r[0] for r in rows.where(wanted).select(key).distinct().collect()}
        got = [r[0] for r in spark.read.parquet(str(tmp_path / f"{name}-out")).select(key).collect()]
        assert len(got) == len(expected) and set(got) == expected

    arrive("object_events", S.EVENT_SCHEMA, lambda stream: S.publish_arrivals(
        spark, stream, str(tmp_path / "object_events-out"), str(tmp_path / "ck"), jobs.LANDING_BUCKET), "event_id",
        (F.col("event_type") == S.NEW_OBJECT) & (F.col("bucket") == jobs.LANDING_BUCKET))
    objects = spark.read.parquet(f"{mid_dir}/text_objects.parquet")

    class Here(core.Subscription):
        sink = str(tmp_path / "topic_messages-out")

    arrive("topic_messages", S.MESSAGE_SCHEMA, lambda stream: S.stream_message_line_counts(
        spark, stream, objects, Here(str(tmp_path), "late")), "message_id", F.lit(True))


def _arrivals(spark, tables, folder, order, parts=4):
    """The notifications as files of ``folder``, in the given order; returns their names."""
    rows = spark.read.parquet(f"{tables}/object_events.parquet")
    rows.repartitionByRange(parts, order).write.parquet(str(folder))
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _move(files, staging, watched):
    os.makedirs(watched, exist_ok=True)
    for name in files:
        os.rename(staging / name, watched / name)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_arrival_chain_matches_sql(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    got = jobs.stream_publish_then_subscribe(spark, folder, str(tmp_path))
    assert_same(got, folder, jobs.STREAM_PUBLISH_THEN_SUBSCRIBE_SQL)
    # nothing new arrived: neither side adds a row
    assert_same(jobs.stream_publish_then_subscribe(spark, folder, str(tmp_path)), folder, jobs.STREAM_PUBLISH_THEN_SUBSCRIBE_SQL)


def test_arrival_chain_survives_a_stop_on_either_side(spark, mid_dir, tmp_path):
    staging, watched, topic = tmp_path / "staging", tmp_path / "watched", str(tmp_path / "topic")
    files = _arrivals(spark, mid_dir, staging, F.col("publish_time").desc())
    objects = spark.read.parquet(f"{mid_dir}/text_objects.parquet")
    sub = core.Subscription(str(tmp_path / "subscriptions"), "counter")

    def publish():
        core.run_to_end(S.publish_arrivals(spark, core.read_stream(spark, str(watched), S.EVENT_SCHEMA, 1), topic,
                                           str(tmp_path / "publisher"), jobs.LANDING_BUCKET))

    def count(after_write=None):
        core.run_to_end(S.stream_message_line_counts(spark, core.read_stream(spark, topic, S.ARRIVAL_SCHEMA), objects, sub,
                                                     id_col="event_id", payload="value", after_write=after_write))

    def stop(batch_id):
        raise jobs.InjectedFailure("stopped after storing the rows, before acknowledging them")

    _move(files[:2], staging, watched)
    publish()
    with pytest.raises(Exception, match="before acknowledging"):
        count(stop)
    _move(files[2:3], staging, watched)
    publish()  # the publisher goes on while the subscriber is down
    count()
    _move(files[3:], staging, watched)
    count()  # nothing new in the topic: the publisher is down
    publish()
    count()
    assert_same(core.read_batches(spark, sub.sink, StructType.fromDDL("event_id string, name string, n_lines long")),
                mid_dir, jobs.STREAM_PUBLISH_THEN_SUBSCRIBE_SQL)


@pytest.mark.parametrize("newest_first", [True, False])
def test_bucket_table_does_not_depend_on_arrival_order(spark, mid_dir, tmp_path, newest_first):
    staging, watched = tmp_path / "staging", tmp_path / "watched"
    order = F.col("event_time").desc() if newest_first else F.xxhash64("event_id", "publish_time")
    files = _arrivals(spark, mid_dir, staging, order, 6)
    contents = dataclasses.replace(S.bucket_contents(str(tmp_path / "contents")), fold_every=2)
    objects = spark.read.parquet(f"{mid_dir}/text_objects.parquet")
    for part in (files[:3], files[3:]):
        _move(part, staging, watched)
        core.run_to_end(S.stream_bucket_contents(core.read_stream(spark, str(watched), S.EVENT_SCHEMA, 1), objects, contents,
                                                 str(tmp_path / "checkpoint"), jobs.LANDING_BUCKET))
    assert len(os.listdir(tmp_path / "contents" / "folds")) == 3
    there = contents.read(spark).where("stored").select("name", F.col("event_time").alias("written_at"), "n_lines")
    assert_same(there, mid_dir, jobs.STREAM_BUCKET_LINE_COUNTS_SQL)


def test_deleted_objects_leave_the_bucket_table(spark, tmp_path):
    when = [datetime(2024, 1, day) for day in range(1, 5)]
    events = [("a", "OBJECT_FINALIZE", "b", "kept", 1, when[0]), ("b", "OBJECT_DELETE", "b", "gone", 2, when[2]),
              ("c", "OBJECT_FINALIZE", "b", "gone", 1, when[1]), ("d", "OBJECT_METADATA_UPDATE", "b", "kept", 9, when[3]),
              ("e", "OBJECT_ARCHIVE", "other", "kept", 9, when[3]), ("f", "OBJECT_FINALIZE", "b", "kept", 3, when[1])]
    watched, contents = str(tmp_path / "watched"), S.bucket_contents(str(tmp_path / "contents"))
    objects = spark.createDataFrame([("kept", b"one\ntwo\n"), ("gone", b"")], "name string, content binary")
    seen = []
    for event in events:
        row = spark.createDataFrame([(*event, event[5])], S.EVENT_SCHEMA)
        row.write.mode("append").parquet(watched)
        core.run_to_end(S.stream_bucket_contents(core.read_stream(spark, watched, S.EVENT_SCHEMA), lambda: objects, contents,
                                                 str(tmp_path / "checkpoint"), "b"))
        seen.append({(r.name, r.event_id, r.n_lines) for r in contents.read(spark).where("stored").collect()})
    assert seen == [{("kept", "a", 2)}] * 5 + [{("kept", "f", 2)}]


def test_only_named_objects_are_read(spark, mid_dir):
    objects = spark.read.parquet(f"{mid_dir}/text_objects.parquet").select("name", "content")
    names = objects.orderBy("name").select("name").limit(7).union(spark.createDataFrame([("no such",), (None,)], "name string"))
    for listed in (1000, 3):
        found = named_objects(objects, names, listed)
        assert {r.name for r in found.collect()} == {r.name for r in names.collect()} - {"no such", None}
        plan = found._jdf.queryExecution().toString()
        assert ("In(name" if listed > 9 else "GreaterThanOrEqual(name") in plan.split("PushedFilters")[1]


def test_messages_are_scored_or_set_aside(spark, mid_dir, tmp_path):
    job = tabular.FittedJob(spark, mid_dir, model_dir=str(tmp_path / "model"))
    rows = tabular.read_table(spark, mid_dir).toDF(*tabular.POSITIONAL_NAMES).dropna(subset=tabular.SHORT_FEATURES)
    whole = rows.select(F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
                        F.encode(F.concat_ws(",", *tabular.SHORT_FEATURES), "UTF-8").alias("value"))
    # made-up messages that hold no four numbers
    bad = [b"", b"1,2,3", b"1,2,3,", b"1,2,3,4,5", b"1,2,3,x", b"1,2,3,NaN", b"1,2,3,1e999", b"1,2,3,4\xff", b"1,2,3, 4", b"1,2,3,4d", None]
    odd = spark.createDataFrame([(b"7", value) for value in bad], S.KEYED_SCHEMA)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    whole.unionByName(odd).repartition(3).write.parquet(topic)

    def stop(batch_id):
        if batch_id == 1:
            raise jobs.InjectedFailure("stopped before acknowledging")

    stream = core.read_stream(spark, topic, S.KEYED_SCHEMA, 1)
    with pytest.raises(Exception, match="before acknowledging"):
        core.run_to_end(S.stream_predict_messages(job.model, stream, tabular.SHORT_FEATURES, f"{out}/predictions",
                                                  f"{out}/dead_letters", f"{out}/checkpoint", after_write=stop))
    got = jobs.stream_predict_from_topic(spark, topic, job.model_dir, out)
    want = S.scoring_model(job.model).transform(rows).select("id", "predicted_label")
    assert _rows(got) == _rows(want)
    left = core.read_batches(spark, f"{out}/dead_letters", S.KEYED_SCHEMA).collect()
    assert sorted((r.value for r in left), key=repr) == sorted(bad, key=repr) and {bytes(r.key) for r in left} == {b"7"}
