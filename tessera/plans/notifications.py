"""Delivery reports over storage notifications (``object_events``) and topic
deliveries (``topic_messages``): how often a message or an event arrives
again, and how late notifications are, before the streaming jobs rely on
their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import utf8_text
from tessera.session import table

LATE = "1 hour"


def _seconds(later: str, earlier: str) -> F.Column:
    return F.unix_micros(F.col(later)) / 1e6 - F.unix_micros(F.col(earlier)) / 1e6


def message_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: deliveries, highest delivery attempt, and seconds from
    publishing to the first and the last delivery."""
    msgs = table(spark, tables_dir, "topic_messages")
    return msgs.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivery_attempt").alias("max_attempt"),
        F.min(_seconds("delivered_at", "publish_time")).alias("first_delay_s"),
        F.max(_seconds("delivered_at", "publish_time")).alias("last_delay_s"))


def notification_delay_report(spark: SparkSession, tables_dir: str, late: str = LATE) -> DataFrame:
    """Per bucket and event type: distinct events, redelivered copies, events
    sent more than ``late`` after the change they report, and the largest
    delay in seconds.

    Copies are removed with a grouped aggregate on the event id (map-side
    partial), then counted per type with a second small aggregate."""
    events = table(spark, tables_dir, "object_events")
    once = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("bucket").alias("bucket"),
        F.first("event_type").alias("event_type"),
        F.max(_seconds("publish_time", "event_time")).alias("delay_s"))
    late_s = _interval_seconds(late)
    return once.groupBy("bucket", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count(F.when(F.col("delay_s") > late_s, 1)).alias("late_events"),
        F.max("delay_s").alias("max_delay_s"))


def arrival_reconciliation(spark: SparkSession, tables_dir: str, bucket: str = "landing-zone-7f3a") -> DataFrame:
    """Per object name, whether the object is stored and how many notifications and
    messages announced it, to find files that the arrival chain lost or never announced.

    The three sources become one list of (name, kind, id), and copies fall away before
    names are counted, so a name with many redeliveries is no large group."""
    events = table(spark, tables_dir, "object_events").where((F.col("event_type") == "OBJECT_FINALIZE") & (F.col("bucket") == bucket))
    named = utf8_text(F.col("data"))
    seen = [table(spark, tables_dir, "text_objects").select("name", F.lit("object").alias("kind"), F.lit("").alias("id")),
            events.select("name", F.lit("event").alias("kind"), F.col("event_id").alias("id")),
            table(spark, tables_dir, "topic_messages").where(named != "").select(
                named.alias("name"), F.lit("message").alias("kind"), F.col("message_id").alias("id"))]
    return seen[0].union(seen[1]).union(seen[2]).distinct().groupBy("name").agg(
        (F.count_if(F.col("kind") == "object") > 0).alias("stored"), F.count_if(F.col("kind") == "event").alias("n_events"),
        F.count_if(F.col("kind") == "message").alias("n_messages"))


def object_version_history(spark: SparkSession, tables_dir: str, bucket: str = "landing-zone-7f3a") -> DataFrame:
    """Per written object version, from when to when it was the current one of its name
    (``valid_to`` is null while it is), to tell what a line count of the past could see.

    A version ends at the name's next change of any kind.  Changes are put in order
    within a day; only the last one of a day looks at the name's later days, so a name
    that changes all the time is spread over tasks."""
    changes = table(spark, tables_dir, "object_events") \
        .where((F.col("bucket") == bucket) & F.col("event_type").isin("OBJECT_FINALIZE", "OBJECT_DELETE", "OBJECT_ARCHIVE")) \
        .select("event_id", "name", "generation", "event_type", "event_time", F.to_date("event_time").alias("day")) \
        .dropDuplicates(["event_id"])
    next_in_day = F.lead("event_time").over(Window.partitionBy("name", "day").orderBy("event_time", "generation", "event_id"))
    next_day = F.lead("first").over(Window.partitionBy("name").orderBy("day"))
    days = changes.groupBy("name", "day").agg(F.min("event_time").alias("first")).select("name", "day", next_day.alias("next_day"))
    return changes.withColumn("next_in_day", next_in_day).where(F.col("event_type") == "OBJECT_FINALIZE") \
        .join(days, ["name", "day"]).select("event_id", "name", "generation", F.col("event_time").alias("valid_from"),
                                            F.coalesce("next_in_day", "next_day").alias("valid_to"))


def _interval_seconds(text: str) -> float:
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(amount) * scale


# DuckDB statements stating the same results.
MESSAGE_REDELIVERY_SQL = """
SELECT message_id, count(*) AS deliveries, max(delivery_attempt) AS max_attempt,
       min(epoch_us(delivered_at) / 1e6 - epoch_us(publish_time) / 1e6) AS first_delay_s,
       max(epoch_us(delivered_at) / 1e6 - epoch_us(publish_time) / 1e6) AS last_delay_s
FROM topic_messages GROUP BY message_id"""

NOTIFICATION_DELAY_SQL = """
WITH once AS (SELECT event_id, count(*) AS copies, any_value(bucket) AS bucket, any_value(event_type) AS event_type,
                     max(epoch_us(publish_time) / 1e6 - epoch_us(event_time) / 1e6) AS delay_s
              FROM object_events GROUP BY event_id)
SELECT bucket, event_type, count(*) AS events, sum(copies - 1) AS redelivered,
       count(*) FILTER (WHERE delay_s > 3600) AS late_events, max(delay_s) AS max_delay_s
FROM once GROUP BY ALL"""

OBJECT_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM object_events WHERE bucket = 'landing-zone-7f3a'
           AND event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE', 'OBJECT_ARCHIVE')),
v AS (SELECT *, lead(event_time) OVER (PARTITION BY name ORDER BY event_time, generation, encode(event_id)) AS valid_to FROM e)
SELECT event_id, name, generation, event_time AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM v WHERE event_type = 'OBJECT_FINALIZE'"""

ARRIVAL_RECONCILIATION_SQL = """
WITH e AS (SELECT name, count(DISTINCT event_id) AS n FROM object_events
           WHERE event_type = 'OBJECT_FINALIZE' AND bucket = 'landing-zone-7f3a' GROUP BY name),
m AS (SELECT try(decode(data)) AS name, count(DISTINCT message_id) AS n FROM topic_messages GROUP BY ALL),
a AS (SELECT name FROM text_objects UNION SELECT name FROM e UNION SELECT name FROM m WHERE name <> '')
SELECT name, name IN (SELECT name FROM text_objects) AS stored, coalesce(e.n, 0) AS n_events, coalesce(m.n, 0) AS n_messages
FROM a LEFT JOIN e USING (name) LEFT JOIN m USING (name)"""
