"""Jobs over stored objects and topic payloads.

The table ``text_objects`` (``name, content, ...``) holds one stored object per
row; ``topic_messages`` holds message deliveries whose payload is an object
name.  Jobs that start from a folder of files take the folder as an argument.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import comma_separated, count_lf, utf8_bytes, utf8_text
from tessera.operators import lines as LC
from tessera.session import new_work_dir, table
from tessera.sources import objects as obj_io

log = logging.getLogger(__name__)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_objects").select("name", "content")


def count_object_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """LF bytes per stored object (null for content that is not UTF-8).

    The contents are read once: the counts are written to ``<out>/counts``,
    and the names of objects that are not valid UTF-8 (the rows without a
    count) are listed from that table into ``<out>/invalid_utf8``."""
    out = out_dir or new_work_dir(spark, "object-line-counts")
    LC.object_line_counts(_objects(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    counts.where(F.col("n_lines").isNull()).select("name").write.mode("errorifexists").parquet(
        f"{out}/invalid_utf8")
    return counts


def count_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per stored object as a line reader sees them."""
    return LC.file_line_counts(_objects(spark, tables_dir))


def line_count_methods_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both line counts per stored object and whether they differ."""
    return LC.compare_line_counts(_objects(spark, tables_dir))


def arrival_day(name: F.Column) -> F.Column:
    """``YYYY-MM-DD`` from an object name ``<prefix>/YYYY/MM/DD/<file>``;
    null for names without such folders."""
    folders = F.regexp_extract(name, r"(?:^|/)(\d{4}/\d{2}/\d{2})/[^/]*$", 1)
    return F.when(folders != "", F.translate(folders, "/", "-"))


def object_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day (from the date folders in object names): objects,
    bytes, empty objects, objects that are not UTF-8, and LF bytes in the
    valid ones, to watch a landing bucket before counting its lines."""
    objects = _objects(spark, tables_dir)
    content = F.col("content")
    valid = F.is_valid_utf8(content.cast("string"))
    return objects.groupBy(arrival_day(F.col("name")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum(F.octet_length(content)).cast("bigint").alias("bytes"),
        F.count(F.when(F.octet_length(content) == 0, 1)).alias("n_empty"),
        F.count(F.when(~valid, 1)).alias("n_not_utf8"),
        F.coalesce(F.sum(F.when(valid, count_lf(content))), F.lit(0)).cast("bigint").alias("n_lf"))


ADDRESS_HEADER = "name,street,number,town,postcode"


def load_addresses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The addresses of all stored address files as one typed table, so that they can be
    queried and not only counted.

    Each line is written once, under ``<out>/kind=<kind>``: ``address``, ``rejected`` (lines
    that are no address, with object and line number) or ``not_utf8`` (objects that give
    no lines).  Empty lines and the header are skipped."""
    out = out_dir or new_work_dir(spark, "addresses")
    line, fields = F.col("line"), F.col("fields")
    rows = LC.numbered_lines(_objects(spark, tables_dir)).where(line.isNull() | ~line.isin("", ADDRESS_HEADER)) \
        .withColumn("fields", comma_separated(line, 5))
    kind = F.when(line.isNull(), "not_utf8").when(fields[2].rlike(r"^[0-9]{1,9}\z"), "address").otherwise("rejected")
    rows.withColumn("kind", kind).select(
        F.col("name").alias("object_name"), "line_no", F.when(F.col("kind") == "rejected", line).alias("line"),
        *[F.when(F.col("kind") == "address", fields[place]).alias(name) for place, name in
          enumerate(["person", "street", "number", "town", "postcode"])], "kind") \
        .withColumn("number", F.col("number").cast("int")).write.mode("errorifexists").partitionBy("kind").parquet(out)
    schema = "object_name string, line_no long, line string, person string, street string, number int, town string, postcode string, kind string"
    stored = spark.read.schema(schema).parquet(out)
    log.warning("lines that are no address: %d", stored.where("kind = 'rejected'").count())
    return stored.where("kind = 'address'").drop("kind", "line")


def payload_text(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Message payloads as UTF-8 text and whether the text encodes back to the
    same bytes; ``strict`` fails the job on a payload that is not UTF-8."""
    msgs = table(spark, tables_dir, "topic_messages")
    text = utf8_text(F.col("data"), strict=strict)
    return msgs.select("message_id", "delivery_attempt", text.alias("text"), "data").select(
        "message_id", "delivery_attempt", "text",
        F.coalesce(F.col("text").isNotNull() & (utf8_bytes(F.col("text")) == F.col("data")), F.lit(False))
        .alias("round_trip"))


def read_objects(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every stored object under ``root`` (a folder or a list of paths)."""
    return obj_io.read_objects(spark, root)


def read_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every line of every file under ``root``, with its file's name."""
    return obj_io.read_text_files(spark, root)


def line_count_job(spark: SparkSession, root: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Count all text lines in a folder of files and write the total as one
    text line to ``out_dir`` (which must not exist); returns ``n``."""
    total = LC.total_lines(obj_io.read_text_files(spark, root))
    out = out_dir or new_work_dir(spark, "line-count")
    total.select(F.col("n").cast("string").alias("value")).coalesce(1).write.mode("errorifexists").text(out)
    return spark.read.text(out).select(F.col("value").cast("bigint").alias("n"))


# DuckDB statements stating the same results over ``text_objects`` and ``topic_messages``.
_BYTES_SQL = """
WITH b AS (
  SELECT name, content, regexp_extract_all(hex(content), '..') AS bytes FROM text_objects),
c AS (
  SELECT name, content,
    list_count(list_filter(bytes, lambda x: x = '0A')) AS n_lf,
    list_count(list_filter(bytes, lambda x: x = '0D')) AS n_cr,
    list_count(list_filter(list_zip(bytes, bytes[2:]), lambda p: p[1] = '0D' AND p[2] = '0A')) AS n_crlf,
    CASE WHEN len(bytes) > 0 AND bytes[len(bytes)] NOT IN ('0A', '0D') THEN 1 ELSE 0 END AS tail
  FROM b)
"""

COUNT_OBJECT_LINES_SQL = _BYTES_SQL + """
SELECT name, CASE WHEN try(decode(content)) IS NOT NULL THEN n_lf END AS n_lines FROM c"""

COUNT_FILE_LINES_SQL = _BYTES_SQL + "SELECT name, n_lf + n_cr - n_crlf + tail AS n_lines FROM c"

LINE_COUNT_COMPARE_SQL = _BYTES_SQL + """
SELECT name, n_lf, n_lf + n_cr - n_crlf + tail AS n_records, n_lf <> n_lf + n_cr - n_crlf + tail AS differs FROM c"""

LINE_COUNT_JOB_SQL = _BYTES_SQL + "SELECT sum(n_lf + n_cr - n_crlf + tail)::BIGINT AS n FROM c"

READ_OBJECTS_SQL = "SELECT name, size AS length, content FROM text_objects"

PAYLOAD_TEXT_SQL = """
SELECT message_id, delivery_attempt, try(decode(data)) AS text,
       coalesce(encode(try(decode(data))) = data, false) AS round_trip FROM topic_messages"""

LOAD_ADDRESSES_SQL = r"""
WITH t AS (SELECT name, regexp_split_to_array(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines FROM text_objects),
l AS (SELECT name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM t),
f AS (SELECT name, line_no, regexp_extract(line, '^([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([0-9]{1,9}|"[0-9]{1,9}"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$',
        ['person', 'street', 'number', 'town', 'postcode']) AS a FROM l)
SELECT name AS object_name, line_no, CASE WHEN a.person[1] = '"' THEN replace(a.person[2:-2], '""', '"') ELSE a.person END AS person, CASE WHEN a.street[1] = '"' THEN replace(a.street[2:-2], '""', '"') ELSE a.street END AS street, CASE WHEN a.number[1] = '"' THEN replace(a.number[2:-2], '""', '"') ELSE a.number END::INTEGER AS number,
       CASE WHEN a.town[1] = '"' THEN replace(a.town[2:-2], '""', '"') ELSE a.town END AS town, CASE WHEN a.postcode[1] = '"' THEN replace(a.postcode[2:-2], '""', '"') ELSE a.postcode END AS postcode
FROM f WHERE a.number <> ''"""

OBJECT_ARRIVAL_SQL = _BYTES_SQL + r"""
SELECT replace(nullif(regexp_extract(c.name, '(^|/)(\d{4}/\d{2}/\d{2})/[^/]*$', 2), ''), '/', '-') AS day,
       count(*) AS n_objects, sum(octet_length(o.content))::BIGINT AS bytes,
       count(*) FILTER (WHERE octet_length(o.content) = 0) AS n_empty,
       count(*) FILTER (WHERE try(decode(o.content)) IS NULL) AS n_not_utf8,
       coalesce(sum(CASE WHEN try(decode(o.content)) IS NOT NULL THEN c.n_lf END), 0)::BIGINT AS n_lf
FROM c JOIN text_objects o USING (name) GROUP BY 1"""
