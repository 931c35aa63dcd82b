"""Line counts of stored objects.

Two counting rules exist side by side.  The storage script's rule counts LF
bytes of the decoded text (an unterminated last line is not counted, and text
that is not UTF-8 has no count).  A line reader's rule counts pieces ended by
CRLF, LF or a lone CR, plus a non-empty unterminated last piece, and ignores
invalid bytes.  Both are computed from the bytes with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import count_lf, count_reader_lines


def object_line_counts(objects: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Storage-script rule per object: ``name, n_lines`` (null when the
    content is not valid UTF-8)."""
    content = F.col(content_col)
    valid = F.is_valid_utf8(content.cast("string"))
    return objects.select(F.col(name_col).alias("name"), F.when(valid, count_lf(content)).alias("n_lines"))


def invalid_utf8_objects(objects: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Names of objects whose content is not valid UTF-8."""
    return objects.where(~F.is_valid_utf8(F.col(content_col).cast("string"))).select(F.col(name_col).alias("name"))


def file_line_counts(objects: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Line-reader rule per object: ``name, n_lines``."""
    return objects.select(F.col(name_col).alias("name"), count_reader_lines(F.col(content_col)).alias("n_lines"))


def compare_line_counts(objects: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Both rules side by side: ``name, n_lf, n_records, differs``."""
    content = F.col(content_col)
    return objects.select(F.col(name_col).alias("name"), count_lf(content).alias("n_lf"),
                          count_reader_lines(content).alias("n_records")).withColumn(
        "differs", F.col("n_lf") != F.col("n_records"))


def numbered_lines(objects: DataFrame) -> DataFrame:
    """``name, line_no, line``: the lines of each object as a line reader sees them, from 1,
    without a leading byte-order mark.  An object that is not valid UTF-8 gives one row
    with neither number nor line."""
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    pieces = F.split(text, "\r\n|\r|\n", -1)
    whole = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    lines = objects.where(valid).select("name", F.posexplode(whole).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("long") + 1)
    return lines.unionByName(objects.where(~valid).select("name"), allowMissingColumns=True)


def named_objects(objects: DataFrame, names: DataFrame, listed: int = 1000) -> DataFrame:
    """The objects that ``names`` mentions in its column ``name``.

    The names reach the scan as a filter, so contents of other objects are
    skipped: up to ``listed`` names one by one, more of them as a range, which
    a semi-join then narrows down."""
    wanted = names.select("name").dropna().distinct()
    first = [row["name"] for row in wanted.limit(listed + 1).collect()]
    if len(first) <= listed:
        return objects.where(F.col("name").isin(first))
    lowest, highest = wanted.agg(F.min("name"), F.max("name")).first()
    return objects.where(F.col("name").between(lowest, highest)).join(wanted, "name", "left_semi")


def total_lines(lines: DataFrame) -> DataFrame:
    """One row ``n``: the number of line rows."""
    return lines.agg(F.count(F.lit(1)).alias("n"))
