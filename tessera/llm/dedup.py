"""Exact deduplication by merging runs of text digests in a tree.

Each partition of the input gives a sorted run of digests with one chosen id
and a count per digest.  In every round FAN_IN runs are merged into one, until a
single run is left, dealt over all tasks by digest.  A run never holds a digest
twice, so a text that fills a third of the corpus is one entry per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Runs merged into one in each round.
FAN_IN = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A digest counts as that of one text only if length and second hash agree too.
_TEXT_KEY = ["digest", "length", "check"]


def lower_ascii(text: Column) -> Column:
    """Turn A-Z into a-z and leave all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    ``keep`` says whether the smallest or the largest id of equal texts stays.
    Repeated ids: all rows with the id that stays are kept.  A null id stays only
    where a text has no other.  An empty table gives no rows."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    normal = F.col("text")
    digests = docs.select(F.col(id_col).alias("id"), lower_ascii(F.coalesce(text, F.lit(""))).alias("text")).select(
        "id", F.spark_partition_id().alias("run"), F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest"),
        F.octet_length(normal).alias("length"), F.xxhash64(normal).alias("check"))
    rows = stored(digests.sortWithinPartitions("digest"), "digest-runs")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.groupBy("run", *_TEXT_KEY).agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = merged.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", *_TEXT_KEY) \
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = stored(merged.drop("run"), "digest-groups")  # stored, so that the join can split a frequent digest
    return rows.join(groups, _TEXT_KEY).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
