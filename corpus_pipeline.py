"""From raw documents to token files for training.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of the documents table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, encoding, mixing, quality, simhash, token_table
from tessera.llm.queries import END_ID, WORD_TOKENIZER
from tessera.llm.storage import stored
from tessera.session import new_work_dir, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.judge(docs, quality.train(docs)).where("kept").select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``doc`` (a document's whole row), ``doc_id``, ``text`` and ``row``, a number that no
    other row has and that every scan repeats."""
    try:
        placed = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    except AnalysisException:  # no file holds these rows
        return numbered(stored(docs, "numbered-documents"))
    files = placed.agg(F.array_sort(F.collect_set("file")).alias("files")).select(F.posexplode("files").alias("number", "file"))
    return placed.join(F.broadcast(files), "file") \
        .select("doc", "doc.doc_id", "doc.text", (F.col("number").cast("long") * (1 << 40) + F.col("index")).alias("row"))


def without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` without those whose ``row`` is in ``removed``.

    What is removed is stored first: Spark then knows its size before it plans the join,
    sends a short list to all tasks, and moves the texts only for a long one."""
    return rows.join(stored(removed.select("row").distinct(), "removed-documents"), "row", "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep one document, that with the smallest id.

    Documents without an id come after all others; one of several with the same id is kept."""
    rows = numbered(docs)
    groups = stored(simhash.near_duplicates(rows, shingle=3, max_bits=3, id_col="row").select("row", "component_id")
                    .join(rows.select("row", "doc_id"), "row"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.groupBy("component_id").agg(first.alias("row"))
    return without(rows, groups.join(kept, "row", "left_anti")).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item, whatever their ids."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows, table(spark, tables_dir, "benchmark"), id_col="row")
    return without(rows, leaks).select("doc.*")


def order_by_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring all documents into an order that keeps to the sources' target weights."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).orderBy("mix_position").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' tokens in the order in which their files hold them, and
    return the token table.  Documents that no file holds are ordered by id."""
    path = new_work_dir(spark, "training-tokens")
    name = F.col("_metadata.file_name")
    place = F.struct(F.length(name), name, F.col("_metadata.row_index"))
    try:
        ordered = docs.withColumn("place", place)
    except AnalysisException:
        ordered = docs.withColumn("place", F.col("doc_id"))
    token_table.write_token_table(ordered, path, encoding.tokenizer_definition(WORD_TOKENIZER), ["place"],
                                  ["doc_id", "source"], END_ID)
    return token_table.read_token_table(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", order_by_mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
