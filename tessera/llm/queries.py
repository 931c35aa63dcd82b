"""Each operator of this subpackage applied to a folder of tables.

Every query reads its whole tables and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (clustering, decontamination, dedup, encoding, mixing, quality, resampling, secret_ledger, sharding,
                         simhash, token_lengths, token_table, toxicity)
from tessera.llm.storage import stored
from tessera.session import new_work_dir, table

#: A lower-casing tokenizer with 49,408 entries, and the id that ends each document.
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token table and return each one's place, length
    and checksum as read back from the files."""
    path = new_work_dir(spark, "tokens")
    token_table.write_token_table(table(spark, tables_dir, "documents"), path,
                                  encoding.tokenizer_definition(WORD_TOKENIZER), end_id=END_ID)
    return token_table.with_checksums(token_table.read_token_table(spark, path)) \
        .select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 16 shards by a uniform shuffle with equal counts."""
    text = F.coalesce("text", F.lit(""))
    keys = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(keys, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays: the latest."""
    return dedup.exact_duplicates(table(spark, tables_dir, "documents"), keep="largest")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which all documents are to be read, so that small sources
    get more than their share from the start."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def token_length_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens at every context limit."""
    histogram = token_lengths.length_histogram(table(spark, tables_dir, "documents"),
                                               encoding.tokenizer_definition(WORD_TOKENIZER))
    return token_lengths.with_suffix_sums(stored(histogram, "lengths"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    found = secret_ledger.scan_versions(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                        new_work_dir(spark, "secret-ledger"))
    spelled = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{rule.kind}')")).cast("long").alias(f"n_{rule.kind}")
              for rule in secret_ledger.RULES]
    return found.select("doc_id", *counts, F.sha2(spelled, 256).alias("base_sha256"), spelled.alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, quality.train(docs)).drop("text")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 40 clusters after five rounds, with each one's distance to its centroid."""
    return clustering.cluster(table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by the checksum of the id, is
    never learned from and tells how well the scores hold elsewhere."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    machine = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.judge(docs, machine).select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of all documents of 20 words or more that resembles the benchmark most, with some chance."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=25, seed=7)
