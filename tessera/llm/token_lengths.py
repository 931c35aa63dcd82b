"""How many tokens a corpus has at every context limit.

Documents are counted by their exact encoded length.  Sums over all longer
lengths (suffix sums) then answer, for any limit: how many documents are longer,
how many tokens a cut at the limit leaves, and which share of documents fits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import encoder
from tessera.llm.words import text_pieces
from tessera.operators.ordered import running_sums
from tessera.session import ship_package


def length_histogram(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """(n_tokens, documents) per exact length; null and empty texts have none.

    ``definition`` is a tokenizer file's JSON text.  Tasks send on one row per
    length they met, never one per document.  An empty table gives no rows."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            starts, _ = encoder(shared.value).encode(piece.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(np.diff(starts), return_counts=True)],
                                             ["n_tokens", "documents"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long, documents long") \
        .groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add ``documents_from`` and ``tokens_from``, the documents of at least this
    length and their tokens; ``truncated_tokens``, what is left of the corpus when
    texts are cut at this length; and ``share_fitting``, the share of documents
    of at most this length."""
    summed = running_sums(histogram.withColumn("shortness", -F.col("n_tokens")), [], "shortness", {
        "documents_from": F.col("documents"), "tokens_from": F.col("documents") * F.col("n_tokens")})
    total = histogram.agg(F.sum("documents").alias("all_documents"),
                          F.sum(F.col("documents") * F.col("n_tokens")).alias("all_tokens"))
    longer = F.col("documents_from") - F.col("documents")
    return summed.join(F.broadcast(total)).select(
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - longer / F.col("all_documents")).alias("share_fitting"))


def quantile(sums: DataFrame, share: float) -> DataFrame:
    """``n_tokens``, the smallest length that at least ``share`` of all documents
    don't exceed, from the rows of ``with_suffix_sums``; null without documents."""
    return sums.where(F.col("share_fitting") >= share - 1e-12).agg(F.min("n_tokens").alias("n_tokens"))


def at_limits(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """(context_limit, longer_documents, truncated_tokens) for any limits, those
    between two lengths included, from the rows of ``with_suffix_sums``."""
    everything = F.coalesce(F.max("tokens_from"), F.lit(0))
    answers = []
    for limit in limits:
        longer = F.when(F.col("n_tokens") > limit, F.col("n_tokens"))  # the shortest length beyond the limit
        beyond = F.min_by(F.struct("documents_from", "tokens_from"), longer)
        found = F.when(F.min(longer).isNotNull(), beyond)
        documents, tokens = F.coalesce(found["documents_from"], F.lit(0)), F.coalesce(found["tokens_from"], F.lit(0))
        answers.append(F.struct(F.lit(limit).cast("long").alias("context_limit"), documents.alias("longer_documents"),
                                (everything - tokens + documents * limit).alias("truncated_tokens")))
    return sums.agg(F.array(*answers).alias("answers")).select(F.explode("answers").alias("answer")).select("answer.*")
