"""A toxicity scorer that weighs words and how they go together.

A factorization machine gives every hashed term a weight and a short vector.  A
text's score adds the weights of its terms and, for each pair of them, the product
of their vectors.  So an insult next to the mention of a group can count for more
than both on their own, which no sum of single weights can express.

Terms are a text's distinct words and how they begin, so that endings don't hide a
known stem."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.places import fraction
from tessera.llm.words import Words, plain_words, text_pieces
from tessera.session import ship_package

#: Labelled documents of each kind that the machine is trained on, about; all others are only scored.
TRAINING_DOCUMENTS = 4000
#: Hashed terms, and how many of them, those that tell the kinds apart best, get weights.
BUCKETS = 1 << 18
TERMS = 1024
#: Length of a term's vector.
FACTORS = 8


def hashed_terms(words: Words) -> np.ndarray:
    """Buckets of each distinct word, of its first four characters and of its first five."""
    return np.array([(crc32(w.encode()) % BUCKETS, crc32(f"{w[:4]}-".encode()) % BUCKETS, crc32(f"{w[:5]}--".encode()) % BUCKETS)
                     for w in words.vocabulary.to_pylist()], np.int64).reshape(-1, 3)


def _owners(words: Words) -> np.ndarray:
    """Which text each word is from."""
    return np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))


class Machine(NamedTuple):
    """The column of each bucket (-1: none), and a weight and a vector per column."""

    columns: np.ndarray
    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """Log-odds of being toxic; ``present`` has a row per text and a column per term."""
        pairs = ((present @ self.vectors) ** 2).sum(axis=1) - present @ (self.vectors ** 2).sum(axis=1)
        return self.constant + present @ self.weights + pairs / 2

    def score(self, words: Words) -> np.ndarray:
        """The chance that each text is toxic; one without known terms gets that of an empty text."""
        owners, columns = _owners(words), self.columns[hashed_terms(words)]
        present = np.zeros((len(words.starts) - 1, len(self.weights)), np.float32)
        for k in range(columns.shape[1]):
            column = columns[words.codes, k]
            present[owners[column >= 0], column[column >= 0]] = 1
        return 1 / (1 + np.exp(-self.logits(present).astype(float)))


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray, most: int) -> np.ndarray:
    """The buckets whose share of toxic texts is furthest from that of others, by its standard error."""
    share = []
    for kind in (toxic, ~toxic):
        held = np.bincount(np.concatenate([t for t, k in zip(texts, kind, strict=True) if k]), minlength=BUCKETS)
        share.append((held + 0.5) / (kind.sum() + 1))
    overall = toxic.mean() * share[0] + (1 - toxic.mean()) * share[1]
    error = np.sqrt(overall * (1 - overall) * (1 / toxic.sum() + 1 / (~toxic).sum()))
    return np.argsort(-np.abs(share[0] - share[1]) / error, kind="stable")[:most]


def fit(texts: list[np.ndarray], toxic: np.ndarray, factors: int = FACTORS, terms: int = TERMS, steps: int = 300,
        rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """Learn from each text's distinct buckets, by gradient steps (Adam) on the logistic loss.

    Toxic texts and others weigh the same.  Where all labels agree, every text gets that label."""
    if toxic.all() or not toxic.any():
        return Machine(np.full(BUCKETS, -1, np.int16), 50.0 if toxic.any() else -50.0, np.zeros(0, np.float32), np.zeros((0, factors), np.float32))
    chosen = _telling_terms(texts, toxic, terms)
    columns = np.full(BUCKETS, -1, np.int16)
    columns[chosen] = np.arange(len(chosen))
    present = np.zeros((len(texts), len(chosen)), np.float32)
    for row, buckets in zip(present, texts, strict=True):
        row[columns[buckets][columns[buckets] >= 0]] = 1
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    start = np.random.default_rng(0).normal(scale=0.01, size=(len(chosen), factors))
    values = [np.zeros(1, np.float32), np.zeros(len(chosen), np.float32), start.astype(np.float32)]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        constant, weights, vectors = values
        chance = 1 / (1 + np.exp(-Machine(columns, constant[0], weights, vectors).logits(present)))
        error = ((chance - toxic) * importance).astype(np.float32)
        pull = error @ present
        slopes = [error.sum(keepdims=True), pull + decay * weights,
                  present.T @ (error[:, None] * (present @ vectors)) + (decay - pull[:, None]) * vectors]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Machine(columns, float(values[0][0]), values[1], values[2])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text: str = "text") -> Machine:
    """Learn from the documents named in ``labels`` (1 for toxic, 0 for others).

    About TRAINING_DOCUMENTS of each kind are chosen by the hash of their ids, so
    what is sent to them, and from them to the driver, has a bound.  An id labelled both
    ways counts as toxic; null ids and labels are left out."""
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), (F.col(label) > 0).alias("toxic")).dropna() \
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), TRAINING_DOCUMENTS / counts.get(True, 1)).otherwise(TRAINING_DOCUMENTS / counts.get(False, 1))
    chosen = known.where(fraction(F.col("id")) < share)

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = plain_words(piece.column("text"))
            pairs = (_owners(words) * BUCKETS)[:, None] + hashed_terms(words)[words.codes]
            owners, buckets = np.divmod(np.unique(pairs), BUCKETS)
            cuts = np.searchsorted(owners, np.arange(1, piece.num_rows))
            yield pa.RecordBatch.from_arrays(
                [piece.column("toxic"), pa.array([b.astype(np.int32).tobytes() for b in np.split(buckets, cuts)], pa.binary())], ["toxic", "terms"])

    sample = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id") \
        .select("toxic", "text").mapInArrow(terms, "toxic boolean, terms binary").toArrow()
    return fit([np.frombuffer(t, np.int32) for t in sample["terms"].to_pylist()], np.array(sample["toxic"].to_pylist(), bool))


def judge(docs: DataFrame, machine: Machine, text: str = "text", name: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that a document is toxic.

    Whole texts count, null as empty; repeated rows are scored alike; an empty table
    gives no rows.  A column that is already called ``name`` is refused."""
    if name in docs.columns:
        raise ValueError(f"column {name} would be overwritten")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    names = docs.columns

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, text):
            scores = shared.value.score(plain_words(piece.column(text)))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], [*names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
