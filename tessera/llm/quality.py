"""A quality classifier that learns from rules of thumb instead of labels.

Several heuristic labellers call a document good or bad, or abstain.  They
overlap and err, so expectation-maximisation estimates how often each of them is
right from how they agree, and gives every pattern of votes a probability of
being good.  These probabilities train a linear scorer over hashed word
features, which then judges all documents, also those on which labellers
disagree or abstain."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import Words, text_pieces, words_of
from tessera.session import ship_package

#: Documents that the scorer is trained on, about; all others are only scored.
TRAINING_DOCUMENTS = 4000
#: Hashed features; one more tells how often a word repeats the one before it.
BUCKETS = 2048

#: Labellers: what share of a document's words (of its characters, for the last)
#: has a trait, up to which share the document is called good, and from which one bad.
LABELLERS = {
    "bare symbols": (0.05, 0.2),
    "words with runs of symbols": (0.05, 0.2),
    "words in capitals": (0.15, 0.4),
    "words that repeat the one before": (0.05, 0.25),
    "the most frequent word": (0.12, 0.2),
    "words seen before in the text": (0.8, 0.9),
    "symbols among the characters": (0.06, 0.2),
}


def _shares(words: Words) -> np.ndarray:
    """The share with each labeller's trait, a row per document."""
    count = np.maximum(np.diff(words.starts), 1)
    traits = [pc.match_substring_regex(words.vocabulary, pattern).to_numpy(zero_copy_only=False) for pattern in (
        r"^[^\p{L}\p{N}]+$", r"[\p{L}\p{N}][^\p{L}\p{N}]{2,}$|^[^\p{L}\p{N}]{2,}[\p{L}\p{N}]", r"^[^\p{Ll}]*\p{Lu}\P{Ll}*\p{Lu}[^\p{Ll}]*$")]
    most, again = [], []
    marks = [trait[words.codes] for trait in traits] + [_repeats(words)]
    sums = [np.diff(np.concatenate(([0], np.cumsum(mark)))[words.starts]) for mark in marks]
    for a, b in zip(words.starts, words.starts[1:], strict=False):
        each = np.unique(words.codes[a:b], return_counts=True)[1]
        most.append(each.max(initial=0))
        again.append(b - a - len(each))
    symbols, characters = (np.diff(np.concatenate(([0], np.cumsum(each.to_numpy()[words.codes])))[words.starts]) for each in (
        pc.count_substring_regex(words.vocabulary, r"[^\p{L}\p{N}]"), pc.utf8_length(words.vocabulary)))
    return np.column_stack([np.column_stack([*sums, most, again]) / count[:, None], symbols / np.maximum(characters, 1)])


def _repeats(words: Words) -> np.ndarray:
    """Whether each word equals the one before it in its text."""
    same = np.zeros(len(words.codes), bool)
    same[1:] = words.codes[1:] == words.codes[:-1]
    same[words.starts[:-1][np.diff(words.starts) > 0]] = False
    return same


def votes(words: Words, fewest_words: int = 20) -> np.ndarray:
    """1 for good, 0 for bad and -1 for no vote, a row per document and a column
    per labeller.  Documents under ``fewest_words`` words get no votes."""
    shares, limits = _shares(words), np.array(list(LABELLERS.values()))
    found = np.where(shares >= limits[:, 1], 0, np.where(shares <= limits[:, 0], 1, -1))
    found[np.diff(words.starts) < fewest_words] = -1
    return found


def _first_kinds(patterns: np.ndarray, counts: np.ndarray, kinds: int) -> np.ndarray:
    """How often each labeller may call each kind of bad document bad, to start from.

    The first kind is that of all bad votes; the others follow frequent patterns that are
    unlike those before."""
    bad, starts = patterns == 0, [np.full(patterns.shape[1], 0.5)]
    apart = bad.any(axis=1).astype(float)
    while len(starts) < kinds:
        chosen = bad[int((counts * apart).argmax())]
        starts.append(np.where(chosen, 0.9, 0.1))
        apart = np.minimum(apart, (bad != chosen).mean(axis=1))
    return np.stack(starts)


def _fit_kinds(patterns: np.ndarray, counts: np.ndarray, kinds: int, rounds: int) -> tuple[float, np.ndarray, np.ndarray]:
    """(information criterion, documents per pattern and class, bad calls per class and labeller).

    Class 0 is that of good documents, the others are kinds of bad ones."""
    bad, good = (patterns == 0).astype(float), (patterns == 1).astype(float)
    calls = np.vstack((np.full(patterns.shape[1], 0.03), _first_kinds(patterns, counts, kinds)))
    share = np.append(0.8, np.full(kinds, 0.2 / kinds))
    for _ in range(rounds):
        odds = np.log(share) + bad @ np.log(calls).T + good @ np.log(1 - calls).T
        most = odds.max(axis=1, keepdims=True)
        total = np.exp(odds - most).sum(axis=1, keepdims=True)
        documents = np.exp(odds - most) / total * counts[:, None]
        calls = (documents.T @ bad + 0.5) / (documents.T @ (bad + good) + 1)
        share = (documents.sum(axis=0) + 1) / (counts.sum() + kinds + 1)
    fit = counts @ (most + np.log(total))[:, 0]
    return (calls.size + kinds) * np.log(counts.sum()) - 2 * fit, documents, calls


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(probability of good per pattern, accuracies) by expectation-maximisation.

    ``patterns`` has a row of votes per distinct pattern, ``counts`` the documents
    with it.  ``accuracies`` has, per labeller, how often it is right on bad and
    on good documents when it votes.  Labellers are taken to err independently on
    documents of one kind.  Since each may know another fault, bad documents can be of
    several kinds: as many as the votes call for, by the Bayesian information criterion."""
    best = _fit_kinds(patterns, counts, 1, rounds)
    for kinds in range(2, patterns.shape[1] + 1):
        found = _fit_kinds(patterns, counts, kinds, rounds)
        if found[0] >= best[0]:
            break
        best = found
    _, documents, calls = best
    voted = documents[:, 1:].T @ (patterns >= 0) + 1e-9
    return documents[:, 0] / counts, np.column_stack(((calls[1:] * voted).sum(axis=0) / voted.sum(axis=0), 1 - calls[0]))


def _buckets(words: Words) -> np.ndarray:
    """Two hashed features per distinct word: the word and its last three characters."""
    ends = pc.utf8_slice_codeunits(words.vocabulary, -3).to_pylist()
    return np.array([(zlib.crc32(w.encode()) % BUCKETS, zlib.crc32(b"end " + e.encode()) % BUCKETS)
                     for w, e in zip(words.vocabulary.to_pylist(), ends, strict=True)], np.int64).reshape(-1, 2)


class Scorer(NamedTuple):
    """Weights per bucket, for repeated words, and a constant."""

    weights: np.ndarray
    repeat: float
    constant: float

    def score(self, words: Words) -> np.ndarray:
        """The score of each document; from 0.5 on it counts as good."""
        each = self.weights[_buckets(words)].sum(axis=1)[words.codes] + self.repeat * _repeats(words)
        sums = np.diff(np.concatenate(([0.0], np.cumsum(each)))[words.starts])
        return np.where(np.diff(words.starts) > 0, sums / np.maximum(np.diff(words.starts), 1) + self.constant, 0.0)


def features(words: Words) -> np.ndarray:
    """Feature shares per document, as the scorer weighs them."""
    length = np.diff(words.starts)
    owner, buckets = np.repeat(np.arange(len(length)), length), _buckets(words)[words.codes]
    width = BUCKETS + 1
    places = np.concatenate((owner * width + buckets[:, 0], owner * width + buckets[:, 1], (owner * width + BUCKETS)[_repeats(words)]))
    return np.bincount(places, minlength=len(length) * width).reshape(-1, width) / np.maximum(length, 1)[:, None]


def fit_scorer(shares: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> Scorer:
    """Least squares to the probabilities; bad and good documents weigh the same."""
    weight = np.where(good >= 0.5, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    mean, centre = weight @ shares / weight.sum(), weight @ good / weight.sum()
    x = (shares - mean) * np.sqrt(weight)[:, None]
    solved = np.linalg.solve(x.T @ x + ridge * np.trace(x.T @ x) * np.eye(x.shape[1]) + 1e-12 * np.eye(x.shape[1]),
                             x.T @ ((good - centre) * np.sqrt(weight)))
    return Scorer(solved[:-1], float(solved[-1]), float(centre - mean @ solved))


def train(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> Scorer:
    """Estimate the labellers on all documents and fit the scorer on about
    TRAINING_DOCUMENTS of those with votes, chosen by the hash of their ids."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.xxhash64(id_col).alias("key"), F.col(text).alias("text"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            patterns, counts = np.unique(votes(words_of(piece.column("text"), lower=False)), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns.tolist(), pa.list_(pa.int32())), pa.array(counts)],
                                             ["pattern", "documents"])

    # at most three votes to the power of the number of labellers: 2,187 rows
    found = rows.mapInArrow(vote, "pattern array<int>, documents long").groupBy("pattern").agg(F.sum("documents").alias("n")).collect()
    patterns = np.array([r["pattern"] for r in found], int).reshape(-1, len(LABELLERS))
    counts = np.array([r["n"] for r in found], float)
    if not (patterns >= 0).any():
        return Scorer(np.zeros(BUCKETS), 0.0, 1.0)
    chance, _ = posteriors(patterns, counts)
    known = {tuple(p): c for p, c in zip(patterns.tolist(), chance.tolist(), strict=True) if max(p) >= 0}
    share = min(1.0, TRAINING_DOCUMENTS / counts.sum())

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = words_of(piece.column("text"), lower=False)
            good = np.array([known.get(tuple(p), -1.0) for p in votes(words).tolist()])
            shares = features(words)[good >= 0].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(good[good >= 0]), pa.array([s.tobytes() for s in shares], pa.binary())],
                                             ["good", "shares"])

    chosen = F.shiftrightunsigned("key", 11) * F.lit(2.0 ** -53) < share
    taken = rows.where(chosen).mapInArrow(sample, "good double, shares binary").toArrow()
    shares = np.frombuffer(b"".join(taken["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS + 1)
    return fit_scorer(shares, taken["good"].to_numpy())


def judge(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Add ``quality_score`` and ``kept``, whether the document counts as good.

    Texts without words (null, empty, blank) score 0 and are not kept.  Repeated
    rows are judged alike; an empty table gives no rows.  Columns named as the
    two new ones are refused."""
    clash = {"quality_score", "kept"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(scorer)
    names = docs.columns

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, text):
            scores = shared.value.score(words_of(piece.column(text), lower=False))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores), pa.array(scores >= 0.5)],
                                             [*names, "quality_score", "kept"])

    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])
    return docs.mapInArrow(score, schema)
