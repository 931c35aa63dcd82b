"""Draws the documents that resemble a target text collection most.

Words and pairs of neighbouring words fall into buckets by their CRC-32.  A bucket
that is fuller in the target than in the corpus gains a document weight, an emptier
one costs it.  Random noise on the weights turns the highest scores into a sample
without replacement.

The vocabulary has a head and a tail.  The head goes to all tasks: the CRC after
each frequent word, and the bucket of each pair of the most frequent ones.  All other
words and pairs get their CRC from their own bytes.  Both feed the same exact totals,
so the head saves time and changes no result; its size is fixed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.words import Words, plain_words, text_pieces
from tessera.operators.ordered import global_positions
from tessera.session import ship_package

#: Frequent words in the head, and how many of them, the most frequent, also have their pairs there.
HEAD_WORDS = 30_000
PAIRED_WORDS = 1_000
#: Words that make up less of a text piece aren't counted as frequent there.
LEAST_SHARE = 1 / 50_000
#: Longer words are rare; their pairs get their CRC byte by byte.
LONG_WORD = 32

def _shifts() -> np.ndarray:
    """[n, k, b]: what byte b at place k of a CRC turns into when n more bytes follow."""
    step = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONG_WORD):
        tables.append(step[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.stack(tables)


_SHIFTS = _shifts()


def joined_crc(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of two byte strings in a row, from their own ones and the second's length (LONG_WORD at most)."""
    moved = [_SHIFTS[lengths, k, (before >> np.uint32(8 * k)) & 255] for k in range(4)]
    return moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ after


class Head(NamedTuple):
    """Frequent words, most frequent first, the CRC after each, and buckets of the first ones' pairs."""

    words: pa.Array
    crcs: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: list[str], buckets: int, paired: int = PAIRED_WORDS) -> Head:
        crcs = np.array([crc32(word.encode()) for word in words], np.uint32)
        firsts = [crc32(b" ", int(crc)) for crc in crcs[:paired]]
        pairs = [[crc32(second.encode(), first) % buckets for second in words[:paired]] for first in firsts]
        return cls(pa.array(words, pa.string()), crcs, np.array(pairs, np.int32).reshape(len(firsts), len(firsts)))


def feature_buckets(words: Words, head: Head, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each word, bucket of each word with the next one, whether both are in one text)."""
    known = pc.index_in(words.vocabulary, head.words).fill_null(-1).to_numpy()
    crcs = head.crcs[known] if len(head.crcs) else np.zeros(len(known), np.uint32)
    spelled = words.vocabulary.cast(pa.binary())
    unseen = np.flatnonzero(known < 0)
    crcs[unseen] = [crc32(word) for word in spelled.take(pa.array(unseen)).to_pylist()]
    lengths = pc.binary_length(spelled).to_numpy()
    ended = joined_crc(crcs, np.uint32(crc32(b" ")), np.ones(len(crcs), np.int64))

    first, second = words.codes[:-1], words.codes[1:]
    paired = len(head.pairs)
    a, b = known[first], known[second]
    frequent = (a >= 0) & (b >= 0) & (a < paired) & (b < paired)
    pairs = np.empty(len(first), np.int64)
    pairs[frequent] = head.pairs[a[frequent], b[frequent]]
    rest = ~frequent & (lengths[second] <= LONG_WORD)
    pairs[rest] = joined_crc(ended[first[rest]], crcs[second[rest]], lengths[second[rest]]) % buckets
    for i in np.flatnonzero(lengths[second] > LONG_WORD):
        pairs[i] = crc32(spelled[second[i]].as_py(), int(ended[first[i]])) % buckets
    inside = np.ones(len(words.codes), bool)
    inside[words.starts[1:][np.diff(words.starts) > 0] - 1] = False
    return (crcs % buckets)[words.codes], pairs, inside[:-1]


def frequent_words(texts: DataFrame, most: int = HEAD_WORDS) -> list[str]:
    """The most frequent words of all texts, by the pieces in which they are frequent.

    A word's share is nowhere below average in every piece, so none that is frequent overall is missed."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = plain_words(piece.column("text"))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            often = np.flatnonzero(counts > len(words.codes) * LEAST_SHARE)
            yield pa.RecordBatch.from_arrays([words.vocabulary.take(pa.array(often)), pa.array(counts[often])], ["word", "n"])

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def bucket_totals(texts: DataFrame, head: Head, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in text_pieces(batches):
            single, pairs, inside = feature_buckets(plain_words(piece.column("text")), shared.value, buckets)
            total += np.bincount(single, minlength=buckets) + np.bincount(pairs[inside], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A feature's gain per bucket, in thousandths: how much likelier the target holds it (each bucket counts one more)."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(docs: DataFrame, head: Head, gain: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gain))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = plain_words(piece.column("text"))
            single, pairs, inside = feature_buckets(words, shared.value[0], len(gain))
            each = gain[single]
            each[:-1] += np.where(inside, gain[pairs], 0)
            sums = np.diff(np.concatenate(([0], np.cumsum(each)))[words.starts])
            length = np.diff(words.starts)
            features = np.maximum(2 * length - 1, 0)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(length), pa.array(features), pa.array(sums // np.maximum(features, 1))],
                                             ["id", "n_words", "n_features", "weight"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, fewest_words: int = 20, buckets: int = 10_000, seed: int = 0,
             id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Return every document's id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``fewest_words`` words or more, ``percent`` in a hundred are
    drawn, those with the highest scores (smaller ids first on ties); ``rank`` numbers
    them from 1 and is null for all others.  Texts without words (null, empty) weigh 0.
    Repeated rows are ranked each; an empty corpus gives no rows and an empty target
    still ranks.  A null id gets the noise of an empty one.  Only the named columns are read."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    head = Head.of(frequent_words(rows.select("text")), buckets)
    corpus = bucket_totals(rows.select("text"), head, buckets)
    wanted = bucket_totals(target.select(F.col(text).alias("text")), head, buckets)
    ids = F.coalesce(F.col("id").cast("string"), F.lit(""))
    draw = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), ids), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = stored(_weighed(rows, head, gains(corpus, wanted)), "weighed-documents") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))) \
        .select("*", (F.col("n_words") >= fewest_words).alias("long_enough"), (-F.col("score")).alias("order"))
    drawn = scored.where("long_enough").count() * percent // 100
    place = F.col("position") + 1
    return global_positions(scored, "long_enough", ["order", "id"]).select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(F.col("long_enough") & (place <= drawn), place).alias("rank"))
