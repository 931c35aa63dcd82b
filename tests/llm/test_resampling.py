"""Importance resampling against a plain version that spells out every feature."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import resampling, words


def features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(f.encode()) for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_resample(docs: list[tuple], target: list[str | None], percent: int, fewest: int, buckets: int, seed: int) -> dict:
    own = {i: [f % buckets for f in features(text)] for i, text in docs}
    s, t = Counter(b for each in own.values() for b in each), Counter(f % buckets for text in target for f in features(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for i, each in own.items():
        weight = sum(gain[b] for b in each) // len(each) if each else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(each), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    ranked = sorted((i for i, row in rows.items() if row[0] >= 2 * fewest - 1), key=lambda i: (-rows[i][2], i))
    ranks = {i: place for place, i in enumerate(ranked[:percent * len(ranked) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("head, paired", [(30_000, 1_000), (5, 2), (0, 0)])
def test_resampling_equals_the_plain_version(spark, monkeypatch, head, paired):
    monkeypatch.setattr(resampling.frequent_words, "__defaults__", (head,))
    monkeypatch.setattr(resampling.Head.of.__func__, "__defaults__", (paired,))
    draw = np.random.default_rng(4)
    spelled = ["The", "cat", "naïve", "ÉTÉ", "x9", "a" * 31, "b" * 32, "c" * 33, "d" * 5000, "[end]", "it's", "日本", "\x00"]
    docs = [(i, " ".join(draw.choice(spelled, draw.integers(1, 40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "... !"), (103, docs[0][1]), (104, "one")]
    target = ["the cat, the cat", None, "x9 naïve"]
    frames = (spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, weight string").repartition(3),
              spark.createDataFrame([(text,) for text in target], "text string"))
    got = {row[0]: tuple(row)[1:] for row in resampling.resample(*frames, percent=25, fewest_words=5, buckets=50, seed=7).collect()}
    assert got == plain_resample(docs, target, 25, 5, 50, 7)


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    text = "five words are enough here"
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=100, fewest_words=5).collect()
    assert sorted(row["rank"] for row in got) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs, percent=100).count() == 0


def test_joined_crc():
    parts = [(b"", b""), (b"ab", b"c"), (b"x" * 50, b"y" * 32)]
    before, after = (np.array([crc32(pair[k]) for pair in parts], np.uint32) for k in (0, 1))
    assert resampling.joined_crc(before, after, np.array([0, 1, 32])).tolist() == [crc32(a + b) for a, b in parts]


def test_words_of_a_slice():
    texts = pa.array(["skipped", "One, TWO", None, "", "é2"]).slice(1)
    found = words.plain_words(texts)
    assert found.vocabulary.take(pa.array(found.codes)).to_pylist() == ["one", "two", "é2"]
    assert found.starts.tolist() == [0, 2, 2, 2, 3]
