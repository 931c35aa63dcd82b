"""The toxicity scorer on held-out documents, on pairs of words and on odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import queries, toxicity
from tessera.llm.words import plain_words


def test_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir)
    assert scored.count() == scored.where("score between 0 and 1").count() == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    assert scored.where("held_out <> (crc32(cast(cast(doc_id as string) as binary)) % 5 = 0) or predicted <> int(score >= 0.5)").count() == 0
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    found = scored.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {row["toxic"]: row["share"] for row in found}
    # some documents are labelled toxic although nothing in their text is
    assert share[1] > 0.88 and share[0] < 0.01


def _texts(count: int, seed: int):
    """Made-up texts: either insult hurts only the group that it is aimed at."""
    draw = np.random.default_rng(seed)
    texts, toxic = [], []
    for _ in range(count):
        insult, group = draw.integers(0, 2, 2)
        plain = list(draw.choice([f"word{i}" for i in range(50)], 12))
        named = [f"insult{insult}", f"group{group}"] if draw.random() < 0.6 else []
        texts.append(" ".join(draw.permutation(plain + named)))
        toxic.append(bool(named) and insult == group)
    return texts, np.array(toxic)


def test_pairs_of_words_count(monkeypatch):
    monkeypatch.setattr(toxicity, "hashed_terms", lambda words: np.array([[toxicity.crc32(w.encode()) % toxicity.BUCKETS]
                                                                          for w in words.vocabulary.to_pylist()]))
    right = {}
    for factors in (0, toxicity.FACTORS):
        texts, toxic = _texts(3000, 1)
        words = plain_words(pa.array(texts))
        buckets = toxicity.hashed_terms(words)[words.codes, 0]
        machine = toxicity.fit([np.unique(b) for b in np.split(buckets, words.starts[1:-1])], toxic, factors, terms=60)
        texts, toxic = _texts(1000, 2)
        right[factors] = ((machine.score(plain_words(pa.array(texts))) >= 0.5) == toxic).mean()
    assert right[0] < 0.8 and right[toxicity.FACTORS] > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "you scum", 0), (3, "you scum", 0), (None, "fine words", 1), (5, "x " * 99_999, 1)],
                                 "doc_id long, text string, toxic int")
    for labels in ([], [(3, 1)], [(1, 0), (2, 0)], [(3, 1), (3, None), (5, 0), (None, 1), (9, 1)]):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        rows = toxicity.judge(docs, toxicity.train(docs, known)).collect()
        assert len(rows) == 6 and all(0 <= row.score <= 1 for row in rows)
        insults = {row.score for row in rows if row.doc_id == 3}
        assert len(insults) == 1
        assert (insults.pop() >= 0.5) == any(toxic for i, toxic in labels if i == 3)
    machine = toxicity.train(docs.limit(0), known)
    assert toxicity.judge(docs.limit(0), machine).count() == 0
    with pytest.raises(ValueError, match="overwritten"):
        toxicity.judge(docs, machine, name="toxic")
