"""Quality, secrets, benchmark leaks and URL lists on small made-up rows."""

from __future__ import annotations

import os
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, quality, secret_ledger, url_lists


def test_quality_on_labelled_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    judged = quality.judge(docs, quality.train(docs)).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0))


def test_quality_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a few words")], "doc_id long, text string")
    assert [r.kept for r in quality.judge(odd, quality.train(odd)).collect()] == [False, False, True]
    assert quality.judge(odd.limit(0), quality.train(odd.limit(0))).count() == 0


@pytest.mark.parametrize("accuracy", [  # on bad, on good documents
    [[0.5, 0.98], [0.35, 0.95], [0.4, 0.99], [0.45, 0.97]], [[0.9, 0.95]] * 4, [[0.9, 0.97], [0.85, 0.9], [0.95, 0.99], [0.9, 0.95]]])
def test_posteriors_recover_labellers(accuracy):
    draw, accuracy = np.random.default_rng(3), np.array(accuracy)
    truth = draw.random(20_000) < 0.8
    right = draw.random((len(truth), 4)) < accuracy[:, truth.astype(int)].T
    votes = np.where(right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.1] = -1
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, found = quality.posteriors(patterns, counts)
    assert np.abs(found - accuracy).max() < 0.06
    assert ((chance[back] >= 0.5) == truth).mean() > 0.9


def test_posteriors_of_labellers_that_know_one_fault_each():
    draw = np.random.default_rng(4)
    kind = draw.choice(4, 20_000, p=[0.85, 0.06, 0.05, 0.04])  # 0 is good, the others have a fault each
    knows = np.repeat([1, 2, 3], 2)
    votes = np.where(draw.random((len(kind), 6)) < np.where(kind[:, None] == knows, 0.9, 0.01), 0, 1)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, found = quality.posteriors(patterns, counts)
    # a bad document with one bad vote or none can't be told from a good one: 0.972 at best
    assert ((chance[back] >= 0.5) == (kind == 0)).mean() > 0.965
    assert np.abs(found[:, 0] - (votes[kind > 0] == 0).mean(axis=0)).max() < 0.06


# made up for these tests; none of these is a real credential
SECRETS = ["password = hunter22 and PASSWD:'abc' token: token=abcdefg", "key AKIA" + "Q7" * 9, "0123456789abcdef" * 2 + " é " + "a" * 23,
           None, "", "secret=token : abcdefgh", "é api_key=\"" + "f" * 30 + '"', "paſsword=abcdefgh"]


def test_ledger_scans_each_text_once_per_rule(spark, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")
    versions = spark.createDataFrame([(f"p{i % 5}", i, t) for i, t in enumerate(SECRETS * 3)], "path string, version int, text string")

    def expected(rules):
        order = {r.kind: k for k, r in enumerate(rules)}
        return {t: sorted(((m.start(), order[r.kind], m.end(), r.kind) for r in rules for m in re.finditer(r.pattern, t or "", re.ASCII)
                           if len(m[r.group]) >= r.length)) for t in SECRETS}

    def check(found, rules):
        for r in found.collect():
            assert [(s.start, s.end, s.kind) for s in r.spans] == [(a, b, k) for a, _, b, k in expected(rules)[r.text]]

    first = secret_ledger.scan_versions(versions.where("version < 10"), ledger, secret_ledger.RULES[:2])
    check(first, secret_ledger.RULES[:2])
    check(secret_ledger.scan_versions(versions, ledger), secret_ledger.RULES)
    scanned = spark.read.parquet(ledger).selectExpr("blob", "explode(rules) as rule")
    texts = len({t or "" for t in SECRETS})
    assert scanned.count() == scanned.distinct().count() == 3 * texts
    check(secret_ledger.scan_versions(versions, ledger), secret_ledger.RULES)
    assert spark.read.parquet(ledger).selectExpr("explode(rules)").count() == 3 * texts
    assert secret_ledger.scan_versions(versions.limit(0), str(tmp_path / "new")).count() == 0
    assert os.path.isdir(ledger)


def test_findings_are_those_of_the_rules_asked_for(spark, tmp_path):
    ledger, older = str(tmp_path / "ledger"), str(tmp_path / "older")
    texts = spark.createDataFrame([("password = hunter22 " + "0123456789abcdef" * 2,)], "text string")  # made up, not a real credential
    assign, access, digits = secret_ledger.RULES

    def kinds(folder, *rules):
        return [s.kind for s in secret_ledger.scan_versions(texts, folder, rules).first().spans]

    assert kinds(ledger, assign, access, digits) == ["assign", "hex"]
    spark.read.parquet(ledger).withColumn("spans", F.expr("transform(spans, s -> struct(s.kind, s.start, s.end))")).write.parquet(older)
    for folder in (ledger, older):
        assert kinds(folder, assign, access) == ["assign"]  # a rule left out
        assert kinds(folder, assign._replace(length=9), access, digits) == ["hex"]  # a changed rule
        assert kinds(folder, assign, access, digits) == ["assign", "hex"]


def test_reordered_benchmark_passages_are_found(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    item, parts = " ".join(words), [words[20:], words[:20]]
    docs = [(1, "start " + item.upper() + ", end"), (2, " and ".join(" ".join(p) for p in parts)), (3, " ".join(words[:30])),
            (4, " ".join(words[::-1])), (5, None), (6, ""), (2, "x " * 50_000 + item), (7, " ".join(f"{w} -- ({w}x)" for w in words))]
    benchmark = [(10, item), (11, None), (12, "too short"), (13, "la la la la la la la la")]
    frames = (spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, tiles int"),
              spark.createDataFrame(benchmark, "item_id int, text string"))
    for size in (decontamination.BLOCK_CHARACTERS, 100):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        got = sorted(tuple(r) for r in decontamination.find_leaks(*frames).collect())
        assert got == [(1, 10, 1.0, 1, 40), (2, 10, 1.0, 1, 40), (2, 10, 1.0, 2, 20)]
    assert decontamination.find_leaks(frames[0], frames[1].limit(0)).count() == 0
    assert decontamination.find_leaks(frames[0].limit(0), frames[1]).count() == 0


def test_tiles_are_the_longest_free_runs():
    draw = np.random.default_rng(5)
    for _ in range(30):
        text, item = (draw.integers(1, 4, n).astype(np.uint64) for n in (40, 25))
        free_text, free_item, got = np.ones(40, bool), np.ones(25, bool), decontamination.greedy_tiles(text, item, 3)
        for a, b, length in [*got, (None, None, 2)]:
            longest = max((k for i in range(40) for j in range(25) for k in range(1, 26 - j) if i + k <= 40 and free_text[i:i + k].all()
                           and free_item[j:j + k].all() and (text[i:i + k] == item[j:j + k]).all()), default=0)
            assert longest == length if a is not None else longest <= 2
            if a is not None:
                assert free_text[a:a + length].all() and (text[a:a + length] == item[b:b + length]).all()
                free_text[a:a + length] = free_item[b:b + length] = False


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = [datetime(2024, month, 1) for month in range(1, 13)]
    entries = [("bad.example", "spam", day[2]), ("bad.example", None, day[5]), ("bad.example", "malware", day[9]),
               ("sub.bad.example", "news", day[1]), (None, "spam", day[0]), ("Tie.example", "a", day[0]), ("tie.example", "b", day[0])]
    captures = [(1, "http://bad.example/x", day[1]), (2, "http://u@WWW.bad.example:80/x", day[2]), (3, "http://bad.example", day[6]),
                (4, "http://bad.example", day[11]), (5, "http://a.sub.bad.example/?q", day[3]), (6, "no url", day[3]), (7, None, day[3]),
                (8, "http://bad.example", None), (4, "http://bad.example", day[11]), (9, "http://notbad.example", day[3]),
                (10, "https://tie.example.", day[4])]
    frames = (spark.createDataFrame([(*c, "x") for c in captures], "page_id int, url string, fetched_at timestamp, verdict string"),
              spark.createDataFrame(entries, "domain string, verdict string, since timestamp"))
    got = sorted((r.page_id, r.verdict) for r in url_lists.judge_captures(*frames).collect())
    assert got == [(1, None), (2, "spam"), (3, None), (4, "malware"), (4, "malware"), (5, "news"), (6, None), (7, None),
                   (8, None), (9, None), (10, "b")]
    assert url_lists.judge_captures(frames[0].limit(0), frames[1]).count() == 0
    assert url_lists.judge_captures(frames[0], frames[1].limit(0)).where("verdict is not null").count() == 0


@pytest.mark.parametrize("rows", [0, 6])
def test_pipeline_stages_take_odd_rows(spark, small_dir, rows):
    texts = [None, "", "one two three", "one two three", "x " * 100, "a plain sentence of several words in a row"]
    docs = spark.createDataFrame([(i, t, "en", None, 5, "x", None, i) for i, t in enumerate(texts)][:rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row string, file int, index long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
        stage(spark, docs, small_dir).collect()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == rows


def test_removal_goes_by_row_and_not_by_id(spark, small_dir):
    leak = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("size(split(text, ' ')) > 8").first()["text"]
    copy, clean, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("copy", "clean", "other"))
    rows = [(None, copy), (None, copy), (4, copy), (4, copy), (7, copy), (7, clean), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(4, copy), (7, clean), (None, other)], key=str)
    docs = spark.createDataFrame([(None, leak), (7, leak), (7, clean), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, clean), (None, clean)], key=str)
