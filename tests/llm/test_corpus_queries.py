"""Queries over whole tables against plain Python that goes through the same texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import decontamination, queries

SECRET = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def corpus(spark, request):
    folder = request.getfixturevalue(request.param)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return folder, {r.doc_id: r.text or "" for r in docs}


def test_token_ids(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    start, expected = 0, {}
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in queries.token_ids(spark, folder).collect()} == expected


def test_exact_duplicate_groups(spark, corpus):
    folder, texts = corpus
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts.items():
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    expected = {(doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc_id in ids}
    found = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(texts) and set(map(tuple, found)) == expected


def test_secret_findings(spark, corpus):
    folder, texts = corpus
    rules = [("assign", SECRET, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    expected = {}
    for doc_id, text in texts.items():
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, length) in enumerate(rules)
                       for m in pattern.finditer(text) if len(m[group]) >= length)
        spelled = ",".join(span for *_, span in spans)
        counts = tuple(sum(order == k for _, order, _ in spans) for k in range(3))
        expected[doc_id] = (*counts, hashlib.sha256(spelled.encode()).hexdigest(), spelled)
    found = queries.secret_findings(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_document_shards(spark, corpus):
    folder, texts = corpus
    rows = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(16)]
    assert all(own == list(range(len(own))) for own in slots)
    assert sum(map(len, slots)) == len(texts) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_leaks_are_those_of_tiling_every_pair(spark):
    draw = np.random.default_rng(3)
    items = [[f"w{n}" for n in draw.integers(0, 60, size)] for size in draw.integers(3, 40, 25)]
    docs = []
    for number in range(60):
        parts = [items[i][a:] for i, a in zip(draw.integers(0, 25, 3), draw.integers(0, 6, 3), strict=True)]
        docs.append((number, " ".join(" ".join(part) for part in parts)))
    benchmark = [(number, " ".join(item)) for number, item in enumerate(items)]
    hashed = {text: decontamination.word_hashes(decontamination.pa.array([text]))[1] for _, text in docs + benchmark}
    expected = set()
    for doc_id, text in docs:
        for item_id, item in benchmark:
            tiles = decontamination.greedy_tiles(hashed[text], hashed[item], 5)
            if sum(length for *_, length in tiles) >= 0.8 * len(hashed[item]):
                expected.add((doc_id, item_id, len(tiles)))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(benchmark, "item_id long, text string"))
    assert expected and {(r.doc_id, r.item_id, r.tiles) for r in found.collect()} == expected
