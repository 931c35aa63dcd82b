"""Exact and near duplicates and their groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tessera.llm import dedup, simhash
from tessera.llm.components import smallest_reachable


def reachable(pairs: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    pairs = [*chain, *star, *ring, (5, 5), (201, 7)]
    got = dict(smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect())
    expected = reachable(pairs, sorted({i for p in pairs for i in p}))
    assert got == {i: r for i, r in expected.items() if i not in (5, r)}


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, keep, pick):
    texts = ["Same Text", "same text", "SAME TEXT", "É", "é", None, "", "x" * 100_000, "X" * 100_000, "Same Text"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, "É", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    groups: dict[str, list[int]] = {}
    for i, t, _ in rows:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in t or ""), []).append(i)
    expected = sorted((i, pick(ids), len(ids), i == pick(ids)) for ids in groups.values() for i in ids)
    assert sorted(tuple(r)[:4] for r in dedup.exact_duplicates(docs, keep).collect()) == expected
    assert dedup.exact_duplicates(docs.limit(0), keep).count() == 0


def test_fingerprint_is_the_majority_of_hash_bits():
    text = "The QUICK brown fox É the quick brown fox the quick"
    words = [w.lower() if w.isascii() else w for w in text.split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == expected
    assert simhash.fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("max_bits", [3, 4])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 20)  # deep trees and crowded leaves on few rows
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 15)
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(250)}
    for start in list(prints)[:25]:  # chains whose neighbours differ in up to five bits
        for _ in range(6):
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                start ^= 1 << bit
            prints.add(start)
    values = np.array(sorted(prints), np.uint64)
    near = [(i, j) for i in range(len(values)) for j in range(i) if (int(values[i]) ^ int(values[j])).bit_count() <= max_bits]
    frame = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "id long, fingerprint long")
    got = dict(smallest_reachable(simhash.links(frame, max_bits)).collect())
    assert got == {i: r for i, r in reachable(near, list(range(len(values)))).items() if r != i}


def test_near_duplicate_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (2, long + " end"), (9, "something else altogether here"), (7, None), (4, " "), (9, "another text again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(2, 2), (4, 4), (5, 2), (7, 4), (9, 9), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
