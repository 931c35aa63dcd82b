"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits.  If two of them differ in at most d bits, one of
their halves differs in at most d // 2.  So each half has a tree of its own:
level by level a fixed vantage point splits the halves into near and far ones.
By the triangle inequality two halves within r bits of each other have
distances to a vantage point that differ by r at most; only halves whose
distance lies within r below the split can have a partner on the far side, and
only those are copied there.  Each leaf is then compared exactly on all 64 bits.
Every link is found and most pairs are never looked at.

Equal fingerprints are merged before the trees, so copies cost nothing.  A leaf
gives the links of a spanning forest, never all its pairs, and leaves with more
fingerprints than a task should compare are dealt out in blocks against blocks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.session import ship_package, shared_root

SEED = 42
#: Fingerprints per leaf that the trees aim at, and per block of a crowded leaf.
LEAF_ROWS = 2000
BLOCK_ROWS = 8000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z count as a-z.  Fewer words than a shingle has are one shingle; a text
    without words has fingerprint zero."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    total = np.zeros(64, np.int64)
    hashes = np.fromiter((digest(join(g), SEED) for g in grams), np.uint64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) per row; the fingerprint is a signed 64-bit integer."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(id_col, text).mapInArrow(compute, f"id {id_type}, fingerprint long")


def _split(leaves: Column, sides: Column) -> Column:
    """The leaves one level further down, on each side that a row belongs to."""
    return F.flatten(F.transform(leaves, lambda leaf: F.transform(sides, lambda side: leaf * 2 + side)))


def _leaves(half: int, levels: int, radius: int) -> Column:
    """All leaf numbers where a fingerprint's half has to appear, as an array."""
    bits = F.shiftrightunsigned("fingerprint", 32) if half else F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    leaves = F.array(F.lit(half).cast("long"))
    near, far = F.lit(0), F.lit(1)
    for level in range(levels):
        point = xxhash.xxh32_intdigest(f"vantage point {half} {level}")
        distance = F.bit_count(bits.bitwiseXOR(F.lit(point).cast("long")))
        leaves = _split(leaves, F.when(distance > 16, F.array(far)).when(distance > 16 - radius, F.array(near, far))
                        .otherwise(F.array(near)))
    return leaves


def local_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one leaf as far as they are connected:
    each linked id with the smallest id it is joined to here."""
    linked = np.zeros(len(prints), bool)
    step = max(1, (1 << 22) // max(1, len(prints)))
    for start in range(0, len(prints), step):  # most fingerprints have no partner: leave them out
        near = np.bitwise_count(prints[start:start + step, None] ^ prints) <= max_bits
        linked[start:start + step] = near.sum(axis=1) > 1
    prints, ids = prints[linked], ids[linked]
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    root, left = np.full(len(ids), -1), np.arange(len(ids))
    while len(left):
        first, reached = left[0], [left[0]]
        root[first], left = first, left[1:]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_bits
            root[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    joined = root != np.arange(len(ids))
    return ids[joined], ids[root[joined]]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``id``s whose ``fingerprint``s are within
    ``max_bits``, directly or over others.  Both columns are unique long values."""
    radius = max_bits // 2
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / LEAF_ROWS)))
    placed = prints.select("id", "fingerprint", F.explode(F.concat(
        _leaves(0, levels, radius), F.transform(_leaves(1, levels, radius), lambda x: x + F.lit(1 << 40)))).alias("leaf"))
    crowded = placed.groupBy("leaf").count().where(F.col("count") > BLOCK_ROWS) \
        .select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    # a leaf of k blocks gives a task to each pair of blocks, so each row goes to k of them
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(block, other).alias("a"), F.greatest(block, other).alias("b")))
    dealt = placed.join(crowded, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .select("id", "fingerprint", "leaf", F.explode(pairs).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = local_links(table["fingerprint"].to_numpy().view(np.uint64), table["id"].to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("leaf", "pair").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  Null and blank texts have fingerprint zero and
    are linked like others.  Rows with a null id get a component only from
    others; repeated ids give one row each.  An empty table gives no rows."""
    shared_root(docs.sparkSession)
    found = fingerprints(docs, shingle, id_col, text).withColumn("id", F.col("id").cast("long")).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null").checkpoint()
    joined = smallest_reachable(links(distinct, max_bits))
    groups = distinct.join(joined, "id", "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
