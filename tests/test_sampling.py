"""Batch numbering and previews: permutation laws, reshuffling per epoch,
and agreement with plain versions."""

from __future__ import annotations

import math
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.functions.permutation import permuted, round_keys
from tessera.operators import sampling as SP
from tessera.plans import sampling as jobs


def test_batches_are_permutations_reshuffled_per_epoch(spark):
    examples = spark.range(1000).select(F.col("id").alias("image_id"),
                                        F.when(F.col("id") % 7 == 0, "test").otherwise("train").alias("split"))
    e0 = SP.assign_batches(examples, "image_id", "split", epoch=0, seed=3, n_ranges=5)
    e1 = SP.assign_batches(examples, "image_id", "split", epoch=1, seed=3, n_ranges=5)
    for df in (e0, e1):
        for split, n in df.groupBy("split").count().collect():
            rows = df.where(F.col("split") == split)
            assert sorted(r.position for r in rows.select("position").collect()) == list(range(n))
            assert rows.select("batch").distinct().count() == math.ceil(n / 32)
    test0 = [r.image_id for r in e0.where("split = 'test'").orderBy("position").collect()]
    assert test0 == sorted(test0)
    moved = e0.alias("a").join(e1.alias("b"), "image_id").where(
        (F.col("a.split") == "train") & (F.col("a.position") != F.col("b.position"))).count()
    assert moved > 0
    again = SP.assign_batches(examples.repartition(3), "image_id", "split", epoch=0, seed=3, n_ranges=7)
    assert e0.exceptAll(again).count() == 0


def test_preview_matches_duckdb(spark, odd_dir):
    assert_same(jobs.preview(spark, odd_dir), odd_dir, jobs.PREVIEW_SQL)


def test_batches_of_images_match_a_plain_version(spark, odd_dir):
    images = {(r.image_id, r.split) for r in spark.read.parquet(f"{odd_dir}/digit_images.parquet").select("image_id", "split").collect()}
    want = set()
    for split in ("train", "test"):
        ids = sorted(i for i, own in images if own == split)
        for place, i in enumerate(ids):
            if split == "train":
                place = plain_permutation(place, len(ids), f"{jobs.BATCH_SEED}:3")
            want.add((i, split, 3, place, place // 32))
    assert {tuple(r) for r in jobs.assign_batches(spark, odd_dir, epoch=3).collect()} == want


def plain_permutation(place: int, total: int, seed: str) -> int:
    for key in round_keys(seed):
        partner = (key - place) % total
        digest = xxhash.xxh64_intdigest(struct.pack("<q", max(place, partner)), xxhash.xxh64_intdigest(struct.pack("<q", key), 42))
        place = partner if digest % 2 == 0 else place
    return place


@pytest.mark.parametrize("total", [1, 2, 3, 31, 32, 1000, 4097])
def test_permutations_of_any_size(spark, total):
    rows = spark.range(total).select("id", *[permuted(F.col("id"), total, f"7:{epoch}").alias(f"e{epoch}") for epoch in range(3)]).collect()
    orders = [tuple(r[1 + epoch] for r in rows) for epoch in range(3)]
    assert all(sorted(order) == list(range(total)) for order in orders)
    assert orders[0] == tuple(plain_permutation(r.id, total, "7:0") for r in rows)
    if total > 30:
        assert len(set(orders)) == 3
        # neighbours part: their distance is that of two random places, a third of all
        apart = sum(abs(a - b) for a, b in zip(orders[0], orders[0][1:])) / (total - 1)
        assert abs(apart / total - 1 / 3) < (0.1 if total < 100 else 0.03)


def test_preview_offset(spark, mid_dir):
    first = [r.image_id for r in jobs.preview(spark, mid_dir, offset=0, n=8).collect()]
    later = [r.image_id for r in jobs.preview(spark, mid_dir, offset=3, n=5).collect()]
    assert sorted(later) == sorted(first)[3:8]
