"""Sharding and mixing: sizes, gapless places, fairness and odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing, sharding


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = [(i % 40, None if i % 7 else "same") for i in range(500)]
    out = sharding.shuffle_into_shards(spark.createDataFrame(rows, "doc_id int, part string").repartition(6), 7)
    got = out.collect()
    assert Counter((r.doc_id, r.part) for r in got) == Counter(rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert sorted(map(len, slots.values())) == [71, 71, 71, 71, 72, 72, 72]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(out.limit(0).drop("shard", "slot"), 7).count() == 0
    with pytest.raises(ValueError, match="shard"):
        sharding.shuffle_into_shards(out, 7)


def test_matrix_follows_the_hypergeometric_law(spark):
    parts = spark.createDataFrame([(0, 30), (1, 50), (2, 20)], "part long, rows long")
    drawn = np.array([[list(r.sent) for r in sharding.communication_matrix(parts, 4, 100 * seed).orderBy("part").collect()
                       if sum(r.sent)] for seed in range(40)])
    assert (drawn.sum(axis=1) == 25).all() and (drawn.sum(axis=2) == [30, 50, 20]).all()
    variance = 30 * 0.25 * 0.75 * 70 / 99
    assert abs(drawn[:, 0].mean() - 7.5) < 0.01 and 0.6 * variance < drawn[:, 0].var() < 1.5 * variance


def test_matrix_of_many_and_of_huge_partitions(spark):
    for parts, rows in ((3_000, 50), (3, 4_000_000_000)):
        sizes = spark.range(parts).select(F.col("id").alias("part"), F.lit(rows).cast("long").alias("rows"))
        sent = [r.sent for r in sharding.communication_matrix(sizes, 4, 5).orderBy("part").collect()][:parts]
        assert (np.sum(sent, axis=0) == parts * rows // 4).all() and (np.sum(sent, axis=1) == rows).all()
        spread = np.sqrt(rows * 0.25 * 0.75)
        assert np.abs(np.array(sent) - rows / 4).max() < 7 * spread


def test_times_of_long_orders(spark):
    blocks, total, share = 5_000_000_000, 2 ** 36, 2 ** 35 + 1
    found = spark.range(1).select(mixing._time(*[F.lit(v).cast("long") for v in (blocks, total, share)])).first()[0]
    assert found == blocks * total // share


def test_schedule_stays_within_a_block(spark):
    parts = {"a": 37, "b": 1, "c": 13, None: 29, "d": 20}
    sources = mixing.whole_shares(spark.createDataFrame([(s, float(n), n) for s, n in parts.items()], "source string, weight double, blocks long"))
    slots = mixing.schedule(sources).where("slot < 100").orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(100))
    for source, share in parts.items():
        given = np.cumsum([r.source == source for r in slots])
        assert (np.abs(given - np.arange(1, 101) * share / 100) < 1).all()


@pytest.mark.parametrize("sizes", [[3_000] + [3] * 2_000, [90_000] + [2_001 + 7 * i for i in range(19)]])
def test_many_sources_and_long_orders_keep_to_unrounded_weights(spark, sizes):
    weights = np.array(sizes) ** 0.7
    sources = spark.createDataFrame([(str(i), float(w), n) for i, (w, n) in enumerate(zip(weights, sizes))],
                                    "source string, weight double, blocks long")
    slots = mixing.schedule(mixing.whole_shares(sources)).orderBy("slot").toPandas()
    end = slots.slot[slots.turn >= slots.blocks].min()
    assert slots.slot.tolist() == list(range(len(slots))) and end > 4_000
    of = slots.source.astype(int).to_numpy()[:end]
    for i, share in enumerate(weights / weights.sum()):
        after = np.flatnonzero(of == i) + 1  # a source is furthest off just before and just after its turns
        turns = np.arange(len(after))
        assert (turns + 1 - after * share < 1).all() and ((after - 1) * share - turns < 1).all()
        assert end * share - len(after) < 1


def test_mix_keeps_all_rows_and_targets(spark):
    rows = [(i, "big", "t") for i in range(600)] + [(i, None, "t") for i in range(200)] + [(1, "off", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id int, source string, parts string")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("off", 0.0), ("absent", 0.5)], "source string, weight double")
    got = mixing.mix(docs, weights.where("source is null or source <> 'absent'"), block_rows=10) \
        .orderBy("mix_position").collect()
    assert Counter((r.doc_id, r.source, r.parts) for r in got) == Counter(rows)
    assert len({r.mix_position for r in got}) == len(rows)
    on_target = [r.source for r in got if r.on_target]
    assert len(on_target) >= 390 and [r.on_target for r in got] == sorted((r.on_target for r in got), reverse=True)
    for end in range(10, len(on_target) + 1, 10):
        assert abs(on_target[:end].count("big") - end / 2) < 10
    assert [r.source for r in got[-3:]] == ["off"] * 3
    assert mixing.mix(docs.limit(0), weights).count() == 0
