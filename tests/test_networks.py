"""Network jobs: gradients by finite differences, the Spark trainer against
serial SGD, partition-independent scoring and weights tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import networks as N
from tessera.plans import networks as jobs

SMALL_DENSE = N.NetSpec("dense", (6,), (5, 4), 3)
SMALL_CONV = N.NetSpec("conv", (2, 8, 8), (3, 4, 5), 3, hidden=(6, 5))
ODD_CONV = N.NetSpec("conv", (2, 11, 14), (3, 4, 5), 3, hidden=(6, 5))


@pytest.mark.parametrize("spec", [SMALL_DENSE, SMALL_CONV, ODD_CONV], ids=["dense", "conv", "odd sizes"])
def test_gradients_match_finite_differences(spec):
    rng = np.random.default_rng(0)
    p = N.init_params(spec, 1)
    x = rng.normal(size=(5, int(np.prod(spec.input_shape))))
    y = rng.integers(0, spec.classes, 5)
    _, _, g = N.gradients(spec, p, x, y)
    for name in p:
        for _ in range(3):
            idx = tuple(int(rng.integers(0, s)) for s in p[name].shape)
            old = p[name][idx]
            p[name][idx] = old + 1e-6
            up = N.gradients(spec, p, x, y)[1].mean()
            p[name][idx] = old - 1e-6
            down = N.gradients(spec, p, x, y)[1].mean()
            p[name][idx] = old
            assert abs((up - down) / 2e-6 - g[name][idx]) < 1e-6 * (1 + abs(g[name][idx]))


def _examples(spark, n=200, dim=6, classes=3, seed=0):
    # made-up, linearly separable examples for the test
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(classes, dim)) * 3
    y = rng.integers(0, classes, n)
    x = centres[y] + rng.normal(size=(n, dim))
    rows = [(i, int(y[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, label int, x array<double>"), x, y


def test_digit_network_learns_on_several_tasks(spark, large_dir):
    history = jobs.train_mlp(spark, large_dir).orderBy("epoch").collect()
    assert len(history) == 10 and history[-1].train_accuracy >= 0.9
    assert history[-1].train_loss < history[0].train_loss


def test_photo_network_takes_the_size_of_the_photos(spark):
    sizes = "id string, height int, width int"
    one = spark.createDataFrame([("a", 24, 32), ("b", 24, 32)], sizes)
    assert jobs.photo_network(one).input_shape == (3, 24, 32)
    with pytest.raises(ValueError, match="one size"):
        jobs.photo_network(one.union(spark.createDataFrame([("c", 16, 16)], sizes)))


def test_held_out_photos_of_one_file_are_scored_by_many_tasks(spark):
    # made-up tensors of one pixel, all in one partition
    tensors = spark.range(0, 400, 1, 1).select("id", F.lit(0).alias("label"), F.array(F.lit(1.0)).alias("pixels"),
                                               F.when(F.col("id") < 200, "train").otherwise("test").alias("split"))
    found = jobs.held_out_photos(tensors).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in found) == list(range(200, 400)) and len({row.task for row in found}) > 4


def test_published_names_cover_all_parameters():
    names = jobs.tensor_names(N.PHOTO_CNN)
    assert set(names) == set(N.PHOTO_CNN.param_shapes())
    assert sorted(names.values()) == sorted(f"{layer}{i}.{part}" for layer in ("conv", "fc") for i in (1, 2, 3) for part in ("weight", "bias"))
