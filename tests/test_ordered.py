"""Range-partitioned positions and running sums equal a plain window, also
when one group holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import global_positions, running_sums


def _frame(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.7 else f"g{rng.randrange(20)}"
        v = None if rng.random() < 0.1 else rng.uniform(-5, 5)
        rows.append((g, i, v))
    rows.append(("only-null", 0, None))
    return spark.createDataFrame(rows, "g string, k bigint, v double")


def test_running_sums_equal_window(spark):
    df = _frame(spark)
    got = running_sums(df, ["g"], "k", {"s": F.col("v")}, chunk=100)
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w))
    a = {(r.g, r.k): r.s for r in got.collect()}
    b = {(r.g, r.k): r.s for r in want.collect()}
    assert a.keys() == b.keys()
    for key, value in b.items():
        if value is None:
            assert a[key] is None
        else:
            assert abs(a[key] - value) < 1e-9


def test_positions_are_a_permutation(spark):
    df = _frame(spark)
    got = global_positions(df, "g", ["k"], n_ranges=9)
    w = Window.partitionBy("g").orderBy("k")
    want = df.withColumn("position", (F.row_number().over(w) - 1).cast("bigint"))
    assert got.select("g", "k", "position").exceptAll(want.select("g", "k", "position")).count() == 0
    assert got.count() == df.count()
