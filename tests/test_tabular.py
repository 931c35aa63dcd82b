"""Tabular classification: label order, centring, projection, split laws and
the fitted pipeline's accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.operators import sampling as SP
from tessera.plans import tabular as jobs


def test_simple_jobs_match_duckdb(spark, odd_dir):
    assert_same(jobs.rename_columns(spark, odd_dir), odd_dir, jobs.RENAME_COLUMNS_SQL)
    assert_same(jobs.index_labels(spark, odd_dir), odd_dir, jobs.INDEX_LABELS_SQL)
    assert_same(jobs.assemble_features(spark, odd_dir), odd_dir, jobs.ASSEMBLE_FEATURES_SQL)
    assert_same(jobs.center_features(spark, odd_dir), odd_dir, jobs.CENTER_FEATURES_SQL, digits=6)
    assert_same(jobs.train_test_split(spark, odd_dir), odd_dir, jobs.TRAIN_TEST_SPLIT_SQL)


def test_pca_matches_numpy_up_to_sign(spark, mid_dir):
    got = jobs.pca_project(spark, mid_dir).orderBy("specimen_id").collect()
    centered = jobs.center_features(spark, mid_dir).orderBy("specimen_id").collect()
    x = np.array([r.centered for r in centered])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    want = x @ vecs[:, order]
    have = np.array([r.pca for r in got])
    for j in range(3):
        sign = np.sign(have[:, j] @ want[:, j])
        np.testing.assert_allclose(sign * have[:, j], want[:, j], rtol=1e-6, atol=1e-9)
    variances = have.var(axis=0)
    assert variances[0] >= variances[1] >= variances[2]


def test_split_laws(spark):
    ids = spark.range(20000).withColumnRenamed("id", "specimen_id")
    a = SP.train_test_split(ids, "specimen_id", seed=1)
    share = a.agg(F.avg((F.col("part") == "test").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22
    again = SP.train_test_split(ids.repartition(7), "specimen_id", seed=1)
    assert a.exceptAll(again).count() == 0
    other = SP.train_test_split(ids, "specimen_id", seed=2)
    assert a.exceptAll(other).count() > 0


@pytest.fixture(scope="module")
def fitted(spark, mid_dir):
    return jobs.FittedJob(spark, mid_dir)


def test_centring_and_projection_fitted_on_training_rows(spark, fitted):
    train = fitted.rows.where(F.col("part") == "train")
    means = train.agg(*[F.avg(c) for c in jobs.SHORT_FEATURES]).first()
    scaler = fitted.model.stages[2]
    np.testing.assert_allclose(scaler.mean.toArray(), list(means), rtol=1e-12)


def test_component_choice(spark, mid_dir):
    found = jobs.forest_component_choice(spark, mid_dir).collect()
    rows = jobs.read_table(spark, mid_dir).dropna()
    assert [r.k for r in found] == [1, 2, 3, 4] and {r.n_scored for r in found} == {rows.count()}
    best = max(r.accuracy for r in found)
    assert [r.k for r in found if r.is_best] == [min(r.k for r in found if r.accuracy == best)]
    largest = max(r["count"] for r in rows.groupBy("species").count().collect()) / rows.count()
    assert min(r.accuracy for r in found) > largest and found[2].accuracy >= 0.85


def test_importance_of_measurements(spark, large_dir):
    rows = jobs.measurement_importance(spark, large_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4] and rows[0].measurement == "petal_length" and rows[0].importance >= 0.2
    whole = [r.accuracy_shuffled + r.importance for r in rows]
    assert min(whole) >= 0.85 and max(whole) - min(whole) < 1e-12
