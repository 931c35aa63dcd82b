"""Training-log summaries and score evaluation: fixed cases and DuckDB cross-checks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.functions import scores as S
from tessera.operators import evaluation as E
from tessera.operators import metrics as M
from tessera.plans import scores as score_jobs
from tessera.plans import training_logs as log_jobs

# the training-log rows below are made up for the tests
LOG_SCHEMA = "run_id string, epoch int, step int, phase string, n bigint, loss double, accuracy double"


def test_running_mean_small(spark):
    rows = [("r", 0, 0, "train", 32, 1.0, 0.5), ("r", 0, 1, "train", 32, float("nan"), 0.75),
            ("r", 0, 2, "train", 16, None, 1.0), ("r", 0, 2, "train", 16, None, 1.0)]
    for s in range(3, 11):
        rows.append(("r", 0, s, "train", 32, 2.0, 1.0))
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.step: r for r in M.running_mean(df).collect()}
    assert sorted(got) == [0, 10]
    assert got[0].accuracy_avg == 0.5 and got[0].loss_avg == 1.0
    # steps 0..10: accuracies 0.5, 0.75, 1.0 (n=16) then eight 1.0 at n=32
    num = 0.5 * 32 + 0.75 * 32 + 16 + 8 * 32
    assert math.isclose(got[10].accuracy_avg, num / (32 * 10 + 16))
    assert math.isclose(got[10].loss_avg, (32 + 8 * 64) / (32 * 9))


def test_weighted_mean_three_batches(spark):
    df = spark.createDataFrame([("r", 0, 0, "val", 32, 0.1, 0.5), ("r", 0, 1, "val", 32, 0.1, 0.75),
                                ("r", 0, 2, "val", 16, 0.1, 1.0)], LOG_SCHEMA)
    row = M.weighted_mean(df).first()
    assert row.n == 80 and math.isclose(row.accuracy, 0.7)


def test_best_epoch_rules(spark):
    rows = [("a", 0, 0, "val", 10, 1.0, 0.5), ("a", 1, 0, "val", 10, 1.0, 0.9), ("a", 2, 0, "val", 10, 1.0, 0.9),
            ("z", 0, 0, "val", 10, 1.0, 0.0), ("z", 1, 0, "val", 10, 1.0, 0.0)]
    got = {r.run_id: (r.best_epoch, r.best_accuracy) for r in M.best_epoch(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {"a": (1, 0.9)}


def test_score_functions(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0], 0), ([1.0, 3.0, 3.0], 2), ([1000.0, 0.0, 0.0], 1)],
                               "logits array<double>, label int")
    rows = df.select(S.argmax(F.col("logits")).alias("p"), S.cross_entropy(F.col("logits"), F.col("label")).alias("l"),
                     S.softmax(F.col("logits")).alias("s")).collect()
    assert [r.p for r in rows] == [0, 1, 0]
    assert [round(r.l, 6) for r in rows] == [1.098612, 0.758624, 1000.0]
    assert all(abs(sum(r.s) - 1) < 1e-12 for r in rows)
    bad = spark.createDataFrame([([1.0, 2.0], 5)], "logits array<double>, label int")
    with pytest.raises(Exception):
        bad.select(S.cross_entropy(F.col("logits"), F.col("label"))).collect()


def test_confusion_counts_and_shares(spark):
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] + [(1, 1)]
    df = spark.createDataFrame([("m", l, p) for l, p in rows], "model string, label int, prediction int")
    got = {(r.label, r.prediction): (r.n, r.share) for r in E.confusion_matrix(df, n_classes=2).collect()}
    assert got == {(0, 0): (3, 0.75), (0, 1): (1, 0.25), (1, 0): (1, 0.5), (1, 1): (1, 0.5)}
    three = {(r.label, r.prediction): (r.n, r.share) for r in E.confusion_matrix(df, n_classes=3).collect()}
    assert three[(2, 2)] == (0, None) and three[(0, 2)] == (0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_duckdb(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(log_jobs.weighted_mean(spark, d), d, log_jobs.WEIGHTED_MEAN_SQL)
    assert_same(log_jobs.running_mean(spark, d), d, log_jobs.RUNNING_MEAN_SQL)
    assert_same(log_jobs.best_epoch(spark, d), d, log_jobs.BEST_EPOCH_SQL)
    assert_same(log_jobs.run_epoch_history(spark, d), d, log_jobs.RUN_EPOCH_HISTORY_SQL)
    assert_same(score_jobs.accuracy(spark, d), d, score_jobs.ACCURACY_SQL)
    assert_same(score_jobs.cross_entropy(spark, d), d, score_jobs.CROSS_ENTROPY_SQL)
    assert_same(score_jobs.evaluate(spark, d), d, score_jobs.EVALUATE_SQL)
    assert_same(score_jobs.model_leaderboard(spark, d), d, score_jobs.LEADERBOARD_SQL)
    assert_same(score_jobs.confusion_matrix(spark, d), d, score_jobs.CONFUSION_MATRIX_SQL)
    assert_same(score_jobs.per_class_accuracy(spark, d), d, score_jobs.PER_CLASS_ACCURACY_SQL)
    assert_same(score_jobs.argmax(spark, d), d, score_jobs.ARGMAX_SQL)
    assert_same(score_jobs.softmax(spark, d), d, score_jobs.SOFTMAX_SQL)


def test_pair_comparison_and_calibration_match_duckdb(spark, odd_dir, mid_dir):
    for tables in (odd_dir, mid_dir):
        assert_same(score_jobs.model_pair_comparison(spark, tables), tables, score_jobs.MODEL_PAIR_COMPARISON_SQL)
        assert_same(score_jobs.model_calibration(spark, tables), tables, score_jobs.MODEL_CALIBRATION_SQL)


def test_pairs_of_models_share_images(spark):
    rows = [(1, "a", 1, 0, 0), (2, "b", 1, 0, 0), (3, "b", 1, 0, 1), (4, "c", 1, 0, 0), (5, "a", 2, 1, 0), (6, "c", 2, 1, 1), (7, "B", 3, 1, 1)]
    scored = spark.createDataFrame(rows, "score_id long, model string, image_id long, label int, prediction int")
    got = {tuple(r) for r in E.compare_pairs(scored).collect()}
    assert got == {("a", "b", 1, 0, 1, 0, 0), ("a", "c", 2, 1, 0, 1, 0), ("b", "c", 1, 0, 0, 1, 0)}
