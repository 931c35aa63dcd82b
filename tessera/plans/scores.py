"""Jobs over stored model scores ``scored_images``
(``score_id, model, image_id, split, label, logits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import argmax as argmax_expr
from tessera.functions.scores import softmax as softmax_expr
from tessera.operators import evaluation as E
from tessera.session import table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "scored_images")


def _rows(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    scored = _scores(spark, tables_dir)
    if split is not None:
        scored = scored.where(F.col("split") == split)
    return E.usable_scores(scored)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rows, top-1 accuracy and error rate."""
    return E.accuracy(_rows(spark, tables_dir)).select("model", "n", "accuracy", "error")


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rows and mean cross-entropy of the true class."""
    return E.mean_cross_entropy(_rows(spark, tables_dir)).select("model", "n", "loss")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, every (label, prediction) cell with its count and row share."""
    return E.confusion_matrix(_rows(spark, tables_dir)).select("model", "label", "prediction", "n", "share")


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and true class, rows and the share predicted correctly."""
    return E.per_class_accuracy(_rows(spark, tables_dir))


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, loss and accuracy over the held-out split."""
    return E.evaluate(_rows(spark, tables_dir, "test")).select("model", "n", "loss", "accuracy")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by held-out accuracy, then loss, then name."""
    return E.leaderboard(E.evaluate(_rows(spark, tables_dir, "test"))).select(
        "model", "n", "loss", "accuracy", "rank")


def model_pair_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of models, on how many held-out images both, one or none was right."""
    return E.compare_pairs(_rows(spark, tables_dir, "test"))


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each model is right on held-out images, by how sure it says it is."""
    scored = _scores(spark, tables_dir).where("split = 'test' and label is not null and logits is not null")
    rows = scored.select("score_id", "model", "label", argmax_expr(F.col("logits")).alias("prediction"),
                         F.array_max(softmax_expr(F.col("logits"))).alias("confidence")).dropDuplicates(["score_id"])
    return E.calibration(rows)


def argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct score row, the first index of the largest logit.  Copies
    are exact, so the index is taken first and only scalars are shuffled to
    drop them."""
    return _scores(spark, tables_dir).select(
        "score_id", argmax_expr(F.col("logits")).alias("prediction")).dropDuplicates(["score_id"])


def softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct score row, the class probabilities (only the id and the
    scores cross the shuffle that drops copies)."""
    return _scores(spark, tables_dir).select("score_id", "logits").dropDuplicates(["score_id"]).select(
        "score_id", softmax_expr(F.col("logits")).alias("probs"))


# DuckDB statements stating the same results over ``scored_images``.
_ROWS_SQL = """
WITH rows AS (
  SELECT *, list_position(logits, list_max(logits)) - 1 AS prediction,
         list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[label + 1] AS loss
  FROM (SELECT DISTINCT ON (score_id) * FROM scored_images WHERE label IS NOT NULL AND logits IS NOT NULL))
"""

ACCURACY_SQL = _ROWS_SQL + """
SELECT model, count(*) AS n, avg((prediction = label)::DOUBLE) AS accuracy,
       1 - avg((prediction = label)::DOUBLE) AS error FROM rows GROUP BY model"""

CROSS_ENTROPY_SQL = _ROWS_SQL + "SELECT model, count(*) AS n, avg(loss) AS loss FROM rows GROUP BY model"

EVALUATE_SQL = _ROWS_SQL + """
SELECT model, count(*) AS n, avg(loss) AS loss, avg((prediction = label)::DOUBLE) AS accuracy
FROM rows WHERE split = 'test' GROUP BY model"""

LEADERBOARD_SQL = _ROWS_SQL + """
, e AS (SELECT model, count(*) AS n, avg(loss) AS loss, avg((prediction = label)::DOUBLE) AS accuracy
        FROM rows WHERE split = 'test' GROUP BY model)
SELECT model, n, loss, accuracy, row_number() OVER (ORDER BY accuracy DESC, loss ASC, model) AS rank FROM e"""

CONFUSION_MATRIX_SQL = _ROWS_SQL + """
, grid AS (SELECT m.model, l.label, p.prediction FROM (SELECT DISTINCT model FROM rows) m,
           range(10) l(label), range(10) p(prediction)),
c AS (SELECT model, label, prediction, count(*) AS n FROM rows
      WHERE label BETWEEN 0 AND 9 AND prediction BETWEEN 0 AND 9 GROUP BY ALL),
cells AS (SELECT g.model, g.label::INTEGER AS label, g.prediction::INTEGER AS prediction, coalesce(c.n, 0) AS n
          FROM grid g LEFT JOIN c USING (model, label, prediction))
SELECT model, label, prediction, n,
       n::DOUBLE / nullif(sum(n) OVER (PARTITION BY model, label), 0) AS share FROM cells"""

PER_CLASS_ACCURACY_SQL = _ROWS_SQL + """
, grid AS (SELECT m.model, l.label FROM (SELECT DISTINCT model FROM rows) m, range(10) l(label)),
s AS (SELECT model, label, count(*) AS n, avg((prediction = label)::DOUBLE) AS accuracy FROM rows GROUP BY ALL)
SELECT g.model, g.label::INTEGER AS label, coalesce(s.n, 0) AS n, s.accuracy
FROM grid g LEFT JOIN s USING (model, label)"""

ARGMAX_SQL = """
SELECT score_id, (list_position(logits, list_max(logits)) - 1)::INTEGER AS prediction
FROM (SELECT DISTINCT ON (score_id) * FROM scored_images)"""

SOFTMAX_SQL = """
SELECT score_id, list_transform(logits, lambda x: exp(x - list_max(logits))
         / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs
FROM (SELECT DISTINCT ON (score_id) * FROM scored_images)"""

MODEL_PAIR_COMPARISON_SQL = _ROWS_SQL + """
, l AS (SELECT image_id, model, arg_max(prediction = label, score_id) AS hit FROM rows WHERE split = 'test' GROUP BY ALL)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, count(*) FILTER (a.hit AND b.hit) AS n_both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a, count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS n_both_wrong
FROM l a JOIN l b ON a.image_id = b.image_id AND a.model < b.model GROUP BY ALL"""

MODEL_CALIBRATION_SQL = _ROWS_SQL + """
, c AS (SELECT *, 1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS confidence
        FROM rows WHERE split = 'test')
SELECT model, least(floor(confidence * 5), 4)::INTEGER AS band, count(*) AS n, avg(confidence) AS mean_confidence,
       avg((prediction = label)::DOUBLE) AS accuracy FROM c GROUP BY ALL"""
