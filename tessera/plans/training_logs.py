"""Jobs over the per-step training log ``run_metrics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import metrics as M
from tessera.session import table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "run_metrics")


def weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, phase and epoch: batch-size-weighted mean loss and accuracy."""
    return M.weighted_mean(_log(spark, tables_dir)).select("run_id", "phase", "epoch", "n", "loss", "accuracy")


def running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenth training step with its value and the running epoch mean."""
    return M.running_mean(_log(spark, tables_dir))


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the epoch whose model is kept."""
    return M.best_epoch(_log(spark, tables_dir))


def run_epoch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch, the learning-curve row."""
    return M.epoch_history(_log(spark, tables_dir))


# DuckDB statements stating the same results over ``run_metrics``.
_STEPS_SQL = """
WITH steps AS (SELECT DISTINCT ON (run_id, phase, epoch, step) * FROM run_metrics),
wm AS (
  SELECT run_id, phase, epoch, sum(n) AS n,
         sum(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN loss * n END)
           / sum(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN n END) AS loss,
         sum(accuracy * n) / nullif(sum(n), 0) AS accuracy
  FROM steps GROUP BY run_id, phase, epoch)
"""

WEIGHTED_MEAN_SQL = _STEPS_SQL + "SELECT run_id, phase, epoch, n, loss, accuracy FROM wm"

RUNNING_MEAN_SQL = _STEPS_SQL + """
, r AS (
  SELECT run_id, epoch, step, loss, accuracy,
    sum(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN loss * n END) OVER w
      / sum(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN n END) OVER w AS loss_avg,
    sum(accuracy * n) OVER w / nullif(sum(n) OVER w, 0) AS accuracy_avg
  FROM steps WHERE phase = 'train'
  WINDOW w AS (PARTITION BY run_id, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, epoch, step, loss, loss_avg, accuracy, accuracy_avg FROM r WHERE step % 10 = 0"""

BEST_EPOCH_SQL = _STEPS_SQL + """
SELECT run_id, arg_max(epoch, (accuracy, -epoch)) AS best_epoch, max(accuracy) AS best_accuracy
FROM wm WHERE phase = 'val' AND accuracy > 0 GROUP BY run_id"""

RUN_EPOCH_HISTORY_SQL = _STEPS_SQL + """
SELECT run_id, epoch,
  max(loss) FILTER (WHERE phase = 'train') AS train_loss,
  max(accuracy) FILTER (WHERE phase = 'train') AS train_accuracy,
  max(loss) FILTER (WHERE phase = 'val') AS val_loss,
  max(accuracy) FILTER (WHERE phase = 'val') AS val_accuracy
FROM wm GROUP BY run_id, epoch"""
