"""Training-log summaries over a per-step metric table
(``run_id, epoch, step, phase, n, loss, accuracy``).

Copies of a step are dropped by a deduplicating aggregate on the full step
key, and the sums are grouped aggregates with map-side partial sums, so a run
that holds a third of all rows is still spread over many tasks.  Running
means use range-partitioned running sums rather than a window per epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import running_sums

STEP_KEYS = ["run_id", "phase", "epoch", "step"]


def usable_loss(loss: Column) -> Column:
    """True for a loss that is neither null nor NaN."""
    return loss.isNotNull() & ~F.isnan(loss)


def _weighted(value: Column, weight: Column, keep: Column | None = None) -> tuple[Column, Column]:
    cond = F.lit(True) if keep is None else keep
    return F.sum(F.when(cond, value * weight)), F.sum(F.when(cond, weight))


def distinct_steps(log: DataFrame) -> DataFrame:
    """One row per logged step (copies of a step are exact copies)."""
    return log.dropDuplicates(STEP_KEYS)


def weighted_mean(log: DataFrame) -> DataFrame:
    """Per ``(run_id, phase, epoch)``: summed ``n`` and n-weighted means of
    ``loss`` (over usable losses only) and ``accuracy``; a zero weight gives null."""
    steps = distinct_steps(log)
    loss_num, loss_den = _weighted(F.col("loss"), F.col("n"), usable_loss(F.col("loss")))
    acc_num, acc_den = _weighted(F.col("accuracy"), F.col("n"))
    return steps.groupBy("run_id", "phase", "epoch").agg(
        F.sum("n").alias("n"),
        F.try_divide(loss_num, loss_den.cast("double")).alias("loss"),
        F.try_divide(acc_num, acc_den.cast("double")).alias("accuracy"),
    )


def running_mean(log: DataFrame, phase: str = "train", every: int = 10, chunk: int = 4096) -> DataFrame:
    """Per training step: its loss and accuracy and their running n-weighted
    means from step 0 of the same epoch, reported for steps divisible by
    ``every``.  Order is the logical step, never the logging time."""
    steps = distinct_steps(log.where(F.col("phase") == phase))
    ok = usable_loss(F.col("loss"))
    sums = running_sums(steps, ["run_id", "epoch"], "step", {
        "_loss_num": F.when(ok, F.col("loss") * F.col("n")),
        "_loss_den": F.when(ok, F.col("n")).cast("double"),
        "_acc_num": F.col("accuracy") * F.col("n"),
        "_acc_den": F.col("n").cast("double"),
    }, chunk)
    out = sums.select(
        "run_id", "epoch", "step", "loss",
        F.try_divide(F.col("_loss_num"), F.col("_loss_den")).alias("loss_avg"),
        "accuracy",
        F.try_divide(F.col("_acc_num"), F.col("_acc_den")).alias("accuracy_avg"),
    )
    return out.where(F.col("step") % every == 0)


def best_epoch(log: DataFrame, phase: str = "val") -> DataFrame:
    """Per run, the epoch with the highest validation accuracy strictly above
    0, the earliest on ties; runs never above 0 have no row."""
    per_epoch = weighted_mean(log.where(F.col("phase") == phase)).where(F.col("accuracy") > 0)
    best = F.max_by(F.struct("epoch", "accuracy"), F.struct(F.col("accuracy"), -F.col("epoch")))
    return per_epoch.groupBy("run_id").agg(best.alias("b")).select(
        "run_id", F.col("b.epoch").alias("best_epoch"), F.col("b.accuracy").alias("best_accuracy"))


def epoch_history(log: DataFrame) -> DataFrame:
    """Per run and epoch, training and validation loss and accuracy side by
    side, computed in one aggregation (no join of the two phases)."""
    steps = distinct_steps(log)
    cols = []
    for ph in ("train", "val"):
        in_phase = F.col("phase") == ph
        ok = in_phase & usable_loss(F.col("loss"))
        cols.append(F.try_divide(F.sum(F.when(ok, F.col("loss") * F.col("n"))),
                                 F.sum(F.when(ok, F.col("n"))).cast("double")).alias(f"{ph}_loss"))
        cols.append(F.try_divide(F.sum(F.when(in_phase, F.col("accuracy") * F.col("n"))),
                                 F.sum(F.when(in_phase, F.col("n"))).cast("double")).alias(f"{ph}_accuracy"))
    return steps.groupBy("run_id", "epoch").agg(*cols).select(
        "run_id", "epoch", "train_loss", "train_accuracy", "val_loss", "val_accuracy")
