"""Model evaluation over scored rows (``label`` and ``logits`` per row).

Accuracy, cross-entropy, the confusion matrix and per-class accuracy are
grouped aggregates with map-side partial sums; the confusion grid's empty cells
come from exploding the class range per model, not from a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scores import argmax, cross_entropy


def usable_scores(scored: DataFrame, key: str = "score_id") -> DataFrame:
    """Rows with a label and logits, copies of ``key`` once, with ``prediction``
    and per-row ``loss``."""
    rows = scored.where(F.col("label").isNotNull() & F.col("logits").isNotNull())
    scalars = [c for c in rows.columns if c != "logits"]
    # copies of a key are exact copies, so the per-row results are computed
    # before deduplicating and the score arrays never cross the shuffle
    per_row = rows.select(*scalars, argmax(F.col("logits")).alias("prediction"),
                          cross_entropy(F.col("logits"), F.col("label")).alias("loss"))
    return per_row.dropDuplicates([key])


def accuracy(rows: DataFrame, group: str = "model") -> DataFrame:
    """Per group: ``n``, ``accuracy`` (top-1) and ``error = 1 - accuracy``."""
    correct = (F.col("prediction") == F.col("label")).cast("double")
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy")).withColumn(
        "error", 1 - F.col("accuracy"))


def mean_cross_entropy(rows: DataFrame, group: str = "model") -> DataFrame:
    """Per group: ``n`` and the mean per-row loss."""
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"))


def evaluate(rows: DataFrame, group: str = "model") -> DataFrame:
    """Loss and accuracy in one pass per group."""
    correct = (F.col("prediction") == F.col("label")).cast("double")
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"),
                                   F.avg(correct).alias("accuracy"))


def _class_grid(groups: DataFrame, group: str, n_classes: int) -> DataFrame:
    classes = F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
    return groups.select(group).distinct().withColumn("label", classes).withColumn("prediction", classes)


def confusion_matrix(rows: DataFrame, group: str = "model", n_classes: int = 10) -> DataFrame:
    """Counts per (group, label, prediction) for both in ``0..n_classes-1``,
    empty cells included, and ``share``: the count over its true-class row
    total (null for a label with no rows)."""
    in_range = F.col("label").between(0, n_classes - 1) & F.col("prediction").between(0, n_classes - 1)
    counts = rows.where(in_range).groupBy(group, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cells = _class_grid(counts, group, n_classes).join(counts, [group, "label", "prediction"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    row_total = F.sum("n").over(Window.partitionBy(group, "label"))
    return cells.withColumn("share", F.try_divide(F.col("n").cast("double"), row_total.cast("double")))


def per_class_accuracy(rows: DataFrame, group: str = "model", n_classes: int = 10) -> DataFrame:
    """Per group and label ``0..n_classes-1``: rows with that label and the share
    predicted correctly (null when there are none)."""
    correct = (F.col("prediction") == F.col("label")).cast("double")
    stats = rows.groupBy(group, "label").agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"))
    known = F.when(F.col("label").between(0, n_classes - 1), F.struct("label", F.struct("n", "accuracy")))
    by_label = stats.groupBy(group).agg(F.map_from_entries(F.collect_list(known)).alias("known"))
    found = F.try_element_at("known", F.col("label"))
    return by_label.select(group, "known", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("label")).select(
        group, "label", F.coalesce(found["n"], F.lit(0)).cast("bigint").alias("n"), found["accuracy"].alias("accuracy"))


def leaderboard(per_model: DataFrame) -> DataFrame:
    """Rank models by accuracy (highest first), then lower loss, then name.

    The input holds one row per model, so the ranking window sees only that
    small table."""
    w = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("loss").asc_nulls_last(), F.col("model"))
    return per_model.withColumn("rank", F.row_number().over(w).cast("int"))


def compare_pairs(rows: DataFrame, item: str = "image_id", group: str = "model", key: str = "score_id") -> DataFrame:
    """Per pair of models, how they did on the items that both scored: ``model_a, model_b,
    n, n_both_right, n_only_a, n_only_b, n_both_wrong``.

    A model's latest score of an item counts.  Items on which the same models were right
    and wrong are counted together first, so pairs are made per such pattern and not per
    item, and scores are never joined to themselves."""
    right = F.max_by(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)), key).alias("right")
    latest = rows.groupBy(item, F.col(group).alias("model")).agg(right)
    patterns = latest.groupBy(item).agg(F.array_sort(F.collect_list(F.struct("model", "right"))).alias("models")) \
        .groupBy("models").agg(F.count(F.lit(1)).alias("items"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("pair.a.right"), F.col("pair.b.right")
    counts = {"n": F.lit(True), "n_both_right": a & b, "n_only_a": a & ~b, "n_only_b": b & ~a, "n_both_wrong": ~a & ~b}
    return patterns.select("items", F.explode(pairs).alias("pair")) \
        .groupBy(F.col("pair.a.model").alias("model_a"), F.col("pair.b.model").alias("model_b")) \
        .agg(*[F.sum(F.when(case, F.col("items")).otherwise(0)).alias(name) for name, case in counts.items()])


def calibration(rows: DataFrame, bands: int = 5, group: str = "model") -> DataFrame:
    """Per model and band of ``confidence``, equally wide from 0 to 1: rows, their mean
    confidence and how many of them are right."""
    band = F.least(F.floor(F.col("confidence") * bands), F.lit(bands - 1)).cast("int")
    return rows.groupBy(group, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
