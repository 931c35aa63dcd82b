"""Network jobs: the dense digit network (SGD, then Adam), the small
convolutional photo network with per-epoch validation, weights tables and
held-out evaluation.

Digit jobs take the table folder; photo jobs take the folder holding the
``dataset/<split>/<class>/<file>`` tree.  Weights tables are written under a
new folder in the shared checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import argmax, cross_entropy
from tessera.operators import evaluation as E
from tessera.operators import images as IM
from tessera.operators import networks as N
from tessera.operators import training as T
from tessera.plans import images as image_jobs
from tessera.session import new_work_dir
from tessera.sources.images import list_image_folder

log = logging.getLogger(__name__)

MLP_SEED = 1
CNN_SEED = 1
SGD = N.Optimizer("sgd", rate=0.01)
ADAM = N.Optimizer("adam", rate=0.001)
#: Copies of the photo network compute in single precision, as is usual for convolutions.
CNN_NUMBERS = np.float32
CNN_SGD = N.Optimizer("sgd", rate=0.005, momentum=0.9, weight_decay=0.0005)
HISTORY_SCHEMA = "epoch int, train_loss double, train_accuracy double"


# ---------------------------------------------------------------- inputs

def digit_examples(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Distinct, well-shaped 28x28 digit images of one split as network input:
    each pixel column scaled to unit length, flattened row-major (``x``)."""
    good, _ = image_jobs.well_shaped_digits(spark, tables_dir)
    images = good.where((F.col("split") == split) & (F.col("height") == 28) & (F.col("width") == 28))
    return IM.grey_bytes_to_unit_columns(images.select(F.col("image_id").alias("id"), "label", "height", "width", "pixels")) \
        .select("id", "label", F.col("pixels").alias("x"))


def photo_examples(tensors: DataFrame, split: str) -> DataFrame:
    """Photos of one split as channel-first RGB values in [0, 1] (``x``)."""
    return tensors.where(F.col("split") == split).select("id", "label", F.col("pixels").alias("x"))


def held_out_photos(tensors: DataFrame) -> DataFrame:
    """The photos to validate with, dealt out to all tasks: in a stored table they fill a few files only."""
    return photo_examples(tensors, "test").repartition(4 * tensors.sparkSession.sparkContext.defaultParallelism)


def photo_network(tensors: DataFrame) -> N.NetSpec:
    """The convolutional network for the size that all photos have.

    Photos of several sizes raise an error: none is left out or resized."""
    sizes = tensors.select("height", "width").distinct().limit(2).collect()
    if len(sizes) > 1:
        raise ValueError(f"photos must have one size to train on, but some are {sizes[0].height}x{sizes[0].width} "
                         f"and some {sizes[1].height}x{sizes[1].width} (height x width)")
    return replace(N.PHOTO_CNN, input_shape=(3, *sizes[0])) if sizes else N.PHOTO_CNN


def _history(spark: SparkSession, history: list[T.EpochResult]) -> DataFrame:
    return spark.createDataFrame([(h.epoch, float(h.loss), float(h.accuracy)) for h in history], HISTORY_SCHEMA)


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or new_work_dir(spark, purpose)


# ---------------------------------------------------------------- digit network

def stored_examples(spark: SparkSession, examples: DataFrame, out: str) -> DataFrame:
    """Write prepared network input once under ``out`` and read it back, so
    that several stages of a job train or score from the stored table
    instead of preparing the images again."""
    examples.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def fit_digit_network(spark: SparkSession, tables_dir: str, optimizer: N.Optimizer = SGD, epochs: int = 10,
                      params: N.Params | None = None, seed: int = MLP_SEED, examples: DataFrame | None = None
                      ) -> tuple[N.Params, list[T.EpochResult]]:
    """Train the dense network on the training digits (or on ``examples``
    prepared beforehand)."""
    trainer = T.NetworkTrainer(spark, N.DIGIT_MLP, seed)
    train = examples if examples is not None else digit_examples(spark, tables_dir, "train")
    return trainer.fit(train, optimizer, epochs, params)


def train_mlp(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten SGD epochs of the dense network; the weights are written to
    ``<out>/weights``.  Returns the per-epoch training loss and accuracy."""
    params, history = fit_digit_network(spark, tables_dir)
    T.save_weights(spark, params, f"{_out(spark, out_dir, 'mlp')}/weights")
    return _history(spark, history)


def continue_training(spark: SparkSession, tables_dir: str, weights: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Ten Adam epochs from the weights table ``weights`` (trained by
    :func:`train_mlp` first when not given), with a fresh optimiser state."""
    out = _out(spark, out_dir, "mlp-adam")
    train = stored_examples(spark, digit_examples(spark, tables_dir, "train"), f"{out}/train_examples")
    if weights is None:
        params, _ = fit_digit_network(spark, tables_dir, examples=train)
    else:
        params = T.load_weights(spark, weights)
    params, history = fit_digit_network(spark, tables_dir, ADAM, 10, params, examples=train)
    T.save_weights(spark, params, f"{out}/weights")
    return _history(spark, history)


def _digit_weights(spark: SparkSession, tables_dir: str, weights: str | None) -> str:
    """A weights table path: ``weights`` or the SGD stage trained and saved now."""
    if weights is not None:
        return weights
    path = f"{new_work_dir(spark, 'mlp')}/weights"
    T.save_weights(spark, fit_digit_network(spark, tables_dir)[0], path)
    return path


def score_digits(spark: SparkSession, tables_dir: str, params: N.Params, split: str = "test") -> DataFrame:
    """``id, label, scores, prediction``: softmax outputs of the dense network."""
    scored = T.score(spark, digit_examples(spark, tables_dir, split), N.DIGIT_MLP, params, probabilities=True)
    return scored.withColumn("prediction", argmax(F.col("scores")))


def save_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the SGD stage, write its weights table, read it back and check
    that it scores the digit images exactly as the model did before."""
    params, _ = fit_digit_network(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'mlp')}/weights"
    T.save_weights(spark, params, path)
    reloaded = T.load_weights(spark, path)
    before = score_digits(spark, tables_dir, params).select("id", F.col("scores").alias("a"))
    after = score_digits(spark, tables_dir, reloaded).select("id", F.col("scores").alias("b"))
    worst = before.join(after, "id").select(F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y))).alias("d")) \
        .agg(F.max("d")).first()[0]
    if worst is not None and worst > 1e-12:
        raise RuntimeError(f"reloaded weights score differently by {worst}")
    return spark.read.parquet(path).select("name", "shape", "weights")


def score_images(spark: SparkSession, tables_dir: str, weights: str | None = None) -> DataFrame:
    """Held-out digit images scored by a saved weights table."""
    params = T.load_weights(spark, _digit_weights(spark, tables_dir, weights))
    return score_digits(spark, tables_dir, params)


def _scored_digits(spark: SparkSession, examples: DataFrame, params: N.Params) -> DataFrame:
    """``label, loss, correct`` per image, from the raw class scores."""
    scored = T.score(spark, examples, N.DIGIT_MLP, params, probabilities=False)
    return scored.select("label", cross_entropy(F.col("scores"), F.col("label")).alias("loss"),
                         (argmax(F.col("scores")) == F.col("label")).cast("double").alias("correct"))


def evaluate_saved_network(spark: SparkSession, tables_dir: str, weights: str | None = None) -> DataFrame:
    """Per true label and over all labels (label null): images, mean
    cross-entropy and accuracy of a saved network on the held-out split."""
    params = T.load_weights(spark, _digit_weights(spark, tables_dir, weights))
    rows = _scored_digits(spark, digit_examples(spark, tables_dir, "test"), params)
    # one aggregation gives both the per-label rows and the total (label null)
    rolled = rows.rollup("label").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"),
                                      F.avg("correct").alias("accuracy"))
    keys = spark.range(10).select(F.col("id").cast("int").alias("label")).unionByName(
        spark.createDataFrame([(None,)], "label int"))
    joined = keys.join(rolled, keys["label"].eqNullSafe(rolled["label"]), "left")
    return joined.select(keys["label"], F.coalesce(rolled["n"], F.lit(0)).cast("bigint").alias("n"),
                         rolled["loss"], rolled["accuracy"])


def digit_mlp_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole digit job: SGD stage, then Adam stage from its weights; after
    each, the held-out loss and accuracy.  Both stages' weights are saved."""
    out = _out(spark, out_dir, "digit-mlp")
    train = stored_examples(spark, digit_examples(spark, tables_dir, "train"), f"{out}/train_examples")
    test = stored_examples(spark, digit_examples(spark, tables_dir, "test"), f"{out}/test_examples")
    results = []
    params = None
    for stage, optimizer in (("sgd", SGD), ("adam", ADAM)):
        params, _ = fit_digit_network(spark, tables_dir, optimizer, 10, params, examples=train)
        T.save_weights(spark, params, f"{out}/{stage}/weights")
        m = _scored_digits(spark, test, params).agg(
            F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"), F.avg("correct").alias("acc")).first()
        results.append((stage, int(m["n"]), m["loss"], m["acc"]))
    return spark.createDataFrame(results, "stage string, n_test bigint, loss double, accuracy double")


# ---------------------------------------------------------------- photo network

#: From these epochs on, the photo network's rate is multiplied by these factors.
CNN_MILESTONES = ((7, 0.1), (9, 0.01))


def train_cnn(spark: SparkSession, base: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """Five momentum-SGD epochs of the convolutional network on the training
    photos; weights written to ``<out>/weights``."""
    out = _out(spark, out_dir, "cnn")
    tensors = stored_examples(spark, image_jobs.photo_tensors(spark, base, ["train"]), f"{out}/tensors")
    trainer = T.NetworkTrainer(spark, photo_network(tensors), CNN_SEED, copy_numbers=CNN_NUMBERS)
    params, history = trainer.fit(photo_examples(tensors, "train"), CNN_SGD, epochs, milestones=CNN_MILESTONES)
    T.save_weights(spark, params, f"{out}/weights")
    return _history(spark, history)


def _validated_fit(spark: SparkSession, tensors: DataFrame, out: str, epochs: int) -> DataFrame:
    """Train, score the held-out photos after every epoch, keep the best
    epoch's weights and confusion matrix; returns the full history."""
    network = photo_network(tensors)
    trainer = T.NetworkTrainer(spark, network, CNN_SEED, copy_numbers=CNN_NUMBERS)
    val = held_out_photos(tensors).persist()
    rows: list[tuple] = []
    best = {"acc": None, "epoch": None, "params": None}

    def after_epoch(e: int, params: N.Params, res: T.EpochResult) -> None:
        scored = T.score(spark, val, network, params, probabilities=False)
        m = scored.agg(F.avg(cross_entropy(F.col("scores"), F.col("label"))).alias("loss"),
                       F.avg((argmax(F.col("scores")) == F.col("label")).cast("double")).alias("acc")).first()
        acc = m["acc"] if m["acc"] is not None else 0.0
        rows.append((e, float(res.loss), m["loss"], acc))
        if best["epoch"] is None or (acc > 0 and (best["acc"] <= 0 or acc > best["acc"])):
            best.update(acc=acc, epoch=e, params={k: v.copy() for k, v in params.items()})

    try:
        trainer.fit(photo_examples(tensors, "train"), CNN_SGD, epochs, milestones=CNN_MILESTONES,
                    after_epoch=after_epoch)
        T.save_weights(spark, best["params"], f"{out}/best/weights")
        T.score(spark, val, network, best["params"], probabilities=False).select(
            F.lit("best").alias("model"), "label", argmax(F.col("scores")).alias("prediction")).write.mode(
            "errorifexists").parquet(f"{out}/best/predictions")
        scored = spark.read.parquet(f"{out}/best/predictions")
        E.confusion_matrix(scored, n_classes=N.PHOTO_CNN.classes).write.mode("errorifexists").parquet(
            f"{out}/best/confusion_matrix")
        E.per_class_accuracy(scored, n_classes=N.PHOTO_CNN.classes).write.mode("errorifexists").parquet(
            f"{out}/best/per_class_accuracy")
    finally:
        val.unpersist()
    history = [(e, tl, vl, va, e == best["epoch"]) for e, tl, vl, va in rows]
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_accuracy double, "
                                          "is_best boolean")


def fit_with_validation(spark: SparkSession, base: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """Per epoch: training loss, held-out loss and accuracy, and whether it is
    the kept (best) epoch."""
    out = _out(spark, out_dir, "cnn-validated")
    tensors = stored_examples(spark, image_jobs.photo_tensors(spark, base), f"{out}/tensors")
    return _validated_fit(spark, tensors, out, epochs)


def photo_cnn_training(spark: SparkSession, base: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """Whole photo job: read the class folders, train with validation, save
    the best epoch's weights and confusion matrix.  The number of files that
    did not decode is logged.

    The photos are decoded once: their tensors are stored under
    ``<out>/tensors``, and both the report and the training read them."""
    out = _out(spark, out_dir, "photo-cnn")
    files = list_image_folder(spark, base, image_jobs.PHOTO_ROOTS)
    tensors = stored_examples(spark, image_jobs.photo_tensors(spark, base), f"{out}/tensors")
    log.warning("image files that did not decode: %d", files.count() - tensors.count())
    hist = _validated_fit(spark, tensors, out, epochs)
    return hist.select("epoch", "val_loss", "val_accuracy", "is_best")


def tensor_names(network: N.NetSpec) -> dict[str, str]:
    """The name that each parameter of a photo network has in published weights tables,
    such as ``conv1.weight`` or ``fc3.bias``."""
    layers, parts = {"c": "conv", "f": "fc"}, {"w": "weight", "b": "bias"}
    return {name: f"{layers[name[0]]}{int(name[1:-2]) + 1}.{parts[name[-1]]}" for name in network.param_shapes()}


def publish_photo_network(spark: SparkSession, base: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """Train the photo network, write the best epoch's weights as a table for other jobs
    (``<out>/published``), read it back and check that it scores every held-out photo as
    the model did before.  Returns ``name, shape, weights``."""
    out = _out(spark, out_dir, "photo-network")
    photo_cnn_training(spark, base, out, epochs)
    tensors = spark.read.parquet(f"{out}/tensors")
    network = photo_network(tensors)
    names = tensor_names(network)
    params = T.load_weights(spark, f"{out}/best/weights")
    T.save_weights(spark, {names[name]: values for name, values in params.items()}, f"{out}/published")
    published = T.load_weights(spark, f"{out}/published")
    held_out = held_out_photos(tensors)
    before, after = (T.score(spark, held_out, network, p, probabilities=False).select("id", "scores")
                     for p in (params, {name: published[names[name]] for name in names}))
    both = before.join(after.withColumnRenamed("scores", "again"), "id")
    changed = both.where(F.exists(F.zip_with("scores", "again", lambda a, b: F.abs(a - b)), lambda d: d > 1e-12)).count()
    if changed:
        raise RuntimeError(f"reloaded weights score {changed} photos differently")
    return spark.read.parquet(f"{out}/published").select("name", "shape", "weights")


def weights_close(a: N.Params, b: N.Params) -> float:
    """Largest absolute difference between two parameter sets."""
    return max(float(np.max(np.abs(a[k] - b[k]))) for k in a)
