"""Positional previews and epoch batch numbering over the grey image table
``digit_images`` (``image_id, split, label, height, width, pixels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sampling as SP
from tessera.session import table

BATCH_SEED = 11


def _distinct_images(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Digit images once each, with only ``columns`` (copies are exact)."""
    return table(spark, tables_dir, "digit_images").select(*columns).dropDuplicates(["image_id"])


def preview(spark: SparkSession, tables_dir: str, offset: int = 0, n: int = 5) -> DataFrame:
    """Distinct images at positions ``offset .. offset+n-1`` by image id."""
    ids = SP.preview(_distinct_images(spark, tables_dir, ["image_id"]), "image_id", offset, n)
    # at most offset + n ids: a bounded table, so it is broadcast to pick the rows
    picked = table(spark, tables_dir, "digit_images").join(F.broadcast(ids), "image_id")
    return picked.select("image_id", "split", "label", "pixels").dropDuplicates(["image_id"])


def assign_batches(spark: SparkSession, tables_dir: str, epoch: int = 0, seed: int = BATCH_SEED,
                   batch_size: int = 32) -> DataFrame:
    """Batch numbers of every distinct image for one epoch: training images in
    an order reshuffled per epoch, test images in id order."""
    images = _distinct_images(spark, tables_dir, ["image_id", "split"])
    return SP.assign_batches(images, "image_id", "split", epoch, seed, batch_size, "train")


# DuckDB statements stating the same results over ``digit_images``.
PREVIEW_SQL = """
SELECT image_id, split, label, pixels FROM (SELECT DISTINCT ON (image_id) * FROM digit_images)
ORDER BY image_id LIMIT 5"""
