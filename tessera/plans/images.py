"""Image jobs: the stored grey digit set ``digit_images`` and folders of
colour photo files laid out as ``<base>/dataset/<split>/<class>/<file>``.

Digit jobs take the table folder; photo jobs take the folder that holds the
``dataset`` tree.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as IM
from tessera.session import new_work_dir, table
from tessera.sources import images as image_io

log = logging.getLogger(__name__)

PHOTO_ROOTS = ("dataset/train", "dataset/test")
AUGMENT_SEED = 5


# ---------------------------------------------------------------- grey digits

def well_shaped_digits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct digit images split into (well shaped, wrong pixel count)."""
    raw = table(spark, tables_dir, "digit_images").dropDuplicates(["image_id"])
    good = F.octet_length("pixels") == F.col("height") * F.col("width")
    return raw.where(good), raw.where(~good)


def digit_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and label of the digit set: distinct well-shaped images,
    distinct images with a wrong pixel count, and extra copies of rows, to
    check the set before training.  One aggregate on the image id, then one
    on (split, label)."""
    raw = table(spark, tables_dir, "digit_images")
    good = F.octet_length("pixels") == F.col("height") * F.col("width")
    per_image = raw.groupBy("image_id").agg(F.first("split").alias("split"), F.first("label").alias("label"),
                                            F.first(good).alias("good"), F.count(F.lit(1)).alias("copies"))
    return per_image.groupBy("split", "label").agg(
        F.count(F.when(F.col("good"), 1)).alias("n_images"),
        F.count(F.when(~F.col("good"), 1)).alias("n_bad"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_copies"))


def digit_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tensor table of the distinct, well-shaped digit images (not stored)."""
    good, _ = well_shaped_digits(spark, tables_dir)
    return IM.grey_bytes_to_tensor(good.select(
        F.col("image_id").alias("id"), "split", "label", F.lit(1).alias("channels"), "height", "width", "pixels"))


def read_tensors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the digit set as a tensor table partitioned by split, with rows of
    the wrong pixel count written to ``<out>/quarantine``; returns the stored
    table."""
    out = out_dir or new_work_dir(spark, "digit-tensors")
    _, bad = well_shaped_digits(spark, tables_dir)
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    digit_tensors(spark, tables_dir).write.mode("errorifexists").partitionBy("split").parquet(f"{out}/tensors")
    return spark.read.parquet(f"{out}/tensors").select(
        "id", "split", "label", "channels", "height", "width", "pixels")


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit images with every pixel column scaled to unit length."""
    return IM.l2_normalize_columns(digit_tensors(spark, tables_dir)).select(
        "id", "label", "height", "width", "pixels")


def flatten_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit images as flat row-major vectors of byte values."""
    return IM.flatten_image(digit_tensors(spark, tables_dir))


# ---------------------------------------------------------------- colour photo folders

def image_folder(spark: SparkSession, base: str) -> image_io.ImageFolder:
    return image_io.read_image_folder(spark, base, PHOTO_ROOTS)


def read_image_folder(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every decodable image with its split, class folder and label.

    The images are decoded once: their description (no pixels) is written to
    ``<out>/images`` and the number of files that did not decode is the file
    count minus that table's row count, logged as a report."""
    folder = image_folder(spark, base)
    out = f"{out_dir or new_work_dir(spark, 'image-folder')}/images"
    folder.images.select("path", "split", "class_name", "label", "height", "width", "channels").write.mode(
        "errorifexists").parquet(out)
    images = spark.read.parquet(out)
    n_bad = folder.files.count() - images.count()
    log.warning("image files that did not decode: %d", n_bad)
    return images


def photo_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per split and class folder: decodable images and other files.

    Both counts are grouped aggregates of one row per file; only the two
    per-class tables are joined."""
    folder = image_folder(spark, base)
    files = folder.files.groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n_files"))
    good = folder.images.groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n_images"))
    return (files.join(good, ["split", "class_name"], "left").join(folder.classes, ["split", "class_name"])
            .select("split", "class_name", "label", F.coalesce("n_images", F.lit(0)).alias("n_images"),
                    (F.col("n_files") - F.coalesce("n_images", F.lit(0))).alias("n_bad")))


def photo_tensors(spark: SparkSession, base: str, splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Channel-first RGB tensors of every decodable photo, with ``split``; the
    files of other splits are not read."""
    def of(split: str) -> DataFrame:
        return IM.to_tensor(image_io.read_image_folder(spark, base, [f"dataset/{split}"]).images) \
            .withColumn("split", F.lit(split))

    return reduce(DataFrame.unionByName, map(of, splits))


def to_tensor(spark: SparkSession, base: str) -> DataFrame:
    """Decodable photos as channel-first RGB values in [0, 1]."""
    return IM.to_tensor(image_folder(spark, base).images)


def denormalize(spark: SparkSession, base: str, undo: bool = False) -> DataFrame:
    """Photo tensors reordered to channel-last."""
    return IM.to_channel_last(to_tensor(spark, base), undo=undo)


def normalize_channels(spark: SparkSession, base: str) -> DataFrame:
    """Photo tensors standardised per colour channel."""
    return IM.normalize_channels(to_tensor(spark, base)).select("id", "pixels")


def random_flip(spark: SparkSession, base: str, seed: int = AUGMENT_SEED, epoch: int = 0) -> DataFrame:
    """Photo tensors mirrored left to right at random."""
    return IM.random_flip(to_tensor(spark, base), seed, epoch).select("id", "flipped", "pixels")


def random_crop(spark: SparkSession, base: str, seed: int = AUGMENT_SEED, epoch: int = 0,
                padding: int = 4) -> DataFrame:
    """Photo tensors padded with zeros and cropped at a random place."""
    return IM.random_crop(to_tensor(spark, base), seed, epoch, padding).select("id", "top", "left", "pixels")


def gaussian_blur(spark: SparkSession, base: str, seed: int = AUGMENT_SEED, epoch: int = 0) -> DataFrame:
    """Photo tensors blurred with a randomly wide 5x5 Gaussian."""
    return IM.gaussian_blur(to_tensor(spark, base), seed, epoch).select("id", "sigma", "pixels")


def color_jitter(spark: SparkSession, base: str, seed: int = AUGMENT_SEED, epoch: int = 0) -> DataFrame:
    """Photo tensors with random brightness, contrast, saturation and hue."""
    return IM.color_jitter(to_tensor(spark, base), seed, epoch)


# DuckDB statements stating the same results over ``digit_images``.
_DIGITS_SQL = """
WITH d AS (SELECT DISTINCT ON (image_id) image_id AS id, label, height, width,
                  list_transform(range(0, octet_length(pixels)),
                                 lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER::DOUBLE) AS p
           FROM digit_images WHERE octet_length(pixels) = height * width)
"""

FLATTEN_IMAGE_SQL = _DIGITS_SQL + "SELECT id, label, p AS vector FROM d"

L2_NORMALIZE_SQL = _DIGITS_SQL + """
, n AS (SELECT *, list_transform(range(0, width),
                    lambda x: sqrt(list_sum(list_transform(range(0, height), lambda y: p[y * width + x + 1] ^ 2)))) AS norms
        FROM d)
SELECT id, label, height, width,
       list_transform(range(0, height * width),
                      lambda i: CASE WHEN norms[i % width + 1] > 0 THEN p[i + 1] / norms[i % width + 1] ELSE 0.0 END)
         AS pixels
FROM n"""

DIGIT_CLASS_BALANCE_SQL = """
WITH i AS (SELECT image_id, any_value(split) AS split, any_value(label) AS label,
                  any_value(octet_length(pixels) = height * width) AS good, count(*) AS copies
           FROM digit_images GROUP BY image_id)
SELECT split, label, count(*) FILTER (WHERE good) AS n_images, count(*) FILTER (WHERE NOT good) AS n_bad,
       sum(copies - 1)::BIGINT AS n_copies
FROM i GROUP BY split, label"""
