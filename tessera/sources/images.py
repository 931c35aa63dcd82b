"""Image folders laid out as ``<root>/<class>/<file>``.

Files are listed by tasks, the empty ones too.  Tasks also decode small PNG files;
all others go through Spark's ``image`` source, with a declared schema and recursive
lookup.  A file that does not decode (an empty file, a truncated picture, a text
file) is counted, not used.  The class is the first folder below the root, however
deep the file lies; files outside class folders are left out.  The label of a class is its position among the
sorted class folder names of its root, compared byte for byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from tessera.sources import png
from tessera.sources.objects import list_files, read_bytes, skipped_by_spark, spread

ROOTS = ("dataset/train", "dataset/test")
#: OpenCV's type numbers of pictures with 8 bits a channel, as the ``image`` source gives them.
CV_TYPES = {1: 0, 3: 16, 4: 24}
#: Files that the ``image`` source is given by name, at most; their names pass through the driver.
MOST_NAMED = 50_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

IMAGE_SCHEMA = StructType([StructField("image", StructType([
    StructField("origin", StringType()), StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("nChannels", IntegerType()), StructField("mode", IntegerType()), StructField("data", BinaryType()),
]))])


@dataclass(frozen=True)
class ImageFolder:
    """What was found under the roots.

    ``files``: every file (``path, split, class_name``); ``images``: every file
    that decodes, with ``label, height, width, channels, mode, data`` (the
    decoder's channel-last bytes, blue-green-red order); ``classes``: one row
    per ``(split, class_name)`` with its ``label``."""

    files: DataFrame
    images: DataFrame
    classes: DataFrame


def _normalized_uri(path: Column) -> Column:
    """``file:///x`` and ``file:/x`` name the same file; use the short form
    and undo URL escapes (a literal '+' is kept)."""
    short = F.regexp_replace(path, "^file:///", "file:/")
    return F.url_decode(F.replace(short, F.lit("+"), F.lit("%2B")))


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(jpath).toUri()
    scheme = uri.getScheme() or "file"
    authority = uri.getAuthority()
    return f"{scheme}:{'//' + authority if authority else ''}{uri.getPath()}".rstrip("/")


def _small_pngs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every listed file, small PNG files with their pixels and all others with nulls."""
    names = ["height", "width", "channels", "mode", "data"]
    types = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

    def rows(files: pa.RecordBatch, found: list) -> pa.RecordBatch:
        pictures = [(*f[:3], CV_TYPES[f[2]], f[3]) if f else (None,) * len(types) for f in found]
        return pa.RecordBatch.from_arrays([files.column("path"), files.column("name"), *[
            pa.array([p[i] for p in pictures], t) for i, t in enumerate(types)]], names=["path", "name", *names])

    for batch in batches:
        small = pc.less_equal(batch.column("length"), png.MOST_BYTES)
        large = batch.filter(pc.invert(small))
        yield rows(large, [None] * large.num_rows)
        for read in read_bytes([batch.filter(small)]):
            yield rows(read, [png.decode(content) for content in read.column("content").to_pylist()])


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Spark looks up the files that a source is given by name in a task each; here a task takes many."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _by_image_source(spark: SparkSession, root: str, paths: str | list[str]) -> DataFrame:
    """What Spark's ``image`` source decodes under ``paths``, named relative to ``root``."""
    image = F.col("image")
    with _few_listing_tasks(spark):
        folder = spark.read.format("image").schema(IMAGE_SCHEMA).option("recursiveFileLookup", "true").load(paths)
    return folder.where(image["height"] >= 0).select(
        F.substring(_normalized_uri(image["origin"]), len(_qualified(spark, root)) + 2, 1 << 30).alias("name"),
        image["height"].alias("height"), image["width"].alias("width"), image["nChannels"].alias("channels"),
        image["mode"].alias("mode"), image["data"].alias("data"))


def decode_images(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``name, height, width, channels, mode, data`` of the listed ``files`` of ``root`` that decode.

    Small PNG files are decoded by tasks that read thousands of them, the others by Spark's
    ``image`` source.  When there are too many others to name, it decodes the whole folder.
    The pixels of small files are kept in the shared checkpoint folder, so that each is opened once."""
    found = spread(files).mapInArrow(_small_pngs, "path string, name string, height int, width int, channels int, mode int, "
                                                  "data binary").checkpoint()
    others = found.where("data is null").select("path")
    if others.count() > MOST_NAMED:
        return _by_image_source(spark, root, root)
    # a path is taken as a pattern, so its special characters are escaped
    named = [re.sub(r"([{}\[\]*?\\])", r"\\\1", row["path"]) for row in others.collect()]
    small = found.where("data is not null").drop("path")
    return small.unionByName(_by_image_source(spark, root, named)) if named else small


def _list_root(spark: SparkSession, base: str, root: str) -> DataFrame:
    """``path, name, length`` of the files in the class folders of one root."""
    return list_files(spark, f"{base.rstrip('/')}/{root}").where(~skipped_by_spark(F.col("name")) & F.col("name").contains("/"))


def _in_classes(files: DataFrame, root: str) -> DataFrame:
    """Add ``path`` (relative to the base), ``split`` and ``class_name`` to files named relative to ``root``."""
    return files.withColumns({"path": F.concat(F.lit(root + "/"), "name"), "split": F.lit(root.rstrip("/").rsplit("/", 1)[-1]),
                              "class_name": F.substring_index("name", "/", 1)})


def list_image_folder(spark: SparkSession, base: str, roots: Sequence[str] = ROOTS) -> DataFrame:
    """``path, split, class_name`` of every file in ``<base>/<root>/<class>``, whether it decodes or not."""
    return reduce(DataFrame.unionByName, [_in_classes(_list_root(spark, base, root), root) for root in roots]).select(
        "path", "split", "class_name")


def read_image_folder(spark: SparkSession, base: str, roots: Sequence[str] = ROOTS) -> ImageFolder:
    """Read ``<base>/<root>/<class>/<file>`` for every root.

    ``path`` is ``<root>/<class>/<file>``; ``split`` is the root's last
    folder."""
    listed = {root: _list_root(spark, base, root) for root in roots}
    files = reduce(DataFrame.unionByName, [_in_classes(found, root) for root, found in listed.items()]).select("path", "split", "class_name")
    images = reduce(DataFrame.unionByName, [_in_classes(decode_images(spark, f"{base.rstrip('/')}/{root}", found), root)
                                            for root, found in listed.items()]).where(F.col("name").contains("/"))
    classes = class_index(files)
    labelled = images.join(F.broadcast(classes), ["split", "class_name"]).select(
        "path", "split", "class_name", "label", "height", "width", "channels", "mode", "data")
    return ImageFolder(files, labelled, classes)


def class_index(files: DataFrame) -> DataFrame:
    """``split, class_name, label``: the class folders of each split in byte
    order, numbered from 0.  The window sees one row per class folder."""
    folders = files.select("split", "class_name").distinct()
    w = Window.partitionBy("split").orderBy("class_name")
    return folders.withColumn("label", (F.row_number().over(w) - 1).cast("int"))
