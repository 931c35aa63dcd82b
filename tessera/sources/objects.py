"""Stored objects: many files read at once, each as one row of bytes, and
folders of text files read as lines.

Spark's file sources skip names whose parts start with ``_`` or ``.`` (they
look like job markers), give no row for an empty file and hold the whole listing
on the driver.  Stored objects may have such names, may be empty and may be many, so
tasks list the folders, one level after the other, and read the files.  Only large
text files go through Spark's splittable ``text`` source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_root, ship_package

CONTENT_SCHEMA = "path string, name string, length bigint, content binary"


LISTING_SCHEMA = "path string, name string, length bigint"
#: Files are read in tasks of about this many, or this many bytes.
FILES_PER_TASK, BYTES_PER_TASK = 5_000, 128 << 20
#: Contents that a task hands over at once, unless a single file is larger.
BATCH_BYTES = 16 << 20


def _as_uri(jpath) -> str:
    uri = jpath.toUri()
    scheme = uri.getScheme() or "file"
    authority = uri.getAuthority()
    return f"{scheme}:{'//' + authority if authority else ''}{uri.getPath()}"


def _file_system(uri: str) -> tuple[pafs.FileSystem, str, str]:
    """The file system of an unescaped URI, the path in it, and what comes before that path in the URI."""
    if uri.startswith("file:"):
        path = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path, "file:"
    files, path = pafs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return files, path, uri[:len(uri) - len(path)]


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies in each folder: its files, and its folders with a null length."""
    for batch in batches:
        for folder, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist()):
            files, path, before = _file_system(folder)
            # the checksums that Hadoop keeps beside local files are no objects
            found = [f for f in files.get_file_info(pafs.FileSelector(path))
                     if not (before == "file:" and f.base_name.startswith(".") and f.base_name.endswith(".crc"))]
            yield pa.RecordBatch.from_arrays([
                pa.array([before + f.path for f in found], pa.string()), pa.array([f"{name}{f.base_name}" for f in found], pa.string()),
                pa.array([f.size if f.type == pafs.FileType.File else None for f in found], pa.int64())], names=["path", "name", "length"])


def list_files(spark: SparkSession, roots: str | Iterable[str]) -> DataFrame:
    """Every file under the given folders, or the given files themselves: ``path`` (an
    unescaped URI), ``name`` (relative to its root) and ``length``.

    Each level of folders is one job, whose result is kept in the shared checkpoint folder."""
    ship_package(spark)
    shared_root(spark)
    given = []
    for root in [roots] if isinstance(roots, str) else roots:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(fs.makeQualified(jpath))
        full = _as_uri(status.getPath())
        given.append((full, full.rsplit("/", 1)[1], status.getLen()) if status.isFile() else (full, "", None))
    level = spark.createDataFrame(given, LISTING_SCHEMA)
    found = level.where("length is not null")
    while folders := level.where("length is null").count():
        inside = level.where("length is null").withColumn("name", F.when(F.col("name") == "", "").otherwise(F.concat("name", F.lit("/"))))
        level = inside.repartition(min(folders, 4 * spark.sparkContext.defaultParallelism)) \
            .mapInArrow(_list_folders, LISTING_SCHEMA).checkpoint()
        found = found.unionByName(level.where("length is not null"))
    return found


def _part_skipped(p: Column) -> Column:
    return (p.startswith("_") & ~p.contains("=")) | p.startswith(".") | p.endswith("._COPYING_")


def skipped_by_spark(name: Column) -> Column:
    """True for names that Spark's file sources leave out: a part that starts
    with ``_`` (unless it holds ``=``, as partition folders do) or ``.``, or
    ends with ``._COPYING_``."""
    return F.exists(F.split(name, "/"), _part_skipped)


def name_from_path(path: Column, prefixes: list[str]) -> Column:
    """The part of ``path`` after the first root prefix that it starts with."""
    expr = None
    for prefix in prefixes:
        cond = path.startswith(prefix)
        value = F.substring(path, len(prefix) + 1, 1 << 30)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def read_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed files with their contents, some megabytes at a time."""
    for batch in batches:
        start, size, contents = 0, 0, []
        for end, path in enumerate(batch.column("path").to_pylist(), 1):
            files, inner, _ = _file_system(path)
            with files.open_input_stream(inner) as file:
                contents.append(file.read())
            size += len(contents[-1])
            if size >= BATCH_BYTES or end == batch.num_rows:
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("path"), rows.column("name"), pa.array([len(c) for c in contents], pa.int64()), pa.array(contents, pa.binary())],
                    names=["path", "name", "length", "content"])
                start, size, contents = end, 0, []


def spread(files: DataFrame) -> DataFrame:
    """Listed files, dealt out to as many tasks as it takes to read them."""
    n, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, n // FILES_PER_TASK, size // BYTES_PER_TASK))


def read_files(files: DataFrame) -> DataFrame:
    """``path, name, length, content`` of listed files, read whole, each by one task."""
    return spread(files).mapInArrow(read_bytes, CONTENT_SCHEMA)


def read_objects(spark: SparkSession, roots: str | list[str]) -> DataFrame:
    """One row per stored object under ``roots`` (folders or files):
    ``name, length, content`` with the exact bytes, empty objects and names
    starting with ``_`` or ``.`` included; ``name`` is relative to its root
    and unescaped."""
    return read_files(list_files(spark, roots)).select("name", "length", "content")


def split_into_lines(content_rows: DataFrame, name_col: str = "name") -> DataFrame:
    """Lines of whole-content rows, as a line reader sees them: CRLF, LF or a
    lone CR ends a line, a non-empty unterminated last piece is a line, blank
    lines are kept and empty content gives no row."""
    text = F.col("content").cast("string")
    pieces = F.split(text, "\r\n|\r|\n", -1)
    ends_with_break = F.substring(F.col("content"), -1, 1).isin(bytearray(b"\n"), bytearray(b"\r"))
    keep = F.when(ends_with_break, F.size(pieces) - 1).otherwise(F.size(pieces))
    return content_rows.where(F.octet_length("content") > 0).select(
        F.col(name_col).alias("path"), F.explode(F.slice(pieces, 1, keep)).alias("value"))


WHOLE_FILE_LIMIT = 64 << 20
_MARK = b"\xef\xbb\xbf"


def _marked_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Those of the files that start with a byte-order mark; three bytes of each are read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marked = []
    for path in paths:
        # the path is unescaped, so it is not to be parsed as a URI
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        stream = jpath.getFileSystem(conf).open(jpath)
        try:
            if all(stream.read() == byte for byte in _MARK):
                marked.append(path)
        finally:
            stream.close()
    return marked


def _restore_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the byte-order mark back before the first line of each file.

    Rows are the lines of the files' first splits, in the order of reading."""
    last = None
    for batch in batches:
        values = batch.column("value").to_pylist()
        for i, file in enumerate(batch.column("file").to_pylist()):
            if file != last:
                values[i] = _MARK.decode() + values[i]
                last = file
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(values, pa.string())], names=["path", "value"])


def read_text_files(spark: SparkSession, roots: str | list[str], whole_file_limit: int = WHOLE_FILE_LIMIT) -> DataFrame:
    """One row per line of every file under ``roots``: ``path`` (the name
    relative to its root) and ``value`` (the line without its line end).

    Files up to ``whole_file_limit`` bytes are read whole and cut
    into lines in the JVM.  Larger files go through Spark's splittable ``text``
    source so that one file is read by many tasks; that reader drops a leading
    byte-order mark, which is put back, so that the first line keeps it at every
    size.  Files that Spark's sources skip for their names are read whole by
    tasks and cut by the same rules."""
    from tessera.sources.text import decoded_file_path

    listing = list_files(spark, roots)
    splittable = (F.col("length") > whole_file_limit) & ~skipped_by_spark(F.col("name"))
    lines = split_into_lines(read_files(listing.where(~splittable)))
    names = {r["path"]: r["name"] for r in listing.where(splittable).collect()}
    if not names:
        return lines
    file = decoded_file_path()
    prefixes = sorted({path[:-len(name)] for path, name in names.items()})
    large = (spark.read.option("recursiveFileLookup", "true").text(roots)
             .where(F.col("_metadata.file_size") > whole_file_limit)
             .select(file.alias("file"), name_from_path(file, prefixes).alias("path"), "value",
                     (F.col("_metadata.file_block_start") == 0).alias("first")))
    marked = _marked_files(spark, names)
    if marked:
        starts = F.col("first") & F.col("file").isin(marked)
        lines = lines.unionByName(large.where(starts).select("file", "path", "value")
                                  .mapInArrow(_restore_marks, "path string, value string"))
        large = large.where(~starts)
    return lines.unionByName(large.select("path", "value"))
