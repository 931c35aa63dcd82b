"""Token ids as Parquet files that can be read in part.

One row holds one document: its metadata, its token ids as a list column, and
how many ids its own part of the table has before it.  Rows lie in a global
order, so parts follow each other and a range of documents sits in few row
groups.  Ids are dictionary-encoded (a vocabulary has far fewer entries than a
corpus has tokens); counts and offsets are delta-encoded.  Row groups and pages
are small and the writer adds page indexes, so a filter on the order column or
on metadata reads only the pages it needs, and a query without ``token_ids``
never touches the ids.

Null and empty texts give the end id alone (nothing without an end id).  Rows
with equal or null order values are all kept: nulls come first, equal rows in
the order of their texts.  An empty table gives an empty token table.  Columns
of the input are only carried when named; one named like a column of the token
table is refused."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.encoding import encoder
from tessera.llm.words import text_pieces
from tessera.session import ship_package

#: Bytes of text encoded at once; each piece costs one pass over the known words.
ENCODED_BYTES = 8 << 20
OWN_COLUMNS = ("n_tokens", "part", "ids_before", "token_ids")


def write_options(row_group_mb: int, page_rows: int) -> dict[str, str]:
    """Parquet settings of a token table."""
    return {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",  # delta encoding wherever no dictionary is used
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#token_ids.list.element": "true",
        "parquet.dictionary.page.size": str(4 << 20),
        "parquet.block.size": str(row_group_mb << 20),
        "parquet.page.row.count.limit": str(page_rows),
    }


def write_token_table(docs: DataFrame, path: str, definition: str, order_by: Sequence[str] = ("doc_id",),
                      keep: Sequence[str] = ("doc_id",), end_id: int | None = 2, text: str = "text",
                      row_group_mb: int = 32, page_rows: int = 1000) -> None:
    """Encode every whole text of ``docs`` and write the token table to ``path``.

    ``definition`` is a tokenizer file's JSON text.  Rows are range-partitioned
    by ``order_by``, so each task encodes and writes one stretch of the order."""
    clash = set(keep) & set(OWN_COLUMNS)
    if clash:
        raise ValueError(f"columns {sorted(clash)} have the names of the token table's own columns")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    carried = docs.select(*keep).schema
    ordered = docs.select(F.struct(*keep).alias("row"), F.struct(*order_by).alias("order"), F.col(text).alias("text")) \
        .repartitionByRange("order").sortWithinPartitions("order", "text").select("row", "text")
    schema = T.StructType([T.StructField("row", carried), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_before", T.LongType()),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    last = np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for piece in text_pieces(batches, piece_bytes=ENCODED_BYTES):
            starts, ids = encoder(shared.value).encode(piece.column("text"))
            if len(last):
                ids = np.insert(ids, starts[1:], last[0])
                starts = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(np.diff(starts)), pa.array(before + starts[:-1]),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))],
                ["row", "n_tokens", "ids_before", "token_ids"])
            before += int(starts[-1])

    ordered.mapInArrow(encode, schema) \
        .select("row.*", "n_tokens", F.spark_partition_id().alias("part"), "ids_before", "token_ids") \
        .write.options(**write_options(row_group_mb, page_rows)).parquet(path)


def read_token_table(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """The token table with ``start``, the ids of all documents before each one.

    ``where`` is a condition on the stored columns; it reaches the scan.  The
    parts' totals come from the counts alone; there are no more of them than
    ``spark.sql.shuffle.partitions`` was when the table was written, so they are
    broadcast and the ids are never shuffled."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))
    rows = table if where is None else table.where(where)
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("part_start") + F.col("ids_before")) \
        .drop("part", "part_start", "ids_before")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``: the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    ship_package(tokens.sparkSession)
    others = [f for f in tokens.schema.fields if f.name != "token_ids"]

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            raw = memoryview(lists.values.to_numpy()).cast("B")
            ends = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], pa.array(sums, pa.int64())],
                                             [*[f.name for f in others], "ids_crc32"])

    return tokens.mapInArrow(check, T.StructType([*others, T.StructField("ids_crc32", T.LongType())]))
