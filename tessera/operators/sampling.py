"""Seeded sampling: random splits, epoch batches and positional previews.

Random choices are a function of a seed and a row key only — the first eight
hex digits of ``md5('<seed>:<key>')`` read as a fraction — so they do not
depend on row order or partitioning and are the same in any engine that has
MD5.  Global positions are computed without a single-task window: rows are
range-partitioned on their sort key, numbered inside each range, and shifted
by the sizes of the ranges before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.permutation import permuted
from tessera.operators.ordered import global_positions


def hash_fraction(*parts: Column | str) -> Column:
    """A number in [0, 1) from the MD5 of the parts joined by ``':'``."""
    text = F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)


def split_part(key: Column | str, seed: int, weights: Sequence[float] = (0.8, 0.2),
               names: Sequence[str] = ("train", "test")) -> Column:
    """Name of the part a key falls in, for weights that are normalised to 1."""
    if len(weights) != len(names) or not weights or min(weights) < 0:
        raise ValueError("one non-negative weight per part name is needed")
    total = float(sum(weights))
    u = hash_fraction(F.lit(str(seed)), key if isinstance(key, Column) else F.col(key))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, key: str, seed: int, weights: Sequence[float] = (0.8, 0.2),
                     names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Every row with ``part``; all rows of one key fall in the same part."""
    return df.withColumn("part", split_part(key, seed, weights, names))


def numbered(examples: DataFrame, id_col: str, split_col: str, n_ranges: int | None = None) -> DataFrame:
    """``position`` of every example in its split by id: the order of all epochs is
    derived from it, so examples are sorted once however often they are reshuffled."""
    return global_positions(examples.select(id_col, split_col), split_col, [id_col], n_ranges)


def epoch_batches(rows: DataFrame, id_col: str, split_col: str, epoch: int, seed: int, batch_size: int = 32,
                  shuffled_split: str = "train") -> DataFrame:
    """Batches of one epoch for rows from :func:`numbered`, without a shuffle.

    The shuffled split takes a permutation of its positions that (seed, epoch)
    fixes; other splits keep id order.  Every batch has ``batch_size`` rows except a
    shorter last one."""
    total = rows.where(F.col(split_col) == shuffled_split).count()
    position = F.when(F.col(split_col) == shuffled_split, permuted(F.col("position"), total, f"{seed}:{epoch}")) \
        .otherwise(F.col("position"))
    return rows.select(id_col, split_col, F.lit(epoch).cast("int").alias("epoch"), position.alias("position")) \
        .withColumn("batch", F.floor(F.col("position") / batch_size).cast("bigint"))


def assign_batches(examples: DataFrame, id_col: str, split_col: str, epoch: int, seed: int,
                   batch_size: int = 32, shuffled_split: str = "train", n_ranges: int | None = None) -> DataFrame:
    """Number examples into batches per split for one epoch: ``position`` and ``batch``."""
    return epoch_batches(numbered(examples, id_col, split_col, n_ranges), id_col, split_col, epoch, seed, batch_size, shuffled_split)


def preview(df: DataFrame, order_col: str, offset: int = 0, n: int = 5) -> DataFrame:
    """Rows at positions ``offset .. offset+n-1`` by ``order_col`` (a top-k,
    not a full sort)."""
    return df.orderBy(order_col).offset(offset).limit(n) if offset else df.orderBy(order_col).limit(n)
