"""A uniform random shuffle of rows into shards of exact sizes.

How many rows each stored partition sends to each shard is drawn first: a
matrix whose row sums are the partitions' sizes and whose column sums are the
shards' sizes, with the probability it has in a uniform shuffle (multivariate
hypergeometric).  Every partition then permutes its rows and sends the first of
them to the first shard, the next to the second, and so on; every shard permutes
what it gets.

The matrix is drawn as a tree.  The root holds all partitions and the shards'
sizes; a node draws how much of each shard falls to the first half of its
partitions, the rest falls to the second half.  Nodes of a level are independent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.places import fraction, random_places
from tessera.llm.storage import stored


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _hypergeometric(chance: Column, good: Column, total: Column, draws: Column) -> Column:
    """How many of ``draws`` rows taken out of ``total`` are among the ``good``
    ones, by inversion: ``chance`` is uniform in [0, 1).

    Weights run from 12 standard deviations below the mean to 12 above; what
    lies outside has a probability under 1e-30."""
    mean = draws.cast("double") * good / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1))) * (total - draws) / F.greatest(total - 1, F.lit(1)))
    low = F.greatest(F.lit(0), draws - (total - good), F.floor(mean - 12 * spread - 12))
    high = F.least(good, draws, F.ceil(mean + 12 * spread + 12))
    none = F.lit(0.0)

    def step(state: Column, x: Column) -> Column:
        """Add the weight of x and go on to that of x + 1."""
        up, down = (good - x).cast("double") * (draws - x), (x + 1).cast("double") * (total - good - draws + x + 1)
        return F.struct((state["weight"] * up / down).alias("weight"), (state["sum"] + state["weight"]).alias("sum"))

    def pick(ends: Column, target: Column) -> Column:
        start = F.struct(F.struct(F.lit(1.0).alias("weight"), none.alias("sum")).alias("at"), ends["low"].alias("value"))
        found = F.aggregate(F.sequence(ends["low"], ends["high"]), start, lambda s, x: _let(step(s["at"], x), lambda at: F.struct(
            at.alias("at"), F.when(at["sum"] <= target, x + 1).otherwise(s["value"]).alias("value"))))
        return F.least(ends["high"], found["value"])

    def all_weights(ends: Column) -> Column:
        return F.aggregate(F.sequence(ends["low"], ends["high"]),
                           F.struct(F.lit(1.0).alias("weight"), none.alias("sum")), step)["sum"]

    return _let(F.struct(low.alias("low"), high.alias("high")),
                lambda ends: _let(chance * all_weights(ends), lambda target: pick(ends, target)))


def _first_half(shards: Column, draws: Column, seed: int, node: Column) -> Column:
    """Rows of each shard that fall to the first half of a node's partitions."""
    total = F.aggregate(shards, F.lit(0).cast("long"), lambda a, n: a + n)
    start = F.struct(total.alias("total"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))

    def settle(state: Column, size: Column) -> Column:
        chance = fraction(F.lit(seed), node, F.size(state["taken"]))
        return _let(_hypergeometric(chance, size, state["total"], state["draws"]), lambda taken: F.struct(
            (state["total"] - size).alias("total"), (state["draws"] - taken).alias("draws"),
            F.array_append(state["taken"], taken).alias("taken")))

    return F.aggregate(shards, start, settle)["taken"]


def communication_matrix(parts: DataFrame, shards: int, seed: int) -> DataFrame:
    """(part, sent): rows that each partition sends to each shard.

    ``parts`` has a row (part, rows) per partition, with part numbers from 0.
    Shard sizes differ by one row at most, the first shards being larger."""
    width = parts.agg(F.max("part")).first()[0]
    if width is None:
        return parts.select("part", F.array().cast("array<bigint>").alias("sent"))
    levels = int(width).bit_length()
    numbers = parts.sparkSession.range(2 ** levels).select(F.col("id").alias("part"))
    whole = numbers.join(parts.select(F.col("part").cast("long").alias("part"), "rows"), "part", "left").fillna(0, "rows")
    sizes = F.transform("by_part", lambda p: p["rows"].cast("long"))
    nodes = whole.agg(F.array_sort(F.collect_list(F.struct("part", "rows"))).alias("by_part"), F.sum("rows").alias("all")) \
        .select(F.lit(0).cast("long").alias("node"), sizes.alias("sizes"),
                F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("all") / shards) + F.when(
                    s < F.col("all") % shards, 1).otherwise(0)).alias("sent"))
    for level in range(levels):
        half = 2 ** (levels - level - 1)
        draws = F.aggregate(F.slice("sizes", 1, half), F.lit(0).cast("long"), lambda a, n: a + n)
        nodes = nodes.withColumn("first", _first_half(F.col("sent"), draws, seed + level, F.col("node"))).select(
            F.explode(F.array(
                F.struct((F.col("node") * 2).alias("node"), F.slice("sizes", 1, half).alias("sizes"),
                         F.col("first").alias("sent")),
                F.struct((F.col("node") * 2 + 1).alias("node"), F.slice("sizes", half + 1, half).alias("sizes"),
                         F.zip_with("sent", "first", lambda a, b: a - b).alias("sent")))).alias("child")).select("child.*")
        if level % 5 == 4:
            nodes = nodes.repartition("node")
    return nodes.select(F.col("node").alias("part"), "sent")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the position in the shard.

    Every arrangement of the rows is equally likely, whatever values they hold:
    repeated rows, nulls and ties are separate rows like any others.  Shard
    sizes are equal up to one row.  An empty table gives no rows.  Columns named
    ``shard`` or ``slot`` are refused."""
    clash = {"shard", "slot"} & set(rows.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    place = F.monotonically_increasing_id()
    permuted = rows.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), place).alias("_noise")) \
        .sortWithinPartitions("_noise") \
        .select("row", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    kept = stored(permuted, "permuted")
    parts = kept.groupBy("part").agg(F.count("*").alias("rows"))
    matrix = stored(communication_matrix(parts, shards, seed), "matrix")
    reached = F.aggregate("sent", F.array(F.lit(0).cast("long")),
                          lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))
    until = matrix.select("part", F.slice(reached, 2, shards).alias("until"))
    sent = kept.join(until, "part").withColumn(
        "shard", F.size(F.filter("until", lambda end: end <= F.col("place"))).cast("int"))
    placed = random_places(sent.drop("until"), "shard", F.xxhash64(F.lit(seed + 1), "part", "place"), ["part", "place"],
                           kept.count(), "slot")
    return placed.select("row.*", "shard", "slot")
