"""Interleave sources so that every prefix of the order keeps to target weights.

Rows of a source are cut into blocks.  With weight w, the source's k-th block
(from 0) may be placed from time k / w on and has to be placed by (k + 1) / w,
one block being placed per unit of time.  Placing, of all blocks that may be
placed, the one with the earliest deadline keeps every source within one block
of its due at all times.  Times follow from the exact weights, so neither many
sources nor a long order move a source off its target.  One task places the
blocks up to the first that cannot be filled; it handles a number per source and
block, never rows.  Later blocks are ordered by deadline alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.places import random_places
from tessera.llm.storage import stored

#: Weights are whole multiples of this part of their sum: 100 million blocks on, a source is off by under 0.001 blocks.
FINEST = 2.0 ** -36
#: Blocks whose order is collected at a time.
STRETCH = 1000
#: Up to so many blocks, tasks get the whole schedule and rows are not shuffled for it.
BROADCAST_BLOCKS = 1_000_000


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.7) -> DataFrame:
    """(source, weight): each source's number of rows to a power below one, which
    gives small sources more than their share."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def whole_shares(weights: DataFrame) -> DataFrame:
    """Add ``share``, the weight as a whole number, and ``total``, the sum of shares."""
    sums = weights.agg(F.sum("weight").alias("_sum"))
    shares = weights.join(F.broadcast(sums)).withColumn(
        "share", F.greatest(F.lit(1), F.round(F.col("weight") / F.col("_sum") / FINEST)).cast("long")).drop("_sum")
    return shares.join(F.broadcast(shares.agg(F.sum("share").alias("total"))))


def _product(blocks: Column, total: Column) -> Column:
    """``blocks * total`` as a decimal; a long can't hold it for long orders."""
    return blocks.cast("decimal(18,0)") * total.cast("decimal(18,0)")


def _time(blocks: Column, total: Column, share: Column) -> Column:
    """When so many blocks of a source are due, rounded down."""
    return F.call_function("div", _product(blocks, total), share.cast("decimal(18,0)"))


def schedule(sources: DataFrame) -> DataFrame:
    """(source, turn, slot): the order of blocks up to the first that is lacking.

    ``sources`` has a row (source, share, total, blocks) per source."""
    lacking = _time(F.col("blocks") + 1, F.col("total"), F.col("share")) + 1
    one = sources.agg(F.array_sort(F.collect_list(F.struct("share", "source", "blocks"))).alias("sources"),
                      F.first("total").alias("total"), F.min(lacking).alias("end")).where("total > 0")
    total = F.col("total")

    def block(i: Column, share: Column, turn: Column, earliest: Column) -> Column:
        """A source's next block; the first field is its deadline, rounded up."""
        deadline = _time(turn + 1, total, share) + F.when(_product(turn + 1, total) % share.cast("decimal(18,0)") > 0, 1).otherwise(0)
        return F.struct(deadline.alias("deadline"), i.alias("i"), F.greatest(earliest, _time(turn, total, share)).alias("release"),
                        turn.alias("turn"), share.alias("share"))

    def place(state: Column, now: Column) -> Column:
        """Place, of the blocks that may be placed, the one that is due first."""
        first = F.array_min(F.filter(state["next"], lambda b: b["release"] <= now))
        return F.transform(F.array(first), lambda f: F.struct(
            F.transform(state["next"], lambda b: F.when(b["i"] == f["i"], block(b["i"], b["share"], b["turn"] + 1, now + 1))
                        .otherwise(b)).alias("next"),
            F.array_append(state["order"], F.struct(f["i"].alias("i"), f["turn"].alias("turn"))).alias("order")))[0]

    def place_stretch(state: Column, start: Column) -> Column:
        slots = F.sequence(start, F.least(start + STRETCH, F.col("end")) - 1)
        placed = F.aggregate(slots, F.struct(state["next"].alias("next"), none.alias("order")), place)
        return F.transform(F.array(placed), lambda p: F.struct(
            p["next"].alias("next"), F.array_append(state["stretches"], p["order"]).alias("stretches")))[0]

    zero = F.lit(0).cast("long")
    none = F.array().cast("array<struct<i: int, turn: bigint>>")
    begin = F.struct(F.transform("sources", lambda s, i: block(i, s["share"], zero, zero)).alias("next"),
                     F.array().cast("array<array<struct<i: int, turn: bigint>>>").alias("stretches"))
    stretches = F.aggregate(F.sequence(zero, F.col("end") - 1, F.lit(STRETCH).cast("long")), begin, place_stretch)["stretches"]
    slots = one.select("sources", F.posexplode(stretches).alias("stretch", "order")) \
        .select("sources", "stretch", F.posexplode("order").alias("place", "block")) \
        .select(F.col("sources")[F.col("block.i")].alias("of"), F.col("block.turn").alias("turn"),
                (F.col("stretch").cast("long") * STRETCH + F.col("place")).alias("slot"))
    return slots.select("of.source", "of.blocks", "turn", "slot")


def mix(docs: DataFrame, weights: DataFrame, source: str = "source", id_col: str = "doc_id", block_rows: int = 16,
        seed: int = 11) -> DataFrame:
    """Add ``mix_position``, by which rows are to be ordered, and ``on_target``.

    ``weights`` has a row (source, weight) per source.  Within a source rows have
    a random order and form blocks of ``block_rows``.  No row is dropped: once a
    source cannot fill the block that is due, the others go on in the order of
    their deadlines, and ``on_target`` is false.  Rows of sources without a
    positive weight come last, off target.
    Null is a source like any other.  Positions are unique but not gapless.
    Repeated rows and null ids are rows like others; an empty table gives no
    rows.  Columns named as the two new ones are refused."""
    clash = {"mix_position", "on_target"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    rows = docs.select(F.struct("*").alias("row"), _key(F.col(source)).alias("group"), F.col(id_col).alias("id"))
    total = docs.count()
    placed = random_places(rows, "group", F.xxhash64(F.lit(seed), "id"), ["id", F.xxhash64("row")], total)
    sizes = docs.groupBy(_key(F.col(source)).alias("source")).agg(F.floor(F.count("*") / block_rows).alias("blocks"))
    sources = whole_shares(weights.where("weight > 0").select(_key(F.col("source")).alias("source"), "weight")) \
        .join(sizes, "source", "left").fillna(0, "blocks")
    slots = stored(schedule(sources), "mixing-slots")
    end = slots.where("turn >= blocks").agg(F.min("slot").alias("end"))
    turns = slots.select(F.col("source").alias("group"), "turn", "slot")
    if total <= BROADCAST_BLOCKS * block_rows:
        turns = F.broadcast(turns)
    listed = sources.agg(F.array_sort(F.collect_list(F.struct(F.col("source").alias("group"), "share", "total"))).alias("all"))
    shares = listed.select(F.size("all").alias("sources"), F.posexplode("all").alias("number", "of")).select("of.*", "number", "sources")
    timed = placed.withColumn("turn", F.floor(F.col("place") / block_rows)).join(F.broadcast(shares), "group", "left") \
        .join(turns, ["group", "turn"], "left").join(F.broadcast(end))
    on_target = F.coalesce(F.col("slot") < F.col("end"), F.lit(False))
    time = F.when(on_target, F.col("slot")).otherwise(_time(F.col("turn") + 1, F.col("total"), F.col("share")))
    position = (time * F.col("sources") + F.col("number")) * block_rows + F.col("place") % block_rows
    return timed.select("row.*", F.coalesce(position, F.lit(1 << 62) + F.col("place")).alias("mix_position"),
                        on_target.alias("on_target"))


def _key(source: Column) -> Column:
    """A source's name as a join key; no source has that of null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
