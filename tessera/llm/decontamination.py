"""Find benchmark items inside documents, also when their parts were reordered.

Documents and items meet where they share a run of words (a seed).  Such a pair
is tiled greedily: the longest run of words that both have and that no tile
covers yet becomes a tile, again and again, down to the seed's length.  The
share of the item that tiles cover decides.

Runs are compared by rolling hashes and then word by word.  Letter case and
punctuation around words do not count.  Items go to the tasks in blocks of
bounded size, one at a time, each of which is held against all documents; documents
are never shuffled, so frequent phrases crowd no task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.storage import stored
from tessera.llm.words import text_pieces, words_of
from tessera.session import ship_package

#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARACTERS = 16_000_000
_BASE = 0x9E3779B97F4A7C15
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes): one 64-bit hash per word, without words of mere punctuation."""
    words = words_of(pc.utf8_lower(texts))
    bare = pc.ascii_trim(words.vocabulary, characters=_PUNCTUATION).to_pylist()
    digest = xxhash.xxh64_intdigest
    known = np.array([digest(word) if word else 0 for word in bare], np.uint64)
    hashes = known[words.codes]
    kept = hashes != 0
    return np.concatenate(([0], np.cumsum(kept)))[words.starts], hashes[kept]


class Runs:
    """Rolling hashes of a word sequence, for runs of any length."""

    def __init__(self, words: np.ndarray):
        base = np.full(len(words), _BASE, np.uint64)
        inverse = np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64)
        self._down = np.multiply.accumulate(inverse)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(base))))

    def of(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words, by its first word."""
        count = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:count]) * self._down[:count]


def _free_runs(taken: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` words start that no tile touches."""
    sums = np.concatenate(([0], np.cumsum(taken)))
    return np.flatnonzero(sums[length:] == sums[:len(sums) - length]) if len(taken) >= length else np.zeros(0, np.int64)


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, length), the longest first."""
    text_runs, item_runs = Runs(text), Runs(item)
    text_taken, item_taken = np.zeros(len(text), bool), np.zeros(len(item), bool)

    def common(length: int) -> tuple[int, int] | None:
        ours, theirs = _free_runs(text_taken, length), _free_runs(item_taken, length)
        text_hashes, item_hashes = text_runs.of(length)[ours], item_runs.of(length)[theirs]
        for i in np.flatnonzero(np.isin(item_hashes, text_hashes)):
            for j in np.flatnonzero(text_hashes == item_hashes[i]):
                a, b = int(ours[j]), int(theirs[i])
                if np.array_equal(text[a:a + length], item[b:b + length]):
                    return a, b
        return None

    tiles, longest = [], min(len(text), len(item))
    while longest >= shortest:
        found, low, high = None, shortest, longest
        while low <= high:  # a common run of some length holds one of every shorter length
            middle = (low + high) // 2
            place = common(middle)
            if place:
                found, low = (*place, middle), middle + 1
            else:
                high = middle - 1
        if not found:
            break
        a, b, longest = found
        text_taken[a:a + longest] = item_taken[b:b + longest] = True
        tiles.append(found)
    return tiles


class Items:
    """Benchmark items of one block with the seeds that lead to them."""

    def __init__(self, ids: list, texts: list[str | None], seed_words: int):
        starts, hashes = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.seed_words = ids, seed_words
        self.words = [hashes[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        seeds = [np.unique(Runs(words).of(seed_words)) for words in self.words]
        hashes = np.concatenate([np.zeros(0, np.uint64), *seeds])
        owners = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        order = np.argsort(hashes, kind="stable")
        self.seeds, self.owners = hashes[order], owners[order]
        self._maybe = np.zeros(1 << 22, bool)  # most runs of a document fail this test
        self._maybe[self.seeds >> np.uint64(42)] = True

    def shared_seeds(self, runs: np.ndarray) -> np.ndarray:
        """Which of a batch's runs may be seeds of an item."""
        near = np.flatnonzero(self._maybe[runs >> np.uint64(42)])
        return near[np.isin(runs[near], self.seeds)]

    def candidates(self, runs: np.ndarray, coverage: float) -> np.ndarray:
        """Items that can reach ``coverage`` by these shared runs: a tile of n
        words holds more than n / seed_words seeds."""
        runs = np.unique(runs)
        first, last = np.searchsorted(self.seeds, runs), np.searchsorted(self.seeds, runs, side="right")
        owners = np.concatenate([self.owners[a:b] for a, b in zip(first, last, strict=True)])
        items, shared = np.unique(owners, return_counts=True)
        lengths = np.array([len(self.words[i]) for i in items])
        repeats = np.array([len(np.unique(Runs(self.words[i]).of(self.seed_words))) for i in items])
        missing = lengths - self.seed_words + 1 - repeats  # runs that an item repeats count once above
        return items[(shared + missing) * self.seed_words >= coverage * lengths]


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed_words: int = 5,
               id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item_id, coverage, tiles, longest_tile) for each document and item of
    which tiles of at least ``seed_words`` words cover at least ``coverage``.

    Null, blank and shorter texts hold no tile, so they are never found, on
    either side.  Repeated rows each give their own result; empty tables give
    none."""
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-characters // BLOCK_CHARACTERS))
    types = (docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString())
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    schema = f"id {types[0]}, item {types[1]}, coverage double, tiles int, longest_tile int"

    def against(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*shared.value, seed_words)
            for piece in text_pieces(batches):
                starts, words = word_hashes(piece.column("text"))
                runs = Runs(words).of(seed_words)
                hits = known.shared_seeds(runs)
                owner = np.searchsorted(starts, hits, side="right") - 1
                inside = hits + seed_words <= starts[owner + 1]
                hits, owner = hits[inside], owner[inside]
                found = []
                for doc in np.unique(owner):
                    text_words = words[starts[doc]:starts[doc + 1]]
                    for i in known.candidates(runs[hits[owner == doc]], coverage):
                        tiles = greedy_tiles(text_words, known.words[i], seed_words)
                        covered = sum(length for *_, length in tiles) / len(known.words[i])
                        if covered >= coverage:
                            found.append((piece.column("id")[int(doc)].as_py(), known.ids[i], covered, len(tiles), tiles[0][2]))
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], piece.schema.field("id").type), pa.array(columns[1], item_type),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())],
                    ["id", "item", "coverage", "tiles", "longest_tile"])

        leaks = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(search, schema)
        if blocks > 1:  # finish with this block before the next one is loaded
            leaks = stored(leaks, "benchmark-leaks")
            shared.destroy()
        return leaks

    found = reduce(DataFrame.unionByName, map(against, range(blocks)))
    return found.withColumnsRenamed({"id": id_col, "item": item_id})
