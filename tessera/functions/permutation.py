"""Random orders of numbered rows as an expression, without sorting."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rounds of swaps; each one moves about half of all positions.
ROUNDS = 40


def round_keys(seed: str, rounds: int = ROUNDS) -> list[int]:
    """A random number below 2**62 for each round, fixed by ``seed``."""
    return [int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:16], 16) >> 2 for i in range(rounds)]


def permuted(position: Column, total: int, seed: str) -> Column:
    """Where a random permutation of 0 .. ``total`` - 1 puts ``position``.

    Every round pairs each position with another one, by a random sum that the two
    have modulo ``total``, and swaps the pair or not by a random bit that both agree
    on (a swap-or-not shuffle).  So each round, and all of them together, is a
    permutation for any ``total``, and each row finds its place on its own."""
    size = F.lit(max(total, 1)).cast("long")

    def swap_or_not(place: Column, key: Column) -> Column:
        partner = F.pmod(key - place, size)
        return F.when(F.xxhash64(key, F.greatest(place, partner)) % 2 == 0, partner).otherwise(place)

    keys = F.array(*[F.lit(key).cast("long") for key in round_keys(seed)])
    return F.aggregate(keys, position.cast("long"), swap_or_not)
