"""Seeded, partitioning-independent pseudo-random values.

``rand(seed)`` depends on how rows are split into partitions.  These helpers
hash the seed, a per-column tag and a stable row key with ``xxhash64``
instead, so a row gets the same value however the work is split or retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters random text is drawn from: a to z without 'w' (25 letters).
LETTERS = "abcdefghijklmnopqrstuvxyz"


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """Integer uniform on ``[lo, hi]`` (both ends inclusive)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")


def random_letters(seed: int, tag: str, min_len: int, max_len: int, *keys: Column) -> Column:
    """A string of ``min_len`` to ``max_len`` letters from ``LETTERS``."""
    length = uniform_int(seed, tag + ".len", min_len, max_len, *keys)
    positions = F.sequence(F.lit(1), length)
    letters = F.transform(
        positions,
        lambda i: F.substring(F.lit(LETTERS),
                              (F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *keys, i),
                                      F.lit(len(LETTERS))) + 1).cast("int"), 1))
    return F.array_join(letters, "")
