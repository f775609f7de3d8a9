"""Seeded hashes that make splits and samples repeatable.

A row's side of a split or its place in a random order is a function of the
row itself (a key and a seed), never of its partition or position, so the
same input gives the same answer however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0.7 * 2**32 as eight lower-case hex digits: the training threshold of a 70/30 split.
TRAIN_70_THRESHOLD = "b3333333"


def seeded_md5(seed: int, key: Column) -> Column:
    """Lower-case hex MD5 of the text '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def fraction_threshold(fraction: float) -> str:
    """Eight hex digits t such that a uniform 32-bit prefix is below t with the given probability."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    value = min(int(round(fraction * 2**32)), 2**32)
    return "1" + "0" * 8 if value == 2**32 else f"{value:08x}"


def md5_below(seed: int, key: Column, fraction: float) -> Column:
    """True when the first eight hex digits of seeded_md5 fall below fraction * 2**32."""
    threshold = TRAIN_70_THRESHOLD if fraction == 0.7 else fraction_threshold(fraction)
    return F.substring(seeded_md5(seed, key), 1, 8) < F.lit(threshold)


def seeded_order_key(seed: int, *cols: Column) -> Column:
    """A 64-bit pseudo-random sort key derived from the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *cols)
