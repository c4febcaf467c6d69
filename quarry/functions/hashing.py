"""Seeded, partition-independent pseudo-random numbers from row keys.

``uniform_from_key`` maps (seed, key) to a number in [0, 1) from the first eight
hex digits of ``md5("<seed>:<key>")``.  It depends only on the seed and the key,
so splits, folds and bootstrap weights are identical however the input is
ordered or partitioned, and survive recomputation after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cleaning import col_


def uniform_from_key(key: str | Column, seed: int | str, salt: str = "") -> Column:
    text = F.concat(F.lit(f"{seed}{salt}:"), col_(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 32))
