"""Seeded, partition-independent sampling and splitting by a hash of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def hash_fraction(seed: int, key: str | Column) -> Column:
    """A number in [0, 1) from a seeded hash of the key: the same key always gets the same value."""
    col = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), col)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / _SCALE


def split_column(seed: int, key: str | Column, test_fraction: float) -> Column:
    """'test' for a hash fraction below ``test_fraction``, else 'train'."""
    return F.when(hash_fraction(seed, key) < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def one_in_block_split(seed: int, index: str | Column, block: int) -> Column:
    """'test' for one row of every ``block`` consecutive indices, picked by a seeded hash of the block, else 'train'.

    The share is exact over gapless indices, and no row's side depends on which other rows there are.
    """
    col = F.col(index) if isinstance(index, str) else index
    picked = F.pmod(F.xxhash64(F.lit(seed), F.floor(col / block)), F.lit(block))
    return F.when(picked == F.pmod(col, F.lit(block)), F.lit("test")).otherwise(F.lit("train"))
