"""Binning expressions: right-closed cut bins and equal-width histogram bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_bins(value: Column | str, cuts: Sequence[float]) -> Column:
    """Right-closed bins with open ends: bin i holds cuts[i-1] < x <= cuts[i].

    With cuts (35, 55): x <= 35 is 0, 35 < x <= 55 is 1, x > 55 is 2, NULL stays NULL.
    """
    col = F.col(value) if isinstance(value, str) else value
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(col <= F.lit(cut), F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def equal_width_bin(value: Column, lo: Column, hi: Column, n: Column | int) -> Column:
    """Bin index of ``value`` among n equal-width bins over [lo, hi].

    Values outside the range land in the end bins; a constant range
    (lo == hi) gives the single bin 0.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    raw = F.floor((value - lo) * n_col / (hi - lo))
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(hi == lo, F.lit(0))
            .otherwise(F.least(n_col - 1, F.greatest(F.lit(0), raw)).cast("int")))


def baseline_bin(value: Column, lo: Column, hi: Column, n: Column | int) -> Column:
    """Drift bin against baseline edges: equal width, or below/equal/above for a constant baseline."""
    n_col = F.lit(n) if isinstance(n, int) else n
    raw = F.floor((value - lo) * n_col / (hi - lo))
    return (F.when(value.isNull() | lo.isNull(), F.lit(None).cast("int"))
            .when(hi == lo, F.when(value < lo, F.lit(0)).when(value == lo, F.lit(1)).otherwise(F.lit(2)))
            .otherwise(F.least(n_col - 1, F.greatest(F.lit(0), raw)).cast("int")))
