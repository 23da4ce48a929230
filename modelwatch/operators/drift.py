"""Aligned histograms and drift between a target and a baseline.

Bins come from the baseline alone. A categorical attribute is binned by its
value (the union of both sides' values); a numeric one by ``num_bins``
equal-width bins over the baseline min..max, with outliers in the end bins,
or three bins (below, equal, above) when the baseline is constant.

The target is scanned once for all attributes: rows are unpivoted to
(keys, attribute, value), binned against a small edges table and counted, so
only counts are shuffled. A divergence is a sum over the union of bins of
f(p, q). Bins only the baseline has contribute f(0, q), so the sum is taken as
Σ_target bins [f(p, q) - f(0, q)] + Σ_baseline bins f(0, q): periods never
have to be crossed with the baseline's bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.functions.binning import baseline_bin

FLOOR = 1e-6
METRICS = ("psi", "kl_divergence", "js_divergence", "hellinger")


def long_values(df: DataFrame, attributes: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., attribute, value) for every non-null, non-NaN attribute value."""
    cast = df.select(*keys, *[F.col(a).cast("double").alias(a) for a in attributes])
    long = cast.unpivot(list(keys), list(attributes), "attribute", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def baseline_edges(baseline_long: DataFrame, categorical: Iterable[str], num_bins: int = 10,
                   keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., attribute, kind, lo, hi, n_bins, n_base): one small row per attribute."""
    cats = sorted(set(categorical))
    kind = F.when(F.col("attribute").isin(cats), F.lit("cat")).otherwise(F.lit("num")) if cats \
        else F.lit("num")
    return (baseline_long.groupBy(*keys, "attribute")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n_base"))
            .select(*keys, "attribute", kind.alias("kind"), "lo", "hi",
                    F.lit(num_bins).alias("n_bins"), "n_base"))


def bin_key(value: Column | None = None) -> Column:
    """Bin of a value against joined edge columns: the value for categories, else an index."""
    value = F.col("value") if value is None else value
    return (F.when(F.col("kind") == "cat", value)
            .otherwise(baseline_bin(value, F.col("lo"), F.col("hi"), F.col("n_bins")).cast("double")))


def binned_counts(long_df: DataFrame, edges: DataFrame, keys: Sequence[str],
                  edge_keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., attribute, bin_key, count) of target values binned against ``edges``."""
    e = edges.select(*edge_keys, "attribute", "kind", "lo", "hi", "n_bins")
    # One row per attribute and baseline (a model version has one), whatever the size of the log.
    joined = long_df.join(F.broadcast(e), [*edge_keys, "attribute"], "inner")
    return (joined.select(*keys, "attribute", bin_key().alias("bin_key"))
            .where(F.col("bin_key").isNotNull())
            .groupBy(*keys, "attribute", "bin_key").agg(F.count(F.lit(1)).alias("count")))


def with_share(hist: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the share of each bin among its (keys, attribute) counts."""
    w = Window.partitionBy(*keys, "attribute")
    return hist.withColumn(name, F.col("count") / F.sum("count").over(w))


def _xlogy(x: Column, y: Column) -> Column:
    return F.when(x > 0, x * F.log(x / y)).otherwise(F.lit(0.0))


def term(metric: str, p: Column, q: Column) -> Column:
    """Per-bin contribution f(p, q) of a divergence."""
    if metric == "psi":
        P, Q = F.greatest(p, F.lit(FLOOR)), F.greatest(q, F.lit(FLOOR))
        return (P - Q) * F.log(P / Q)
    if metric == "kl_divergence":
        P, Q = F.greatest(p, F.lit(FLOOR)), F.greatest(q, F.lit(FLOOR))
        return P * F.log(P / Q)
    if metric == "js_divergence":
        m = (p + q) / 2.0
        return (_xlogy(p, m) + _xlogy(q, m)) / 2.0
    if metric == "hellinger":
        return F.pow(F.sqrt(p) - F.sqrt(q), 2)
    raise ValueError(f"unknown drift metric {metric!r}")


def finish(metric: str, total: Column) -> Column:
    if metric == "hellinger":
        return F.sqrt(F.greatest(total, F.lit(0.0)) / 2.0)
    return total


def divergence(target_hist: DataFrame, base_hist: DataFrame, metric: str,
               keys: Sequence[str] = (), base_keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., attribute, value) for target histograms against baseline histograms.

    ``target_hist`` has (keys..., attribute, bin_key, count); ``base_hist`` has
    (base_keys..., attribute, bin_key, count) with base_keys a subset of keys.
    Attributes without target values give no row.
    """
    t = with_share(target_hist, keys, "p")
    b = with_share(base_hist, base_keys, "q")
    zero = F.lit(0.0)
    const = (b.groupBy(*base_keys, "attribute")
             .agg(F.sum(term(metric, zero, F.col("q"))).alias("_const")))
    bq = b.select(*base_keys, "attribute", "bin_key", "q")
    joined = t.join(bq, [*base_keys, "attribute", "bin_key"], "left")
    q = F.coalesce(F.col("q"), zero)
    parts = joined.select(*keys, "attribute",
                          (term(metric, F.col("p"), q) - term(metric, zero, q)).alias("_t"))
    sums = parts.groupBy(*keys, "attribute").agg(F.sum("_t").alias("_s"))
    out = sums.join(const, [*base_keys, "attribute"], "left")
    return out.select(*keys, "attribute",
                      finish(metric, F.col("_s") + F.coalesce(F.col("_const"), zero)).alias("value"))


def chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-square distribution: Q(k/2, x/2), the regularised gamma."""
    if x is None or k is None or k <= 0 or x != x:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1.0:
        term_, total, n = 1.0 / a, 1.0 / a, a
        for _ in range(10_000):
            n += 1.0
            term_ *= z / n
            total += term_
            if abs(term_) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    # Continued fraction for the upper tail (modified Lentz).
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(x: pd.Series, k: pd.Series) -> pd.Series:
    """Vectorised p-value of a chi-square statistic (one call per small batch of results)."""
    return pd.Series([chi2_sf(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(x, k)], dtype="float64")


def chi_square(target_hist: DataFrame, base_hist: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pearson two-sample chi-square over bins non-empty on either side.

    Returns (keys..., attribute, statistic, df, p_value); no row without target values.
    """
    t = target_hist.select(*keys, "attribute", "bin_key", F.col("count").alias("t"))
    b = base_hist.select(*keys, "attribute", "bin_key", F.col("count").alias("b"))
    both = t.join(b, [*keys, "attribute", "bin_key"], "full").fillna(0, ["t", "b"])
    w = Window.partitionBy(*keys, "attribute")
    cells = both.select(
        *keys, "attribute", F.col("t").cast("double").alias("t"), F.col("b").cast("double").alias("b"),
        F.sum("t").over(w).cast("double").alias("nt"), F.sum("b").over(w).cast("double").alias("nb"))
    n = F.col("nt") + F.col("nb")
    c = F.col("t") + F.col("b")
    et, eb = F.col("nt") * c / n, F.col("nb") * c / n
    contrib = F.pow(F.col("t") - et, 2) / et + F.pow(F.col("b") - eb, 2) / eb
    stats = (cells.where(F.col("nt") > 0)
             .groupBy(*keys, "attribute")
             .agg(F.sum(contrib).alias("statistic"), (F.count(F.lit(1)) - 1).cast("int").alias("df")))
    return stats.select(*keys, "attribute", "statistic", "df",
                        chi2_upper_tail(F.col("statistic"), F.col("df")).alias("p_value"))


def drift(target: DataFrame, baseline: DataFrame, attributes: Sequence[str],
          categorical: Iterable[str], metric: str = "psi", num_bins: int = 10,
          keys: Sequence[str] = (), base_keys: Sequence[str] = ()) -> DataFrame:
    """Drift of every attribute per target group against the baseline (of the same base_keys).

    ``target`` and ``baseline`` are wide tables; ``keys`` group the target
    (e.g. day, version) and ``base_keys`` select each group's own baseline.
    """
    base_long = long_values(baseline, attributes, base_keys)
    edges = baseline_edges(base_long, categorical, num_bins, base_keys)
    base_hist = binned_counts(base_long, edges, base_keys, base_keys)
    target_hist = binned_counts(long_values(target, attributes, keys), edges, keys, base_keys)
    if metric == "chi_square":
        return chi_square(target_hist, base_hist, keys)
    return divergence(target_hist, base_hist, metric, keys, base_keys)


def reference_profile(baseline: DataFrame, attributes: Sequence[str], categorical: Iterable[str],
                      num_bins: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """Baseline histograms with every bin listed: (keys..., attribute, bin, lower, upper, category, count, share).

    Numeric bins are 0..n-1 with open end bins (NULL outer edges), or below /
    equal / above for a constant baseline; categorical bins are the values in
    ascending order.
    """
    base_long = long_values(baseline, attributes, keys)
    edges = baseline_edges(base_long, categorical, num_bins, keys)
    counts = binned_counts(base_long, edges, keys, keys)
    totals = edges.select(*keys, "attribute", "kind", "lo", "hi", "n_bins", "n_base")
    numeric = totals.where(F.col("kind") == "num").select(
        *keys, "attribute", "lo", "hi", "n_bins", "n_base",
        F.explode(F.sequence(F.lit(0), F.when(F.col("hi") == F.col("lo"), F.lit(2))
                             .otherwise(F.col("n_bins") - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("n_bins")
    const = F.col("hi") == F.col("lo")
    lower = (F.when(const, F.when(F.col("bin") == 0, F.lit(None)).otherwise(F.col("lo")))
             .otherwise(F.when(F.col("bin") == 0, F.lit(None)).otherwise(F.col("lo") + F.col("bin") * width)))
    upper = (F.when(const, F.when(F.col("bin") == 2, F.lit(None)).otherwise(F.col("lo")))
             .otherwise(F.when(F.col("bin") == F.col("n_bins") - 1, F.lit(None))
                        .otherwise(F.col("lo") + (F.col("bin") + 1) * width)))
    num_counts = counts.withColumnRenamed("bin_key", "_bk")
    num_rows = numeric.join(
        num_counts.select(*keys, "attribute", F.col("_bk").cast("int").alias("bin"), "count"),
        [*keys, "attribute", "bin"], "left")
    num_out = num_rows.select(
        *keys, "attribute", F.col("bin").cast("int").alias("bin"), lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"), F.lit(None).cast("string").alias("category"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("n_base")).alias("share"))
    cat = counts.join(totals.where(F.col("kind") == "cat").select(*keys, "attribute", "n_base"),
                      [*keys, "attribute"], "inner")
    w = Window.partitionBy(*keys, "attribute").orderBy("bin_key")
    cat_out = cat.select(
        *keys, "attribute", (F.row_number().over(w) - 1).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.col("bin_key").cast("long").cast("string").alias("category"),
        F.col("count").cast("long").alias("count"), (F.col("count") / F.col("n_base")).alias("share"))
    return num_out.unionByName(cat_out)
