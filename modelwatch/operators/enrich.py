"""Enrichments: anomaly scores against baseline moments, and low-accuracy hotspots.

Baseline moments (and bin edges) are one small row, attached to the rows as
a single scalar-subquery column: Spark runs it once and keeps the per-row
work inside whole-stage codegen, with no join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.functions.binning import baseline_bin
from modelwatch.operators.ingest import null_nan


def baseline_moments(baseline: DataFrame, features: Sequence[str]) -> Column:
    """Scalar struct of mean_<f> and sd_<f> (population) per feature, nulls skipped."""
    clean = null_nan(baseline.select(*[F.col(f).cast("double").alias(f) for f in features]))
    stats = clean.agg(*[F.avg(f).alias(f"mean_{f}") for f in features],
                      *[F.stddev_pop(f).alias(f"sd_{f}") for f in features])
    return stats.select(F.struct(*stats.columns).alias("m")).scalar()


def fixed_moments(baseline: DataFrame, features: Sequence[str]) -> Column:
    """``baseline_moments`` computed now, as constants: a stream that scores batch after batch reads the baseline once."""
    found = baseline.sparkSession.range(1).select(baseline_moments(baseline, features).alias("m")).first().m  # one row
    return F.struct(*[F.lit(v).cast("double").alias(k) for k, v in found.asDict().items()])


def anomaly_score(moments: Column, features: Sequence[str]) -> Column:
    """d/(1+d) with d the root mean square z-score over usable features; NULL when none is usable.

    A feature is usable for a row when its value is not NULL and the baseline
    deviation is positive.
    """
    sq, used = [], []
    for f in features:
        sd = moments.getField(f"sd_{f}")
        ok = F.col(f).isNotNull() & sd.isNotNull() & (sd > 0)
        z = (F.col(f).cast("double") - moments.getField(f"mean_{f}")) / sd
        sq.append(F.when(ok, z * z).otherwise(F.lit(0.0)))
        used.append(F.when(ok, F.lit(1)).otherwise(F.lit(0)))
    total, count = sq[0], used[0]
    for a, b in zip(sq[1:], used[1:]):
        total, count = total + a, count + b
    d = F.sqrt(total / count)
    return F.when(count > 0, d / (1 + d)).otherwise(F.lit(None).cast("double"))


def cell_means(cells: int) -> Callable:
    """Mean grey value of each of ``cells`` x ``cells`` equal cells of an image, row by row, from (height, width, pixels).

    NULL for an image whose pixels are missing, in part or in all, or do not fill its height and width, or whose sides the
    cells do not divide.
    """
    def means(height: pd.Series, width: pd.Series, pixels: pd.Series) -> pd.Series:
        out = []
        for h, w, grey in zip(height, width, pixels):
            fits = grey is not None and h > 0 and w > 0 and len(grey) == h * w and h % cells == 0 and w % cells == 0
            grey = np.asarray(grey, dtype=float) if fits else None  # a missing pixel becomes NaN
            usable = fits and not np.isnan(grey).any()
            out.append(grey.reshape(cells, int(h) // cells, cells, int(w) // cells).mean(axis=(1, 3)).ravel() if usable else None)
        return pd.Series(out, dtype=object)
    return F.pandas_udf(means, "array<double>")


def score_arrays(rows: DataFrame, baseline: DataFrame, column: str) -> DataFrame:
    """``rows`` with the ``anomaly_score`` of an array of features against the arrays of ``baseline``, all of one length.

    d/(1+d) with d the root mean square z-score over the positions whose baseline deviation is positive; NULL without any.
    """
    places = baseline.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    moments = places.where("sd > 0").agg(F.collect_list(F.struct("at", "mean", "sd")).alias("_moments"))  # one row, an entry per position
    squares = F.transform("_moments", lambda m: F.pow((F.get(F.col(column), m["at"]) - m["mean"]) / m["sd"], 2))
    d = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / F.size("_moments"))
    return rows.crossJoin(F.broadcast(moments)).withColumn("anomaly_score", F.when(F.size("_moments") > 0, d / (1 + d))).drop("_moments")


def baseline_edges_scalar(baseline: DataFrame, features: Sequence[str]) -> Column:
    """Scalar struct of lo_<f> and hi_<f> per feature over the baseline (NaN as NULL)."""
    clean = null_nan(baseline.select(*[F.col(f).cast("double").alias(f) for f in features]))
    stats = clean.agg(*[F.min(f).alias(f"lo_{f}") for f in features],
                      *[F.max(f).alias(f"hi_{f}") for f in features])
    return stats.select(F.struct(*stats.columns).alias("e")).scalar()


def drift_bin_columns(edges: Column, features: Sequence[str], categorical: Iterable[str],
                      num_bins: int = 10) -> dict[str, Column]:
    """Per feature, its drift bin: the value for categorical features, else the baseline bin index."""
    cats = set(categorical)
    out = {}
    for f in features:
        value = F.col(f).cast("double")
        if f in cats:
            out[f] = F.col(f).cast("int")
        else:
            out[f] = baseline_bin(value, edges.getField(f"lo_{f}"), edges.getField(f"hi_{f}"), num_bins)
    return out


def _cooccurrences(features: int):
    """Counts rows and hits for each bin and each pair of bins: products of a batch's matrix of bin indicators with itself.

    All rows together are counted as a bin of one more feature.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[tuple[int, int], int] = {}
        n, hits, rows, correct = np.zeros((0, 0)), np.zeros((0, 0)), 0, 0
        for frame in frames:
            rows += len(frame)
            correct += int(frame.iloc[:, 0].sum())
            cells = []
            for f in range(features):
                bins = frame.iloc[:, f + 1]
                known = np.flatnonzero(bins.notna())
                values, at = np.unique(bins.iloc[known].to_numpy(np.int64), return_inverse=True)
                own = np.array([places.setdefault((f, int(v)), len(places)) for v in values], np.int64)
                cells.append((known, own[at]))
            member = np.zeros((len(frame), len(places)), np.float32)
            for known, at in cells:
                member[known, at] = 1
            grown = [np.zeros((len(places), len(places))) for _ in range(2)]
            for total, old in zip(grown, (n, hits)):
                total[:len(old), :len(old)] = old
            n, hits = grown
            n += member.T @ member
            right = member[frame.iloc[:, 0].to_numpy() == 1]
            hits += right.T @ right
        keys = np.array(list(places), np.int64).reshape(-1, 2)
        one, two = np.nonzero(n)
        kept = (keys[one, 0] < keys[two, 0]) | (one == two)
        one, two = one[kept], two[kept]
        single = one == two
        yield pd.DataFrame({"_f1": keys[one, 0], "bin_1": keys[one, 1], "_f2": pd.array(keys[two, 0], "Int32"), "bin_2": pd.array(keys[two, 1], "Int32"),
                            "n": n[one, two].astype(np.int64), "hits": hits[one, two].astype(np.int64)}).assign(
            _f2=lambda d: d["_f2"].mask(single), bin_2=lambda d: d["bin_2"].mask(single))
        yield pd.DataFrame({"_f1": [features], "bin_1": 0, "_f2": None, "bin_2": None, "n": rows, "hits": correct})
    return run


def hotspots(rows: DataFrame, bins: dict[str, Column], correct: Column, min_rows: int = 30,
             top: int = 20) -> DataFrame:
    """Slices of one bin of one feature, or one bin each of two features, ranked by accuracy deficit.

    Each task adds up small matrices of how often bins occur together, in all rows and in correct ones, so rows are
    never expanded to the slices they belong to. Batches are counted in single precision, which is exact for their size.
    """
    names = sorted(bins)
    binned = rows.select(correct.cast("int").alias("_c"), *[bins[n].cast("int").alias(f"_b_{n}") for n in names])
    counted = binned.mapInPandas(_cooccurrences(len(names)), "_f1 int, bin_1 int, _f2 int, bin_2 int, n long, hits long").groupBy(
        "_f1", "bin_1", "_f2", "bin_2").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    name_of = F.array(*[F.lit(n) for n in names])
    # get() is 0-based and gives NULL for a NULL position (single-feature slices).
    per = counted.select(F.get(name_of, F.col("_f1")).alias("feature_1"), "bin_1",
                         F.get(name_of, F.col("_f2")).alias("feature_2"), "bin_2", "n", "hits")
    # Only counts of slices are left: a few thousand rows whatever the input.
    overall = F.max(F.when(F.col("feature_1").isNull(), F.col("hits") / F.col("n"))).over(Window.partitionBy())
    ranked = per.withColumn("accuracy", F.col("hits") / F.col("n")).withColumn("deficit", overall - F.col("accuracy")).where(
        F.col("feature_1").isNotNull() & (F.col("n") >= min_rows))
    return (ranked.orderBy(F.col("deficit").desc(), F.col("n").desc(), F.col("feature_1").asc_nulls_first(),
                           F.col("bin_1"), F.col("feature_2").asc_nulls_first(), F.col("bin_2").asc_nulls_first())
            .limit(top)
            .select("feature_1", F.col("bin_1").cast("int"), "feature_2", F.col("bin_2").cast("int"),
                    F.col("n").cast("long"), "accuracy", "deficit"))
