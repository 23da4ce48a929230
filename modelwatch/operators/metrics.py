"""Classification metrics: confusion cells by group, running counts by score, ROC AUC.

Confusion cells are plain ``count_if`` aggregates with map-side combine.

Running counts along a score axis (AUC, fairness curves, PR curves) would
need a window partitioned only by the few groups, which puts a whole group in
one task. Instead the score axis is cut into buckets at approximate quantiles
(computed per group), counts are summed within (group, bucket) windows that
spread over many tasks, and the totals of earlier buckets are added back from
a small per-bucket table. The result is exact; the quantiles only balance work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def predicted_positive(score: Column | str, threshold: float = 0.5) -> Column:
    """1 when score >= threshold, else 0 (NULL score stays NULL)."""
    col = F.col(score) if isinstance(score, str) else score
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise((col >= F.lit(threshold)).cast("int"))


def confusion_cells(df: DataFrame, group_cols: Sequence[str], predicted: str = "predicted",
                    label: str = "label") -> DataFrame:
    """tp, fp, tn, fn per group over rows with a label and a prediction."""
    p, y = F.col(predicted), F.col(label)
    return (df.where(p.isNotNull() & y.isNotNull())
            .groupBy(*group_cols)
            .agg(F.count_if((p == 1) & (y == 1)).alias("tp"),
                 F.count_if((p == 1) & (y == 0)).alias("fp"),
                 F.count_if((p == 0) & (y == 0)).alias("tn"),
                 F.count_if((p == 0) & (y == 1)).alias("fn")))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den == 0, F.lit(None)).otherwise(den).cast("double"))


def rates(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> dict[str, Column]:
    """Named rate expressions over confusion-cell columns."""
    TP, FP, TN, FN = F.col(tp), F.col(fp), F.col(tn), F.col(fn)
    return {
        "accuracy": ratio(TP + TN, TP + FP + TN + FN),
        "precision": ratio(TP, TP + FP),
        "recall": ratio(TP, TP + FN),
        "tpr": ratio(TP, TP + FN),
        "fpr": ratio(FP, FP + TN),
        "f1": ratio(2 * TP, 2 * TP + FP + FN),
    }


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per group and distinct score (labelled, scored rows only)."""
    y = F.col(label)
    return (df.where(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*group_cols, score)
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")))


def _quantile_buckets(df: DataFrame, group_cols: Sequence[str], score: str, n_buckets: int) -> DataFrame:
    """Attach ``_bucket``: index of the score among per-group approximate quantile edges."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    keys = list(group_cols)
    edges = df.groupBy(*keys).agg(F.percentile_approx(score, probs, 1000).alias("_edges"))
    # One row of at most n_buckets edges for each group that a report shows.
    joined = df.join(F.broadcast(edges), keys, "left")
    bucket = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(score)))
    return joined.withColumn("_bucket", bucket).drop("_edges")


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                 descending: bool = False, tie_cols: Sequence[str] = (), n_buckets: int | None = None,
                 with_rank: bool = False, value_range: tuple[float, float] | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` per group along ``order_col`` (then ``tie_cols``).

    Adds ``cum_<col>`` for each summed column (and ``rank`` = running row
    number when ``with_rank``). Rows with equal order keys are summed in the
    order of the tie columns; callers pass distinct keys when ties must share.
    When the order values have a known range (probabilities, confidences),
    ``value_range`` cuts fixed-width buckets and saves the quantile job;
    values outside it fall in the end buckets, so results stay exact. These buckets are narrow: only those with
    values take part, so a group gets as many as its data fill, and scores crowded into a hundredth of the range
    still spread over many tasks.
    """
    keys = list(group_cols)
    n_buckets = n_buckets or (64 if value_range is None else 1 << 12)
    data = df.withColumn("_one", F.lit(1)) if with_rank else df
    cols = list(sum_cols) + (["_one"] if with_rank else [])
    if not keys:
        data = data.withColumn("_g", F.lit(0))
        keys = ["_g"]
    if value_range is None:
        data = _quantile_buckets(data, keys, order_col, n_buckets)
    else:
        lo, hi = value_range
        raw = F.floor((F.col(order_col) - F.lit(lo)) * n_buckets / (hi - lo))
        data = data.withColumn("_bucket", F.least(F.lit(n_buckets - 1), F.greatest(F.lit(0), raw)).cast("int"))
    bucket_dir = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    order_dir = F.col(order_col).desc() if descending else F.col(order_col).asc()
    totals = data.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    w_offsets = Window.partitionBy(*keys).orderBy(bucket_dir).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(w_offsets), F.lit(0)).alias(f"_off_{c}") for c in cols])
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy(order_dir, *[F.col(t) for t in tie_cols])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = data.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in cols])
    out = inner.join(offsets, [*keys, "_bucket"], "left")
    adds = {f"cum_{c}": F.col(f"_in_{c}") + F.col(f"_off_{c}") for c in sum_cols}
    if with_rank:
        adds["rank"] = (F.col("_in__one") + F.col("_off__one")).cast("long")
    out = out.withColumns(adds)
    drop = ["_bucket", *[f"_in_{c}" for c in cols], *[f"_off_{c}" for c in cols]]
    if with_rank:
        drop.append("_one")
    if not group_cols:
        drop.append("_g")
    return out.drop(*drop)


def roc_auc(df: DataFrame, group_cols: Sequence[str], score: str = "prediction_1",
            label: str = "label", n_buckets: int | None = None,
            score_range: tuple[float, float] | None = (0.0, 1.0)) -> DataFrame:
    """Exact ROC AUC per group: sum over positives of (negatives below + half the tied) / (P*N).

    Scores are probabilities by default (``score_range``); pass None for
    unbounded scores, which are then bucketed at approximate quantiles.
    Returns group columns, n_pos, n_neg and auc (NULL with a single class).
    """
    keys = list(group_cols)
    counts = score_counts(df, keys, score, label)
    run = running_sums(counts, keys, score, ["neg"], n_buckets=n_buckets, value_range=score_range)
    part = run.select(*keys, "pos", "neg",
                      (F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_u"))
    agg = part.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                  F.sum("_u").alias("_u"))
    return agg.select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                      ratio(F.col("_u"), F.col("n_pos") * F.col("n_neg")).alias("auc"))
