"""Group fairness: positive rates and confusion per sensitive group, equal-opportunity curves.

The equal-opportunity curve needs, per group and grid index ``idx`` (target
TPR idx/1000), the highest score t whose TPR reaches the target. That is the
k-th largest positive score, k = ceil(idx * P / 1000). Each distinct positive
score covers a contiguous range of k and hence of idx, so the curve is built
by exploding that short idx range per score step, with no join of the grid
against the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.operators.metrics import confusion_cells, rates, ratio, running_sums, score_counts


def sensitive_long(df: DataFrame, attributes: dict[str, object], keep: Sequence[str]) -> DataFrame:
    """Unpivot sensitive group columns to (keep..., attribute, grp as text), skipping NULL groups."""
    cols = {name: (F.col(expr) if isinstance(expr, str) else expr).cast("string") for name, expr in attributes.items()}
    wide = df.select(*keep, *[c.alias(n) for n, c in cols.items()])
    long = wide.unpivot(list(keep), list(cols), "attribute", "grp")
    return long.where(F.col("grp").isNotNull())


def demographic_parity(df: DataFrame, attributes: dict[str, object], predicted: str = "predicted") -> DataFrame:
    """Positive-prediction rate per (attribute, group) and its ratio to the attribute's best rate."""
    long = sensitive_long(df, attributes, [predicted])
    per = long.groupBy("attribute", "grp").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                               F.avg(F.col(predicted).cast("double")).alias("positive_rate"))
    best = F.max("positive_rate").over(Window.partitionBy("attribute"))
    return per.withColumn("ratio", ratio(F.col("positive_rate"), best))


def group_confusion(df: DataFrame, attributes: dict[str, object], predicted: str = "predicted",
                    label: str = "label") -> DataFrame:
    """Confusion cells and rates per (attribute, group) over labelled rows."""
    long = sensitive_long(df.where(F.col(label).isNotNull()), attributes, [predicted, label])
    cells = confusion_cells(long, ["attribute", "grp"], predicted, label)
    r = rates()
    return cells.select("attribute", "grp", *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
                        r["tpr"].alias("tpr"), r["fpr"].alias("fpr"), r["precision"].alias("precision"),
                        r["accuracy"].alias("accuracy"))


def equal_opportunity_curves(df: DataFrame, group: str, score: str = "prediction_1", label: str = "label",
                             steps: int = 1000) -> DataFrame:
    """Per idx 0..steps and group: threshold reaching TPR idx/steps, TPR achieved, overall accuracy, best.

    ``df`` holds labelled rows with a non-null group. A group without
    positives has a NULL threshold and predicts no positives.
    """
    counts = score_counts(df, [group], score, label)
    run = running_sums(counts, [group], score, ["pos", "neg"], descending=True, value_range=(0.0, 1.0))
    totals = counts.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = run.join(totals, group, "inner")
    correct = F.col("cum_pos") + (F.col("N") - F.col("cum_neg"))
    a = F.col("cum_pos") - F.col("pos")
    lo = F.greatest(F.lit(1), F.floor(a * steps / F.col("P")).cast("int") + 1)
    hi = F.least(F.lit(steps), F.floor(F.col("cum_pos") * steps / F.col("P")).cast("int"))
    steps_rows = (run.where((F.col("pos") > 0) & (F.col("P") > 0))
                  .select(group, F.col(score).alias("threshold"), (F.col("cum_pos") / F.col("P")).alias("tpr"),
                          correct.alias("correct"), lo.alias("lo"), hi.alias("hi"))
                  .where(F.col("lo") <= F.col("hi"))
                  .select(group, "threshold", "tpr", "correct", F.explode(F.sequence("lo", "hi")).alias("idx")))
    top = run.groupBy(group).agg(F.max_by(F.struct(F.col(score).alias("threshold"), (F.col("cum_pos") / F.col("P"))
                                                   .alias("tpr"), correct.alias("correct")), F.col(score)).alias("m"),
                                 F.first("P").alias("P"))
    zero = top.where(F.col("P") > 0).select(group, "m.threshold", "m.tpr", "m.correct", F.lit(0).alias("idx"))
    no_pos = totals.where(F.col("P") == 0).select(
        group, F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("double").alias("tpr"),
        F.col("N").alias("correct"), F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("idx"))
    curve = steps_rows.unionByName(zero).unionByName(no_pos)
    n_all = totals.agg((F.sum("P") + F.sum("N")).alias("n")).select("n").scalar()
    w_idx = Window.partitionBy("idx")
    acc = curve.withColumn("accuracy", F.sum("correct").over(w_idx) / n_all)
    # The best index is a single row of a steps+1 row table.
    best_idx = (acc.select("idx", "accuracy").distinct()
                .orderBy(F.col("accuracy").desc(), F.col("idx")).limit(1).select("idx").scalar())
    return acc.select(F.col("idx").cast("int"), F.col(group), F.col("threshold").cast("double"),
                      F.col("tpr").cast("double"), "accuracy", (F.col("idx") == best_idx).alias("best"))
