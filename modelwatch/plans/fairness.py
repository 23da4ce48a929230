"""Fairness jobs of the credit model: parity, per-group confusion and equal-opportunity thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.functions.binning import cut_bins
from modelwatch.operators import fairness as FA
from modelwatch.plans.common import WITH_ACCEPTED, WITH_LABELLED, accepted, labelled

# Sensitive groups: sex, education and the right-closed age bins (<=35, <=55, >55).
AGE_CUTS = (35, 55)


def _parity_groups() -> dict[str, object]:
    return {"sex": "sex", "education": "education", "age_group": cut_bins("age", AGE_CUTS)}


def demographic_parity(spark: SparkSession, root: str) -> DataFrame:
    """Positive-prediction rate per sensitive group and its ratio to the best-treated group."""
    rows = labelled(spark, root, ["inference_id", "sex", "education", "age", "prediction_1"])
    return FA.demographic_parity(rows, _parity_groups())


_AGE_GROUP_SQL = "CASE WHEN age IS NULL THEN NULL WHEN age <= 35 THEN 0 WHEN age <= 55 THEN 1 ELSE 2 END"

DEMOGRAPHIC_PARITY_SQL = f"""{WITH_LABELLED},
long AS (SELECT 'sex' AS attribute, CAST(sex AS VARCHAR) AS grp, predicted FROM labelled
         UNION ALL SELECT 'education', CAST(education AS VARCHAR), predicted FROM labelled
         UNION ALL SELECT 'age_group', CAST({_AGE_GROUP_SQL} AS VARCHAR), predicted FROM labelled),
g AS (SELECT attribute, grp, count(*)::BIGINT AS n, avg(predicted::DOUBLE) AS positive_rate
      FROM long WHERE grp IS NOT NULL GROUP BY ALL)
SELECT attribute, grp, n, positive_rate,
       positive_rate / nullif(max(positive_rate) OVER (PARTITION BY attribute), 0) AS ratio FROM g"""


def group_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix and rates per sex and age group over labelled rows."""
    rows = labelled(spark, root, ["inference_id", "sex", "age", "prediction_1"])
    return FA.group_confusion(rows, {"sex": "sex", "age_group": cut_bins("age", AGE_CUTS)})


GROUP_CONFUSION_SQL = f"""{WITH_LABELLED},
long AS (SELECT 'sex' AS attribute, CAST(sex AS VARCHAR) AS grp, predicted, label FROM labelled
         UNION ALL SELECT 'age_group', CAST({_AGE_GROUP_SQL} AS VARCHAR), predicted, label FROM labelled),
c AS (SELECT attribute, grp,
        count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn, count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
      FROM long WHERE grp IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT attribute, grp, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
  tp::DOUBLE / nullif(tp + fn, 0) AS tpr, fp::DOUBLE / nullif(fp + tn, 0) AS fpr,
  tp::DOUBLE / nullif(tp + fp, 0) AS precision, (tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS accuracy
FROM c"""


def mitigation_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per-sex thresholds along the equal-opportunity curve, with overall accuracy and the best index."""
    rows = labelled(spark, root, ["inference_id", "sex", "prediction_1"])
    rows = rows.where(F.col("label").isNotNull() & F.col("sex").isNotNull())
    return FA.equal_opportunity_curves(rows, "sex")


MITIGATION_CURVES_SQL = f"""{WITH_LABELLED},
lab AS (SELECT sex, prediction_1 AS s, label FROM labelled WHERE label IS NOT NULL AND sex IS NOT NULL),
tot AS (SELECT sex, sum(label) AS P, count(*) - sum(label) AS N FROM lab GROUP BY sex),
vals AS (SELECT sex, s, sum(label) AS pos, count(*) - sum(label) AS neg FROM lab GROUP BY sex, s),
cum AS (SELECT sex, s, sum(pos) OVER (PARTITION BY sex ORDER BY s DESC) AS pos_ge,
               sum(neg) OVER (PARTITION BY sex ORDER BY s DESC) AS neg_ge FROM vals),
idx AS (SELECT i AS idx FROM range(0, 1001) r(i)),
thr AS (SELECT idx.idx, c.sex, max(c.s) AS threshold
        FROM idx JOIN cum c ON TRUE JOIN tot t ON c.sex = t.sex
        WHERE t.P > 0 AND 1000 * c.pos_ge >= idx.idx * t.P GROUP BY idx.idx, c.sex),
grid AS (SELECT idx.idx, t.sex, t.P, t.N FROM idx, tot t),
pts AS (SELECT g.idx, g.sex, thr.threshold, c.pos_ge / g.P AS tpr,
               CASE WHEN thr.threshold IS NULL THEN g.N ELSE c.pos_ge + g.N - c.neg_ge END AS correct
        FROM grid g LEFT JOIN thr ON g.idx = thr.idx AND g.sex = thr.sex
        LEFT JOIN cum c ON c.sex = g.sex AND c.s = thr.threshold),
acc AS (SELECT idx, sum(correct) / (SELECT sum(P + N) FROM tot) AS accuracy FROM pts GROUP BY idx),
best AS (SELECT idx FROM acc ORDER BY accuracy DESC, idx LIMIT 1)
SELECT pts.idx::INTEGER AS idx, pts.sex, pts.threshold, pts.tpr, acc.accuracy, pts.idx = (SELECT idx FROM best) AS best
FROM pts JOIN acc USING (idx)"""


def mitigation_thresholds(spark: SparkSession, root: str, idx: int = 300, default: float = 0.5) -> DataFrame:
    """Apply the per-sex equal-opportunity thresholds at one curve index to every accepted inference."""
    thresholds = (mitigation_curves(spark, root).where(F.col("idx") == idx)
                  .select("sex", F.col("threshold").alias("_thr")))
    rows = accepted(spark, root, ["inference_id", "sex", "prediction_1"])
    # One threshold per group value; broadcast after checking that there are few.
    joined = rows.join(F.broadcast(thresholds), "sex", "left")  # a row for each code of sex
    thr = F.coalesce(F.col("_thr"), F.lit(default))
    return joined.select("inference_id", "sex", thr.alias("threshold"),
                         (F.col("prediction_1") >= thr).cast("int").alias("predicted"))


MITIGATION_THRESHOLDS_SQL = f"""WITH curves AS ({MITIGATION_CURVES_SQL}),
{WITH_ACCEPTED[5:]}
SELECT a.inference_id, a.sex, coalesce(c.threshold, 0.5) AS threshold,
       (CASE WHEN a.prediction_1 >= coalesce(c.threshold, 0.5) THEN 1 ELSE 0 END)::INTEGER AS predicted
FROM accepted a LEFT JOIN (SELECT sex, threshold FROM curves WHERE idx = 300) c ON a.sex = c.sex"""
