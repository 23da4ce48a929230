"""Enrichment jobs: anomaly scores, the enriched wide view and low-accuracy hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.operators import enrich as E
from modelwatch.operators.explain import positive_class_rows
from modelwatch.plans.common import (WITH_ACCEPTED, WITH_LABELLED, accepted, baseline, labelled)
from modelwatch.sources.tables import read_table
from modelwatch.spec import CREDIT_CATEGORICAL, CREDIT_FEATURES


def anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each accepted inference's features from the baseline, as d/(1+d) in [0, 1)."""
    rows = accepted(spark, root, ["inference_id", *CREDIT_FEATURES])
    moments = E.baseline_moments(baseline(spark, root), CREDIT_FEATURES)
    rows = rows.withColumn("_m", moments)
    return rows.select("inference_id", E.anomaly_score(F.col("_m"), CREDIT_FEATURES).alias("anomaly_score"))


def _anomaly_sql() -> str:
    stats = ", ".join(f"avg(CASE WHEN NOT (isfinite({f}::DOUBLE) OR isinf({f}::DOUBLE)) THEN NULL ELSE {f}::DOUBLE END) AS m_{f}, "
                      f"stddev_pop(CASE WHEN NOT (isfinite({f}::DOUBLE) OR isinf({f}::DOUBLE)) THEN NULL ELSE {f}::DOUBLE END) AS s_{f}"
                      for f in CREDIT_FEATURES)
    sq = " + ".join(f"CASE WHEN {f} IS NOT NULL AND s_{f} > 0 THEN pow(({f} - m_{f}) / s_{f}, 2) ELSE 0 END"
                    for f in CREDIT_FEATURES)
    cnt = " + ".join(f"CASE WHEN {f} IS NOT NULL AND s_{f} > 0 THEN 1 ELSE 0 END" for f in CREDIT_FEATURES)
    return f"""{WITH_ACCEPTED},
st AS (SELECT {stats} FROM reference_rows),
d AS (SELECT inference_id, ({sq}) AS ss, ({cnt}) AS k FROM accepted, st)
SELECT inference_id, CASE WHEN k > 0 THEN sqrt(ss / k) / (1 + sqrt(ss / k)) END AS anomaly_score FROM d"""


ANOMALY_SCORES_SQL = _anomaly_sql()


def enriched_view(spark: SparkSession, root: str,
                  attributes: tuple[str, ...] = ("limit_bal", "age", "pay_0")) -> DataFrame:
    """Accepted inferences beside their anomaly score and positive-class attributions in wide form."""
    rows = accepted(spark, root, ["inference_id", "prediction_1", *CREDIT_FEATURES])
    moments = E.baseline_moments(baseline(spark, root), CREDIT_FEATURES)
    scored = rows.withColumn("_m", moments).select(
        "inference_id", "prediction_1", E.anomaly_score(F.col("_m"), CREDIT_FEATURES).alias("anomaly_score"))
    expl = positive_class_rows(read_table(spark, root, "explanations")).where(
        F.col("explainer_attribute").isin(list(attributes)))
    wide = (expl.groupBy("inference_id").pivot("explainer_attribute", list(attributes))
            .agg(F.max("explainer_score")))
    wide = wide.select("inference_id", *[F.col(a).alias(f"attr_{a}") for a in attributes])
    return scored.join(wide, "inference_id", "left").select(
        "inference_id", "prediction_1", "anomaly_score", *[f"attr_{a}" for a in attributes])


ENRICHED_VIEW_SQL = f"""WITH s AS ({ANOMALY_SCORES_SQL}),
{WITH_ACCEPTED[5:]},
e AS (SELECT inference_id,
        max(explainer_score) FILTER (WHERE explainer_attribute = 'limit_bal') AS attr_limit_bal,
        max(explainer_score) FILTER (WHERE explainer_attribute = 'age') AS attr_age,
        max(explainer_score) FILTER (WHERE explainer_attribute = 'pay_0') AS attr_pay_0
      FROM explanations WHERE explainer_predicted_attribute = 'prediction_1' GROUP BY inference_id)
SELECT a.inference_id, a.prediction_1, s.anomaly_score, e.attr_limit_bal, e.attr_age, e.attr_pay_0
FROM accepted a JOIN s USING (inference_id) LEFT JOIN e USING (inference_id)"""


def hotspots(spark: SparkSession, root: str, min_rows: int = 30, top: int = 20) -> DataFrame:
    """The slices of one or two binned features where the model is least accurate."""
    rows = labelled(spark, root, ["inference_id", "prediction_1", *CREDIT_FEATURES])
    rows = rows.where(F.col("label").isNotNull())
    rows = rows.withColumn("_e", E.baseline_edges_scalar(baseline(spark, root), CREDIT_FEATURES))
    bins = E.drift_bin_columns(F.col("_e"), CREDIT_FEATURES, CREDIT_CATEGORICAL)
    return E.hotspots(rows, bins, F.col("predicted") == F.col("label"), min_rows, top)


def _hotspots_sql() -> str:
    cats = ", ".join(f"'{c}'" for c in sorted(CREDIT_CATEGORICAL))
    feats = ", ".join(CREDIT_FEATURES)
    cast = ", ".join(f"CASE WHEN NOT (isfinite({f}::DOUBLE) OR isinf({f}::DOUBLE)) THEN NULL ELSE {f}::DOUBLE END AS {f}" for f in CREDIT_FEATURES)
    return f"""{WITH_LABELLED},
lab AS (SELECT inference_id, CASE WHEN predicted = label THEN 1 ELSE 0 END AS c, {cast}
        FROM labelled WHERE label IS NOT NULL),
ll AS (UNPIVOT lab ON {feats} INTO NAME attribute VALUE value),
bl AS (UNPIVOT (SELECT {cast} FROM reference_rows) ON {feats} INTO NAME attribute VALUE value),
e AS (SELECT attribute, min(value) AS lo, max(value) AS hi FROM bl GROUP BY attribute),
b AS (SELECT ll.inference_id, ll.c, ll.attribute,
        (CASE WHEN ll.attribute IN ({cats}) THEN ll.value
              WHEN e.hi = e.lo THEN (CASE WHEN ll.value < e.lo THEN 0 WHEN ll.value = e.lo THEN 1 ELSE 2 END)
              ELSE least(9, greatest(0, floor((ll.value - e.lo) * 10 / (e.hi - e.lo)))) END)::INTEGER AS bin
      FROM ll JOIN e USING (attribute)),
slices AS (
  SELECT attribute AS feature_1, bin AS bin_1, NULL::VARCHAR AS feature_2, NULL::INTEGER AS bin_2, count(*) AS n,
         avg(c) AS accuracy FROM b GROUP BY ALL
  UNION ALL
  SELECT x.attribute, x.bin, y.attribute, y.bin, count(*), avg(x.c)
  FROM b x JOIN b y ON x.inference_id = y.inference_id AND x.attribute < y.attribute GROUP BY 1, 2, 3, 4),
overall AS (SELECT avg(c) AS acc FROM lab)
SELECT feature_1, bin_1, feature_2, bin_2, n::BIGINT AS n, accuracy, (SELECT acc FROM overall) - accuracy AS deficit
FROM slices WHERE n >= 30
ORDER BY deficit DESC, n DESC, feature_1 NULLS FIRST, bin_1, feature_2 NULLS FIRST, bin_2 NULLS FIRST LIMIT 20"""


HOTSPOTS_SQL = _hotspots_sql()
