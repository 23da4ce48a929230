"""Explanation jobs: attribution importance overall, per segment and per hour, and lookups by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.functions.timecols import round_timestamp, utc
from modelwatch.operators.explain import positive_class_rows
from modelwatch.plans.common import WITH_ACCEPTED, accepted
from modelwatch.sources.tables import read_table

# Mean |attribution| per feature for the positive class (reference SQL piece).
IMPORTANCE_CTE = """importance AS (
  SELECT explainer_attribute AS attribute, avg(abs(explainer_score)) AS importance
  FROM explanations
  WHERE explainer_predicted_attribute = 'prediction_1' AND explainer_score IS NOT NULL
  GROUP BY 1)"""


def importance(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, importance): mean absolute positive-class attribution per feature."""
    rows = positive_class_rows(read_table(spark, root, "explanations"))
    return rows.groupBy(F.col("explainer_attribute").alias("attribute")).agg(
        F.avg(F.abs("explainer_score")).alias("importance"))


def feature_importance(spark: SparkSession, root: str, since: str = "2024-04-20") -> DataFrame:
    """Mean absolute attribution per feature, over all explanations and for a late segment.

    The late segment holds explanations whose inference ID has any logged row
    at or after ``since``; that ID set is joined as a semi join.
    """
    rows = positive_class_rows(read_table(spark, root, "explanations"))
    late_ids = (read_table(spark, root, "inferences")
                .where(F.col("inference_timestamp") >= F.lit(utc(since)))
                .select("inference_id").where(F.col("inference_id").isNotNull()).distinct())
    late = rows.join(late_ids, "inference_id", "left_semi")
    def agg(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("explainer_attribute").agg(
            F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs("explainer_score")).alias("avg_abs")
        ).select(F.lit(name).alias("segment"), "explainer_attribute", "n", "avg_abs")
    return agg(rows, "all").unionByName(agg(late, "late_april"))


FEATURE_IMPORTANCE_SQL = """WITH e AS (
  SELECT * FROM explanations WHERE explainer_predicted_attribute = 'prediction_1' AND explainer_score IS NOT NULL),
late AS (SELECT DISTINCT inference_id FROM inferences
         WHERE inference_timestamp >= TIMESTAMPTZ '2024-04-20 00:00:00+00' AND inference_id IS NOT NULL)
SELECT 'all' AS segment, explainer_attribute, count(*)::BIGINT AS n, avg(abs(explainer_score)) AS avg_abs
FROM e GROUP BY explainer_attribute
UNION ALL
SELECT 'late_april', explainer_attribute, count(*)::BIGINT, avg(abs(explainer_score))
FROM e WHERE inference_id IN (SELECT inference_id FROM late) GROUP BY explainer_attribute"""


def importance_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean absolute attribution per feature, labelled by the hour's end; empty hours left out."""
    rows = positive_class_rows(read_table(spark, root, "explanations"))
    logged = read_table(spark, root, "inferences").where(F.col("inference_id").isNotNull())
    times = logged.groupBy("inference_id").agg(
        F.min(F.struct("received_at", "inference_timestamp")).alias("_f")
    ).select("inference_id", F.col("_f.inference_timestamp").alias("inference_timestamp"))
    joined = rows.join(times, "inference_id", "inner")
    hour_end = round_timestamp("inference_timestamp", "hour") + F.expr("INTERVAL 1 HOUR")
    return joined.groupBy(hour_end.alias("hour_end"), "explainer_attribute").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs("explainer_score")).alias("avg_abs"))


IMPORTANCE_SERIES_SQL = """WITH a AS (
  SELECT inference_id, arg_min(inference_timestamp, received_at) AS inference_timestamp
  FROM inferences WHERE inference_id IS NOT NULL GROUP BY inference_id)
SELECT date_trunc('hour', a.inference_timestamp) + INTERVAL 1 HOUR AS hour_end, e.explainer_attribute,
       count(*)::BIGINT AS n, avg(abs(e.explainer_score)) AS avg_abs
FROM explanations e JOIN a USING (inference_id)
WHERE e.explainer_predicted_attribute = 'prediction_1' AND e.explainer_score IS NOT NULL
GROUP BY 1, 2"""


def explanations_for_ids(spark: SparkSession, root: str, min_limit: float = 500000, version: int = 3,
                         attributes: tuple[str, ...] = ("limit_bal", "age", "pay_0")) -> DataFrame:
    """Positive-class explanation rows of chosen inferences and attributes, repeats once."""
    ids = (accepted(spark, root, ["inference_id", "limit_bal", "version_seq"])
           .where((F.col("limit_bal") >= min_limit) & (F.col("version_seq") == version))
           .select("inference_id"))
    rows = read_table(spark, root, "explanations").where(
        (F.col("explainer_predicted_attribute") == "prediction_1")
        & F.col("explainer_attribute").isin(list(attributes)))
    chosen = rows.join(ids, "inference_id", "left_semi")
    return chosen.select("inference_id", "explainer_algo", "explainer_attribute", "explainer_score").distinct()


EXPLANATIONS_FOR_IDS_SQL = f"""{WITH_ACCEPTED}
SELECT DISTINCT inference_id, explainer_algo, explainer_attribute, explainer_score
FROM explanations
WHERE explainer_predicted_attribute = 'prediction_1' AND explainer_attribute IN ('limit_bal', 'age', 'pay_0')
  AND inference_id IN (SELECT inference_id FROM accepted WHERE limit_bal >= 500000 AND version_seq = 3)"""
