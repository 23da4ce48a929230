"""Drift jobs: every attribute of the accepted inferences against the baseline histograms.

One scan of the accepted rows bins all 24 attributes; only bin counts are
shuffled. The reference SQL builds the full bin grid explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.functions.timecols import utc
from modelwatch.operators import drift as D
from modelwatch.plans.common import (DRIFT_ATTRIBUTES, WITH_ACCEPTED, accepted, baseline, drift_bins_sql,
                                     drift_grid_sql, drift_value_sql)
from modelwatch.plans.explain import importance, IMPORTANCE_CTE
from modelwatch.session import new_output_dir
from modelwatch.spec import CREDIT_CATEGORICAL


def _target(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return accepted(spark, root, ["inference_id", *extra, *DRIFT_ATTRIBUTES])


def _overall(spark: SparkSession, root: str, metric: str) -> DataFrame:
    return D.drift(_target(spark, root), baseline(spark, root), DRIFT_ATTRIBUTES, CREDIT_CATEGORICAL, metric)


def _overall_sql(metric: str, where: str = "") -> str:
    return f"""{WITH_ACCEPTED},
tgt AS (SELECT * FROM accepted {where}),
{drift_bins_sql('tgt')},
{drift_grid_sql()}
SELECT attribute, {drift_value_sql(metric)} AS value FROM grid GROUP BY attribute"""


def drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of every attribute, all accepted inferences against the baseline."""
    return _overall(spark, root, "psi")


def drift_kl(spark: SparkSession, root: str) -> DataFrame:
    """KL divergence of every attribute, all accepted inferences against the baseline."""
    return _overall(spark, root, "kl_divergence")


def drift_js(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon divergence of every attribute, all accepted inferences against the baseline."""
    return _overall(spark, root, "js_divergence")


def drift_hellinger(spark: SparkSession, root: str, version: int = 3, start: str = "2024-04-01") -> DataFrame:
    """Hellinger distance of every attribute for one version's inferences since ``start``."""
    cols = ["inference_id", "version_seq", "inference_timestamp", *DRIFT_ATTRIBUTES]
    target = accepted(spark, root, cols).where(
        (F.col("version_seq") == version) & (F.col("inference_timestamp") >= F.lit(utc(start))))
    return D.drift(target, baseline(spark, root), DRIFT_ATTRIBUTES, CREDIT_CATEGORICAL, "hellinger")


def drift_hypothesis_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test per attribute of the accepted inferences against the baseline."""
    return D.drift(_target(spark, root), baseline(spark, root), DRIFT_ATTRIBUTES, CREDIT_CATEGORICAL,
                   "chi_square")


DRIFT_PSI_SQL = _overall_sql("psi")
DRIFT_KL_SQL = _overall_sql("kl_divergence")
DRIFT_JS_SQL = _overall_sql("js_divergence")
DRIFT_HELLINGER_SQL = _overall_sql(
    "hellinger", "WHERE version_seq = 3 AND inference_timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00'")
DRIFT_HYPOTHESIS_TEST_SQL = f"""{WITH_ACCEPTED},
{drift_bins_sql('accepted')},
cells AS (SELECT coalesce(t.attribute, b.attribute) AS attribute, coalesce(t.c, 0) AS t, coalesce(b.c, 0) AS b
          FROM tgt_bins t FULL JOIN base_bins b ON t.attribute = b.attribute AND t.bin = b.bin),
tot AS (SELECT attribute, sum(t) AS nt, sum(b) AS nb FROM cells GROUP BY attribute)
SELECT c.attribute,
  sum(pow(c.t - nt * (c.t + c.b) / (nt + nb), 2) / (nt * (c.t + c.b) / (nt + nb))
      + pow(c.b - nb * (c.t + c.b) / (nt + nb), 2) / (nb * (c.t + c.b) / (nt + nb))) AS statistic,
  (count(*) - 1)::INTEGER AS df
FROM cells c JOIN tot USING (attribute) WHERE nt > 0 GROUP BY c.attribute"""


def drift_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily PSI of every attribute against the fixed baseline."""
    return D.drift(_target(spark, root, ("day",)), baseline(spark, root), DRIFT_ATTRIBUTES,
                   CREDIT_CATEGORICAL, "psi", keys=["day"])


DRIFT_SERIES_SQL = f"""{WITH_ACCEPTED},
{drift_bins_sql('accepted', ['day'])},
{drift_grid_sql(['day'])}
SELECT day, attribute, {drift_value_sql('psi')} AS value FROM grid GROUP BY day, attribute"""


def rank_drift(spark: SparkSession, root: str) -> DataFrame:
    """Attributes ranked by falling PSI (rank 1 the largest; ties by name)."""
    psi = drift_psi(spark, root)
    w = Window.orderBy(F.col("value").desc(), F.col("attribute"))
    return psi.select("attribute", "value", F.row_number().over(w).cast("int").alias("rank"))


RANK_DRIFT_SQL = f"""WITH d AS ({_overall_sql('psi')})
SELECT attribute, value, (row_number() OVER (ORDER BY value DESC, attribute))::INTEGER AS rank FROM d"""


def top_features_drift(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most important features by mean absolute attribution, and their daily PSI."""
    imp = importance(spark, root)
    top = imp.orderBy(F.col("importance").desc(), F.col("attribute")).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("attribute"))
    ranked = top.select("attribute", F.row_number().over(w).cast("int").alias("importance_rank"))
    series = D.drift(_target(spark, root, ("day",)), baseline(spark, root), DRIFT_ATTRIBUTES,
                     CREDIT_CATEGORICAL, "psi", keys=["day"])
    return series.join(F.broadcast(ranked), "attribute", "inner").select(
        "day", "attribute", "importance_rank", "value")


TOP_FEATURES_DRIFT_SQL = f"""WITH s AS ({DRIFT_SERIES_SQL}),
{IMPORTANCE_CTE},
top AS (SELECT attribute, (row_number() OVER (ORDER BY importance DESC, attribute))::INTEGER AS importance_rank
        FROM importance ORDER BY importance DESC, attribute LIMIT 10)
SELECT s.day, s.attribute, top.importance_rank, s.value FROM s JOIN top USING (attribute)"""


def importance_vs_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's PSI beside its mean absolute attribution, joined by name."""
    psi = drift_psi(spark, root).select("attribute", F.col("value").alias("drift"))
    return psi.join(importance(spark, root), "attribute", "inner").select("attribute", "drift", "importance")


IMPORTANCE_VS_DRIFT_SQL = f"""WITH d AS ({_overall_sql('psi')}),
{IMPORTANCE_CTE}
SELECT d.attribute, d.value AS drift, importance.importance FROM d JOIN importance USING (attribute)"""


def version_drift_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily PSI per model version, each version against its own baseline."""
    return D.drift(_target(spark, root, ("version_seq", "day")), baseline(spark, root), DRIFT_ATTRIBUTES,
                   CREDIT_CATEGORICAL, "psi", keys=["version_seq", "day"], base_keys=["version_seq"])


VERSION_DRIFT_SERIES_SQL = f"""{WITH_ACCEPTED},
{drift_bins_sql('accepted', ['version_seq', 'day'], ['version_seq'])},
{drift_grid_sql(['version_seq', 'day'], ['version_seq'])}
SELECT version_seq, day, attribute, {drift_value_sql('psi')} AS value FROM grid
GROUP BY version_seq, day, attribute"""


def reference_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-version baseline histograms of every attribute, written for reuse and read back."""
    prof = D.reference_profile(baseline(spark, root), DRIFT_ATTRIBUTES, CREDIT_CATEGORICAL,
                               keys=["version_seq"])
    out = new_output_dir(spark, "reference-profile")
    prof.write.mode("overwrite").parquet(out)
    return spark.read.schema(prof.schema).parquet(out).select(
        "version_seq", "attribute", "bin", "lower", "upper", "category", "count", "share")
