"""Reports on the credit model's log: label arrival, batch quality and shifting customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.functions.timecols import utc_date
from modelwatch.operators.ingest import null_nan
from modelwatch.plans.common import WITH_ACCEPTED, accepted, baseline
from modelwatch.sources.tables import read_table
from modelwatch.spec import CREDIT_CATEGORICAL, CREDIT_DOUBLE_COLUMNS, CREDIT_FEATURES, CREDIT_INFERENCE_COLUMNS

HORIZON_DAYS = (1, 7, 30, 90, 365)


def label_maturity(spark: SparkSession, root: str, horizons: tuple[int, ...] = HORIZON_DAYS) -> DataFrame:
    """How many labels of each day's inferences were known some days later, and the accuracy they showed.

    All columns are read, as copies of an inference that tie on arrival and score are told apart by any of them.
    """
    rows = accepted(spark, root, CREDIT_INFERENCE_COLUMNS).select(
        "inference_id", "inference_timestamp", (F.col("prediction_1") >= 0.5).cast("int").alias("predicted"))
    events = read_table(spark, root, "ground_truths").where("partner_inference_id is not null and default_next_month is not null").select(
        F.col("partner_inference_id").alias("inference_id"), F.col("ground_truth_timestamp").alias("at"), F.col("default_next_month").alias("label"))
    age = F.unix_micros("at") - F.unix_micros("inference_timestamp")
    known = [F.max(F.when(age <= h * 86_400_000_000, F.struct("at", "label")))["label"].alias(f"_{h}") for h in horizons]
    latest = rows.join(events, "inference_id", "left").groupBy("inference_id", "inference_timestamp", "predicted").agg(*known)
    per_day = latest.groupBy(utc_date("inference_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(h).alias("horizon_days"), F.count(f"_{h}").alias("n_labelled"),
                 F.avg((F.col(f"_{h}") == F.col("predicted")).cast("double")).alias("accuracy")) for h in horizons]).alias("_h"))
    return per_day.select("day", "n", F.inline("_h")).select("day", "horizon_days", "n", "n_labelled", "accuracy")


LABEL_MATURITY_SQL = f"""{WITH_ACCEPTED},
horizons AS (SELECT unnest([1, 7, 30, 90, 365])::INTEGER AS horizon_days),
pairs AS (SELECT a.inference_id, a.day, h.horizon_days, CASE WHEN a.prediction_1 >= 0.5 THEN 1 ELSE 0 END AS predicted,
                 a.inference_timestamp + to_hours(24 * h.horizon_days) AS due FROM accepted a, horizons h),
known AS (SELECT p.inference_id, p.horizon_days, g.default_next_month AS label FROM pairs p
          JOIN ground_truths g ON g.partner_inference_id = p.inference_id
          WHERE g.default_next_month IS NOT NULL AND g.ground_truth_timestamp <= p.due
          QUALIFY row_number() OVER (PARTITION BY p.inference_id, p.horizon_days
                                     ORDER BY g.ground_truth_timestamp DESC, g.default_next_month DESC) = 1)
SELECT day, horizon_days, count(*) AS n, count(label) AS n_labelled,
       avg(CASE WHEN label = predicted THEN 1.0 WHEN label IS NOT NULL THEN 0.0 END) AS accuracy
FROM pairs LEFT JOIN known USING (inference_id, horizon_days) GROUP BY ALL"""


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and never-seen values of every feature in each received batch, compared with the baseline.

    A category is seen if a baseline row has it, a number if it lies within the baseline's range. Every received row
    counts, also those that ingestion rejects.
    """
    def seen(c: str):
        return F.collect_set(c) if c in CREDIT_CATEGORICAL else F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"))

    # One row that describes the baseline; it holds the few codes of each category.
    known = null_nan(baseline(spark, root)).agg(F.struct(*[seen(c).alias(c) for c in CREDIT_FEATURES]).alias("_known")).scalar()

    def covered(c: str):
        k = F.col("_known")[c]
        return F.array_contains(k, F.col(c)) if c in CREDIT_CATEGORICAL else F.col(c).between(k["lo"], k["hi"])

    rows = null_nan(read_table(spark, root, "inferences").select("batch_id", *CREDIT_FEATURES)).withColumn("_known", known)
    counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.count_if(F.col(c).isNull()).alias("n_missing"),
                 F.count_if(F.col(c).isNotNull() & ~F.coalesce(covered(c), F.lit(False))).alias("n_unseen"))
        for c in CREDIT_FEATURES]).alias("_a"))
    return counts.select("batch_id", "n_rows", F.inline("_a")).select("batch_id", "attribute", "n_rows", "n_missing", "n_unseen")


def _unseen_sql(c: str) -> str:
    value = f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END" if c in CREDIT_DOUBLE_COLUMNS else c
    base = f"(SELECT {value} AS v FROM reference_rows)"
    seen = (f"v IN (SELECT v FROM {base} WHERE v IS NOT NULL)" if c in CREDIT_CATEGORICAL
            else f"v BETWEEN (SELECT min(v) FROM {base}) AND (SELECT max(v) FROM {base})")
    return f"""SELECT batch_id, '{c}' AS attribute, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT {seen}) AS n_unseen
FROM (SELECT batch_id, {value} AS v FROM inferences) GROUP BY batch_id"""


BATCH_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(map(_unseen_sql, CREDIT_FEATURES))


def segment_shift(spark: SparkSession, root: str, report_date: str = "2024-05-01", days: int = 14, max_limit: float = 500_000) -> DataFrame:
    """Mean predicted default per education and marriage group, in the ``days`` before a date and the ``days`` before those."""
    end = F.to_timestamp(F.lit(f"{report_date} 00:00:00+00:00"))
    age = F.unix_micros(end) - F.unix_micros("inference_timestamp")
    span = days * 86_400_000_000
    rows = accepted(spark, root, CREDIT_INFERENCE_COLUMNS).where((F.col("limit_bal") <= max_limit) & (age > 0) & (age <= 2 * span))
    recent, score = age <= span, F.col("prediction_1")
    groups = rows.groupBy("education", "marriage").agg(
        F.count_if(~recent).alias("n_before"), F.count_if(recent).alias("n_recent"),
        F.avg(F.when(~recent, score)).alias("avg_before"), F.avg(F.when(recent, score)).alias("avg_recent"))
    return groups.withColumn("shift", F.col("avg_recent") - F.col("avg_before"))


SEGMENT_SHIFT_SQL = f"""{WITH_ACCEPTED},
r AS (SELECT *, inference_timestamp >= TIMESTAMPTZ '2024-04-17 00:00:00+00' AS recent FROM accepted
      WHERE limit_bal <= 500000 AND inference_timestamp >= TIMESTAMPTZ '2024-04-03 00:00:00+00'
        AND inference_timestamp < TIMESTAMPTZ '2024-05-01 00:00:00+00'),
g AS (SELECT education, marriage, count(*) FILTER (WHERE NOT recent) AS n_before, count(*) FILTER (WHERE recent) AS n_recent,
             avg(prediction_1) FILTER (WHERE NOT recent) AS avg_before, avg(prediction_1) FILTER (WHERE recent) AS avg_recent
      FROM r GROUP BY ALL)
SELECT *, avg_recent - avg_before AS shift FROM g"""
