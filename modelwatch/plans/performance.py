"""Performance jobs of the credit model: daily accuracy and drift, counts, rates, histograms and metrics.

Each job takes (spark, root), reads the tables under ``root`` and returns a
lazy DataFrame. The ``*_SQL`` constants state the same result for DuckDB
over the raw tables and serve as the jobs' reference in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.functions.binning import cut_bins, equal_width_bin
from modelwatch.functions.codes import EDUCATION_LABELS, MARRIAGE_LABELS, SEX_LABELS
from modelwatch.functions.codes import label_values as code_labels
from modelwatch.functions.timecols import utc, utc_date
from modelwatch.operators import drift as D
from modelwatch.operators.ingest import null_nan
from modelwatch.operators.metrics import confusion_cells, rates, ratio, roc_auc
from modelwatch.plans.common import (WITH_ACCEPTED, WITH_LABELLED, accepted, baseline, drift_bins_sql,
                                     drift_grid_sql, drift_value_sql, labelled, utc_day_sql)
from modelwatch.sources.tables import read_table
from modelwatch.spec import CREDIT_CATEGORICAL


# --- daily accuracy and drift ---------------------------------------------------------

def daily_accuracy_and_drift(spark: SparkSession, root: str) -> DataFrame:
    """For each day: accepted rows, labelled rows, accuracy and PSI of limit_bal against the baseline."""
    rows = labelled(spark, root, ["inference_id", "day", "limit_bal", "prediction_1"])
    perf = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("label").alias("n_labelled"),
        ratio(F.count_if(F.col("label").isNotNull() & (F.col("predicted") == F.col("label"))),
              F.count("label")).alias("accuracy"))
    psi = D.drift(rows, baseline(spark, root), ["limit_bal"], CREDIT_CATEGORICAL, "psi",
                  keys=["day"]).select("day", F.col("value").alias("psi"))
    return (perf.join(psi, "day", "left")
            .select("day", F.col("n").cast("long"), F.col("n_labelled").cast("long"), "accuracy", "psi"))


DAILY_ACCURACY_AND_DRIFT_SQL = f"""{WITH_LABELLED},
perf AS (SELECT day, count(*) AS n, count(label) AS n_labelled,
                sum(CASE WHEN label IS NOT NULL AND predicted = label THEN 1 ELSE 0 END)::DOUBLE
                  / nullif(count(label), 0) AS accuracy
         FROM labelled GROUP BY day),
edges AS (SELECT min(limit_bal) AS lo, max(limit_bal) AS hi
          FROM (SELECT CASE WHEN NOT (isfinite(limit_bal) OR isinf(limit_bal)) THEN NULL ELSE limit_bal END AS limit_bal FROM reference_rows)),
binned_b AS (SELECT least(9, greatest(0, floor((r.limit_bal - e.lo) * 10 / (e.hi - e.lo)))) AS bin, count(*) AS c
             FROM reference_rows r, edges e WHERE r.limit_bal IS NOT NULL AND NOT NOT (isfinite(r.limit_bal) OR isinf(r.limit_bal)) GROUP BY 1),
qb AS (SELECT bin, c / sum(c) OVER () AS q FROM binned_b),
binned_t AS (SELECT day, least(9, greatest(0, floor((a.limit_bal - e.lo) * 10 / (e.hi - e.lo)))) AS bin,
                    count(*) AS c
             FROM accepted a, edges e WHERE a.limit_bal IS NOT NULL GROUP BY 1, 2),
pt AS (SELECT day, bin, c / sum(c) OVER (PARTITION BY day) AS p FROM binned_t),
days AS (SELECT DISTINCT day FROM pt),
grid AS (SELECT d.day, b.bin FROM days d, (SELECT bin FROM qb UNION SELECT bin FROM pt) b),
psi AS (SELECT g.day, sum((greatest(coalesce(pt.p, 0), 1e-6) - greatest(coalesce(qb.q, 0), 1e-6))
                        * ln(greatest(coalesce(pt.p, 0), 1e-6) / greatest(coalesce(qb.q, 0), 1e-6))) AS psi
        FROM grid g LEFT JOIN pt ON g.day = pt.day AND g.bin = pt.bin LEFT JOIN qb ON g.bin = qb.bin
        GROUP BY g.day)
SELECT perf.day, perf.n::BIGINT AS n, perf.n_labelled::BIGINT AS n_labelled, perf.accuracy, psi.psi
FROM perf LEFT JOIN psi ON perf.day = psi.day"""


# --- counts, means and rates ------------------------------------------------------------

def count_by(spark: SparkSession, root: str) -> DataFrame:
    """Accepted inferences per day and model version."""
    rows = accepted(spark, root, ["inference_id", "day", "version_seq"])
    return rows.groupBy("day", "version_seq").agg(F.count(F.lit(1)).cast("long").alias("n"))


COUNT_BY_SQL = f"""{WITH_ACCEPTED}
SELECT day, version_seq, count(*)::BIGINT AS n FROM accepted GROUP BY ALL"""


def avg_by(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted default probability per batch (NULL batch is one group)."""
    rows = accepted(spark, root, ["inference_id", "batch_id", "prediction_1"])
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                        F.avg("prediction_1").alias("avg_prediction"))


AVG_BY_SQL = f"""{WITH_ACCEPTED}
SELECT batch_id, count(*)::BIGINT AS n, avg(prediction_1) AS avg_prediction FROM accepted GROUP BY ALL"""


def rate_by(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per day, the share of accepted inferences whose default probability is strictly above ``threshold``."""
    rows = accepted(spark, root, ["inference_id", "day", "prediction_1"])
    return rows.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                   F.avg((F.col("prediction_1") > threshold).cast("double")).alias("rate"))


RATE_BY_SQL = f"""{WITH_ACCEPTED}
SELECT day, count(*)::BIGINT AS n, avg(CASE WHEN prediction_1 > 0.5 THEN 1.0 ELSE 0.0 END) AS rate
FROM accepted GROUP BY day"""


def distribution(spark: SparkSession, root: str, column: str = "limit_bal", num_bins: int = 20) -> DataFrame:
    """Equal-width histogram of a column over all accepted inferences, empty bins included.

    The range is a scalar subquery, so the bins are computed in one pass
    after a small aggregate; only per-bin counts are shuffled.
    """
    rows = accepted(spark, root, ["inference_id", column]).where(F.col(column).isNotNull())
    stats = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    counts = (rows.select(equal_width_bin(F.col(column), lo, hi, num_bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), F.when(F.col("hi") == F.col("lo"), F.lit(0))
                                         .otherwise(F.lit(num_bins - 1)))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / num_bins
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width + width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


DISTRIBUTION_SQL = f"""{WITH_ACCEPTED},
s AS (SELECT min(limit_bal) AS lo, max(limit_bal) AS hi FROM accepted),
bins AS (SELECT b AS bin FROM s, range(0, 20) t(b) WHERE s.hi > s.lo OR b = 0),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(19, greatest(0, floor((limit_bal - s.lo) * 20 / (s.hi - s.lo)))) END AS bin,
             count(*) AS n
      FROM accepted, s WHERE limit_bal IS NOT NULL GROUP BY 1)
SELECT bins.bin::INTEGER AS bin, s.lo + bins.bin * (s.hi - s.lo) / 20 AS lower,
       s.lo + bins.bin * (s.hi - s.lo) / 20 + (s.hi - s.lo) / 20 AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN s LEFT JOIN c ON bins.bin = c.bin"""


def pivot_series(spark: SparkSession, root: str, versions: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Daily accepted counts with one column per model version (zero when none)."""
    rows = accepted(spark, root, ["inference_id", "day", "version_seq"])
    wide = rows.groupBy("day").pivot("version_seq", list(versions)).agg(F.count(F.lit(1)))
    return wide.select("day", *[F.coalesce(F.col(str(v)), F.lit(0)).cast("long").alias(f"v{v}")
                                for v in versions])


PIVOT_SERIES_SQL = f"""{WITH_ACCEPTED}
SELECT day, count(*) FILTER (WHERE version_seq = 1)::BIGINT AS v1,
       count(*) FILTER (WHERE version_seq = 2)::BIGINT AS v2,
       count(*) FILTER (WHERE version_seq = 3)::BIGINT AS v3
FROM accepted GROUP BY day"""


def timeline_continuous(spark: SparkSession, root: str, column: str = "age", num_bins: int = 10) -> DataFrame:
    """Per-day density of a numeric column over edges shared by all days (empty bins included)."""
    rows = accepted(spark, root, ["inference_id", "day", column]).where(F.col(column).isNotNull())
    stats = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    value = F.col(column).cast("double")
    counts = (rows.select("day", equal_width_bin(value, lo.cast("double"), hi.cast("double"), num_bins)
                          .alias("bin"))
              .groupBy("day", "bin").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("day").agg(F.sum("count").alias("total"))
    grid = totals.select("day", "total", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))).alias("bin"))
    return (grid.join(counts, ["day", "bin"], "left")
            .select("day", F.col("bin").cast("int"), F.coalesce(F.col("count"), F.lit(0)).cast("long")
                    .alias("count"), (F.coalesce(F.col("count"), F.lit(0)) / F.col("total")).alias("share")))


TIMELINE_CONTINUOUS_SQL = f"""{WITH_ACCEPTED},
s AS (SELECT min(age) AS lo, max(age) AS hi FROM accepted WHERE age IS NOT NULL),
c AS (SELECT day, least(9, greatest(0, floor((age - s.lo) * 10.0 / (s.hi - s.lo))))::INTEGER AS bin, count(*) AS n
      FROM accepted, s WHERE age IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY day),
g AS (SELECT t.day, t.total, b::INTEGER AS bin FROM t, range(0, 10) r(b))
SELECT g.day, g.bin, coalesce(c.n, 0)::BIGINT AS count, coalesce(c.n, 0) / g.total AS share
FROM g LEFT JOIN c ON g.day = c.day AND g.bin = c.bin"""


def timeline_categorical(spark: SparkSession, root: str, column: str = "education") -> DataFrame:
    """Per-day counts and shares of each code, flagging codes the baseline never has."""
    rows = accepted(spark, root, ["inference_id", "day", column]).where(F.col(column).isNotNull())
    counts = rows.groupBy("day", column).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("day")
    known = (baseline(spark, root).where(F.col(column).isNotNull()).select(column).distinct()
             .withColumn("_known", F.lit(True)))
    return (counts.join(known, column, "left")
            .select("day", F.col(column).cast("int"), F.col("count").cast("long"),
                    (F.col("count") / F.sum("count").over(w)).alias("share"),
                    F.col("_known").isNull().alias("is_new")))


TIMELINE_CATEGORICAL_SQL = f"""{WITH_ACCEPTED},
c AS (SELECT day, education, count(*) AS n FROM accepted WHERE education IS NOT NULL GROUP BY ALL)
SELECT day, education, n::BIGINT AS count, n / sum(n) OVER (PARTITION BY day) AS share,
       education NOT IN (SELECT education FROM reference_rows WHERE education IS NOT NULL) AS is_new
FROM c"""


# --- label metrics ----------------------------------------------------------------------

def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily confusion counts, rates and ROC AUC per model version over labelled rows."""
    rows = labelled(spark, root, ["inference_id", "day", "version_seq", "prediction_1"])
    rows = rows.where(F.col("label").isNotNull())
    cells = confusion_cells(rows, ["day", "version_seq"])
    r = rates()
    auc = roc_auc(rows, ["day", "version_seq"]).select("day", "version_seq", "auc")
    return cells.join(auc, ["day", "version_seq"], "left").select(
        "day", "version_seq", *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
        r["accuracy"].alias("accuracy"), r["precision"].alias("precision"), r["recall"].alias("recall"),
        r["fpr"].alias("fpr"), r["f1"].alias("f1"), "auc")


def _auc_sql(keys: str, source: str = "lab") -> str:
    """DuckDB: per group, sum over positives of negatives strictly below plus half of the tied ones."""
    on = " AND ".join([f"p.{k.strip()} = n.{k.strip()}" for k in keys.split(",")]) if keys else "TRUE"
    kp = "".join(f"p.{k.strip()}, " for k in keys.split(",")) if keys else ""
    return f"""pos AS (SELECT {keys + ',' if keys else ''} prediction_1 AS s FROM {source} WHERE label = 1),
neg AS (SELECT {keys + ',' if keys else ''} prediction_1 AS s FROM {source} WHERE label = 0),
np AS (SELECT {keys + ',' if keys else ''} count(*) AS n_pos FROM pos {'GROUP BY ' + keys if keys else ''}),
nn AS (SELECT {keys + ',' if keys else ''} count(*) AS n_neg FROM neg {'GROUP BY ' + keys if keys else ''}),
u AS (SELECT {kp}sum(CASE WHEN n.s < p.s THEN 1.0 WHEN n.s = p.s THEN 0.5 ELSE 0 END) AS u
      FROM pos p JOIN neg n ON {on} {'GROUP BY ' + kp.rstrip(', ') if keys else ''})"""


METRIC_SERIES_SQL = f"""{WITH_LABELLED},
lab AS (SELECT * FROM labelled WHERE label IS NOT NULL),
{_auc_sql("day, version_seq")},
cells AS (SELECT day, version_seq,
   count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
   count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn, count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
   FROM lab GROUP BY ALL)
SELECT c.day, c.version_seq, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
  (tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS accuracy, tp::DOUBLE / nullif(tp + fp, 0) AS precision,
  tp::DOUBLE / nullif(tp + fn, 0) AS recall, fp::DOUBLE / nullif(fp + tn, 0) AS fpr,
  2.0 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
  CASE WHEN np.n_pos > 0 AND nn.n_neg > 0 THEN coalesce(u.u, 0) / (np.n_pos * nn.n_neg) END AS auc
FROM cells c LEFT JOIN np ON c.day = np.day AND c.version_seq = np.version_seq
LEFT JOIN nn ON c.day = nn.day AND c.version_seq = nn.version_seq
LEFT JOIN u ON c.day = u.day AND c.version_seq = u.version_seq"""


def precision_by_segment(spark: SparkSession, root: str, version: int = 2, start: str = "2024-03-15",
                         end: str = "2024-04-15", threshold: float = 0.3) -> DataFrame:
    """Precision at ``threshold`` per education segment for one version and time slice, with sizes."""
    rows = labelled(spark, root, ["inference_id", "inference_timestamp", "version_seq", "education",
                                  "prediction_1"], threshold)
    rows = rows.where((F.col("version_seq") == version)
                      & (F.col("inference_timestamp") >= F.lit(utc(start)))
                      & (F.col("inference_timestamp") < F.lit(utc(end))))
    has = F.col("label").isNotNull()
    return rows.groupBy("education").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count("label").cast("long").alias("n_labelled"),
        ratio(F.count_if(has & (F.col("predicted") == 1) & (F.col("label") == 1)),
              F.count_if(has & (F.col("predicted") == 1))).alias("precision"))


PRECISION_BY_SEGMENT_SQL = f"""{WITH_LABELLED}
SELECT education, count(*)::BIGINT AS n, count(label)::BIGINT AS n_labelled,
  (count(*) FILTER (WHERE label = 1 AND prediction_1 >= 0.3))::DOUBLE
    / nullif(count(*) FILTER (WHERE label IS NOT NULL AND prediction_1 >= 0.3), 0) AS precision
FROM labelled
WHERE version_seq = 2 AND inference_timestamp >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND inference_timestamp < TIMESTAMPTZ '2024-04-15 00:00:00+00'
GROUP BY education"""


def auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the default score per model version over labelled rows."""
    rows = labelled(spark, root, ["inference_id", "version_seq", "prediction_1"])
    return roc_auc(rows.where(F.col("label").isNotNull()), ["version_seq"])


AUC_SQL = f"""{WITH_LABELLED},
lab AS (SELECT * FROM labelled WHERE label IS NOT NULL),
{_auc_sql("version_seq")},
v AS (SELECT DISTINCT version_seq FROM lab)
SELECT v.version_seq, coalesce(np.n_pos, 0)::BIGINT AS n_pos, coalesce(nn.n_neg, 0)::BIGINT AS n_neg,
  CASE WHEN np.n_pos > 0 AND nn.n_neg > 0 THEN coalesce(u.u, 0) / (np.n_pos * nn.n_neg) END AS auc
FROM v LEFT JOIN np USING (version_seq) LEFT JOIN nn USING (version_seq) LEFT JOIN u USING (version_seq)"""


def version_metric_series(spark: SparkSession, root: str, sequence_nums: tuple[int, ...] = (1, 3),
                          labels: tuple[str, ...] = ("v2-retrain",)) -> DataFrame:
    """Daily accuracy and AUC of versions chosen by number or by label, side by side."""
    rows = labelled(spark, root, ["inference_id", "day", "version_seq", "version_label", "prediction_1"])
    rows = rows.where(F.col("label").isNotNull()
                      & (F.col("version_seq").isin(list(sequence_nums)) | F.col("version_label").isin(list(labels))))
    perf = rows.groupBy("version_label", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_labelled"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    a = roc_auc(rows, ["version_label", "day"]).select("version_label", "day", "auc")
    return perf.join(a, ["version_label", "day"], "left")


VERSION_METRIC_SERIES_SQL = f"""{WITH_LABELLED},
lab AS (SELECT * FROM labelled WHERE label IS NOT NULL
        AND (version_seq IN (1, 3) OR version_label = 'v2-retrain')),
{_auc_sql("version_label, day")},
perf AS (SELECT version_label, day, count(*) AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS acc
         FROM lab GROUP BY ALL)
SELECT perf.version_label, perf.day, perf.n::BIGINT AS n_labelled, perf.acc AS accuracy,
  CASE WHEN np.n_pos > 0 AND nn.n_neg > 0 THEN coalesce(u.u, 0) / (np.n_pos * nn.n_neg) END AS auc
FROM perf LEFT JOIN np ON perf.version_label = np.version_label AND perf.day = np.day
LEFT JOIN nn ON perf.version_label = nn.version_label AND perf.day = nn.day
LEFT JOIN u ON perf.version_label = u.version_label AND perf.day = u.day"""


# --- row-level views --------------------------------------------------------------------

def first_inferences(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The first k accepted inferences by time (then ID), with selected properties and rank."""
    rows = accepted(spark, root, ["inference_id", "inference_timestamp", "limit_bal", "prediction_1"])
    top = rows.orderBy("inference_timestamp", "inference_id").limit(k)
    w = Window.orderBy("inference_timestamp", "inference_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "inference_id", "limit_bal",
                      "prediction_1")


FIRST_INFERENCES_SQL = f"""{WITH_ACCEPTED}
SELECT (row_number() OVER (ORDER BY inference_timestamp, inference_id))::INTEGER AS rank,
       inference_id, limit_bal, prediction_1
FROM accepted ORDER BY inference_timestamp, inference_id LIMIT 3"""


def bin_attribute(spark: SparkSession, root: str, cuts: tuple[float, ...] = (35, 55)) -> DataFrame:
    """Right-closed age bins with open ends for each accepted inference."""
    rows = accepted(spark, root, ["inference_id", "age"])
    return rows.select("inference_id", "age", cut_bins("age", cuts).cast("int").alias("age_bin"))


BIN_ATTRIBUTE_SQL = f"""{WITH_ACCEPTED}
SELECT inference_id, age, (CASE WHEN age IS NULL THEN NULL WHEN age <= 35 THEN 0 WHEN age <= 55 THEN 1
                                ELSE 2 END)::INTEGER AS age_bin FROM accepted"""


def label_values(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of each accepted inference's sex, education and marriage codes."""
    rows = accepted(spark, root, ["inference_id", "sex", "education", "marriage"])
    return rows.select("inference_id", code_labels("sex", SEX_LABELS).alias("sex_label"),
                       code_labels("education", EDUCATION_LABELS).alias("education_label"),
                       code_labels("marriage", MARRIAGE_LABELS).alias("marriage_label"))


LABEL_VALUES_SQL = f"""{WITH_ACCEPTED}
SELECT inference_id,
  CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex_label,
  CASE education WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university' WHEN 3 THEN 'high school'
    WHEN 4 THEN 'others' WHEN 5 THEN 'unknown' WHEN 6 THEN 'unknown' END AS education_label,
  CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'others' END AS marriage_label
FROM accepted"""


def regression_error(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows with prediction and truth, MAE, RMSE and mean error of the price model."""
    rows = null_nan(read_table(spark, root, "price_inferences").select("inference_timestamp", "medv_pred",
                                                                       "medv_gt"))
    e = F.col("medv_pred") - F.col("medv_gt")
    return (rows.where(F.col("medv_pred").isNotNull() & F.col("medv_gt").isNotNull())
            .groupBy(utc_date("inference_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias")))


REGRESSION_ERROR_SQL = f"""SELECT {utc_day_sql('inference_timestamp')} AS day, count(*)::BIGINT AS n,
  avg(abs(medv_pred - medv_gt)) AS mae, sqrt(avg((medv_pred - medv_gt) * (medv_pred - medv_gt))) AS rmse,
  avg(medv_pred - medv_gt) AS bias
FROM price_inferences
WHERE medv_pred IS NOT NULL AND medv_gt IS NOT NULL AND NOT NOT (isfinite(medv_pred) OR isinf(medv_pred)) AND NOT NOT (isfinite(medv_gt) OR isinf(medv_gt))
GROUP BY 1"""
