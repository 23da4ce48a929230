"""Streaming monitors: daily metrics, late labels, drift windows, alerts and anomaly scores.

Every stage runs inside ``foreachBatch`` after ingestion. Counts are kept as signed differences: each batch adds a small
table of what it changed, per day, and the sum over all batches is the present state, so a late or backdated
row costs no re-read of its day. Drift windows add up hourly histograms kept in the same way. Alert rules read the accepted rows of the days that a batch touched.
Every table a batch writes carries its number and is overwritten when the batch is replayed. Labels are never
dropped for lateness, and may arrive before their inference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.operators.enrich import anomaly_score
from modelwatch.operators.explain import EXPLANATION_SCHEMA
from modelwatch.operators.histograms import SERIES, Baselines, hourly_histograms, window_drift, window_histograms
from modelwatch.operators.ingest import accepted_inferences
from modelwatch.operators.labels import ID, LABEL, TS, attach_labels, current_labels
from modelwatch.operators.metrics import predicted_positive, ratio
from modelwatch.session import exists
from modelwatch.streaming.ingest import Changes, arrivals_of, bucket_of, ingest_micro_batch, read_accepted, write_index


def _write_days(df: DataFrame, path: str, partitions: Sequence[str] = ("day",)) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def accepted_for_days(spark: SparkSession, out: str, days: Iterable[date], columns: Sequence[str]) -> DataFrame:
    """Accepted rows of some days, read from the folders of these days alone."""
    return read_accepted(spark, out, list(dict.fromkeys([*columns, "day"]))).where(F.col("day").isin(list(days))).select(*columns)


def touched_days(changes: Changes) -> list[date]:
    """Days whose accepted rows a batch changed, in order; a batch spans few days, so their list is small."""
    days = changes.accepted.select("day")
    days = days if changes.replaced is None else days.union(changes.replaced.select("day"))
    return sorted(r.day for r in days.distinct().collect())


def _current(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Current labels of the given inferences; only their events are aggregated."""
    return current_labels(events.join(ids.select(F.col("inference_id").alias(ID)).distinct(), ID, "left_semi"))


def count_changes(changes: Changes, label_events: DataFrame) -> DataFrame:
    """What a batch adds to the daily counters of each version, or takes from them where it replaced rows."""
    cols = ["inference_id", "day", "version_seq", "prediction_1"]
    rows = changes.accepted.select(*cols, F.lit(1).alias("sign"))
    if changes.replaced is not None:
        rows = rows.union(changes.replaced.select(*cols, F.lit(-1)))
    rows = attach_labels(rows, _current(label_events, rows)).withColumn("predicted", predicted_positive("prediction_1"))
    known = F.col("label").isNotNull()
    amounts = {"n": F.lit(1), "score": F.col("prediction_1"), "positives": F.col("predicted"), "labelled": known.cast("int"),
               "hits": F.coalesce((F.col("predicted") == F.col("label")).cast("int"), F.lit(0))}
    return rows.groupBy("day", "version_seq").agg(*(F.sum(F.col("sign") * v).alias(k) for k, v in amounts.items()))


def metrics_micro_batch(batch: DataFrame, epoch: int, out: str, label_events: DataFrame) -> None:
    """Ingest the batch and store what it changes in the daily counters."""
    count_changes(ingest_micro_batch(batch, epoch, out), label_events).write.mode("overwrite").parquet(f"{out}/counters/epoch={epoch}")


def read_daily_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Per day and version: counts, mean score, positive rate, labelled rows and accuracy, summed over all batches."""
    total = spark.read.parquet(f"{out}/counters").groupBy("day", "version_seq").agg(
        *(F.sum(c).alias(c) for c in ("n", "score", "positives", "labelled", "hits"))).where("n > 0")
    return total.select("day", "version_seq", F.col("n").cast("long").alias("n"), (F.col("score") / F.col("n")).alias("avg_prediction"),
                        (F.col("positives") / F.col("n")).alias("positive_rate"), F.col("labelled").cast("long").alias("n_labelled"),
                        ratio(F.col("hits"), F.col("labelled")).alias("accuracy"))


LABEL_INDEX = f"{ID} string, {LABEL} int, {TS} timestamp, bucket int, epoch int"


def labels_micro_batch(batch: DataFrame, epoch: int, out: str, ingested: str) -> None:
    """Apply one batch of label events: store the labels that changed, and what they change in the daily counters.

    ``ingested`` is the folder of an ingest stream. Old labels and the inferences' days come from the buckets that the
    batch's IDs fall in; no other row of those days is read.
    """
    spark = batch.sparkSession
    new = current_labels(batch).withColumn("bucket", bucket_of(ID)).persist()
    order = F.struct(F.col(TS).alias("ts"), F.col(LABEL).alias("label"))
    old = spark.createDataFrame([], f"{ID} string, old struct<ts timestamp, label int>")
    if exists(spark, f"{out}/labels"):
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        known = spark.read.schema(LABEL_INDEX).parquet(f"{out}/labels").where(F.col("bucket").isin(buckets) & (F.col("epoch") < epoch))
        old = new.select(ID).join(known, ID).groupBy(ID).agg(F.max(order).alias("old"))
    changed = new.join(old, ID, "left").where(F.col("old").isNull() | (order > F.col("old"))).persist()
    moved = changed.select(F.col(ID).alias("inference_id"), F.col(LABEL).alias("label"), F.col("old.label").alias("was"))
    held = arrivals_of(spark, ingested, moved.select("inference_id")).select("inference_id", "held.day", predicted_positive("held.prediction_1").alias("predicted"))
    hit = lambda label: F.coalesce((F.col("predicted") == F.col(label)).cast("int"), F.lit(0))
    moved.join(held, "inference_id").groupBy("day").agg(
        F.sum(F.col("was").isNull().cast("int")).alias("labelled"), F.sum(hit("label") - hit("was")).alias("hits")
    ).write.mode("overwrite").parquet(f"{out}/accuracy/epoch={epoch}")
    # Last, as a write to a folder makes Spark compute anew whatever it keeps in memory from there.
    write_index(changed.select(ID, LABEL, TS, "bucket"), f"{out}/labels", epoch)
    changed.unpersist()
    new.unpersist()


def read_daily_accuracy(spark: SparkSession, out: str) -> DataFrame:
    """Labelled inferences and accuracy of each day, summed over all batches of labels."""
    total = spark.read.parquet(f"{out}/accuracy").groupBy("day").agg(F.sum("labelled").alias("labelled"), F.sum("hits").alias("hits"))
    return total.where("labelled > 0").select("day", F.col("labelled").cast("long").alias("n_labelled"), (F.col("hits") / F.col("labelled")).alias("accuracy"))


def drift_micro_batch(batch: DataFrame, epoch: int, out: str, known: Baselines, attributes: Sequence[str]) -> None:
    """Ingest the batch and store what it changes in the hourly histograms: rows it accepted, less rows they replaced."""
    changes = ingest_micro_batch(batch, epoch, out)
    cols = ["inference_timestamp", "version_seq", *attributes]
    rows = changes.accepted.select(*cols, F.lit(1).alias("sign"))
    if changes.replaced is not None:
        rows = rows.union(changes.replaced.select(*cols, F.lit(-1)))
    hourly_histograms(rows, known.edges, attributes, F.col("sign")).write.mode("overwrite").parquet(f"{out}/histograms/epoch={epoch}")


def read_drift(spark: SparkSession, out: str, known: Baselines, first_day: str, last_day: str, week: int = 7) -> DataFrame:
    """PSI of each attribute by day and over the ``week`` days that end with it, from the histograms of all batches."""
    hourly = spark.read.parquet(f"{out}/histograms").groupBy(*SERIES, "hour", "bin_key").agg(F.sum("count").alias("count")).where("count != 0")
    days = known.edges.select(*SERIES, F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    kinds = F.array(F.struct(F.lit("day").alias("window"), F.lit(1).alias("days")), F.struct(F.lit("week").alias("window"), F.lit(week).alias("days")))
    windows = days.withColumn("kind", F.explode(kinds)).select(
        *SERIES, "day", "kind.window", F.lit("psi").alias("metric"), F.expr("(unix_date(day) + 1) * 86400L").alias("end"),
        F.expr("(unix_date(day) + 1 - kind.days) * 86400L").alias("start"))
    return window_drift(window_histograms(hourly, windows), known.counts).select("window", "day", "attribute", F.col("value").alias("psi"))


def enrich_micro_batch(batch: DataFrame, epoch: int, out: str, moments: Column, features: Sequence[str],
                       explain=None) -> None:
    """Ingest the batch and score its new rows for anomaly on arrival (optionally explaining them)."""
    written = ingest_micro_batch(batch, epoch, out).accepted
    scored = written.withColumn("_m", moments).select(
        "inference_id", "received_at", "prediction_1", anomaly_score(F.col("_m"), features).alias("anomaly_score"))
    scored.write.mode("overwrite").parquet(f"{out}/scores/epoch={epoch}")
    if explain is not None:
        explain(written).write.mode("overwrite").parquet(f"{out}/explanations/epoch={epoch}")


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """Anomaly score of each accepted inference (the score of its first-arriving row)."""
    scores = spark.read.parquet(f"{out}/scores").drop("epoch")
    return accepted_inferences(scores, ["inference_id", "anomaly_score"], predictions=("prediction_1",))


def read_explanations(spark: SparkSession, out: str) -> DataFrame:
    """Attributions of each accepted inference, without those of rows that an earlier arrival took the place of."""
    stored = spark.read.schema(T.StructType([*EXPLANATION_SCHEMA.fields]).add("epoch", "integer")).parquet(f"{out}/explanations")
    if exists(spark, f"{out}/replaced"):
        gone = spark.read.schema("inference_id string, epoch int").parquet(f"{out}/replaced/*")
        stored = stored.join(gone, ["inference_id", "epoch"], "left_anti")
    return stored.drop("epoch")


def alerts_micro_batch(batch: DataFrame, epoch: int, out: str, label_events: DataFrame, base: DataFrame,
                       rules: DataFrame, first_day: date | None = None, last_day: date | None = None) -> None:
    """Ingest the batch, re-evaluate only what it can change, and log the alerts that it raised or withdrew.

    Threshold breaches are recomputed for the days the batch touched. A row
    of day d can change trailing-window evaluations up to the longest
    lookback after d, so lookback evaluations are recomputed for those
    evaluation days only, from the rows their windows need. Both are written
    with dynamic partition overwrite (a marker row per recomputed day clears a
    day that no longer fires); the cooldown fold then runs over all breaches,
    which are bounded by the evaluation grid. Its result is compared with the log of the batches before, see :func:`read_alerts`.
    ``first_day`` and ``last_day`` limit the days that lookback rules are evaluated for; without them all are.
    """
    from modelwatch.operators.alerts import cooldown
    from modelwatch.plans.alerts import alert_lookback_of, alert_threshold_of, lookback_rules
    from modelwatch.plans.common import DRIFT_ATTRIBUTES
    spark = batch.sparkSession
    touched = touched_days(ingest_micro_batch(batch, epoch, out))
    if touched:
        cols = ["inference_id", "day", "version_seq", "inference_timestamp", *DRIFT_ATTRIBUTES]
        days = spark.createDataFrame([(d,) for d in touched], "day date")
        # Each rule metric reads these rows anew, so they are settled and labelled once.
        rows = accepted_for_days(spark, out, touched, cols).persist()
        lab = attach_labels(rows, _current(label_events, rows)).withColumn("predicted", predicted_positive("prediction_1")).persist()
        thr = alert_threshold_of(lab, rules).select("rule_id", "day", "severity", "value")
        markers = days.select(F.lit(None).cast("long").alias("rule_id"), "day",
                              F.lit(None).cast("string").alias("severity"), F.lit(None).cast("double").alias("value"))
        _write_days(thr.unionByName(markers), f"{out}/breaches_threshold")

        longest = max([r.lookback_minutes for r in lookback_rules(rules).select("lookback_minutes").collect()] or [0])
        reach = -(-int(longest) // (24 * 60))
        eval_days = sorted({d + timedelta(days=k) for d in touched for k in range(reach + 1)
                            if (first_day or date.min) <= d + timedelta(days=k) <= (last_day or date.max)})
        if eval_days:
            lo, hi = eval_days[0], eval_days[-1]
            need = {d - timedelta(days=k) for d in eval_days for k in range(reach + 2)}
            before = need.difference(touched)
            window_rows = rows.where(F.col("day").isin(list(need)))
            window_rows = window_rows.union(accepted_for_days(spark, out, before, cols)) if before else window_rows
            look = alert_lookback_of(window_rows, base, rules, f"{lo} 01:00:00",
                                     f"{hi + timedelta(days=1)} 00:00:00")
            eval_day = F.date_from_unix_date(F.floor((F.unix_seconds("evaluated_at") - 3600) / 86400).cast("int"))
            fired = look.where(F.col("fired")).select("rule_id", "evaluated_at", eval_day.alias("day")).where(F.col("day").isin(eval_days))
            marks = spark.createDataFrame([(d,) for d in eval_days], "day date").select(
                F.lit(None).cast("long").alias("rule_id"), F.lit(None).cast("timestamp").alias("evaluated_at"), "day")
            _write_days(fired.unionByName(marks), f"{out}/breaches_lookback")
        lab.unpersist()
        rows.unpersist()
    breaches = spark.createDataFrame([], "rule_id long, alert_time timestamp")
    if exists(spark, f"{out}/breaches_threshold"):
        daily = spark.read.parquet(f"{out}/breaches_threshold").where(F.col("rule_id").isNotNull())
        breaches = breaches.union(daily.select("rule_id", F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86400)))
    if exists(spark, f"{out}/breaches_lookback"):
        hourly = spark.read.parquet(f"{out}/breaches_lookback").where(F.col("rule_id").isNotNull())
        breaches = breaches.union(hourly.select("rule_id", "evaluated_at"))
    now = cooldown(breaches, rules).withColumn("change", F.lit(1))
    logged = read_alerts(spark, out, before=epoch).withColumn("change", F.lit(-1))
    changes = now.unionByName(logged).groupBy("rule_id", "alert_time", "severity").agg(F.sum("change").alias("change")).where("change != 0")
    changes.coalesce(1).write.mode("overwrite").parquet(f"{out}/alert_log/epoch={epoch}")


ALERT_LOG = "rule_id long, alert_time timestamp, severity string, change long, epoch int"


def read_alerts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Alerts that stand: those that the log raised (change 1) and did not withdraw since (change -1)."""
    if not exists(spark, f"{out}/alert_log"):
        return spark.createDataFrame([], "rule_id long, alert_time timestamp, severity string")
    log = spark.read.schema(ALERT_LOG).parquet(f"{out}/alert_log")
    log = log if before is None else log.where(F.col("epoch") < before)
    return log.groupBy("rule_id", "alert_time", "severity").agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def explain_micro_batch(batch: DataFrame, epoch: int, out: str, explain: Callable[[DataFrame], DataFrame]) -> None:
    """Explain the rows of one micro-batch and store the attributions in the batch's own folder.

    Each row arrives in one batch, so it is explained once; a batch replayed after a failure writes its folder anew.
    """
    explain(batch).write.mode("overwrite").parquet(f"{out}/explanations/epoch={epoch}")
