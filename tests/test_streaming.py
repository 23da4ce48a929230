"""Micro-batches ingested one by one, some out of order or twice, on rows taken from the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from conftest import assert_same_rows
from modelwatch.operators.ingest import accepted_inferences
from modelwatch.sources.tables import read_table
from modelwatch.streaming import monitors
from modelwatch.streaming.ingest import ingest_micro_batch, read_accepted
from modelwatch.streaming.monitors import labels_micro_batch, read_daily_accuracy


def test_rows_that_arrive_in_any_order_settle_like_one_batch(spark, small, tmp_path):
    table = read_table(spark, small, "inferences")
    log = spark.createDataFrame(table.where("prediction_1 is not null").orderBy("received_at", "inference_id").limit(60).collect(), table.schema)
    ids = F.array(*[F.lit(f"{k}-2024-03-01") for k in range(12)])
    log = log.withColumn("inference_id", F.element_at(ids, (F.hash("inference_id", "received_at") % 12 + 12) % 12 + 1))
    tied = log.withColumn("received_at", F.lit(datetime(2024, 3, 1))).withColumn("prediction_1", F.lit(0.5))
    rejected = log.limit(3).withColumn("inference_id", F.lit(None).cast("string"))
    sent = log.union(tied.where("age > 30")).union(rejected)
    part = F.pmod(F.hash("limit_bal", "age", "prediction_1"), F.lit(3))
    for epoch in (0, 1, 1, 2):  # the second batch is replayed
        ingest_micro_batch(sent.where(part == epoch), epoch, str(tmp_path))
    assert_same_rows(read_accepted(spark, str(tmp_path)), accepted_inferences(sent).toPandas())
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantined.count() + 12 == sent.count() and quarantined.where("reason = 'null_id'").count() == 3
    assert spark.read.parquet(f"{tmp_path}/replaced/*").count() > 0


def test_corrected_labels_move_a_days_counters(spark, small, tmp_path):
    rows = read_table(spark, small, "inferences").where("inference_id is not null and prediction_1 >= 0.5").limit(1)
    row = rows.first()
    ingest_micro_batch(spark.createDataFrame([row], rows.schema), 0, f"{tmp_path}/in")
    schema = "partner_inference_id string, ground_truth_timestamp timestamp, default_next_month int, source string"
    label = lambda day, value, name=row.inference_id: (name, datetime(2024, 6, day), value, "made up")
    seen = []
    batches = [[label(2, 0), label(2, 1, "unknown")], [label(1, 1), label(3, None)], [label(3, 1)], [label(3, 1)], []]
    for epoch, events in enumerate(batches):
        labels_micro_batch(spark.createDataFrame(events, schema), epoch, f"{tmp_path}/out", f"{tmp_path}/in")
        seen.append([(r.n_labelled, r.accuracy) for r in read_daily_accuracy(spark, f"{tmp_path}/out").collect()])
    assert seen == [[(1, 0.0)], [(1, 0.0)], [(1, 1.0)], [(1, 1.0)], [(1, 1.0)]]


def test_ingest_keeps_no_batch_in_memory(spark, small, tmp_path):
    rows = read_table(spark, small, "inferences").limit(50)
    rows.write.parquet(f"{tmp_path}/rows")
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = held()
    for epoch in range(2):
        ingest_micro_batch(spark.read.parquet(f"{tmp_path}/rows"), epoch, f"{tmp_path}/out")
    assert held() <= before


def test_a_batch_adds_few_files_to_the_index_of_arrivals(spark, small, tmp_path):
    rows = read_table(spark, small, "inferences").where("inference_id is not null").limit(200)
    rows.write.parquet(f"{tmp_path}/rows")
    for epoch in range(2):
        ingest_micro_batch(spark.read.parquet(f"{tmp_path}/rows"), epoch, f"{tmp_path}/out")
    assert len(list((tmp_path / "out" / "arrivals").rglob("*.parquet"))) <= 2 * spark.sparkContext.defaultParallelism


def test_rows_sent_again_are_not_compared_with_stored_ones(spark, small, tmp_path):
    rows = read_table(spark, small, "inferences").where("inference_id is not null").limit(50)
    rows.write.parquet(f"{tmp_path}/rows")
    for epoch in range(2):
        ingest_micro_batch(spark.read.parquet(f"{tmp_path}/rows"), epoch, f"{tmp_path}/out")
    assert not (tmp_path / "out" / "replaced").exists()
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").where("epoch = 1").count() == 50


def test_alert_rules_of_a_batch_read_each_day_once(spark, small, tmp_path, monkeypatch):
    read, seen = monitors.accepted_for_days, []
    monkeypatch.setattr(monitors, "accepted_for_days", lambda s, out, days, cols: (seen.extend(days), read(s, out, days, cols))[1])
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = held()
    read_table(spark, small, "inferences").where("inference_id is not null").limit(50).write.parquet(f"{tmp_path}/rows")
    monitors.alerts_micro_batch(spark.read.parquet(f"{tmp_path}/rows"), 0, f"{tmp_path}/out", *(
        read_table(spark, small, t) for t in ("ground_truths", "reference_rows", "alert_rules")))
    assert seen and len(seen) == len(set(seen))
    assert held() <= before


def test_changed_labels_are_worked_out_once(spark, small, tmp_path, monkeypatch):
    from modelwatch.sources.tables import read_table
    from modelwatch.streaming import monitors
    from modelwatch.streaming.ingest import ingest_micro_batch
    ingest_micro_batch(read_table(spark, small, "inferences"), 0, f"{tmp_path}/ingested")
    leaves = []
    monkeypatch.setattr(monitors, "write_index", lambda rows, path, epoch: leaves.append(
        rows._jdf.queryExecution().withCachedData().collectLeaves().size()) or write(rows, path, epoch))
    from modelwatch.streaming.ingest import write_index as write
    for epoch in (0, 1):
        monitors.labels_micro_batch(read_table(spark, small, "ground_truths"), epoch, f"{tmp_path}/labels", f"{tmp_path}/ingested")
    assert leaves == [1, 1]  # what is in memory, not the stored labels and the batch again
