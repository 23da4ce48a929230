"""Properties that must hold on any data: bounds, sums, invariances."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelwatch.operators.metrics import roc_auc
from modelwatch.plans import common, drift, fairness, performance


def test_divergence_bounds(spark, medium):
    js = [r.value for r in drift.drift_js(spark, medium).collect()]
    hel = [r.value for r in drift.drift_hellinger(spark, medium).collect()]
    assert all(-1e-12 <= v <= math.log(2) + 1e-12 for v in js)
    assert all(-1e-12 <= v <= 1 + 1e-12 for v in hel)


def test_confusion_cells_sum_to_labelled_rows(spark, small):
    cells = fairness.group_confusion(spark, small).where(F.col("attribute") == "sex")
    total = cells.agg(F.sum(F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).first()[0]
    rows = common.labelled(spark, small, ["inference_id", "sex", "prediction_1"])
    assert total == rows.where(F.col("label").isNotNull() & F.col("sex").isNotNull()).count()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.booleans()), min_size=4, max_size=60))
def test_auc_survives_increasing_transforms(spark, points):
    if len({y for _, y in points}) < 2:
        return
    df = spark.createDataFrame([(s / 20.0, int(y)) for s, y in points], "prediction_1 double, label int")
    a = roc_auc(df, [], n_buckets=4).first().auc
    b = roc_auc(df.withColumn("prediction_1", F.pow("prediction_1", 3)), [], n_buckets=4).first().auc
    assert a == pytest.approx(b)


def test_metrics_do_not_depend_on_partitioning(spark, small):
    a = sorted(performance.metric_series(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(performance.metric_series(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert tuple(ra)[:6] == tuple(rb)[:6]
        for x, y in zip(tuple(ra)[6:], tuple(rb)[6:]):
            assert (x is None and y is None) or x == pytest.approx(y)
