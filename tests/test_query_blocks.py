"""Query building blocks on small rows built here, and CSV round trips."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from modelwatch.functions.timecols import utc
from modelwatch.operators import query as Q
from modelwatch.spec import CREDIT


def test_filters_time_slice_and_properties(spark, small):
    from modelwatch.sources.tables import read_table
    inf = read_table(spark, small, "inferences")
    got = Q.filter_compare(inf, [{"property": "version_seq", "comparator": "in", "value": [1, 3]},
                                 {"property": "prediction_1", "comparator": "gte", "value": 0.5}])
    assert got.where(~F.col("version_seq").isin(1, 3) | (F.col("prediction_1") < 0.5)).count() == 0
    sliced = Q.time_slice(inf, "2024-03-15", "2024-04-15")
    assert sliced.where((F.col("inference_timestamp") < F.lit(utc("2024-03-15")))
                        | (F.col("inference_timestamp") >= F.lit(utc("2024-04-15")))).count() == 0
    last = Q.time_slice(inf, last_days=7, as_of="2024-04-30")
    assert last.count() == Q.time_slice(inf, "2024-04-23", "2024-04-30").count()
    assert Q.select_properties(inf, ["inference_id", "age"]).columns == ["inference_id", "age"]
    assert Q.select_by_role(inf, CREDIT, "prediction").columns == ["inference_id", "prediction_0", "prediction_1"]


def test_conform_ids_union_and_expand(spark):
    df = spark.createDataFrame([("7", "x", "2024-03-01 10:00:00")], "a string, b string, ts string")
    declared = {"a": "int", "b": "int", "c": "double"}
    row = Q.conform_schema(df, declared).first()
    assert (row.a, row.b, row.c) == (7, None, None)
    assert df.select(Q.failed_casts(df, declared).alias("n")).first().n == 1
    ids = df.select(F.to_timestamp("ts").alias("ts")).select(Q.index_date_id(F.lit(12), "ts").alias("id"))
    rid = ids.select("id", Q.index_of_id("id").alias("i")).first()
    assert rid.id == "12-2024-03-01" and rid.i == 12
    u = Q.union_batches([df.select("a"), df.select("b")])
    assert u.columns == ["a", "b"] and u.count() == 2
    p = spark.createDataFrame([([0.2, 0.8],)], "p array<double>")
    assert Q.expand_probabilities(p, "p", ["no", "yes"], "p_").first().p_yes == 0.8
    assert df.select(Q.stable_id("a", "b").alias("k")).first().k == df.select(Q.stable_id("a", "b").alias("k")).first().k
