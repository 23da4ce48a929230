"""Profiling and export jobs: baseline schema inference, log profiles, seeded splits and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.operators.ingest import null_nan
from modelwatch.operators.sampling import one_in_block_split, split_column
from modelwatch.plans.common import DRIFT_ATTRIBUTES
from modelwatch.session import new_output_dir
from modelwatch.sources.tables import read_table
from modelwatch.spec import CREDIT_FEATURES

MAX_CATEGORIES = 20


def profile_schema(spark: SparkSession, root: str, prediction_columns=("prediction_0", "prediction_1"),
                   ground_truth="default_next_month", skip=("row_index", "version_seq")) -> DataFrame:
    """Each baseline column's role, Spark type, range, null and distinct counts, and categories.

    Integer columns with at most 20 distinct values are categorical. Their
    values are gathered from the distinct (column, value) pairs of integer
    columns that pass that bound, so no column's values are collected whole.
    """
    base = read_table(spark, root, "reference_rows")
    fields = [f for f in base.schema.fields if f.name not in skip]
    types = {f.name: f.dataType.simpleString() for f in fields}
    integral = [f.name for f in fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType))]
    clean = null_nan(base.select(*[f.name for f in fields]))
    long = clean.select(*[F.col(c).cast("double").alias(c) for c in types]).unpivot(
        [], list(types), "column_name", "value")
    stats = long.groupBy("column_name").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count_if(F.col("value").isNull()).cast("long").alias("n_null"),
        F.count_distinct("value").cast("long").alias("n_distinct"))
    pairs = long.where(F.col("column_name").isin(integral) & F.col("value").isNotNull()).distinct()
    small = stats.where(F.col("column_name").isin(integral) & (F.col("n_distinct") <= MAX_CATEGORIES))
    cats = (pairs.join(small.select("column_name"), "column_name", "left_semi")
            .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("_v"))
            .select("column_name", F.transform("_v", lambda v: v.cast("long").cast("string")).alias("categories")))
    role = (F.when(F.col("column_name").isin(list(prediction_columns)), F.lit("prediction"))
            .when(F.col("column_name") == ground_truth, F.lit("ground_truth")).otherwise(F.lit("input")))
    vtype = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return stats.join(cats, "column_name", "left").select(
        "column_name", role.alias("role"), F.element_at(vtype, F.col("column_name")).alias("value_type"),
        "min_value", "max_value", "n_null", "n_distinct",
        (F.col("column_name").isin(integral) & (F.col("n_distinct") <= MAX_CATEGORIES)).alias("categorical"),
        "categories")


def approx_profile(spark: SparkSession, root: str, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Whole-log profile: exact nulls, min and max; approximate distinct counts and quartiles."""
    logged = null_nan(read_table(spark, root, "inferences").select(*DRIFT_ATTRIBUTES))
    long = logged.select(*[F.col(c).cast("double").alias(c) for c in DRIFT_ATTRIBUTES]).unpivot(
        [], list(DRIFT_ATTRIBUTES), "column_name", "value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    prof = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("n_null"),
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"), q.alias("_q"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return prof.select("column_name", "n_null", "approx_distinct", F.col("_q")[0].alias("q25"),
                       F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "min_value", "max_value")


def export_training_csv(spark: SparkSession, root: str, one_in: int = 5, seed: int = 17) -> DataFrame:
    """Write the baseline as headerless CSV (label first, then the 23 features) into train and test folders."""
    from modelwatch.sources.csv_io import csv_line
    base = read_table(spark, root, "reference_rows")
    rows = base.select(
        "row_index", one_in_block_split(seed, "row_index", one_in).alias("split"), csv_line(["default_next_month", *CREDIT_FEATURES]).alias("line"))
    out = new_output_dir(spark, "training-csv")
    rows.select("split", F.col("line").alias("value")).write.mode("overwrite").partitionBy("split").text(out)
    return rows


def train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded split of labelled price inferences: about 30% test, each ID's side fixed by the seed and the ID alone."""
    rows = read_table(spark, root, "price_inferences")
    rows = null_nan(rows.select("inference_id", "medv_gt")).where(F.col("medv_gt").isNotNull())
    return rows.select("inference_id", split_column(seed, "inference_id", test_fraction).alias("split"))

