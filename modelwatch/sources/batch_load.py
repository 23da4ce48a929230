"""Loading successive CSV batches under a declared schema.

A batch is read as text and checked against the declared types, whatever the order of its columns. Rows that fit are stored, the
others are kept apart as they came. Both replace what the same batch stored before, so loading it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.operators.ingest import null_nan
from modelwatch.operators.query import conform_schema, failed_casts, union_batches


def read_csv_text(spark: SparkSession, path: str, cells_span_lines: bool = False) -> DataFrame:
    """A CSV with a header as strings; quotes in quoted cells are doubled.

    Files whose cells hold line breaks cannot be split, so each is read by one task.
    """
    return spark.read.option("header", True).option("escape", '"').option("multiLine", cells_span_lines).csv(path)


def load_batch(text: DataFrame, batch_id: str, declared: Mapping[str, str], out: str,
               derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Store one batch of text rows under ``out``, in place of what it stored before.

    ``declared`` maps columns to types: absent ones become null, others are dropped. A row with a value that does not fit its type
    goes to the rejects. ``derive`` adds columns to the typed rows, which carry ``batch_id``. NaN becomes null.
    """
    misfits, folder = failed_casts(text, declared), quote(batch_id, safe="")
    typed = null_nan(conform_schema(text.where(misfits == 0), declared)).withColumn("batch_id", F.lit(batch_id))
    derive(typed).write.mode("overwrite").parquet(f"{out}/loaded/{folder}")
    text.where(misfits > 0).select(F.lit(batch_id).alias("batch_id"), misfits.alias("misfits"), F.to_json(F.struct("*")).alias("row")).write.mode(
        "overwrite").parquet(f"{out}/rejected/{folder}")


def read_loaded(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all batches as one table."""
    return spark.read.parquet(f"{out}/loaded/*")


def load_counts(spark: SparkSession, out: str) -> DataFrame:
    """Loaded and rejected rows of each batch."""
    sides = [spark.read.parquet(f"{out}/{side}/*").groupBy("batch_id").agg(F.count("*").alias(f"n_{side}")) for side in ("loaded", "rejected")]
    return union_batches(sides).groupBy("batch_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_loaded", "n_rejected")))
