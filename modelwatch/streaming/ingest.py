"""Streaming ingestion of logged inferences, exactly once across restarts.

Each micro-batch (``foreachBatch``) writes under one folder
    accepted/epoch=<batch id>/day=<day>/  rows accepted by this batch
    arrivals/epoch=<batch id>/            when each accepted ID arrived, and where its row is, in order of the ID's bucket
    replaced/epoch=<batch id>/            rows of earlier batches that an earlier arrival took the place of
    quarantine/epoch=<batch id>/          every other row received, with its reason, and the replaced rows
A batch compares its IDs with the buckets of ``arrivals`` that they fall in, and reads no other history. A bucket is a
stretch of few files, not a folder, so the number of files follows the rows and not the buckets. All folders
carry the batch's number and are overwritten when a batch is replayed after a failure, so nothing is doubled.
No watermark is used: backdated rows are never dropped for being late.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.operators.ingest import DUPLICATE_ID, accepted_inferences, null_nan, reject_reason
from modelwatch.session import exists
from modelwatch.sources.tables import many_folders
from modelwatch.spec import CREDIT_INFERENCE_COLUMNS

BUCKETS = 64
ARRIVALS = "inference_id string, received_at timestamp, prediction_1 double, day date, version_seq int, digest long, bucket int, epoch int"


@dataclass(frozen=True)
class Changes:
    """What one micro-batch changed: rows it accepted, and rows of earlier batches that they replaced (None if none)."""
    accepted: DataFrame
    replaced: DataFrame | None

    def count(self) -> int:
        """Number of rows that the batch accepted."""
        return self.accepted.count()


def bucket_of(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")


def write_index(rows: DataFrame, path: str, epoch: int) -> None:
    """Write a batch's part of an index with a column ``bucket``, in files sorted by it: a reader skips other buckets."""
    rows.hint("rebalance", "bucket").sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def arrivals_of(spark: SparkSession, out: str, ids: DataFrame, before: int | None = None) -> DataFrame:
    """The accepted arrival of each ID in ``ids`` (``inference_id``) that has one, from the buckets these IDs fall in.

    Returns ``inference_id`` and ``held`` (epoch, received_at, prediction_1, day, version_seq, digest). With ``before``,
    only batches of a smaller number count.
    """
    buckets = [r.bucket for r in ids.select(bucket_of("inference_id").alias("bucket")).distinct().collect()]  # BUCKETS at most
    known = spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals").where(F.col("bucket").isin(buckets))
    if before is not None:
        known = known.where(F.col("epoch") < before)
    held = F.expr("max(struct(epoch, received_at, prediction_1, day, version_seq, digest))").alias("held")
    return known.join(ids.select("inference_id").distinct(), "inference_id", "left_semi").groupBy("inference_id").agg(held)


def _challenge(spark: SparkSession, out: str, rivals: DataFrame, days: list[date], cols: list[str], stored: T.StructType) -> DataFrame:
    """Stored rows, of ``days``, that lose their place to ``rivals`` (new rows with ``held``) by the full order of arrivals."""
    with many_folders(spark):
        rows = spark.read.schema(stored).parquet(f"{out}/accepted")
    old = rows.where(F.col("day").isin(days)).join(
        rivals.select("inference_id", F.col("held.epoch").alias("epoch")), ["inference_id", "epoch"])
    raw = [c for c in cols if c != "day"]
    best = accepted_inferences(old.select(*raw).unionByName(rivals.select(*raw)), cols)
    digest = F.xxhash64(*raw)
    return old.withColumn("old", digest).join(best.select("inference_id", digest.alias("best")), "inference_id").where("old != best").select(*cols, "epoch")


def ingest_micro_batch(batch: DataFrame, epoch: int, out: str, columns: Sequence[str] | None = None) -> Changes:
    """Ingest one micro-batch under ``out`` and return what it changed, as stored."""
    spark = batch.sparkSession
    cols = list(dict.fromkeys([*(columns or CREDIT_INFERENCE_COLUMNS), "received_at"]))
    raw = [c for c in cols if c != "day"]
    # The row's number tells identical copies apart: one of them is accepted, the others are duplicates.
    clean = null_nan(batch).select("*", reject_reason().alias("_reason"), F.monotonically_increasing_id().alias("_row")).persist()
    winners = accepted_inferences(clean, [*cols, "_row"], copies="copies").withColumn("digest", F.xxhash64(*raw))
    stored = T.StructType([f for f in winners.schema.fields if f.name in cols]).add("epoch", "integer")
    free, replaced = F.lit(True), None
    if exists(spark, f"{out}/arrivals"):
        winners, free = winners.join(arrivals_of(spark, out, clean, before=epoch), "inference_id", "left"), F.col("held").isNull()
    settled = winners.withColumn("taken", free).persist()
    kept = [clean, settled]
    if "held" in winners.columns:
        # A row sent again changes nothing. Another one that came no later than the row held may take its place.
        rivals = settled.where("held.received_at > received_at or "
                               "held.received_at = received_at and held.prediction_1 <= prediction_1 and held.digest != digest")
        days = [r.day for r in rivals.select("held.day").distinct().collect()]
        if days:
            _challenge(spark, out, rivals, days, cols, stored).write.mode("overwrite").parquet(f"{out}/replaced/epoch={epoch}")
            replaced = spark.read.schema(stored).parquet(f"{out}/replaced/epoch={epoch}")
            won = replaced.select("inference_id", F.lit(True).alias("won"))
            settled = settled.join(won, "inference_id", "left").withColumn("taken", F.col("taken") | F.col("won").isNotNull())
    taken = settled.where("taken")
    taken.select(*cols).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/accepted/epoch={epoch}")

    # Only rows whose ID came more than once in the batch, or lost to an earlier batch, can be duplicates.
    doubtful = settled.where("copies > 1 or not taken").select("inference_id", F.expr("if(taken, _row, -1)").alias("kept"))
    lost = clean.join(doubtful, "inference_id", "left").where("_reason is not null or kept != _row").select(
        *raw, F.coalesce("_reason", F.lit(DUPLICATE_ID)).alias("reason"))
    if replaced is not None:
        lost = lost.unionByName(replaced.select(*raw, F.lit(DUPLICATE_ID).alias("reason")))
    lost.write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
    # Last, as a write to a folder makes Spark compute anew whatever it keeps in memory from there.
    write_index(taken.select("inference_id", "received_at", "prediction_1", "day", "version_seq", "digest", bucket_of("inference_id").alias("bucket")),
                f"{out}/arrivals", epoch)
    for held in kept:
        held.unpersist()
    with many_folders(spark):
        accepted = spark.read.schema(stored).option("basePath", f"{out}/accepted").parquet(f"{out}/accepted/epoch={epoch}")
    return Changes(accepted.drop("epoch"), None if replaced is None else replaced.drop("epoch"))


def read_accepted(spark: SparkSession, out: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The accepted table: one row per ID. A filter on ``day`` reads the folders of those days alone."""
    with many_folders(spark):
        rows = spark.read.parquet(f"{out}/accepted")
    if exists(spark, f"{out}/replaced"):
        gone = spark.read.schema("inference_id string, epoch int").parquet(f"{out}/replaced/*")
        rows = rows.join(gone, ["inference_id", "epoch"], "left_anti")
    return rows.select(*(columns or CREDIT_INFERENCE_COLUMNS))


def start_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; each micro-batch is ingested under ``out``."""
    def ingest(df: DataFrame, epoch: int) -> None:
        ingest_micro_batch(df, epoch, out)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
