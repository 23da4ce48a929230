"""Validating logged inferences: reject reasons, first-arrival dedup, counts and the ingest job.

Rules: a row is rejected for ``null_id`` (no inference_id), else
``missing_prediction`` (a prediction is null or NaN). Among the rest, each ID
keeps the row that arrived first (earliest ``received_at``, ties to the larger
positive score); the others are ``duplicate_id``. Range and unseen categories
never reject. NaN becomes NULL.

Dedup is an aggregate (``min`` of an ordering struct), not a window, so a hot
ID that repeats millions of times is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.functions.timecols import utc_date
from modelwatch.spec import CREDIT_INFERENCE_COLUMNS

NULL_ID = "null_id"
MISSING_PREDICTION = "missing_prediction"
DUPLICATE_ID = "duplicate_id"
ACCEPTED = "accepted"


def quoted(column: str) -> str:
    """A column's name as written in an expression."""
    return f"`{column.replace('`', '``')}`"


def null_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.selectExpr(*(f"nanvl({quoted(c)}, null) AS {quoted(c)}" if c in floating else quoted(c) for c in df.columns))


def reject_reason(id_col: str = "inference_id",
                  predictions: Sequence[str] = ("prediction_0", "prediction_1")) -> Column:
    """Reason a row is rejected before dedup, or NULL when it may be accepted (after ``null_nan``)."""
    missing = None
    for p in predictions:
        cond = F.col(p).isNull()
        missing = cond if missing is None else (missing | cond)
    return (F.when(F.col(id_col).isNull(), F.lit(NULL_ID))
            .when(missing, F.lit(MISSING_PREDICTION))
            .otherwise(F.lit(None).cast("string")))


def accepted_inferences(inferences: DataFrame, columns: Sequence[str] | None = None,
                        id_col: str = "inference_id", arrival_col: str = "received_at",
                        score_col: str = "prediction_1",
                        predictions: Sequence[str] = ("prediction_0", "prediction_1"), copies: str | None = None) -> DataFrame:
    """One row per valid ID: the first arrival, ties to the larger score, identical copies once.

    ``columns`` selects what to carry (default: the accepted credit table);
    ``day`` is derived as the UTC date of ``inference_timestamp``. Carrying
    only what a query needs keeps the scan pruned. ``copies`` names a column
    to add with the number of valid rows that the ID has.
    """
    wanted = list(columns) if columns else list(CREDIT_INFERENCE_COLUMNS)
    clean = null_nan(inferences)
    valid = clean.where(reject_reason(id_col, predictions).isNull())
    payload = []
    for c in wanted:
        if c in (id_col, "day") or c in payload:
            continue
        payload.append(c)
    if "day" in wanted and "inference_timestamp" not in payload:
        payload.append("inference_timestamp")
    # Copies tied on arrival and score are told apart by the carried columns in
    # table order, non-null values first, so every query keeps the same copy.
    position = {c: i for i, c in enumerate(clean.columns)}
    payload.sort(key=lambda c: position.get(c, len(position)))
    order = [f"{quoted(arrival_col)} AS _arrival", f"-{quoted(score_col)} AS _neg_score",
             *(f"isnull({quoted(c)}), {quoted(c)} AS {quoted(c)}" for c in payload)]
    first = F.expr(f"min(struct({', '.join(order)}))").alias("_b")
    counted = [copies] if copies else []
    best = valid.groupBy(id_col).agg(first, *[F.count(F.lit(1)).alias(c) for c in counted])
    out = best.selectExpr(*map(quoted, [id_col]), *(f"_b.{quoted(c)}" for c in payload), *map(quoted, counted))
    if "day" in wanted:
        out = out.withColumn("day", utc_date("inference_timestamp"))
    return out.select(*wanted, *counted)


def ingest_counts(inferences: DataFrame, batch_col: str = "batch_id",
                  id_col: str = "inference_id", arrival_col: str = "received_at",
                  score_col: str = "prediction_1") -> DataFrame:
    """Accepted and rejected rows per batch and outcome, as a logging call reports them.

    Duplicates per batch are the valid rows of the batch minus the accepted
    ones, so no row-level join back to the accepted table is needed.
    """
    clean = null_nan(inferences)
    reason = reject_reason(id_col)
    tagged = clean.select(F.col(batch_col), reason.alias("outcome"))
    per_reason = (tagged.groupBy(batch_col, "outcome").agg(F.count(F.lit(1)).alias("n")))
    rejected = per_reason.where(F.col("outcome").isNotNull())
    valid = per_reason.where(F.col("outcome").isNull()).select(batch_col, F.col("n").alias("n_valid"))
    accepted = (accepted_inferences(inferences, [id_col, batch_col], id_col, arrival_col, score_col)
                .groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_accepted")))
    both = valid.join(accepted, valid[batch_col].eqNullSafe(accepted[batch_col]), "full").select(
        F.coalesce(valid[batch_col], accepted[batch_col]).alias(batch_col),
        F.coalesce(F.col("n_accepted"), F.lit(0)).alias("n_accepted"),
        F.coalesce(F.col("n_valid"), F.lit(0)).alias("n_valid"))
    outcomes = both.select(
        batch_col,
        F.explode(F.array(
            F.struct(F.lit(ACCEPTED).alias("outcome"), F.col("n_accepted").alias("n")),
            F.struct(F.lit(DUPLICATE_ID).alias("outcome"),
                     (F.col("n_valid") - F.col("n_accepted")).alias("n")))).alias("o"),
    ).select(batch_col, "o.outcome", "o.n")
    return (outcomes.unionByName(rejected)
            .where(F.col("n") > 0)
            .select(F.col(batch_col).cast("string"), F.col("outcome").cast("string"),
                    F.col("n").cast("long")))


def write_ingest(inferences: DataFrame, accepted_path: str, quarantine_path: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Ingest job: write accepted rows partitioned by day and rejects with their reason.

    Both folders are overwritten, so a rerun over the same input yields the
    same tables. Duplicates are the valid rows minus the accepted ones
    (``exceptAll`` groups by whole rows, so identical copies combine map-side).
    Returns accepted and rejected counts per outcome.
    """
    spark = inferences.sparkSession
    wanted = list(columns) if columns else list(CREDIT_INFERENCE_COLUMNS)
    accepted = accepted_inferences(inferences, wanted)
    accepted.write.mode("overwrite").partitionBy("day").parquet(accepted_path)
    stored = spark.read.schema(accepted.schema).parquet(accepted_path)
    raw_cols = [c for c in wanted if c != "day"]
    clean = null_nan(inferences)
    reason = reject_reason()
    invalid = clean.where(reason.isNotNull()).select(*raw_cols, reason.alias("reason"))
    valid = clean.where(reason.isNull()).select(*raw_cols)
    duplicates = valid.exceptAll(stored.select(*raw_cols)).withColumn("reason", F.lit(DUPLICATE_ID))
    invalid.unionByName(duplicates).write.mode("overwrite").parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    return (stored.select(F.lit(ACCEPTED).alias("outcome"))
            .unionByName(quarantined.select(F.col("reason").alias("outcome")))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("n")))

