"""Per-batch export folders for bulk loading: inferences as Parquet, labels as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batches(inferences: DataFrame, labels: DataFrame, out: str, batch_col: str = "batch_id",
                  id_col: str = "inference_id", label_id_col: str = "partner_inference_id") -> DataFrame:
    """Write ``out/inferences/<batch>`` (Parquet) and ``out/labels/<batch>`` (JSON).

    Each label goes to the batch of its inference; labels without an
    inference are not exported. A NULL batch becomes its own folder (Spark's
    default partition). Existing folders are overwritten. Returns
    (batch_id, n_inferences, n_labels) read back from the written folders.
    """
    spark = inferences.sparkSession
    inferences.write.mode("overwrite").partitionBy(batch_col).parquet(f"{out}/inferences")
    stored = spark.read.schema(inferences.schema).parquet(f"{out}/inferences")
    batch_of = stored.select(F.col(id_col).alias(label_id_col), batch_col)
    lab = labels.join(batch_of, label_id_col, "inner")
    lab.write.mode("overwrite").partitionBy(batch_col).json(f"{out}/labels")
    n_inf = stored.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_inferences"))
    written = spark.read.schema(lab.schema).json(f"{out}/labels") if lab.limit(1).count() else None
    if written is None:
        return n_inf.select(F.col(batch_col).cast("string"), F.col("n_inferences").cast("long"),
                            F.lit(0).cast("long").alias("n_labels"))
    n_lab = written.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_labels"))
    both = n_inf.join(n_lab, n_inf[batch_col].eqNullSafe(n_lab[batch_col]), "left")
    return both.select(n_inf[batch_col].cast("string").alias(batch_col),
                       F.col("n_inferences").cast("long"),
                       F.coalesce(F.col("n_labels"), F.lit(0)).cast("long").alias("n_labels"))
