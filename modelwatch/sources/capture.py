"""Endpoint capture logs: one inference row per request line, malformed calls rejected whole.

A captured call holds a headerless CSV request (one line per row) and a
JSON matrix response (one row per request line). The logs sit in hourly
folders ``.../yyyy/mm/dd/hh/*.jsonl``; ``read_capture_logs`` reads such a
folder tree with the hour taken from the path, and ``capture_inferences``
works on the resulting records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNSUPPORTED_CONTENT_TYPE = "unsupported_content_type"
BAD_REQUEST_LINE = "bad_request_line"
UNPARSABLE_RESPONSE = "unparsable_response"
ROW_COUNT_MISMATCH = "row_count_mismatch"

# Folders may be named by their value alone (2024/03/09/17) or with their unit as well (year=2024/month=03/...).
_HOUR_PATH = r"(?:^|[/=])(\d{4})/(?:\w+=)?(\d{2})/(?:\w+=)?(\d{2})/(?:\w+=)?(\d{2})/[^/]*$"
_RECORD = """capture_data struct<endpoint_input: struct<observed_content_type: string, mode: string, data: string, encoding: string>,
  endpoint_output: struct<observed_content_type: string, mode: string, data: string, encoding: string>>,
  event_metadata struct<event_id: string, inference_id: string, inference_time: string>, event_version string"""


def read_capture_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Capture records from ``folder/**/yyyy/mm/dd/hh/*.json`` (or ``.jsonl``) with the path as ``capture_file``."""
    rows = spark.read.schema(_RECORD).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*").json(folder)
    return rows.withColumn("capture_file", F.col("_metadata.file_path"))


def capture_hour(path: Column) -> Column:
    """The UTC hour a capture file belongs to, from its yyyy/mm/dd/hh folder."""
    y, m, d, h = [F.regexp_extract(path, _HOUR_PATH, i).try_cast("int") for i in range(1, 5)]
    return F.try_make_timestamp(y, m, d, h, F.lit(0), F.lit(0), F.lit("UTC"))


def _parsed(records: DataFrame, width: int) -> DataFrame:
    inp = F.col("capture_data.endpoint_input")
    lines = F.split(inp["data"], r"\r?\n")
    values = F.transform(lines, lambda ln: F.transform(F.split(ln, ","), lambda v: F.trim(v).try_cast("double")))
    good_lines = F.forall(values, lambda v: (F.size(v) == width) & F.forall(v, lambda x: x.isNotNull()))
    out = F.from_json(F.col("capture_data.endpoint_output.data"), "array<array<double>>", {"mode": "PERMISSIVE"})
    reason = (F.when(~inp["observed_content_type"].eqNullSafe("text/csv"), F.lit(UNSUPPORTED_CONTENT_TYPE))
              .when(inp["data"].isNull() | ~good_lines, F.lit(BAD_REQUEST_LINE))
              .when(out.isNull(), F.lit(UNPARSABLE_RESPONSE))
              .when(F.size(out) != F.size(values), F.lit(ROW_COUNT_MISMATCH)))
    return records.select("*", values.alias("_values"), out.alias("_out"), reason.alias("reason"))


def capture_inferences(records: DataFrame, width: int = 10) -> DataFrame:
    """One row per line of each well-formed call: ID '<inference or event id>-<line>', time, features, predictions."""
    parsed = _parsed(records, width).where(F.col("reason").isNull())
    meta = F.col("event_metadata")
    base_id = F.coalesce(meta["inference_id"], meta["event_id"])
    ts = F.try_to_timestamp(meta["inference_time"], F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    rows = parsed.select(base_id.alias("_id"), ts.alias("inference_timestamp"),
                         F.posexplode(F.arrays_zip(F.col("_values").alias("f"), F.col("_out").alias("p")))
                         .alias("line", "z"))
    return rows.select(F.concat_ws("-", "_id", F.col("line").cast("string")).alias("inference_id"),
                       "inference_timestamp",
                       *[F.col("z.f")[i].alias(f"feature_{i + 1}") for i in range(width)],
                       F.get(F.col("z.p"), 0).alias("prediction_0"), F.get(F.col("z.p"), 1).alias("prediction_1"))


def rejected_counts(records: DataFrame, width: int = 10) -> DataFrame:
    """Rejected capture records counted by reason."""
    return (_parsed(records, width).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_records")))


def hourly_traffic(records: DataFrame, first: str | None = None, last: str | None = None, width: int = 10) -> DataFrame:
    """Calls, rejected calls, inferences and their mean positive score per hourly folder of ``capture_file``.

    ``first`` and ``last`` (UTC timestamps, included) choose a range of hours. Each response row must be a pair of
    numbers. Calls outside an hourly folder count under a null hour, which a range leaves out.
    """
    calls = _parsed(records, width).withColumn("hour", capture_hour(F.col("capture_file")))
    if first is not None:
        calls = calls.where(F.col("hour") >= F.lit(first).cast("timestamp"))
    if last is not None:
        calls = calls.where(F.col("hour") <= F.lit(last).cast("timestamp"))
    pairs = F.forall("_out", lambda p: (F.size(p) == 2) & F.forall(p, lambda v: v.isNotNull()))
    good = F.col("reason").isNull() & F.coalesce(pairs, F.lit(False))
    scores = F.when(good, F.aggregate("_out", F.lit(0.0), lambda total, p: total + F.get(p, 1)))
    lines = F.coalesce(F.sum(F.when(good, F.size("_out"))), F.lit(0))
    return calls.groupBy("hour").agg(F.count(F.lit(1)).alias("n_calls"), F.count_if(~good).alias("n_rejected"),
                                     lines.cast("long").alias("n_inferences"), F.try_divide(F.sum(scores), lines).alias("mean_prediction_1"))
