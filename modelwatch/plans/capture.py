"""Capture-log job: logged endpoint calls turned into inference rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.sources import capture as C
from modelwatch.sources.tables import read_table


def capture_log_inferences(spark: SparkSession, root: str) -> DataFrame:
    """One inference row per request line of every well-formed captured call."""
    return C.capture_inferences(read_table(spark, root, "capture_events"))


def capture_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Captured calls rejected whole, counted by reason."""
    return C.rejected_counts(read_table(spark, root, "capture_events"))


CAPTURE_LOG_INFERENCES_SQL = """WITH r AS (
  SELECT coalesce(event_metadata.inference_id, event_metadata.event_id) AS id,
         CAST(event_metadata.inference_time AS TIMESTAMPTZ) AS ts,
         capture_data.endpoint_input.observed_content_type AS ct,
         list_transform(string_split_regex(capture_data.endpoint_input.data, '\\r?\\n'),
                        lambda ln: list_transform(string_split(ln, ','), lambda v: TRY_CAST(trim(v) AS DOUBLE))) AS vals,
         CASE WHEN json_valid(capture_data.endpoint_output.data)
              THEN TRY_CAST(capture_data.endpoint_output.data::JSON AS DOUBLE[][]) END AS outp
  FROM capture_events),
ok AS (SELECT * FROM r WHERE ct = 'text/csv' AND vals IS NOT NULL
         AND list_bool_and(list_transform(vals, lambda v: len(v) = 10
                                          AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL))))
         AND outp IS NOT NULL AND len(outp) = len(vals)),
u AS (SELECT id, ts, unnest(range(0, len(vals))) AS line, unnest(vals) AS f, unnest(outp) AS p FROM ok)
SELECT id || '-' || line AS inference_id, ts AS inference_timestamp,
       f[1] AS feature_1, f[2] AS feature_2, f[3] AS feature_3, f[4] AS feature_4, f[5] AS feature_5,
       f[6] AS feature_6, f[7] AS feature_7, f[8] AS feature_8, f[9] AS feature_9, f[10] AS feature_10,
       p[1] AS prediction_0, p[2] AS prediction_1
FROM u"""
