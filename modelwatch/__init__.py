"""modelwatch: model-monitoring analytics on Spark DataFrames.

Given a baseline table, logged predictions and labels that arrive late, the
library computes performance metrics, drift, fairness, anomaly scores,
explanations and alerts by time, segment and model version, plus the table
jobs that prepare tabular, text, LLM and object-detection data.

Layout:
    functions/  Column -> Column helpers (time buckets, bins, text scores, boxes)
    operators/  DataFrame -> DataFrame building blocks (ingest, labels, metrics,
                histograms and drift, alerts, fairness, enrichment, detection)
    sources/    readers and writers for tables, logs, files and exports
    plans/      named jobs taking (spark, root) that read the tables under root
    streaming/  Structured Streaming forms of ingest, labels, metrics, drift,
                alerts and enrichment
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas UDFs
# and mapInPandas steps run on executors that do not have it installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "spec"]
