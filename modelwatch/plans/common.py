"""Shared inputs of the credit-model jobs, and the matching DuckDB reference SQL pieces.

Every credit job starts from the accepted inferences (first arrival per ID)
and, for label metrics, the current late label per ID. The SQL strings
below state the same rules independently for DuckDB over the raw tables;
the tests compare each job with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.operators.ingest import accepted_inferences
from modelwatch.operators.labels import attach_labels, current_labels
from modelwatch.operators.metrics import predicted_positive
from modelwatch.sources.tables import read_table
from modelwatch.spec import CREDIT_CATEGORICAL, CREDIT_DOUBLE_COLUMNS, CREDIT_FEATURES

DRIFT_ATTRIBUTES = (*CREDIT_FEATURES, "prediction_1")


def accepted(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Accepted credit inferences with only the needed columns."""
    return accepted_inferences(read_table(spark, root, "inferences"), columns)


def labels(spark: SparkSession, root: str, with_updates: bool = False) -> DataFrame:
    """Current label per partner_inference_id."""
    return current_labels(read_table(spark, root, "ground_truths"), with_updates=with_updates)


def labelled(spark: SparkSession, root: str, columns: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Accepted inferences with ``label`` (NULL when none arrived) and ``predicted`` at ``threshold``."""
    cols = list(dict.fromkeys([*columns, "inference_id", "prediction_1"]))
    joined = attach_labels(accepted(spark, root, cols), labels(spark, root))
    return joined.withColumn("predicted", predicted_positive("prediction_1", threshold))


def baseline(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reference_rows")


# --- DuckDB reference SQL pieces -------------------------------------------------

_INT_COLUMNS = [c for c in CREDIT_FEATURES if c not in CREDIT_DOUBLE_COLUMNS]


def _nan_free(col: str) -> str:
    return f"CASE WHEN NOT (isfinite({col}) OR isinf({col})) THEN NULL ELSE {col} END AS {col}"


_CLEAN_SELECT = ", ".join(
    ["inference_id", "inference_timestamp", "received_at", "batch_id", "version_seq", "version_label",
     "CAST(inference_timestamp AT TIME ZONE 'UTC' AS DATE) AS day"]
    + [_nan_free(c) if c in CREDIT_DOUBLE_COLUMNS else c for c in (*CREDIT_FEATURES, "prediction_0", "prediction_1")]
)

_TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "inference_timestamp", "batch_id", "version_seq", "version_label", *CREDIT_FEATURES, "prediction_0"))

# Accepted inferences: valid rows, first arrival per ID, ties to the larger prediction_1.
ACCEPTED_CTE = f"""accepted AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY inference_id
                                 ORDER BY received_at, prediction_1 DESC, {_TIE_ORDER}) AS _rn
    FROM (SELECT {_CLEAN_SELECT} FROM inferences) s
    WHERE inference_id IS NOT NULL AND prediction_0 IS NOT NULL AND prediction_1 IS NOT NULL) r
  WHERE _rn = 1)"""

# Current label: latest non-null label per ID, ties to the larger label.
LABELS_CTE = """labels AS (
  SELECT partner_inference_id, default_next_month AS label, ground_truth_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY partner_inference_id
                                 ORDER BY ground_truth_timestamp DESC, default_next_month DESC) AS _rn
    FROM ground_truths WHERE default_next_month IS NOT NULL AND partner_inference_id IS NOT NULL) g
  WHERE _rn = 1)"""

LABELLED_CTE = """labelled AS (
  SELECT a.*, l.label, CASE WHEN a.prediction_1 >= 0.5 THEN 1 ELSE 0 END AS predicted
  FROM accepted a LEFT JOIN labels l ON a.inference_id = l.partner_inference_id)"""

WITH_LABELLED = f"WITH {ACCEPTED_CTE},\n{LABELS_CTE},\n{LABELLED_CTE}"
WITH_ACCEPTED = f"WITH {ACCEPTED_CTE}"

_CATS_SQL = ", ".join(f"'{c}'" for c in sorted(CREDIT_CATEGORICAL))
_ATTRS_SQL = ", ".join(DRIFT_ATTRIBUTES)


def _double_select(source: str, extra: Sequence[str] = ()) -> str:
    cols = [*extra, *[f"CASE WHEN NOT (isfinite(CAST({a} AS DOUBLE)) OR isinf(CAST({a} AS DOUBLE))) THEN NULL ELSE CAST({a} AS DOUBLE) END AS {a}"
                      for a in DRIFT_ATTRIBUTES]]
    return f"SELECT {', '.join(cols)} FROM {source}"


def drift_bins_sql(target_source: str, target_keys: Sequence[str] = (), base_keys: Sequence[str] = (),
                   num_bins: int = 10, base_source: str = "reference_rows") -> str:
    """CTEs base_long, edges, base_bins, tgt_long, tgt_bins for DuckDB drift checks."""
    tk = "".join(f"{k}, " for k in target_keys)
    bk = "".join(f"{k}, " for k in base_keys)
    join_cond = " AND ".join([f"t.{k} = e.{k}" for k in base_keys] + ["t.attribute = e.attribute"])
    bin_expr = (f"CASE WHEN e.attribute IN ({_CATS_SQL}) THEN t.value "
                "WHEN e.hi = e.lo THEN (CASE WHEN t.value < e.lo THEN 0 WHEN t.value = e.lo THEN 1 ELSE 2 END) "
                f"ELSE least({num_bins - 1}, greatest(0, floor((t.value - e.lo) * {num_bins} / (e.hi - e.lo)))) END")
    return f"""base_long AS (
  UNPIVOT ({_double_select(base_source, base_keys)}) ON {_ATTRS_SQL} INTO NAME attribute VALUE value),
edges AS (SELECT {bk}attribute, min(value) AS lo, max(value) AS hi FROM base_long GROUP BY ALL),
base_bins AS (
  SELECT {''.join(f't.{k}, ' for k in base_keys)}t.attribute, {bin_expr} AS bin, count(*) AS c
  FROM base_long t JOIN edges e ON {join_cond} GROUP BY ALL),
tgt_long AS (
  UNPIVOT ({_double_select(target_source, target_keys)}) ON {_ATTRS_SQL} INTO NAME attribute VALUE value),
tgt_bins AS (
  SELECT {''.join(f't.{k}, ' for k in target_keys)}t.attribute, {bin_expr} AS bin, count(*) AS c
  FROM tgt_long t JOIN edges e ON {join_cond} GROUP BY ALL)"""


def drift_value_sql(metric: str) -> str:
    """DuckDB aggregate of one divergence over columns p and q of a bin grid."""
    if metric == "psi":
        return "sum((greatest(p, 1e-6) - greatest(q, 1e-6)) * ln(greatest(p, 1e-6) / greatest(q, 1e-6)))"
    if metric == "kl_divergence":
        return "sum(greatest(p, 1e-6) * ln(greatest(p, 1e-6) / greatest(q, 1e-6)))"
    if metric == "js_divergence":
        return ("sum((CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END"
                " + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2)")
    if metric == "hellinger":
        return "sqrt(sum(pow(sqrt(p) - sqrt(q), 2)) / 2)"
    raise ValueError(metric)


def drift_grid_sql(target_keys: Sequence[str] = (), base_keys: Sequence[str] = ()) -> str:
    """CTE ``grid``: for each target group and attribute, every bin of either side with p and q."""
    tk = list(target_keys)
    sel_t = "".join(f"{k}, " for k in tk)
    on_groups = " AND ".join([f"g.{k} = b.{k}" for k in base_keys] + ["g.attribute = b.attribute"])
    on_full = " AND ".join([f"x.{k} = t.{k}" for k in tk] + ["x.attribute = t.attribute", "x.bin = t.bin"])
    tot_t_on = " AND ".join([f"t.{k} = n.{k}" for k in tk] + ["t.attribute = n.attribute"])
    tot_b_on = " AND ".join([f"b.{k} = m.{k}" for k in base_keys] + ["b.attribute = m.attribute"])
    return f"""groups AS (SELECT DISTINCT {sel_t}attribute FROM tgt_bins),
tgt_tot AS (SELECT {sel_t}attribute, sum(c) AS n FROM tgt_bins GROUP BY ALL),
base_tot AS (SELECT {''.join(f'{k}, ' for k in base_keys)}attribute, sum(c) AS n FROM base_bins GROUP BY ALL),
base_share AS (SELECT b.*, b.c / m.n AS q FROM base_bins b JOIN base_tot m ON {tot_b_on}),
tgt_share AS (SELECT t.*, t.c / n.n AS p FROM tgt_bins t JOIN tgt_tot n ON {tot_t_on}),
base_grid AS (SELECT {''.join(f'g.{k}, ' for k in tk)}g.attribute, b.bin, b.q
              FROM groups g JOIN base_share b ON {on_groups}),
grid AS (
  SELECT {''.join(f'coalesce(x.{k}, t.{k}) AS {k}, ' for k in tk)}coalesce(x.attribute, t.attribute) AS attribute,
         coalesce(t.p, 0) AS p, coalesce(x.q, 0) AS q
  FROM base_grid x FULL JOIN tgt_share t ON {on_full})"""


def utc_day_sql(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"
