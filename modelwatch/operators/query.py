"""Query building blocks: properties, comparator filters, time slices, batch unions, schemas and IDs.

These are the pieces a monitoring query is composed of, as plain DataFrame
calls: select named properties, AND together comparator filters, take a
half-open time range, round time, expand probability vectors, append
batches, conform rows to a declared schema and build inference IDs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.timecols import utc
from modelwatch.spec import ModelSpec

COMPARATORS = ("eq", "gt", "gte", "lt", "lte", "in")


def select_properties(df: DataFrame, properties: Sequence[str] | str = "*") -> DataFrame:
    """Named columns, or every column for '*'."""
    return df if properties == "*" else df.select(*properties)


def select_by_role(df: DataFrame, spec: ModelSpec, role: str) -> DataFrame:
    """Columns of one role: 'input', 'prediction', 'ground_truth' or 'id' (plus the ID for the others)."""
    cols = {"input": list(spec.inputs), "prediction": list(spec.predictions),
            "ground_truth": [spec.ground_truth] if spec.ground_truth else [], "id": []}[role]
    return df.select(spec.id_column, *[c for c in cols if c in df.columns])


def comparison(column: str, comparator: str, value) -> Column:
    """One filter predicate: eq, gt, gte, lt, lte or in."""
    col = F.col(column)
    if comparator == "eq":
        return col == F.lit(value)
    if comparator == "gt":
        return col > F.lit(value)
    if comparator == "gte":
        return col >= F.lit(value)
    if comparator == "lt":
        return col < F.lit(value)
    if comparator == "lte":
        return col <= F.lit(value)
    if comparator == "in":
        return col.isin(list(value))
    raise ValueError(f"unknown comparator {comparator!r}; use one of {COMPARATORS}")


def filter_compare(df: DataFrame, filters: Iterable[Mapping]) -> DataFrame:
    """Rows meeting every {property, comparator, value} filter (ANDed); pushed to the scan where possible."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & comparison(f["property"], f["comparator"], f["value"])
    return df.where(cond)


def time_slice(df: DataFrame, start: str | None = None, end: str | None = None, last_days: int | None = None,
               as_of: str | None = None, column: str = "inference_timestamp") -> DataFrame:
    """Half-open [start, end) range, or the last N days before ``as_of`` (given explicitly, never 'now').

    A table with a ``day`` of the inference is also filtered by it, so that stored days outside the range are not read.
    """
    if last_days is not None:
        if as_of is None:
            raise ValueError("last_days needs an explicit as_of time")
        end_t = utc(as_of)
        start_t = end_t - timedelta(days=last_days)
    else:
        start_t = utc(start) if start else None
        end_t = utc(end) if end else None
    cond = F.lit(True)
    by_day = column == "inference_timestamp" and "day" in df.columns
    if start_t is not None:
        cond = cond & (F.col(column) >= F.lit(start_t))
        cond = cond & (F.col("day") >= F.lit(start_t.astimezone(timezone.utc).date())) if by_day else cond
    if end_t is not None:
        cond = cond & (F.col(column) < F.lit(end_t))
        cond = cond & (F.col("day") <= F.lit(end_t.astimezone(timezone.utc).date())) if by_day else cond
    return df.where(cond)


def expand_probabilities(df: DataFrame, column: str, names: Sequence[str], prefix: str = "") -> DataFrame:
    """A probability array (or ML vector) to one column per class."""
    from pyspark.ml.functions import vector_to_array
    dtype = df.schema[column].dataType.simpleString()
    arr = F.col(column) if dtype.startswith("array") else vector_to_array(F.col(column))
    return df.withColumns({f"{prefix}{n}": arr[i] for i, n in enumerate(names)})


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Successive batches as one table; columns missing from a batch are NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def conform_schema(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Rows in a declared schema: each column cast with try_cast (failures become NULL), absent ones typed NULL."""
    cols = []
    for name, dtype in declared.items():
        if name in df.columns:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def failed_casts(df: DataFrame, declared: Mapping[str, str]) -> Column:
    """Number of columns of a row whose non-NULL value does not cast to its declared type."""
    total = F.lit(0)
    for name, dtype in declared.items():
        if name in df.columns:
            bad = F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull()
            total = total + bad.cast("int")
    return total


def index_date_id(index: Column | str, ts: Column | str) -> Column:
    """'<index>-<yyyy-mm-dd>' from a row index and its timestamp's UTC date."""
    from modelwatch.functions.timecols import utc_date
    i = F.col(index) if isinstance(index, str) else index
    return F.concat_ws("-", i.cast("string"), F.date_format(utc_date(ts), "yyyy-MM-dd"))


def index_of_id(inference_id: Column | str) -> Column:
    """The row index back from an '<index>-...' ID."""
    col = F.col(inference_id) if isinstance(inference_id, str) else inference_id
    return F.substring_index(col, "-", 1).try_cast("long")


def stable_id(*keys: Column | str) -> Column:
    """A deterministic ID from key columns (the same on every evaluation, unlike a random UUID)."""
    return F.sha2(F.concat_ws("\u0001", *[F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                          for k in keys]), 256)
