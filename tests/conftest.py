"""Shared fixtures: one local Spark session, the table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from modelwatch.session import build_session

TABLES = ("inferences", "ground_truths", "reference_rows", "explanations", "alert_rules", "llm_responses",
          "box_annotations", "capture_events", "transcript_inferences", "terrain_masks", "price_inferences", "text_model", "scan_images")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """Folder of the smallest scale's tables."""
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def run_duckdb(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).tz_localize(None) if getattr(value, "tzinfo", None) is None \
            else pd.Timestamp(value).tz_convert("UTC").tz_localize(None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(round(v, 5) if isinstance(v, float) else v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6):
    """Order-insensitive comparison of a Spark result with a pandas frame, floats to ``tol``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)) and not isinstance(vb, bool):
                assert math.isclose(va, vb, rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert va == vb or (va is None and vb is None), (ra, rb)
