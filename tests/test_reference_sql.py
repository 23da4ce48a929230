"""Every job with a reference SQL constant matches DuckDB over the same tables.

Jobs are found by name: a constant NAME_SQL beside a function name(spark, root).
They run on the smallest tables and on the small tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, run_duckdb

MODULES = ("performance", "ingestion", "drift", "explain", "fairness", "enrichment", "alerts", "responses",
           "transcripts", "detection", "profiling", "capture", "imagery",
           "reports", "slices")


def _cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"modelwatch.plans.{m}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod, attr[:-4].lower(), id=f"{m}.{attr[:-4].lower()}"))
    return out


CASES = _cases()


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("mod,name", CASES)
def test_job_matches_reference_sql(spark, request, which, mod, name):
    root = request.getfixturevalue(which)
    got = getattr(mod, name)(spark, root)
    expected = run_duckdb(root, getattr(mod, f"{name.upper()}_SQL"))
    assert_same_rows(got.select(*expected.columns) if list(got.columns) != list(expected.columns) else got,
                     expected)
