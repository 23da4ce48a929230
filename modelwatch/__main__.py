"""Run one job from the command line.

    python -m modelwatch <job> <root> [--show N] [--out PATH] [--master local[8]]

<job> is a job name such as drift_series or plans.drift.drift_series; <root>
is the folder holding the monitoring tables as <name>.parquet. The result is
shown, or written as Parquet to --out.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import modelwatch.plans
from modelwatch.session import build_session


def find_job(name: str):
    """The job function called ``name`` in one of the plans modules (or ``plans.<module>.<name>``)."""
    if "." in name:
        module, _, func = name.rpartition(".")
        return getattr(importlib.import_module(f"modelwatch.{module}"), func)
    for info in pkgutil.iter_modules(modelwatch.plans.__path__):
        mod = importlib.import_module(f"modelwatch.plans.{info.name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m modelwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
