"""Intermediate tables in the cluster's shared folder, and names for their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modelwatch.session import new_output_dir


def save(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and return it as read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of what came before.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """Each name, lengthened by underscores where ``df`` has a column of that name in any spelling."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
