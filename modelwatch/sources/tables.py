"""Reading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 16) -> Iterator[None]:
    """Jobs started inside decode ``rows`` Parquet rows at a time.

    Spark decodes thousands of rows into memory together, which is too much where each row holds an array of
    several hundred thousand values.
    """
    with _setting(spark, "spark.sql.parquet.columnarReaderBatchSize", rows):
        yield


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Readers made inside list their folders in a few tasks for each core; by default each folder gets a task of its own."""
    with _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * spark.sparkContext.defaultParallelism):
        yield


#: Write options for very many small files: each task moves its own files into place and clears up after itself. By
#: default the driver does that for all tasks, one file after the other.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2", "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true"}


def together_by_key(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows of a key in one task and in ``order``, for writing a file for each key.

    The number of tasks is given, as Spark would otherwise choose it by the size of the data: one task for many small files.
    """
    return rows.repartition(_tasks(rows.sparkSession), key).sortWithinPartitions(key, *order)


def _tasks(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def in_all_tasks(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly to tasks for every core, for work that takes long for each row.

    Spark otherwise makes tasks by bytes, so a few small files are the work of a few tasks.
    """
    return rows.repartition(_tasks(rows.sparkSession))


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """Rows scanned from very many small files, by a few tasks for each core.

    Spark counts a file as 4 MB at least, so it would otherwise start a task for every 32 files, however small.
    """
    return rows.coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism)
