"""Token ids of documents as a Parquet table with list columns, made for selective reads.

Ids are dictionary encoded: a vocabulary fits one dictionary page and ids take 16 bits or fewer. The document columns
ascend or are small, and are delta encoded. Row groups and pages are kept small and files are sorted by id, so the page index
leads a reader to the pages of the documents it asks for, and lengths are read without touching ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.llm.tokens import word_tokenizer

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "500",
}
_BATCH_TOKENS = 4 << 20


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str | os.PathLike, end_id: int) -> None:
    """Encode the whole ``text`` of each row, end it with ``end_id`` and write all in ascending order of ``doc_id``.

    The files hold ``doc_id``, ``part`` (number of the stretch of ids a file holds), ``part_start`` (ids of that
    stretch before the document), ``n_tokens`` and ``ids``. Null and empty texts have the end id alone. Rows with
    one id stand side by side, ordered by a hash of their texts; rows without an id come first. Other columns are
    ignored, and an empty table gives a table without rows.
    """
    tokenizer_path, id_type = str(tokenizer_path), docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "part", "part_start", "n_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, at = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            first, ids = 0, []

            def rows(last: int) -> pa.RecordBatch:
                nonlocal at
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                out = pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array([part] * len(ids), pa.int32()),
                                                  pa.array(at + ends - sizes), pa.array(sizes), lists], names)
                at += int(ends[-1])
                return out

            size = 0
            for k, tokens in enumerate(tokenizer.encode(batch["text"], end_id)):
                ids.append(tokens)
                size += len(tokens)
                if size >= _BATCH_TOKENS:
                    yield rows(k + 1)
                    first, size, ids = k + 1, 0, []
            if ids:
                yield rows(len(batch["text"]))

    text_key = F.xxhash64("text")
    ordered = docs.select("doc_id", "text", text_key.alias("key")).repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key")
    ordered.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, part int, part_start long, n_tokens long, ids array<int>").write.options(**LAYOUT).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Only selected columns are read from the files; the starts take a sum for each stretch of them.
    """
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote: small enough to send to every reader, so that the ids stay where they are.
    return table.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``: the checksum of the ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            data, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    schema = tokens.select(*kept).schema
    return tokens.select(*kept, "ids").mapInArrow(run, schema.add("ids_crc32", "long"))
