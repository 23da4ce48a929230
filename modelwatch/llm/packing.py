"""Packing tokenized documents into fixed-length sequences by harmonic classes.

A piece of length L belongs to class k when k such pieces fit a sequence, k = capacity // L, and every
sequence of class k takes k pieces. Workers number the pieces of each class on their own; with the counts of the
workers before them, a small table, that number alone says which sequence a piece goes to. A document is cut into
whole sequences first; its remainder is cut where it would leave much of its slot empty. Only the few pieces that
do not fill a last sequence of their class, under one sequence for each class, are packed together at the end.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.llm.tables import save
from modelwatch.llm.tokens import word_tokenizer


#: Tokens after which a worker hands on its pieces.
BATCH_TOKENS = 1 << 20


def cut_lengths(total: int, capacity: int, waste: float = 0.04) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then slots that stay filled but for ``waste``."""
    pieces = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        k = capacity // rest
        slot = capacity // k
        if slot - rest > waste * slot:
            slot = capacity // (k + 1)
        pieces.append(min(rest, slot))
        rest -= pieces[-1]
    return pieces


def _pieces(path: str, end_id: int, capacity: int, with_ids: bool):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "fit", "nth", "worker"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, seen, worker = word_tokenizer(path), Counter(), TaskContext.get().partitionId()
        docs, rows, ids, held = [], [], [], 0

        def pieces(doc_ids: pa.Array) -> pa.RecordBatch:
            nonlocal docs, rows, ids, held
            table = np.array(rows, np.int64).reshape(-1, 6)
            columns = [doc_ids.take(pa.array(docs, pa.int64())), *map(pa.array, table.T.copy()), pa.array(np.full(len(rows), worker, np.int64))]
            if with_ids:
                ends = np.cumsum([0, *(len(x) for x in ids)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.uint32)]).view(np.int32))))
            docs, rows, ids, held = [], [], [], 0
            return pa.RecordBatch.from_arrays(columns, [*names, "ids"] if with_ids else names)

        for batch in batches:
            for k, tokens in enumerate(tokenizer.encode(batch["text"], end_id)):
                at = 0
                for length in cut_lengths(len(tokens), capacity):
                    fit, piece = capacity // length, tokens[at:at + length]
                    docs.append(k)
                    rows.append((at, length, zlib.crc32(piece), len(tokens), fit, seen[fit]))
                    if with_ids:
                        ids.append(piece)
                    seen[fit] += 1
                    at += length
                held += len(tokens)
                if held >= BATCH_TOKENS:
                    yield pieces(batch["doc_id"])
            if docs:
                yield pieces(batch["doc_id"])
    return run


def _best_fit(capacity: int):
    """Puts each piece, longest first, into the fullest sequence that has room for it."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces, room, bins = pieces.sort_values(["length", "fit", "rank"], ascending=[False, True, True]), [], []
        for length in pieces.length:
            k = min((i for i, r in enumerate(room) if r >= length), key=room.__getitem__, default=len(room))
            if k == len(room):
                room.append(capacity)
            room[k] -= length
            bins.append(k)
        return pieces[["fit", "rank"]].assign(bin=bins)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | os.PathLike, end_id: int, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize ``text``, end each document with ``end_id`` and pack all ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the document), ``sequence_id``
    (gapless from 0) and ``offset`` (ids before it in the sequence), and ``ids`` if ``with_ids``. Each id lies in
    exactly one piece; the space after the last piece of a sequence is padding.

    Null and empty texts are documents of the end id alone. Repeated rows, and rows without an id, are packed
    like any others. An empty table gives an empty result; other columns are ignored.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, fit long, nth long, worker long"
    pieces = save(docs.select("doc_id", "text").mapInArrow(
        _pieces(str(tokenizer_path), end_id, capacity, with_ids), schema + ", ids array<int>" * with_ids), "pieces")

    # A row for each worker and class: pieces of the class at workers before it, and sequences of classes before it.
    counts = pieces.groupBy("fit", "worker").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("fit").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = counts.groupBy("fit").agg(F.sum("n").alias("total")).withColumn("full", F.expr("total div fit"))
    base = F.coalesce(F.sum("full").over(Window.orderBy("fit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = save(counts.withColumn("before", before).drop("n").join(classes.withColumn("base", base), "fit"), "places")
    placed = pieces.join(places, ["fit", "worker"]).withColumn("rank", F.col("before") + F.col("nth"))
    full = placed.where("rank < full * fit").withColumn("sequence_id", F.expr("base + rank div fit"))

    # Under one sequence's worth of each class is left, whatever the input: at most capacity classes.
    sequences = places.select("fit", "full").distinct().agg(F.coalesce(F.sum("full"), F.lit(0)).alias("sequences"))
    left = placed.where("rank >= full * fit").select("fit", "rank", "length")
    bins = left.groupBy().applyInPandas(_best_fit(capacity), "fit long, rank long, bin long")
    rest = placed.where("rank >= full * fit").join(bins, ["fit", "rank"]).crossJoin(F.broadcast(sequences)).withColumn(
        "sequence_id", F.col("sequences") + F.col("bin"))

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "rank", *["ids"] * with_ids]
    order = Window.partitionBy("sequence_id").orderBy("rank", F.desc("length"), "ids_crc32", "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    packed = full.select(columns).union(rest.select(columns))
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).drop("rank")
