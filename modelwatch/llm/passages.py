"""Passages repeated across documents, found by content-defined chunking with a gear rolling hash.

Of every ``WINDOW`` words in a row, the one with the largest gear hash is a cut. From each cut a chunk runs to the first cut at
least ``CHUNK_WORDS`` words later, and through the bytes that this one was hashed from, so chunks vary in length. Cuts depend
on the words around them alone: text inserted before a passage does not move the chunks inside. So two texts that
share 51 words in a row share a chunk, however short the words are, and a single stock
line is too short for one. Chunks are deduplicated by digest: the document with the smallest id keeps a chunk, in all
others it is a repeat. Chunks that overlap join into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.llm.tables import unused

CHUNK_WORDS = 22
WINDOW = 8
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
_GEAR_BYTES = 16
_LONGEST_WORD = 64
#: First bytes of characters from U+3000 to U+9FFF, scripts written without spaces.
_UNSPACED = (0xE3, 0xE9)
_UNSPACED_BYTES = 6


def _gear(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Gear hashes of the bytes that follow some positions."""
    padded, h = np.append(data, np.zeros(_GEAR_BYTES, np.uint8)), np.zeros(len(at), np.uint32)
    for k in range(_GEAR_BYTES):
        h = (h << np.uint32(1)) + _GEAR[padded[at + k]]
    return h * np.uint32(0x9E3779B1)


def _words(data: np.ndarray) -> np.ndarray:
    """Where the words of a UTF-8 text start. Unspaced text is parted at characters, into about ``_UNSPACED_BYTES`` each."""
    space = data <= 0x20
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    lengths = np.diff(starts, append=len(data))
    parted, marks = lengths > _LONGEST_WORD, (data >= _UNSPACED[0]) & (data <= _UNSPACED[1])
    if len(starts) and marks.any():
        parted |= np.logical_or.reduceat(marks, starts)
    if not parted.any():
        return starts
    unspaced = np.append(np.zeros(starts[0], bool), np.repeat(parted, lengths))
    chars = np.flatnonzero(unspaced & ~space & ((data & 0xC0) != 0x80))
    rank = np.zeros(len(data) + _UNSPACED_BYTES, np.uint32)
    rank[chars] = _gear(data, chars)
    top = np.logical_and.reduce([rank[chars] > rank[chars + k] for k in range(1, _UNSPACED_BYTES)])
    return np.union1d(starts, chars[top])


def text_chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending starts and ends of the chunks of a UTF-8 text."""
    words = _words(data)
    if len(words) <= CHUNK_WORDS:
        return words[:0], words[:0]
    top, span = _gear(data, words).astype(np.uint64) << np.uint64(32) | np.arange(len(words), dtype=np.uint64), 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        top, span = np.maximum(top[:-step], top[step:]), span + step
    cuts = np.unique(top & np.uint64(0xFFFFFFFF)).astype(np.int64)
    nxt = np.searchsorted(cuts, cuts + CHUNK_WORDS)
    cuts, last = cuts[nxt < len(cuts)], cuts[nxt[nxt < len(cuts)]]
    bounds = np.append(words, len(data))
    return words[cuts], bounds[np.searchsorted(bounds, words[last] + _GEAR_BYTES, side="right") - 1]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc_id"], batch["text"]
        row, keys, starts, ends, digests, held = [], [], [], [], [], 0

        def chunks() -> pa.RecordBatch:
            rows = pa.array(np.concatenate(row) if row else np.zeros(0, np.int64))
            columns = [ids.take(rows), *(pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (keys, starts, ends, digests))]
            for x in (row, keys, starts, ends, digests):
                x.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "end", "digest"])

        for k in range(len(texts)):
            if not texts[k].is_valid or not (buffer := texts[k].as_buffer()).size:
                continue
            first, stop = text_chunks(np.frombuffer(buffer, np.uint8))
            if not len(first):
                continue
            view = memoryview(buffer)
            digest = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), stop.tolist())], np.uint64).view(np.int64)
            # A phrase said over and over gives equal chunks that overlap: one row for all of them.
            fresh = np.append(True, (digest[1:] != digest[:-1]) | (first[1:] > stop[:-1]))
            first, stop, digest = first[fresh], stop[np.append(fresh[1:], True)], digest[fresh]
            row.append(np.full(len(first), k))
            keys.append(np.full(len(first), xxhash.xxh3_64_intdigest(view), np.uint64).view(np.int64))
            starts.append(first)
            ends.append(stop)
            digests.append(digest)
            held += len(first)
            if held > 100_000:
                yield chunks()
                held = 0
        yield chunks()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans of text that a document with a smaller id has too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``text_key`` (hash of its
    text, which tells apart different texts under one id), ``first_doc_id`` (smallest id with the span's
    chunks), ``start`` and ``end`` (byte offsets in the UTF-8 text). A span is a union of repeated chunks that
    overlap or touch.

    Null and empty texts have no spans. Repeats within one document, or in rows that repeat its id, do not count.
    Rows without an id never own a chunk: theirs is a repeat if any document with an id has it. Every
    passage of 51 words or more is found, less up to 21 words at its ends; of shorter ones those that hold a
    chunk. A text of any length is cut whole. An empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.select("doc_id", "text").mapInArrow(_chunks, f"doc_id {id_type}, text_key long, start long, end long, digest long")
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.max(F.col("doc_id").isNull()).alias("loose"))
    owners = owners.where("first_doc_id < last or (loose and first_doc_id is not null)").select("digest", "first_doc_id")
    repeats = chunks.join(owners, "digest").where("not (doc_id <=> first_doc_id)")
    # Runs of overlapping chunks; a partition holds no more than one text's chunks.
    order = Window.partitionBy("doc_id", "text_key", "first_doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = repeats.withColumn("fresh", (F.coalesce(reach, F.lit(-1)) < F.col("start")).cast("int"))
    runs = fresh.withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", "text_key", "first_doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _without(text: str, spans: list[dict]) -> str:
    data, out, at = text.encode(), [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        out.append(data[at:max(at, span["start"])])
        at = max(at, span["end"])
    return b"".join([*out, data[at:]]).decode()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``, so that it stays in one document alone.

    All columns pass through. Rows without repeats, and null and empty texts, stay as they are; a text that was
    nothing but repeats becomes short or empty, and its row stays.
    """
    columns, (cut_id, cut_key, cut_spans, own) = docs.columns, unused(docs, "_id", "_key", "_spans", "_own")
    spans = repeated_passages(docs).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = type(docs.schema)([*docs.schema.fields])
    cuts = spans.select(F.col("doc_id").alias(cut_id), F.col("text_key").alias(cut_key), F.col("spans").alias(cut_spans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if s is None else _without(t, s) for t, s in zip(batch["text"].to_pylist(), batch[cut_spans].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], columns)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [xxhash.xxh3_64_intdigest(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(np.array(keys, np.uint64).view(np.int64))], [*columns, own])

    texts = docs.mapInArrow(keyed, type(schema)([*schema.fields]).add(own, "long"))
    joined = texts.join(cuts, F.col("doc_id").eqNullSafe(F.col(cut_id)) & (F.col(own) == F.col(cut_key)), "left")
    return joined.select(*columns, cut_spans).mapInArrow(run, schema)
