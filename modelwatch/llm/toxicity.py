"""Toxicity of whole texts by a linear model over character n-grams scaled by naive Bayes log-count ratios.

Training reads a bounded sample of labelled rows: one pass counts in how many toxic and other texts each hashed
n-gram occurs, the n-grams that tell the classes apart best become features, and a logistic regression fits a
weight for each on top of its log-count ratio. Scoring is one pass over the texts without a shuffle; the model it
ships has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.llm.tables import save

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 20
_BLOCK = 1 << 18


def _buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text, a block of it and one length of n-gram at a time."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), _BLOCK):
        block = codes[at:at + _BLOCK + ORDERS[-1] - 1]
        h = np.zeros(len(block), np.uint32)
        for n in range(1, ORDERS[-1] + 1):
            if len(block) < n:
                break
            h = h[:len(block) - n + 1] * np.uint32(0x01000193) + block[n - 1:]
            if n in ORDERS:
                mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield mixed[:_BLOCK] >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected n-gram buckets and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _slots(buckets: np.ndarray) -> np.ndarray:
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    slots[buckets] = np.arange(len(buckets), dtype=np.int32)
    return slots


def _features(text: str | None, slots: np.ndarray) -> np.ndarray:
    """The distinct features present in a text."""
    found = [s[s >= 0] for s in (slots[b] for b in _buckets(text))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many texts of either class each bucket occurs."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            if found := list(_buckets(text.as_py())):
                counts[toxic, np.unique(np.concatenate(found))] += 1
    for toxic in (0, 1):
        used = np.flatnonzero(counts[toxic])
        yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(used), pa.int32()), pa.array(used, pa.int64()), pa.array(counts[toxic, used], pa.int64())],
                                         ["toxic", "bucket", "n"])


def _logistic(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights over ratio-scaled presence, by accelerated gradient descent on the penalised logistic loss."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows) if len(row) else np.zeros(0, np.int64)
    value = ratios[feature]
    # The step is bounded by the largest squared row length, found by a few power iterations.
    v = np.ones(len(ratios) + 1)
    for _ in range(12):
        s = np.bincount(row, value * v[feature], len(rows)) + v[-1]
        v = np.append(np.bincount(feature, value * s[row], len(ratios)), s.sum())
        size = np.linalg.norm(v)
        v /= size
    rate = 1 / (0.3 * size / len(rows) + penalty)
    w = before = np.zeros(len(ratios) + 1)
    for k in range(steps):
        y = w + k / (k + 3) * (w - before)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * y[feature], len(rows)) + y[-1], -40, 40))) - toxic
        slope = np.append(np.bincount(feature, value * p[row], len(ratios)), p.sum()) / len(rows)
        slope[:-1] += penalty * y[:-1]
        before, w = w, y - rate * slope
    return w[:-1] * ratios, float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_features: int = 4096, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on the ``text`` of ``docs`` and the ``toxic`` of ``labels`` (0 or 1; other values are left out) by ``doc_id``.

    At most ``max_rows`` labels are used, the first in a hash order of their ids; their whole texts count. Without
    rows of both classes the model has no features and gives every text the share of toxic rows, or 0.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)  # so few that texts need not be shuffled to meet them
    sample = save(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(16, "doc_id"), "labelled")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 40.0 if totals.get(1) else -40.0)
    # Selection: the difference of the two classes' shares, in standard errors. Both results have a fixed size bound.
    counts = sample.select("text", "toxic").mapInArrow(_presence, "toxic int, bucket long, n long").groupBy("bucket").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("p"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("q")).where("p + q >= 3")
    share = F.expr(f"(p + q + 1) / {sum(totals.values()) + 2}")
    apart = F.abs(F.col("p") / totals[1] - F.col("q") / totals[0]) / F.sqrt(share * (1 - share))
    top = counts.orderBy(apart.desc(), "bucket").limit(n_features).toPandas()
    p, q = (top.p.to_numpy() + 1) / (totals[1] + 2), (top.q.to_numpy() + 1) / (totals[0] + 2)
    ratios, buckets = np.log(p / q), top.bucket.to_numpy()

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(buckets)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([_features(t.as_py(), slots) for t in batch["text"]], pa.list_(pa.int32()))], ["toxic", "features"])

    rows = sample.select("text", "toxic").mapInArrow(present, "toxic int, features array<int>").toPandas()
    weights, bias = _logistic([np.asarray(f, np.int64) for f in rows.features], rows.toxic.to_numpy(), ratios, penalty)
    return ToxicityModel(buckets, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``: the probability, from 0 to 1, that the whole ``text`` is toxic.

    A null text scores as an empty one. Rows are scored one by one: repeated rows get equal scores and an empty
    table stays empty. A column already called ``toxicity``, in any spelling, is replaced, all others pass through.
    """
    kept = [c for c in docs.columns if c.lower() != "toxicity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(model.buckets)
        for batch in batches:
            sums = np.array([model.weights[_features(t.as_py(), slots)].sum() for t in batch["text"]]) + model.bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -40, 40)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, "toxicity"])

    schema = docs.select(*kept).schema
    return docs.select(*kept).mapInArrow(run, type(schema)([*schema.fields]).add("toxicity", "double"))
