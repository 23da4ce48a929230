"""How filters interact: what each one removes, and removes for nothing, in every order of applying them.

Documents are counted by the set of filters they fail, a bit mask. What follows needs these counts alone: the mask
matrix (0 where a filter is failed, never where not) and the position matrix (the inverse of each order) combine by
sums and minimum into the step at which an order removes a mask. Counts are scattered to those steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: short, few distinct words, many capitals, symbols. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")
    size = F.element_at(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))), 1)
    return {
        "short": size["all"] < 200,
        "repetitive": 100 * size["distinct"] < 50 * size["all"],
        "capitals": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, part: str, failures: dict[str, Column] | None = None) -> DataFrame:
    """Documents by the filters they fail: those of ``failures``, then being a copy of a document with a smaller id.

    ``failures`` names conditions on the columns of ``docs``, which must depend on ``text`` alone (default:
    :func:`text_failures`). Returns ``part`` (the column of that name as a string, null as empty), ``mask`` (bit k for
    the k-th condition, the highest for copies), ``n`` and, of these, ``good`` (``labels.quality`` is 1) and ``toxic``
    (``labels.toxic`` is 1).

    Texts are compared whole, by digest, over the whole table; null and empty texts are equal. A row without an id
    counts as having the smallest, and rows that share an id are no copies of each other. With several labels for
    one id, one that says 1 is enough. Only digests are shuffled, and copies of a text are counted before they meet.
    """
    failures = failures or text_failures(F.col("text"))
    mask = F.lit(0)
    for bit, failed in enumerate(failures.values()):
        mask = mask + F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(f"is_{name}") for c, name in (("quality", "good"), ("toxic", "toxic"))))
    kinds = ["part", "mask", "is_good", "is_toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["is_good", "is_toxic"]).groupBy("doc_id", "digest", *kinds).agg(F.count("*").alias("n"))

    # A group holds one row per kind of document, however many copies a text has.
    groups = marked.groupBy("digest", *kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))
    originals = F.when(F.struct("first.doc_id") == smallest, F.col("first.n")).otherwise(F.lit(0))
    split = groups.withColumn("originals", originals).select(*kinds, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(1 << len(failures)).alias("copy"), (F.col("n") - F.col("originals")).alias("n")))).alias("x")).where("x.n > 0")
    return split.groupBy("part", (F.col("mask") + F.col("x.copy")).alias("mask")).agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("is_good")).alias("good"), F.sum(F.col("x.n") * F.col("is_toxic")).alias("toxic"))


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each mask, and the number of filters where it never does."""
    filters = orders.shape[1]
    never = np.where(masks[:, None] >> np.arange(filters) & 1, 0, filters)
    positions = np.argsort(orders, axis=1)
    return np.minimum((never[:, None, :] + positions[None]).min(axis=2), filters)


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """What every order of the filters removes at each step, for each part.

    ``counts`` is as :func:`count_failures` returns it, and ``names`` has a letter for each bit of its masks. Returns one row
    per ``part``, ``filter_order`` and ``step`` (from 1), zeros included: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, removed earlier), ``unique_fails`` (fail its filter alone), ``good_lost`` and
    ``toxic_lost`` (of those removed), and ``shapley`` (removed by its filter, summed over all orders). Parts without
    documents have no rows.
    """
    orders = np.array(list(permutations(range(len(names)))))
    labels = ["".join(names[f] for f in order) for order in orders]

    def run(part: pd.DataFrame) -> pd.DataFrame:
        masks, n = part["mask"].to_numpy(), part["n"].to_numpy()
        steps, row = removal_steps(masks, orders), np.arange(len(orders))
        removed = {}
        for name in COUNTS:
            removed[name] = np.zeros((len(orders), len(names) + 1), np.int64)
            np.add.at(removed[name], (row[None], steps), part[name].to_numpy()[:, None])
            removed[name] = removed[name][:, :-1]
        failing = np.array([n[masks >> f & 1 == 1].sum() for f in range(len(names))])
        alone = np.array([n[masks == 1 << f].sum() for f in range(len(names))])
        shapley = np.zeros(len(names), np.int64)
        np.add.at(shapley, orders, removed["n"])
        columns = {"kept": n.sum() - removed["n"].cumsum(axis=1), "removed": removed["n"], "redundant": failing[orders] - removed["n"],
                   "unique_fails": alone[orders], "good_lost": removed["good"], "toxic_lost": removed["toxic"], "shapley": shapley[orders]}
        return pd.DataFrame({"part": part["part"].iloc[0], "filter_order": np.repeat(labels, len(names)),
                             "step": np.tile(np.arange(1, len(names) + 1), len(orders)), **{k: v.ravel() for k, v in columns.items()}})

    longs = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {longs}")
