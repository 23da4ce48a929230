"""The filter audit against a direct application of every order, on rows made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from modelwatch.llm.filter_audit import audit_orders, count_failures, removal_steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, mask string, part string"


def by_hand(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    marks = {}
    for doc_id, quality, toxic in labels:
        old = marks.get(doc_id, (False, False))
        if doc_id is not None:
            marks[doc_id] = (old[0] or quality == 1, old[1] or toxic == 1)
    parts: dict[str, list] = {}
    for doc_id, text, lang, *_ in docs:
        t = text or ""
        w = WORD.findall(t)
        copy = any((b or "") == t and (doc_id is not None and (a is None or a < doc_id)) for a, b, *_ in docs)
        fails = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), bool(re.search(r"[#$%&*|]", t)), copy)
        parts.setdefault(lang or "", []).append((fails, *marks.get(doc_id, (False, False))))
    out = set()
    for part, rows in parts.items():
        steps, total = [], [0] * 5
        for order in permutations(range(5)):
            kept = rows
            for step, f in enumerate(order):
                removed, before = [r for r in kept if r[0][f]], [r for r in rows if r not in kept]
                kept = [r for r in kept if not r[0][f]]
                redundant = sum(any(r[0][g] for g in order[:step]) and r[0][f] for r in rows)
                total[f] += len(removed)
                steps.append((f, part, "".join("ABCDE"[g] for g in order), step + 1, len(kept), len(removed), redundant,
                              sum(r[0][f] and sum(r[0]) == 1 for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed)))
        out |= {(*s[1:], total[s[0]]) for s in steps}
    return out


def test_every_order(spark):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, long, long + " A# ", "B " * 300, "few words", None, "", "  ", long + " x", "SHOUT" * 90, long + " |", "b " * 300, "few words", long]
    docs = [(k, t, ("de", "en", None)[k % 3], "m", "p") for k, t in enumerate(texts)]
    docs += [docs[0], docs[4], (4, long, "en", None, None), (None, long, "fr", None, None), (None, None, None, None, None)]
    labels = [(0, 1, 0), (1, None, 1), (2, 1, 1), (2, 0, 0), (4, 0, 1), (8, 1, None), (99, 1, 1), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_orders(count_failures(spark.createDataFrame(docs, SCHEMA).repartition(4), marks, "lang"), "ABCDE").collect()
    assert len(got) == 600 * 4
    assert {tuple(r) for r in got} == by_hand(docs, labels)


def test_other_filters_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x", None, None), (2, "bb", "x", None, None)], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = count_failures(docs, marks, "lang", {"long": F.length("text") > 1})
    assert [tuple(r) for r in audit_orders(counts, "LC").where("filter_order = 'LC'").orderBy("step").collect()] == [
        ("x", "LC", 1, 1, 1, 0, 1, 0, 0, 2), ("x", "LC", 2, 1, 0, 0, 0, 0, 0, 0)]
    assert audit_orders(count_failures(docs.where("doc_id > 5"), marks, "lang"), "ABCDE").count() == 0


def test_removal_steps():
    orders = np.array([[0, 1, 2], [2, 0, 1]])
    assert removal_steps(np.array([0, 1, 2, 6]), orders).tolist() == [[3, 3], [0, 1], [1, 2], [1, 0]]
