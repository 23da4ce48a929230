"""The Merkle manifest against trees built level by level, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from modelwatch.llm.manifest import FAN, SPAN, build_manifest, digest, height, position, prove_rows, row_digest, segment_log

SCHEMA = "doc_id long, source string, text string, tree string, place string"


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][k:k + FAN])) for k in range(0, len(out[-1]), FAN)])
    return out


def path(tree: list[list[str]], k: int) -> list[str]:
    out = []
    for level in tree[:-1]:
        first = k // FAN * FAN
        out += ["".join(level[first:k]), "".join(level[k + 1:first + FAN])]
        k //= FAN
    return out


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 33, 255, 256])
def test_positions_in_a_log(leaves):
    tree = levels([digest(str(k)) for k in range(leaves)])
    log = segment_log(tree[0], height(leaves))
    assert len(log) == sum(map(len, tree))
    assert all(log[position(level, k, leaves)] == node for level, nodes in enumerate(tree) for k, node in enumerate(nodes))


def test_trees_of_many_sizes(spark):
    sizes = {None: 3, "": 1, "a": 17, "b": SPAN, "c": SPAN + 1, "ü": 16 * SPAN + 5} | {f"s{k:02}": k for k in range(1, 15)}
    docs = [(k * 7 % 100_003, source, f"{source} {k}" if k % 5 else None, "t", "p") for source, n in sizes.items() for k in range(n)]
    docs += [docs[0], (None, "a", "x", None, None), (None, "a", None, None, None)]
    rows = spark.createDataFrame(docs, SCHEMA).repartition(7)
    rows = rows.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))).withColumn("claimed", F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    got = prove_rows(build_manifest(rows, "source", "doc_id"), ["doc_id", "source"], "claimed", with_proofs=True).collect()

    def leaf(row: tuple) -> str:
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    trees = {}
    for source in sizes:
        mine = sorted((d for d in docs if d[1] == source), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))
        trees[source] = levels([leaf(d) for d in mine])
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    top = levels([trees[s][-1][0] for s in order])
    assert len(got) == len(docs)
    for r in got:
        tree = trees[r.source]
        assert (r.subroot, r.root) == (tree[-1][0], top[-1][0])
        proofs = [path(tree, k) + path(top, order.index(r.source)) for k, node in enumerate(tree[0]) if node == r.leaf]
        assert r.proof in proofs and r.proof_sha256 == digest("".join(r.proof))
        node = digest(r.leaf) if r.doc_id is not None and r.doc_id % 3 == 0 else r.leaf
        for left, right in zip(r.proof[::2], r.proof[1::2]):
            node = digest(left + node + right)
        assert (r.folded_root, r.verified) == (node, node == r.root)
    assert {r.verified for r in got if r.doc_id is None or r.doc_id % 3} == {True}


def test_no_rows(spark):
    rows = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert prove_rows(build_manifest(rows, "source", "doc_id"), ["doc_id"]).count() == 0
