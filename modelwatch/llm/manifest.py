"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs.

Rows of a source are the leaves of a tree in which up to ``FAN`` nodes share a parent; the sources' roots are the leaves of one more
tree. Builders work on aligned segments of ``SPAN`` leaves and append each node to the segment's log as soon
as it is complete, which is postorder. The place of any node in the log follows from the sizes of the subtrees before it, so a
proof reads its siblings by position. Segment roots are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from modelwatch.llm.tables import save

FAN = 16
LEVELS = 2
SPAN = FAN ** LEVELS


class Manifest(NamedTuple):
    """Rows by place in their source's tree, sources by place in the tree over them, and the logs of both, tier by tier."""
    leaves: DataFrame
    logs: list[DataFrame]
    sources: DataFrame
    source_logs: list[DataFrame]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or a dash if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while FAN ** levels < leaves:
        levels += 1
    return levels


def _levels(total: int) -> int:
    """Levels of a segment above its leaves, in a tree of ``total`` leaves."""
    return LEVELS if total > SPAN else height(total)


def segment_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes of a segment with ``levels`` above its leaves, in the order in which they are complete."""
    log, pending = [], [[] for _ in range(levels + 1)]
    for n, node in enumerate(leaves, 1):
        log.append(node)
        pending[0].append(node)
        level = 0
        while level < levels and (len(pending[level]) == FAN or n == len(leaves)):
            log.append(digest("".join(pending[level])))
            pending[level].clear()
            level += 1
            pending[level].append(log[-1])
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a segment of ``leaves`` holds node ``index`` of ``level``."""
    last = min((index + 1) * FAN ** level, leaves) - 1
    return last + sum(last // FAN ** k for k in range(1, LEVELS + 1)) + level


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0 in their ``tree`` by ``order``) and ``total`` (rows of the tree)."""
    dealt = save(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33).alias("task")
    stretches = dealt.groupBy("tree", task).agg(F.count("*").alias("n"), F.min("at").alias("start"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = save(stretches.select("tree", "task", (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("total")), "stretches")
    return dealt.withColumn("task", task).join(stretches, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _build(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("place")
    total = int(group.total.iloc[0])
    log = segment_log(list(group.leaf), _levels(total))
    return pd.DataFrame({"tree": group.tree.iloc[:1], "segment": group.place.iloc[:1] // SPAN, "total": total, "leaves": len(group), "log": [log], "root": log[-1]})


def _segment() -> Column:
    return F.floor(F.col("place") / SPAN).cast("long").alias("segment")


def _build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """Logs of the trees over ``tree``, ``place``, ``total`` and ``leaf``, up to the tier at which each tree has its root."""
    tiers, most = [], leaves.agg(F.max("total")).first()[0] or 0
    while not tiers or most > 1:
        built = leaves.select("tree", "place", "total", "leaf").groupBy("tree", _segment()).applyInPandas(
            _build, "tree string, segment long, total long, leaves long, log array<string>, root string")
        tiers.append(save(built, "manifest"))
        leaves = tiers[-1].where(F.col("total") > SPAN).select(
            "tree", F.col("segment").alias("place"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("root").alias("leaf"))
        most = -(-most // SPAN)
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    roots = [tier.where(F.col("total") <= SPAN).select("tree", F.col("root").alias("leaf")) for tier in tiers]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def build_manifest(rows: DataFrame, source: str, order: str) -> Manifest:
    """Trees over ``rows``, one for each value of ``source`` with leaves in ascending ``order``, and a tree over their roots.

    The column ``leaf`` holds each row's digest (see :func:`row_digest`); columns called ``tree``, ``place`` or ``total`` are
    replaced, all others kept. A null source has a tree of its own, which comes first; rows without ``order`` come first in
    their tree, and ties are ordered by digest, so that repeated rows do not change the root. An empty table gives
    empty logs. Texts are hashed where they lie; only digests and the other columns of ``rows`` are shuffled, and a large source is built
    by many tasks.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # keeps the order, null first
    leaves = save(_numbered(rows.withColumn("tree", tree), order, "leaf"), "leaves")
    sources = _build_tiers(leaves)
    top = _numbered(_roots(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "leaf"), "source")
    top = save(top, "sources")
    return Manifest(leaves, sources, top, _build_tiers(top))


def _paths(log: list[str], leaves: int, levels: int, above: list[str]):
    """A function that gives the nodes beside the way from a leaf to the root: to its left and to its right, level by level."""
    @cache
    def run(level: int, parent: int) -> list[str]:
        nodes = -(-leaves // FAN ** level)
        return [log[position(level, k, leaves)] for k in range(parent * FAN, min(parent * FAN + FAN, nodes))]

    def path(leaf: int) -> list[str]:
        out = []
        for level in range(levels):
            parent, child = divmod(leaf // FAN ** level, FAN)
            nodes = run(level, parent)
            out += ["".join(nodes[:child]), "".join(nodes[child + 1:])]
        return out + above
    return path


def _leaf_paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for s in frame.itertuples(index=False):
            path = _paths(s.log, s.leaves, _levels(s.total), list(s.path))
            yield pd.DataFrame({"tree": s.tree, "segment": range(s.segment * SPAN, s.segment * SPAN + s.leaves),
                                "path": [path(k) for k in range(s.leaves)], "subroot": s.subroot, "root": s.root})


def _segments_with_paths(tiers: list[DataFrame], start: DataFrame) -> DataFrame:
    """Segments of the lowest tier with the path from each to the root; ``start`` has the path from the root of each tree."""
    above = None
    for tier in reversed(tiers):
        tier = tier.drop("root")
        known = tier.where(F.col("total") <= SPAN).join(start, "tree")
        known = known if above is None else known.unionByName(tier.where(F.col("total") > SPAN).join(above, ["tree", "segment"]))
        above = known.mapInPandas(_leaf_paths, "tree string, segment long, path array<string>, subroot string, root string")
    return known


def prove_rows(manifest: Manifest, keep: list[str], claimed: str = "leaf", with_proofs: bool = False) -> DataFrame:
    """Check a digest of each row against the manifest's root by the siblings on its path.

    ``claimed`` names the column of ``manifest.leaves`` with the digests to check. Returns the columns ``keep``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings, level by level, left to right), ``folded_root`` (what the
    claimed digest and the siblings give), ``verified`` (whether that is the root) and, if ``with_proofs``, the siblings as ``proof``: for
    each level the text of those on the left and of those on the right. A null claim is not verified.
    """
    start = _roots(manifest.source_logs).select("tree", F.array().cast("array<string>").alias("path"), F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))
    over = _segments_with_paths(manifest.source_logs, start).mapInPandas(_leaf_paths, "tree string, segment long, path array<string>, subroot string, root string")
    start = manifest.sources.join(over.select(F.col("segment").alias("place"), "path", "root"), "place").select(
        F.col("source").alias("tree"), "path", F.col("leaf").alias("subroot"), "root")
    segments = _segments_with_paths(manifest.logs, save(start, "source-paths"))

    def run(rows: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        s = segment.iloc[0]
        levels = _levels(s.total)
        path = _paths(s.log, s.leaves, levels, list(s.path))

        def fold(node: str, beside: list[str]) -> str:
            for left, right in zip(beside[::2], beside[1::2]):
                node = digest(left + node + right)
            return node

        onward = cache(lambda node: fold(node, list(s.path)))  # one way up for all rows of the segment

        proofs = [path(int(place) % SPAN) for place in rows.place]
        folded = [None if node is None else onward(fold(node, beside[:2 * levels])) for node, beside in zip(rows.claimed, proofs)]
        out = rows[[*keep, "leaf"]].assign(subroot=s.subroot, root=s.root, proof_sha256=[digest("".join(p)) for p in proofs], folded_root=folded)
        out["verified"] = out.folded_root == s.root
        return out.assign(proof=proofs) if with_proofs else out

    schema = manifest.leaves.select(*keep, "leaf").schema
    for name in ("subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    schema = schema.add("verified", "boolean")
    schema = schema.add("proof", ArrayType(StringType())) if with_proofs else schema
    rows = manifest.leaves.select(*keep, "tree", "place", "leaf", F.col(claimed).alias("claimed"), _segment())
    return rows.groupBy("tree", "segment").cogroup(segments.groupBy("tree", "segment")).applyInPandas(run, schema)
