"""Near-duplicate embeddings by a forest of random-projection trees with spill.

A tree halves the vectors again and again by their projection on a random direction. Vectors close to a split go to both
sides, so near ones part rarely, and several trees make up for where they do: the more splits and the more vectors close
to them, the more trees. Vectors are compared within leaves. A
pair counts in the first leaf that it shares, so links are counted without a list of pairs, and a leaf gives no more
links to the components than it has vectors. Leaves too large for a task are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.llm.components import connected_components
from modelwatch.llm.tables import save

LEAF = 1024
MOST_SPILLED = 0.5
MOST_MISSED = 1e-4


class Tree:
    """Splits of one tree, fitted on a sample: a direction for each level, a threshold for each inner node.

    ``parting`` is the chance that a split parts a pair at the threshold, for each share of vectors within the margin.
    ``missed`` estimates from it, for each sampled vector, how often the tree parts such a pair around it.
    """

    def __init__(self, sample: np.ndarray, depth: int, margin: float, parting: float, rng: np.random.Generator):
        self.directions = rng.standard_normal((depth, sample.shape[1])) / np.sqrt(sample.shape[1])
        self.margin, self.splits = margin, {}
        nodes, together, self.missed = {1: np.arange(len(sample))}, {1: 1.0}, np.zeros(len(sample))
        for level in range(depth):
            along, below = sample @ self.directions[level], {}
            for node, rows in nodes.items():
                if len(rows) < 32:
                    continue
                # Of a few random places near the middle, the one with the fewest vectors close to it.
                places = np.quantile(along[rows], rng.uniform(0.3, 0.7, 8))
                close = [np.mean(np.abs(along[rows] - p) < margin) for p in places]
                if min(close) > MOST_SPILLED:  # one tight cluster: no split would part it
                    continue
                at = self.splits[node] = float(places[int(np.argmin(close))])
                below[2 * node], below[2 * node + 1] = rows[along[rows] < at + margin], rows[along[rows] >= at - margin]
                # The mean of all places: the smallest share of a few vectors is often small by chance.
                together[2 * node] = together[2 * node + 1] = together[node] * (1 - parting * np.mean(close))
                self.missed[rows] = np.maximum(self.missed[rows], 1 - together[2 * node])
            nodes = below

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they lie in; a row may lie in several."""
        rows, nodes, done = np.arange(len(vectors)), np.ones(len(vectors), np.int64), []
        for level in range(len(self.directions)):
            at = pd.Series(nodes).map(self.splits).to_numpy(float)
            stay = np.isnan(at)
            done.append((rows[stay], nodes[stay]))
            rows, nodes, at = rows[~stay], nodes[~stay], at[~stay]
            along = (vectors @ self.directions[level])[rows]
            left, right = along < at + self.margin, along >= at - self.margin
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        done.append((rows, nodes))
        return np.concatenate([r for r, _ in done]), np.concatenate([n for _, n in done])


def fit_forest(sample: np.ndarray, depth: int, threshold: float, spill: float, least: int) -> list[Tree]:
    """As many trees as it takes to miss no more than ``MOST_MISSED`` of the pairs at the threshold around any sampled vector."""
    apart = np.sqrt((2 - 2 * threshold) / sample.shape[1])  # standard deviation of a pair's distance along a direction
    normal, reach = NormalDist(), 2 * spill  # a pair parts where it reaches over both margins
    parting = 2 * (normal.pdf(reach) - reach * normal.cdf(-reach)) / reach
    forest, missed, rng = [], np.ones(len(sample)), np.random.default_rng(11)
    while len(forest) < least or missed.max() > MOST_MISSED:
        forest.append(Tree(sample, depth, spill * apart, parting, rng))
        missed *= forest[-1].missed
    return forest


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length scaled to length one, in double precision."""
    stacked = np.stack([np.asarray(v, float) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _leaves(trees: list[Tree], dimension: int):
    """Rows with every leaf that their vector lies in. Vectors of an unusual length share one leaf for each length."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.array([-len(v)]) for v in frame.embedding]
            usual = np.flatnonzero([len(v) == dimension for v in frame.embedding])
            if len(usual):
                unit = _unit(frame.embedding.iloc[usual])
                rows, leaves = zip(*(tree.leaves(unit) for tree in trees))
                codes = np.concatenate([(k << 40) + leaf for k, leaf in enumerate(leaves)])
                order = np.lexsort((codes, rows := np.concatenate(rows)))
                for k, own in zip(usual, np.split(codes[order], np.cumsum(np.bincount(rows, minlength=len(usual)))[:-1])):
                    found[k] = own
            yield frame.assign(leaves=found)
    return run


def _owned(first: np.ndarray, second: np.ndarray, leaves: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the first that two rows share, for pairs of rows."""
    own = []
    for at in range(0, len(first), 1 << 14):
        a, b = leaves[first[at:at + (1 << 14)]], leaves[second[at:at + (1 << 14)]]
        earlier = np.where(a < leaf, a, -1 << 62)
        own.append(~(earlier[:, :, None] == b[:, None, :]).any(axis=(1, 2)))
    return np.concatenate(own) if own else np.zeros(0, bool)


def _compare(threshold: float):
    """Links within one leaf, or between two blocks of it: each vector's count, and the smallest row it is connected to."""
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = key
        group = group.sort_values("node")
        unit, blocks, nodes = _unit(group.embedding), group.block.to_numpy(), group.node.to_numpy()
        rows, columns = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        first, second = np.nonzero(unit[rows] @ unit[columns].T >= threshold)
        first, second = rows[first], columns[second]
        if low == high:
            first, second = first[first < second], second[first < second]
        widest = max(map(len, group.leaves))
        padded = np.stack([np.pad(x, (0, widest - len(x)), constant_values=1 << 62) for x in group.leaves])
        own = _owned(first, second, padded, leaf)
        first, second = first[own], second[own]
        copies = group.copies.to_numpy()
        links = np.bincount(first, copies[second], len(group)) + np.bincount(second, copies[first], len(group))
        root, before = np.arange(len(group)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, first, before[second])
            np.minimum.at(root, second, before[first])
            root = root[root]
        return pd.DataFrame({"node": nodes, "links": links.astype("int64"), "root": nodes[root]})[links > 0]
    return run


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.95, trees: int = 5, spill: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors with a cosine similarity of ``threshold`` or more.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of floats or doubles); other columns are ignored. Returns one
    row per row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id reachable
    over links, itself included) and ``kept`` (it is that vector).

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing. Equal vectors are
    compared as one and count as often as they occur. Vectors of different lengths never link. A row without an
    id takes part, but never names a component. An empty table gives an empty result.

    The splits are fitted on the first ``sample_rows`` vectors in a hash order; all vectors are indexed. ``spill`` is the
    overlap of a split to either side, in standard deviations of the projected distance of a pair at the threshold; it is
    above 0. Every link found is exact. There are at least ``trees`` trees, and more where depth and density ask for them:
    a pair at the threshold is missed by all of them about once in 10,000 at most, estimated on the sample.
    """
    usable = F.expr("coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = save(keyed.where("node is not null").groupBy("node", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least")), "vectors")

    sample = nodes.select("node", "embedding").orderBy(F.xxhash64("node")).limit(sample_rows).toPandas()
    lengths = sample.embedding.map(len)
    dimension = int(lengths.mode().iloc[0]) if len(sample) else 0
    depth = max(0, int(np.ceil(np.log2(max(1, nodes.count()) / LEAF))))
    forest = fit_forest(_unit(sample.embedding[lengths == dimension]), depth, threshold, spill, trees) if len(sample) else []
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = nodes.select("node", "copies", "embedding").mapInPandas(
        _leaves(forest, dimension), f"node long, copies long, embedding {kind}, leaves array<long>")
    placed = save(placed.withColumn("leaf", F.explode("leaves")), "leaves")

    # A leaf of n blocks makes a group of each pair of blocks, so that no group outgrows a task.
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("blocks"))
    spread = placed.join(sizes, "leaf").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    groups = spread.groupBy("leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = save(groups.applyInPandas(_compare(threshold), "node long, links long, root long"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("node", "root"))
    known = nodes.select("node", "copies", "least").join(counts, "node", "left").join(classes, "node", "left").select(
        "node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "component").select("node", "n_links", "component_id")
    return keyed.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
