"""Near-duplicate documents by MinHash signatures, banding and connected components.

Texts with the same set of word shingles share one node, so exact copies cost one row however many there are.
Nodes that agree in a whole band of minima fall into one bucket. A bucket first offers only the pairs of its
smallest and its largest node with the others; once those links are confirmed, a second pass offers what is
left between nodes still in different components. So a group of thousands of near copies never becomes all of
its pairs, and no candidate of the banding is dropped. Signatures weed out chance candidates; a link counts only after
the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.llm.components import connected_components
from modelwatch.llm.tables import save, unused
from modelwatch.llm.texthash import mix, shingle_set, words_by_row

BANDS, ROWS = 40, 6
_CHUNK = 512
_SKETCH = 16  # longs of a set's parity bitmap


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32))


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), _CHUNK):
        np.minimum(least, (x[at:at + _CHUNK, None] * factors + shifts).min(axis=0), out=least)
    return least


def _node_of(shingles: np.ndarray) -> int:
    """One 64-bit value for a set: its size mixed with the sum of its members' hashes."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _most_different(share: float) -> int:
    """Places in which two signatures differ at most, if they differ in each with a probability of ``share``.

    Six standard deviations above the mean: more happens once in a billion pairs.
    """
    return int(BANDS * ROWS * share + 6 * (BANDS * ROWS * share * (1 - share)) ** 0.5)


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _hash_family()
        for batch in batches:
            nodes, counts, bands, signatures, sketches = [], [], [], [], []
            for words in words_by_row(batch["text"]):
                shingles = shingle_set(words, size)
                counts.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), bands.append(None), signatures.append(None), sketches.append(None)
                    continue
                least = mix(_minima(shingles, factors, shifts).astype(np.uint64) + np.uint64(1))
                rows = least.reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key * np.uint64(31) + rows[:, k])
                nodes.append(_node_of(shingles))
                bands.append(key.view(np.int64))
                signatures.append(least.astype(np.uint8).tobytes())
                places = (shingles & np.uint64(64 * _SKETCH - 1)).astype(np.int64)
                sketches.append(np.packbits((np.bincount(places, minlength=64 * _SKETCH) & 1).astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "node", "bands", "signature", "sketch"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(words, size) for words in words_by_row(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([len(s) > 0 and _node_of(s) == n for s, n in zip(sets, batch["node"].to_pylist())]),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "own", "shingles"])
    return run


def _agreeing(least_equal: int):
    """Pairs whose signatures agree in enough places to be worth a full comparison."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sa", "sb"))
                equal = (left == right).sum(axis=1)
                kept = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(equal, pa.int32())], ["a", "b", "equal"])
                yield kept.filter(pa.array(equal >= least_equal))
    return run


def _confirmed(percent: int):
    """Pairs whose full sets overlap by at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest doc_id reachable over links, itself included), ``class_id`` (one value for
    each group), ``text_key`` (hash of the text) and ``kept`` (it is the document that names the component), one row
    per row of ``docs``.

    Null and empty texts and texts without words have an empty set and link with nothing. A text with fewer
    words than a shingle has one shingle, the whole sequence. Rows that repeat an id and a text get equal rows.
    A row without an id takes part, but never names a component; where no member has an id, ``component_id``
    is null and ``kept`` true. An empty table gives an empty result.

    A pair at exactly 80% is missed by the banding with a probability of about 5 in a million, and less above.
    """
    features = save(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _features(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, node long, bands array<long>, signature binary, sketch array<long>"), "minhash")
    texts = features.where("node is not null")
    nodes = save(texts.dropDuplicates(["node"]).select("node", "n_shingles", "bands", "signature", "sketch"), "minhash-nodes")
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = save(members.join(buckets, "bucket"), "minhash-buckets")

    # A set's bitmap holds the parity of its members in each of 1024 places. Where two bitmaps differ, so do the sets: the
    # count bounds their similarity from above. Asked inside the joins, it keeps most pairs below the limit from becoming rows.
    differing = " + ".join(f"bit_count(sketch[{k}] ^ other_sketch[{k}])" for k in range(_SKETCH))
    alike = (f"100 * least(n_shingles, other_n) >= {percent} * greatest(n_shingles, other_n) and "
             f"{100 + percent} * (n_shingles + other_n - ({differing})) >= {2 * percent} * (n_shingles + other_n)")

    def agreeing(pairs: DataFrame) -> DataFrame:
        """Distinct pairs of alike size whose signatures agree."""
        signed = nodes.select("node", "signature", "n_shingles", "sketch")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
        pairs = pairs.join(signed.toDF("a", "sa", "n_shingles", "sketch"), "a").join(signed.toDF("b", "sb", "other_n", "other_sketch"), "b").where(alike)
        least_equal = BANDS * ROWS - _most_different(1 - percent / 100)
        return save(pairs.select("a", "b", "sa", "sb").mapInArrow(_agreeing(least_equal), "a long, b long, equal int"), "minhash-pairs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that the full shingle sets of their texts confirm."""
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        named = texts.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("named"))
        sets = docs.select("doc_id", "text").join(named, F.col("doc_id").eqNullSafe(F.col("named"))).select("node", "text")
        sets = save(sets.mapInArrow(_sets(shingle_words), "node long, own boolean, shingles binary").where("own")
                    .dropDuplicates(["node"]).drop("own"), "minhash-sets")
        pairs = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        return save(pairs.select("a", "b", "left", "right").mapInArrow(_confirmed(percent), "a long, b long"), "minhash-links")

    def component(df: DataFrame, node: str, name: str) -> DataFrame:
        known = found.toDF(node, "found")
        return df.join(known, node, "left").withColumn(name, F.coalesce("found", node)).drop("found")

    # First the best candidate of each node among smaller ones, then those between components, then what else the
    # buckets hold between components. Each step leaves few pairs to the next.
    stars = agreeing(members.select(F.col("low").alias("a"), F.col("node").alias("b"))
                     .union(members.select("node", "high")))
    links = confirmed(stars.groupBy("b").agg(F.max(F.struct("equal", "a")).alias("best")).select("best.a", "b"))
    found = save(connected_components(links), "minhash-found")
    apart = confirmed(component(component(stars, "a", "ca"), "b", "cb").where("ca <> cb").select("a", "b"))
    links = links.union(apart)
    found = save(connected_components(links), "minhash-found")

    members = component(members, "node", "part")
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"))
    members = save(members.join(mixed.where("parts > 1").select("bucket", F.col("top.part").alias("top")), "bucket")
                   .join(nodes.select("node", "sketch"), "node"), "minhash-mixed")
    others = members.where("part <> top").select("bucket", F.col("node").alias("other"), F.col("part").alias("other_part"), F.col("n_shingles").alias("other_n"), F.col("sketch").alias("other_sketch"))
    rest = members.join(others, "bucket").where(
        f"part <> other_part and (part = top or node < other) and node not in (low, high) and other not in (low, high) and {alike}")
    rest = confirmed(agreeing(rest.select(F.col("node").alias("a"), F.col("other").alias("b"))))
    classes = found if rest.isEmpty() else connected_components(links.union(rest))

    named = texts.select("doc_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("least"))
    ids = classes.join(least, "component").select("node", "component", "least")
    alone = texts.groupBy("node").agg(F.min("doc_id").alias("own"))
    ids = alone.join(ids, "node", "left").select(
        "node", F.coalesce("component", "node").alias("class_id"), F.coalesce("least", "own").alias("least"))
    return features.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"), "class_id", "text_key"
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    All columns pass through. Texts without words are no duplicates of each other, but rows equal in id and text
    stay once. Where several texts of a group share the smallest id, one of them stays.
    """
    key, one_id, one_key = unused(docs, "_key", "_one_id", "_one_key")
    kept = near_duplicates(docs, shingle_words, percent).where("kept")
    one = kept.groupBy(F.coalesce("class_id", "text_key"), F.when(F.col("class_id").isNull(), F.col("doc_id"))).agg(
        F.min(F.struct("doc_id", "text_key")).alias("one")).select(F.col("one.doc_id").alias(one_id), F.col("one.text_key").alias(one_key))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    stay = keyed.join(one, F.col("doc_id").eqNullSafe(F.col(one_id)) & (F.col(key) == F.col(one_key)), "left_semi")
    return stay.dropDuplicates(["doc_id", key]).drop(key)
