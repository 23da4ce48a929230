"""Late-arriving labels: the current label per ID, the merge job and attaching labels.

The current label of an ID is its non-null label with the latest timestamp,
ties to the larger label. It is a ``max`` of a (timestamp, label) struct, so
repeated corrections of one ID are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "partner_inference_id"
TS = "ground_truth_timestamp"
LABEL = "default_next_month"


def current_labels(ground_truths: DataFrame, id_col: str = ID, ts_col: str = TS,
                   label_col: str = LABEL, with_updates: bool = False) -> DataFrame:
    """(id, label, timestamp[, n_updates]) with one row per ID that has a non-null label.

    ``n_updates`` counts the distinct (timestamp, label) pairs seen for the ID,
    so replaying rows changes nothing.
    """
    rows = ground_truths.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    aggs = [F.max(F.struct(F.col(ts_col).alias("ts"), F.col(label_col).alias("label"))).alias("_m")]
    if with_updates:
        aggs.append(F.count_distinct(F.col(ts_col), F.col(label_col)).alias("n_updates"))
    out = rows.groupBy(id_col).agg(*aggs)
    cols = [F.col(id_col), F.col("_m.label").cast("int").alias(label_col), F.col("_m.ts").alias(ts_col)]
    if with_updates:
        cols.append(F.col("n_updates").cast("long"))
    return out.select(*cols)


def label_pairs(ground_truths: DataFrame, id_col: str = ID, ts_col: str = TS,
                label_col: str = LABEL) -> DataFrame:
    """Distinct (id, timestamp, label) events: the persistent state of the label table."""
    return (ground_truths.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
            .select(id_col, ts_col, F.col(label_col).cast("int").alias(label_col))
            .dropDuplicates([id_col, ts_col, label_col]))


def new_label_events(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Distinct label events of a batch that the state does not hold yet.

    Appending these to the state is a merge: applying a batch twice, in another
    order or split differently adds nothing new, because the state is a set
    and only missing events are appended.
    """
    new = label_pairs(batch)
    if state is None:
        return new
    return new.join(state.select(ID, TS, LABEL), [ID, TS, LABEL], "left_anti")


def merge_labels(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The whole label state after applying a batch (the union of distinct events)."""
    new = label_pairs(batch)
    if state is None:
        return new
    return state.unionByName(new).dropDuplicates([ID, TS, LABEL])


def attach_labels(accepted: DataFrame, labels: DataFrame, id_col: str = "inference_id",
                  label_col: str = LABEL, out_col: str = "label") -> DataFrame:
    """Left-join current labels onto accepted inferences by exact ID.

    Both sides come out of aggregates keyed by ID, so the sort-merge join
    reuses their hash partitioning instead of shuffling again.
    """
    lab = labels.select(F.col(ID).alias("_lid"), F.col(label_col).alias(out_col))
    return accepted.join(lab, accepted[id_col] == lab["_lid"], "left").drop("_lid")
