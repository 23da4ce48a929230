"""Scoring and explaining texts with a supplied linear model: a weight per term and class.

A text's score for a class is the sum of its term counts times their weights, divided by the length of the count
vector; a softmax over the classes gives probabilities. The model is a small table that does not grow with the texts,
so its weights travel with the tasks and texts are scored where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.functions.codes import sanitize_class_name
from modelwatch.operators.explain import explain_linear_text
from modelwatch.sources.tables import in_all_tasks

_NO_WORD = r"[^\p{L}\p{Nd}_]+"


@dataclass(frozen=True)
class TextModel:
    """Terms, classes and their weights (terms x classes)."""

    terms: tuple[str, ...]
    classes: tuple[str, ...]
    weights: np.ndarray


def load_text_model(table: DataFrame, classes: Sequence[str]) -> TextModel:
    """The model in a table of ``term`` and ``w_<class>`` columns; null weights count as 0."""
    rows = table.where(F.col("term").isNotNull()).select("term", *[F.coalesce(f"w_{c}", F.lit(0.0)) for c in classes]).orderBy("term").collect()
    return TextModel(tuple(r[0] for r in rows), tuple(classes), np.array([r[1:] for r in rows], dtype=float).reshape(-1, len(classes)))


def term_counts(texts: DataFrame, model: TextModel, text_col: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` with ``idx`` and ``tf``: positions and counts of the model's terms in each non-null text."""
    words = F.split(F.lower(text_col), _NO_WORD)

    def count(term: str) -> Column:
        return F.size(F.filter("_known", lambda w: w == term))

    known = texts.where(F.col(text_col).isNotNull()).select(*keep, F.filter(words, lambda w: w.isin(*model.terms)).alias("_known"))
    found = known.select(*keep, F.array(*map(count, model.terms)).alias("_n"))
    present = F.filter(F.sequence(F.lit(0), F.lit(len(model.terms) - 1)), lambda i: F.get("_n", i) > 0)
    return found.select(*keep, present.alias("idx"), F.filter("_n", lambda n: n > 0).alias("tf"))


def score_texts(texts: DataFrame, model: TextModel, text_col: str = "transcription",
                keep: Sequence[str] = ("inference_id",)) -> DataFrame:
    """``keep``, a probability ``p_<class>`` per class and ``top_class`` for each row whose text is not null.

    Ties for the top class take the first in column order; texts without a known term get equal probabilities.
    """
    counted = term_counts(texts, model, text_col, keep)
    names = [f"p_{c}" for c in model.classes]
    schema = T.StructType([*[counted.schema[c] for c in keep], *[T.StructField(n, T.DoubleType()) for n in names],
                           T.StructField("top_class", T.StringType())])

    def run(batches):
        for pdf in batches:
            scores = np.zeros((len(pdf), len(names)))
            for row, (idx, tf) in enumerate(zip(pdf["idx"], pdf["tf"])):
                if len(idx):
                    n = np.asarray(tf, dtype=float)
                    scores[row] = n @ model.weights[np.asarray(idx)] / np.sqrt(n @ n)
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            out = pd.DataFrame(p / p.sum(axis=1, keepdims=True), columns=names)
            out["top_class"] = np.asarray(model.classes, dtype=object)[scores.argmax(axis=1)]
            yield pd.concat([pdf[list(keep)].reset_index(drop=True), out], axis=1)

    return counted.mapInPandas(run, schema)


def explain_texts(texts: DataFrame, model: TextModel, text_col: str = "transcription", n_samples: int = 1000) -> DataFrame:
    """Attribution of each known term of each text to the probability of its top class; see ``explain_linear_text``."""
    counted = term_counts(in_all_tasks(texts.select("inference_id", text_col)), model, text_col, ["inference_id"])
    return explain_linear_text(counted, model.weights.T, np.zeros(len(model.classes)), np.ones(len(model.terms)),
                               model.terms, [f"p_{c}" for c in model.classes], n_samples)


def log_scores(scored: DataFrame, path: str, label_col: str | None = None) -> DataFrame:
    """Append rows to the log at ``path`` unless their ``inference_id`` is there already; returns the log.

    ``label_col`` is written as ``truth``, spelled like a class name.
    """
    from modelwatch.streaming.ingest import exists

    if label_col is not None:
        scored = scored.withColumn("truth", sanitize_class_name(label_col)).drop(label_col)
    spark = scored.sparkSession
    if exists(spark, path):
        scored = scored.join(spark.read.schema(scored.schema).parquet(path).select("inference_id"), "inference_id", "left_anti").select(scored.columns)
    scored.write.mode("append").parquet(path)
    return spark.read.schema(scored.schema).parquet(path)
