"""From raw documents to packed token sequences: filter, deduplicate and pack a corpus.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept and returns a DataFrame,
which is written as Parquet and read again before the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.llm.minhash import drop_near_duplicates
from modelwatch.llm.packing import pack_documents
from modelwatch.llm.passages import drop_repeated_passages
from modelwatch.llm.quality import passes, quality_ledger
from modelwatch.llm.tables import save
from modelwatch.llm.toxicity import score_toxicity, train_toxicity
from modelwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` finds more likely clean than toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality_ledger(docs).where(passes(F.col("ledger.failed"), 2)).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% or more of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048, one row per piece of a document, with its ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=2048, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
