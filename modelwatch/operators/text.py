"""Text table operators: cleaning labelled documents and TF-IDF weights.

TF-IDF is computed with DataFrame aggregates: term counts per document,
document frequencies per term, a capped vocabulary (a top-k, planned as a
map-side top-k) broadcast back to the counts, and an L2 norm per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.functions.text import STOP_WORDS, drop_stop_words, strip, tokens


def clean_labelled(df: DataFrame, text_col: str, label_col: str, labels: Iterable[str],
                   id_col: str = "inference_id") -> DataFrame:
    """Drop rows missing text or label, trim and lower-case both, keep the listed labels."""
    keep = list(labels)
    cleaned = (df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
               .select(id_col, F.lower(strip(text_col)).alias(text_col),
                       F.lower(strip(label_col)).alias(label_col)))
    return cleaned.where(F.col(label_col).isin(keep))


def tfidf(docs: DataFrame, text_col: str, id_col: str = "inference_id", min_df: float = 0.001,
          max_df: float = 0.7, max_features: int = 1000, stop_words: Sequence[str] = STOP_WORDS,
          min_length: int = 2) -> DataFrame:
    """(id, term, weight): raw count * (ln((1+N)/(1+df)) + 1), L2-normalised over kept terms.

    Terms are tokens of at least ``min_length`` characters without stop
    words; kept when min_df*N <= df <= max_df*N, then the ``max_features``
    with the highest total count (ties by term).
    """
    terms = drop_stop_words(F.filter(tokens(text_col), lambda t: F.length(t) >= min_length), stop_words)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = (docs.select(id_col, F.explode(terms).alias("term"))
              .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.where((F.col("df") >= F.lit(min_df) * n_docs) & (F.col("df") <= F.lit(max_df) * n_docs))
    vocab = (kept.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)
             .select("term", (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("idf")))
    return weigh(counts, vocab, id_col)


def tfidf_vocabulary(docs: DataFrame, text_col: str, min_df: float = 0.001, max_df: float = 0.7,
                     max_features: int = 1000, stop_words: Sequence[str] = STOP_WORDS, min_length: int = 2,
                     id_col: str = "inference_id") -> DataFrame:
    """(term, idf, index): the capped vocabulary, indexed by term order."""
    terms = drop_stop_words(F.filter(tokens(text_col), lambda t: F.length(t) >= min_length), stop_words)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = (docs.select(id_col, F.explode(terms).alias("term"))
              .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.where((F.col("df") >= F.lit(min_df) * n_docs) & (F.col("df") <= F.lit(max_df) * n_docs))
    vocab = (kept.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)
             .select("term", (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("idf")))
    # A capped vocabulary: one partition of at most max_features rows.
    return vocab.select("term", "idf", (F.row_number().over(Window.orderBy("term")) - 1).alias("index"))


def weigh(counts: DataFrame, vocab: DataFrame, id_col: str = "inference_id") -> DataFrame:
    """L2-normalised tf * idf of (id, term, tf) counts over the vocabulary terms."""
    # The vocabulary has at most max_features rows.
    raw = counts.join(F.broadcast(vocab.select("term", "idf")), "term", "inner").withColumn(
        "w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("w") / norm).alias("weight"))


def tfidf_vectors(docs: DataFrame, text_col: str, vocab: DataFrame, id_col: str = "inference_id",
                  stop_words: Sequence[str] = STOP_WORDS, min_length: int = 2) -> DataFrame:
    """(id, features): each document's TF-IDF weights as a dense vector over the vocabulary's index."""
    from pyspark.ml.functions import array_to_vector
    terms = drop_stop_words(F.filter(tokens(text_col), lambda t: F.length(t) >= min_length), stop_words)
    counts = (docs.select(id_col, F.explode(terms).alias("term"))
              .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    weights = weigh(counts, vocab, id_col).join(F.broadcast(vocab.select("term", "index")), "term")
    size = vocab.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    per_doc = weights.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("index", "weight"))).alias("m"))
    with_all = (docs.select(id_col).join(per_doc, id_col, "left")
                .withColumn("_idx", F.sequence(F.lit(0), (size - 1).cast("int"))))
    dense = F.transform(F.col("_idx"), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
    return with_all.select(id_col, array_to_vector(dense).alias("features"))
