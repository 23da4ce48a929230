"""Jobs over the folder of tables: each takes (spark, root) and applies one operator to a whole table."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.llm.embeddings import near_duplicate_embeddings
from modelwatch.llm.filter_audit import audit_orders, count_failures
from modelwatch.llm.html_template import extract_pages
from modelwatch.llm.manifest import build_manifest, prove_rows, row_digest
from modelwatch.llm.minhash import near_duplicates
from modelwatch.llm.packing import pack_documents
from modelwatch.llm.passages import repeated_passages
from modelwatch.llm.quality import RULES, passes, quality_ledger
from modelwatch.llm.sentencepiece_codec import encode_documents
from modelwatch.llm.sharding import interleave
from modelwatch.llm.token_table import read_token_table, with_checksums, write_token_table
from modelwatch.llm.toxicity import score_toxicity, train_toxicity
from modelwatch.session import new_output_dir
from modelwatch.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 80% or more of their word pairs."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    failed = F.col("ledger.failed")
    base = F.lit(RULES["few_words"] | RULES["repeated_windows"]).cast("long")
    return quality_ledger(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines", "ledger.n_repeat_words",
        (failed.bitwiseAND(base) != 0).alias("base_failed"), passes(failed, 2).alias("kept"), failed.alias("failed_rules"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the fifth of the ids that training never sees marked as held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with one of a smaller id."""
    return repeated_passages(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of 2048, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer, end_id=1, capacity=2048)


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Where the ids of every document lie in the written token table, with their checksums."""
    path = new_output_dir(spark, "tokens")
    write_token_table(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return with_checksums(read_token_table(spark, path))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 40 shards of one mixture; shards differ by at most one row."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def sentencepiece_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked against the original library and decoded again."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return encode_documents(read_table(spark, root, "documents"), model, with_ids=False)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings with a cosine similarity of 0.95 or more."""
    return near_duplicate_embeddings(read_table(spark, root, "embeddings"), threshold=0.95)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language in each order: A short, B repetitive, C capitals, D symbols, E copies."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    return audit_orders(count_failures(docs, read_table(spark, root, "labels"), part="lang"), "ABCDE")


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document checked against the root of the corpus, a fifth of them after their capitals were changed."""
    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = read_table(spark, root, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lowered)).alias("tampered"))
    manifest = build_manifest(rows.withColumn("claimed", F.coalesce("tampered", "leaf")).drop("tampered"), source="source", order="doc_id")
    return prove_rows(manifest, keep=["doc_id"], claimed="claimed")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, root, "pages"))
