"""Token ids against the tokenizers library itself, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from modelwatch.llm import packing
from modelwatch.llm.packing import pack_documents
from modelwatch.llm.token_table import read_token_table, write_token_table
from modelwatch.llm.tokens import WordTokenizer
from modelwatch.sources.tables import read_table

PARTS = ("word", "Word", "don't", "'s", "x1y2", "1234567", "é", "über", "中文字", "#$%", "--", "<b>", "_a_", "\t", "\n\n", "  ", " ", " ", "\x1c", " ", "😀",
         "end.", "(a)", "<|endoftext|>", "[CLS]", "&amp;", "A" * 150)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    return [None, "", " ", "<|endoftext|>", *("".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(1500)), " ".join(rng.choices(PARTS[:14], k=20_000))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_librarys(name, texts):
    library = Tokenizer.from_file(path(name))
    for text, ids in zip(texts, WordTokenizer(path(name)).encode(pa.array(texts), 3)):
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 3], text


def test_packed_and_stored_ids(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_TOKENS", 500)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = {k: [*library.encode(text or "", add_special_tokens=False).ids, 1] for k, text in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found: dict[int, list[int]] = {}
    for piece in pack_documents(docs, path("word_bpe_49k.json"), end_id=1, capacity=256, with_ids=True).orderBy("doc_id", "start").collect():
        ids = found.setdefault(piece.doc_id, [])
        assert (piece.start, piece.length) == (len(ids), len(piece.ids))
        ids += piece.ids
    assert found == expected
    write_token_table(docs, str(tmp_path / "ids"), path("word_bpe_49k.json"), end_id=1)
    assert {r.doc_id: r.ids for r in read_token_table(spark, str(tmp_path / "ids")).collect()} == expected


def test_pipeline_from_documents_to_sequences(spark, small):
    docs = read_table(spark, small, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small)
        assert after.columns == docs.columns, name
        before = {r.doc_id for r in kept.select("doc_id").collect()}
        kept = spark.createDataFrame(after.collect(), docs.schema)
        assert {r.doc_id for r in kept.select("doc_id").collect()} <= before, name
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    packed: dict[int, list[int]] = {}
    rows = sorted(corpus_pipeline.run(spark, small).collect(), key=lambda r: (r.doc_id, r.start))
    for r in rows:
        packed.setdefault(r.doc_id, []).extend(r.ids)
    assert packed == {r.doc_id: [*library.encode(r.text, add_special_tokens=False).ids, 1] for r in kept.collect()}
    assert len(packed) > 50
