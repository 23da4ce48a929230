"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from modelwatch.llm.components import connected_components
from modelwatch.llm.embeddings import fit_forest, near_duplicate_embeddings
from modelwatch.llm.minhash import drop_near_duplicates, near_duplicates
from modelwatch.llm.packing import cut_lengths, pack_documents
from modelwatch.llm.passages import drop_repeated_passages, repeated_passages, text_chunks
from modelwatch.llm.quality import RULES, passes, quality_ledger, rule_ablation
from modelwatch.llm.sentencepiece_codec import decode_documents, encode_documents
from modelwatch.llm.sharding import interleave, write_shards
from modelwatch.llm.token_table import read_token_table, with_checksums, write_token_table
from modelwatch.llm.toxicity import score_toxicity, train_toxicity
from modelwatch.llm.warc import derived_records, plain_text, read_warc, write_warc

SCHEMA = "doc_id long, text string, source string, node string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    """Invented words, so that texts share nothing by chance."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies near the limit, exact copies, a shared passage, and odd rows: nulls, blanks, a long text, repeated rows."""
    rng = random.Random(1)
    base, passage = prose(rng, 200).split(), prose(rng, 60)
    out = [" ".join(base)] * 3
    for edits in (2, 5, 8, 10, 11, 12, 20, 40):
        words = list(base)
        for k in rng.sample(range(200), edits):
            words[k] = f"x{rng.random()}"
        out.append(" ".join(words))
    out += [prose(rng, 50) + " " + passage + " " + prose(rng, 40), prose(rng, 13) + "\n" + passage, prose(rng, 300), prose(rng, 90_000)]
    out += [None, None, "", "  \n\t ", "one", "One", "one two", "a a a a a a a a a a a a a a a a a a a a a a a", "é ü 中文 " * 9, "#$% " * 30]
    rows = [(k, t, "ab"[k % 2], "n", "k") for k, t in enumerate(out)]
    return [*rows, rows[0], rows[-1], (None, out[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_path_and_a_star(spark):
    links = [(k + 1, k) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    sets = []
    for _, text, *_ in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for k, (doc_id, *_) in enumerate(texts):
        ids = [texts[j][0] for j in range(len(texts)) if group[j] == group[k] and texts[j][0] is not None]
        component = min(ids, default=None) if sets[k] else doc_id
        expected.append((doc_id, len(sets[k]), component, doc_id == component))
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size, 80).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_one_document_of_each_group_stays(docs, empty):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and not {1, 2} & set(ids) and {11, 12, 13, 14} <= set(ids)
    assert drop_near_duplicates(empty).count() == 0


def test_shared_passage_is_found_and_cut(docs, empty):
    spans = repeated_passages(docs).where("doc_id = 12").collect()
    assert [s.first_doc_id for s in spans] == [11] and spans[0].end - spans[0].start > 200
    assert repeated_passages(docs).where("doc_id in (0, 11, 13, 14)").count() == 0
    before, after = ({r.doc_id: r.text for r in d.where("doc_id in (11, 12, 13)").collect()} for d in (docs, drop_repeated_passages(docs)))
    assert after[11] == before[11] and after[13] == before[13] and len(after[12]) < len(before[12]) - 200
    assert drop_repeated_passages(docs).count() == docs.count() and repeated_passages(empty).count() == 0


def test_passages_of_51_words_are_found_however_short_the_words(spark):
    rng = random.Random(4)
    short = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, most))) for _ in range(51)) for most in (1, 3, 5) for _ in range(40)]
    passages = [*short, "so it is " * 17, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150))]
    stock = prose(rng, 21)
    rows = [(2 * k + side, f"{prose(rng, 20 + 9 * side)} {p} {prose(rng, 30)} {stock} {prose(rng, 9)}") for k, p in enumerate(passages) for side in (0, 1)]
    texts, found = dict(rows), {}
    for s in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(s.doc_id, []).append((s.first_doc_id, texts[s.doc_id].encode()[s.start:s.end].decode().strip()))
    assert sorted(found) == [2 * k + 1 for k in range(len(passages))]
    assert all(first == doc_id - 1 and part in passages[doc_id // 2] for doc_id, spans in found.items() for first, part in spans)
    assert all(sum(len(part.split()) for _, part in found[2 * k + 1]) >= 51 - 2 * 10 for k in range(len(short)))


def test_chunks_end_at_cuts_and_survive_insertions():
    rng = random.Random(8)
    text = prose(rng, 3000)
    first, stop = text_chunks(np.frombuffer(text.encode(), np.uint8))
    sizes = {len(text[a:b].split()) for a, b in zip(first, stop)}
    assert len(sizes) > 5 and min(sizes) >= 22 and max(sizes) <= 22 + 8 + 8

    def chunks(value: str) -> set[bytes]:
        data = value.encode()
        return {data[a:b] for a, b in zip(*text_chunks(np.frombuffer(data, np.uint8)))}

    changed = text[:5000] + prose(rng, 7) + text[5000:]
    assert len(chunks(text) - chunks(changed)) <= 2 * 32
    lines = "\n".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(15)) for _ in range(20))  # 45 bytes a line
    assert chunks(prose(rng, 40) + lines + prose(rng, 40)) & chunks(lines)


def test_quality_ledger_matches_a_plain_count(docs, texts, empty):
    for row in quality_ledger(docs).collect():
        words, ledger = WORD.findall(row.text or ""), row.ledger
        windows: dict = {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k:k + 8]), []).append(k)
        again = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
        assert (ledger.n_words, ledger.word_chars, ledger.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert ledger.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")
        assert bool(ledger.failed & RULES["few_words"]) == (len(words) < 20)
    assert quality_ledger(empty).count() == 0


def test_ablation_counts_what_a_rule_alone_rejects(docs):
    ledger = quality_ledger(docs)
    bits = [r.ledger.failed for r in ledger.collect()]
    got = {r.rule: (r.n_failed, r.n_only) for r in rule_ablation(ledger, 2).collect()}
    assert got == {n: (sum(b & k > 0 for b in bits), bits.count(k)) for n, k in RULES.items() if any(b & k for b in bits)} | {
        n: (0, 0) for n, k in RULES.items() if not any(b & k for b in bits)}
    assert ledger.where(passes(ledger.ledger.failed, 2)).count() == bits.count(0)


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = prose(rng, 80).split()
        if k % 4 == 0:  # made-up insults stand in for toxic words
            words[rng.randrange(80)] = rng.choice(["grumblor", "snotwick"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table, table.where("doc_id < 400"))
    scored = score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    odd = score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].toxicity == odd[1].toxicity < 0.5
    assert score_toxicity(empty, train_toxicity(table, table.limit(0))).count() == 0


def test_pieces_hold_every_id_once(docs, texts, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = sorted(str(plain.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, *_ in texts)
    pieces = pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=256, with_ids=True).collect()
    sequences: dict = {}
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4")) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert sum(p.length for p in pieces) == sum(x.count(",") + 1 for x in expected)
    whole = [str(p.ids) for p in pieces if p.length == p.doc_tokens]
    assert set(whole) <= set(expected)
    assert pack_documents(empty, tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_cut_lengths_waste_little():
    for total in range(1, 6000):
        pieces = cut_lengths(total, 2048)
        assert sum(pieces) == total and all((2048 // (2048 // p)) - p <= 0.04 * (2048 // (2048 // p)) for p in pieces)


def test_token_table_round_trip(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    plain, path = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), str(tmp_path / "tokens")
    write_token_table(docs, path, tokenizer("byte_bpe_50k.json"), end_id=0)
    rows = sorted(read_token_table(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((t[0] for t in texts), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert sorted(plain.decode(r.ids[:-1]) for r in rows) == sorted(t or "" for _, t, *_ in texts)
    sums = {(r.start, r.ids_crc32) for r in with_checksums(read_token_table(spark, path)).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in rows}
    write_token_table(empty, path + "-none", tokenizer("byte_bpe_50k.json"), end_id=0)
    assert read_token_table(spark, path + "-none").count() == 0


def test_shards_match_the_mixture(spark, docs, empty, tmp_path):
    rows = spark.range(1000).selectExpr("id as doc_id", "if(id % 3 = 0, 'big', string(id % 7)) as source", "1 as slot")
    placed = interleave(rows, 8).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(s, k) for s in range(8) for k in range(125)]
    for source in {r.source for r in placed}:
        counts = [sum(r.shard == s and r.source == source for r in placed) for s in range(8)]
        assert max(counts) - min(counts) <= 2
    assert sorted(interleave(rows.repartition(7), 8).collect()) == sorted(placed)
    assert interleave(docs, 40).count() == docs.count() and interleave(empty, 4).count() == 0
    write_shards(interleave(docs, 3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def test_sentencepiece_round_trip(docs, texts, empty):
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = encode_documents(docs, model)
    assert all(r.same_ids and r.decodes_back and r.n_tokens == len(r.ids) for r in encoded.collect())
    assert sorted(r.text for r in decode_documents(encoded, model).collect()) == sorted(t or "" for _, t, *_ in texts)
    assert encode_documents(empty, model).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    vectors = np.concatenate([centres[rng.integers(0, 30, 2500)] + 0.2 * rng.standard_normal((2500, 16)), rng.standard_normal((300, 16))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, vectors[0].tolist())]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] * 16), (9006, [1.0, 2.0]), (9007, [1.0, 2.1])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in near_duplicate_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    links = [found[k].n_links for k, _ in rows]
    assert sum(links) >= 0.99 * near.sum() and all(a <= b for a, b in zip(links, near.sum(axis=1)))
    assert found[9000].component_id == 0 and found[9007].component_id == 9006
    assert all(found[k].n_links == 0 and found[k].kept for k in range(9001, 9006))
    assert near_duplicate_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_deep_trees_in_a_loose_group_miss_no_more_pairs():
    rng = np.random.default_rng(0)

    def around(centres: np.ndarray, cosine: float, n: int) -> np.ndarray:
        aside = rng.standard_normal((n, 64))
        aside -= (aside * centres).sum(axis=1, keepdims=True) * centres
        return cosine * centres + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)

    group = around(np.eye(1, 64), 0.965, 6000)  # cosines of about 0.93 between any two
    near, forest = around(group, 0.95, len(group)), fit_forest(group, 8, 0.95, 0.5, 5)
    parted, missed = np.ones(len(group), bool), []
    for tree in forest:
        first, second = (set(zip(*(x.tolist() for x in tree.leaves(v)))) for v in (group, near))
        parted[[row for row, _ in first & second]] = False
        missed.append(parted.mean())
    assert missed[4] > 0.001 > missed[-1]


def test_derived_records_round_trip(spark, tmp_path):
    page = "<html><title>A &amp; b</title><script>var t='</p>'</script><p>One <b>t</b>wo<p a='>'>three<!-- no --><a href='/x'>l</a>"
    assert plain_text(page) == "One two\nthreel"
    drawn = "<p>a<svg/></p><p>b<svg class='i' title='x>y' /></p><p>c<svg width='5'><text>no</text></svg></p><p>d<SVG\n/>"
    assert plain_text(drawn) == "a\nb\nc\nd"
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, http_headers string, payload string"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-03-01T00:00:00Z", "sha1:X", "HTTP/1.1 200 OK\r\nServer: s", page), (None, "u", "d", None, None, None)]
    records = derived_records(spark.createDataFrame(rows, schema))
    by_kind = {r.warc_type: r for r in records.where("refers_to = '<urn:uuid:1>'").collect()}
    block = by_kind["metadata"].block
    assert f"conversion: {by_kind['conversion'].record_id}\r\n" in block and "source-payload-digest: sha1:X\r\n" in block
    assert "source-header: Server: s\r\n" in block and "title: A & b\r\n" in block and "outlink: /x\r\n" in block
    write_warc(records, str(tmp_path / "warc"))
    assert sorted(read_warc(spark, str(tmp_path / "warc")).collect(), key=str) == sorted(records.collect(), key=str)
    assert derived_records(spark.createDataFrame([], schema)).count() == 0


def test_warc_records_can_be_read_from_their_own_place(spark, tmp_path):
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, http_headers string, payload string"
    pages = ["<p>short</p>", "", "<p>" + "long " * 3_600_000 + "</p>", "<p>last \0 \u00e9</p>"]  # the third is over 16 MB
    rows = [(f"<urn:uuid:{k}>", f"http://a.example/{k}", "2024-03-01T00:00:00Z", None, None, page) for k, page in enumerate(pages)]
    records = derived_records(spark.createDataFrame(rows, schema).coalesce(1)).where("warc_type = 'conversion'")
    write_warc(records, str(tmp_path / "warc"))
    [file] = (tmp_path / "warc").glob("*.warc.gz")
    data = file.read_bytes()
    starts, at = [], 0
    while at < len(data):
        member = zlib.decompressobj(wbits=31)
        record = member.decompress(data[at:])
        assert member.eof
        if record:
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            starts.append(at)
        at = len(data) - len(member.unused_data)
    assert len(starts) == 4 and gzip.decompress(data).count(b"WARC/1.1") == 4
    assert sorted(read_warc(spark, str(tmp_path / "warc")).collect()) == sorted(records.collect())


def test_columns_named_like_intermediate_ones_pass_through(spark):
    rng = random.Random(4)
    passage = prose(rng, 80)
    texts = [passage + " " + prose(rng, 90), prose(rng, 90) + " " + passage, prose(rng, 100), None]
    names = ["_key", "_id", "_own", "_spans", "_one_id", "_one_key"]
    docs = spark.createDataFrame([(k, t, *[f"{n}{k}" for n in names]) for k, t in enumerate([*texts, texts[2]])],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]
    for out in (kept, drop_repeated_passages(docs)):
        assert out.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)
    cut = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert cut[0] == texts[0] and len(cut[1]) < len(texts[1]) and cut[3] is None
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs.withColumnRenamed("_key", "Toxicity"), train_toxicity(docs, labels))
    assert scored.where("toxicity between 0 and 1").count() == 5
