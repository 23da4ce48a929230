"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf. From it come the normaliser, the marker that stands for a space, the pieces with their
scores and the bytes that spell characters without a piece. They make up a tokenizer of the other library, whose
batches run on several threads. The SentencePiece library itself encodes every text too, to tell whether the ids agree.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
_BATCH = 1024
_WORD = re.compile(r" +[^ ]+(?: +\Z)?| +")
_REMEMBERED = 300_000
_LONG = 100


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Pairs that join into a piece, best piece first; where a piece has several, the one with the longest known parts first."""
    found = []
    for piece, k in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                found.append((-scores[k], k, pieces[left], pieces[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: bytes):
    """A tokenizer of the tokenizers library that encodes and decodes as the SentencePiece ``model`` does.

    Unigram and BPE models are supported, with or without byte fallback. Control symbols in a text are ordinary text.
    """
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, train = proto.normalizer_spec, proto.trainer_spec
    kinds = proto.SentencePiece.Type
    unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
    if train.model_type == train.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, train.byte_fallback)
    elif train.model_type == train.BPE:
        usable = {p.piece: k for k, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        core = models.BPE({p.piece: k for k, p in enumerate(proto.pieces)}, _merges(usable, [p.score for p in proto.pieces]),
                          unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=train.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if spec.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces):
        # No piece reaches from a word into the space after it, so words can be encoded one by one and remembered.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in proto.pieces if p.type == kinds.USER_DEFINED])
    return tokenizer


class PieceEncoder:
    """Encodes batches of texts on several threads, each distinct word once while it is remembered.

    New words of a batch are strung together into texts; ids whose piece begins with the marker tell where each word
    starts. Models that change characters or white space first, or whose pieces reach over a space, get the texts
    themselves.
    """

    def __init__(self, model: bytes, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from sentencepiece import sentencepiece_model_pb2

        self._tokenizer = build_tokenizer(model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self._by_word = bool(spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap and self._tokenizer.pre_tokenizer)
        self._starts = np.array([(self._tokenizer.id_to_token(k) or "").startswith(SPACE) for k in range(self._tokenizer.get_vocab_size())])
        self._known: dict[str, bytes] = {}

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        if not self._by_word:
            return self._batch(texts)
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        # The model puts a space before a text, and every other word has one; only spaces at the end stay with theirs.
        # A text that holds the marker itself is one word, as spaces next to it may join it.
        split = [[" " + t] if SPACE in t else _WORD.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*split).difference(known))
        odd = [w for w in new if w[1:2] == " " or w[-1] == " " or SPACE in w]
        known.update(zip(odd, (i.tobytes() for i in self._batch([w[1:] for w in odd]))))
        new = [w for w in new if w not in known]
        groups = [new[at:at + 1000] for at in range(0, len(new), 1000)]
        for group, ids in zip(groups, self._batch(["".join(g)[1:] for g in groups])):
            data, starts = ids.tobytes(), [*(4 * np.flatnonzero(self._starts[ids])).tolist(), 4 * len(ids)]
            known.update(zip(group, (data[a:b] for a, b in zip(starts, starts[1:]))))
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]
        for word in odd + new:
            if len(word) > _LONG:
                del known[word]
        return encoded


class PieceDecoder:
    """Turns ids back into text: each piece as its bytes, the marker as a space, without the space put first."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece.Type
        self._prefix = proto.normalizer_spec.add_dummy_prefix
        self._bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL
                       else proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN
                       else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self._prefix else text


def encode_documents(docs: DataFrame, model: bytes, threads: int = 2, with_ids: bool = True) -> DataFrame:
    """Encode the whole ``text`` of each row with a SentencePiece ``model`` (the bytes of its file).

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``same_ids`` (the SentencePiece library gives the same), ``decodes_back`` (decoding gives the text again) and, if
    ``with_ids``, ``ids``. Null and empty texts have no ids. Rows are encoded one by one: repeated rows get equal
    results, other columns are ignored and an empty table gives an empty result.
    """
    names = ["doc_id", "n_tokens", "ids_crc32", "same_ids", "decodes_back", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder, original, decoder = PieceEncoder(model, threads), SentencePieceProcessor(model_proto=model), PieceDecoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                texts = [t or "" for t in part["text"].to_pylist()]
                encoded = encoder.encode(texts)
                theirs = original.encode(texts, num_threads=threads)
                same = [array("I", b).tobytes() == a.tobytes() for a, b in zip(encoded, theirs)]
                back = [decoder.decode(b if s else a.tolist()) == t for a, b, s, t in zip(encoded, theirs, same, texts)]
                sums = [zlib.crc32(e) for e in encoded]
                columns = [part["doc_id"], pa.array([len(e) for e in encoded], pa.int64()), pa.array(sums, pa.int64()), pa.array(same), pa.array(back)]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array([e.view(np.int32) for e in encoded], pa.list_(pa.int32()))] * with_ids], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_crc32 long, same_ids boolean, decodes_back boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null and empty lists give empty texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([decoder.decode(i or []) for i in batch["ids"].to_pylist()], pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")
