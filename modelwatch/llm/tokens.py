"""Token ids of whole texts with a tokenizer file, word by word with a memory of words already seen."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from sys import getsizeof

import numpy as np
import pyarrow as pa

# White space as tokenizers' patterns know it: Python's class also holds the four separators 1C to 1F. Words end
# before white space, and ASCII letters or digits before ASCII punctuation too, but for ' and _.
_WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]++(?<=[0-9A-Za-z])(?=[!-&(-/:-@\[-^`{-~])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")
#: Bytes that remembered words and their ids may take in a worker process.
_MEMORY = 96 << 20
_LONG = 100


def _hidden_bytes() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes that do not print, in the order of those bytes."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in shown)}


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once.

    For byte-level tokenizers whose pre-tokenizer splits before white space and between letters and punctuation,
    encoding a text word by word gives the ids of the whole. Texts repeat words, so most come from a dictionary,
    which is emptied when it takes more than ``_MEMORY`` bytes. Texts that hold the string of an added token, such as
    ``<|endoftext|>``, are encoded whole, as the library does by default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        flags = re.IGNORECASE if any(token.normalized for token in added) else 0
        self._added = re.compile("|".join(re.escape(token.content) for token in added) or r"(?!)", flags)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._size = 0
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._lower = ids("A") == ids("a")
        self._spaced = ids(" a") != ids("a")
        self._plain, self._hidden = self._tokenizer.normalizer is None, _hidden_bytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        known, rest, model, space = self._known, [], self._model, self._hidden[32]
        for word in words:
            letters = word[1:] if word[0] == " " else word
            if letters.isalpha() and (letters.isascii() or self._plain):  # one pre-token: the model alone gives its ids
                spelled = letters.lower() if self._lower else letters
                if not letters.isascii():
                    spelled = spelled.encode().decode("latin-1").translate(self._hidden)
                if self._spaced and letters is not word:
                    spelled = space + spelled
                known[word] = array("I", [t.id for t in model.tokenize(spelled)]).tobytes()
            else:
                rest.append(word)
        for at in range(0, len(rest), 4096):
            part = rest[at:at + 4096]
            for word, encoding in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = array("I", encoding.ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, ``end_id`` last; null counts as empty."""
        end, known = array("I", [end_id]).tobytes(), self._known
        for value in texts:
            text = value.as_py() or ""
            if self._added.search(text):
                yield np.frombuffer(self._whole(text) + end, "<u4")
                continue
            words = _WORD.findall(text)
            if self._size > _MEMORY:
                known.clear()
                self._size = 0
            new = set(words).difference(known)
            self._learn(new)
            yield np.frombuffer(b"".join([*map(known.__getitem__, words), end]), "<u4")
            for word in new:
                if len(word) > _LONG:
                    del known[word]
                else:
                    self._size += getsizeof(word) + getsizeof(known[word]) + 100  # and its place in the dictionary


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with the words it knows for all tasks of a worker process."""
    return WordTokenizer(path)
