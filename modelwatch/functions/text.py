"""Text scoring expressions: tokens, readability, answer correctness and grader scores.

All are built-in column expressions (regular expressions and higher-order
array functions), so they run inside whole-stage codegen with no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
TOKEN_SPLIT = r"[^\p{L}\p{N}_]+"
SENTENCE_END = r"[.!?]+"
VOWEL_RUN = r"(?i)[aeiouy]+"

# Stop words removed before tokens are rejoined or weighted.
STOP_WORDS = ("a", "an", "and", "the", "of", "to", "in", "for", "with", "up", "no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text: Column | str) -> Column:
    """Remove surrounding white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def tokens(text: Column | str) -> Column:
    """Split on runs of characters that are not Unicode letters, digits or underscore; no empty tokens."""
    return F.filter(F.split(_col(text), TOKEN_SPLIT), lambda t: F.length(t) > 0)


def drop_stop_words(toks: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Tokens without stop words, repeats and order kept."""
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(toks, lambda t: ~F.array_contains(stops, t))


def readability(text: Column | str) -> Column:
    """Flesch reading ease: 206.835 - 1.015*words/sentences - 84.6*syllables/words, unclamped.

    Words are runs of letters or digits; sentences are runs of '.', '!' or
    '?' (at least one); a word's syllables are its vowel runs (at least one).
    NULL when there are no words.
    """
    t = _col(text)
    words = F.regexp_extract_all(t, F.lit(WORD), 0)
    n_words = F.size(words)
    sentences = F.greatest(F.lit(1), F.size(F.regexp_extract_all(t, F.lit(SENTENCE_END), 0)))
    syllables = F.aggregate(
        F.transform(words, lambda w: F.greatest(F.lit(1), F.size(F.regexp_extract_all(w, F.lit(VOWEL_RUN), 0)))),
        F.lit(0), lambda acc, x: acc + x)
    score = (F.lit(206.835) - F.lit(1.015) * n_words / sentences - F.lit(84.6) * syllables / n_words)
    return F.when(t.isNull() | (n_words == 0), F.lit(None).cast("double")).otherwise(score)


def answer_correct(answer: Column | str, output: Column | str) -> Column:
    """True when every word of the answer (commas removed, split on white space) is a
    case-insensitive substring of the output; an empty answer is true; NULL input gives NULL."""
    a, o = _col(answer), _col(output)
    words = F.filter(F.split(F.regexp_replace(a, ",", ""), r"\s+"), lambda w: F.length(w) > 0)
    low = F.lower(o)
    return F.when(a.isNull() | o.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.forall(words, lambda w: F.instr(low, F.lower(w)) > 0))


def feedback_score(feedback: Column | str) -> Column:
    """Largest integer 0..10 whose digits occur in the feedback after removing 'out of 10'; else -1."""
    text = F.replace(_col(feedback), F.lit("out of 10"), F.lit(""))
    found = F.filter(F.sequence(F.lit(0), F.lit(10)), lambda i: F.instr(text, i.cast("string")) > 0)
    return F.coalesce(F.array_max(found), F.lit(-1)).cast("int")
