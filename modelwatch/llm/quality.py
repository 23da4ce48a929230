"""Quality rules as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule, so a
policy is a mask over the bits: changing what is rejected, or asking what a single rule costs, reads a long per
document and never a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \\t\\n\\x0B\\f\\r"

#: Bit by rule. Bits are only ever added, so that old ledgers stay readable.
RULES = {
    "few_words": 1 << 0,         # under 20 words
    "repeated_windows": 1 << 1,  # over 30% of words in 8-word windows that occur twice or more
    "symbol_noise": 1 << 2,      # over one symbol of #*$%&|<> for every four words
    "repeated_lines": 1 << 3,    # over half of the lines with words repeat an earlier one
    "odd_word_length": 1 << 4,   # words of under 2 or over 20 characters on average
}

#: Rules that reject a document, by policy version.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbol_noise", "repeated_lines", "odd_word_length"),
}


def policy_mask(version: int) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(RULES[name] for name in POLICIES[version])


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, not once for each element that ``use`` looks at."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found at two or more places of the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - 7), lambda i: F.xxhash64(F.slice(w, i, 8)))

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _bound(places, lambda p: F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h)))
        starts = F.array_sort(F.transform(twice, lambda x: x.i))
        # Windows are equally long: each adds the words up to the next start, eight at most.
        return _bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(8), F.coalesce(F.get(s, k + 1) - x, F.lit(8)))), F.lit(0), lambda a, x: a + x))

    return F.when(F.size(words) < 9, F.lit(0)).otherwise(_bound(windows(words), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``ledger``: the measurements of each text and the bits of the rules it fails.

    ``ledger`` is a struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_repeat_words`` and ``failed``. Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return. A null text counts as empty: it has no words and fails ``few_words``.
    Rows are judged one by one, so repeated rows get equal ledgers and an empty table stays empty; a column that
    is already called ``ledger`` is replaced. Nothing is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    measured = F.struct(
        words.alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
    )

    def judged(m: Column) -> Column:
        return F.struct(
            F.size(m.words).cast("long").alias("n_words"),
            F.length(F.array_join(m.words, "")).cast("long").alias("word_chars"),
            m.n_symbols.alias("n_symbols"), m.lines.n.alias("n_lines"), m.lines.dup.alias("n_dup_lines"),
            _repeated_words(m.words).cast("long").alias("n_repeat_words"),
        )

    def with_bits(x: Column) -> Column:
        fails = {
            "few_words": x.n_words < 20,
            "repeated_windows": 100 * x.n_repeat_words > 30 * x.n_words,
            "symbol_noise": 4 * x.n_symbols > x.n_words,
            "repeated_lines": 2 * x.n_dup_lines > x.n_lines,
            "odd_word_length": (x.word_chars < 2 * x.n_words) | (x.word_chars > 20 * x.n_words),
        }
        bits = F.lit(0).cast("long")
        for name, failed in fails.items():
            bits = bits.bitwiseOR(F.when(failed, F.lit(RULES[name])).otherwise(F.lit(0)).cast("long"))
        return F.struct(*(x[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")),
                        bits.alias("failed"))

    return docs.withColumn("ledger", _bound(_bound(measured, judged), with_bits))


def passes(failed: Column, version: int) -> Column:
    """Whether failure bits let a document through under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy rejects, and what it alone rejects.

    ``ledger`` has the column ``ledger``. Returns ``rule``, ``n_failed`` (documents that fail it) and ``n_only``
    (those the policy would keep without it). Documents are first counted by their bits, of which there are at
    most two to the number of rules.
    """
    failed = F.col("ledger.failed").bitwiseAND(F.lit(policy_mask(version)).cast("long"))
    counts = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(RULES[n]).cast("long").alias("bit")) for n in POLICIES[version]))
    return counts.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))
