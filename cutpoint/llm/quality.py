"""Quality rules kept as a ledger: every rule is evaluated once, every policy is a mask over the results.

The ledger holds each document's measurements and one failure bit per rule.
Keeping or dropping documents under a policy, comparing policies, and asking
what a policy would keep without one of its rules are bit operations on it.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_shouts")
_SCHEMA = ", ".join(f"{m} long" for m in MEASURES)

#: Each rule's condition of failure, over the measurements; its place in the list is its bit.
RULES = (
    ("few_words", lambda m: m.n_words < 10),
    ("repeated_words", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    ("symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    ("duplicate_lines", lambda m: (m.n_dup_lines >= 3) & (10 * m.n_dup_lines > 3 * m.n_lines)),
    ("upper_case", lambda m: 2 * m.n_upper_words > m.n_words),
    ("shouting", lambda m: 4 * m.n_shouts > m.n_words),
    ("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 25 * m.n_words)),
)
BASE = ("few_words", "repeated_words")
#: Versions of the filter, by the rules that reject a document.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "upper_case", "shouting", "word_length"),
    "v2": tuple(name for name, _ in RULES),
}


#: Removes tab, line feed, vertical tab, form feed, carriage return and space.
_WHITE_SPACE = dict.fromkeys((*range(9, 14), 32))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in five-word windows found twice or more."""
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered = end = 0
    for start, window in enumerate(windows):
        if window in twice:
            covered += start + 5 - max(start, end)
            end = start + 5
    return covered


def _measure(text: str | None) -> tuple[int, ...]:
    text = text if isinstance(text, str) else ""
    raw = text.encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    seen, lines, duplicates = set(), 0, 0
    for line in raw.split(b"\n"):
        if line.split(None, 1):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    return (
        len(words),
        len(text.translate(_WHITE_SPACE)),
        sum(raw.count(c.encode()) for c in SYMBOLS),
        duplicates,
        _repeated_words(words),
        lines,
        sum(w.isupper() and len(w) > 1 for w in words),
        sum(w.endswith(b"!") for w in words),
    )


def _measure_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(t) for t in texts], columns=MEASURES, dtype="int64")


def measures(text: str) -> Column:
    """Measurements of whole texts, a struct of :data:`MEASURES`; missing and empty texts measure 0."""
    return F.pandas_udf(_measure_all, _SCHEMA)(F.col(text))


def failure_bits(measured: str) -> Column:
    """The failure bits of a struct column of measurements."""
    failed = (F.when(rule(F.col(measured)), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, rule) in enumerate(RULES))
    return functools.reduce(Column.bitwiseOR, failed).cast("long")


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(bits: Column, policy: str) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed_rules`` for every row of ``docs`` (doc_id, text; others ignored)."""
    return docs.select("doc_id", measures("text").alias("_measured")).select("doc_id", "_measured.*", failure_bits("_measured").alias("failed_rules"))


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail it alone, and that the policy keeps without it.

    Reads the ledger once, as counts per distinct combination of bits.  An
    empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))

    def docs_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    rules = [(name, 1 << bit) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1]
    row = patterns.agg(*[
        F.struct(
            F.lit(name).alias("rule"),
            docs_where(F.col("bits").bitwiseAND(F.lit(bit).cast("long")) != 0).alias("n_failed"),
            docs_where(F.col("bits") == bit).alias("n_failed_alone"),
            docs_where(F.col("bits").bitwiseAND(F.lit(mask & ~bit).cast("long")) == 0).alias("n_kept_without"),
        ).alias(name)
        for name, bit in rules
    ])
    return row.select(F.inline(F.array(*[F.col(name) for name, _ in rules])))


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs``, all their columns unchanged, that a policy keeps."""
    name = "_measured"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, measures("text")).where(passes(failure_bits(name), policy)).drop(name)
