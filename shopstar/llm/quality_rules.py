"""Document quality rules: a threshold table compiled into one projection.

Every measure is a built-in column expression over the whole text, so the
filter runs inside the scan's stage without a shuffle and without user
functions. A rule keeps documents whose measure lies between two bounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters tab to carriage return.
BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "be", "for", "have", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une",
    "al", "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """Keeps documents with ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", 50, 1_000_000),
    Rule("word_length", "mean_word_chars", 2, 20),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.3),
    Rule("repeated_words", "repeated_word_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more.

    Keys of window hash and position are sorted, so equal windows are
    neighbours; neighbours count as equal only if their words are.
    """
    def keyed(codes: Column) -> Column:
        def key(code: Column, i: Column) -> Column:
            window = code.bitwiseXOR(F.shiftleft(F.get(codes, i + 1), 1)).bitwiseXOR(F.shiftleft(F.get(codes, i + 2), 2))
            return F.struct(F.coalesce(window, F.lit(0).cast("long")).alias("hash"), i.alias("at"))

        return F.sort_array(F.slice(F.transform(codes, key), 1, F.greatest(F.size(codes) - 2, F.lit(0))))

    def words_at(key: Column) -> Column:
        return F.slice(words, key["at"] + 1, 3)

    def starts(keys: Column) -> Column:
        def like_next(key: Column, i: Column) -> Column:
            after = F.get(keys, i + 1)
            return (key["hash"] == after["hash"]) & (words_at(key) == words_at(after))

        pairs = F.transform(
            F.filter(F.transform(keys, lambda k, i: F.when(like_next(k, i), i)), lambda i: i.isNotNull()),
            lambda i: F.array(F.get(keys, i)["at"], F.get(keys, i + 1)["at"]),
        )
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next repeated window, three at most.
        added = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    # A lambda's argument is evaluated once, however often its body names it.
    result = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    for step in (keyed, starts, covered):
        result = F.transform(result, step)
    return F.get(result, 0)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every document; a null text has no words.

    Words are runs without white space. Repeated rows are measured each on
    their own, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = documents.select(
        "doc_id",
        F.array_remove(F.split(text, BREAKS), "").alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.size("words").cast("long")
    counts = parts.select(
        "doc_id",
        n.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counts.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
    )


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured row breaks, in table order."""

    def breaks(rule: Rule) -> Column:
        value, broken = F.col(rule.measure), F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        return F.when(broken, F.lit(rule.name))

    return F.array_compact(F.array(*[breaks(r) for r in rules]).cast("array<string>"))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every document with ``broken``, the rules it breaks."""
    return measure(documents).select("*", broken_rules(rules).alias("broken"))
