"""Finds benchmark questions in documents, re-parameterised ones included.

Texts become templates: numbers, units and names give way to typed
placeholders. Every window of template words of the documents is looked up by
hash among those of the benchmark, so a shared run of WINDOW words is always
found; where there is little but placeholders, as in a table of numbers, the
values themselves are looked up. Each candidate is then laid over its question word by word; in each copy
placeholders must stand for the same values throughout, as they do when a
question is asked again with other ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import join_measured, stored

WINDOW = 6
#: Share of a question's words that a document must hold.
MIN_COVERAGE = 0.6
#: Placeholders, from the private use area so that they meet no word.
NAME, NUMBER, UNIT = "", "", ""
#: Signs and spaces: ASCII, Latin-1, then general and East Asian punctuation.
SEPARATORS = r"""[ \t\n\r\f\x0b!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~\xa0¡§«°·»¿\u2000-\u206f\u3000-\u303f]+"""
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|ms|min|h|kb|mb|gb|tb|w|kw|v|a|hz|c|f|k|eur|usd|gbp|percent|inches|feet|miles|pounds|ounces|euros|dollars|cents|seconds|minutes|hours|days|weeks|months|years"


def template_words(text: Column) -> Column:
    """Lower-cased words, with placeholders for numbers, the units after them, and names.

    A name is a capitalised word that does not begin a sentence.
    """
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;:] .)\p{Ll}+(?!\p{L})", NAME)
    numbered = F.regexp_replace(named, r"\p{N}+", f" {NUMBER} ")
    return _words(F.regexp_replace(numbered, rf"{NUMBER}[\s%]+(?i:{UNITS})(?![\p{{L}}\p{{N}}])", f"{NUMBER} {UNIT} "))


def plain_words(text: Column) -> Column:
    """The words that :func:`template_words` stands for, one for one."""
    return _words(F.regexp_replace(text, r"(\p{N}+)", " $1 "))


def _words(text: Column) -> Column:
    # A text that begins or ends with a separator has an empty word there.
    return F.split(F.lower(text), SEPARATORS)


def _windows(texts: DataFrame, key: str, words: str, plain: str) -> DataFrame:
    """``key``, ``hash`` and start ``at`` of every window of ``words``.

    A window with less than two different words beside its placeholders says
    nothing, as those of a table of numbers, and is told by its ``plain`` words.
    """
    last = F.size(words) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    window = [F.get(words, F.col("at") + i) for i in range(WINDOW)]
    real = [F.when(~w.isin(NAME, NUMBER, UNIT), w) for w in window]
    telling = F.greatest(*real) != F.least(*real)
    values = F.xxhash64(*[F.get(plain, F.col("at") + i) for i in range(WINDOW)])
    placed = texts.select(key, words, plain, F.explode(starts).alias("at"))
    return placed.select(key, F.when(telling, F.xxhash64(*window)).otherwise(values).alias("hash"), "at")


def _laid_over() -> Column:
    """For each word of the question, null unless the document has it in that place of ``words``.

    A placeholder between words that differ meets others by chance, so its value tells nothing.
    """

    def met(i: Column) -> Column:
        return F.coalesce(F.get("asked", i) == F.get("words", i - F.col("missing")), F.lit(False))

    def value(word: Column, i: Column) -> Column:
        tells = word.isin(NAME, NUMBER, UNIT) & (met(i - 1) | met(i + 1))
        return F.struct(
            F.when(tells, word).alias("word"),
            F.when(tells, F.get("asked_plain", i)).alias("a"),
            F.when(tells, F.get("plain", i - F.col("missing"))).alias("b"),
        )

    return F.transform("asked", lambda word, i: F.when(met(i), value(word, i)))


def _values(copy: Column) -> Column:
    return F.array_distinct(F.filter(copy, lambda m: m["word"].isNotNull()))


def _one_each(copy: Column) -> Column:
    """Whether each value of the question has one counterpart."""
    values = _values(copy)
    return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: F.struct(v["word"], v["a"]))))


def _completed(place: Column, places: Column) -> Column:
    """The copy at ``place`` with the words it lacks taken from the nearest places whose values agree.

    Words lost or added in between move the rest of a question, so its parts lie at several places.
    """
    by_distance = F.array_sort(
        F.transform(places, lambda p: F.struct(F.abs(p["at"] - place["at"]).alias("far"), p["at"].alias("at"), p["copy"].alias("copy")))
    )

    def add(copy: Column, other: Column) -> Column:
        both = F.zip_with(copy, other["copy"], lambda x, y: F.coalesce(x, y))
        return F.when(_one_each(both), both).otherwise(copy)

    return F.aggregate(by_distance, place["copy"], add)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``changed_values`` of each question found in a document.

    A question counts as found if a document holds a copy with ``min_coverage``
    of its words in place, in which each value of the question has one
    counterpart. The fullest copy is reported, an unchanged one first. Null
    texts and ids hold nothing, questions shorter than WINDOW words are too
    short to tell, and repeated rows report once. Other columns are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    # Without separators at its ends a question has no empty words.
    text = F.regexp_replace("text", f"^{SEPARATORS}|{SEPARATORS}$", "")
    items = items.select("item_id", template_words(text).alias("asked"), plain_words(text).alias("asked_plain"))
    items = stored(items, "benchmark_templates")
    # The window's start in each question; questions that share a window stay together.
    asked = _windows(items, "item_id", "asked", "asked_plain").withColumnRenamed("at", "item_at")
    asked = stored(asked.join(items.select("item_id", F.size("asked").alias("n")), "item_id"), "benchmark_windows")
    known = documents.where("doc_id is not null and text is not null")
    words = known.select("doc_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain"))
    hits = join_measured(_windows(words, "doc_id", "words", "plain"), asked, ["hash"])
    places = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at"), "n").distinct()
    places = stored(places, "benchmark_places")
    texts = join_measured(known.select("doc_id", "text"), stored(places.select("doc_id").distinct(), "benchmark_documents"), ["doc_id"])
    texts = texts.select("doc_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain"))
    # Each place takes along its own stretch of the document; words before the document's first are missing.
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "at", "n")).alias("places"))

    def stretch(place: Column) -> Column:
        missing = F.greatest(-place["at"], F.lit(0))
        start, size = place["at"] + missing + 1, F.greatest(place["n"] - missing, F.lit(0))
        parts = [F.slice(c, start, size).alias(c) for c in ("words", "plain")]
        return F.struct(place["item_id"].alias("item_id"), place["at"].alias("at"), place["n"].alias("n"), missing.alias("missing"), *parts)

    cut = texts.join(by_document, "doc_id").select("doc_id", F.inline(F.transform("places", stretch)))
    place = F.struct("at", _laid_over().alias("copy")).alias("place")
    # Places are compared with those nearby only: a question's own length is one cell, and its neighbours are next to it.
    cell = F.floor(F.col("at") / F.col("n"))
    near = F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    laid = cut.join(items, "item_id").select("doc_id", "item_id", "n", "at", place).select("doc_id", "item_id", "n", "place", near)
    # A document can ask a question several times with different values: each copy is judged on its own.
    whole = laid.groupBy("doc_id", "item_id", "n", "cell").agg(F.collect_set("place").alias("places"))
    agreeing = F.filter("places", lambda p: (F.floor(p["at"] / F.col("n")) == F.col("cell")) & _one_each(p["copy"]))
    copies = whole.select("doc_id", "item_id", F.explode(F.transform(agreeing, lambda p: _completed(p, F.col("places")))).alias("copy"))
    held = F.size(F.filter("copy", lambda m: m.isNotNull())) / F.size("copy")
    same = ~F.exists(_values(F.col("copy")), lambda v: v["a"] != v["b"])
    judged = copies.select("doc_id", "item_id", F.struct(held.alias("coverage"), same.alias("same")).alias("found"))
    best = judged.where(F.col("found.coverage") >= min_coverage).groupBy("doc_id", "item_id").agg(F.max("found").alias("found"))
    return best.select("doc_id", "item_id", "found.coverage", (~F.col("found.same")).alias("changed_values"))
