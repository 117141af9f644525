"""Removal of lines that many sites share.

Lines on a single site never leave the first aggregation. For the others a
HyperLogLog sketch per line, merged from all tasks, estimates the number of
sites; only lines whose estimate is near the threshold are counted exactly.
A widespread line stays in the first document that has it, so no content is
lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import join_measured, stored

#: Plain copies of a document seldom reach so many sites. Boilerplate does, even if one site holds most of its copies.
MIN_SITES = 5
SKETCH_BITS = 10
#: Relative error within which an estimate is not trusted: over four standard errors at SKETCH_BITS.
MARGIN = 0.15


def line_key(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _lines(documents: DataFrame, site: str) -> DataFrame:
    lines = documents.select("doc_id", F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.select("doc_id", "site", "at", line_key(F.col("line")).alias("key")).where(F.col("key").isNotNull())


def widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``key`` of the lines on at least ``min_sites`` distinct sites, with the ``first`` document that has it.

    A null site is no site. Fewer than two sites are never widespread.
    """
    lines = _lines(documents, site)
    shared = lines.groupBy("key").agg(F.min("site").alias("a"), F.max("site").alias("b"), F.min("doc_id").alias("first"))
    shared = stored(shared.where("a < b").select("key", "first"), "shared_lines")
    on_sites = join_measured(lines.where("site is not null"), shared, ["key"])
    # One row per line and site, so that a frequent line is counted in every task before it is sent.
    sites = stored(on_sites.select("key", "site", "first").distinct(), "line_sites")
    sketches = sites.groupBy("key", "first").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("about"))
    judged = stored(sketches.where(F.col("about") >= min_sites * (1 - MARGIN)), "line_spread")
    sure = F.col("about") > min_sites * (1 + MARGIN)
    exact = join_measured(sites, judged.where(~sure).select("key"), ["key"])
    exact = exact.groupBy("key", "first").agg(F.count_distinct("site").alias("n")).where(F.col("n") >= max(min_sites, 2))
    return judged.where(sure).select("key", "first").unionByName(exact.select("key", "first"))


def remove_widespread(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """All rows and columns of ``documents``, with ``text`` free of widespread lines.

    Each such line stays in the document with the smallest id that has it.
    Null, empty and blank texts stay as they are, as do all lines of rows
    without ``doc_id``. Lines that repeat inside one document count once.
    """
    known = documents.where("doc_id is not null and text is not null")
    found = stored(widespread_lines(known, site, min_sites), "widespread_lines")
    lines = _lines(known.withColumn("__site", F.lit(None).cast("string")), "__site")
    repeats = join_measured(lines, found, ["key"]).where(F.col("doc_id") != F.col("first"))
    removed = repeats.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("at").alias("__removed"))
    removed = stored(removed, "removed_lines")
    joined = join_measured(documents, removed, documents["doc_id"] == removed["__doc"], "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns])
