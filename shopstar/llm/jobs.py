"""One function per job on the crawl's tables, ``job(spark, source_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
    url_rules,
)
from shopstar.llm.storage import stored

SITE_RULES = (
    url_rules.SiteRule("allow", "org/"),
    url_rules.SiteRule("block", "example.org/es/"),
    url_rules.SiteRule("block", "example.org/en/1"),
    url_rules.SiteRule("allow", "com/fr/"),
    url_rules.SiteRule("block", "com/de/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allows or blocks every page's url.

    A page shows the document whose id ends its url's path, and a document's
    quality label is its page's label.
    """
    pages, labels = _table(spark, source_dir, "pages"), _table(spark, source_dir, "labels")
    number = F.regexp_extract(url_rules.host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    shown = pages.select("url", F.nullif(number, F.lit("")).cast("long").alias("doc_id"))
    labelled = shown.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    return url_rules.judge(pages, url_rules.mine_rules(labelled), SITE_RULES)


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = language_id.fit(documents, ~held_out)
    return language_id.predict(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("broken") == 0)).alias("kept"), "broken",
    )


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, those in nested encodings included."""
    plain = F.filter("spans", lambda s: s["layer"] == "")

    def count(kind: str):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secret_scan.scan(_table(spark, source_dir, "documents")).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def pack_documents(spark: SparkSession, source_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    pieces = packing.tokenize(_table(spark, source_dir, "documents") if documents is None else documents)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(digests, "pieces"))


def remove_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that sources share."""
    return line_dedup.remove_widespread(_table(spark, source_dir, "documents"))


#: Documents below this chance to be good are rejected.
LEAST_QUALITY = 0.5


def classify_quality(spark: SparkSession, source_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Every document's chance to be good, learned from the labels, and whether it is kept.

    A document is good if its quality label is 1 and it isn't toxic.
    """
    all_documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    model = quality_classifier.fit(all_documents, labels.select("doc_id", good.alias("good")))
    judged = quality_classifier.judge(all_documents if documents is None else documents, model)
    return judged.withColumn("kept", F.col("quality") >= LEAST_QUALITY)


#: Documents from this chance on count as toxic.
TOXIC_FROM = 0.3


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance to be toxic, learned from three quarters of the labels."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit(documents, labels, ~held_out)
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark questions that documents hold."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def join_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.link(_table(spark, source_dir, "documents"))
