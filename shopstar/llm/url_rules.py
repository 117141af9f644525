"""URL filtering by mined association rules.

FP-growth finds the combinations of URL tokens that go with good or bad
labels. Rules below the support bound, or hardly surer than the labels' usual
shares, are pruned, and so is a rule that a shorter one already implies. URLs look their rules up in an
inverted index: each rule is filed under its rarest token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
GOOD, BAD = "label=good", "label=bad"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SiteRule:
    """A hand-written verdict for a host with its subdomains, below a path."""

    verdict: str
    rule: str  #: host and path, such as ``example.org/en/``

    def fits(self, host: Column, path: Column) -> Column:
        site, _, below = self.rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{below}")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or one without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def url_tokens(url: Column) -> Column:
    """Distinct tokens: each host suffix, word of a hyphenated host, path word and query key.

    Numbers are left out, since they name single pages.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parts = F.split(host, r"\.")
    suffixes = F.transform(parts, lambda _, i: F.concat(F.lit("site="), F.array_join(F.slice(parts, i + 1, F.size(parts)), ".")))
    named = [suffixes]
    for name, text, cut in (("host", F.regexp_extract(host, r"([^.]+-[^.]+)", 1), "-"), ("path", path, r"[/._-]"), ("query", query, "=[^&]*&?")):
        words = F.filter(F.split(text, cut), lambda w: (w != "") & ~w.rlike(r"^\d+$"))
        named.append(F.transform(words, lambda w, name=name: F.concat(F.lit(f"{name}="), F.lower(w))))
    return F.array_sort(F.array_distinct(F.coalesce(F.concat(*named), F.array().cast("array<string>"))))


def _one_for_all(items: DataFrame) -> DataFrame:
    """``items`` with one token for all that occur in the same rows: the longest site, if there is one.

    Each combination of them would be mined otherwise, and they say the same.
    Sets of rows are told by their sizes and by sums of two hashes of their
    numbers. Labels stay as they are.
    """
    rows = items.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "url_rows")
    hashes = [F.sum(F.xxhash64("row", F.lit(k)).cast("decimal(38,0)")).alias(f"h{k}") for k in (1, 2)]
    tokens = rows.select("row", F.explode("items").alias("token"))
    where = tokens.groupBy("token").agg(F.count("*").alias("n"), *hashes)
    clearest = F.max_by("token", F.struct(F.col("token").startswith("site="), F.length("token"), "token"))
    label = F.when(F.col("token").isin(GOOD, BAD), F.col("token"))
    first = stored(where.groupBy(label, "n", "h1", "h2").agg(clearest.alias("token")).select("token"), "url_tokens")
    return tokens.join(first, "token").groupBy("row").agg(F.collect_set("token").alias("items")).select("items")


def mine_rules(urls: DataFrame, min_support: float = 0.002, min_rows: int = 30, min_gain: float = 0.5) -> DataFrame:
    """Rules ``tokens``, ``anchor``, ``good``, ``confidence``, ``gain`` and ``support`` from ``url`` and boolean ``good``.

    A rule needs ``min_support`` of the rows and at least ``min_rows``. Its
    ``gain`` is how far its confidence goes from the label's share of all rows
    (0) towards certainty (1); it needs ``min_gain``, so a rule says something
    however one-sided the labels are. Of tokens that always occur together one
    stands for all. Rows with a null in either column teach nothing; no rows
    give no rules.
    """
    known = urls.where(F.col("url").isNotNull() & F.col("good").isNotNull())
    labelled = stored(known.select(url_tokens(F.col("url")).alias("items"), "good"), "url_items")
    n, n_good = labelled.agg(F.count("*"), F.count_if("good")).first()
    share = n_good / max(n, 1)
    usual = F.when(F.col("good"), share).otherwise(1 - share)
    label = F.when(F.col("good"), GOOD).otherwise(BAD)
    items = _one_for_all(labelled.select(F.array_append("items", label).alias("items")))
    items = stored(items, "url_items")
    support = min(1.0, max(min_support, min_rows / max(n, 1)))
    least = min(share, 1 - share) * (1 - min_gain) + min_gain
    model = FPGrowth(minSupport=support, minConfidence=least).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].isin(GOOD, BAD))
    rules = rules.where(~F.arrays_overlap("antecedent", F.array(F.lit(GOOD), F.lit(BAD)))).select(
        F.array_sort("antecedent").alias("tokens"), (F.col("consequent")[0] == GOOD).alias("good"), "confidence", "support"
    )
    rules = rules.withColumn("gain", (F.col("confidence") - usual) / F.nullif(1 - usual, F.lit(0.0))).where(F.col("gain") >= min_gain)
    rules = stored(rules, "url_rules")
    # A rule is implied by the one that leaves out a token if that one is as sure.
    shorter = rules.select(F.col("tokens").alias("less"), "good", F.col("confidence").alias("as_sure"))
    one_less = rules.where(F.size("tokens") > 1).withColumn("left_out", F.explode("tokens"))
    one_less = one_less.withColumn("less", F.array_remove("tokens", F.col("left_out")))
    implied = one_less.join(shorter, ["less", "good"]).where("as_sure >= confidence").select("tokens", "good").distinct()
    frequency = items.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    anchors = (
        rules.join(implied, ["tokens", "good"], "left_anti")
        .withColumn("token", F.explode("tokens"))
        .join(frequency, "token")
        .groupBy("tokens", "good", "confidence", "gain", "support")
        .agg(F.min_by("token", F.struct("n", "token")).alias("anchor"))
    )
    return stored(anchors, "url_index")


def judge(pages: DataFrame, mined: DataFrame, site_rules: tuple[SiteRule, ...] = ()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` of every page.

    The longest site rule that fits decides. Without one the surest mined rule
    does, the better supported of two equally sure ones, and a page that no
    rule matches is allowed. A null url has no tokens. Repeated rows are each
    judged, and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    by_length = sorted(site_rules, key=lambda r: len(r.rule), reverse=True)
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens(F.col("url")).alias("has"))
    urls = urls.withColumn("site", F.coalesce(*fitting, none)).withColumn("key", F.array_join("has", " "))
    # Pages of one make share their tokens, so rules are matched once per distinct set.
    kinds = urls.select("key", "has").distinct()
    surest = F.struct("gain", "support", "confidence", F.negate(F.size("tokens")).alias("size"), "good", "tokens")
    matched = (
        kinds.withColumn("anchor", F.explode("has"))
        .join(mined, "anchor")
        .where(F.size(F.array_except("tokens", "has")) == 0)
        .groupBy("key")
        .agg(F.max(surest).alias("best"))
    )
    mined_verdict = F.when(F.col("best.good") | F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    return urls.join(matched, "key", "left").select(
        "page_id",
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", mined_verdict).alias("verdict"),
        F.when(F.col("site").isNull(), F.col("best.tokens")).alias("mined_rule"),
        F.when(F.col("site").isNull(), F.col("best.confidence")).alias("confidence"),
    )
