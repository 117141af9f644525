"""Document quality from the text and from where it was found.

A classifier gives each document a chance to be good. Those chances are
pooled per site and per path below it by empirical Bayes: a site with few
documents is drawn towards the mean of all sites, and a path towards its site.
The posterior weighs the document's own evidence by the odds of its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import join_measured, stored

#: Labelled documents to learn from, about.
SAMPLE = 20_000
#: Telling words kept, and documents of the rarer kind that must have one.
LEXICON, LEAST_DOCUMENTS = 5_000, 5
WORD = re.compile(r"\w+")
#: Byte classes: 0 other, 1 upper case, 2 lower case, 3 digit, 4 symbol.
CLASS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&|<>!{}[]\\^~"), 1):
    CLASS[list(_bytes)] = _kind


class Model(NamedTuple):
    """``lexicon`` maps telling words to their log odds of a bad document."""

    lexicon: dict[str, float]
    weights: np.ndarray


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Constant, symbols, capitals, digits, repeats of words and lines, and telling words."""
    words = WORD.findall(text.lower())
    kinds = np.bincount(CLASS[np.frombuffer(text.encode(), np.uint8)], minlength=5)
    n, distinct, lines = max(len(words), 1), set(words), [x for x in text.split("\n") if x]
    odds = [lexicon[w] for w in distinct & lexicon.keys()] if lexicon else []
    return [
        1.0,
        min(kinds[4] / n, 1.0),
        kinds[1] / max(kinds[1] + kinds[2], 1),
        kinds[3] / max(len(text), 1),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(pairwise(words))) / n if len(words) > 1 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1),
        min(sum(odds) / 10, 3.0),
    ]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learns from ``text`` and the boolean ``good`` of ``labels``, for about ``sample`` documents.

    Half of them give the telling words and the other half their weight. None
    if not both kinds of label occur in each half.
    """
    known = stored(labels.where("doc_id is not null and good is not null").select("doc_id", "good"), "known_labels")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < min(1.0, sample / max(known.count(), 1)))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    texts = join_measured(documents.where("text is not null").select("doc_id", "text"), stored(chosen, "chosen_labels"), ["doc_id"])
    texts = stored(texts.select("text", "good", half.alias("half")), "training_texts")

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [list(set(WORD.findall(t.lower()))) for t in batch["text"]]
            yield pd.DataFrame({"good": batch["good"], "word": words}).explode("word").dropna()

    seen = texts.where("half = 0")
    sizes = {r["good"]: r["count"] for r in seen.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return None
    words = seen.select("text", "good").mapInPandas(distinct_words, "good boolean, word string")
    counts = words.groupBy("word").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    odds = F.log((F.col("bad") + 0.5) / sizes[False]) - F.log((F.col("good") + 0.5) / sizes[True])
    telling = counts.where(F.col("bad") >= LEAST_DOCUMENTS).withColumn("odds", odds).where("odds > 2")
    top = telling.orderBy(F.desc(F.col("odds") * F.col("bad")), "word").limit(LEXICON)
    lexicon = {r["word"]: r["odds"] for r in top.collect()}

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "x": [features(t, lexicon) for t in batch["text"]]})

    rows = texts.where("half = 1").select("text", "good").mapInPandas(measured, "good boolean, x array<double>").toPandas()
    if rows["good"].nunique() < 2:
        return None
    return Model(lexicon, _logistic(np.stack(rows["x"]), rows["good"].to_numpy(float)))


def evidence(documents: DataFrame, model: Model | None, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``evidence``, the text's own log odds to be good."""

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([features(t or "", model.lexicon) for t in batch["text"]]).reshape(len(batch), -1)
            yield batch[["doc_id", "host", "path"]].assign(evidence=np.clip(x @ model.weights, -15, 15))

    rows = documents.select(
        "doc_id", "text", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path")
    )
    if model is None:
        return rows.select("doc_id", "host", "path", F.lit(15.0).alias("evidence"))
    schema = "doc_id long, host string, path string, evidence double"
    # Ids go through Python as text, which keeps large ones exact beside nulls.
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    return rows.mapInPandas(judged, schema.replace("doc_id long", "doc_id string")).withColumn("doc_id", F.col("doc_id").cast("long"))


def _strength(groups: DataFrame, mean: str) -> float:
    """How many documents the prior of a group's mean counts for, by the method of moments."""
    share = F.col("good") / F.col("n")
    spread, noise = groups.agg(
        F.sum(F.col("n") * (share - F.col(mean)) ** 2) / F.sum("n"),
        F.sum(F.col(mean) * (1 - F.col(mean))) / F.sum("n"),
    ).first()
    between = max((spread or 0.0) - (noise or 0.0), 1e-6)
    return min(max((noise or 0.0) / between, 1.0) * 10, 1e6)


def judge(documents: DataFrame, model: Model | None, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id``, ``evidence``, ``path_prior`` and ``quality``, the posterior chance to be good.

    Every row gets one result, repeated ones too. A null text counts as empty,
    null hosts and paths form groups of their own, and without a model each
    document is good.
    """
    rows = stored(evidence(documents, model, host, path), "quality_evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(rows.groupBy("host", "path").agg(F.sum(chance).alias("good"), F.count("*").alias("n")), "quality_paths")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = min(max((total["good"] or 0) / (total["n"] or 1), 1e-4), 1 - 1e-4)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("mean", F.lit(mean))
    k = _strength(hosts, "mean")
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + k * mean) / (F.col("n") + k)).alias("host_mean"))
    below = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    k = _strength(below, "host_mean")
    prior = (F.col("good") + k * F.col("host_mean")) / (F.col("n") + k)
    priors = stored(below.select(F.col("host").alias("h"), F.col("path").alias("p"), prior.alias("path_prior")), "quality_priors")
    joined = join_measured(rows, priors, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
    odds = F.col("evidence") + F.log(F.col("path_prior") / (1 - F.col("path_prior"))) - F.log(F.lit(mean / (1 - mean)))
    return joined.select("doc_id", "evidence", "path_prior", (1 / (1 + F.exp(-odds))).alias("quality"))
