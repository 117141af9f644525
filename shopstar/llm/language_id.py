"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, over
hashed byte n-grams, tells which half of the languages a text resembles; the
language whose codeword costs the least loss over all bits wins, so single
wrong bits are outvoted. A near tie is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import map_texts

BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Training documents per language.
SAMPLE = 2_000
BLOCK = 1 << 20  #: bytes hashed at a time
COLUMNS = "lang_pred string, score double, ambiguous boolean"


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's two- to four-byte n-grams per hash bucket."""
    data = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data) - 1, BLOCK):
        b = data[at : at + BLOCK + 3].astype(np.uint32)
        code = b
        for n in range(1, 4):
            code = (code[:-1] << np.uint32(8)) + b[n:] if n < 3 else code[:-1] * np.uint32(31) + b[n:]
            own = code[:BLOCK]  # the next block counts those that start in it
            bucket = (own * np.uint32(2_654_435_761) + np.uint32(n * 40_503)) >> np.uint32(17)
            counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, one per row.

    Up to six languages get every way to split them in two; more get random
    splits, the best separated of several draws.
    """
    if n <= 6:
        splits = [[1 if (k >> i) & 1 else -1 for i in range(n)] for k in range(1, 1 << (n - 1))]
        return np.array(splits, float).reshape(-1, n).T if splits else np.ones((n, 0))
    draws, best = np.random.default_rng(n), (-1, None)
    for _ in range(100):
        code = draws.choice([-1.0, 1.0], size=(n, 8 * int(np.ceil(np.log2(n)))))
        alike = code @ code.T - np.eye(n) * code.shape[1] * 2
        separation = code.shape[1] - alike.max()
        if separation > best[0]:
            best = (separation, code)
    return best[1]


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  #: a codeword per language
    weights: np.ndarray  #: per bucket and bit
    trust: np.ndarray  #: per bit, how well it separates the training texts


def fit(documents: DataFrame, usable: Column, sample: int = SAMPLE) -> Model:
    """Learns from ``text`` and ``lang`` of the usable rows, at most about
    ``sample`` rows per language, chosen by a hash of their id."""
    known = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.ones((0, 0)), np.zeros((BUCKETS, 0)), np.ones(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003

    def profile(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS)
        for text in rows["text"]:
            counts = gram_counts(text)
            total += counts / counts.sum()
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "profile": [total / len(rows)]})

    chosen = known.select("lang", "text").where(draw < share[F.col("lang")])
    rows = {r["lang"]: r["profile"] for r in chosen.groupBy("lang").applyInPandas(profile, "lang string, profile array<double>").collect()}
    languages = sorted(rows)
    profiles, code = np.array([rows[x] for x in languages]), codewords(len(languages))
    floor = 0.1 / BUCKETS
    sides = [[profiles[code[:, bit] == side].mean(0) + floor for side in (1, -1)] for bit in range(code.shape[1])]
    weights = np.array([np.log(a / b) for a, b in sides]).reshape(-1, BUCKETS).T
    margins = (profiles @ weights) * code
    return Model(languages, code, weights, margins.min(0) if code.size else np.ones(0))


def decide(counts: np.ndarray, model: Model) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether the runner-up is close."""
    if len(model.languages) < 2:
        return (model.languages or [UNDETERMINED])[0], float(len(model.languages)), False
    trust = np.maximum(model.trust, 1e-6)
    bits = counts @ model.weights / max(counts.sum(), 1) / trust
    loss = (np.logaddexp(0, -4 * model.code * bits) * trust).sum(1) / trust.sum()
    order = np.argsort(loss, kind="stable")
    likelihood = np.exp(-4 * (loss - loss.min()))
    score = likelihood[order[0]] / likelihood.sum()
    return model.languages[order[0]], float(score), bool(likelihood[order[1]] > 0.5)


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every document.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language. Repeated rows
    are judged each on their own, and other columns are ignored.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                decide(gram_counts(t), model) if t and _has_letter(t) else (UNDETERMINED, 0.0, False)
                for t in batch["text"]
            ]
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])
            yield found.assign(doc_id=batch["doc_id"].array)

    return map_texts(documents, judged, COLUMNS)
