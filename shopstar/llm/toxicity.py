"""Toxicity of texts, told by words and by what misspelt words have in common with them.

A word is the average of the vectors of its character n-grams, a window of a few
words the average of its words, and a linear softmax tells from it how likely
the window is toxic. Vectors and softmax are trained together, in numpy. A word
never seen before still has n-grams that were, so a misspelt insult lies near
the insult.

A text is as toxic as its worst window, so one insult in a long text counts in
full. Labels belong to whole texts: training begins with all windows of the
labelled texts and then goes on with the window of each text that speaks
loudest, which is the insult in a toxic text and the likeliest mistake in a
clean one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import map_texts, stored

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
#: Words in a window.
WINDOW = 3
BATCH = 1024
#: Signs around a word that are no part of it.
AROUND = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"


class Model(NamedTuple):
    """What each n-gram adds to a window's log odds, and those of no words at all."""

    weights: np.ndarray
    bias: float


class Windows(NamedTuple):
    """Words of several texts by number, and where windows and texts begin."""

    distinct: list[str]
    words: np.ndarray
    starts: np.ndarray  #: the first word of each window
    text_of: np.ndarray  #: the text of each window


def windows_of(texts: list[str | None]) -> Windows:
    numbers: dict[str, int] = {}
    # Text by text, so that the words of one text at a time are held.
    split = [np.array([numbers.setdefault(w, len(numbers)) for w in (text or "").lower().split()], np.int32) for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    counts = -(-sizes // WINDOW)
    text_of = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[text_of] + nth * WINDOW
    words = np.concatenate([*split, np.zeros(0, np.int32)])
    return Windows([word.strip(AROUND) or word for word in numbers], words, starts, text_of)


def grams_of(words: list[str], at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the words, marked at both ends, and each word's number of them."""
    parts = [_grams_of(words[at : at + at_once]) for at in range(0, len(words), at_once)]
    return tuple(np.concatenate(part) for part in zip(*parts, strict=True))


def _grams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(word) + 2 for word in words], np.int64)
    letters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = letters.astype(np.uint64)
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    left = np.cumsum(sizes)[word_of] - np.arange(len(letters))
    buckets, owners = [], []
    hashed = np.zeros(len(letters), np.uint64)
    for n in range(max(GRAMS)):
        hashed[: len(letters) - n] = hashed[: len(letters) - n] * np.uint64(1_000_003) + letters[n:] + np.uint64(1)
        if n + 1 in GRAMS:
            whole = np.flatnonzero(left > n)
            mixed = hashed[whole] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(47)).astype(np.int32))
            owners.append(word_of[whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.bincount(owner, minlength=len(words))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` values each, one after the other; no count is 0."""
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=0)


def log_odds(windows: Windows, model: Model, grams: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Those of every window."""
    if not len(windows.starts):
        return np.zeros(0)
    buckets, counts = grams or grams_of(windows.distinct)
    words = _sums(model.weights[buckets], counts) / counts
    sizes = np.diff(np.append(windows.starts, len(windows.words)))
    return _sums(words[windows.words], sizes) / sizes + model.bias


class Trainer:
    """Vectors of n-grams and a softmax over two classes, both moved by every batch (Adagrad)."""

    def __init__(self, windows: Windows, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS))
        self.softmax = self.random.uniform(-0.5, 0.5, (DIMENSIONS + 1, 2))
        self.moved = [np.full_like(self.vectors, 1e-4), np.full_like(self.softmax, 1e-4)]
        self.windows = windows
        self.sizes = np.diff(np.append(windows.starts, len(windows.words)))
        self.buckets, self.counts = grams_of(windows.distinct)
        self.first = np.cumsum(self.counts) - self.counts

    def model(self) -> Model:
        towards = self.softmax[:, 1] - self.softmax[:, 0]
        return Model((self.vectors @ towards[:-1]).astype("f4"), float(towards[-1]))

    @staticmethod
    def _members(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes`` consecutive numbers from each start."""
        return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)

    def _step(self, chosen: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        sizes = self.sizes[chosen]
        words = self.windows.words[self._members(self.windows.starts[chosen], sizes)]
        counts = self.counts[words]
        grams = self.buckets[self._members(self.first[words], counts)]
        seen = _sums(_sums(self.vectors[grams], counts) / counts[:, None], sizes) / sizes[:, None]
        seen = np.column_stack([seen, np.ones(len(seen))])
        scores = np.exp(seen @ self.softmax - (seen @ self.softmax).max(1, keepdims=True))
        wrong = scores / scores.sum(1, keepdims=True) - np.column_stack([1 - toxic, toxic])
        share = np.repeat(wrong @ self.softmax[:-1].T / sizes[:, None], sizes, axis=0) / counts[:, None]
        share = np.repeat(share, counts, axis=0)
        used, at = np.unique(grams, return_inverse=True)
        change = np.column_stack([np.bincount(at, share[:, d], len(used)) for d in range(DIMENSIONS)])
        for values, moved, rows, by in (
            (self.vectors, self.moved[0], used, change),
            (self.softmax, self.moved[1], slice(None), seen.T @ wrong / len(chosen)),
        ):
            moved[rows] += by**2
            values[rows] -= rate * by / np.sqrt(moved[rows])

    def train(self, chosen: np.ndarray, toxic: np.ndarray, epochs: int, rate: float = 0.1) -> None:
        """Both classes count the same: the rarer one is repeated."""
        bad, good = np.flatnonzero(toxic), np.flatnonzero(~toxic)
        half = max(len(bad), len(good))
        for _ in range(epochs):
            drawn = np.concatenate([self.random.permutation(np.resize(side, half)) for side in (bad, good)])
            drawn = self.random.permutation(drawn)
            for at in range(0, len(drawn), BATCH):
                part = drawn[at : at + BATCH]
                self._step(chosen[part], toxic[part].astype(float), rate)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, most_windows: int = 30_000) -> Model:
    """A model of labelled texts. Without texts of both classes no text is toxic."""
    windows = windows_of(texts)
    label = np.asarray(toxic, bool)[windows.text_of]
    if label.all() or not label.any():
        return Model(np.zeros(BUCKETS, "f4"), -20.0)
    trainer = Trainer(windows)
    every = trainer.random.permutation(len(label))
    some = np.concatenate([every[label[every]][:most_windows], every[~label[every]][:most_windows]])
    trainer.train(some, label[some], epochs=2)
    for _ in range(rounds):
        odds = log_odds(windows, trainer.model(), (trainer.buckets, trainer.counts))
        order = np.lexsort((-odds, windows.text_of))
        loudest = order[np.unique(windows.text_of[order], return_index=True)[1]]
        clean = trainer.random.permutation(np.flatnonzero(~label))[: len(loudest)]
        chosen = np.concatenate([loudest, clean])
        trainer.train(chosen, label[chosen], epochs=3)
    return trainer.model()


def fit(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, most_texts: int = 2_000, most_chars: int = 20_000
) -> Model:
    """Learns from ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels`` with the same ``doc_id``.

    ``learn`` is a condition on ``doc_id``. Of each class at most ``most_texts``
    texts of up to ``most_chars`` characters are learned from, drawn by a hash
    of their ids. Null texts, ids and labels teach nothing.
    """
    known = labels.where("toxic in (0, 1)").where(F.lit(True) if learn is None else learn).select("doc_id", "toxic")
    short = documents.where(F.length("text") <= most_chars)
    # Ids are drawn first, so that only the drawn texts leave their place.
    labelled = known.join(short.select("doc_id"), "doc_id").distinct().withColumn("draw", F.xxhash64("doc_id"))
    drawn = [labelled.where(F.col("toxic") == c).orderBy("draw", "doc_id").limit(most_texts) for c in (0, 1)]
    drawn = stored(drawn[0].unionByName(drawn[1]), "toxicity_sample")
    rows = short.join(F.broadcast(drawn), "doc_id").orderBy("draw", "text").select("text", "toxic").limit(2 * most_texts).collect()
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], bool))


def score_texts(texts: list[str | None], model: Model) -> np.ndarray:
    """The chance of each text to be toxic, that of its worst window."""
    windows = windows_of(texts)
    worst = np.full(len(texts), model.bias)
    held = np.unique(windows.text_of)
    worst[held] = -np.inf
    np.maximum.at(worst, windows.text_of, log_odds(windows, model))
    return 1 / (1 + np.exp(-worst))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text.

    A null, empty or blank text has the score of no words. Repeated rows are
    each scored, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": score_texts(list(part["text"]), model)})

    return map_texts(documents, run, "score double")
