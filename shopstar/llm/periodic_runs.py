"""Periodic runs of words: stretches that repeat the same words over and over.

Every completed block of 2^k words keeps a catcher, which waits for the same
words to come again between two and four blocks later. Each appended word
completes one more candidate for the two catchers that are live at its
distance, told by fingerprints of the last 2^k words. A hit is extended to both
sides as far as the words agree at that distance: if this makes a square, it is
part of a run, and the squares of one run merge. Squares of up to seven words a
half are found by comparing each word with the one so many places before.

The catchers of one size advance over a whole batch of texts at once, so a
text's words take a few array operations for each block size up to a quarter
of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import map_texts

MIN_LENGTH = 12
#: Periods below twice this are compared word by word; the first catchers hold so many words.
FIRST_BLOCK = 4
PRIME = (1 << 31) - 1
#: Texts are searched together up to so many words; a longer text is searched alone.
WORDS_AT_ONCE = 500_000
RUN = "starts array<long>, lengths array<long>, periods array<long>"


def _powers(base: int, n: int) -> np.ndarray:
    out, done = np.ones(n, np.int64), 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * pow(base, done, PRIME) % PRIME
        done += more
    return out


class Fingerprints:
    """Numbers that agree for stretches of equal words, of any length."""

    def __init__(self, words: np.ndarray, base: int):
        self.size = len(words)
        weighted = (words + 1) % PRIME * _powers(base, self.size) % PRIME
        self.before = np.concatenate([[0], np.cumsum(weighted) % PRIME])
        self.unshift = _powers(pow(base, -1, PRIME), self.size + 1)

    def of(self, start, length: int) -> np.ndarray:
        return (self.before[start + length] - self.before[start]) % PRIME * self.unshift[start] % PRIME

    def every(self, length: int, size: int) -> np.ndarray:
        """Those of all stretches of ``length`` words among the first ``size`` words."""
        last = size - length + 1
        return (self.before[length : size + 1] - self.before[:last]) % PRIME * self.unshift[:last] % PRIME

    def agreeing(self, a: np.ndarray, b: np.ndarray, limit: int, backwards: bool = False) -> np.ndarray:
        """How many words agree from places ``a`` and ``b`` on, or before them; at least ``limit`` are looked at."""
        n, step = np.zeros(len(a), np.int64), limit
        while step:
            x, y = (a - n - step, b - n - step) if backwards else (a + n, b + n)
            inside = np.flatnonzero((x >= 0) & (y + step <= self.size))
            same = self.of(x[inside], step) == self.of(y[inside], step)
            n[inside[same]] += step
            step //= 2
        return n


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping stretches of one period as one."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    far = int(end.max(initial=0)) + 1
    reach = np.maximum.accumulate(period * far + end) - period * far
    first = np.ones(len(start), bool)
    first[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1])
    last = np.concatenate([np.flatnonzero(first)[1:] - 1, [len(start) - 1]]) if len(start) else np.array([], int)
    return start[first], reach[last], period[first]


def _catch(prints: Fingerprints, block: int, size: int, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches whose words come again ``period`` places later, for periods of two to four blocks.

    ``known[i]`` is the furthest end of the runs with periods up to ``block``
    that begin by word ``i``. Within such a run nothing new can begin.
    """
    ending = prints.every(block, size)
    caught = []
    for back in (2, 3):
        # The word at i meets the catcher of the block that begins ``back`` blocks before i's own.
        i = np.arange(back * block, len(ending))
        catcher = (i // block - back) * block
        hit = ending[i] == ending[catcher]
        i, catcher = i[hit], catcher[hit]
        new = known[catcher] < i + block
        caught.append((catcher[new], i[new]))
    s, i = (np.concatenate(part) for part in zip(*caught, strict=True))
    half = block // 2
    sure = prints.of(s, half) == prints.of(i, half)
    s, i = s[sure], i[sure]
    start = s - prints.agreeing(s, i, 4 * block, backwards=True)
    end = s + block + prints.agreeing(s + block, i + block, 4 * block)
    return _merged(start, end, i - s)


def _long_enough(longest: np.ndarray, least: int) -> int:
    """Where the texts of at least ``least`` words end; ``longest`` holds size and end of each text, longest first."""
    n = np.searchsorted(-longest[:, 0], -least, "right")
    return int(longest[n - 1, 1]) if n else 0


def _runs(words: np.ndarray, longest: np.ndarray, min_length: int, base: int) -> np.ndarray | None:
    """Rows of start, length and period; None if a fingerprint misled."""
    found = []

    def keep(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        length = end - start + period
        long = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([start[long], length[long], period[long]], 1))

    for period in range(1, min(2 * FIRST_BLOCK, len(words))):
        start, end = _stretches(words[period:] == words[:-period])
        keep(start, end, np.full(len(start), period))
    block, prints = FIRST_BLOCK, None
    while size := _long_enough(longest, 4 * block):
        prints = prints or Fingerprints(words[:size], base)
        known = np.zeros(size, np.int64)
        short = np.concatenate(found)
        short = short[(short[:, 2] <= block) & (short[:, 0] < size)]
        np.maximum.at(known, short[:, 0], short[:, 0] + short[:, 1])
        keep(*_catch(prints, block, size, np.maximum.accumulate(known)))
        for start, length, period in found[-1]:
            if not np.array_equal(words[start : start + length - period], words[start + period : start + length]):
                return None
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run of period q repeats with 2q, 3q and so on: the smallest counts.
    same = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[np.concatenate([[True], ~same])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_in_lists(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """For each list of words its runs as rows of start, length and period, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    joined = [word for k in order for word in texts[k]]
    if not joined:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    codes = pd.factorize(np.array(joined, object))[0].astype(np.int64)
    # A mark of its own after each text, so that no run goes on from one to the next.
    ends = np.cumsum(sizes[order])
    words = np.insert(codes, ends, len(joined) + np.arange(len(texts)))
    ends = ends + np.arange(1, len(texts) + 1)
    longest, base, runs = np.stack([sizes[order], ends], 1), 1_000_003, None
    while runs is None:
        runs, base = _runs(words, longest, min_length, base), base * 48_271 % PRIME
    text_of = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= np.concatenate([[0], ends])[text_of]
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    for nth, k in enumerate(order):
        out[k] = runs[cuts[nth] : cuts[nth + 1]]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that lie in a run after its first period."""
    if not len(runs):
        return b" ".join(words)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(cover) == 0))


def find_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    A run is a stretch of at least ``min_length`` words and two periods that no
    word next to it continues; ``runs`` holds ``start`` (the word's number from
    0), ``length`` and the smallest ``period``, by start and period.
    ``collapsed`` is the text with each run cut to its first period and words
    joined by one space. Words end at ASCII white space only. A null or empty
    text has no runs and collapses to an empty one. Repeated rows are each
    searched, and other columns are ignored.
    """

    def search(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        found = find_in_lists(texts, min_length)
        return pd.DataFrame(
            {
                "doc_id": ids,
                **{name: [r[:, c] for r in found] for c, name in enumerate(("starts", "lengths", "periods"))},
                "collapsed": [collapse(t, r).decode("utf-8", "surrogatepass") for t, r in zip(texts, found, strict=True)],
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids.append(doc)
                texts.append((text or "").encode("utf-8", "surrogatepass").split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield search(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield search(ids, texts)

    found = map_texts(documents, run, f"{RUN}, collapsed string")
    parts = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", parts.cast("array<struct<start:long,length:long,period:long>>").alias("runs"), "collapsed")
