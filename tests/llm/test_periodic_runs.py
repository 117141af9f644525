import random

import numpy as np
import pandas as pd
import pytest

from shopstar.llm import periodic_runs


def all_runs(words, min_length=12):
    """Every period on its own, smallest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def repeating_words(rng):
    letters = rng.choice([1, 2, 3, 40])
    words = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(0, 50))]
    for _ in range(rng.randint(0, 4)):
        part = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 40))]
        words += (part * rng.randint(1, 5))[: rng.randint(1, 120)]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_every_period_tried(seed):
    rng = random.Random(seed)
    texts = [repeating_words(rng) for _ in range(60)]
    for words, runs in zip(texts, periodic_runs.find_in_lists(texts), strict=True):
        assert [(s, p, n) for s, n, p in runs.tolist()] == all_runs(words)


def test_a_misleading_fingerprint_is_noticed():
    # With base 1 the fingerprint forgets the order of words.
    words = [b"%d" % i for i in [1, 2, 3, 4, 5, 6, 7, 8, 2, 1, 4, 3, 6, 5, 8, 7] * 4]
    codes = pd.factorize(np.array(words, object))[0]
    longest = np.array([[len(words), len(words)]])
    assert periodic_runs._runs(codes, longest, 12, 1) is None
    assert all_runs(words) == [(s, p, n) for s, n, p in periodic_runs.find_in_lists([words])[0].tolist()]


def test_documents(spark):
    rows = [
        (1, "say it " * 8 + "once", "en"),
        (2, None, "en"),
        (3, "", None),
        (None, "a\x1cb   c", "x"),
        (1, "say it " * 8 + "once", "en"),
        (9_007_199_254_740_993, "x " * 30_000, "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(documents).collect()]
    said = (1, [(0, 16, 2)], "say it once")
    assert found == [
        said, (2, [], ""), (3, [], ""), (None, [], "a\x1cb   c"), said, (9_007_199_254_740_993, [(0, 30_000, 1)], "x"),
    ]
    assert periodic_runs.find_runs(documents.limit(0)).collect() == []
