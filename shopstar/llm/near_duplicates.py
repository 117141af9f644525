"""Similarity join of documents on the Jaccard similarity of their five-word shingles.

Texts with equal shingles are joined first and go on as one. MinHash bands find
the candidates: texts that agree in all minima of a band meet. All bands have
one length, the longest up to LONGEST at which a pair at the threshold meets in
some band with the target probability; the code calls a band a tree's prefix. The
families of texts that meet, directly or through others, are then compared
exactly; a large family is split in blocks, and each pair of blocks is a task
of bounded size that returns counts and not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.graph import components
from shopstar.llm.storage import join_measured, stored

WORDS, THRESHOLD = 5, 0.8
TREES, LONGEST, RECALL = 20, 10, 0.999
#: Most shingles and texts in a block of a family.
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 1_500

_BLOCK = 1 << 20  #: bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[1, np.full(_BLOCK, _BASE, np.uint64)].astype(np.uint64))
_INVERSE = np.cumprod(np.r_[1, np.full(_BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)].astype(np.uint64))
_PLACES = np.random.default_rng(5).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of words: ASCII letters and digits, and all of other scripts.
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, a run of letters and digits in lower case."""
    data = np.frombuffer(text.lower().encode() + b" ", np.uint8)
    found, at = [], 0
    while at < len(data):
        block = data[at : at + _BLOCK]
        inside = _IN_WORD[block]
        if at + len(block) < len(data) and (gaps := np.flatnonzero(~inside)).size:
            inside = inside[: gaps[-1] + 1]  # up to the last whole word
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum((block[: len(inside)] + np.uint64(1)) * _POWERS[: len(inside)], dtype=np.uint64)]
        found.append((sums[ends] - sums[starts]) * _INVERSE[starts])
        at += len(inside)
    return _mixed(np.concatenate(found))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text or "")
    if not hashes.size:
        return hashes
    n = min(words, len(hashes))
    runs = len(hashes) - n + 1
    total = np.zeros(runs, np.uint64)
    for i in range(n):
        total += hashes[i : i + runs] * _PLACES[i]
    return np.unique(_mixed(total))


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix below which a pair at ``threshold`` meets with probability ``recall``."""
    length = LONGEST
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def prefixes(sets: list[np.ndarray], length: int, trees: int = TREES) -> np.ndarray:
    """The first ``length`` minima of every tree's signature as one number per set and tree."""
    rng = np.random.default_rng(11)
    odd = rng.integers(0, 1 << 31, (trees, LONGEST), np.uint32) * np.uint32(2) + np.uint32(1)
    flip = rng.integers(0, 1 << 32, (trees, LONGEST), np.uint32)
    out = np.zeros((len(sets), trees), np.uint64)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    for tree in range(trees):
        key = np.full(len(sets), tree, np.uint64)
        for i in range(length):
            turned = (values ^ flip[tree, i]) * odd[tree, i]
            turned = (turned ^ (turned >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            key = _mixed(key * np.uint64(_BASE) + np.minimum.reduceat(turned, starts))
        out[:, tree] = key
    return out.view(np.int64)


def _signed(documents: DataFrame, words: int, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.iloc[at : at + 100]
                sets = [shingles(t, words) for t in rows["text"]]
                full = [s for s in sets if s.size]
                keys = iter(prefixes(full, length) if full else ())
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "size": [s.size for s in sets],
                        "prefixes": [next(keys) if s.size else None for s in sets],
                    }
                )

    known = documents.where("doc_id is not null").select("doc_id", "text")
    return known.mapInPandas(run, "doc_id long, digest binary, size long, prefixes array<long>")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [s.size for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, starts = owner[order], np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] - np.uint64(1)))
    counts = np.diff(starts, append=len(owner))
    shared = np.zeros((m, m), np.float32)
    # Shingles of many sets are multiplied as columns of ones, the others counted pair by pair.
    many = counts > max(m // 8, 1)
    for part in np.array_split(np.flatnonzero(many), max(1, many.sum() * m // 8_000_000)):
        column = np.repeat(np.arange(len(part)), counts[part])
        ones = np.zeros((m, len(part)), np.float32)
        ones[owner[np.repeat(starts[part] - np.r_[0, np.cumsum(counts[part])[:-1]], counts[part]) + np.arange(len(column))], column] = 1
        shared += ones @ ones.T
    for n in np.unique(counts[~many & (counts > 1)]):
        groups = starts[~many & (counts == n)]
        for part in np.array_split(groups, max(1, len(groups) * n * n // 4_000_000)):
            held = owner[part[:, None] + np.arange(n)]
            cells = (held[:, :, None] * m + held[:, None, :]).ravel()
            shared += np.bincount(cells, minlength=m * m).reshape(m, m).astype(np.float32)
    return shared


def _compared(unit: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each text in a pair of blocks, and the smallest node it is linked to here."""
    unit = unit.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"]]
    sizes = np.array([s.size for s in sets], np.float32)
    shared = common_counts(sets)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if unit["low"].iloc[0] != unit["high"].iloc[0]:
        linked &= unit["block"].to_numpy()[:, None] != unit["block"].to_numpy()
    root = np.arange(len(sets))
    while True:  # the smallest root among a text's links, until none changes
        near = np.array([min(r, root[row].min(initial=r)) for r, row in zip(root, linked, strict=True)])
        near = near[near]
        if (near == root).all():
            break
        root = near
    nodes = unit["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "root": nodes[root], "links": (linked @ unit["copies"].to_numpy(float)).astype(np.int64)})


def _units(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Compares one unit after another; a unit's rows follow each other."""
    key, held = ["family", "low", "high"], None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        last = (held[key] == held[key].iloc[-1]).all(axis=1).to_numpy()
        done = [_compared(unit, threshold) for _, unit in held[~last].groupby(key, sort=False)]
        held = held[last]
        if done:
            yield pd.concat(done)
    if held is not None and len(held):
        yield _compared(held, threshold)


def link(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``n_links`` counts the other documents whose similarity is at least
    ``threshold``, copies included. Documents connected by links share a class,
    named by its smallest id. A document without words has no links and is its
    own class. Each repeated row counts as a document. Rows without an id are
    left out, and other columns are ignored.
    """
    signed = stored(_signed(documents, words, prefix_length(threshold)), "signatures")
    texts = signed.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("prefixes").alias("prefixes")
    )
    texts = stored(texts, "distinct_texts")
    below = texts.select("node", F.explode("prefixes").alias("prefix"))
    met = below.groupBy("prefix").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = components(below.join(met, "prefix").select(F.col("node").alias("a"), "b"))

    members = texts.drop("prefixes").join(families.withColumnRenamed("root", "family"), "node")
    members = stored(members, "family_members")
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS))
    blocks = stored(members.groupBy("family").agg(blocks.cast("int").alias("blocks")), "family_blocks")
    split = (blocks.agg(F.max("blocks")).first()[0] or 1) > 1
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = stored(placed.withColumnRenamed("digest", "expected"), "family_places")

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words).tobytes() for t in batch["text"]]
            same = [hashlib.blake2b(s, digest_size=16).digest() == d for s, d in zip(sets, batch["expected"], strict=True)]
            yield batch.drop(columns=["text", "expected"]).assign(shingles=sets)[same]

    sources = join_measured(documents.select("doc_id", "text"), placed, F.col("doc_id") == F.col("node"))
    columns = "family long, node long, copies long, blocks int, block int"
    sets = sources.select("text", "expected", "family", "node", "copies", "blocks", "block").mapInPandas(with_shingles, f"{columns}, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = sets.withColumn("other", other).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "shingles"
    )
    units = units.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    compared = units.mapInPandas(lambda batches: _units(batches, threshold), "node long, root long, links long")
    compared = stored(compared, "compared_texts")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    if split:
        roots = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
        links = links.drop("root").join(roots, "node", "left")
    classes = texts.select("digest", "node", "copies").join(links, "node", "left").select(
        "digest",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    joined = signed.select("doc_id", "digest", "size").join(classes, "digest", "left")
    alone = F.col("size") == 0
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("root")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("links")).cast("long").alias("n_links"),
    )
