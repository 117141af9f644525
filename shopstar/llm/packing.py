"""Packing documents into training sequences of a fixed number of tokens.

Only longer documents are cut. How pieces fit together depends on their
lengths alone, so a histogram of lengths, never longer than the capacity, is
packed on the driver into kinds of sequences; each piece then finds its place
from its rank among the pieces of its length. Pieces above a third of the
capacity fit at most twice and are paired greedily; the smaller ones fill the
tightest remaining gaps.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.storage import map_texts, stored

CAPACITY = 1024
END_OF_DOCUMENT = 2
RANKS = "byte_bpe_50k.tiktoken"
#: Texts that the vocabulary holds as one token beside the ranked ones.
SPECIAL = {"<|endoftext|>": 50256}
#: The split into pre-tokens that belongs to the vocabulary.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids binary"
ROWS_A_SHARE = 10_000


@cache
def encoder(folder: str | None = None):
    """The byte-level encoder of ``folder``, TOKENIZER_DIR if None."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=SPECIAL)


#: The vocabulary's split into pre-tokens fails on white space much longer than this.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


def token_ids(text: str, folder: str | None = None) -> list[int]:
    """The ids of a text of any length, whatever it holds.

    Long white space is one pre-token without its last character, which belongs
    to what follows it, and is encoded without the split.
    """
    encode, ids, done = encoder(folder), [], 0
    for space in LONG_SPACE.finditer(text):
        last = space.end() == len(text) or text.startswith(tuple(SPECIAL), space.end())
        end = space.end() if last else space.end() - 1
        ids += encode.encode(text[done : space.start()], allowed_special="all")
        ids += encode._encode_single_piece(text[space.start() : end])
        done = end
    return ids + encode.encode(text[done:], allowed_special="all")


def tokenize(documents: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """One row per piece of every document, ``ids`` as little-endian 32-bit numbers.

    A document longer than ``capacity`` is cut from its end, so its first
    piece may be shorter. A null text counts as empty: its piece holds the end
    mark only. Repeated rows give a document each; other columns are ignored.
    """

    def pieces_of(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for doc, text in zip(rows["doc_id"].array, rows["text"], strict=True):
            ids = np.array([*token_ids(text or "", folder), END_OF_DOCUMENT], "<u4").tobytes()
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            out += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        return pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                yield pieces_of(batch.iloc[at : at + 500])

    return map_texts(documents, run, PIECES)


class Bins(NamedTuple):
    """``count`` sequences that hold the same lengths in the same order."""

    lengths: tuple[tuple[int, int], ...]  #: (length, how many of it in a row)
    count: int


def _paired(large: Counter, capacity: int) -> Iterator[Bins]:
    """Each largest piece with the largest partner that fits, if one is left."""
    left = sorted(large)
    while left:
        a = left[-1]
        at = bisect_left(left, capacity - a + 1) - 1
        b = left[at] if at >= 0 else None
        if b is None or (a == b and large[a] == 1):
            if b is not None and at > 0:  # the last piece of its length looks for a shorter partner
                b, n = left[at - 1], 1
                yield Bins(((a, 1), (b, 1)), n)
            else:
                b, n = None, large[a]
                yield Bins(((a, 1),), n)
        elif a == b:
            n = large[a] // 2
            yield Bins(((a, 2),), n)
        else:
            n = min(large[a], large[b])
            yield Bins(((a, 1), (b, 1)), n)
        for x in (a, b):
            if x is not None:
                large[x] -= n
        left = [x for x in left if large[x] > 0]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """Kinds of sequences that hold ``counts`` pieces of each length."""
    done, gaps, held = [], [], {}  # gaps: sorted free room; held: sequences by free room

    def put(bins: Bins) -> None:
        room = capacity - sum(length * n for length, n in bins.lengths)
        if bins.count and room:
            if room not in held:
                insort(gaps, room)
            held.setdefault(room, []).append(bins)
        elif bins.count:
            done.append(bins)

    for bins in _paired(Counter({x: n for x, n in counts.items() if 3 * x > capacity and n}), capacity):
        put(bins)
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                room, bins = capacity, Bins((), left)
            else:
                room = gaps[at]
                bins = held[room].pop()
                if not held[room]:
                    del held[room], gaps[at]
            each = room // length
            full = min(bins.count, left // each)
            left -= full * each
            put(Bins((*bins.lengths, (length, each)), full))
            rest = bins.count - full
            if left and rest:  # fewer than fill one more
                put(Bins((*bins.lengths, (length, left)), 1))
                left, rest = 0, rest - 1
            if bins.lengths:
                put(Bins(bins.lengths, rest))
    return done + [bins for room in gaps for bins in held[room]]


def _places(bins: list[Bins]) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank: runs of ranks in order."""
    rows, ranks, sequence = [], Counter(), 0
    for lengths, count in bins:
        offset = 0
        for length, each in lengths:
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * count
            offset += length * each
        sequence += count
    places = pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Needs ``doc_id``, ``piece`` and ``length`` of 1 to ``capacity``, and keeps
    every other column but ``share``. ``pieces`` should be a stored table, as it
    is read three times. Pieces of one length are ranked in shares, so that no
    length, however frequent, gathers in one task.
    """
    rows = pieces.count()
    key = F.xxhash64("doc_id", "piece")
    shared = pieces.withColumn("share", F.pmod(key, F.lit(64 + rows // ROWS_A_SHARE)))
    shares = stored(shared.groupBy("length", "share").agg(F.count("*").alias("n")), "packing_shares")
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_lengths(counts, capacity))
    before = Window.partitionBy("length").orderBy("share")
    starts = shares.select("length", "share", (F.sum("n").over(before) - F.col("n")).alias("first"))
    order = Window.partitionBy("length", "share").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (
        shared.withColumn("nth", F.row_number().over(order) - 1)
        .join(starts, ["length", "share"])
        .select(*pieces.columns, (F.col("first") + F.col("nth")).alias("rank"))
    )
    starts_at = places["length"].to_numpy() * (1 << 48) + places["rank"].to_numpy()

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts_at, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        run = places.iloc[at]
        nth, each = rank.to_numpy() - run["rank"].to_numpy(), run["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": run["sequence"].to_numpy() + nth // each,
                "offset": run["offset"].to_numpy() + nth % each * length.to_numpy(),
            }
        )

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and the joined ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids")
    )
