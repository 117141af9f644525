"""The trie of conversations: which beginnings they share, and what sharing them saves.

Every sequence of first turns is a node. Conversations are sorted by their
turns and cut into shards of equal size. The paths of the conversations that
begin a shard, the splitters, form a skeleton: only nodes on it can reach over
several shards. Every task gets the skeleton, finishes all other nodes of its
shards in one walk over the sorted conversations, and adds up what its shards
know of skeleton nodes. Those parts are combined by grouped aggregation.

Turns are compared by fingerprints of 16 bytes, so texts are read where they
lie and never shuffled. However many conversations are equal, they are spread
over shards by their ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import stored
from shopstar.operators.ordering import PLACE, RANGE, asc, in_ranges

TURN_BYTES = 16
CONVERSATIONS_A_SHARD = 20_000
#: ``owner`` and ``above`` name skeleton nodes by the first splitter on them, with their depth.
PART = """shard long, owner long, above long, depth long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, last_length long, members array<long>"""
COLUMNS = [part.split()[0] for part in PART.split(",")]


class Trie(NamedTuple):
    """``nodes``: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``.

    ``endings``: the conversations that end at a node, ``conv_id``, ``depth``,
    ``part`` and ``members``. Members ascend within and over parts, each no
    larger than a shard.
    """

    nodes: DataFrame
    endings: DataFrame


def paths_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' fingerprints, joined) and ``lengths`` of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.col("turn").cast("long").alias("turn"),
        F.unhex(F.substring(told, 1, 2 * TURN_BYTES)).alias("print"),
        F.length(text).alias("length"),
    )
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.unhex(F.array_join(F.transform("said.print", F.hex), ""))
    return whole.select("conv_id", path.alias("path"), F.col("said.length").alias("lengths"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    if a == b:
        return len(a) // TURN_BYTES
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The trie of the splitters, which are the first paths of all shards, in order."""

    def __init__(self, splitters: list[bytes]):
        self.splitters = splitters
        #: For each splitter the first splitter on each of its nodes, from the root on.
        self.owners: list[np.ndarray] = []
        for nth, path in enumerate(splitters):
            owners = np.full(len(path) // TURN_BYTES + 1, nth, np.int32)
            if nth:
                shared = shared_turns(splitters[nth - 1], path) + 1
                owners[:shared] = self.owners[-1][:shared]
            self.owners.append(owners)

    def on(self, path: bytes, shard: int) -> np.ndarray:
        """The owners of the first nodes of ``path``, as far as they lie on the skeleton."""
        near = [k for k in (shard, shard + 1) if k < len(self.splitters)]
        shared, nth = max((shared_turns(self.splitters[k], path), k) for k in near)
        return self.owners[nth][: shared + 1]


@dataclass
class Open:
    """A node whose last conversation has not been seen yet."""

    owner: int | None
    length: int
    first: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    members: list[int] = field(default_factory=list)
    waiting: list[list] = field(default_factory=list)  #: children, until the smallest member is known


class Walk:
    """One walk over the sorted conversations of a shard, holding the nodes of the current path only."""

    def __init__(self, shard: int, skeleton: Skeleton):
        self.shard, self.skeleton = shard, skeleton
        self.path: bytes = b""
        self.open: list[Open] = []
        self.done: list[list] = []

    def add(self, conv_id: int, path: bytes, lengths: np.ndarray) -> None:
        depth = len(path) // TURN_BYTES
        if not self.open or path != self.path:
            self.close(shared_turns(self.path, path) + 1 if self.open else 0)
            owners = self.skeleton.on(path, self.shard)
            for at in range(len(self.open), depth + 1):
                owner = int(owners[at]) if at < len(owners) else None
                self.open.append(Open(owner, int(lengths[at - 1]) if at else 0, conv_id))
            self.path = path
        self.open[depth].members.append(conv_id)

    def close(self, keep: int = 0) -> None:
        """Finishes the open nodes but the first ``keep``."""
        while len(self.open) > keep:
            node, depth = self.open.pop(), len(self.open)
            if node.members:
                node.n_convs += len(node.members)
                node.first = min(node.first, node.members[0])
            if node.owner is None:
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * node.length
            for row in node.waiting:
                row[5] = node.first
                self.done.append(row)
            above = self.open[-1] if self.open else None
            row = [
                self.shard, node.owner, above and above.owner, depth, node.first, None, node.n_convs,
                node.n_children, node.n_leaves, node.saved, node.length, node.members or None,
            ]
            if above:
                above.n_convs += node.n_convs
                above.first = min(above.first, node.first)
                if node.owner is None:
                    above.n_children += 1
                    above.n_leaves += node.n_leaves
                    above.saved += node.saved
            (self.done if above is None or above.owner is not None else above.waiting).append(row)

    def take(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame(rows, columns=COLUMNS, dtype=object)


def _walk_shards(skeleton: Skeleton, numbers: dict[int, int]):
    """Walks each range of conversations; ``numbers`` gives its shard, as ranges can be empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk = None
        for batch in batches:
            batch[RANGE] = batch[RANGE].map(numbers)
            for shard, conv_id, path, lengths in zip(*(batch[c] for c in (RANGE, "conv_id", "path", "lengths")), strict=True):
                if walk is None or walk.shard != shard:
                    if walk:
                        walk.close()
                        yield walk.take()
                    walk = Walk(shard, skeleton)
                walk.add(conv_id, path, lengths)
            if walk and walk.done:
                yield walk.take()
        if walk:
            walk.close()
            yield walk.take()

    return run


def _finish_skeleton(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up skeleton nodes from the leaves to the root; they come last ones first, children before parents."""
    below: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            children, leaves, saved = below.pop((row.owner, row.depth), (0, 0, 0))
            children, leaves = row.n_children + children, row.n_leaves + leaves or 1
            saved += row.saved_tokens + (row.n_convs - 1) * row.last_length
            out.append((row.owner, row.depth, children, leaves, saved))
            if row.depth:
                sums = below.setdefault((row.above, row.depth - 1), [0, 0, 0])
                for i, more in enumerate((1, leaves, saved)):
                    sums[i] += more
        yield pd.DataFrame(out, columns=["owner", "depth", "n_children", "n_leaves", "saved_tokens"])


def build(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> Trie:
    """The trie of ``turns``, which hold ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation's turns are ordered by ``turn``, null first, and equal
    numbers by a hash of what was said. Null roles and texts count as empty,
    rows without ``conv_id`` are left out, and every repeated row is a turn of
    its own. ``conversations`` may name conversations by ``conv_id`` that count
    even if they have no turns. Without any conversation there are no nodes, not
    even the root. Other columns are ignored.
    """
    paths = stored(paths_of(turns, conversations), "conversation_paths")
    shards = shards or -(-paths.count() // CONVERSATIONS_A_SHARD) or 1
    ranged = in_ranges(paths, [asc("path"), asc("conv_id")], shards)
    firsts = ranged.groupBy(RANGE).agg(F.min_by("path", PLACE).alias("path")).orderBy(RANGE).collect()
    walk = _walk_shards(Skeleton([bytes(r["path"]) for r in firsts]), {r[RANGE]: k for k, r in enumerate(firsts)})
    dealt = ranged.repartition(shards, RANGE).sortWithinPartitions(RANGE, PLACE).select(RANGE, "conv_id", "path", "lengths")
    parts = stored(dealt.mapInPandas(walk, PART), "conversation_parts")

    on_skeleton = parts.where("owner is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    combined = on_skeleton.groupBy("owner", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("above").alias("above"), F.max("last_length").alias("last_length"), *sums
    )
    combined = stored(combined, "conversation_skeleton")
    # One row for each turn of a splitter at most: a walk from the last leaf to the root.
    totals = combined.repartition(1).sortWithinPartitions(F.desc("depth"), "owner").mapInPandas(
        _finish_skeleton, "owner long, depth long, n_children long, n_leaves long, saved_tokens long"
    )
    finished = combined.select("owner", "depth", "above", "conv_id", "n_convs").join(totals, ["owner", "depth"])
    parents = combined.select(F.col("owner").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("of"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    local = parts.where("owner is null")
    hanging = local.where("above is not null").join(parents, ["above", "depth"]).withColumn("parent_conv_id", F.col("of"))
    nodes = [
        local.where("above is null").select(columns),
        hanging.select(columns),
        finished.join(parents, ["above", "depth"], "left").withColumnRenamed("of", "parent_conv_id").select(columns),
    ]
    ending = parts.where("members is not null").select("owner", "depth", "conv_id", F.col("shard").alias("part"), "members")
    named = combined.select("owner", "depth", F.col("conv_id").alias("smallest"))
    spread = ending.where("owner is not null").join(named, ["owner", "depth"]).withColumn("conv_id", F.col("smallest"))
    endings = ["conv_id", "depth", "part", "members"]
    return Trie(
        nodes[0].unionByName(nodes[1]).unionByName(nodes[2]),
        ending.where("owner is null").select(endings).unionByName(spread.select(endings)),
    )


def digests(endings: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``: the SHA-256 of the conversations that end at each node.

    Their ids are joined by commas, ascending. A task reads a node's parts one
    after the other, so a node where very many end needs no more memory.
    """
    node = ["conv_id", "depth"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, told = None, hashlib.sha256()
        for batch in batches:
            out = []
            for conv_id, depth, members in zip(batch["conv_id"], batch["depth"], batch["members"], strict=True):
                if (conv_id, depth) != last:
                    if last:
                        out.append((*last, told.hexdigest()))
                    last, told = (conv_id, depth), hashlib.sha256()
                else:
                    told.update(b",")
                told.update(",".join(map(str, members)).encode())
            yield pd.DataFrame(out, columns=[*node, "ends_sha256"])
        if last:
            yield pd.DataFrame([(*last, told.hexdigest())], columns=[*node, "ends_sha256"])

    parts = endings.repartition(*node).sortWithinPartitions(*node, "part").select(*node, "members")
    return parts.mapInPandas(run, "conv_id long, depth long, ends_sha256 string")
