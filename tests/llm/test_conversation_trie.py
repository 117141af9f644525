import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shopstar.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def every_node(said):
    """Nodes from all beginnings of all conversations: ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id in sorted(said):
        for depth in range(len(said[conv_id]) + 1):
            members[tuple(said[conv_id][:depth])].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    nodes = set()
    for path, ids in members.items():
        parent = members[path[:-1]][0] if path else None
        ends = ",".join(str(i) for i in ids if len(said[i]) == len(path))
        nodes.add((ids[0], len(path), parent, len(ids), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def nodes_of(trie):
    nothing = hashlib.sha256(b"").hexdigest()
    ends = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in conversation_trie.digests(trie.endings).collect()}
    rows = [(*r, ends.get((r["conv_id"], r["depth"]), nothing)) for r in trie.nodes.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_any_number_of_shards_gives_every_node(spark, shards):
    rng = random.Random(shards)
    # Made-up turns; a third of the conversations are equal, one is long.
    said = {i: [(rng.choice("ua"), "x" * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))] for i in range(60)}
    said |= {i: [("u", "hello"), ("a", "hi")] for i in range(100, 130)}
    said |= {200: [("u", "hello")] * 300, 201: [("u", "hello")] * 299}
    rows = [(i, k, role, text) for i, turns in said.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    trie = conversation_trie.build(spark.createDataFrame(rows, SCHEMA), ids, shards)
    assert nodes_of(trie) == every_node(said)


def test_odd_rows(spark):
    # Made-up turns.
    rows = [(1, 0, "u", "b"), (1, None, None, "a"), (2, 5, "", "a"), (2, 6, "u", "b"), (2, 6, "u", "b"), (None, 1, "u", "a"), (3, 1, "u", None)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' path", "1 depth")
    said = {1: [("", "a"), ("u", "b")], 2: [("", "a"), ("u", "b"), ("u", "b")], 3: [("u", "")]}
    assert nodes_of(conversation_trie.build(turns)) == every_node(said)
    assert nodes_of(conversation_trie.build(turns.limit(0))) == set()
