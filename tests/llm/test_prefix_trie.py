"""The trie against one built turn by turn; conversations are made up for these tests."""

import random
from collections import defaultdict

import pytest

from velocast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def plain_trie(conversations):
    """``{beginning: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes)}``"""
    through = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            through[tuple(turns[:d])].add(i)
    children = defaultdict(list)
    for node in through:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(through[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        node: (min(ids), len(node), min(through[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node))
        for node, ids in through.items()
    }


@pytest.mark.parametrize("container_turns", [3, 40, 1000])
def test_every_node(spark, container_turns):
    """Few different turns give deep branches, copies, and conversations that begin others."""
    rng = random.Random(5)
    talks = {i * 7 - 50: [(rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(6))] for i in range(150)}
    talks |= {2000 + i: [("user", "hello")] * 30 for i in range(20)} | {3000: [("user", "hello")] * 90}
    rows = [(i, d if d else None, r or None, t or None, "x", "y") for i, turns in talks.items() for d, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x", "y"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    trie = prefix_trie(turns, ids, container_turns=container_turns)
    want = plain_trie(talks)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    found = {r.node: tuple(r[c] for c in columns) for r in trie.nodes.collect()}
    key = lambda r: tuple(-1e9 if x is None else x for x in r)
    assert sorted(found.values(), key=key) == sorted(want.values(), key=key)
    ends = {r.conv_id: found[r.node] for r in trie.ends.collect()}
    assert ends == {i: want[tuple(turns)] for i, turns in talks.items()}


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0
