"""The trie of conversations against one built turn by turn, on chats made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerlens.llm.prefix_trie import NODE_COLUMNS, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"  # the last clashes with a result's name


@pytest.fixture
def many_ranges(spark):
    """Keeps small partitions apart, so that nodes lie in several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def expected(chats: dict[int, list[tuple[str, str]]]):
    """Nodes and ends of the trie over the turns of each conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        spared[node] = sum(spared[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
            spared[node] += (len(members[node]) - 1) * len(node[-1][1])
    nodes = {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], spared[node])
        for node, own in members.items()
    }
    return nodes, {(conv_id, min(members[tuple(turns)]), len(turns)) for conv_id, turns in chats.items()}


def found(trie):
    nodes, ends = trie.nodes.collect(), trie.ends.select("member", "conv_id", "depth").collect()
    assert trie.nodes.columns == NODE_COLUMNS and len(set(nodes)) == len(nodes) and len(set(ends)) == len(ends)
    return set(map(tuple, nodes)), set(map(tuple, ends))


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_one_built_turn_by_turn(spark, many_ranges, seed):
    rng = random.Random(seed)
    chats = {}
    for conv_id in range(400):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["hi", "Grüße", ""])) for _ in range(rng.randint(0, 5))]
        start = chats[rng.randrange(conv_id)] if conv_id and rng.random() < 0.4 else []
        chats[conv_id] = (start + turns)[:45]
    for conv_id in range(400, 700):  # very many copies, one of them longer
        chats[conv_id] = [("user", "hello")] * 40 + [("bot", "more")] * (conv_id == 555)
    rows = [(c, k, *turn, "x") for c, turns in chats.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), every)) == expected(chats)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "a", "x"), (1, 1, "u", None, None), (1, 1, "u", None, None),  # null turn first; a repeated row
        (2, 5, "", "a", "x"), (2, 9, "u", "", "x"),
        (None, 1, "u", "a", "x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    chats = {1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a"), ("u", "")]}
    assert found(prefix_trie(table)) == expected(chats)
    named = spark.createDataFrame([(2,), (3,), (3,), (None,)], "conv_id long")
    assert found(prefix_trie(table, named)) == expected({**chats, 3: []})
    assert found(prefix_trie(table.where("false"))) == (set(), set())
