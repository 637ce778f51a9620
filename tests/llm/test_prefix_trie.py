import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from propensia.llm import prefix_trie


def by_hand(conversations):
    """All nodes from the lists of (role, text) by conversation id."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def sums(top):
        todo, leaves, saved = [top], 0, 0
        while todo:
            node = todo.pop()
            leaves += not children[node]
            saved += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
            todo += children[node]
        return leaves, saved

    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), *sums(node),
                   hashlib.sha256(",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node)))).encode()).hexdigest())
                  for node, own in members.items())


def rows_of(found):
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


# Made up for the test: chats that branch, repeat each other, or have no turns.
def chats():
    rng = random.Random(3)
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "two words", ""])) for _ in range(rng.randrange(7))] for c in range(150)}
    made |= {c: [("user", "hello there")] * 3 for c in range(200, 260)}
    made[300] = [("user", "on and on")] * 400
    made[301] = made[300][:250] + [("user", "stop")]
    return made


@pytest.mark.parametrize("part_nodes", [prefix_trie.PART_NODES, 60])
def test_equals_plain_loops(spark, part_nodes):
    made = chats()
    turns = spark.createDataFrame([(c, i, r, t) for c, own in made.items() for i, (r, t) in enumerate(own)], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert rows_of(prefix_trie.prefix_trie(turns, ids, part_nodes=part_nodes)) == by_hand(made)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string, node string"
    turns = spark.createDataFrame([(1, 2, "user", "b", "x"), (1, None, None, None, "x"), (2, 0, "", "", "x"), (2, 1, "user", "b", "x"), (2, 1, "user", "b", "x"),
                                   (None, 0, "", "", "x")], schema)
    found = rows_of(prefix_trie.prefix_trie(turns))
    assert [r[:5] for r in found] == [(1, 0, -1, 3, 1), (1, 1, 1, 3, 1), (1, 2, 1, 2, 1), (2, 3, 1, 1, 0)]
    assert found[1][7] == hashlib.sha256(b"").hexdigest() and found[2][7] == hashlib.sha256(b"1").hexdigest()
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_sums_over_any_forest():
    rng = np.random.default_rng(2)
    for n in (1, 2, 50, 300):
        parents = np.array([rng.integers(-1, i) if i else -1 for i in range(n)])
        depths, values = np.zeros(n, int), rng.integers(0, 9, (n, 2))
        expected = values.copy()
        for i in range(n):
            depths[i] = depths[parents[i]] + 1 if parents[i] >= 0 else 0
        for i in reversed(range(n)):
            if parents[i] >= 0:
                expected[parents[i]] += expected[i]
        assert (prefix_trie.subtree_sums(parents, depths, values) == expected).all()
