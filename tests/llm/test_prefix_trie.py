"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from panelcraft.llm.prefix_trie import decompose, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _by_hand(conversations):
    """Node values by depth and smallest member; conversations are lists of (role, text) by id."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    got = {}
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        parents = {n[:-1] for n in nodes if n}
        ends = ",".join(str(c) for c in sorted(c for c in members if len(conversations[c]) == len(node)))
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        got[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), sum(n[:-1] == node for n in below if n),
            sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest())
    return got


def test_subtree_sums_of_random_trees():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 300):
        above = np.array([0] + [int(rng.integers(max(0, i - rng.integers(1, 9)), i)) for i in range(1, n)])
        if n > 2:
            above[n // 2] = n // 2  # a second tree
        values, weight, want = rng.integers(0, 99, (n, 2)), np.ones(n, np.int64), None
        want = values.copy()
        for i in range(n - 1, 0, -1):
            if above[i] != i:
                want[above[i]] += want[i]
                weight[above[i]] += weight[i]
        assert (decompose(above, weight, values) == want).all()


@pytest.mark.parametrize("task_weight", [1, 12, 10_000])
def test_trie_equals_one_built_turn_by_turn(spark, task_weight):
    rng = random.Random(7)
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(6))] for c in range(40)}
    conversations[40] = [("u", "b")] * 60  # one long conversation, and copies of it
    conversations[41] = conversations[42] = conversations[40][:50]
    rows = [(c, 3 * i, r, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone, task_weight).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == _by_hand(conversations)


def test_odd_rows(spark):
    rows = [(None, 1, "u", "a", ""), (None, None, None, None, None), (5, 1, "u", "x " * 50_000, ""), (5, 1, "u", "x " * 50_000, "")]
    got = {(r["conv_id"], r["depth"]): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(5, 0), (5, 1), (5, 2), (None, 1), (None, 2)}
    assert got[5, 0]["n_convs"] == got[5, 0]["n_leaves"] == 2 and got[5, 0]["saved_tokens"] == 0
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
