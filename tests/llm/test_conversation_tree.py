import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from libris.llm.conversation_tree import prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def brute_force_tree(conversations):
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, set()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(n for n, _ in below) or 1, saved + sum(s for _, s in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    """Conversations of few different turns, so many share a beginning; one of them is very long."""
    rng = random.Random(8)
    turns = [("user", "a"), ("assistant", "bb"), ("user", ""), ("", "ccc" * 50), ("user", "é𝄞")]
    made = {i: tuple(rng.choices(turns[:2 + i % 4], k=rng.randint(1, 7))) for i in range(5000, 5150)}
    long = tuple(rng.choices(turns, k=300))
    return made | {-4: long, 2: long[:200], 3: long[:250] + (("user", "z"),), 4: (turns[0],), 5: (turns[0],)}


@pytest.mark.parametrize("piece_rows", [10_000, 40])
def test_every_beginning_is_a_node(spark, piece_rows):
    conversations = made_up_conversations()
    # A null role or text is empty, and a null turn comes first.
    rows = [(c, t or None, role or None, text or None, "x") for c, said in conversations.items()
            for t, (role, text) in enumerate(said)] + [(None, 1, "user", "no conversation", "x")]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(1,), (5000,), (1,), (None,), (6000,)], "conv_id long")
    found = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), silent, piece_rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force_tree(conversations | {1: (), 6000: ()})


def test_without_conversations_or_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(nothing).count() == 0
    silent = prefix_tree(nothing, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert {tuple(r) for r in silent} == brute_force_tree({7: (), 5: ()})


def test_repeated_turn_numbers_have_a_fixed_order(spark):
    rows = [(c, 1, "user", text, "x") for c, texts in [(1, "abca"), (2, "caab")] for text in texts]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(d, 2) for d in range(5)]


def test_totals_of_long_chains_and_wide_stars():
    rng = np.random.default_rng(2)
    for pick in (lambda i: i - 1, lambda i: 0, lambda i: int(rng.integers(0, i)), lambda i: max(i - 3, 0)):
        parent = np.array([-1] + [pick(i) for i in range(1, 400)])
        values, weight, depth = rng.integers(0, 9, (400, 2)), np.ones(400, np.int64), np.zeros(400, np.int64)
        expected = values.copy()
        for i in range(399, 0, -1):
            expected[parent[i]] += expected[i]
            weight[parent[i]] += weight[i]
        for i in range(1, 400):
            depth[i] = depth[parent[i]] + 1
        assert (subtree_totals(parent, depth, weight, values) == expected).all()
