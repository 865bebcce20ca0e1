"""Trees of shared openings against brute force, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopstar.llm.prefix_tree import prefix_tree

COLUMNS = "conv_id long, turn int, role string, text string, id string, key int"


def brute_force(conversations):
    """The rows of the tree, from every opening of every conversation."""
    members = defaultdict(list)
    for number, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    out = []
    for opening, own in members.items():
        below = [x for x in members if x[: len(opening)] == opening]
        ended = [n for n in own if len(conversations[n]) == len(opening)]
        out.append(
            (
                own[0],
                len(opening),
                members[opening[:-1]][0] if opening else None,
                len(own),
                sum(len(x) == len(opening) + 1 for x in below),
                sum(not any(y[: len(x)] == x and len(y) > len(x) for y in members) for x in below),
                sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def made_up(n):
    """Random conversations of few distinct turns, so that many open alike."""
    draw = random.Random(n)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "yes", "tell me more", "a  b\nc"]))
    return {i * 3 - 5: [turn() for _ in range(draw.choice([0, 1, 2, 3, 5]))] for i in range(n)}


@pytest.mark.parametrize("block", [3, 1024])
def test_tree_equals_brute_force(spark, block):
    conversations = made_up(60) | {1000: [("user", "same")] * 300, 1001: [("user", "same")] * 299}
    rows = [(c, i or None, role, text, "clash", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, COLUMNS).repartition(4), ids, block).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(conversations)


def test_nulls_count_as_empty_and_rows_without_conversation_are_left_out(spark):
    rows = [(1, None, None, "x", "", 0), (2, 0, "", "x", "", 0), (None, 0, "user", "y", "", 0), (2, 1, "user", None, "", 0)]
    found = prefix_tree(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force({1: [("", "x")], 2: [("", "x"), ("user", "")]})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], COLUMNS)).count() == 0
