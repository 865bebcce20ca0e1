"""SimHash groups against brute force, on texts and fingerprints made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopstar.llm import simhash

WORDS = [f"word{i}" for i in range(300)]
TEXTS = [
    " ".join(WORDS), " ".join(WORDS).upper(), "\n".join([*WORDS, "end"]), " ".join(WORDS[:150]), "one", "One two", "one  two",
    "", None, " \t", "é à ü é à ü", "a b c " * 70_000,
]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(prints):
    """The smallest id reachable from each, over at most three differing bits."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, one in prints.items():
            for j, two in prints.items():
                if (one ^ two).bit_count() <= 3 and component[i] > component[j]:
                    component[i], changed = component[j], True
    return component


def test_groups_equal_brute_force(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, node int").repartition(3)
    prints = {i: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    expected = {(i, f"{prints[i]:016x}", low) for i, low in brute_force(prints).items()}
    assert {tuple(r) for r in simhash.similar_fingerprints(docs).collect()} == expected


def close_and_apart(n):
    """Random fingerprints, most of them a few flipped bits away from an earlier one."""
    draw = random.Random(n)
    prints = [draw.getrandbits(64)]
    while len(prints) < n:
        base = draw.choice(prints) if draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 3, 4, 5, 9])):
            base ^= 1 << draw.randrange(64)
        prints.append(base)
    return sorted(set(prints))


def test_close_pairs_equal_brute_force():
    prints = np.array(close_and_apart(500), np.uint64)
    starts, ends = np.array([0, 100, 101]), np.array([100, 101, len(prints)])
    found = {tuple(sorted(x)) for x in zip(*(side.tolist() for side in simhash.close_pairs(prints, starts, ends)))}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    trie = np.repeat([0, 1, 2], ends - starts)
    near &= trie[:, None] == trie
    assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


@pytest.mark.parametrize("shard", [1000, 20])
def test_links_join_all_close_fingerprints(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash, "SHARD", shard)  # small shards are dealt again by further bits
    prints = dict(enumerate(close_and_apart(400)))
    rows = spark.createDataFrame([(i, simhash._signed(x)) for i, x in prints.items()], "node long, print long")
    labels = {r["node"]: r["component"] for r in simhash.components(simhash.fingerprint_links(rows)).collect()}
    assert {i: labels.get(i, i) for i in prints} == brute_force(prints)


def test_empty_table_has_no_groups(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "other words here")], "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.similar_fingerprints(docs.where(F.lit(True))).collect()}
    assert found == {(None, 7), (7, 7), (None, None)}
