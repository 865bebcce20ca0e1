"""Merkle manifests against a plain recomputation, on small rows made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstar.llm.merkle import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, arity):
    """The root, and for each leaf its (left, right) siblings on every level."""
    groups, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), arity):
            run = nodes[at : at + arity]
            for i in range(len(run)):
                for leaf in groups[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(digest(*run))
            joined.append([leaf for own in groups[at : at + arity] for leaf in own])
        nodes, groups = parents, joined
    return nodes[0], paths


def expected(rows, arity, received):
    """Leaf, subroot, root, proof, folded root and verdict of every row."""
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        trees[row[1]].append(row)
    climbed = {source: climb([leaf_of(r) for r in own], arity) for source, own in trees.items()}
    root, tops = climb([subroot for subroot, _ in climbed.values()], arity)
    out = []
    for (source, own), top in zip(trees.items(), tops):
        subroot, paths = climbed[source]
        for row, path in zip(own, paths):
            folded = leaf_of((*row[:2], received(row)))
            for left, right in path + top:
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in path + top))
            out.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return out


def texts(n, source, start=0):
    return [(start + i, source, f"Text {i} ä" if i % 7 else None) for i in range(n)]


ROWS = {
    "many sources": texts(40, "b") + texts(1, None, 100) + texts(4, "é", 200) + texts(5, "a", 300) + texts(17, "", 400) + [(500, "z", "")],
    "one source": texts(9, "b"),
    "one row": [(1, None, "x" * 100_000)],
    "repeated rows": [(1, "a", "same")] * 6 + [(1, "a", "Other"), (None, "a", "no id"), (None, None, None)],
}


@pytest.mark.parametrize("arity", [2, 4, 16])
@pytest.mark.parametrize("name", ROWS)
def test_manifest_equals_plain_recomputation(spark, name, arity):
    rows = spark.createDataFrame([(*r, "clash", 7) for r in ROWS[name]], "doc_id long, source string, text string, digest string, tree int")
    rows = rows.repartition(3).withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest(rows, FIELDS, received={"text": "copy"}, arity=arity).collect()
    lowered = expected(ROWS[name], arity, lambda r: r[2].lower() if r[2] and r[0] is not None and r[0] % 3 == 0 else r[2])
    assert sorted(map(tuple, found), key=str) == sorted(lowered, key=str)
    assert found[0].asDict().keys() == {"doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"}


def test_unchanged_rows_are_verified(spark):
    rows = spark.createDataFrame(ROWS["many sources"], "doc_id long, source string, text string")
    assert manifest(rows, FIELDS).where("not verified").isEmpty()


def test_empty_table_has_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(rows, FIELDS).count() == 0
