"""Exact search for the greatest inner products with ball trees.

Candidates are dealt into shards, each stored with a ball tree over its vectors, and shards into
lanes. A block of queries visits the shards of a lane in one task, one after another, and carries
its current k-th best scores along; the best of all lanes are merged afterwards. In a tree a ball
bounds the inner product of everything inside it; balls are visited in order of that bound and
left out once it lies below the k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, stored

SHARD_ROWS = 8192
QUERY_ROWS = 8192
LANE_SHARDS = 8
LEAF_ROWS = 128
_NONE = -np.iinfo(np.int64).max


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Order of the rows and the nodes (first row, end row, left node, right node; -1: leaf)."""
    order, nodes = np.arange(len(vectors)), []

    def build(start: int, end: int) -> int:
        at = len(nodes)
        nodes.append((start, end, -1, -1))
        if end - start > LEAF_ROWS:
            rows = order[start:end]
            inside = vectors[rows].astype(float)
            far = inside[((inside - inside.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            other = inside[((inside - far) ** 2).sum(axis=1).argmax()]
            order[start:end] = rows[np.argsort((inside * (other - far)).sum(axis=1), kind="stable")]
            middle = (start + end) // 2
            nodes[at] = (start, end, build(start, middle), build(middle, end))
        return at

    if len(vectors):
        build(0, len(vectors))
    return order, nodes


class _Search:
    """The best scores so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, ids: np.ndarray, vectors: np.ndarray, nodes: list) -> None:
        """Search one shard, rows in tree order."""
        balls = []
        for start, end, _, _ in nodes:
            centre = vectors[start:end].mean(axis=0)
            balls.append((centre, math.sqrt(((vectors[start:end] - centre) ** 2).sum(axis=1).max())))

        def bounds(node: int, some: np.ndarray) -> np.ndarray:
            centre, radius = balls[node]
            return (self.queries[some] * centre).sum(axis=1) + self.norms[some] * radius + 0.5

        def descend(node: int, some: np.ndarray, bound: np.ndarray) -> None:
            some = some[bound >= self.scores[some, -1]]
            if not len(some):
                return
            start, end, left, right = nodes[node]
            if left < 0:
                self.merge(some, ids[start:end], vectors[start:end])
                return
            sides = sorted(((bounds(child, some), child) for child in (left, right)), key=lambda x: -x[0].mean())
            for bound, child in sides:
                descend(child, some, bound)

        if nodes:
            every = np.arange(len(self.ids))
            descend(0, every, bounds(0, every))

    def merge(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score a leaf's rows and keep the best; ties go to the smaller id."""
        scores = self.queries[some] @ vectors.T
        scores[self.ids[some][:, None] == ids] = _NONE
        better = scores.max(axis=1) >= self.scores[some, -1]
        some, scores = some[better], scores[better]
        scores = np.concatenate([self.scores[some], scores], axis=1)
        found = np.concatenate([self.found[some], np.broadcast_to(ids, (len(some), len(ids)))], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.k] if len(some) else np.zeros((0, self.k), int)
        self.scores[some] = np.take_along_axis(scores, best, axis=1)
        self.found[some] = np.take_along_axis(found, best, axis=1)

    def rows(self) -> dict[str, np.ndarray]:
        query, rank = np.nonzero(self.scores > _NONE)
        return {
            "query_id": self.ids[query],
            "rank": (rank + 1).astype(np.int32),
            "vec_id": self.found[query, rank],
            "score": self.scores[query, rank],
        }


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(rows, -1)


def _packed(rows: DataFrame, group: str, with_tree: bool) -> DataFrame:
    """One row for each group: its ids, vectors (in tree order) and tree as bytes."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"], table.num_rows)
        order, nodes = build_tree(vectors) if with_tree else (np.arange(len(ids)), [])
        return pa.table(
            {
                group: table[group][:1],
                "ids": [ids[order].astype("<i8").tobytes()],
                "vectors": [vectors[order].astype("<i8").tobytes()],
                "nodes": [np.array(nodes, "<i4").tobytes()],
            }
        )

    return rows.groupBy(group).applyInArrow(pack, f"{group} long, ids binary, vectors binary, nodes binary")


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` greatest inner products of every query row with all other rows.

    ``vector_col`` holds arrays of whole numbers; a shorter one counts as filled up with zeros, and
    the products have to fit into 64 bits. Rows with a null id, a null
    array or a null component take no part. A query never finds rows with its own id; rows that
    repeat an id count once (the first by value). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. Fewer than ``k`` candidates give fewer
    rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = stored(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    narrow, wide = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if narrow != wide:
        rows = rows.withColumn("vector", F.expr(f"concat(vector, array_repeat(0L, {wide} - size(vector)))"))
    shards = rows.count() // SHARD_ROWS + 1
    blocks = rows.where("asks").count() // QUERY_ROWS + 1
    trees = stored(_packed(rows.withColumn("shard", F.expr(f"pmod(xxhash64(id), {shards}L)")), "shard", True))
    queries = _packed(rows.where("asks").withColumn("block", F.expr(f"pmod(xxhash64(id, 1), {blocks}L)")), "block", False)
    lanes = (shards - 1) // LANE_SHARDS + 1
    # Each task gets its block of queries first, then the trees of its lane.
    asked = queries.selectExpr("block", f"explode(sequence(0L, {lanes - 1}L)) as lane", "-1L as shard", "ids", "vectors", "nodes")
    held = trees.selectExpr(f"explode(sequence(0L, {blocks - 1}L)) as block", f"shard % {lanes}L as lane", "shard", "ids", "vectors", "nodes")
    visits = asked.union(held).repartitionById(blocks * lanes, F.expr(f"cast(block * {lanes} + lane as int)"))
    visits = visits.sortWithinPartitions("block", "lane", "shard")

    def search(batches):
        task, found = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
                if row["shard"] < 0:
                    if found:
                        yield pa.RecordBatch.from_pydict(found.rows())
                    task, found = (row["block"], row["lane"]), _Search(ids, vectors, k)
                elif task == (row["block"], row["lane"]):  # a block may hold no query
                    found.visit(ids, vectors, np.frombuffer(row["nodes"], "<i4").reshape(-1, 4).tolist())
        if found:
            yield pa.RecordBatch.from_pydict(found.rows())

    best = visits.mapInArrow(search, "query_id long, rank int, vec_id long, score long")
    if lanes == 1:
        return best
    merged = best.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return merged.where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, components in steps of 1/256."""
    vectors = read_table(spark, source, "embeddings").selectExpr(
        "vec_id",
        "if(exists(embedding, x -> isnan(x) or abs(x) = double('infinity')), null, "
        "transform(embedding, x -> cast(floor(256 * cast(x as double)) as long))) as vector",
    )
    return top_inner_products(vectors, F.expr("vec_id % 50 = 0"))
