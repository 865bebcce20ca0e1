"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Rows of one group (such as a source) form a tree by ascending id, and the
roots of the groups form the top tree. On every level the first node of each run of ``arity``
nodes is joined with the nodes at the shifted places beside it and emits their parent, so a level
is one shuffle of its nodes and the next has a fraction of them. The siblings that prove a node
are the run of its parent without the node itself; they are handed down from the top, where they
are shared by all rows below, and are never gathered along the whole way from each leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.tables import stored
from shopstar.operators.keys import with_surrogate_key

ARITY = 16
DIGEST_LETTERS = 64
#: Groups sent to every executor at most; more are joined by a shuffle.
BROADCAST_GROUPS = 10_000

_PATH = "array<struct<left:string,right:string>>"


def row_text(columns: Sequence[Column]) -> Column:
    """The values of a row as one unambiguous text: byte count, colon and value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """Parents of all nodes of trees that have more than one node on this level."""
    nodes = nodes.where("n > 1").select("tree", "place", "n", "digest")
    heads = nodes.where(F.col("place") % arity == 0).withColumn("head", F.col("place"))
    shifts = F.sequence(F.col("head") + 1, F.least(F.col("head") + arity, F.col("n")) - 1)
    wanted = heads.where("place + 1 < n").select("tree", "n", "head", F.explode(shifts).alias("place"))
    beside = wanted.join(nodes.drop("n"), ["tree", "place"])
    runs = heads.unionByName(beside).groupBy("tree", "n", "head").agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
    return runs.select(
        "tree",
        F.expr(f"head div {arity}").alias("place"),
        F.expr(f"(n + {arity - 1}) div {arity}").alias("n"),
        F.array_join("run.digest", "").alias("children"),
    ).withColumn("digest", F.sha2("children", 256))


def _climb(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, leaves first; every tree ends on the level where it has one node."""
    levels = [leaves]
    while not levels[-1].where("n > 1").isEmpty():
        levels.append(stored(_parents(levels[-1], arity)))
    return levels


def _with_paths(levels: list[DataFrame], arity: int) -> DataFrame:
    """The leaves with ``path``: what stands left and right of them on each level up to their root."""
    none = F.array().cast(_PATH)
    below = levels[-1].withColumn("path", none)
    for nodes in reversed(levels[:-1]):
        above = below.select("tree", F.col("place").alias("parent"), F.col("children").alias("run"), F.col("path").alias("rest"))
        own = nodes.withColumn("parent", F.expr(f"place div {arity}")).join(above, ["tree", "parent"], "left")
        slot = F.expr(f"int(place % {arity}) * {DIGEST_LETTERS}")
        sides = F.struct(
            F.substring("run", F.lit(1), slot).alias("left"),
            F.substring("run", slot + DIGEST_LETTERS + 1, F.lit(arity * DIGEST_LETTERS)).alias("right"),
        )
        path = F.when(F.col("run").isNull(), none).otherwise(F.concat(F.array(sides), F.col("rest")))
        below = own.select(*nodes.columns, path.alias("path"))
    return below


def manifest(
    rows: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    received: Mapping[str, str] | None = None,
    arity: int = ARITY,
) -> DataFrame:
    """Digest of every row, of its group and of the whole dataset, with a check of a received copy.

    A leaf is the SHA-256 of ``row_text`` of the ``fields``; every ``arity`` neighbouring nodes (the
    last run of a level may be shorter) give the SHA-256 of their joined hexadecimal digests. Leaves
    ascend by id, groups by their value, null first. Returns ``id_col``, ``leaf``, ``subroot`` (of
    the group), ``root``, ``proof_sha256`` (of the siblings on the way up, left to right),
    ``folded_root`` and ``verified``. ``received`` names, for fields, the column with the value that
    a copy of the dataset holds: ``folded_root`` is recomputed from these values and the original
    siblings, and equals ``root`` unless the copy differs.

    Rows that repeat an id stay, ordered by their digest. Null ids come first. An empty table gives
    no rows. Other columns are not read.
    """
    held = [F.col(f"`{(received or {}).get(name, name)}`") for name in fields]
    leaves = rows.select(
        F.col(f"`{group_col}`").alias("group"),
        F.col(f"`{id_col}`").alias("id"),
        F.sha2(row_text([F.col(f"`{name}`") for name in fields]), 256).alias("digest"),
        F.sha2(row_text(held), 256).alias("held"),
    )
    leaves = stored(with_surrogate_key(leaves, ["group", "id"], "position"))
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    groups = stored(with_surrogate_key(groups, ["group"], "tree"))
    few = groups.count() <= BROADCAST_GROUPS

    def by_group(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    named = by_group(groups.withColumnRenamed("group", "own_group"))
    leaves = stored(
        leaves.join(named, F.col("group").eqNullSafe(F.col("own_group"))).select(
            "tree", (F.col("position") - F.col("first")).alias("place"), "n", "digest", "held", "id"
        )
    )
    levels = _climb(leaves, arity)

    roots = levels[0].select("tree", "n", "digest")
    for level in levels[1:]:
        roots = roots.union(level.select("tree", "n", "digest"))
    subroots = stored(roots.where("n = 1").select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups.count()).alias("n"), "digest"))
    top = _climb(subroots, arity)
    root = top[-1].first()
    above = _with_paths(top, arity).select((F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top_path"))

    proved = _with_paths(levels, arity).join(by_group(above), "tree").withColumn("path", F.concat("path", "top_path"))
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    folded = F.aggregate("path", F.col("held"), lambda digest, x: F.sha2(F.concat(x["left"], digest, x["right"]), 256))
    return proved.select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root and root["digest"]).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
