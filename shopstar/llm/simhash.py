"""Near-duplicate documents by SimHash fingerprints, linked by a self-join of binary tries.

A fingerprint has one bit for each of the 64 bits of a shingle's hash: the one that most shingles
have. Similar texts get fingerprints that differ in few bits.

Fingerprints within ``ERRORS`` bits of each other agree in full on at least one of ``ERRORS + 1``
parts of their bits. So each is dealt once for each part, beside those that agree on it, and the
shards stay small as the corpus grows; a shard that is still large is dealt again by its other bits.
Within a shard, sorted fingerprints are a binary trie whose nodes are ranges. Pairs of nodes
descend together, all pairs of a level at once: their differing bits add up, and a pair ends when
they exceed ``ERRORS``. A shard hands on one link for each fingerprint that it joins to a smaller
one, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.near_dedup import components
from shopstar.llm.tables import map_batches, read_table, stored
from shopstar.llm.words import small_batches, text_bytes

BITS = 64
ERRORS = 3
SHINGLE = 3
SEED = 42
#: Fingerprints joined in one shard at most.
SHARD = 1_000
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the hashes of all word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [*accumulate(len(w) + 1 for w in words)]
    size = min(SHINGLE, len(words))
    spans = list(zip([0, *ends], ends[size - 1 :]))
    hashed, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(spans), COUNTED):
        hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in spans[at : at + COUNTED]], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big")


def close_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, errors: int = ERRORS) -> tuple[np.ndarray, np.ndarray]:
    """Places of distinct fingerprints within ``errors`` bits of each other, for every trie.

    ``starts`` and ``ends`` bound the tries in ``prints``, which ascends within each.
    """
    tries = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, ends - starts > 1]
    pairs, found = tries, []
    for bit in range(BITS - 1, -1, -1):
        if not pairs.size:
            break
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, differ = pairs
        a_one, b_one = (end - ones[end] + ones[start] for start, end in ((a, a_end), (b, b_end)))
        apart = a != b  # a node beside itself has each pair of children once only
        pairs = np.concatenate(
            [
                [a, a_one, b, b_one, differ],
                [a_one, a_end, b_one, b_end, differ],
                [a, a_one, b_one, b_end, differ + 1],
                np.stack([a_one, a_end, b, b_one, differ + 1])[:, apart],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        alive = (a_end > a) & (b_end > b) & (differ <= errors) & ~(single & (a == b))
        one, two = a[alive & single], b[alive & single]
        near = np.bitwise_count(prints[one] ^ prints[two]) <= errors
        found.append((one[near], two[near]))
        pairs = pairs[:, alive & ~single]
    return tuple(np.concatenate([x[i] for x in found] or [starts[:0]]) for i in (0, 1))


def joined(one: np.ndarray, two: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest that it is linked to over the pairs."""
    low = np.arange(n)
    while (low[one] != low[two]).any():
        np.minimum.at(low, np.maximum(low[one], low[two]), np.minimum(low[one], low[two]))
        while (low != low[low]).any():
            low = low[low]
    return low


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by shard, in tables of whole shards, with the places where shards begin."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
        begins = _begins(rest)
        if len(begins) > 1:
            yield rest.slice(0, begins[-1]), begins[:-1]
            rest = rest.slice(begins[-1])
    if rest:
        yield rest, _begins(rest)


def _begins(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows["fixed"].to_numpy(), rows["agreed"].to_numpy()])
    return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])


def _linked(batches):
    for rows, begins in _whole_shards(batches):
        # Signed order, in which the rows come, is that of the bits with the first one flipped.
        prints = rows["print"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        ends = np.append(begins[1:], len(prints))
        work = np.cumsum((ends - begins) ** 2) // SHARD**2
        cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(begins)]
        for first, last in zip(cuts, cuts[1:]):
            low = joined(*close_pairs(prints, begins[first:last], ends[first:last]), len(prints))
            moved = np.flatnonzero(low != np.arange(len(low)))
            yield {"a": rows["node"].take(low[moved]).combine_chunks(), "b": rows["node"].take(moved).combine_chunks()}


def _parts(fixed: int) -> list[int]:
    """The bits of ``fixed`` with each of ``ERRORS + 1`` parts of the others."""
    free = [i for i in range(BITS) if not fixed >> i & 1]
    cuts = [len(free) * i // (ERRORS + 1) for i in range(ERRORS + 2)]
    return [fixed | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes whose fingerprints (``print``, ``node``; each once) are close."""
    spark, kind = prints.sparkSession, prints.schema["node"].dataType.simpleString()
    rows, fixed, links = prints.withColumn("fixed", F.lit(0).cast("long")), [0], []
    while fixed:
        deals = [(_signed(bits), _signed(part)) for bits in fixed for part in _parts(bits)]
        parts = spark.createDataFrame(deals, "fixed long, part long")  # four for each set of bits dealt before
        rows = rows.join(F.broadcast(parts), "fixed").selectExpr("part as fixed", "print & part as agreed", "print", "node")
        large = stored(rows.groupBy("fixed", "agreed").count().where(F.col("count") > SHARD).drop("count"))
        fixed = [row["fixed"] % (1 << BITS) for row in large.select("fixed").distinct().collect()]
        small = rows.join(large, ["fixed", "agreed"], "left_anti") if fixed else rows
        shards = small.repartition("fixed", "agreed").sortWithinPartitions("fixed", "agreed", "print")
        links.append(stored(map_batches(shards, f"a {kind}, b {kind}", _linked)))
        rows = rows.join(large, ["fixed", "agreed"], "left_semi").drop("agreed")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``ERRORS`` bits, directly or over others.

    Words are runs of anything but ASCII white space, A-Z in lower case; fewer than three form one
    shingle. Returns for every row ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest id that the row's fingerprint is linked to, its own included).
    Texts without words, null included, have the fingerprint zero and are linked like others. Null
    ids are never the smallest unless a whole group has none. Other columns are not read.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def convert(batches):
        for batch in batches:
            for part in small_batches([batch]):
                found = np.array([fingerprint(x) for x in text_bytes(part["text"])], np.uint64)
                yield {"id": part["id"], "print": found.view(np.int64)}

    prints = stored(map_batches(rows, f"id {kind}, print long", convert))
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("node")))
    labels = components(fingerprint_links(nodes.where("node is not null")))
    placed = nodes.join(labels, "node", "left").selectExpr("print", "coalesce(component, node) as component_id")
    return prints.join(placed, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_with_close_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return similar_fingerprints(read_table(spark, source, "documents"))
