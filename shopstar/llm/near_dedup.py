"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its ``SKETCH`` smallest values.
Equal sets are merged first. Inverted lists over single sketch values then bring together documents
whose sketches overlap. Similar documents share so many values that they must have one among their
rarest in common, so each document is listed under those only: a text of its own is listed nowhere,
and a common passage brings nobody together unless it makes up most of a text. Sets that fit into
their sketches never lose a similar one this way; larger ones do with a chance below ``MISSED``.
Parity bits of the full sets, which bound the difference of two sets from below, drop most other
pairs while a list is read. The rest are screened by the similarity that the sketch of their union
estimates, and confirmed on the full shingle sets.

Long lists are not multiplied out. Each is compared with the document in its middle first, which
joins most copies of one text, as edited copies are closer to their original than to each other; afterwards only documents that are still apart from the largest
component of their list are compared with the rest of it. This loses nothing, as comparisons within
one component could not change the result.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table, stored
from shopstar.llm.words import hash_words, small_batches, text_bytes, windows

SKETCH = 64
#: Chance, at most, that cut sketches of two sets at the threshold share fewer values than expected.
MISSED = 1e-6
#: Standard deviations by which a sketch's estimate may fall below the threshold.
SLACK = 5
#: 64-bit words of the parity bits that bound the difference of two sets.
PARITY_WORDS = 4
#: Members of a list that tell which document lies in its middle.
DRAWN = 8
#: Comparisons with one document that share a task, about.
COMPARED_TOGETHER = 250


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; short texts are one shingle, blank ones none."""
    words, counts = hash_words(texts, lower=True)
    every, ends = windows(words, size), np.cumsum(counts)
    out = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        own = every[end - n : end - size + 1] if n >= size else windows(words[end - n : end], n) if n else words[:0]
        out.append(np.unique(own))
    return out


@functools.cache
def _least_shared(n_shingles: int, percent: int) -> int:
    """How many sketch values a set of this size shares with every similar set, at least."""
    if 100 * n_shingles < percent * (SKETCH + 1):  # it and all similar sets fit into their sketches
        return -(-n_shingles * percent // 100)
    # Each value in the sketch of the union is a shared one with at least this probability.
    share, chance = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        chance += math.comb(SKETCH, shared) * share**shared * (1 - share) ** (SKETCH - shared)
        if chance > MISSED:
            return shared
    return SKETCH


def listed_values(n_shingles: int, percent: int) -> int:
    """How many of its rarest sketch values a set lists: similar sets have one of these in common."""
    return min(n_shingles, SKETCH) - _least_shared(n_shingles, percent) + 1


def parity_bits(values: np.ndarray) -> np.ndarray:
    """Whether each of 256 hash classes holds an odd number of shingles.

    Every shingle that only one of two sets has flips one bit, so the bits never differ in more
    places than the sets do.
    """
    odd = np.bincount((values >> np.uint64(56)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links (``a``, ``b``).

    Every round joins each node to its smallest neighbour and contracts the links, until none is left.
    """
    edges = stored(links.where("a <> b").selectExpr("a", "b").union(links.where("a <> b").selectExpr("b", "a")).distinct())
    labels = edges.selectExpr("a as node", "a as component").distinct()
    while not edges.isEmpty():
        least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        labels = stored(
            labels.join(least, F.col("component") == F.col("a"), "left").selectExpr("node", "coalesce(low, component) as component")
        )
        edges = edges.join(least, "a").selectExpr("low as a", "b as other")
        edges = edges.join(least.selectExpr("a as other", "low as b"), "other").where("a <> b").select("a", "b")
        edges = stored(edges.distinct())
    return labels


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch leaves the threshold possible; a sketch is the beginning of a sorted set."""
    kind = pairs.schema["a"].dataType.simpleString()
    sketches = sets.selectExpr("node", f"substring(shingles, 1, {8 * SKETCH}) as sketch", "length(shingles) div 8 as n")
    rows = pairs.join(sketches.selectExpr("node as a", "sketch as sketch_a", "n as n_a"), "a")
    rows = rows.join(sketches.selectExpr("node as b", "sketch as sketch_b", "n as n_b"), "b")
    rows = rows.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")

    def screen(batches):
        for batch in batches:
            keep = []
            for one, two in zip(batch["sketch_a"], batch["sketch_b"]):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                union = np.union1d(one, two)
                # Beyond the end of a cut sketch nothing is known of its set.
                ends = [x[-1] for x in (one, two) if len(x) == SKETCH]
                known = union[union <= min(ends)] if ends else union
                shared = np.isin(known, one, assume_unique=True) & np.isin(known, two, assume_unique=True)
                share, least = shared.mean(), percent / 100
                slack = SLACK * np.sqrt(least * (1 - least) / len(known)) if ends else 1e-9
                keep.append(bool(share >= least - slack))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(rows.select("a", "b", "sketch_a", "sketch_b"), f"a {kind}, b {kind}", screen)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.

    ``a`` of a pair may meet any number of partners: these are dealt into slices, each with its
    own copy of the set of ``a``, and read one after another.
    """
    kind = pairs.schema["a"].dataType.simpleString()
    pairs = stored(pairs)
    busy = pairs.groupBy("a").agg((F.count("*") / COMPARED_TOGETHER + 1).cast("int").alias("slices"))
    dealt = pairs.join(busy, "a").selectExpr("a", "b", "cast(pmod(xxhash64(b), slices) as int) as slice")
    members = dealt.join(sets.withColumnRenamed("node", "b"), "b").select("a", "slice", "b", "shingles")
    hubs = dealt.select("a", "slice").distinct().join(sets.withColumnRenamed("node", "a"), "a")
    rows = hubs.selectExpr("a", "slice", "true as hub", "a as b", "shingles").union(
        members.selectExpr("a", "slice", "false as hub", "b", "shingles")
    )
    rows = rows.repartition("a", "slice").sortWithinPartitions("a", "slice", F.desc("hub"))

    def compare(batches):
        own = np.zeros(0, np.uint64)
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (hub, packed) in enumerate(zip(batch["hub"].to_pylist(), batch["shingles"])):
                held = np.frombuffer(packed.as_buffer(), np.uint64)
                if hub:
                    own = held.copy()
                else:
                    shared = len(np.intersect1d(own, held, assume_unique=True))
                    keep[i] = 100 * shared >= percent * (len(own) + len(held) - shared)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))

    return map_batches(rows, f"a {kind}, b {kind}", compare)


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, A-Z in lower case. Returns for every row
    ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row itself). Texts without words, null included, have no
    shingles and no links. Rows that repeat an id belong together. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            for part in small_batches([batch]):
                sets = shingle_sets(text_bytes(part["text"]), shingle)
                # Two sums over all values tell sets apart like a 128-bit digest.
                yield {
                    "id": part["id"],
                    "n": [len(x) for x in sets],
                    "sum_a": np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64),
                    "sum_b": np.array([(x * (x >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64),
                    "sketch": _lists([x[:SKETCH] for x in sets]),
                    "bits": _lists([parity_bits(x).view(np.uint64) for x in sets]),
                }

    own = ["n", "sum_a", "sum_b"]
    sketched = stored(map_batches(rows, f"id {kind}, n long, sum_a long, sum_b long, sketch array<long>, bits array<long>", sketch))
    classes = stored(
        sketched.where("n > 0").groupBy(*own).agg(F.min("id").alias("node"), F.first("sketch").alias("sketch"), F.first("bits").alias("bits")).where("node is not null")
    )

    # Values that no other sketch holds come first in the order of rarity, so most texts list nothing.
    values = classes.select("node", "n", F.explode("sketch").alias("key"))
    lengths = values.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    common = values.join(lengths, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("common"))
    rarest = F.array(*[F.lit(listed_values(n, percent)) for n in range(1, SKETCH + 1)])
    held = F.least("n", F.lit(SKETCH)).cast("int")
    slots = F.element_at(rarest, held) - (held - F.size("common"))
    listed = common.withColumn("slots", slots).where("slots > 0")
    listed = listed.select("node", F.explode(F.slice("common", F.lit(1), F.col("slots"))).alias("value")).select("node", "value.key")
    lengths = listed.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    listed = stored(listed.join(lengths, "key").join(classes.select("node", "n", "bits"), "node"))

    candidates = listed.select("node").distinct()

    def full_sets(batches):
        for batch in batches:
            for part in small_batches([batch]):
                sets = shingle_sets(text_bytes(part["text"]), shingle)
                yield {"node": part["id"], "shingles": [x.tobytes() for x in sets]}

    sets = stored(map_batches(rows.join(candidates, F.col("id") == F.col("node"), "left_semi"), f"node {kind}, shingles binary", full_sets))
    # Similar sets differ in at most this share of their summed sizes, and so do their parity bits.
    differ = " + ".join(f"bit_count(bits[{i}] ^ other_bits[{i}])" for i in range(PARITY_WORDS))
    alike = (
        f"100 * least(n, other_n) >= {percent} * greatest(n, other_n) "
        f"and ({differ}) * {100 + percent} <= {100 - percent} * (n + other_n)"
    )

    # The document nearest to a few drawn members lies in the middle of the list's copies.
    drawn = listed.groupBy("key").agg(
        *[F.min(F.struct(F.xxhash64(F.lit(i), "node").alias("order"), "bits")).alias(f"drawn_{i}") for i in range(DRAWN)]
    )
    away = " + ".join(f"bit_count(bits[{w}] ^ drawn_{i}.bits[{w}])" for i in range(DRAWN) for w in range(PARITY_WORDS))
    hubs = listed.join(drawn, "key").selectExpr("key", f"struct({away} as away, node) as hub").groupBy("key").agg(F.min("hub").alias("hub"))
    hubs = hubs.selectExpr("key", "hub.node as other").join(
        classes.selectExpr("node as other", "n as other_n", "bits as other_bits"), "other"
    )
    pairs = listed.join(hubs, "key")
    pairs = pairs.where(f"node <> other and {alike}").selectExpr("other as a", "node as b").distinct()
    links = stored(_confirmed(_estimated(pairs, sets, percent), sets, percent))

    labels = components(links)
    # Two documents may share many lists; only the first of these compares them.
    own_keys = listed.groupBy("node").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    placed = listed.join(own_keys, "node").join(labels, "node", "left")
    placed = placed.selectExpr("key", "node", "n", "bits", "keys", "coalesce(component, node) as component")
    largest = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts")
    )
    apart = placed.join(largest.where("parts > 1").selectExpr("key", "most.component as largest"), "key").where("component <> largest")
    rest = placed.selectExpr("key", "node as other", "n as other_n", "bits as other_bits", "keys as other_keys", "component as other_component")
    pairs = apart.join(rest, "key").where(f"component <> other_component and {alike} and key = array_intersect(keys, other_keys)[0]")
    pairs = pairs.selectExpr("least(node, other) as a", "greatest(node, other) as b").distinct()
    more = _confirmed(_estimated(pairs, sets, percent), sets, percent)
    # These links join components, not documents, so few are left to follow.
    for end in ("a", "b"):
        more = more.join(labels.selectExpr(f"node as {end}", f"component as of_{end}"), end, "left")
    merged = components(more.selectExpr("coalesce(of_a, a) as a", "coalesce(of_b, b) as b")).selectExpr("node as own", "component as whole")

    joined = sketched.drop("sketch", "bits").join(classes.drop("sketch", "bits"), own, "left").join(labels, "node", "left")
    joined = joined.selectExpr("id", "n", "coalesce(component, node, id) as own").join(merged, "own", "left")
    return joined.selectExpr("id", "n as n_shingles", "coalesce(whole, own) as component_id").selectExpr(
        f"id as `{id_col}`", "n_shingles", "component_id", "id <=> component_id as kept"
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, source, "documents"), shingle=3, percent=85)
