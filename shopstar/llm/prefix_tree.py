"""Tree of the openings that conversations share.

Conversations are taken in blocks of neighbouring ids. A block is indexed vertically: for every
position and turn, a bitset says which of its conversations hold that turn there. Starting from all
conversations, the bitset of an opening is intersected with those of the next turns, depth first;
each result is a longer opening, its bits counted are the conversations that share it, and those
that have no further turn end there. No block sees the whole tree, so the openings of all blocks
are then merged by a digest of their turns, and even one that every conversation shares arrives
as one row for each block.

Sums over everything below an opening must count each distinct opening once. So a first walk finds
the smallest conversation of every opening; the second walk counts an opening only in the block
that holds this conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, stored

BLOCK_CONVERSATIONS = 1024
#: A block also ends at this many turns, but never within a conversation.
BLOCK_TURNS = 1 << 17


@dataclass
class Conversation:
    """Digests and word counts of its turns, and which of its openings no smaller conversation has."""

    id: int
    turns: list[bytes] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    own_from: int | None = None
    own_leaf: bool = False


@dataclass
class Opening:
    """The conversations (``members``, a bitset) of a block that share their first ``depth`` turns."""

    above: int
    depth: int
    key: bytes
    members: int
    ended: int


def openings(block: list[Conversation]) -> list[Opening]:
    """All distinct openings of a block, each after the one above it."""
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    lengths: defaultdict[int, int] = defaultdict(int)
    for i, conversation in enumerate(block):
        lengths[len(conversation.turns)] |= 1 << i
        for at, turn in enumerate(conversation.turns):
            postings[at, turn] |= 1 << i
    found, waiting = [], [(-1, 0, b"", (1 << len(block)) - 1)]
    while waiting:
        above, depth, key, members = waiting.pop()
        found.append(Opening(above, depth, key, members, members & lengths.get(depth, 0)))
        here, going_on = len(found) - 1, members & ~found[-1].ended
        while going_on:
            turn = block[_lowest(going_on)].turns[depth]
            longer = members & postings[depth, turn]
            waiting.append((here, depth + 1, hashlib.blake2b(key + turn, digest_size=16).digest(), longer))
            going_on &= ~longer
    return found


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[Conversation]]:
    """Conversations in the order of their sorted rows; rows without a turn only describe theirs."""
    block: list[Conversation] = []
    n_turns = 0
    for batch in batches:
        for number, turn, words, own_from, own_leaf in zip(*(column.to_pylist() for column in batch.columns)):
            if not block or block[-1].id != number:
                if len(block) == size or n_turns >= BLOCK_TURNS:
                    yield block
                    block, n_turns = [], 0
                block.append(Conversation(number))
            if turn is not None:
                block[-1].turns.append(turn)
                block[-1].words.append(words)
                n_turns += 1
            elif own_from is not None:
                block[-1].own_from, block[-1].own_leaf = own_from, own_leaf
    if block:
        yield block


def _smallest(size, batches):
    for block in _blocks(batches, size):
        found = openings(block)
        yield {
            "key": [x.key for x in found],
            "depth": [x.depth for x in found],
            "id": [block[_lowest(x.members)].id for x in found],
            "goes_on": [x.members != x.ended for x in found],
        }


def _measured(size, batches):
    for block in _blocks(batches, size):
        found = openings(block)
        leaves, saved = [0] * len(found), [0] * len(found)
        for here in reversed(range(len(found))):  # all openings below one come after it
            x = found[here]
            first = block[_lowest(x.members)]
            if first.own_from is not None and x.depth >= first.own_from:
                saved[here] -= first.words[x.depth - 1] if x.depth else 0
                leaves[here] += first.own_leaf and x.depth == len(first.turns)
            saved[here] += x.members.bit_count() * first.words[x.depth - 1] if x.depth else 0
            if x.above >= 0:
                leaves[x.above] += leaves[here]
                saved[x.above] += saved[here]
        yield {
            "key": [x.key for x in found],
            "above": [found[x.above].key if x.depth else None for x in found],
            "depth": [x.depth for x in found],
            "id": [block[_lowest(x.members)].id for x in found],
            "n": [x.members.bit_count() for x in found],
            "leaves": leaves,
            "saved": saved,
            "ended": [",".join(str(block[i].id) for i in _places(x.ended)) or None for x in found],
        }


def _digests(batches):
    """SHA-256 of the ids that end at each opening, read block by block in their order."""
    key, running = None, None
    for batch in batches:
        done: dict[str, list] = {"key": [], "ends": []}
        for own, ended in zip(batch["key"].to_pylist(), batch["ended"].to_pylist()):
            if running is None or own != key:
                if running is not None:
                    done["key"].append(key)
                    done["ends"].append(running.hexdigest())
                key, running = own, hashlib.sha256(ended.encode())
            else:
                running.update(b"," + ended.encode())
        yield done
    if running is not None:
        yield {"key": [key], "ends": [running.hexdigest()]}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the sequence of the first ``depth`` turns, compared by role and text, from the
    one without turns (0) that all share. Turns are ordered by ``turn``, null first, ties by
    content; a null role or text equals an empty one. ``conversations`` (conv_id) may name more
    conversations, which count even without a turn. Rows without conv_id belong to none and are
    left out. Repeated rows are turns of their own. Without any conversation there are no rows.
    Other columns are not read.

    Returns ``conv_id`` (the smallest that shares the opening), ``depth``, ``parent_conv_id`` (the
    smallest that shares the opening without its last turn), ``n_convs``, ``n_children`` (openings
    one turn longer), ``n_leaves`` (openings that begin so and never go on), ``saved_tokens``
    (words that need not be read again if all openings that begin so are read once each) and
    ``ends_sha256`` (digest of the ids, ascending and joined by commas, that end here).

    ``block`` conversations are indexed together. The turns of one conversation are held by one
    task, as 16-byte digests.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    label = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("id"),
        "turn",
        F.unhex(F.md5(label)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    ).where("id is not null")
    described = "null as turn, cast(null as binary) as digest, 0 as words"
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id is not null").selectExpr("cast(conv_id as long) as id", *described.split(", ")))
    rows = stored(rows)

    def in_order(table: DataFrame) -> DataFrame:
        ordered = table.repartitionByRange("id").sortWithinPartitions("id", "turn", "digest")
        return ordered.select("id", "digest", "words", "own_from", "own_leaf")

    plain = rows.selectExpr("*", "cast(null as long) as own_from", "false as own_leaf")
    smallest = map_batches(in_order(plain), "key binary, depth long, id long, goes_on boolean", partial(_smallest, block))
    smallest = smallest.groupBy("key").agg(F.min("depth").alias("depth"), F.min("id").alias("id"), F.max("goes_on").alias("goes_on"))
    owners = smallest.groupBy("id").agg(F.min("depth").alias("own_from"), F.max(~F.col("goes_on")).alias("own_leaf"))
    plain = plain.union(owners.selectExpr("id", *described.split(", "), "own_from", "own_leaf"))
    parts = stored(
        map_batches(
            in_order(plain), "key binary, above binary, depth long, id long, n long, leaves long, saved long, ended string", partial(_measured, block)
        )
    )

    nodes = stored(
        parts.groupBy("key").agg(
            F.first("above").alias("above"),
            F.min("depth").alias("depth"),
            F.min("id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in ("n", "leaves", "saved")],
        )
    )
    ended = parts.where("ended is not null").select("key", "id", "ended")
    ends = map_batches(ended.repartition("key").sortWithinPartitions("key", "id"), "key binary, ends string", _digests)
    children = nodes.where("above is not null").groupBy(F.col("above").alias("key")).agg(F.count("*").alias("children"))
    parents = nodes.join(children, "key").select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(ends, "key", "left")
        .join(children, "key", "left")
        .join(parents, "above", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            F.col("n").alias("n_convs"),
            F.coalesce("children", F.lit(0)).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
