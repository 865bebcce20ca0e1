"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full sequences and one remainder. Which remainders share a sequence is a
cutting-stock problem: a linear program over the histogram of piece lengths chooses patterns (how
many pieces of each length a sequence holds), and a knapsack by dynamic programming prices new
patterns until none improves the plan. Rounded patterns are then assigned to the pieces by their
rank within each length. Only the histogram, which has a fixed number of bins, reaches the driver.
"""

from __future__ import annotations

import functools
import json
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.bpe import byte_symbols
from shopstar.llm.tables import map_batches, read_table, tokenizer_file
from shopstar.llm.words import small_batches, text_bytes
from shopstar.session import new_run_dir
from shopstar.sources.sinks import materialize

#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Piece lengths are planned in steps of so many tokens.
GRAIN = 8
#: The plan is final when at most this share of its sequences could be saved.
TOLERANCE = 0.002
#: Pieces ranked together in one window group, about.
RANKED_TOGETHER = 50_000
REMEMBERED_CHUNKS = 250_000
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class _Chunks(dict):
    """Ids (little-endian bytes) of the pieces of a text between single spaces, found on first use."""

    def __init__(self, encoding: tiktoken.Encoding, lead: str):
        self.encoding, self.lead = encoding, lead

    def __missing__(self, chunk: bytes) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(self.lead + chunk.decode()), "<u4").tobytes()
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = ids
        return ids


class Encoder:
    """Ids of whole texts under a byte-level vocabulary file; special tokens in a text count as such."""

    def __init__(self, source: str):
        spec = json.loads(source)
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in specials}
        self.encoding = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        self.marks = [t.encode() for t in specials]
        self.first, self.later = _Chunks(self.encoding, ""), _Chunks(self.encoding, " ")

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        A space belongs to the word after it, so texts are cut before single spaces and equal
        chunks encoded once. Texts with runs of white space or special tokens are encoded whole.
        """
        if any(run in text for run in (b"  ", b" \n", b" \t", b" \r", b" \v", b" \f", *self.marks)) or _WIDE_SPACE.search(text):
            return np.array(self.encoding.encode(text.decode(), allowed_special="all"), "<u4").tobytes()
        first, *later = text.split(b" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@functools.lru_cache(maxsize=1)
def _encoder(source: str) -> Encoder:
    return Encoder(source)


def cut_documents(docs: DataFrame, vocabulary: str, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut it every ``length`` ids.

    One row per piece: ``id``, ``start``, ``length``, ``ids``, ``ids_crc32`` and ``doc_tokens``.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def convert(batches):
        encoder = _encoder(source.value)
        kept = "<u2" if max(encoder.encoding.max_token_value, end_id) < 1 << 16 else "<u4"
        width = np.dtype(kept).itemsize
        for batch in batches:
            for part in small_batches([batch]):
                texts = [encoder.encode(x) + end for x in text_bytes(part["text"])]
                cuts = [(i, at, len(x) // 4) for i, x in enumerate(texts) for at in range(0, len(x) // 4, length)]
                short = [np.frombuffer(x, "<u4").astype(kept).tobytes() for x in texts]
                yield {
                    "id": part["id"].take(pa.array([i for i, _, _ in cuts])),
                    "start": [at for _, at, _ in cuts],
                    "length": [min(length, n - at) for _, at, n in cuts],
                    "ids": [short[i][width * at : width * (at + length)] for i, at, _ in cuts],
                    "ids_crc32": [zlib.crc32(texts[i][4 * at : 4 * (at + length)]) for i, at, _ in cuts],
                    "doc_tokens": [n for _, _, n in cuts],
                }

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = "start long, length long, ids binary, ids_crc32 long, doc_tokens long"
    return map_batches(rows, f"id {rows.schema['id'].dataType.simpleString()}, {columns}", convert)


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the greatest value: an unbounded knapsack by dynamic programming."""
    worth, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            options = worth[room - sizes[:fits]] + values[:fits]
            best = int(options.argmax())
            if options[best] > worth[room] + 1e-12:
                worth[room], taken[room] = options[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return worth[capacity], pattern


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns (pieces of each size) and how many sequences use each, covering ``demand`` exactly."""
    sizes = np.array(sorted(size for size, n in demand.items() if n), int)
    if not len(sizes):
        return []
    left = np.array([demand[size] for size in sizes.tolist()], float)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / (capacity // sizes))
    amounts = left / (capacity // sizes)
    # Prices in proportion to size are feasible: no plan needs fewer sequences than full ones. New
    # patterns are priced near them, as the prices of early plans swing widely.
    fair = sizes / capacity
    bound = (fair * left).sum()
    while amounts.sum() > bound * (1 + TOLERANCE):
        prices = inverse.sum(axis=0)
        for weight in (0.9, 0.5, 0):
            value, pattern = _best_pattern(np.maximum(weight * fair + (1 - weight) * prices, 0), sizes, capacity)
            if (prices * pattern).sum() > 1 + 1e-9:
                break
        if (prices * pattern).sum() <= 1 + 1e-9:
            break
        if not weight:
            bound = max(bound, (prices * left).sum() / value)
        change = (inverse * pattern).sum(axis=1)
        ratios = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts -= step * change
        amounts[leaving] = step
        basis[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    plan = []
    for at in np.argsort(-amounts):
        pattern = basis[:, at]
        used = pattern > 0
        times = min(int(amounts[at] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():  # what rounding left over: fill sequences with the longest pieces first
        pattern, room = np.zeros(len(sizes)), capacity
        for at in np.flatnonzero(left)[::-1]:
            pattern[at] = min(left[at], room // sizes[at])
            room -= int(pattern[at]) * sizes[at]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return [(n, {int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}) for n, p in plan]


def _plan_rows(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, pieces in a sequence, first sequence) of every pattern part."""
    rows, ranked, sequence = [], {}, 0
    for times, pattern in plan:
        for size, pieces in pattern.items():
            start = ranked.get(size, 0)
            ranked[size] = start + times * pieces
            rows.append((size, start, ranked[size], pieces, sequence))
        sequence += times
    return rows


def pack(
    docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign all tokens of all documents to sequences of at most ``length`` ids.

    A document's ids are those of its whole text and ``end_id`` after them; null texts count as
    empty and have the end id alone. ``length`` must be a multiple of 8. Returns one row per
    piece: ``id_col``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (CRC-32 of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, without gaps from 0, and ``ids``,
    the ids themselves as little-endian unsigned integers of 2 bytes (4 if the vocabulary has
    more than 65,536 ids). Repeated rows are packed
    like any other; an empty table gives no rows. Other columns are not read.
    """
    if length % GRAIN:
        raise ValueError(f"length must be a multiple of {GRAIN}")
    cut = cut_documents(docs, vocabulary, length, end_id, id_col, text_col).withColumn("piece", F.monotonically_increasing_id())
    # Stored by column, so that planning reads no ids.
    cut = materialize(cut, new_run_dir(docs.sparkSession, "packing"), "pieces")
    pieces = cut.drop("ids").withColumn("size", F.expr(f"cast(ceil(length / {GRAIN}) as int)"))
    demand = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        _plan_rows(cutting_plan(demand, length // GRAIN)),
        "size int, from_rank long, to_rank long, pieces long, first_sequence long",
    )
    parts = sum(demand.values()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("part", F.expr(f"pmod(xxhash64(id, start, ids_crc32), {parts})"))
    before = pieces.groupBy("size", "part").count().selectExpr(
        "size", "part", "sum(count) over (partition by size order by part) - count as ranks_before"
    )
    ranked = pieces.join(before, ["size", "part"]).selectExpr(
        "*",
        "ranks_before + row_number() over (partition by size, part order by id, start, ids_crc32, doc_tokens) - 1 as rank",
    )
    # The plan has at most a row for each size and pattern, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= from_rank and rank < to_rank")
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div pieces")).selectExpr(
        "piece", "sequence_id",
        "sum(length) over (partition by sequence_id order by size desc, rank rows unbounded preceding) - length as offset",
    )
    return cut.join(placed, "piece").selectExpr(
        f"id as `{id_col}`", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"
    )


def packed_documents(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack(read_table(spark, source, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
