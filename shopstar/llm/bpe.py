"""Byte-pair encoding of whole texts and decoding back.

``encode`` splits normalised text into words and merges the bytes of each word by the ranks of a
vocabulary file. A word is held as a contiguous array of its parts beside the ranks of adjacent
pairs: the smallest rank is looked up, its boundary deleted, and the two neighbouring ranks are
refreshed, until no pair has a rank. Long runs without a break use a heap instead of the scan, so
their cost stays near linear. Finished words are remembered, as texts repeat most of their words.

Supported are vocabulary files with NFC, white-space and lower-case normalisation, byte-level
symbols and an end-of-word suffix. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table, tokenizer_file
from shopstar.llm.words import small_batches, text_bytes

#: Words remembered in a Python worker; the memory starts anew when it is full.
REMEMBERED_WORDS = 300_000
#: Above this many parts a heap finds the smallest rank.
SCANNED_PARTS = 200
#: A pair's rank stands above the id of the merged token in one integer.
_ID_BITS = 32
_NO_RANK = 1 << 62
_TOKEN = (1 << _ID_BITS) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge ranks, ids and special tokens of a vocabulary file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.specials.items()]}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank << _ID_BITS | ids[left + right]
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + self.suffix] for s in symbols]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [*(self.inner[b] for b in word[:-1]), self.last[word[-1]]]
        if len(parts) > SCANNED_PARTS:
            return self._merge_long(parts)
        find = self.merges.get
        ranks = [find(pair, _NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NO_RANK:
            at = ranks.index(best)
            parts[at : at + 2] = [best & _TOKEN]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = find((parts[at], parts[at + 1]), _NO_RANK)
            if at:
                ranks[at - 1] = find((parts[at - 1], parts[at]), _NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        alive: list[int | None] = list(parts)
        heap: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(alive) and (found := self.merges.get((alive[left], alive[right]))):
                heapq.heappush(heap, (found, left, right))

        for left in range(len(parts) - 1):
            offer(left, left + 1)
        while heap:
            found, left, right = heapq.heappop(heap)
            if alive[left] is None or alive[right] is None or after[left] != right:
                continue
            if self.merges.get((alive[left], alive[right])) != found:
                continue
            alive[left], alive[right] = found & _TOKEN, None
            after[left] = after[right]
            if after[right] < len(alive):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in alive if p is not None]

    def words_of(self, text: str) -> list[str]:
        """The words of a text without special tokens; case is folded character by character."""
        if not text.isascii():
            text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        return self.words.findall(text.lower() if text.isascii() else text)


class _Remembered(dict):
    """Results by their short keys; it starts anew when it is full."""

    def keep(self, key: bytes | str, value: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(key) < 100:
            self[key] = value
        return value


class _Words(_Remembered):
    """Ids of white-space separated chunks as little-endian bytes, found on first use.

    The words of a chunk are remembered, too, as they return beside other punctuation.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.single = _Remembered()

    def __missing__(self, chunk: bytes) -> bytes:
        return self.keep(chunk, b"".join(map(self._word, self.vocabulary.words_of(chunk.decode()))))

    def _word(self, word: str) -> bytes:
        ids = self.single.get(word)
        return ids if ids is not None else self.single.keep(word, array("I", self.vocabulary.merge(word.encode())).tobytes())


@functools.lru_cache(maxsize=2)
def _words(source: str) -> _Words:
    return _Words(Vocabulary(source))


class _Spellings(_Remembered):
    """The decoded text of a chunk's id bytes, found on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens

    def __missing__(self, ids: bytes) -> bytes:
        return self.keep(ids, " ".join(map(self.tokens.__getitem__, array("I", ids))).encode())


@functools.lru_cache(maxsize=2)
def _spellings(source: str) -> _Spellings:
    return _Spellings(_words(source).vocabulary)


def _encode_chunks(text: bytes, words: _Words) -> list[bytes]:
    """The ids of each white-space separated chunk and of each special token, as bytes."""
    if b"<|" not in text:
        return list(map(words.__getitem__, text.split()))
    out, at, decoded = [], 0, text.decode()
    for found in words.vocabulary.special.finditer(decoded):
        out += map(words.__getitem__, decoded[at : found.start()].encode().split())
        out.append(np.array([words.vocabulary.specials[found[0]]], "<u4").tobytes())
        at = found.end()
    return [*out, *map(words.__getitem__, decoded[at:].encode().split())]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Arrow lists of ids from little-endian unsigned 32-bit bytes."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(texts: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the vocabulary file at the path ``vocabulary``.

    Returns ``id_col`` and ``ids`` (array of int), one row for each row; other columns are not
    read. Null and blank texts have an empty array.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = texts.sparkSession.sparkContext.broadcast(file.read())

    def convert(batches):
        words = _words(source.value)
        for batch in batches:
            for part in small_batches([batch]):
                yield {"id": part["id"], "ids": id_lists([b"".join(_encode_chunks(x, words)) for x in text_bytes(part["text"])])}

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, ids array<int>", convert).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of every id list: its tokens joined by one space, special tokens included.

    A column called ``name`` is replaced. Null lists decode to an empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = encoded.sparkSession.sparkContext.broadcast(file.read())

    def convert(batches):
        token = _words(source.value).vocabulary.tokens.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [" ".join(map(token, ids or ())) for ids in part[ids_col].to_pylist()]
                yield part.append_column(name, pa.array(texts, pa.string()))

    rows = encoded.drop(name)
    return map_batches(rows, f"{_ddl(rows)}, {name} string", convert)


def digests(texts: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass and return what identifies the results.

    The columns are ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8). Null texts count as empty.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = texts.sparkSession.sparkContext.broadcast(file.read())

    def convert(batches):
        words, spelled = _words(source.value), _spellings(source.value)
        for batch in batches:
            for part in small_batches([batch]):
                chunks = [_encode_chunks(x, words) for x in text_bytes(part["text"])]
                ids = [b"".join(x) for x in chunks]
                yield {
                    "id": part["id"],
                    "n_tokens": [len(x) // 4 for x in ids],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(b" ".join(map(spelled.__getitem__, filter(None, x)))).hexdigest() for x in chunks],
                }

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = map_batches(rows, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", convert)
    return found.withColumnRenamed("id", id_col)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def document_tokens(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return digests(read_table(spark, source, "documents"), vocabulary or tokenizer_file("word_bpe_49k.json"))
