"""Exact deduplication of documents that differ in white space only.

Every text is stripped of ASCII white space and hashed in chunks. A chunk's fingerprint is the
value of its bytes as a polynomial in 256 modulo a prime, so fingerprints of neighbouring chunks
combine into that of the whole text by shifting the first by the length of the second; a text is
never hashed as one piece. Documents with equal fingerprints are then compared chunk by chunk on
their real bytes, aggregated on the map side, so that no group is ever held in one place. Groups
in which some chunk differs are told apart by the SHA-256 of the text.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table, stored
from shopstar.llm.words import SPACES, small_batches, text_bytes

MODULUS = 2**125 - 9
CHUNK_BYTES = 1 << 16
_KEY = ["print_high", "print_low", "n_bytes"]


def chunk_print(chunk: bytes) -> tuple[int, int]:
    """Fingerprint and length of one chunk."""
    return int.from_bytes(chunk, "big") % MODULUS, len(chunk)


@functools.lru_cache(maxsize=4096)
def _shift(length: int) -> int:
    return pow(256, length, MODULUS)


def combine(first: tuple[int, int], second: tuple[int, int]) -> tuple[int, int]:
    """Fingerprint and length of two neighbouring pieces joined; associative."""
    return (first[0] * _shift(second[1]) + second[0]) % MODULUS, first[1] + second[1]


def fingerprint(text: bytes) -> tuple[int, int]:
    """Fingerprint and length of a whole text, combined from its chunks."""
    pieces = (chunk_print(text[i : i + CHUNK_BYTES]) for i in range(0, len(text), CHUNK_BYTES))
    return functools.reduce(combine, pieces, (0, 0))


def _prints(batches):
    for batch in batches:
        for part in small_batches([batch]):
            texts = [x.translate(None, SPACES) for x in text_bytes(part["text"])]
            found = [fingerprint(x) for x in texts]
            yield {
                "id": part["id"],
                "n_chars": pc.fill_null(pc.utf8_length(part["text"]), 0).cast("int64"),
                "print_high": [p >> 63 for p, _ in found],
                "print_low": [p & (1 << 63) - 1 for p, _ in found],
                "n_bytes": [n for _, n in found],
                "text_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
            }


def _chunks(batches):
    for batch in batches:
        for part in small_batches([batch]):
            out: dict[str, list] = {name: [] for name in [*_KEY, "place", "chunk"]}
            keys = zip(*(part[name].to_pylist() for name in _KEY))
            for key, text in zip(keys, text_bytes(part["text"])):
                text = text.translate(None, SPACES)
                for at in range(0, len(text), CHUNK_BYTES):
                    for name, value in zip(out, (*key, at, text[at : at + CHUNK_BYTES])):
                        out[name].append(value)
            yield out


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents whose texts are equal once ASCII white space is deleted.

    Returns for every row ``id_col``, ``keep_id`` (the row of the group that stays: the longest
    original text in code points, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the stripped text. Null texts count as empty, so empty texts form one
    group. A null id sorts first. Rows that repeat an id share its decision. Other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    prints = stored(
        map_batches(
            rows,
            f"id {kind}, n_chars long, print_high long, print_low long, n_bytes long, text_sha256 string",
            _prints,
        )
    )
    suspects = prints.groupBy(*_KEY).count().where("count > 1 and n_bytes > 0").drop("count")
    suspects = prints.select("id", *_KEY).join(suspects, _KEY).distinct()
    chunks = map_batches(
        rows.join(suspects, "id").select("text", *_KEY),
        "print_high long, print_low long, n_bytes long, place long, chunk binary",
        _chunks,
    )
    differing = (
        chunks.groupBy(*_KEY, "place")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least <> most")
        .select(*_KEY, F.lit(True).alias("differs"))
        .distinct()
    )
    classed = prints.join(differing, _KEY, "left").withColumn("told_apart", F.expr("if(differs, text_sha256, '')"))
    key = [*_KEY, "told_apart"]
    classed = classed.withColumn("told_apart", F.coalesce("told_apart", F.lit("")))
    groups = classed.groupBy(*key).agg(
        F.min(F.struct((-F.col("n_chars")).alias("length"), "id")).alias("best"), F.count("*").alias("group_size")
    )
    return classed.join(groups, key).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Exact copies among all documents: which stay and which row each copy repeats."""
    return exact_groups(read_table(spark, source, "documents"))
