"""Removal of passages that repeat anywhere in the corpus.

Windows of half the target length are looked up first; only those that repeat are extended to
twice their length and compared again. Not every short window is needed: each long window is
represented by the short one with the smallest hash inside it, so neighbouring long windows share
one and equal passages choose the same. Long windows with one representative form a run. Equal
runs are settled as a whole, so a passage copied thousands of times is spelled out once.

Texts are dealt into parts by a hash. What the parts find is summed up by hash alone, and each
part gets back only the repeated hashes that it holds; no group of copies meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table
from shopstar.llm.words import hash_words, mix, small_batches, text_bytes, windows

#: Parts of the texts for each partition of the input, so that a part fits into a task's memory.
PARTS = 4
_SHORT, _RUN, _LONG = 0, 1, 2
_FOUND = "kind int, hash long, first_id long, first_at long"


class _Runs:
    """Runs of long windows that share a representative, for a batch of texts."""

    def __init__(self, texts: list[bytes], length: int):
        words, self.counts = hash_words(texts)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        short, self.long = windows(words, length // 2), windows(words, length)
        doc = np.repeat(np.arange(len(texts)), self.counts)
        starts = np.flatnonzero(doc[: len(self.long)] == doc[length - 1 :]) if len(self.long) else np.zeros(0, int)
        least, place = short[starts], starts.copy()
        for step in range(1, length - length // 2 + 1):
            other = short[starts + step]
            smaller = other < least
            least[smaller], place[smaller] = other[smaller], starts[smaller] + step
        first = np.ones(len(starts), bool)
        first[1:] = (place[1:] != place[:-1]) | (doc[starts[1:]] != doc[starts[:-1]])
        begins = np.flatnonzero(first)
        ends = np.append(begins[1:], len(starts)) - 1
        self.start, self.size = starts[begins], (ends - begins + 1)
        self.doc, self.short = doc[self.start], least[begins].view(np.int64)
        last = self.long[starts[ends]] if len(begins) else self.long[:0]
        self.hash = mix(self.long[self.start] * np.uint64(3) + last + self.size.astype(np.uint64)).view(np.int64)

    def keep(self, some: np.ndarray) -> None:
        self.start, self.size, self.doc, self.short, self.hash = (
            x[some] for x in (self.start, self.size, self.doc, self.short, self.hash)
        )

    def spelled_out(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word index and run number of every long window of some runs."""
        run = np.repeat(np.flatnonzero(some), self.size[some])
        sizes = self.size[some]
        step = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.start[run] + step, run


class _Found:
    """Repeated hashes of one kind with their first places."""

    def __init__(self, table: pa.Table, kind: int):
        rows = table["kind"].to_numpy() == kind if table.num_rows else np.zeros(0, bool)
        hashes = table["hash"].to_numpy()[rows]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids, self.places = (table[c].to_numpy()[rows][order] for c in ("first_id", "first_at"))

    def where(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash was found, and its row."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return (self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)), at

    def later(self, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each hash also has an earlier place."""
        found, at = self.where(hashes)
        if not len(self.hashes):
            return found
        return found & ((self.ids[at] != ids) | (self.places[at] != places))


def _batches(table: pa.Table):
    for batch in table.combine_chunks().to_batches():
        yield from small_batches([batch])


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start. All windows are judged
    on the input. ``length`` must be even, the ids whole numbers; a null id comes first. Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space) for
    every row. Null texts have no words. Rows that repeat an id count as one document, so they do
    not remove each other's words at equal places. Other columns are not read.
    """
    parts = PARTS * max(docs.rdd.getNumPartitions(), 1)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).selectExpr(
        "id", "coalesce(cast(id as long), -9223372036854775808) as place", "text",
        f"cast(pmod(xxhash64(id, text), {parts}) as int) as part",
    )
    kind = texts.schema["id"].dataType.simpleString()

    def shorts(batches):
        for batch in batches:
            for part in small_batches([batch]):
                runs = _Runs(text_bytes(part["text"]), length)
                own = part["part"].to_numpy()[runs.doc]
                yield {"hash": runs.short, "part": own}

    def runs_of(batch: pa.RecordBatch, found: pa.Table) -> tuple[_Runs, np.ndarray]:
        runs = _Runs(text_bytes(batch["text"]), length)
        runs.keep(_Found(found, _SHORT).where(runs.short)[0])
        return runs, batch["place"].to_numpy()

    def rows(batch: pa.RecordBatch, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.Table:
        part = np.full(len(hashes), batch["part"][0].as_py(), np.int32)
        return pa.table({"hash": hashes, "id": ids, "at": places, "part": part})

    nothing = pa.table({"hash": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "at": pa.array([], pa.int64()), "part": pa.array([], pa.int32())})

    def extended(held: pa.Table, found: pa.Table) -> pa.Table:
        out = [nothing]
        for batch in _batches(held):
            runs, ids = runs_of(batch, found)
            out.append(rows(batch, runs.hash, ids[runs.doc], runs.start - runs.offsets[runs.doc]))
        return pa.concat_tables(out)

    def spelled(held: pa.Table, found: pa.Table) -> pa.Table:
        out, known = [nothing], _Found(found, _RUN)
        for batch in _batches(held):
            runs, ids = runs_of(batch, found)
            later = known.later(runs.hash, ids[runs.doc], runs.start - runs.offsets[runs.doc])
            at, run = runs.spelled_out(~later)
            doc = runs.doc[run]
            out.append(rows(batch, runs.long[at].view(np.int64), ids[doc], at - runs.offsets[doc]))
        return pa.concat_tables(out)

    def cleaned(held: pa.Table, found: pa.Table) -> pa.Table:
        known, single = _Found(found, _RUN), _Found(found, _LONG)
        out = {"id": [], "n_words": [], "n_removed": [], "text": []}
        for batch in _batches(held):
            runs, ids = runs_of(batch, found)
            later = known.later(runs.hash, ids[runs.doc], runs.start - runs.offsets[runs.doc])
            whole, _ = runs.spelled_out(later)
            at, run = runs.spelled_out(~later)
            doc = runs.doc[run]
            at = at[single.later(runs.long[at].view(np.int64), ids[doc], at - runs.offsets[doc])]
            edges = np.zeros(runs.offsets[-1] + 1, np.int64)
            np.add.at(edges, np.concatenate([whole, at]), 1)
            np.add.at(edges, np.concatenate([whole, at]) + length, -1)
            stays = np.cumsum(edges[:-1]) == 0
            for i, text in enumerate(text_bytes(batch["text"])):
                words, own = text.split(), stays[runs.offsets[i] : runs.offsets[i + 1]]
                left = words if own.all() else [words[j] for j in np.flatnonzero(own)]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(left))
                out["text"].append(b" ".join(left).decode())
            out["id"].append(batch["id"])
        if not out["id"]:
            out["id"] = [held["id"].combine_chunks().slice(0, 0)] if held.num_rows else []
        if not held.num_rows:
            return pa.table({"id": held["id"], **{c: pa.array([], t) for c, t in (("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()))}})
        return pa.table({**out, "id": pa.chunked_array(out["id"])})

    def repeated(occurrences: DataFrame, kind: int) -> DataFrame:
        """Repeated hashes with their first places, for every part that holds them."""
        return (
            occurrences.groupBy("hash")
            .agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("first"), F.collect_set("part").alias("parts"))
            .where("n > 1")
            .selectExpr("explode(parts) as part", f"{kind} as kind", "hash", "first.id as first_id", "first.at as first_at")
        )

    def by_part(found: DataFrame, step, schema: str) -> DataFrame:
        return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(step, schema)

    short = map_batches(texts.select("text", "part"), "hash long, part int", shorts)
    short = short.groupBy("hash").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).where("n > 1")
    found = short.selectExpr("explode(parts) as part", f"{_SHORT} as kind", "hash", "0L as first_id", "0L as first_at")
    occurrence = "hash long, id long, at long, part int"
    found_runs = found.union(repeated(by_part(found, extended, occurrence), _RUN))
    found_all = found_runs.union(repeated(by_part(found_runs, spelled, occurrence), _LONG))
    return by_part(found_all, cleaned, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def unique_passages(spark: SparkSession, source: str) -> DataFrame:
    """All documents without the 20-word passages that stand earlier in the corpus."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
