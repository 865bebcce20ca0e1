"""Toxicity scores from a learned lexicon with tolerance for misspellings.

The lexicon (whole words, and stems that take any ending) is learned from labelled documents and
kept as a trie. A Levenshtein automaton for each word of a text is run down the trie, so one wrong,
missing or extra letter does not hide a term. Hits are weighed by a window of words around them:
terms inside quotation marks or next to a reporting verb count less than terms used as abuse. A
logistic model over the weighed hits gives the score.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.near_dedup import shingle_sets
from shopstar.llm.tables import map_batches, read_table, stored
from shopstar.llm.words import small_batches, text_bytes

#: Labelled documents that the model is fitted on, at most; taken by a hash of their ids.
FITTED_DOCUMENTS = 20_000
STEM_LETTERS = (4, 5, 6)
LEAST_DOCUMENTS = 5
#: Chance (log10) below which a term cannot have met toxic labels by accident.
ACCIDENT = -8
WINDOW = 6
QUOTED_WEIGHT = 0.3
MISSPELLED_WEIGHT = 0.7
REMEMBERED_WORDS = 400_000
QUOTES = "\"“”„«»‘’"
REPORTING = frozenset("said says wrote called quoted reported dit écrit appelé sagte schrieb nannte dijo escribió llamó".split())
_WORD = re.compile(r"[^\W_]+")


class Lexicon:
    """A trie of terms; a term that ends in ``*`` is a stem."""

    def __init__(self, terms: tuple[str, ...]):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node["stem" if term.endswith("*") else "word"] = True
        self.stems = tuple(t[:-1] for t in terms if t.endswith("*"))
        loose = [t for t in terms if len(t) >= 5 and not t.endswith("*")]
        self.whole = frozenset(t for t in terms if not t.endswith("*"))
        # One edit leaves the first or the last half of a term intact.
        self.heads = tuple({t[: len(t) // 2] for t in loose})
        self.tails = tuple({t[-(len(t) // 2) :] for t in loose})

    def distance(self, word: str) -> int | None:
        """Edits to the nearest term: 0 or, for words of five letters or more, 1; None beyond."""
        if word in self.whole or self.stems and word.startswith(self.stems):
            return 0
        if len(word) >= 5 and (word.startswith(self.heads) or word.endswith(self.tails)) and self._accepts(word, 1):
            return 1
        return None

    def _accepts(self, word: str, most: int) -> bool:
        """Run the automaton of ``word`` down the trie: a state holds the edits for each prefix."""
        waiting = [(self.root, list(range(len(word) + 1)), 0)]
        while waiting:
            node, state, depth = waiting.pop()
            if node.get("word") and depth >= 5 and state[-1] <= most:
                return True
            for letter, below in node.items():
                if len(letter) > 1:
                    continue
                after = [state[0] + 1]
                for i, own in enumerate(word, 1):
                    after.append(min(state[i] + 1, after[-1] + 1, state[i - 1] + (own != letter)))
                if min(after) <= most:
                    waiting.append((below, after, depth + 1))
        return False


class _Hits(dict):
    """For a white-space separated chunk: edits to a term, or None; found on first use."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, chunk: str) -> int | None:
        found = [d for word in _WORD.findall(chunk) if (d := self.lexicon.distance(word)) is not None]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = best = min(found, default=None)
        return best


@functools.lru_cache(maxsize=2)
def _hits(terms: tuple[str, ...]) -> _Hits:
    return _Hits(Lexicon(terms))


def _quoted(words: list[str], at: int) -> bool:
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    opened = any(w[0] in QUOTES for w in [*before, words[at]])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in [words[at], *after] if w.rstrip(".,;:!?"))
    return opened and closed or not REPORTING.isdisjoint(w.strip(".,:;" + QUOTES) for w in before)


def features(text: str, hits: _Hits) -> tuple[float, float]:
    """Weighed hits of a text, on a log scale: all of them, and the misspelled ones alone.

    Misspelled hits count somewhat less in the first figure; the second lets labels correct that.
    """
    words = text.lower().split()
    weights = [0.0, 0.0]
    for at, edits in enumerate(map(hits.__getitem__, words)):
        if edits is not None:
            weights[edits] += QUOTED_WEIGHT if _quoted(words, at) else 1
    return float(np.log1p(weights[0] + MISSPELLED_WEIGHT * weights[1])), float(np.log1p(weights[1]))


@dataclass(frozen=True)
class Model:
    """Terms and the weights of (1, all hits, misspelled hits)."""

    terms: tuple[str, ...]
    weights: tuple[float, float, float]


def _terms_of(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w for w in words if len(w) >= 4} | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}


def _cover(where: dict[str, set[int]]) -> list[str]:
    """Terms that cover the toxic texts, each next term explaining the most that are left.

    Words that merely accompany a term are thus never chosen.
    """
    where, chosen, left = dict(where), [], set().union(*where.values())
    while where:
        counts = {t: len(d & left) for t, d in where.items()}
        best = max(counts, key=lambda t: (counts[t], not t.endswith("*"), len(t), t))
        if counts[best] < LEAST_DOCUMENTS:
            break
        chosen.append(best)
        left -= where.pop(best)
        where = {t: d for t, d in where.items() if counts[t] >= LEAST_DOCUMENTS}
    return chosen


def _chosen(documents: list[tuple[int, list[str]]], clean: dict[str, int], share: float) -> tuple[str, ...]:
    """The lexicon, from the print and the telling terms of every toxic text.

    ``clean`` counts the clean texts of each term, ``share`` is the share of toxic labels. Texts
    with one print are copies and count once. Whole words that toxic texts hold too often for an
    accident, and clean ones hardly ever, are terms of their own, also where they always stand
    beside others. Weaker words and stems must explain texts that no other term does.
    """
    where: dict[str, set[int]] = {}
    for own, terms in documents:
        for term in terms:
            where.setdefault(term, set()).add(own)
    where = {t: d for t, d in where.items() if len(d) >= LEAST_DOCUMENTS}
    strong = {t for t, d in where.items() if not t.endswith("*") and len(d) * np.log10(share) <= ACCIDENT and 20 * clean[t] <= len(d)}
    return tuple(dict.fromkeys([*_cover(where), *sorted(strong)]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic model by Newton's method, with a weak pull towards zero."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, pull = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip((x * weights).sum(axis=1), -30, 30)))
        slope = ((p - y)[:, None] * x).sum(axis=0) + (pull * weights).sum(axis=1)
        curve = np.einsum("ni,n,nj->ij", x, p * (1 - p) + 1e-9, x) + pull
        weights = weights - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return tuple(weights.tolist())


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id") -> Model:
    """Learn terms and weights from labelled texts (label 1 or 0; other rows are left out).

    At most ``FITTED_DOCUMENTS`` rows are used, chosen by a hash of their ids. Without toxic or
    without clean examples the lexicon is empty and every text gets the share of toxic labels.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("toxic in (0, 1)")

    def count(batches):
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(text_bytes(batch["text"]), batch["toxic"].to_pylist()):
                counts[toxic].update(_terms_of(text.decode()))
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            yield {"term": part, "clean": [counts[0][t] for t in part], "toxic": [counts[1][t] for t in part]}

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    share = (toxic + 0.5) / (clean + toxic + 1)
    base = (float(np.log(share / (1 - share))), 0.0, 0.0)
    if not clean or not toxic:
        return Model((), base)
    counts = map_batches(rows.select("text", "toxic"), "term string, clean long, toxic long", count)
    telling = (
        counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(f"toxic >= {LEAST_DOCUMENTS} and clean * {toxic} <= 0.02D * toxic * {clean}")
    )
    telling = {r["term"]: r["clean"] for r in telling.select("term", "clean").collect()}  # bounded by the fitted documents

    def mark(batches):
        for batch in batches:
            texts = text_bytes(batch["text"])
            # Copies with small changes mostly share their smallest shingle.
            prints = [int(x[0].view(np.int64)) if len(x) else 0 for x in shingle_sets(texts, 3)]
            yield {"print": prints, "terms": [sorted(_terms_of(t.decode()) & telling.keys()) for t in texts]}

    marked = map_batches(rows.where("toxic = 1").select("text"), "print long, terms array<string>", mark).collect()
    terms = _chosen([tuple(r) for r in marked], telling, share)
    if not terms:
        return Model((), base)

    def weigh(batches):
        for batch in batches:
            found = [features(t.decode(), _hits(terms)) for t in text_bytes(batch["text"])]
            yield {"exact": [x for x, _ in found], "near": [x for _, x in found], "toxic": batch["toxic"]}

    seen = np.array(map_batches(rows.select("text", "toxic"), "exact double, near double, toxic int", weigh).collect(), float)
    return Model(terms, _logistic(seen[:, :2], seen[:, 2]))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the score of every whole text (0 to 1) as ``name``; null texts count as empty.

    All rows and other columns stay; a column already called ``name`` is replaced.
    """
    rows = docs.drop(name)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def convert(batches):
        hits, (base, exact, near) = _hits(model.terms), model.weights
        for batch in batches:
            for part in small_batches([batch], text_col):
                found = [features(t.decode(), hits) for t in text_bytes(part[text_col])]
                logit = np.array([base + exact * x + near * y for x, y in found])
                yield {c: part[c] for c in part.schema.names} | {name: 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    return map_batches(rows, f"{fields}, `{name}` double", convert)


def training_rows(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts with labels for fitting; a fifth of all documents is held out by a checksum of the id."""
    ids = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 5 <> 0").select("doc_id", "toxic")
    ids = ids.orderBy(F.xxhash64("doc_id")).limit(FITTED_DOCUMENTS)
    # The limit bounds the ids, so the documents are not shuffled to meet them.
    return stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    model = fit(training_rows(read_table(spark, source, "labels"), docs))
    return score(docs, model, name="score").selectExpr(
        "doc_id",
        "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false) as held_out",
        "score",
        "cast(score >= 0.5 as int) as predicted",
    )
