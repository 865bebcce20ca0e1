"""A hidden Markov language model over words, trained and applied with Spark.

Hidden states emit frequent words directly. All other words share one symbol per state and are
scored by how often they were seen and by how they are spelled (a smoothed model of bytes after
the three before them), so any text has a probability. Baum-Welch runs over all training texts: every partition
computes expected counts, which are summed by symbol; only the model, whose size is fixed, passes
the driver. Rounds go on until texts that are set aside gain no more; the model returned has learned
from these as well. Texts are scored by the scaled forward recursion, which gives their exact likelihood.
Word counts cover the whole corpus and stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table, stored
from shopstar.llm.words import SPACES, hash_words, small_batches, text_bytes

STATES = 8
#: Words that states emit directly, and words whose counts the model carries; all others meet theirs by a join.
EMITTED, CARRIED = 32_768, 131_072
#: Training ends when a round adds no more than this share to the log-likelihood of the texts set aside.
LEAST_GAIN = 1e-3
#: One text in so many is set aside to tell when training ends.
SET_ASIDE = 16
#: Texts that give the states their first shape; training itself uses all texts.
SEED_TEXTS = 1_000
SEGMENT = 512
#: Tokens of texts that advance through the recursion side by side, about.
GROUP_TOKENS = 400_000
#: Tokens whose expected counts one task sums, about; every task sends a whole table of them.
TASK_TOKENS = 8_000_000
#: The token after the last word of a text.
END = np.uint64(0x5EED_0F_E2D)
#: Four-byte codes that the spelling model is fitted on, the most frequent ones.
SPELLINGS = 262_144
_SMOOTHING = 4.0
#: Taken off every count of a rare word and given to words by their spelling.
_DISCOUNT = 0.5


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the end of each text included, and the token count of each text."""
    words, counts = hash_words(texts, lower=True)
    return np.insert(words, np.cumsum(counts), END), counts + 1


@dataclass
class Spelling:
    """Probabilities (log10) of bytes after the three before them.

    Class 0 is the end of a word, 1 any unseen byte. Contexts that were never seen use the two
    last bytes alone.
    """

    classes: np.ndarray
    lines: np.ndarray  # line of ``logs`` for three classes
    logs: np.ndarray

    @staticmethod
    def fit(codes: np.ndarray, counts: np.ndarray) -> Spelling:
        letters = np.setdiff1d(np.unique(codes & 255), list(SPACES))
        classes = np.ones(256, np.int64)
        classes[letters] = np.arange(2, len(letters) + 2)
        classes[list(SPACES)] = 0
        size = len(letters) + 2
        grams = [classes[codes >> shift & 255] for shift in (24, 16, 8, 0)]
        contexts, line = np.unique((grams[0] * size + grams[1]) * size + grams[2], return_inverse=True)
        long, short = np.zeros((len(contexts), size)), np.zeros((size, size, size))
        np.add.at(long, (line, grams[3]), counts)
        np.add.at(short, tuple(grams[1:]), counts)
        share = (short.sum(axis=(0, 1)) + 1) / (short.sum() + size)
        for table in (short.sum(axis=0), short):
            share = (table + _SMOOTHING * share) / (table.sum(axis=-1, keepdims=True) + _SMOOTHING)
        share = share.reshape(size * size, size)
        long = (long + _SMOOTHING * share[contexts % (size * size)]) / (long.sum(axis=1, keepdims=True) + _SMOOTHING)
        lines = np.tile(np.arange(size * size, dtype=np.int32), size)
        lines[contexts] = size * size + np.arange(len(contexts))
        share = np.concatenate([share, long])
        share[:, 1] /= 256
        return Spelling(classes, lines.reshape(size, size, size), np.log10(share).astype(np.float32))

    def words(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of the spelling of every word."""
        own = self.classes[np.frombuffer(b"   " + b"\n".join([*texts, b""]).lower(), np.uint8)]
        now, one, two, three = own[3:], own[2:-1], own[1:-2], own[:-3]
        two = np.where(one == 0, 0, two)
        terms = self.logs[self.lines[np.where(two == 0, 0, three), two, one], now]
        terms[(now == 0) & (one == 0)] = 0
        starts = np.flatnonzero((now != 0) & (one == 0))
        return np.add.reduceat(terms, starts) if len(starts) else terms[:0]


def _spelled(texts: list[bytes]) -> np.ndarray:
    """Codes of four neighbouring bytes in the distinct words of some texts."""
    words = set(b" ".join(texts).lower().split())
    data = np.frombuffer(b"   " + b"   ".join(words) + b"   ", np.uint8).astype(np.int64)
    codes = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    return codes[codes & 0xFFFF != 0x2020]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of all tokens (``spelled`` false) and of four-byte codes of their spelling (true)."""

    def count(batches):
        held: dict[bool, list] = {False: [], True: []}
        for batch in batches:
            for part in small_batches([batch]):
                own = text_bytes(part["text"])
                held[False].append(np.unique(tokens_of(own)[0].view(np.int64), return_counts=True))
                held[True].append(np.unique(_spelled(own), return_counts=True))
                for kind, parts in held.items():
                    if len(parts) > 8:
                        held[kind] = [_summed(parts)]
        for kind, parts in held.items():
            if parts:
                keys, counts = _summed(parts)
                for at in range(0, len(keys), 100_000):
                    part = keys[at : at + 100_000]
                    yield {"spelled": np.full(len(part), kind), "token": part, "count": counts[at : at + 100_000]}

    counts = map_batches(texts.select("text"), "spelled boolean, token long, count long", count)
    return counts.groupBy("spelled", "token").agg(F.sum("count").alias("count"))


@dataclass
class Model:
    """All that scoring needs besides the counts of rarer words; its size does not depend on the corpus."""

    tokens: np.ndarray  # carried tokens, sorted
    counts: np.ndarray
    symbols: np.ndarray  # symbol of each carried token; the last symbol stands for all others
    rest_tokens: int  # occurrences of all tokens that are not emitted
    novelty: float  # share of them that is given out by spelling
    spelling: Spelling
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of every token and its carried count (0 if none)."""
        if not len(self.tokens):
            return np.full(len(tokens), len(self.emits) - 1), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.symbols[at], len(self.emits) - 1), np.where(known, self.counts[at], 0)


def _steps(lengths: np.ndarray):
    """Texts in groups of similar length, longest first: their indices and texts active at each step."""
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        size = max(1, min(GROUP_TOKENS // max(int(lengths[order[at]]), 1), len(order) - at))
        group = order[at : at + size]
        yield group, np.searchsorted(-lengths[group], -np.arange(int(lengths[group[0]])), "left")
        at += size


def _by_step(model: Model, symbols: np.ndarray, first: np.ndarray, active: np.ndarray):
    """Symbols of a group of texts, all first ones before all second ones, and so on.

    Returns where each step begins, each symbol's text, the symbols, and a column of emissions for each.
    """
    begins = np.cumsum(active) - active
    text = np.arange(active.sum()) - np.repeat(begins, active)
    found = symbols[first[text] + np.repeat(np.arange(len(active)), active)]
    return begins, text, found, np.ascontiguousarray(model.emits[found].T)


def _states(model: Model, begins: np.ndarray, active: np.ndarray, seen: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """Scale of every symbol in the forward recursion; ``states`` takes the scaled states themselves."""
    scales, state = np.empty(seen.shape[1]), model.start[:, None]
    for step, (at, n) in enumerate(zip(begins.tolist(), active.tolist())):
        if step:
            state = np.einsum("kj,kn->jn", model.moves, state[:, :n])
        state = state * seen[:, at : at + n]
        state /= np.add.reduce(state, axis=0, out=scales[at : at + n])
        if states is not None:
            states[:, at : at + n] = state
    return scales


def forward(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 likelihood of every text's symbols by the scaled forward recursion."""
    firsts, out = np.cumsum(lengths) - lengths, np.zeros(len(lengths))
    for group, active in _steps(lengths):
        begins, text, _, seen = _by_step(model, symbols, firsts[group], active)
        out[group] = np.bincount(text, np.log10(_states(model, begins, active, seen)), len(group))
    return out


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions (forward-backward) of texts cut into segments, and their log10 likelihood."""
    fit = 0.0
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emits)
    firsts = np.cumsum(lengths) - lengths
    pieces = -(-lengths // SEGMENT)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    firsts = np.repeat(firsts, pieces) + nth * SEGMENT
    lengths = np.minimum(np.repeat(lengths, pieces) - nth * SEGMENT, SEGMENT)
    for group, active in _steps(lengths):
        begins, _, found, seen = _by_step(model, symbols, firsts[group], active)
        weights = np.empty_like(seen)  # the states before each symbol's future is known, then after
        scales = _states(model, begins, active, seen, weights)
        fit += float(np.log10(scales).sum())
        seen /= scales
        after = np.ones((STATES, len(group)))
        for step in range(len(active) - 1, -1, -1):
            at, n = begins[step], active[step]
            weights[:, at : at + n] *= after[:, :n]
            if step:
                ahead = seen[:, at : at + n] * after[:, :n]
                moves += np.einsum("kn,jn->kj", weights[:, begins[step - 1] : begins[step - 1] + n], ahead)
                after[:, :n] = np.einsum("kj,jn->kn", model.moves, ahead)
        starts += weights[:, : len(group)].sum(axis=1)
        for state in range(STATES):
            emits[:, state] += np.bincount(found, weights[state], len(emits))
    return starts, moves * model.moves, emits, fit


def _shaped(base: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """First emissions: a mixture of word distributions fitted on some whole texts."""
    n, size = len(lengths), len(base)
    found, counts = np.unique(np.repeat(np.arange(n), lengths) * size + symbols, return_counts=True)
    text, word = np.divmod(found, size)
    unit = counts / np.sqrt(np.bincount(text, counts**2, n))[text]
    chosen, near = [int(lengths.argmax())], np.zeros(n)
    for _ in range(STATES - 1):
        own = text == chosen[-1]
        near = np.maximum(near, np.bincount(text, unit * np.bincount(word[own], unit[own], size)[word], n))
        chosen.append(int(near.argmin()))
    weights = np.zeros((n, STATES))
    weights[chosen, range(STATES)] = 1
    for _ in range(8):
        emits = np.column_stack([np.bincount(word, w[text] * counts, size) for w in weights.T]) + 100 * base[:, None]
        emits /= emits.sum(axis=0)
        fit = np.column_stack([np.bincount(text, counts * logs[word], n) for logs in np.log(emits).T])
        weights = np.exp(fit - fit.max(axis=1, keepdims=True))
        weights /= weights.sum(axis=1, keepdims=True)
    return emits


def seed_texts(texts: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` distinct texts, chosen by their hash; copies count once."""
    prints = texts.select(F.xxhash64("text").alias("print"))
    chosen = prints.distinct().orderBy("print").limit(most)
    rows = texts.select(F.xxhash64("text").alias("print"), "text").join(F.broadcast(chosen), "print")
    return rows.groupBy("print").agg(F.first("text").alias("text")).select("text")


def _symbols(model: Model, batches):
    """Symbols and lengths of all texts of a partition, two bytes for a token."""
    symbols, lengths = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for batch in batches:
        for part in small_batches([batch]):
            tokens, counts = tokens_of(text_bytes(part["text"]))
            symbols.append(model.find(tokens)[0].astype(np.uint16))
            lengths.append(counts)
    return np.concatenate(symbols), np.concatenate(lengths)


def _pairs(counts: DataFrame, most: int) -> np.ndarray:
    """The ``most`` frequent tokens with their counts, a row for each."""
    table = counts.orderBy(F.desc("count"), "token").limit(most).select("token", "count").toArrow()
    return np.column_stack([table["token"].to_numpy(), table["count"].to_numpy()]).astype(np.int64)


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """Fit the model on the column ``text`` of all rows, whose ``word_counts`` are given."""
    words = counts.where("not spelled")
    top = _pairs(words, CARRIED)
    letters = _pairs(counts.where("spelled"), SPELLINGS)
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    emitted = min(EMITTED, len(top))
    base = np.append(top[:emitted, 1], total - top[:emitted, 1].sum()) + 1.0
    order = np.argsort(top[:, 0].view(np.uint64))
    rest = total - int(top[:emitted, 1].sum())
    model = Model(
        tokens=top[order, 0].view(np.uint64), counts=top[order, 1], symbols=np.minimum(order, emitted), rest_tokens=rest + 1,
        novelty=(1 + _DISCOUNT * (distinct - emitted)) / (rest + 1), spelling=Spelling.fit(letters[:, 0], letters[:, 1]),
        start=np.full(STATES, 1 / STATES), moves=np.full((STATES, STATES), 0.02 / (STATES - 1)),
        emits=np.repeat((base / base.sum())[:, None], STATES, axis=1),
    )
    np.fill_diagonal(model.moves, 0.98)
    if not total:
        return model
    spark = texts.sparkSession
    base = base / base.sum()
    columns = [f"state_{k}" for k in range(STATES)]
    fields = "line long, " + ", ".join(f"{c} double" for c in columns)

    def shape(batches):
        symbols, lengths = _symbols(model, batches)
        if len(lengths):
            emits = _shaped(base, symbols, lengths)
            yield {"line": np.arange(len(emits))} | {c: emits[:, k] for k, c in enumerate(columns)}

    shaped = map_batches(seed_texts(texts, SEED_TEXTS).coalesce(1), fields, shape).toArrow().sort_by("line")
    model.emits = np.column_stack([shaped[c].to_numpy() for c in columns])

    def learned(table: np.ndarray) -> Model:
        starts, moves, emits = table[0] + 1, table[1 : 1 + STATES] + 0.1, table[1 + STATES : -1] + 100 * base[:, None]
        return replace(model, start=starts / starts.sum(), moves=moves / moves.sum(axis=1, keepdims=True), emits=emits / emits.sum(axis=0))

    given = model

    def coded(batches):
        for batch in batches:
            for part in small_batches([batch]):
                symbols, lengths = _symbols(given, [part])
                ends = pa.array(np.append(0, np.cumsum(lengths)) * symbols.itemsize, pa.int32())
                yield {"symbols": pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends.buffers()[1], pa.py_buffer(symbols)]), "aside": part["aside"]}

    # Every round needs the same symbols, so texts are split into words only once for all of them.
    rows = texts.select("text", F.expr(f"pmod(xxhash64(text), {SET_ASIDE}) = 0").alias("aside"))
    rows = stored(map_batches(rows, "symbols binary, aside boolean", coded))
    rows = rows.coalesce(max(2 * spark.sparkContext.defaultParallelism, -(-total // TASK_TOKENS)))
    # ``whole`` has learned from all texts what ``model`` has learned without those set aside.
    before = whole = model
    best = -np.inf
    while True:
        shared = spark.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            model, held = shared.value, [(b"", np.zeros(0, np.int64), np.zeros(0, bool))]
            for batch in batches:
                texts = batch["symbols"].to_pylist()
                held.append((b"".join(texts), np.array([len(x) // 2 for x in texts], np.int64), batch["aside"].to_numpy(zero_copy_only=False)))
            codes, lengths, aside = zip(*held)
            symbols, lengths, aside = np.frombuffer(b"".join(codes), np.uint16), np.concatenate(lengths), np.concatenate(aside)
            for kind in np.unique(aside):
                own = aside == kind
                starts, moves, emits, fit = expected_counts(model, symbols[np.repeat(own, lengths)], lengths[own])
                table = np.concatenate([starts[None], moves, emits, np.full((1, STATES), fit)])
                some = np.flatnonzero(table.sum(axis=1))
                yield {"aside": np.full(len(some), kind), "line": some} | {c: table[some, k] for k, c in enumerate(columns)}

        sums = map_batches(rows, "aside boolean, " + fields, expect)
        found = sums.groupBy("aside", "line").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        tables = np.zeros((2, 2 + STATES + len(base), STATES))
        tables[found["aside"].to_numpy().astype(int), found["line"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in columns])
        fit = tables[1, -1, 0] or tables[0, -1, 0]
        if fit <= best:
            return before
        if fit <= best + LEAST_GAIN * abs(fit):
            return whole
        before, best = whole, fit
        whole, model = learned(tables.sum(axis=0)), learned(tables[0])


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model of the texts for which ``learns`` is true.

    Tokens are words in lower case (A-Z) and one end for each text; a null text is empty and has
    the end alone. Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (a word-frequency model with add-one smoothing)
    and ``score`` (this model), both as log10 probabilities, for every row. Rows that repeat an
    id and text are scored alike. Without training texts every word is scored by its letters.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(True)).alias("learns"))
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.where("learns")
    counts = stored(word_counts(texts))
    model = train(texts, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        model = shared.value
        rest = len(model.emits) - 1
        ids, symbols, lengths, learned, known, base, other, rare = [], [], [], [], [], [], [], []
        for batch in batches:
            for part in small_batches([batch]):
                own = text_bytes(part["text"])
                tokens, sizes = tokens_of(own)
                found, seen = model.find(tokens)
                begins = np.cumsum(sizes) - sizes
                spelled = np.zeros(len(tokens))
                words = np.ones(len(tokens), bool)
                words[begins + sizes - 1] = False
                spelled[words] = model.spelling.words(own)
                share = np.maximum(seen - _DISCOUNT, 0) / model.rest_tokens + model.novelty * 10.0 ** np.maximum(spelled, -300)
                # Far below the smallest number a product of letters is still a sum of logarithms.
                logs = np.where(seen == 0, spelled + np.log10(model.novelty), np.log10(share))
                ids.append(part["id"])
                learned.append(part["learns"])
                symbols.append(found.astype(np.uint16))
                lengths.append(sizes)
                known.append(np.add.reduceat((seen > 0).astype(np.int64), begins))
                base.append(np.add.reduceat(np.log10(seen + 1), begins))
                other.append(np.add.reduceat(np.where(found == rest, logs, 0), begins))
                unseen = seen == 0
                ends = np.concatenate([[0], np.cumsum(unseen)])[np.append(begins, len(tokens))]
                uncarried = [pa.array(tokens[unseen].view(np.int64)), pa.array(spelled[unseen].astype(np.float32))]
                rare.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(uncarried, ["token", "spelled"])))
        if ids:
            scores = forward(model, np.concatenate(symbols), np.concatenate(lengths))
            at = 0
            for columns in zip(ids, learned, lengths, known, base, other, rare):
                n = len(columns[0])
                names = ("id", "learns", "n_tokens", "n_known", "base", "score", "rare")
                values = dict(zip(names, columns))
                yield values | {"score": values["score"] + scores[at : at + n]}
                at += n

    judged = stored(
        map_batches(rows.select("id", "learns", "text"), f"id {kind}, learns boolean, n_tokens long, n_known long, base double, score double, rare array<struct<token:long,spelled:float>>", judge)
        .withColumn("place", F.monotonically_increasing_id())
    )
    # Tokens that the model does not carry were scored by their letters alone. Here they meet their
    # counts, and what these add is summed for each text.
    rare = judged.selectExpr("place", "inline(rare)").join(counts.where("not spelled").select("token", "count"), "token")
    counted = f"(count - {_DISCOUNT}D) / {model.rest_tokens}D + {model.novelty!r}D * pow(10D, greatest(cast(spelled as double), -300D))"
    rare = rare.groupBy("place").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("more"),
        F.sum(F.expr(f"log10({counted}) - spelled - log10({model.novelty!r}D)")).alias("gain"),
    )
    size = counts.where("not spelled").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    return judged.drop("rare").join(rare, "place", "left").selectExpr(
        f"id as `{id_col}`", "not learns as held_out", "n_tokens", "n_known + coalesce(found, 0) as n_known",
        f"{size['n']}L as train_tokens",
        f"base + coalesce(more, 0) - n_tokens * log10({size['n']}D + {size['v']}D + 1) as base_score",
        "score + coalesce(gain, 0) as score",
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Likelihood of every document; a seventh is held out from training by a checksum of the id."""
    docs = read_table(spark, source, "documents")
    return score_texts(docs, F.expr("crc32(cast(doc_id as string)) % 7 <> 2"))
