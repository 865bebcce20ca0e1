"""Corpus operators against brute force on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstar.llm import bpe, exact_dedup, html_text, language_model, near_dedup, packing, passages, surrogates, toxicity
from shopstar.llm import vector_search
from shopstar.llm.tables import tokenizer_file

BASE = [f"word{i}" for i in range(60)]
TEXTS = [
    " ".join(BASE), " ".join(BASE), "\t".join(BASE), " ".join(BASE[:58] + ["other", "end"]), " ".join(BASE[30:] + ["new"] * 25),
    "", None, " \n ", "one", "Two words", "Don't stop <|endoftext|> NOW 1234 é 漢字\n\n x  y", "x" * 5000, "loser", "a b c " * 400,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long").repartition(3)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_encoding_equals_the_tokenizers_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = known.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_token_digests_equal_the_tokenizers_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    found = {r["doc_id"]: tuple(r)[1:] for r in bpe.digests(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        decoded = known.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert found[i] == (len(ids), *digests)


def test_fingerprints_combine_in_any_order():
    text = os.urandom(200_000)
    whole = exact_dedup.fingerprint(text)
    parts = [exact_dedup.chunk_print(text[i : i + 777]) for i in range(0, len(text), 777)]
    while len(parts) > 1:  # pairwise, as parallel workers would
        parts = [exact_dedup.combine(*p) if len(p) == 2 else p[0] for p in (parts[i : i + 2] for i in range(0, len(parts), 2))]
    assert parts[0] == whole == (int.from_bytes(text, "big") % exact_dedup.MODULUS, len(text))


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[plain(text)].append((-len(text or ""), i))
    for row in exact_dedup.exact_groups(docs).collect():
        own = groups[plain(TEXTS[row["doc_id"]])]
        assert (row["keep_id"], row["group_size"]) == (min(own)[1], len(own))
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
        assert row["text_sha256"] == hashlib.sha256(plain(TEXTS[row["doc_id"]]).encode()).hexdigest()


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(5)] == [0, 0, 0, 0, 4]
    assert all(found[i] == i for i in range(4, len(TEXTS)))


def test_short_texts_at_the_threshold_are_linked(spark):
    # Made-up texts of 8 and 12 words, each with a copy that has one or two words more: similarity 0.8.
    rows = []
    for i in range(60):
        words = [f"t{i}w{n}" for n in range(14)]
        first, more = (8, 1) if i % 2 else (12, 2)
        rows += [(2 * i, " ".join(words[:first])), (2 * i + 1, " ".join(words[: first + more]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    one = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    two = np.unique(np.concatenate([one[:250], rng.integers(0, 2**63, 40, dtype=np.uint64)]))
    flips = near_dedup.parity_bits(one) ^ near_dedup.parity_bits(two)
    assert sum(int(x).bit_count() if x >= 0 else int(x + 2**64).bit_count() for x in flips.tolist()) <= len(np.setxor1d(one, two))


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = {r["doc_id"]: tuple(r)[1:] for r in passages.remove_repeats(docs).collect()}
    assert found == expected


def test_packing_covers_every_token_once(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    held, sequences = defaultdict(int), defaultdict(list)
    for row in packing.pack(docs, path, length=64).collect():
        held[row["doc_id"]] += row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert held == {i: len(known.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_packed_sequences_hold_the_ids_of_the_texts(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    held = defaultdict(list)
    for row in packing.pack(docs, path, length=64).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row["ids"], "<u2")
        assert row["start"] == len(held[row["doc_id"]]) and row["length"] == len(ids)
        assert row["ids_crc32"] == zlib.crc32(ids.astype("<u4").tobytes())
        held[row["doc_id"]] += ids.tolist()
    assert held == {i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_cutting_plan_meets_the_demand():
    demand = {size: 7 * size % 11 + 1 for size in range(1, 33)}
    met = defaultdict(int)
    for times, pattern in packing.cutting_plan(demand, 32):
        assert sum(size * n for size, n in pattern.items()) <= 32
        for size, n in pattern.items():
            met[size] += times * n
    assert met == demand


def test_surrogates_are_consistent_and_keep_their_format(spark):
    # Invented personal data.
    texts = ["Ana.Lopez@mail.example.com, ana.lopez@mail.example.com", "+1 (268) 555-6289 / +1 268 555 6289", "at 42.144.35.254", None, "", "plain 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    one, two = found[0].split(", ")
    assert one != "Ana.Lopez@mail.example.com" and one.lower() == two and re.fullmatch(r"[A-Z]\w+\.[A-Z]\w+@[\w.]+\.com", one)
    one, two = found[1].split(" / ")
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) != "12685556289"
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+", found[2]) and found[2] != texts[2]
    assert found[3:] == texts[3:]


def test_people_stay_apart_and_keep_title_script_and_gender(spark):
    # Invented names; thirty men share a surname, and short names leave few to choose from.
    firsts = [f"{a}{b}" for a in ("John", "Bo", "Al", "Ed", "Jo") for b in ("", "n", "m", "r", "st", "lf")]
    texts = [f"Mr {first} Smith" for first in firsts] + ["Dr John Smith", "Mr. John Smith", "Ms Eve Smith", "Г-н Иван Петров", "Г-жа Юлий Петров"]
    rows = spark.createDataFrame([(i, text, "own", 1, None) for i, text in enumerate(texts)], "doc_id long, text string, _id string, _row int, _print int")
    found = surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()
    people = [r["text"].split(" ") for r in found]
    assert len({tuple(p[1:]) for p in people[:30]}) == 30 and {p[2] for p in people[:33]} == {people[0][2]} != {"Smith"}
    assert people[30] == ["Dr", *people[0][1:]] and people[31] == ["Mr.", *people[0][1:]]
    assert all(not p[1].endswith("a") for p in people[:32]) and people[32][1].endswith("a")
    assert re.fullmatch(r"[А-Яа-яё]+[^а] [А-Яа-яё]+", " ".join(people[33][1:])) and people[34][1].endswith("а")
    assert {(r["_id"], r["_row"], r["_print"], r["n_replaced"]) for r in found} == {("own", 1, None, 1)}


@pytest.mark.parametrize("text", ["x@a" + ".ab" * 330_000, "x" * 1_000_000, "a@" * 300_000, "+1 " * 300_000, "Mr A" + "a" * 1_000_000, "1.1." * 250_000, "AB12 " * 200_000])
def test_long_texts_of_any_shape_run_through(spark, text):
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert len(surrogates.replace_personal_data(rows, "key").first()["text"]) > 100_000


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (700, 6))  # few values, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    expected = set()
    for query in range(0, 700, 100):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_inner_products(table, F.expr("vec_id % 100 = 0")).collect()} == expected


def test_search_takes_large_values_and_uneven_lengths(spark):
    vectors = {0: [3_000_000_000, 1], 1: [2, 5, 7], 2: [-1], 3: [1, 1]}
    found = vector_search.top_inner_products(spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>"), F.expr("vec_id = 0"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 6_000_000_005), (0, 2, 3, 3_000_000_001), (0, 3, 2, -3_000_000_000)]


def test_search_sends_queries_and_trees_to_their_tasks_without_a_join(spark, monkeypatch):
    for name, rows in {"SHARD_ROWS": 40, "QUERY_ROWS": 5, "LANE_SHARDS": 2}.items():
        monkeypatch.setattr(vector_search, name, rows)
    vectors = np.random.default_rng(3).integers(-9, 9, (300, 4))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(table, F.expr("vec_id % 20 = 0"), k=3)
    assert "Join" not in found._jdf.queryExecution().toString()
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:3]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_lexicon_tolerates_one_edit():
    lexicon = toxicity.Lexicon(("loser", "idiot", "lowei*"))
    words = ["loser", "losr", "l0ser", "idioot", "loweiung", "closet", "lose", "table"]
    assert [lexicon.distance(w) for w in words] == [0, None, 1, 1, 0, None, None, None]


def test_quoted_terms_count_less():
    hits = toxicity._hits(("loser",))
    assert toxicity.features('he said "loser" to them', hits)[0] < toxicity.features("you are a loser indeed", hits)[0]


def test_toxicity_learns_from_labels(spark):
    rows = [(i, f"some text number{i} " + ("you loser" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    assert "loser" in model.terms
    scored = toxicity.score(labelled.union(spark.createDataFrame([(99, None, 0)], labelled.schema)), model).collect()
    assert all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)


def test_lexicon_keeps_terms_that_stand_beside_others(spark):
    # Invented texts: "moron" always accompanies "loser", and "plain" comes in copies of one text only.
    toxic = [f"a{i} b{i} you loser" + " and moron" * (i % 2) for i in range(40)] + ["some plain text of a loser"] * 20
    rows = [(i, text, 1) for i, text in enumerate(toxic)] + [(100 + i, f"c{i} d{i} fine", 0) for i in range(400)]
    terms = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).terms
    assert {"loser", "moron"} <= set(terms) and "plain" not in terms


def test_likelihoods_beat_word_frequencies(spark):
    rng = np.random.default_rng(3)
    words = [[f"{tongue}{i}" for i in range(40)] for tongue in ("ab", "xy")]
    rows = [(i, " ".join(rng.choice(words[i % 2], 50))) for i in range(300)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(table, F.expr("doc_id % 5 <> 0")).collect()
    assert len(scored) == 302
    held = [r for r in scored if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) * 0.95


def test_likelihoods_use_the_counts_of_all_words(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 40) % 500)) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(language_model, "EMITTED", 8)
    found = []
    for carried in (8, 100_000):
        monkeypatch.setattr(language_model, "CARRIED", carried)
        found.append({r["doc_id"]: r["score"] for r in language_model.score_texts(table, F.expr("doc_id % 5 <> 0")).collect()})
    assert found[0] == pytest.approx(found[1], rel=1e-6)


def test_training_rounds_do_not_split_texts_again(spark, monkeypatch):
    inputs, map_batches = [], language_model.map_batches
    monkeypatch.setattr(language_model, "map_batches", lambda df, *rest: inputs.append(df.columns) or map_batches(df, *rest))
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in rng.zipf(1.3, 60) % 90)) for i in range(200)] + [(200, None), (201, "")]
    language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True))
    rounds = [columns for columns in inputs if "symbols" in columns]
    assert len(rounds) > 1
    assert len(inputs) - len(rounds) == 4  # counts, first shape, symbols and scores


def test_copies_do_not_fill_the_seed_texts(spark):
    rows = [("copy",)] * 500 + [(f"text {i}",) for i in range(20)]
    found = [r["text"] for r in language_model.seed_texts(spark.createDataFrame(rows, "text string"), 15).collect()]
    assert len(found) == len(set(found)) == 15


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="ad">Buy the best of all things that are here now for you and them</div><article><h1>Head &amp; line</h1>
    <p>First <b>bold
    text.<p>Short.</p><ul class="comments"><li>Nice</li></ul></article><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst bold text.\nShort."
    assert html_text.main_text("") == ""


ARTICLE = "This is the text of an article that is long enough for the rules to decide on it."


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar"><article><p>{ARTICLE}</p></article></div>',
    f'<div class="single no-comments"><p>{ARTICLE}</p></div>',
    f'<main class="search-results"><p>{ARTICLE}</p></main>',
    f'<div class="sidebar-left"><article><p>{ARTICLE}</p></article></div>',
    f'<svg/><p>{ARTICLE}</p><svg width=5/>',
    f'<article><p>{ARTICLE}</p><p class="ad">{ARTICLE} Buy it now.</p><svg><text>x</text></svg></article>',
    f'<article><p>{ARTICLE}</p></article><section id="comments"><article><p>{ARTICLE} I think so, too.</p></article></section>',
    f'<body class="nav-open"><div><a href="/">Home</a></div><div><p>{ARTICLE}</p></div><div class=ad-slot><p>{ARTICLE} Ad.</p></div></body>',
])
def test_names_of_wrappers_do_not_hide_the_article(page):
    assert html_text.main_text(page) == ARTICLE


@pytest.mark.parametrize("apply", [exact_dedup.exact_groups, near_dedup.near_duplicates, passages.remove_repeats,
                                   lambda d: packing.pack(d, tokenizer_file("byte_bpe_50k.json")),
                                   lambda d: surrogates.replace_personal_data(d, "key")])
def test_empty_tables(docs, apply):
    assert apply(docs.where("false")).count() == 0
