"""Document operators against brute force on made-up texts, with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventmart.llm import arrays, language, minhash, mixing, packing, queries, substrings, winnow

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, near copies, shared passages and one long text."""
    draw = random.Random(2)
    out = [None, None, "", "", " ", "a b", "a b", " ".join(draw.choices(WORDS, k=20_000))]
    passage = " ".join(draw.choices(WORDS, k=60))
    for _ in range(25):
        base = draw.choices(WORDS, k=draw.randint(4, 200))
        out.append("\n".join([" ".join(base), passage]) if draw.random() < 0.3 else " ".join(base))
        for _ in range(draw.randint(0, 4)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra columns carry names that the operators also give to their results.
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string, group_id int").cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("passage, seed_words", [(35, 8), (6, 2)])
def test_exactly_the_repeated_passages_go(documents, texts, passage, seed_words):
    every = [words(t) for t in texts]
    starts = Counter(tuple(w[i: i + passage]) for w in every for i in range(len(w) - passage + 1))
    expected = {}
    for key, w in enumerate(every):
        gone = {j for i in range(len(w) - passage + 1) if starts[tuple(w[i: i + passage])] > 1
                for j in range(i, i + passage)}
        expected[key] = len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]
    rows = substrings.remove_repeats(documents, passage=passage, seed_words=seed_words).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in rows} == expected
    assert [r.text for r in rows if r.doc_id == 0] == [None]


def test_near_duplicates_form_the_groups_of_all_similar_pairs(documents, texts):
    sets = [{tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in range(6):
        for i in range(len(texts)):
            for j in range(i):
                alike = sets[i] | sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8
                if None not in (texts[i], texts[j]) and (texts[i] == texts[j] or alike):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r.group_id for r in minhash.near_duplicates(documents).collect()}
    assert got == dict(enumerate(group))


def test_near_copies_meet_in_bands_full_of_unlike_texts(spark):
    draw = random.Random(12)
    common = draw.choices(WORDS, k=100)  # two thirds of every text, so that all share bands
    rows = []
    for i in range(40):
        own = draw.choices(WORDS, k=50)
        rows += [(2 * i, " ".join(common + own)), (2 * i + 1, " ".join(common + own[:-1] + ["end"]))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bands=3, rows=1)
    assert {r.doc_id: r.group_id for r in found.collect()} == {i: i - i % 2 for i in range(80)}


def families(draw, sizes, own):
    """Made-up texts in families: common words, of which each member replaces ``own`` by its own."""
    rows = []
    for f, n in enumerate(sizes):
        base = [f"f{f}w{i}" for i in range(100)]
        for i in range(n):
            text = list(base)
            text[:own(draw)] = [f"f{f}m{i}x{j}" for j in range(own(draw))]
            rows.append((len(rows), " ".join(text)))
    return rows


def test_texts_just_too_different_are_not_paired_off(spark):
    rows = families(random.Random(14), [50, 200], lambda draw: 14)  # similar to each other at 0.7
    listed = minhash._listed(spark.createDataFrame(rows, "id long, text string"), 5, 0.8)
    alone = minhash._grouped(listed, spark.createDataFrame([], "node long, component long"))
    assert minhash._with_one(alone).count() == 0 == minhash._across(alone).count()
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.group_id for r in found)


def test_excerpts_of_one_pool_join_as_in_brute_force(spark):
    draw = random.Random(15)
    pool = [draw.choices(WORDS, k=30) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = draw.sample(pool, 7)
        texts.append(sum(parts, []))
        if draw.random() < 0.5:
            texts.append(sum(parts, [])[draw.randint(0, 9):] + draw.choices(WORDS, k=draw.randint(0, 20)))
    sets = [{tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for _ in range(9):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in minhash.near_duplicates(df).collect()} == dict(enumerate(group))


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    text, other = " ".join(WORDS[:50]), " ".join(WORDS[100:150])
    rows = [(7, text), (7, text), (None, text), (9, text + " end"), (None, other), (None, other), (7, "a b"), (8, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()]
    assert Counter(kept) == Counter([(7, text), (None, other), (7, "a b"), (8, None)])


def test_registers_estimate_weighted_similarity():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 60, np.uint64)
    left, right = np.r_[np.full(40, 3.0), np.ones(20)], np.r_[np.full(40, 3.0), np.full(20, 2.0)]
    one, two = (minhash._registers(np.zeros(60, int), hashes, w, 1, 20_000)[0] for w in (left, right))
    exact = sum(1 / np.maximum(left / a, right / b).sum() for a, b in zip(left, right))
    assert abs((one == two).mean() - exact) < 0.02


def test_repeats_do_not_hide_similar_sets():
    draw = random.Random(13)
    found = 0
    for _ in range(40):
        base = draw.choices(WORDS, k=60)
        # One copy repeats a line very often; the sets of five-word runs are nearly equal.
        texts = pa.array([" ".join(base), " ".join(base + base[:12] * 500)])
        keys = minhash._band_hasher(5, 25, 5).func(texts).to_pylist()
        found += bool(set(keys[0]) & set(keys[1]))
    assert found == 40


def test_pieces_cover_documents_and_fill_sequences(documents, texts):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents, capacity=64).collect()
    for key, text in enumerate(texts):
        own = sorted((r.start, r.length) for r in rows if r.doc_id == key)
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert own == [(a, min(64, n - a)) for a in range(0, n, 64)]
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        place.sort()
        assert [a for a, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= 64
    total = sum(r.length for r in rows)
    assert len(places) * 64 - total < 0.02 * total


def test_subset_sums_come_as_close_as_any_choice():
    draw = random.Random(1)
    for _ in range(200):
        counts = {draw.randint(1, 20): draw.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing._fill(counts, 30)
        assert sum(a * n for a, n in used.items()) == max(s for s in sums if s <= 30)
        assert all(n <= counts[a] for a, n in used.items())


def test_shared_runs_share_a_fingerprint_hash(spark):
    draw = random.Random(4)
    shared = "".join(draw.choices("abcdef ", k=27))  # as long as the guarantee: 12 + 16 - 1
    rows = [(i, "".join(draw.choices("uvwxyz", k=draw.randint(0, 300))) + shared
             + "".join(draw.choices("uvwxyz", k=draw.randint(0, 300)))) for i in range(40)] + [(40, None), (41, "")]
    df = spark.createDataFrame(rows, "id int, text string").withColumn("f", winnow.fingerprint("text"))
    prints = {r.id: {h.hash for h in r.f} for r in df.collect()}
    assert set.intersection(*(prints[i] for i in range(40)))
    assert prints[40] == prints[41] == set()


def test_fingerprints_equal_plain_winnowing(spark):
    draw = random.Random(18)
    texts = ["", "é", "abc", "a" * 100] + ["".join(draw.choices("abcé ", k=draw.randint(1, 200))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, t + "x", texts[i - 1], len(t)) for i, t in enumerate(texts)],
                               "doc_id long, text string, edited string, next string, n_chars long")
    got = {r.doc_id: r for r in queries.compared_fingerprints(df).collect()}

    def plain(text):
        data = text.encode()
        size = min(12, len(data))
        grams = [int(arrays.span_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), np.array([i]),
                                        np.array([i + size]))[0]) for i in range(len(data) - size + 1)] if data else []
        chosen = {max(range(i, min(i + 16, len(grams))), key=lambda j: (-(grams[j] >> 20), j))
                  for i in range(max(1, len(grams) - 15)) if grams}
        return [grams[j] for j in sorted(chosen)]

    def alike(a, b):
        a, b = set(plain(a)), set(plain(b))
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, text in enumerate(texts):
        packed = np.array(plain(text), np.uint64).astype("<u4").tobytes()
        assert got[i].fingerprint == base64.b64encode(packed).decode()
        assert (got[i].near_edited, got[i].near_next) == (alike(text, text + "x"), alike(text, texts[i - 1]))
        assert got[i].edited_sha256 == hashlib.sha256((text + "x").encode()).hexdigest()


def test_near_copies_are_alike_at_every_length(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefgh ", k=n)) for n in range(60, 140) for _ in range(5)]
    df = spark.createDataFrame([(t, t + "xyxyx") for t in texts], "a string, b string")
    alike = [r[0] for r in df.select(winnow.likeness(winnow.fingerprint("a"), winnow.fingerprint("b"))).collect()]
    assert min(alike) >= 0.5 and sum(alike) / len(alike) > 0.85


def test_short_texts_keep_the_smallest_hash_of_one_window():
    values = np.random.default_rng(6).integers(0, 1 << 63, 50, np.uint64)
    got = arrays.span_minima(values, np.array([0, 7, 30]), np.array([5, 8, 50]))
    assert got.tolist() == [int(values[:5].argmin()), 7, 30 + int(values[30:].argmin())]


def test_forward_backward_gives_exact_probabilities():
    random_ = np.random.default_rng(1)
    scores, moves = random_.normal(size=(5, 2)), random_.normal(size=(2, 2))
    got, _ = language.forward_backward(scores, moves, np.array([0, 0, 5]))
    total = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
                        ) * np.exp(moves[:, path[0]]).sum()
        for i, s in enumerate(path):
            total[i, s] += weight
    assert np.allclose(got, total / total.sum(1, keepdims=True))


def test_words_of_mixed_texts_are_labelled(spark):
    draw = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ber", "eng"]}  # made-up languages

    def text(lang, n=40):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang), lang) for i in range(100) for lang in [("aa", "bb")[i % 2]]] + [(900, None, "aa"), (901, "x", None)]
    model = language.fit(*language.training_rows(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    labels = [lang for _, lang in language.word_languages(text("aa", 30) + " " + text("bb", 30), model)]
    assert labels[:28] == ["aa"] * 28 and labels[32:] == ["bb"] * 28
    tests = spark.createDataFrame([(1, text("bb", 9000)), (2, None), (3, "12 %"), (4, "")], "id int, text string")
    got = {r[0]: (r[1].lang, r[1].score) for r in tests.select("id", language.predicted(tests.text, model)).collect()}
    assert got[1][0] == "bb" and got[1][1] > 0.95
    assert got[2] == got[3] == got[4] == ("und", 0.0)
    foreign = tests.select(language.predicted(F.lit("zyx wvu qqq jjj xyz"), model).alias("p")).first().p
    own = tests.select(language.predicted(F.lit(text("aa")), model).alias("p")).first().p
    assert foreign.known < 0.3 and own.known > 0.9


def test_texts_of_a_single_known_language_tell_others_apart(spark):
    one = language.fit(["kato mika toka mito kami"] * 3, ["aa"] * 3)
    row = spark.range(1).select(language.predicted(F.lit("toka kami"), one).alias("a"),
                                language.predicted(F.lit("schuber engbert"), one).alias("b")).first()
    assert row.a.lang == row.b.lang == "aa" and row.a.known > 0.8 and row.b.known < 0.2
    none = language.fit([], [])
    assert spark.range(1).select(language.predicted(F.lit("toka"), none).alias("p")).first().p == ("und", 0.0, 0.0)


def test_raking_meets_the_targets(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["big"] * 8 + ["s", None]), draw.choice("xy"), 1 + i % 9, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "source string, lang string, tokens long, kept int")
    out = mixing.mixed(df, ("source", "lang"), targets={"lang": {"x": 0.3, "y": 0.7}}, budget=0.5).toPandas()
    expected = (out.probability * out.tokens).groupby(out.lang).sum() / out.tokens.sum()
    assert expected.to_dict() == pytest.approx({"x": 0.15, "y": 0.35}, abs=1e-6)
    assert abs((out.kept * out.tokens).sum() / out.tokens.sum() - 0.5) < 0.05


def test_raking_is_the_same_for_tables_that_stay_distributed(spark, monkeypatch):
    draw = random.Random(12)
    rows = [(i, draw.choice(["big"] * 8 + ["s", None]), draw.choice("xyz"), draw.choice([None, 0, 5, 9])) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, source string, lang string, tokens long")
    targets = {"lang": {"x": 0.2, "y": 0.8, "absent": 0.1}}
    local = {r.id: r.probability for r in mixing.mixed(df, ("source", "lang"), targets=targets, budget=0.4).collect()}
    monkeypatch.setattr(mixing, "MOST_LOCAL", 0)
    sample = mixing.mixed(df, ("source", "lang"), targets=targets, budget=0.4)
    assert {r.id: r.probability for r in sample.collect()} == pytest.approx(local, abs=1e-3)
    shares = {r.value: r for r in mixing.reached_shares(sample, "lang", targets["lang"]).collect()}
    assert set(shares) == {"x", "y", "z", "absent"} and shares["z"].expected == 0 and shares["z"].target is None
    assert shares["absent"].expected == 0 and shares["absent"].target == 0.1
    weights = {lang: sum(local[i] * (n or 0) for i, _, own, n in rows if own == lang) for lang in "xy"}
    assert shares["y"].expected == pytest.approx(weights["y"] / sum(weights.values()), abs=1e-3)


def test_empty_tables_give_empty_results(documents):
    none = documents.where("doc_id < 0")
    model = language.fit(*language.training_rows(none, lang="n_words"))
    assert none.select(language.predicted(none.text, model)).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert mixing.mixed(mixing.with_topic(none), ("topic",)).count() == 0
