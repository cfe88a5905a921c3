"""Periodic runs, line rules and hard negatives against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import boilerplate, negatives, periods, queries


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_runs(w, least_length=6, least_repeats=4):
    """Every maximal stretch by its smallest period, checked word by word."""
    found = {}
    for q in range(1, len(w) // least_repeats + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(least_length, least_repeats * q):
                stretch = w[i: j + q]
                if not any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q)):
                    found[i, j + q - i, q] = True
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def looping_texts():
    """Made-up texts over few words, so that runs of all kinds overlap, touch and nest."""
    draw = random.Random(8)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", " b b b b b b b\tc ", "ab é é é é é é\n\né x"]
    for _ in range(300):
        text = []
        while len(text) < draw.randint(0, 150):
            cycle = draw.choices("abc", k=draw.choice([1, 1, 2, 3, 5, 8, 13, 20]))
            text += (cycle * draw.randint(1, 9))[: draw.randint(1, 200)]
        out.append(draw.choice([" ", "\n", "  "]).join(text))
    out.append(" ".join(["x"] * 20_000 + draw.choices("abcdefgh", k=500) * 5))
    return out


def test_runs_equal_those_found_word_by_word(spark, looping_texts):
    df = spark.createDataFrame(list(enumerate(looping_texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in df.select("doc_id", periods.periodic_runs("text").alias("f")).select("doc_id", "f.*").collect()}
    digests = {r.doc_id: r for r in queries.run_digests(df).collect()}
    for key, text in enumerate(looping_texts[:-1]):
        w = words(text)
        runs = brute_runs(w)
        assert [tuple(r) for r in got[key].runs] == runs, text
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert got[key].collapsed == left
        d = digests[key]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    long = got[len(looping_texts) - 1].runs
    assert (0, 20_000, 1) in [tuple(r) for r in long] and (20_000, 2_500, 500) in [tuple(r) for r in long]


@pytest.mark.parametrize("length, repeats", [(6, 4), (12, 2), (2, 2), (5, 3)])
def test_runs_of_other_sizes(length, repeats):
    draw = random.Random(9)
    for _ in range(200):
        text = [draw.randint(1, 2) for _ in range(draw.randint(0, 40))]
        got = periods.find_runs(np.array(text, np.uint64), np.array([0, 0, len(text)]), length, repeats)
        assert list(zip(*(x.tolist() for x in got))) == brute_runs(text, length, repeats)


def test_line_rules_equal_plain_counts(spark):
    draw = random.Random(10)
    vocabulary = ["Ab", "ab", "c1", "c2", "#d", "é$", "<x>", "word"] + [f"w{i}" for i in range(400)]
    footer, rows = "Copyright  2024 All Rights", []
    for i in range(240):
        lines = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 12))) for _ in range(draw.randint(0, 8))]
        lines += [footer.replace("2024", str(2000 + i % 30))] * draw.choice([0, 0, 1, 2])
        lines += draw.choice([[], [lines[0]] if lines else [], [" ", "\t"]])
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines), draw.choice(["big", "big", "small", None]), -5))
    rows += [(900, None, "big", 0), (901, "", None, 0), (902, "a " * 50, "big", 0), rows[0], rows[0]]
    rows += [(1000 + i, "\n".join([footer] * 9), "footers", 0) for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")

    def normal(line):
        return tuple(re.sub("[0-9]", "0", "".join(c.lower() if c.isascii() else c for c in w)) for w in words(line))

    hosts = Counter(r[2] for r in rows)
    holders = Counter((r[2], line) for r in rows for line in {normal(x) for x in (r[1] or "").split("\n")})
    expected = []
    for key, text, host, _ in rows:
        w, lines = words(text), (text or "").split("\n")
        real = [x for x in lines if words(x)]
        windows = Counter(tuple(w[i: i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i: i + 8])] > 1 for j in range(i, i + 8)}
        gone = [x for x in real if holders[host, normal(x)] >= 10 and holders[host, normal(x)] > 0.1 * hosts[host]]
        n_gone = sum(len(words(x)) for x in gone)
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        left = None if text is None else [x for x in lines if x not in gone]
        expected.append((key, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(real) - len(set(real)),
                         len(repeated), failed, n_gone, not failed and len(w) - n_gone >= 0.5 * len(w),
                         None if left is None else [words(x) for x in left if words(x)]))
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.n_line_words,
            r.kept, None if r.text is None else [words(x) for x in r.text.split("\n") if words(x)])
           for r in boilerplate.apply_line_rules(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[7] for r in got) and any(r[8] for r in got)
    empty = boilerplate.apply_line_rules(df.where("doc_id < 0"))
    assert empty.count() == 0 and set(df.columns) < set(empty.columns)


def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(12, 20))
    rows = [(i, [float(x) for x in centres[i % 12] + random_.normal(size=20) * 0.4], i % 4) for i in range(700)]
    rows += [(1000 + i, rows[3][1], i % 3) for i in range(12)]  # ties
    odd = [(2000, None, 1), (2010, rows[0][1], None), (2020, [float("nan")] * 20, 1), (2030, [None] * 20, 1),
           (2040, [float("inf")] * 20, 1), (2050, [], 1), (2060, [1.0] * 3, 1), (None, rows[0][1], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    vectors = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    expected = set()
    for a in (i for i in vectors if i % 10 == 0):
        scores = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a)
        for p, positive in [s for s in scores if labels[s[1]] == labels[a]][:5]:
            inside = [s for s in scores if labels[s[1]] != labels[a] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            expected |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(inside)}
    monkeypatch.setattr(negatives, "ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 30)
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert negatives.hard_negatives(df.where("false"), F.lit(True)).count() == 0
