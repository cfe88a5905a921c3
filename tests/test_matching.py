"""Misspelt names and matched uploads against plain Python over all pairs. Names are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from conftest import data_dir

from eventmart.operators import matching
from eventmart.plans import catalog

EVENTS = "company string, date date, total_laid_off bigint"


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_names_equal_those_of_all_pairs(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("abé字", k=draw.randint(3, 6))) for _ in range(400)] + ["aaaaa", "aaaaaa", "abababab", "babababa"]
    rows = [(draw.choice(["{}", " {}", "{} "]).format(draw.choice([str, str.upper])(draw.choice(names))),
             dt.date(2023, 1, 1), draw.randint(0, 9)) for _ in range(1500)] + [(None, dt.date(2023, 1, 1), 1)] * 3
    folded = [(r[0].strip().lower(), r[2]) for r in rows if r[0] is not None]
    count = Counter(n for n, _ in folded)
    rank = {n: i for i, n in enumerate(sorted(count, key=lambda n: (-count[n], n)))}
    expected = set()
    for a in count:
        near = [b for b in count if rank[b] < rank[a] and min(len(a), len(b)) >= 5 and one_error(a, b)]
        if near:
            expected.add((a, min(near, key=rank.get), count[a], sum(t for n, t in folded if n == a)))
    got = matching.misspelt_companies(spark.createDataFrame(rows, EVENTS))
    assert len(expected) > 50 and {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_a_name_is_compared_by_few_narrow_rows(spark):
    names = spark.createDataFrame([(7, "x" * 299 + "y")], "rank bigint, company string")
    texts = matching._shortened(names)
    assert texts.count() == 301 and texts.agg({"letter": "max"}).first()[0] == "y"
    assert all(len(str(v)) <= 20 for row in texts.collect() for v in row)


def nearest(upload, reports):
    name, date, total = upload
    if name is None:
        return None, None
    fits = [(abs((d - date).days), abs(t - total), d, t) for n, d, t in reports
            if n is not None and n.strip().lower() == name.strip().lower() and abs((d - date).days) <= 7]
    return min(fits)[2:] if fits else (None, None)


def test_uploads_get_the_nearest_of_all_reports(spark):
    draw, start = random.Random(2), dt.date(2023, 2, 20)

    def some(n):
        return [(draw.choice(["Acme", "acme ", "Bolt", None]), start + dt.timedelta(draw.randint(0, 40)),
                 draw.choice([0, 5, 7, 9, 2 ** 63 - 1])) for _ in range(n)]

    uploads, reports = some(300), some(60)
    uploads += uploads[:20]
    got = matching.matched_uploads(spark.createDataFrame(uploads, EVENTS), spark.createDataFrame(reports, EVENTS))
    assert Counter(map(tuple, got.collect())) == Counter((*u, *nearest(u, reports)) for u in uploads)


def test_no_uploads_or_reports_pass_through_the_driver(spark):
    rows = spark.createDataFrame([("Acme", dt.date(2023, 2, 20), 5)], EVENTS)
    got = matching.matched_uploads(rows, rows)
    before = got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 1 and "SortMergeJoin" in before and "Broadcast" not in before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_stored_uploads_are_answered(spark, folder):
    columns = ["company", "date", "total_laid_off"]
    uploads = [tuple(r) for r in catalog.clean_uploads_for_export(spark, data_dir(folder)).select(columns).collect()]
    reports = {tuple(r) for r in catalog.clean_for_export(spark, data_dir(folder)).select(columns).collect()}
    got = Counter(tuple(r) for r in catalog.match_uploads(spark, data_dir(folder)).collect())
    sample = random.Random(3).sample(uploads, 40)
    assert sum(got.values()) == len(uploads) and all((*u, *nearest(u, reports)) in got for u in sample)
