"""Steady levels against every way to cut a series, linked tables against plain Python. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventmart.operators import levels
from eventmart.plans import catalog, star
from eventmart.sources import versions

EVENTS = ("company string, industry string, country string, stage string, date date, total_laid_off bigint, "
          "percentage_laid_off double, funds_raised_millions double")


def cheapest(series):
    """The best of all ways to cut ``series`` into periods of three values or more."""
    n = len(series)
    if n < 3:
        return [0]
    step = Fraction(4 * sum(abs(b - a) for a, b in zip(series, series[1:])), n - 1)
    found = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            bounds = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(bounds, bounds[1:])):
                parts = [[Fraction(x) for x in series[a:b]] for a, b in zip(bounds, bounds[1:])]
                found.append((sum(sum(abs(x - median(p)) for x in p) + step for p in parts), k, bounds[:-1]))
    return min(found)[2]


def test_levels_equal_the_cheapest_of_all_cuts():
    draw = random.Random(4)
    for _ in range(400):
        level, series = 0, []
        for _ in range(draw.randint(1, 13)):
            level = draw.choice([level] * 4 + [0, 10, 40])
            series.append(level + draw.choice([0, 0, 1, 3]))
        assert levels.level_starts(series) == cheapest(series), series


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    rows = [(name, f"2023-{m:02}", total) for m in range(1, 13)
            for name, total in (("flat", 7), ("rising", 5 if m < 7 else 500), ("rare", 3)) if name != "rare" or m == 5]
    got = levels.turning_points(spark.createDataFrame(rows, "industry string, year_month string, total_laid_off bigint"))
    assert sorted(map(tuple, got.collect())) == [
        ("flat", "2023-01", "2023-12", 7.0), ("rare", "2023-01", "2023-12", 0.0),
        ("rising", "2023-01", "2023-06", 5.0), ("rising", "2023-07", "2023-12", 500.0)]
    none = spark.createDataFrame([], "industry string, year_month string, total_laid_off bigint")
    assert levels.turning_points(none).collect() == []


def key_of(column, name):
    name = name.strip() or ("" if column == "company" else "Unknown")
    other = {"usa": "united states", "u.s.": "united states", "uk": "united kingdom"} if column == "country" else {}
    return name, other.get(name.lower(), name.lower())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_names_have_their_usual_spelling(spark, folder):
    columns = [f.split()[0] for f in EVENTS.split(", ")]
    rows = [r.asDict() for r in catalog.clean_for_export(spark, data_dir(folder)).select(columns).collect()]
    for column in star.LINKED.values():
        count = defaultdict(Counter)
        for row in rows:
            if row[column] is not None:
                name, key = key_of(column, row[column])
                count[key][name] += 1
        usual = {k: min(c, key=lambda n: (-c[n], n)) for k, c in count.items()}
        for row in rows:
            row[column] = row[column] if row[column] is None else usual[key_of(column, row[column])[1]]
    got = catalog.build_star_schema(spark, data_dir(folder))
    assert got.columns == columns
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r.values()) for r in rows)


def test_failed_check_keeps_the_earlier_tables(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "star")
    events = spark.createDataFrame([("Acme", "AI", " usa", "", dt.date(2023, 1, 1), 5, None, None)], EVENTS)
    star.build_star_schema(spark, events, path)
    monkeypatch.setattr(star, "_key", lambda column: F.when(F.rand() >= 0, F.uuid()))  # no key is found again
    with pytest.raises(ValueError, match="not stored"):
        star.build_star_schema(spark, events.withColumn("company", F.lit("Bolt")), path)
    kept = star.named_events(versions.latest(spark, path)).collect()
    assert [tuple(r)[:4] for r in kept] == [("Acme", "AI", "usa", "Unknown")]
