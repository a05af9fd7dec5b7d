"""Phases of price trends against a search over all cuts, on made-up series."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from pricepulse.operators.shifts import LEAST_SPREAD, market_shifts, phase_starts
from pricepulse.plans import jobs


def _best_cut(x, y, min_rows):
    """The same choice by trying every cut."""
    n, found = len(x), []
    for k in range(1, max(n // min_rows, 1) + 1):
        for inner in combinations(range(1, n), k - 1):
            edges = [0, *inner, n]
            if k > 1 and min(np.diff(edges)) < min_rows:
                continue
            squares = 0.0
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    middle = x[a:b].mean()
                    squares += np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b] - middle, y[a:b], 1), x[a:b] - middle)) ** 2)
            found.append((round(n * np.log(max(squares / n, LEAST_SPREAD)) + 3 * k * np.log(n), 7), k, edges[:-1]))
    return min(found)[2]


def test_cuts_equal_a_full_search():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 6, 9, 14, 16):
        for _ in range(6):
            x = np.sort(rng.choice(40, n, replace=False)).astype(float)
            y = 5 + 0.01 * x + (x > 20) * rng.choice([0, 0.4]) + rng.normal(0, 0.02, n)
            assert phase_starts(x, y, 3) == _best_cut(x, y, 3)


def _series(county, logs):
    return [(county, dt.date(2000 + i // 12, i % 12 + 1, 1), float(10**v)) for i, v in enumerate(logs)]


def test_planted_breaks_are_found_and_straight_trends_left_whole(spark):
    noise = np.random.default_rng(1).normal(0, 0.002, 96)
    straight = [5 + 0.004 * i for i in range(96)]
    broken = [5 + 0.004 * i if i < 40 else 5.4 - 0.002 * (i - 40) for i in range(96)] + noise
    rows = _series("Straight", straight) + _series(None, broken) + _series("Short", broken[30:52]) + _series("One", [5.0])
    docs = spark.createDataFrame(rows, "county string, month date, median_price double")
    found = {}
    for r in market_shifts(docs).orderBy("county", "phase").collect():
        found.setdefault(r["county"], []).append(r)
    assert {c: len(r) for c, r in found.items()} == {"Straight": 1, None: 2, "Short": 1, "One": 1}
    assert found[None][1]["first_month"] == dt.date(2003, 5, 1)
    assert found["Straight"][0]["annual_growth"] == pytest.approx(10**0.048 - 1)
    assert found["Straight"][0]["end_price"] == pytest.approx(10 ** straight[-1])
    assert found["One"][0]["annual_growth"] is None and found["One"][0]["start_price"] == pytest.approx(10**5.0)
    scaled = market_shifts(docs.withColumn("median_price", docs["median_price"] * 3)).collect()
    assert {(r["county"], r["phase"], r["first_month"]) for r in scaled} == {
        (r["county"], r["phase"], r["first_month"]) for rows in found.values() for r in rows}


def test_phases_cover_every_month_of_the_mart(spark, tiny):
    monthly = jobs.monthly_by_county(spark, tiny)
    phases = jobs.county_market_shifts(spark, tiny)
    ends = phases.groupBy("county").agg({"first_month": "min", "last_month": "max"}).collect()
    months = monthly.groupBy("county").agg({"month": "min"}).collect()
    assert {(r["county"], r["min(first_month)"]) for r in ends} == {tuple(r) for r in months}
