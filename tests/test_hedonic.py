"""The hedonic index and the walk-forward test against NumPy least squares on made-up sales."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pricepulse.operators import hedonic

SCHEMA = (
    "date_of_transfer date, year long, month long, quarter long, property_type string, is_new_build int, "
    "duration string, is_freehold int, district string, county string, log_price double"
)


def _sales(n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(rng.choice([2001, 2002, 2003, 2005]), rng.choice([1, 2, 7]), rng.randint(1, 28))
        tenure = rng.choice(["F", "L", None])
        place = rng.choice([("D1", "A"), ("D1", "B"), ("D2", "A"), (f"N{day.year}", "C")])
        rows.append((day, day.year, day.month, (day.month + 2) // 3, rng.choice("DFT"), rng.randint(0, 1), tenure,
                     int(tenure == "F"), *place, 5 + rng.random() + 0.01 * (day.year - 2000)))
    return rows


def _indicators(keys):
    levels = sorted(set(keys), key=str)
    return np.array([[float(k == level) for level in levels] for k in keys]), levels


def test_index_equals_least_squares(spark):
    rows = _sales(150, 1)
    # The only sale of this month is also the only one of its district.
    rows.append((dt.date(2004, 5, 5), 2004, 5, 2, "D", 0, "F", 1, "Lone", "Z", 5.5))
    parts = [_indicators([(r[0].year, r[0].month) for r in rows])] + [_indicators(k) for k in (
        [r[4] for r in rows], [r[5] for r in rows], [r[6] for r in rows], [(r[8], r[9]) for r in rows])]
    design = np.column_stack([p for p, _ in parts])
    effects = np.linalg.lstsq(design, np.array([r[-1] for r in rows]), rcond=None)[0]
    found = hedonic.hedonic_index(spark.createDataFrame(rows, SCHEMA)).collect()
    months = sorted(parts[0][1])
    assert [(r["month"].year, r["month"].month) for r in found] == months
    at = {level: i for i, level in enumerate(parts[0][1])}
    for row, month in zip(found, months):
        assert row["n_sales"] == sum((r[0].year, r[0].month) == month for r in rows)
        if month == (2004, 5):
            assert row["price_index"] is None
        else:
            assert row["price_index"] == pytest.approx(100 * 10 ** (effects[at[month]] - effects[at[months[0]]]), rel=1e-9)
    doubled = hedonic.hedonic_index(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert [r["price_index"] for r in doubled] == [r["price_index"] and pytest.approx(r["price_index"]) for r in found]
    assert hedonic.hedonic_index(spark.createDataFrame([], SCHEMA)).count() == 0


def test_walk_forward_equals_a_fit_per_year(spark):
    rows = _sales(200, 2)
    found = {r["test_year"]: r for r in hedonic.walk_forward(spark.createDataFrame(rows, SCHEMA), 2.0).collect()}
    assert sorted(found) == [2002, 2003, 2005]
    for year, row in found.items():
        train, test = [r for r in rows if r[1] < year], [r for r in rows if r[1] == year]
        columns = [(i, level) for i in (4, 6, 8, 9) for level in {r[i] for r in train}]

        def design(part):
            return np.array([[1.0, r[1], r[2], r[3], r[5], r[7], *(float(r[i] == level) for i, level in columns)] for r in part])

        x, y = design(train), np.array([r[-1] for r in train])
        middle = x.mean(axis=0) * (np.arange(x.shape[1]) > 0)
        x = x - middle
        weights = np.linalg.solve(x.T @ x + 2.0 * np.diag(np.arange(x.shape[1]) > 0), x.T @ y)
        actual = np.array([r[-1] for r in test])
        error = actual - (design(test) - middle) @ weights
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        want = [np.abs(error).mean(), np.sqrt((error**2).mean()), error.mean(), 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum()]
        assert [row[c] for c in ("mae", "rmse", "bias", "r2")] == pytest.approx(want, rel=1e-7)
