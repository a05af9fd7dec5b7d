"""Shifts in a county's price trend: its monthly median prices cut into phases
with a straight line each.

A county's series has one row a month, a few hundred at most, so each is cut in
one task of ``applyInPandas`` and Spark spreads the counties over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PHASE_SCHEMA = (
    "county string, phase long, first_month date, last_month date, start_price double, end_price double, annual_growth double"
)
#: Rows that a phase has at least.
MIN_ROWS = 12
#: Mean squared deviations below this count as this much.
LEAST_SPREAD = 1e-12


def _line_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared deviations of rows i to j - 1 from their own line, at [i, j]."""
    n = len(x)
    x = x - x.mean()
    if n > 1:  # what one line explains changes no deviation, but costs digits
        y = y - np.polyval(np.polyfit(x, y, 1), x)
    sums = np.zeros((5, n + 1))
    sums[:, 1:] = np.cumsum([x, y, x * x, x * y, y * y], axis=1)
    sx, sy, sxx, sxy, syy = sums[:, None, :] - sums[:, :, None]
    rows = np.maximum(np.arange(n + 1) - np.arange(n + 1)[:, None], 1)
    width, both = sxx - sx * sx / rows, sxy - sx * sy / rows
    costs = syy - sy * sy / rows - np.divide(both * both, width, out=np.zeros_like(both), where=width > 1e-9)
    return np.where(costs < 1e-13, 0.0, costs)


def phase_starts(x: np.ndarray, y: np.ndarray, min_rows: int = MIN_ROWS) -> list[int]:
    """First rows of the phases that minimise n ln(S / n) + 3 k ln(n).

    S adds up the squared deviations from the k phases' lines. Of equally good
    cuts the one with the fewest phases counts, then the one with the earliest
    starts.
    """
    n, costs = len(x), _line_costs(x, y)
    size = np.arange(n + 1) - np.arange(n + 1)[:, None]
    costs[size < min_rows] = np.inf
    costs[0, n] = costs[0, n] if n >= min_rows else 0.0
    # rest[i] is the least cost of rows i to n in k phases; cuts[k][i] is where the first of them ends.
    rest, cuts, best = costs[:, n].copy(), [np.full(n + 1, n)], (np.inf, 0)
    for k in range(1, max(n // min_rows, 1) + 1):
        if k > 1:
            total = costs + rest
            cuts.append(total.argmin(axis=1))
            rest = total.min(axis=1)
        value = n * np.log(max(rest[0] / n, LEAST_SPREAD)) + 3 * k * np.log(n)
        if value < best[0] - 1e-9:
            best = (value, k)
    starts = [0]
    for cut in cuts[best[1] - 1 : 0 : -1]:
        starts.append(int(cut[starts[-1]]))
    return starts


def _phases(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    months = pd.to_datetime(pdf["month"])
    x = (months.dt.year * 12 + months.dt.month).to_numpy(float)
    y = np.log10(pdf["median_price"].to_numpy(float))
    starts = phase_starts(x, y)
    rows = []
    for phase, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]), 1):
        middle = x[a:b].mean()
        slope, level = np.polyfit(x[a:b] - middle, y[a:b], 1) if b - a > 1 else (None, y[a])
        ends = [10 ** (level + (slope or 0.0) * (at - middle)) for at in (x[a], x[b - 1])]
        growth = None if slope is None else 10 ** (12 * slope) - 1
        rows.append((pdf["county"].iloc[0], phase, pdf["month"].iloc[a], pdf["month"].iloc[b - 1], *ends, growth))
    return pd.DataFrame(rows, columns=[part.split()[0] for part in PHASE_SCHEMA.split(", ")])


def market_shifts(monthly: DataFrame) -> DataFrame:
    """One row per county and phase of its price trend, from rows (county, month, median_price).

    Prices are those of the phase's line in its first and last month. A NULL
    county is a county of its own. A phase has at least 12 months with sales; a
    series under 24 is one phase. Multiplying all prices by one factor moves no
    phase.
    """
    return monthly.select("county", "month", "median_price").groupBy("county").applyInPandas(_phases, PHASE_SCHEMA)
