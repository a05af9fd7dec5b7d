"""Price models solved from counts: a quality-adjusted monthly index, and a
test of the ridge price model on each year that followed its training data.

Both are least squares over categories, so sales only matter through how many
fall into each combination of categories and what their log prices add up to.
Spark counts these cells first; their number depends on geography and calendar,
not on the number of sales.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.operators import pricing

# Hedonic index ------------------------------------------------------------------

PLACE = ["county", "district"]
QUALITY = ["property_type", "is_new_build", "duration"]


def _pair_counts(codes: Sequence[np.ndarray], values: Sequence[np.ndarray], weights: np.ndarray, size: int) -> np.ndarray:
    """The weighted cross products of sparse rows: ``values[a]`` stands in column ``codes[a]``."""
    total = np.zeros(size * size)
    for a, x in zip(codes, values):
        for b, y in zip(codes, values):
            total += np.bincount(a * size + b, weights * x * y, size * size)
    return total.reshape(size, size)


def _without_places(levels: dict[tuple, int]):
    """Normal equations of one partition's cells after its places' effects are solved for."""
    size = len(levels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = pd.concat([pd.DataFrame(), *batches])
        if cells.empty:
            return
        n, s = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
        place = cells.groupby(PLACE, dropna=False).ngroup().to_numpy()
        codes = [np.array([levels[name, None if pd.isna(v) else v] for v in cells[name]]) for name in ["month", *QUALITY]]
        of_place, ones = np.bincount(place, n), np.ones(len(n))
        shared = sum(np.bincount(place * size + c, n, len(of_place) * size) for c in codes).reshape(-1, size)
        matrix = _pair_counts(codes, [ones] * len(codes), n, size) - shared.T @ (shared / of_place[:, None])
        right = sum(np.bincount(c, s, size) for c in codes) - shared.T @ (np.bincount(place, s) / of_place)
        table = np.column_stack([matrix, right, shared.sum(axis=0)])
        i, j = np.nonzero(table)
        yield pd.DataFrame({"i": i, "j": j, "value": table[i, j]})

    return run


def hedonic_index(sales: DataFrame) -> DataFrame:
    """Monthly price index of the modelling rows with the mix of homes held constant.

    Ordinary least squares explains ``log_price`` by the month and by levels of
    property type, new build, duration and place, NULL being a level. The
    effects of places are solved for within Spark's partitions; the equations
    left have one row per month and code. ``price_index`` is 100 in the
    earliest month, and NULL in months that the sales do not tie to it.
    """
    month = F.trunc("date_of_transfer", "month").alias("month")
    cells = sales.groupBy(month, *QUALITY, *PLACE).agg(F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("total")).cache()
    months = cells.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
    others = [(c, r[0]) for c in QUALITY for r in cells.select(c).distinct().collect()]
    levels = {key: i for i, key in enumerate([*(("month", r["month"]) for r in months), *others])}
    parts = cells.repartition(*PLACE).mapInPandas(_without_places(levels), "i long, j long, value double")
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    cells.unpersist()
    table = np.zeros((len(levels), len(levels) + 2))
    for i, j, value in sums:
        table[i, j] = value
    index = _compared_with_first(table[:, :-2], table[:, -2], table[:, -1], len(months))
    rows = [(r["month"], r["n"], None if np.isnan(x) else float(100 * 10**x)) for r, x in zip(months, index)]
    return sales.sparkSession.createDataFrame(rows, "month date, n_sales bigint, price_index double")


def _compared_with_first(matrix: np.ndarray, right: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Solution of the equations in the first ``n`` unknowns less the first one; NaN where they leave that open."""
    if not n:
        return np.zeros(0)
    scale = 1 / np.sqrt(counts)
    sizes, axes = np.linalg.eigh(matrix * scale[:, None] * scale)
    free = sizes < 1e-9
    solved = scale * (axes[:, ~free] @ ((axes[:, ~free].T @ (scale * right)) / sizes[~free]))
    loose = scale[:, None] * axes[:, free]  # directions that change no prediction
    tied = np.abs(loose[:n] - loose[0]).max(axis=1, initial=0.0) < 1e-6 * np.maximum(scale[:n], scale[0])
    return np.where(tied, solved[:n] - solved[0], np.nan)


# Walk-forward test ----------------------------------------------------------------

#: Taken off numeric features, which leaves weights unchanged beside a free intercept and keeps the equations accurate.
ORIGIN = {"year": 2000, "month": 6, "quarter": 2, "is_new_build": 0, "is_freehold": 0}
CODES = [f"{c}_code" for c in pricing.CATEGORICAL_FEATURES]


def _year_equations(offsets: Sequence[int], size: int):
    """Cross products of one year's design rows (an intercept, numbers, one indicator per level) and log prices."""

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        n = cells["n"].to_numpy(float)
        numbers = [cells[c].to_numpy(float) - ORIGIN[c] for c in pricing.NUMERIC_FEATURES]
        ones = np.ones(len(n))
        codes = [np.full(len(n), i) for i in range(1 + len(numbers))]
        codes += [offset + cells[c].to_numpy(np.int64) for offset, c in zip(offsets, CODES)]
        values = [ones, *numbers, *[ones] * len(CODES)]
        right = sum(np.bincount(c, cells["total"].to_numpy(float) * v, size) for c, v in zip(codes, values))
        table = np.column_stack([_pair_counts(codes, values, n, size), right])
        return pd.DataFrame({"year": [int(cells["year"].iloc[0])], "equations": [table.tobytes()]})

    return run


def walk_forward(sales: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Errors of the ridge price model on each year's sales, trained on all earlier years.

    One pass gives every year's cross products; adding them up over the years
    gives every model's equations. The driver holds one such table at a time.
    A level that the earlier years lack has weight 0. One row per year but the
    first, errors in log10 units.
    """
    spark = sales.sparkSession
    levels = pricing.feature_levels(sales).cache()
    known = levels.orderBy("feature", "code").collect()
    sizes = [sum(r["feature"] == f for r in known) for f in pricing.CATEGORICAL_FEATURES]
    first = 1 + len(pricing.NUMERIC_FEATURES)
    offsets = [first + sum(sizes[:i]) for i in range(len(sizes))]
    size = first + sum(sizes)
    encoded = pricing.encode(sales, levels)
    cells = encoded.groupBy(*pricing.NUMERIC_FEATURES, *CODES).agg(
        F.count(F.lit(1)).alias("n"), F.sum(pricing.TARGET).alias("total"))
    by_year = cells.groupBy("year").applyInPandas(_year_equations(offsets, size), "year long, equations binary")
    ridge = np.diag([0.0] + [penalty] * (size - 1))
    summed, models = np.zeros((size, size + 1)), []
    for row in by_year.orderBy("year").toLocalIterator():
        if summed[0, 0]:
            weights = np.linalg.solve(summed[:, :-1] + ridge, summed[:, -1])
            models.append((row["year"], int(summed[0, 0]), weights.tolist()))
        summed += np.frombuffer(row["equations"]).reshape(size, size + 1)
    models_by_year = spark.createDataFrame(models, "year long, n_train long, w array<double>")
    numbers = [F.col("w")[i] * (F.col(c) - ORIGIN[c]) for i, c in enumerate(pricing.NUMERIC_FEATURES, 1)]
    chosen = [F.col("w")[F.col(c) + offset] for offset, c in zip(offsets, CODES)]
    prediction = sum(numbers + chosen, F.col("w")[0])
    # Counted per price first, so that no year's sales have to meet.
    tested = encoded.groupBy(*pricing.NUMERIC_FEATURES, *CODES, pricing.TARGET).agg(F.count(F.lit(1)).alias("n"))
    scored = tested.join(models_by_year, "year").select("year", "n_train", "n", pricing.TARGET, (F.col(pricing.TARGET) - prediction).alias("error"))
    n, error, y = F.col("n"), F.col("error"), F.col(pricing.TARGET)
    sums = scored.groupBy("year", "n_train").agg(
        F.sum(n).alias("n_test"), F.sum(n * F.abs(error)).alias("absolute"), F.sum(n * error * error).alias("squares"),
        F.sum(n * error).alias("errors"), F.sum(n * y).alias("y"), F.sum(n * y * y).alias("yy"),
        (F.max(y) > F.min(y)).alias("varied"),
    )
    spread = F.when(F.col("varied"), F.col("yy") - F.col("y") * F.col("y") / F.col("n_test"))
    return sums.select(
        F.col("year").alias("test_year"), "n_train", "n_test",
        (F.col("absolute") / F.col("n_test")).alias("mae"), F.sqrt(F.col("squares") / F.col("n_test")).alias("rmse"),
        (F.col("errors") / F.col("n_test")).alias("bias"), (1 - F.col("squares") / spread).alias("r2"),
    ).orderBy("test_year")
