"""Exact grouped price measures that stay cheap under skew.

Exact quantiles cannot be merged from partial results the way sums can, and a
plain ``percentile(price)`` per group ships every row of a hot group (one
county can hold a tenth of all sales) to one reducer. Prices are whole pounds
and repeat heavily, so every measure here is computed in two steps:

1. ``groupBy(keys + [price])`` with counts and flag sums. This is an ordinary
   hash aggregate with map-side combine; its shuffle is keyed on the price as
   well, so a hot group is spread over many reducers.
2. ``groupBy(keys)`` over those (price, count) pairs, where ``percentile``
   takes the count as its frequency. Its buffer per group is a map of distinct
   prices, bounded by the price range rather than the row count.

Medians do not roll up, so each mart runs both steps on its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N = "_pp_n"
_NB = "_pp_new"
_FH = "_pp_free"
_Q = "_pp_q"


def price_counts(df: DataFrame, keys: Sequence[str], price: str = "price", flags: bool = False) -> DataFrame:
    """Step 1: one row per (keys, price) with its row count (and flag sums)."""
    aggs = [F.count(F.lit(1)).alias(_N)]
    if flags:
        aggs += [F.sum("is_new_build").alias(_NB), F.sum("is_freehold").alias(_FH)]
    return df.groupBy(*keys, price).agg(*aggs)


def price_measures(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[tuple[str, float]] = (("median_price", 0.5),),
    volume: str | None = "sales_volume",
    revenue: str | None = "total_revenue",
    mean: str | None = "avg_price",
    rates: bool = False,
    price: str = "price",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Grouped volume, revenue, mean, exact quantiles and flag rates.

    ``quantiles`` maps output names to probabilities; they share one
    ``percentile`` buffer. Quantiles interpolate linearly at position
    1 + (n - 1) q of the sorted prices. The mean is the exact integer total
    divided by the count. ``extra`` holds further aggregate expressions over
    the step-1 columns. An empty input gives no rows when ``keys`` is
    non-empty and a single row (zero counts, NULL elsewhere) otherwise.
    """
    counted = price_counts(df, keys, price, flags=rates)
    n = F.sum(_N)
    aggs: list[Column] = [n.alias(_N), F.sum(F.col(price) * F.col(_N)).alias("_pp_rev")]
    if quantiles:
        probs = [float(q) for _, q in quantiles]
        aggs.append(F.percentile(F.col(price), F.array(*[F.lit(p) for p in probs]), F.col(_N)).alias(_Q))
    if rates:
        aggs += [F.sum(_NB).alias(_NB), F.sum(_FH).alias(_FH)]
    aggs += list(extra)
    grouped = counted.groupBy(*keys).agg(*aggs)

    total = F.coalesce(F.col(_N), F.lit(0)).cast("bigint")
    out: list[Column] = [F.col(k) for k in keys]
    if volume:
        out.append(total.alias(volume))
    if revenue:
        out.append(F.col("_pp_rev").cast("bigint").alias(revenue))
    if mean:
        out.append(F.try_divide(F.col("_pp_rev").cast("double"), F.col(_N)).alias(mean))
    for i, (name, _) in enumerate(quantiles):
        out.append(F.col(_Q)[i].cast("double").alias(name))
    if rates:
        out.append(F.try_divide(F.col(_NB).cast("double"), F.col(_N)).alias("new_build_rate"))
        out.append(F.try_divide(F.col(_FH).cast("double"), F.col(_N)).alias("freehold_rate"))
    out += [F.col(c) for c in grouped.columns if c not in {_N, "_pp_rev", _Q, _NB, _FH, *keys}]
    if not volume:
        out.append(total.alias(_N))
    return grouped.select(*out)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[tuple[str, float]]
) -> DataFrame:
    """Exact interpolated quantiles of any numeric column per group, through
    the same count-then-percentile steps (the value may be a double)."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(_N))
    probs = [float(q) for _, q in quantiles]
    grouped = counted.groupBy(*keys).agg(
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs]), F.col(_N)).alias(_Q)
    )
    return grouped.select(
        *keys, *[F.col(_Q)[i].cast("double").alias(name) for i, (name, _) in enumerate(quantiles)]
    )
