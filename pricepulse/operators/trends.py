"""Growth, index, concentration and momentum tables over finished marts.

These windows run on aggregated marts (hundreds to a few thousand rows per
series), never on the fact table. Windows over a whole national series have
no partition key by nature; they see one row per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.operators import marts

MONTH = "month"


def growth(now: Column | str, prev: Column | str) -> Column:
    """(now - prev) / prev as a fraction; NULL when prev is NULL or 0."""
    n = F.col(now) if isinstance(now, str) else now
    p = F.col(prev) if isinstance(prev, str) else prev
    return F.try_divide((n - p).cast("double"), p.cast("double"))


def monthly_kpis_yoy(monthly: DataFrame) -> DataFrame:
    """Each month against the row 12 rows earlier in the monthly series (row
    lag, so a missing month shifts the comparison)."""
    w = Window.orderBy(MONTH)
    out = monthly.select(
        MONTH, "sales_volume", "total_revenue", "median_price",
        F.lag("sales_volume", 12).over(w).alias("sales_volume_prev_year"),
        F.lag("total_revenue", 12).over(w).alias("total_revenue_prev_year"),
        F.lag("median_price", 12).over(w).alias("median_price_prev_year"),
    )
    return out.select(
        "*",
        growth("sales_volume", "sales_volume_prev_year").alias("yoy_sales_volume"),
        growth("total_revenue", "total_revenue_prev_year").alias("yoy_total_revenue"),
        growth("median_price", "median_price_prev_year").alias("yoy_median_price"),
    ).orderBy(MONTH)


def lagged_growth(series: DataFrame, partition: Sequence[str], order: Sequence[str],
                  keys: Sequence[str], lag: int = 12) -> DataFrame:
    """Volume and median ``lag`` rows back within each partition, and growth.

    ``partition`` defines a series; ``order`` orders its rows; ``keys`` are
    the output key columns. A NULL partition value is its own series.
    """
    w = Window.partitionBy(*partition).orderBy(*[F.asc_nulls_last(c) for c in order])
    out = series.select(
        *keys, "sales_volume", "median_price",
        F.lag("sales_volume", lag).over(w).alias("vol_prev_year"),
        F.lag("median_price", lag).over(w).alias("med_prev_year"),
    )
    return out.select(
        "*",
        growth("sales_volume", "vol_prev_year").alias("yoy_sales_volume"),
        growth("median_price", "med_prev_year").alias("yoy_median_price"),
    )


def county_growth_yoy(monthly_county: DataFrame) -> DataFrame:
    """Per county series, each month against the row 12 rows earlier."""
    return lagged_growth(monthly_county, ["county"], [MONTH], [MONTH, "county"]).orderBy(
        MONTH, F.asc_nulls_last("county")
    )


def district_growth_yoy(monthly_district: DataFrame, partition: Sequence[str] = ("district",)) -> DataFrame:
    """Per district-name series (a name in two counties is one series, rows
    ordered by month then county), each row against the row 12 rows back.
    Pass ``partition=("district", "county")`` to keep counties apart."""
    return lagged_growth(
        monthly_district, list(partition), [MONTH, "county"], [MONTH, "district", "county"]
    ).orderBy(MONTH, "district", F.asc_nulls_last("county"))


def calendar_growth(series: DataFrame, keys: Sequence[str], months: int = 12) -> DataFrame:
    """Growth against the same series' row for exactly ``months`` calendar
    months earlier, NULL when that month has no row. An equi-join on the
    shifted month, so gaps do not shift the comparison; NULL keys match."""
    prev = series.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.add_months(F.col(MONTH), months).alias("_p_month"),
        F.col("sales_volume").alias("vol_prev_year"),
        F.col("median_price").alias("med_prev_year"),
    )
    cond = [series[MONTH] == prev["_p_month"]] + [series[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys]
    joined = series.join(prev, on=cond, how="left")
    return joined.select(
        MONTH, *keys, "sales_volume", "median_price", "vol_prev_year", "med_prev_year",
        growth("sales_volume", "vol_prev_year").alias("yoy_sales_volume"),
        growth("median_price", "med_prev_year").alias("yoy_median_price"),
    )


def calendar_yoy_county(monthly_county: DataFrame) -> DataFrame:
    """County growth against the same calendar month a year earlier."""
    return calendar_growth(monthly_county, ["county"]).orderBy(MONTH, F.asc_nulls_last("county"))


def rebased_index(series: DataFrame, partition: Sequence[str], keys: Sequence[str],
                  value: str = "median_price", base: float = 100.0) -> DataFrame:
    """``value`` * base / the series' value in its earliest month."""
    w = Window.partitionBy(*partition).orderBy(MONTH).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first = F.first(F.col(value)).over(w)
    return series.select(
        *keys, value, F.try_divide(F.col(value) * F.lit(base), first).alias(f"{value}_index")
    )


def price_index_monthly(monthly: DataFrame) -> DataFrame:
    """National monthly median rebased to 100 in the earliest month."""
    return rebased_index(monthly, [], [MONTH]).orderBy(MONTH)


def county_price_index(monthly_county: DataFrame) -> DataFrame:
    """Each county's monthly median rebased to 100 in its own first month."""
    return rebased_index(monthly_county, ["county"], [MONTH, "county"]).orderBy(
        MONTH, F.asc_nulls_last("county")
    )


def concentration(counts: DataFrame, keys: Sequence[str], value: str = "sales") -> DataFrame:
    """Pareto table: rank by ``value`` descending (keys ascending, NULL last,
    as tie-break), share of the total and running cumulative share."""
    order = [F.desc(value), *[F.asc_nulls_last(k) for k in keys]]
    w = Window.orderBy(*order)
    total = F.sum(value).over(Window.partitionBy())
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(
        *keys, F.col(value).cast("bigint").alias(value),
        F.row_number().over(w).cast("bigint").alias("rnk"),
        (F.col(value) / total).cast("double").alias("share"),
        (running / total).cast("double").alias("cum_share"),
    )


def sales_concentration_county(valid: DataFrame) -> DataFrame:
    """Counties ranked by sales with share and cumulative share."""
    counts = valid.groupBy("county").agg(F.count(F.lit(1)).alias("sales"))
    return concentration(counts, ["county"]).orderBy("rnk")


def sales_concentration_district(valid: DataFrame) -> DataFrame:
    """(district, county) pairs ranked by sales with shares."""
    counts = valid.groupBy("district", "county").agg(F.count(F.lit(1)).alias("sales"))
    return concentration(counts, ["district", "county"]).orderBy("rnk")


def pareto_cutoff(pareto: DataFrame, share: float = 0.8) -> DataFrame:
    """Smallest rank whose cumulative share reaches ``share``; NULL if none."""
    return pareto.agg(
        F.min(F.when(F.col("cum_share") >= F.lit(share), F.col("rnk"))).cast("bigint").alias(
            "counties_to_reach_80pct"
        )
    )


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def filter_months(df: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None,
                  col: str = MONTH) -> DataFrame:
    """Inclusive month range applied to a finished table; open bounds default
    to the table's own first and last month. No-op without the column."""
    if col not in df.columns:
        return df
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        cond = cond & (F.col(col) >= F.lit(s))
    if e is not None:
        cond = cond & (F.col(col) <= F.lit(e))
    return df.filter(cond)


def monthly_kpis_in_range(yoy: DataFrame, start=None, end=None) -> DataFrame:
    """The year-on-year monthly series within an inclusive range, computed
    before filtering so lags still see earlier months."""
    return filter_months(yoy, start, end).select(
        MONTH, "sales_volume", "total_revenue", "median_price",
        "yoy_sales_volume", "yoy_total_revenue", "yoy_median_price",
    ).orderBy(MONTH)


def latest_momentum(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Latest month in range, its median and its change in median and volume
    against the previous row present. No row for an empty range."""
    ranged = filter_months(monthly, start, end)
    w = Window.orderBy(MONTH)
    last = Window.orderBy(F.desc(MONTH))
    with_prev = ranged.select(
        MONTH, "median_price", "sales_volume",
        F.lag("median_price").over(w).alias("prev_med"),
        F.lag("sales_volume").over(w).alias("prev_vol"),
        F.row_number().over(last).alias("_r"),
    )
    return with_prev.filter(F.col("_r") == 1).select(
        F.col(MONTH).alias("latest_month"),
        F.col("median_price").alias("latest_median_price"),
        (F.try_divide(F.col("median_price"), F.col("prev_med").cast("double")) - 1).alias("median_change"),
        (F.try_divide(F.col("sales_volume").cast("double"), F.col("prev_vol").cast("double")) - 1).alias(
            "volume_change"
        ),
    )


def seasonal_decomposition(monthly: DataFrame, value: str = "sales_volume", period: int = 12) -> DataFrame:
    """Classical additive decomposition of a monthly series.

    trend: centred 2x``period`` moving average (half weights at both ends),
    NULL for the first and last period/2 rows. The seasonal index of a month
    of the year is the mean of value - trend over rows with a trend, shifted
    so the indices sum to 0; remainder = value - trend - seasonal.
    """
    half = period // 2
    w = Window.orderBy(MONTH)
    frame = w.rowsBetween(-half, half)
    total = F.sum(F.col(value).cast("double")).over(frame)
    ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
    trend = F.when(ends.isNotNull(), (total - 0.5 * ends) / period)
    base = monthly.select(MONTH, value, trend.alias("trend"))
    detr = base.withColumn("_moy", F.month(MONTH)).withColumn("_d", F.col(value) - F.col("trend"))
    # One index per month of the year (at most twelve rows), shifted so the
    # indices sum to 0, then joined back on the month of the year.
    per_month = detr.groupBy("_moy").agg(F.avg("_d").alias("_raw"))
    indices = per_month.select(
        "_moy", (F.col("_raw") - F.avg("_raw").over(Window.partitionBy())).alias("_s")
    )
    joined = detr.join(F.broadcast(indices), on="_moy", how="left")
    seasonal = F.col("_s")
    return joined.select(
        MONTH, F.col(value), "trend", seasonal.alias("seasonal"),
        (F.col(value) - F.col("trend") - seasonal).alias("remainder"),
    ).orderBy(MONTH)


__all__ = [
    "monthly_kpis_yoy", "county_growth_yoy", "district_growth_yoy", "calendar_yoy_county",
    "price_index_monthly", "county_price_index", "sales_concentration_county",
    "sales_concentration_district", "pareto_cutoff", "latest_momentum", "monthly_kpis_in_range",
    "seasonal_decomposition", "filter_months", "marts",
]
