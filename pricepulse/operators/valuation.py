"""Price levels over time: district segments by year, county price cycles and
valuations of sales against earlier sales nearby."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import price_measures
from pricepulse.operators.marts import MONTH, with_month
from pricepulse.operators.trends import growth

#: Days before a sale in which other sales are its comparables. At most a year, see ``comparable_valuations``.
COMPARABLE_DAYS = 365
PLACE = ["property_type", "district", "county"]


def segment_trends(valid: DataFrame, segments: DataFrame) -> DataFrame:
    """Per district segment and year: volume, revenue, median price, share of
    all sales of the year, and growth on the calendar year before."""
    places = segments.select(F.col("county").alias("_c"), F.col("district").alias("_d"), "district_segment")
    same = (F.col("district") == F.col("_d")) & F.col("county").eqNullSafe(F.col("_c"))
    yearly = price_measures(valid.join(places, same, "left"), ["district_segment", "year"], mean=None)
    market = F.sum("sales_volume").over(Window.partitionBy("year"))
    before = Window.partitionBy("district_segment").orderBy("year").rangeBetween(-1, -1)
    return (
        yearly.withColumn("market_share", F.col("sales_volume") / market)
        .filter(F.col("district_segment").isNotNull())
        .withColumn("yoy_sales_volume", growth(F.col("sales_volume"), F.max("sales_volume").over(before)))
        .withColumn("yoy_median_price", growth(F.col("median_price"), F.max("median_price").over(before)))
    )


def county_levels(valid: DataFrame, months: int = 12) -> DataFrame:
    """Per county and month: the exact median price of the ``months`` months
    that end with it, from the first month with a whole window."""
    counts = with_month(valid).groupBy("county", MONTH, "price").agg(F.count(F.lit(1)).alias("_n"))
    span = valid.agg(F.trunc(F.min("date_of_transfer"), "month").alias("_first"),
                     F.trunc(F.max("date_of_transfer"), "month").alias("_last")).first()
    if span["_first"] is None:
        return valid.select("county", F.lit(None).cast("date").alias(MONTH), F.lit(None).cast("double").alias("level")).limit(0)
    windows = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    return (
        counts.select("county", "price", "_n", MONTH, windows.alias("_k"))
        .withColumn(MONTH, F.add_months(MONTH, F.col("_k")))
        .filter(F.col(MONTH).between(F.add_months(F.lit(span["_first"]), months - 1), F.lit(span["_last"])))
        .groupBy("county", MONTH, "price")
        .agg(F.sum("_n").alias("_n"))
        .groupBy("county", MONTH)
        .agg(F.percentile("price", F.lit(0.5), F.col("_n")).alias("level"))
    )


def county_market_cycles(levels: DataFrame) -> DataFrame:
    """Per county: its deepest fall from a peak of ``level`` to a trough, and
    the first month back at the peak. The earliest month wins a tie."""
    early = (-F.unix_date(MONTH)).alias("early")
    so_far = Window.partitionBy("county").orderBy(MONTH)
    whole = Window.partitionBy("county")
    peak = F.max(F.struct("level", early, F.col(MONTH).alias("month"))).over(so_far)
    falls = levels.withColumn("_peak", peak).withColumn("_fall", 1 - F.col("level") / F.col("_peak.level"))
    trough = F.max(F.struct("_fall", early, F.col(MONTH).alias("month"), "level", "_peak")).over(whole)
    back = (F.col(MONTH) > F.col("_t.month")) & (F.col("level") >= F.col("_t._peak.level"))
    cycles = falls.withColumn("_t", trough).groupBy("county").agg(
        F.max("_t").alias("_t"), F.min(F.when(back, F.col(MONTH))).alias("_back")
    )
    fell = F.col("_t._fall") > 0
    return cycles.select(
        "county",
        F.when(fell, F.col("_t._peak.month")).alias("peak_month"),
        F.when(fell, F.col("_t._peak.level")).alias("peak_price"),
        F.when(fell, F.col("_t.month")).alias("trough_month"),
        F.when(fell, F.col("_t.level")).alias("trough_price"),
        F.col("_t._fall").alias("max_fall"),
        F.when(fell, F.col("_back")).alias("recovery_month"),
    )


def _sliding_medians(rows: pa.Table) -> pa.Table:
    """Number and median of the earlier prices, for every day that asks."""
    days, price, n, asks = (rows.column(c).to_numpy() for c in ("_day", "price", "_n", "_asks"))
    order = np.argsort(days, kind="stable")
    days, n = days[order], n[order]
    prices, place = np.unique(price[order], return_inverse=True)
    asking = np.unique(days[asks[order]])
    firsts, ends = np.searchsorted(days, asking - COMPARABLE_DAYS), np.searchsorted(days, asking)
    held, first, end = np.zeros(len(prices), np.int64), 0, 0
    totals, medians = [], []
    for to_first, to_end in zip(firsts, ends):
        np.add.at(held, place[end:to_end], n[end:to_end])
        np.subtract.at(held, place[first:to_first], n[first:to_first])
        first, end = to_first, to_end
        upto = np.cumsum(held)
        total = int(upto[-1])
        middle = np.searchsorted(upto, [(total - 1) // 2, total // 2], "right") if total else None
        totals.append(total)
        medians.append(float(prices[middle].mean()) if total else None)
    keys = {c: pa.array([rows.column(c)[0].as_py()] * len(asking), pa.string()) for c in PLACE}
    return pa.table(
        {**keys, "_day": pa.array(asking, pa.int32()), "n_comparables": pa.array(totals, pa.int64()),
         "comparable_price": pa.array(medians, pa.float64())}
    )


def comparable_valuations(valid: DataFrame) -> DataFrame:
    """Every sale with the number and exact median price of same-type sales in
    its district in the year before it, and its price as a ratio to that.

    Sales are counted by day and price, and each calendar year of a district
    and type is valued on its own with the year before at hand, so a task holds two
    years of counts, however many sales there are.
    """
    year = F.year("date_of_transfer")
    counts = valid.groupBy(*PLACE, "date_of_transfer", "price").agg(F.count(F.lit(1)).alias("_n"))
    medians = (
        counts.select(*PLACE, "price", "_n", F.unix_date("date_of_transfer").alias("_day"), year.alias("_year"),
                      F.explode(F.array(year, year + 1)).alias("_valued"))
        .withColumn("_asks", F.col("_year") == F.col("_valued"))
        .groupBy(*PLACE, "_valued")
        .applyInArrow(
            _sliding_medians,
            "property_type string, district string, county string, _day int, n_comparables long, comparable_price double",
        )
        .select(*[F.col(c).alias(f"_{c}") for c in PLACE], "_day", "n_comparables", "comparable_price")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE] + [F.unix_date("date_of_transfer") == F.col("_day")]
    return valid.join(medians, same, "left").select(
        "transaction_id", "date_of_transfer", *PLACE, "price", "n_comparables", "comparable_price",
        (F.col("price") / F.col("comparable_price")).alias("price_ratio"),
    )
