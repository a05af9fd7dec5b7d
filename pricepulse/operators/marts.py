"""Market marts over valid sales: volumes, revenue, prices and rates by
calendar period, geography and property type, plus the new-build and tenure
premiums.

Every mart is a grouped aggregate through ``price_measures`` (count per
(keys, price) first, then exact quantiles with the count as frequency), so
none of them moves raw rows of a hot key to one reducer. Public functions
return rows in the mart's documented order; the ``_``-prefixed builders skip
the final sort for reuse inside larger plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import price_counts, price_measures

MONTH = "month"


def with_month(valid: DataFrame, name: str = MONTH) -> DataFrame:
    """First day of the sale's month as a date (no time zone involved)."""
    return valid.withColumn(name, F.trunc("date_of_transfer", "month"))


def kpi_overall(valid: DataFrame) -> DataFrame:
    """One-row summary: counts, distinct districts and counties, date range,
    mean, median and quartiles, revenue and flag rates. Empty input gives one
    row with zero counts and NULL elsewhere."""
    # Counting per (district, county, price) first keeps the global aggregate
    # small; distinct names and quantiles both survive that pre-aggregation.
    pre = valid.groupBy("district", "county", "price").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_new_build").alias("nb"),
        F.sum("is_freehold").alias("fh"),
        F.min("date_of_transfer").alias("dmin"),
        F.max("date_of_transfer").alias("dmax"),
    )
    agg = pre.agg(
        F.sum("n").alias("n"),
        F.count_distinct("district").alias("districts"),
        F.count_distinct("county").alias("counties"),
        F.min("dmin").alias("min_date"),
        F.max("dmax").alias("max_date"),
        F.sum(F.col("price") * F.col("n")).alias("rev"),
        F.percentile("price", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q"),
        F.sum("nb").alias("nb"),
        F.sum("fh").alias("fh"),
    )
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.col("districts").cast("bigint").alias("districts"),
        F.col("counties").cast("bigint").alias("counties"),
        "min_date",
        "max_date",
        F.try_divide(F.col("rev").cast("double"), F.col("n")).alias("avg_price"),
        F.col("q")[0].cast("double").alias("median_price"),
        F.col("q")[1].cast("double").alias("p25_price"),
        F.col("q")[2].cast("double").alias("p75_price"),
        F.col("rev").cast("bigint").alias("total_revenue"),
        F.try_divide(F.col("nb").cast("double"), F.col("n")).alias("new_build_rate"),
        F.try_divide(F.col("fh").cast("double"), F.col("n")).alias("freehold_rate"),
    )


def _monthly_kpis(valid: DataFrame) -> DataFrame:
    return price_measures(with_month(valid), [MONTH])


def monthly_kpis(valid: DataFrame) -> DataFrame:
    """Per calendar month with sales: volume, revenue, mean and median price."""
    return _monthly_kpis(valid).orderBy(MONTH)


def yearly_kpis(valid: DataFrame) -> DataFrame:
    """Per calendar year: volume, revenue, mean and the year's own median."""
    return price_measures(valid, ["year"]).orderBy("year")


def _property_type_kpis(valid: DataFrame) -> DataFrame:
    return price_measures(valid, ["property_type"], rates=True)


def property_type_kpis(valid: DataFrame) -> DataFrame:
    """Per property type: volume, revenue, mean, median and flag rates."""
    return _property_type_kpis(valid).orderBy(F.desc("sales_volume"), "property_type")


def _county_kpis(valid: DataFrame) -> DataFrame:
    return price_measures(valid, ["county"])


def county_kpis(valid: DataFrame) -> DataFrame:
    """Per county (NULL its own group): volume, revenue, mean and median."""
    return _county_kpis(valid).orderBy(F.desc("sales_volume"), F.asc_nulls_last("county"))


def _district_kpis(valid: DataFrame) -> DataFrame:
    return price_measures(valid, ["district", "county"])


def district_kpis(valid: DataFrame) -> DataFrame:
    """Per (district, county): volume, revenue, mean and median."""
    return _district_kpis(valid).orderBy(
        F.desc("sales_volume"), F.asc_nulls_last("district"), F.asc_nulls_last("county")
    )


def _monthly_by(valid: DataFrame, keys: list[str]) -> DataFrame:
    return price_measures(with_month(valid), [MONTH, *keys], mean=None).select(
        MONTH, *keys, "sales_volume", "total_revenue", "median_price"
    )


def monthly_by_property_type(valid: DataFrame) -> DataFrame:
    """Per (month, property type): volume, revenue, median."""
    return _monthly_by(valid, ["property_type"]).orderBy(MONTH, "property_type")


def _monthly_by_county(valid: DataFrame) -> DataFrame:
    return _monthly_by(valid, ["county"])


def monthly_by_county(valid: DataFrame) -> DataFrame:
    """Per (month, county): volume, revenue, median."""
    return _monthly_by_county(valid).orderBy(MONTH, F.asc_nulls_last("county"))


def _monthly_by_district(valid: DataFrame) -> DataFrame:
    return _monthly_by(valid, ["district", "county"])


def monthly_by_district(valid: DataFrame) -> DataFrame:
    """Per (month, district, county): volume, revenue, median."""
    return _monthly_by_district(valid).orderBy(MONTH, "district", F.asc_nulls_last("county"))


def seasonality_month(valid: DataFrame) -> DataFrame:
    """Per month of the year pooled over all years: mean, median and the
    total number of sales (a total, not a per-year average)."""
    keyed = valid.withColumn("month_of_year", F.month("date_of_transfer").cast("bigint"))
    return (
        price_measures(keyed, ["month_of_year"], revenue=None)
        .select("month_of_year", "avg_price", "median_price", "sales_volume")
        .orderBy("month_of_year")
    )


_SPREAD = (("median_price", 0.5), ("p10", 0.1), ("p25", 0.25), ("p75", 0.75), ("p90", 0.9))


def _county_dispersion(valid: DataFrame) -> DataFrame:
    m = price_measures(valid, ["county"], quantiles=_SPREAD, volume="n_sales", revenue=None)
    return m.select(
        "county", "n_sales", "avg_price", "median_price", "p10", "p25", "p75", "p90",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        (F.col("p90") - F.col("p10")).alias("p90_p10_spread"),
    )


def county_dispersion(valid: DataFrame) -> DataFrame:
    """Per county: mean, median, p10/p25/p75/p90, IQR and the 90-10 spread."""
    return _county_dispersion(valid).orderBy(F.desc("n_sales"), F.asc_nulls_last("county"))


def _property_type_kpis_extended(valid: DataFrame) -> DataFrame:
    m = price_measures(
        valid, ["property_type"], rates=True,
        quantiles=(("median_price", 0.5), ("p25_price", 0.25), ("p75_price", 0.75)),
    )
    return m.select(
        "property_type", "sales_volume", "total_revenue", "avg_price", "median_price",
        "p25_price", "p75_price", (F.col("p75_price") - F.col("p25_price")).alias("iqr_price"),
        "new_build_rate", "freehold_rate",
    )


def property_type_kpis_extended(valid: DataFrame) -> DataFrame:
    """Property type summary with quartiles and the interquartile range."""
    return _property_type_kpis_extended(valid).orderBy(F.desc("sales_volume"), "property_type")


def monthly_by_type_newbuild(valid: DataFrame) -> DataFrame:
    """Per (month, property type, new-build flag): volume, median, revenue."""
    keys = [MONTH, "property_type", "is_new_build"]
    return (
        price_measures(with_month(valid), keys, mean=None)
        .select(*keys, "sales_volume", "median_price", "total_revenue")
        .orderBy(*keys)
    )


def monthly_by_type_tenure(valid: DataFrame) -> DataFrame:
    """Per (month, property type, tenure) for freehold and leasehold only."""
    keys = [MONTH, "property_type", "duration"]
    return (
        price_measures(with_month(valid.filter(F.col("duration").isin("F", "L"))), keys, mean=None)
        .select(*keys, "sales_volume", "median_price", "total_revenue")
        .orderBy(*keys)
    )


_SHARES = (("share_flat", "F"), ("share_semi", "S"), ("share_detached", "D"),
           ("share_terraced", "T"), ("share_other", "O"))


def district_features(valid: DataFrame, min_sales: int = 500) -> DataFrame:
    """Districts with at least ``min_sales`` sales: size, median, mean, IQR,
    flag rates and the share of each property type (shares sum to 1)."""
    keys = ["county", "district"]
    counted = valid.groupBy(*keys, "price", "property_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_new_build").alias("nb"), F.sum("is_freehold").alias("fh")
    )
    agg = counted.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("price") * F.col("n")).alias("rev"),
        F.percentile("price", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q"),
        F.sum("nb").alias("nb"),
        F.sum("fh").alias("fh"),
        *[F.sum(F.when(F.col("property_type") == code, F.col("n")).otherwise(0)).alias(name)
          for name, code in _SHARES],
    ).filter(F.col("n") >= min_sales)
    return agg.select(
        "county", "district",
        F.col("n").cast("bigint").alias("n_sales"),
        F.col("q")[0].cast("double").alias("median_price"),
        (F.col("rev") / F.col("n")).cast("double").alias("avg_price"),
        (F.col("q")[2] - F.col("q")[1]).cast("double").alias("iqr_price"),
        (F.col("nb") / F.col("n")).cast("double").alias("new_build_rate"),
        (F.col("fh") / F.col("n")).cast("double").alias("freehold_rate"),
        *[(F.col(name) / F.col("n")).cast("double").alias(name) for name, _ in _SHARES],
    )


def _premium(counted: DataFrame, keys: list[str], flag: Column, hi: str, lo: str, pct: str,
             hi_n: str, lo_n: str) -> DataFrame:
    """Medians and counts of two sides and (hi - lo) / lo; a side without rows
    has NULL median and NULL count, and the premium is then NULL."""
    side_hi = F.when(flag, F.col("n"))
    side_lo = F.when(~flag, F.col("n"))
    agg = counted.groupBy(*keys).agg(
        F.percentile(F.when(flag, F.col("price")), F.lit(0.5), F.coalesce(side_hi, F.lit(0))).alias(hi),
        F.percentile(F.when(~flag, F.col("price")), F.lit(0.5), F.coalesce(side_lo, F.lit(0))).alias(lo),
        F.sum(side_hi).alias(hi_n),
        F.sum(side_lo).alias(lo_n),
    )
    return agg.select(
        *keys,
        F.col(hi).cast("double").alias(hi),
        F.col(lo).cast("double").alias(lo),
        F.col(hi_n).cast("bigint").alias(hi_n),
        F.col(lo_n).cast("bigint").alias(lo_n),
        F.try_divide(F.col(hi) - F.col(lo), F.col(lo)).cast("double").alias(pct),
    )


_NEW_BUILD = ("median_new_build", "median_existing", "new_build_premium_pct", "n_new_build", "n_existing")
_TENURE = ("median_freehold", "median_leasehold", "freehold_premium_pct", "n_freehold", "n_leasehold")


def _new_build_premium(valid: DataFrame, keys: list[str]) -> DataFrame:
    counted = valid.groupBy(*keys, "is_new_build", "price").agg(F.count(F.lit(1)).alias("n"))
    hi, lo, pct, hi_n, lo_n = _NEW_BUILD
    return _premium(counted, keys, F.col("is_new_build") == 1, hi, lo, pct, hi_n, lo_n).select(
        *keys, hi, lo, hi_n, lo_n, pct
    )


def _tenure_effect(valid: DataFrame, keys: list[str]) -> DataFrame:
    fl = valid.filter(F.col("duration").isin("F", "L"))
    counted = fl.groupBy(*keys, "duration", "price").agg(F.count(F.lit(1)).alias("n"))
    hi, lo, pct, hi_n, lo_n = _TENURE
    return _premium(counted, keys, F.col("duration") == "F", hi, lo, pct, hi_n, lo_n).select(
        *keys, hi, lo, hi_n, lo_n, pct
    )


def new_build_premium_overall(valid: DataFrame) -> DataFrame:
    """Always one row: medians and counts of new builds and existing homes and
    the relative premium (a fraction)."""
    return _new_build_premium(valid, [])


def new_build_premium_by_type(valid: DataFrame) -> DataFrame:
    """The new-build premium within each property type, highest first."""
    return _new_build_premium(valid, ["property_type"]).orderBy(
        F.desc_nulls_last("new_build_premium_pct"), "property_type"
    )


def tenure_effect_overall(valid: DataFrame) -> DataFrame:
    """Always one row: freehold against leasehold medians, counts, premium."""
    return _tenure_effect(valid, [])


def tenure_effect_by_type(valid: DataFrame) -> DataFrame:
    """The freehold premium within each property type, highest first."""
    return _tenure_effect(valid, ["property_type"]).orderBy(
        F.desc_nulls_last("freehold_premium_pct"), "property_type"
    )


__all__ = [
    "kpi_overall", "monthly_kpis", "yearly_kpis", "property_type_kpis", "county_kpis",
    "district_kpis", "monthly_by_property_type", "monthly_by_county", "monthly_by_district",
    "seasonality_month", "county_dispersion", "property_type_kpis_extended",
    "monthly_by_type_newbuild", "monthly_by_type_tenure", "district_features",
    "new_build_premium_overall", "new_build_premium_by_type", "tenure_effect_overall",
    "tenure_effect_by_type", "price_counts",
]
