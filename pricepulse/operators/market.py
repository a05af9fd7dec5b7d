"""Market analyses over valid sales: one cube for every combination of
dashboard filters, the causes of revenue growth, and the balance of risk and
return between kinds of homes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import price_measures

CUBE_DIMENSIONS = ["year", "county", "property_type", "is_new_build", "is_freehold"]
KIND = ["district", "property_type", "is_new_build", "is_freehold"]


def dashboard_cube(valid: DataFrame) -> DataFrame:
    """Volume, revenue and exact median price for every combination of values
    of every subset of the five dimensions, the grand total included.

    ``grouped_by`` names the subset, as a NULL county is also a county of its
    own. Medians do not roll up, but counts per price do: sales are counted by
    all dimensions and price once, and only these counts are regrouped.
    """
    counts = valid.groupBy(*CUBE_DIMENSIONS, "price").agg(F.count(F.lit(1)).alias("_n"))
    subsets = [list(c) for size in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, size)]
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS))
    by_price = counts.groupingSets([[*s, "price"] for s in subsets], *CUBE_DIMENSIONS, "price").agg(
        grouped_by.alias("grouped_by"), F.sum("_n").alias("_n")
    )
    return by_price.groupBy("grouped_by", *CUBE_DIMENSIONS).agg(
        F.sum("_n").alias("sales_volume"),
        F.sum(F.col("price") * F.col("_n")).alias("total_revenue"),
        F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price"),
    )


def revenue_growth_drivers(valid: DataFrame) -> DataFrame:
    """Each county's change in revenue on the year before, split into the
    effects of volume, mix and price, in pounds.

    More sales at last year's mean price are the volume effect. The price effect
    is the change in mean price of each kind of home sold in both years, times
    its sales now. The rest is mix, kinds sold in only one of the years included.
    Years without sales in the year before give no row.
    """
    cells = valid.groupBy("county", "year", *KIND).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    now, none = F.struct("n", "revenue"), F.lit(None)
    # Every cell counts for its own year and, as the past, for the next one.
    sides = F.array(
        F.struct(F.col("year").alias("year"), now.alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("now"), now.alias("before")),
    )
    kinds = cells.select("county", *KIND, F.inline(sides)).groupBy("county", "year", *KIND).agg(
        F.sum("now.n").alias("n"), F.sum("now.revenue").alias("revenue"),
        F.sum("before.n").alias("n_before"), F.sum("before.revenue").alias("revenue_before"),
    )
    at_old_price = F.col("n") * (F.col("revenue_before") / F.col("n_before"))
    totals = kinds.groupBy("county", "year").agg(
        F.sum("n").alias("n"), F.sum("n_before").alias("n_before"),
        F.sum("revenue_before").alias("previous_revenue"), F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum(F.col("revenue") - at_old_price), F.lit(0.0)).alias("price"),
    ).filter("n IS NOT NULL AND n_before IS NOT NULL")
    volume = (F.col("n") - F.col("n_before")) * (F.col("previous_revenue") / F.col("n_before"))
    mix = F.col("total_revenue") - F.col("previous_revenue") - volume - F.col("price")
    return totals.select(
        "county", "year", "previous_revenue", "total_revenue",
        F.round(volume, 2).alias("volume_effect"), F.round(mix, 2).alias("mix_effect"),
        F.round("price", 2).alias("price_effect"),
    ).orderBy("county", "year")


def risk_return_frontier(valid: DataFrame) -> DataFrame:
    """Mean, spread and worst of the yearly returns of each property type in
    each county, and whether another offered as much return at less risk.

    A return is the log change of the median price on the preceding calendar
    year. Only rows with sales in every year of the market and at least two
    returns are compared; for the others ``is_efficient`` is NULL.
    """
    home = ["county", "property_type"]
    prices = price_measures(valid, [*home, "year"])
    before = F.lag(F.struct("year", "median_price")).over(Window.partitionBy(*home).orderBy("year"))
    change = F.log(F.col("median_price") / F.col("_before.median_price"))
    returns = prices.withColumn("_before", before).withColumn(
        "_return", F.when(F.col("_before.year") == F.col("year") - 1, change)
    )
    rows = returns.groupBy(*home).agg(
        F.count("_return").alias("n_returns"), F.avg("_return").alias("mean_return"),
        F.stddev_samp("_return").alias("risk"), F.min("_return").alias("worst_return"),
        F.count(F.lit(1)).alias("_years"), F.min("year").alias("_first"), F.max("year").alias("_last"),
    )
    # One row per county and property type is left, so these windows may span them all.
    everywhere = Window.partitionBy(F.lit(0))
    span = F.max("_last").over(everywhere) - F.min("_first").over(everywhere) + 1
    compared = rows.withColumn("_compared", F.col("risk").isNotNull() & (F.col("_years") == span))
    # The best return at this risk or less, reached at the least risk.
    offer = F.struct(F.col("mean_return"), (-F.col("risk")).alias("safety"))
    best = F.max(F.when(F.col("_compared"), offer)).over(everywhere.orderBy("risk").rangeBetween(Window.unboundedPreceding, 0))
    return compared.withColumn("_best", best).select(
        *home, "n_returns", "mean_return", "risk", "worst_return",
        F.when(F.col("_compared"), F.col("_best") == offer).alias("is_efficient"),
    )
