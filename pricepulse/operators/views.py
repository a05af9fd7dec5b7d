"""Report views over finished marts: top-k lists, drilldowns and selection
lists. Each sorts with its keys as tie-break so results are deterministic;
``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.text import clean_code
from pricepulse.operators.trends import filter_months


def top_counties_by_volume(county_kpis: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest counties."""
    return county_kpis.orderBy(F.desc("sales_volume"), F.asc_nulls_last("county")).limit(k)


def top_counties_by_price(county_dispersion: DataFrame, k: int = 10, min_sales: int = 100) -> DataFrame:
    """The k dearest counties by median among those with enough sales."""
    return (
        county_dispersion.filter(F.col("n_sales") >= min_sales)
        .orderBy(F.desc("median_price"), F.asc_nulls_last("county"))
        .limit(k)
        .select("county", "n_sales", "median_price", "p90")
    )


def top_county_dispersion(county_dispersion: DataFrame, k: int = 10) -> DataFrame:
    """Price spread of the k busiest counties."""
    return (
        county_dispersion.orderBy(F.desc("n_sales"), F.asc_nulls_last("county"))
        .limit(k)
        .select("county", "n_sales", "median_price", "iqr")
    )


def top_property_types(extended: DataFrame, k: int = 10) -> DataFrame:
    """Property types by volume with their extended price summary."""
    return (
        extended.orderBy(F.desc("sales_volume"), "property_type")
        .limit(k)
        .select("property_type", "sales_volume", "median_price", "iqr_price", "new_build_rate", "freehold_rate")
    )


def edge_months(df: DataFrame, n: int, last: bool = True, col: str = "month") -> DataFrame:
    """The first or last n months of a monthly table, in ascending order."""
    order = F.desc(col) if last else F.asc(col)
    return df.orderBy(order).limit(n).orderBy(col)


def recent_months_yoy(yoy: DataFrame, n: int = 12) -> DataFrame:
    """The latest n months of the year-on-year series."""
    return edge_months(yoy, n).select(
        "month", "sales_volume", "median_price", "yoy_sales_volume", "yoy_median_price"
    )


def pareto_head(pareto: DataFrame, k: int = 30) -> DataFrame:
    """The first k ranks of a Pareto table."""
    return pareto.filter(F.col("rnk") <= k).select("rnk", "county", "sales", "cum_share").orderBy("rnk")


def busiest_county(pareto: DataFrame) -> DataFrame:
    """One-row frame holding the county ranked first (for default choices)."""
    return pareto.filter(F.col("rnk") == 1).select(F.col("county").alias("_pick"))


def district_drilldown(district_kpis: DataFrame, county: str | DataFrame, k: int = 20) -> DataFrame:
    """One county's districts by volume, first k. ``county`` is a name
    (matched after trimming and upper-casing) or a one-row frame ``_pick``."""
    rows = _pick_county(district_kpis, county)
    return rows.orderBy(F.desc("sales_volume"), "district").limit(k).select(
        "district", "county", "sales_volume", "total_revenue", "avg_price", "median_price"
    )


def county_growth_drilldown(growth: DataFrame, county: str | DataFrame, start=None, end=None) -> DataFrame:
    """One county's year-on-year series within an inclusive month range."""
    rows = filter_months(_pick_county(growth, county), start, end)
    return rows.select(
        "month", "county", "sales_volume", "median_price", "yoy_sales_volume", "yoy_median_price"
    ).orderBy("month")


def _pick_county(df: DataFrame, county: str | DataFrame) -> DataFrame:
    if isinstance(county, DataFrame):
        # A one-row frame: a broadcast equi-join keeps the choice lazy.
        return df.join(F.broadcast(county), df["county"].eqNullSafe(county["_pick"]), "left_semi")
    return df.filter(F.col("county") == clean_code(F.lit(county)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column."""
    return df.select(col).dropna().distinct().orderBy(col)


def premium_ranking(by_type: DataFrame) -> DataFrame:
    """Property types by new-build premium (NULL last) with sample sizes."""
    return by_type.select("property_type", "new_build_premium_pct", "n_new_build", "n_existing").orderBy(
        F.desc_nulls_last("new_build_premium_pct"), "property_type"
    )


def segment_districts(segmented: DataFrame, segment: int | None = None, k: int = 300) -> DataFrame:
    """Districts of one segment (or all) by sales, first k."""
    rows = segmented if segment is None else segmented.filter(F.col("district_segment") == segment)
    return rows.orderBy(F.desc("n_sales"), F.asc_nulls_last("county"), "district").limit(k).select(
        "county", "district", "district_segment", "n_sales", "median_price", "new_build_rate",
        "freehold_rate", "iqr_price", "share_flat", "share_detached",
    )
