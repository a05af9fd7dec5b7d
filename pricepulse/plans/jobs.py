"""Jobs: each reads the stored tables of a data folder and returns one
analysis as a DataFrame. They are the command-line and scheduling surface;
the logic lives in ``operators``, ``sources`` and ``streaming``.

Every job reads the whole input tables; Catalyst prunes the scan to the
columns the job needs and pushes the filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepulse.operators import history, market, marts, shifts, staging, trends, valuation, views
from pricepulse.sources import tables


# Staging -------------------------------------------------------------------

def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.standardize(tables.read_price_paid(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_sales(standardized(spark, data_dir))


def standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale trimmed, upper-cased, with calendar parts and flags."""
    return standardized(spark, data_dir)


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid sales that every mart reads."""
    return valid(spark, data_dir)


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report of raw, staged and valid counts and failed checks."""
    return staging.quality_report(tables.read_price_paid(spark, data_dir))


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales with a county and the base-10 log price."""
    return staging.model_dataset(valid(spark, data_dir))


def raw_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table and check its presence, columns and size."""
    tables.register_raw(spark, tables.table_path(data_dir, tables.PRICE_PAID))
    return tables.raw_table_check(spark, tables.PRICE_PAID)


# Marts ---------------------------------------------------------------------

def kpi_overall(spark, data_dir):
    return marts.kpi_overall(valid(spark, data_dir))


def monthly_kpis(spark, data_dir):
    return marts.monthly_kpis(valid(spark, data_dir))


def yearly_kpis(spark, data_dir):
    return marts.yearly_kpis(valid(spark, data_dir))


def property_type_kpis(spark, data_dir):
    return marts.property_type_kpis(valid(spark, data_dir))


def county_kpis(spark, data_dir):
    return marts.county_kpis(valid(spark, data_dir))


def district_kpis(spark, data_dir):
    return marts.district_kpis(valid(spark, data_dir))


def monthly_by_property_type(spark, data_dir):
    return marts.monthly_by_property_type(valid(spark, data_dir))


def monthly_by_county(spark, data_dir):
    return marts.monthly_by_county(valid(spark, data_dir))


def monthly_by_district(spark, data_dir):
    return marts.monthly_by_district(valid(spark, data_dir))


def seasonality_month(spark, data_dir):
    return marts.seasonality_month(valid(spark, data_dir))


def county_dispersion(spark, data_dir):
    return marts.county_dispersion(valid(spark, data_dir))


def property_type_kpis_extended(spark, data_dir):
    return marts.property_type_kpis_extended(valid(spark, data_dir))


def monthly_by_type_newbuild(spark, data_dir):
    return marts.monthly_by_type_newbuild(valid(spark, data_dir))


def monthly_by_type_tenure(spark, data_dir):
    return marts.monthly_by_type_tenure(valid(spark, data_dir))


def district_features(spark, data_dir, min_sales: int = 500):
    return marts.district_features(valid(spark, data_dir), min_sales)


def new_build_premium_overall(spark, data_dir):
    return marts.new_build_premium_overall(valid(spark, data_dir))


def new_build_premium_by_type(spark, data_dir):
    return marts.new_build_premium_by_type(valid(spark, data_dir))


def tenure_effect_overall(spark, data_dir):
    return marts.tenure_effect_overall(valid(spark, data_dir))


def tenure_effect_by_type(spark, data_dir):
    return marts.tenure_effect_by_type(valid(spark, data_dir))


# Trends --------------------------------------------------------------------

def monthly_kpis_yoy(spark, data_dir):
    return trends.monthly_kpis_yoy(marts._monthly_kpis(valid(spark, data_dir)))


def county_growth_yoy(spark, data_dir):
    return trends.county_growth_yoy(marts._monthly_by_county(valid(spark, data_dir)))


def district_growth_yoy(spark, data_dir):
    return trends.district_growth_yoy(marts._monthly_by_district(valid(spark, data_dir)))


def calendar_yoy_county(spark, data_dir):
    return trends.calendar_yoy_county(marts._monthly_by_county(valid(spark, data_dir)))


def price_index_monthly(spark, data_dir):
    return trends.price_index_monthly(marts._monthly_kpis(valid(spark, data_dir)))


def county_price_index(spark, data_dir):
    return trends.county_price_index(marts._monthly_by_county(valid(spark, data_dir)))


def sales_concentration_county(spark, data_dir):
    return trends.sales_concentration_county(valid(spark, data_dir))


def sales_concentration_district(spark, data_dir):
    return trends.sales_concentration_district(valid(spark, data_dir))


def pareto_cutoff(spark, data_dir, share: float = 0.8):
    return trends.pareto_cutoff(trends.sales_concentration_county(valid(spark, data_dir)), share)


def latest_momentum(spark, data_dir, start=None, end=None):
    return trends.latest_momentum(marts._monthly_kpis(valid(spark, data_dir)), start, end)


def monthly_kpis_in_range(spark, data_dir, start=None, end=None):
    return trends.monthly_kpis_in_range(monthly_kpis_yoy(spark, data_dir), start, end)


def seasonal_decomposition(spark, data_dir):
    return trends.seasonal_decomposition(marts._monthly_kpis(valid(spark, data_dir)))


# Views ---------------------------------------------------------------------

def top_counties_by_volume(spark, data_dir, k: int = 10):
    return views.top_counties_by_volume(marts._county_kpis(valid(spark, data_dir)), k)


def top_counties_by_price(spark, data_dir, k: int = 10, min_sales: int = 100):
    return views.top_counties_by_price(marts._county_dispersion(valid(spark, data_dir)), k, min_sales)


def top_county_dispersion(spark, data_dir, k: int = 10):
    return views.top_county_dispersion(marts._county_dispersion(valid(spark, data_dir)), k)


def top_property_types(spark, data_dir, k: int = 10):
    return views.top_property_types(marts._property_type_kpis_extended(valid(spark, data_dir)), k)


def recent_months_yoy(spark, data_dir, n: int = 12):
    return views.recent_months_yoy(monthly_kpis_yoy(spark, data_dir), n)


def pareto_head(spark, data_dir, k: int = 30):
    return views.pareto_head(trends.sales_concentration_county(valid(spark, data_dir)), k)


def district_drilldown(spark, data_dir, county: str | None = None, k: int = 20):
    v = valid(spark, data_dir)
    pick = county if county is not None else views.busiest_county(trends.sales_concentration_county(v))
    return views.district_drilldown(marts._district_kpis(v), pick, k)


def county_growth_drilldown(spark, data_dir, county: str | None = None, start=None, end=None):
    v = valid(spark, data_dir)
    pick = county if county is not None else views.busiest_county(trends.sales_concentration_county(v))
    growth = trends.county_growth_yoy(marts._monthly_by_county(v))
    return views.county_growth_drilldown(growth, pick, start, end)


def distinct_counties(spark, data_dir):
    return views.distinct_values(valid(spark, data_dir), "county")


def premium_ranking(spark, data_dir):
    return views.premium_ranking(marts._new_build_premium(valid(spark, data_dir), ["property_type"]))


# Profiles, sketches, flags and display ----------------------------------------

def profile_missing(spark, data_dir):
    from pricepulse.operators import profiling
    return profiling.profile_missing(tables.read_price_paid(spark, data_dir))


def profile_numeric(spark, data_dir):
    from pricepulse.operators import profiling
    return profiling.profile_numeric(tables.read_price_paid(spark, data_dir))


def profile_categories(spark, data_dir):
    from pricepulse.operators import profiling
    return profiling.profile_categories(tables.read_price_paid(spark, data_dir))


def property_type_counts(spark, data_dir, k: int = 10):
    from pricepulse.operators import profiling
    return profiling.property_type_counts(tables.read_price_paid(spark, data_dir), k)


def approx_county_quantiles(spark, data_dir):
    from pricepulse.operators import approx
    return approx.approx_county_quantiles(valid(spark, data_dir))


def approx_distinct_districts(spark, data_dir):
    from pricepulse.operators import approx
    return approx.approx_distinct_districts(valid(spark, data_dir))


def price_outlier_flags(spark, data_dir):
    from pricepulse.operators import outliers
    return outliers.price_outlier_flags(valid(spark, data_dir))


def label_property_types(spark, data_dir):
    from pricepulse.functions.text import label_property_type
    kpis = marts.property_type_kpis(valid(spark, data_dir))
    return kpis.select(
        "property_type", label_property_type("property_type").alias("property_type_label"),
        "sales_volume", "median_price",
    )


def kpi_cards(spark, data_dir):
    """Headline figures formatted for display, from three one-row marts."""
    from pricepulse.operators.cards import kpi_cards as cards
    v = valid(spark, data_dir)
    return cards(marts.kpi_overall(v), marts.new_build_premium_overall(v), marts.tenure_effect_overall(v))


# CSV extracts and change files -------------------------------------------------

def load_raw_sales(spark, data_dir):
    """Good rows of the CSV extracts, typed and bound by header name."""
    from pricepulse.sources import csv_extracts
    good, _ = csv_extracts.load_raw_sales(tables.read_csv_lines(spark, data_dir))
    return good


def load_raw_quarantine(spark, data_dir):
    """Lines of the CSV extracts set aside, with file, line number and reason."""
    from pricepulse.sources import csv_extracts
    _, bad = csv_extracts.load_raw_sales(tables.read_csv_lines(spark, data_dir))
    return bad


def lenient_parse_csv(spark, data_dir):
    """Every data line of the extracts, bad prices and dates as NULL."""
    from pricepulse.sources import csv_extracts
    return csv_extracts.lenient_parse(tables.read_csv_lines(spark, data_dir))


def apply_monthly_updates(spark, data_dir):
    """Current raw snapshot: bulk sales with every change file merged in."""
    from pricepulse.sources import updates
    return updates.apply_updates(tables.read_price_paid(spark, data_dir), tables.read_updates(spark, data_dir))


def unknown_update_ids(spark, data_dir):
    """Change and delete rows pointing at ids the bulk table lacks."""
    from pricepulse.sources import updates
    return updates.unknown_id_updates(tables.read_price_paid(spark, data_dir), tables.read_updates(spark, data_dir))


def current_monthly_kpis(spark, data_dir):
    """Monthly volume, revenue and prices over the merged snapshot."""
    snapshot = apply_monthly_updates(spark, data_dir)
    return marts.monthly_kpis(staging.valid_sales(staging.standardize(snapshot)))


def edge_months(spark, data_dir, n: int = 12, last: bool = True):
    """The first or last n months of the monthly market series."""
    return views.edge_months(marts._monthly_kpis(valid(spark, data_dir)), n, last)


# Record history and valuations ---------------------------------------------------

def distinct_sales(spark, data_dir):
    """Distinct registrations, with their copies and the reuse of their ids."""
    return history.distinct_sales(standardized(spark, data_dir))


def sale_record_history(spark, data_dir):
    """Every version of every sale record and the file months it was in force."""
    return history.record_history(tables.read_price_paid(spark, data_dir), tables.read_updates(spark, data_dir))


def monthly_revisions(spark, data_dir):
    """Monthly figures as known after each change file."""
    months = tables.read_updates(spark, data_dir).select("file_month").distinct().collect()  # one row per month
    return history.monthly_revisions(sale_record_history(spark, data_dir), [r["file_month"] for r in months])


def county_market_cycles(spark, data_dir):
    """Each county's deepest fall in price level, and when it recovered."""
    return valuation.county_market_cycles(valuation.county_levels(valid(spark, data_dir)))


def comparable_valuations(spark, data_dir):
    """Every valid sale against the median of comparable sales in the year before it."""
    return valuation.comparable_valuations(valid(spark, data_dir))


def county_market_shifts(spark, data_dir):
    """Phases of each county's price trend, with price and growth before and after every shift."""
    return shifts.market_shifts(monthly_by_county(spark, data_dir))


def dashboard_cube(spark, data_dir):
    """Volume, revenue and exact median price for every combination of dashboard filters."""
    return market.dashboard_cube(valid(spark, data_dir))


def revenue_growth_drivers(spark, data_dir):
    """Each county's yearly change in revenue, split into volume, mix and price effects."""
    return market.revenue_growth_drivers(valid(spark, data_dir))


def risk_return_frontier(spark, data_dir):
    """Risk and return of each property type in each county, and which of them no other one beats."""
    return market.risk_return_frontier(valid(spark, data_dir))
