"""Sketch-based measures for fast dashboards at scale.

Both use mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so partial aggregates combine map-side and no group's rows
meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summaries with this accuracy guarantee a rank error of at most
# n / accuracy, a tenth of the 0.001 * n a dashboard tolerates.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% is five
# standard deviations away.
DISTINCT_RSD = 0.01


def approx_county_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per county: exact count and approximate quartiles, each a price that
    occurs in the county and ranks within n / accuracy of the exact rank."""
    agg = valid.groupBy("county").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "county", "n_sales",
        F.col("q")[0].cast("bigint").alias("approx_p25"),
        F.col("q")[1].cast("bigint").alias("approx_median"),
        F.col("q")[2].cast("bigint").alias("approx_p75"),
    ).orderBy(F.desc("n_sales"), F.asc_nulls_last("county"))


def approx_distinct_districts(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per year: exact count and the approximate number of distinct
    (district, county) pairs sold."""
    pair = F.xxhash64(F.col("district"), F.coalesce(F.col("county"), F.lit("\u0000null")), F.col("county").isNull())
    return valid.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("approx_districts"),
    ).orderBy("year")
