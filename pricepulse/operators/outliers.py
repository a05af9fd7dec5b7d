"""Outlier flags: keep every valid sale, mark the extreme ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import exact_quantiles


def price_outlier_flags(valid: DataFrame, k: float = 1.5) -> DataFrame:
    """Flag a sale whose log10 price lies outside [q1 - k IQR, q3 + k IQR]
    of its (property type, year) group; quartiles are exact.

    The fences table has one row per (type, year): at most five types times
    the number of years, whatever the data size, so it is broadcast.
    """
    keys = ["property_type", "year"]
    logged = valid.select("transaction_id", *keys, "price", F.log10(F.col("price").cast("double")).alias("lp"))
    q = exact_quantiles(logged, keys, "lp", (("q1", 0.25), ("q3", 0.75)))
    fences = q.select(
        *keys,
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    joined = logged.join(F.broadcast(fences), on=keys, how="left")
    return joined.select(
        "transaction_id", *keys, "price",
        ((F.col("lp") < F.col("lo")) | (F.col("lp") > F.col("hi"))).alias("is_outlier"),
    )
