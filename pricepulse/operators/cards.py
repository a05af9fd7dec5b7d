"""Headline cards: one row of display strings from the one-row marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.display import count_text, currency_text, percent_text


def kpi_cards(overall: DataFrame, new_build: DataFrame, tenure: DataFrame) -> DataFrame:
    """Transactions, median and mean price, rates and premiums as text.

    The three inputs have one row each; they are stacked with a union and
    folded by one aggregate, so no join is needed.
    """
    cols = {
        "transactions": overall, "median_price": overall, "avg_price": overall,
        "new_build_rate": overall, "freehold_rate": overall,
        "new_build_premium_pct": new_build, "freehold_premium_pct": tenure,
    }
    parts = []
    for source in (overall, new_build, tenure):
        parts.append(source.select(*[
            (F.col(name) if src is source else F.lit(None)).cast("double").alias(name)
            for name, src in cols.items()
        ]))
    stacked = reduce(DataFrame.unionByName, parts)
    one = stacked.agg(*[F.max(name).alias(name) for name in cols])
    return one.select(
        count_text(F.col("transactions").cast("bigint")).alias("transactions_txt"),
        currency_text("median_price").alias("median_price_txt"),
        currency_text("avg_price").alias("avg_price_txt"),
        percent_text("new_build_rate").alias("new_build_rate_txt"),
        percent_text("freehold_rate").alias("freehold_rate_txt"),
        percent_text("new_build_premium_pct").alias("new_build_premium_txt"),
        percent_text("freehold_premium_pct").alias("freehold_premium_txt"),
    )
