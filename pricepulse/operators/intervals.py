"""Price estimates with a prediction interval for each property type.

The price model is fitted on one part of the training sales. On the rest, its
errors show how far prices stray from the estimate, and their quantiles become
the margins of the interval. So the interval holds at its stated level without
any assumption on how errors are distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import exact_quantiles
from pricepulse.operators import pricing

CALIBRATION_SHARE = 0.2
#: Types with fewer calibration sales than this take the margins of all types together.
MIN_CALIBRATION = 200
#: Errors are counted in steps of 10^-4, or 0.02% of the price, so their number of values is bounded.
DECIMALS = 4


@dataclass
class IntervalModel:
    """A price model and, per property type, the margins of its log price.

    ``margins`` holds ``property_type, below, above``; the row whose type is NULL is for all others.
    """

    prices: pricing.FittedModel
    margins: DataFrame

    def save(self, path: str) -> None:
        self.prices.save(path)
        self.margins.write.mode("overwrite").parquet(f"{path}/margins")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IntervalModel":
        return IntervalModel(pricing.FittedModel.load(spark, path), spark.read.parquet(f"{path}/margins"))

    def _margin(self, name: str) -> Column:
        rows = self.margins.collect()  # one row per property type
        other = next((r[name] for r in rows if r["property_type"] is None), None)
        margin = F.lit(other).cast("double")
        for r in rows:
            if r["property_type"] is not None:
                margin = F.when(F.col("property_type") == r["property_type"], F.lit(r[name])).otherwise(margin)
        return margin

    def value(self, sales: DataFrame) -> DataFrame:
        """Adds ``estimate``, ``lower`` and ``upper`` in pounds to every row."""
        scored = self.prices.predict(sales)
        log_price = F.col("prediction")
        return scored.select(
            *sales.columns,
            F.pow(F.lit(10.0), log_price).alias("estimate"),
            F.pow(F.lit(10.0), log_price + self._margin("below")).alias("lower"),
            F.pow(F.lit(10.0), log_price + self._margin("above")).alias("upper"),
        )


def margins(scored: DataFrame, level: float = 0.95) -> DataFrame:
    """Margins around ``prediction`` that hold ``level`` of the log prices, per
    property type and for all types together. They always include the estimate."""
    tail = (1 - level) / 2
    errors = scored.select("property_type", F.round(F.col(pricing.TARGET) - F.col("prediction"), DECIMALS).alias("error"))
    sides = [("below", tail), ("above", 1 - tail)]
    enough = errors.groupBy("property_type").count().filter(F.col("count") >= MIN_CALIBRATION).drop("count")
    by_type = exact_quantiles(errors, ["property_type"], "error", sides).join(enough, "property_type")
    everything = exact_quantiles(errors, [], "error", sides).select(F.lit(None).cast("string").alias("property_type"), "below", "above")
    return by_type.unionByName(everything).select(
        "property_type", F.least("below", F.lit(0.0)).alias("below"), F.greatest("above", F.lit(0.0)).alias("above")
    )


def fit_intervals(train: DataFrame, alpha: float, level: float = 0.95) -> IntervalModel:
    """Fit the ridge price model on most of ``train`` and its margins on the rest.

    Rows that share a transaction id stay on one side, so that no copy of a
    fitted sale makes the errors look smaller.
    """
    held_back = pricing.unit_hash("transaction_id", seed=7) < CALIBRATION_SHARE
    prices = pricing.fit_ridge(train.filter(~held_back), alpha)
    return IntervalModel(prices, margins(prices.predict(train.filter(held_back)), level))
