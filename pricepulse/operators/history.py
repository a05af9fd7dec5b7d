"""What the register said and when: distinct registrations, versions of each
sale record over the change files, and how monthly figures were revised."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.functions.text import clean_code
from pricepulse.operators.marts import MONTH, with_month
from pricepulse.operators.staging import validity_condition
from pricepulse.schema import RAW_COLUMNS
from pricepulse.sources.updates import distinct_deliveries, match_key


def distinct_sales(staged: DataFrame) -> DataFrame:
    """One row per distinct registration with ``n_copies``, the rows it stands
    for, and ``n_versions``, the differing registrations that share its id.

    Sales are dealt by id, which brings copies together as well as versions, so
    they move between partitions only once.
    """
    sales = staged.repartition("transaction_id").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return sales.withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy("transaction_id")))


def record_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every sale record, with ``valid_from`` (NULL for bulk
    rows) and ``valid_to`` (NULL while in force), both months of change files.

    The last row received for an id in a file month decides that month: it ends
    all versions in force and, unless it deletes, opens one. The versions
    without ``valid_to`` are the current snapshot.
    """
    order = F.struct("received_at", *RAW_COLUMNS)
    decided = (
        distinct_deliveries(updates)
        .groupBy(match_key().alias("_id"), "file_month")
        .agg(F.max(order).alias("_row"))
    )
    by_month = Window.partitionBy("_id").orderBy("file_month")  # at most one row per file month
    opened = (
        decided.withColumn("valid_to", F.lead("file_month").over(by_month))
        .filter(F.col("_row.record_status") != "D")
        .select(*[F.col(f"_row.{c}").alias(c) for c in RAW_COLUMNS], F.col("file_month").alias("valid_from"), "valid_to")
    )
    ended = decided.groupBy("_id").agg(F.min("file_month").alias("valid_to"))
    bulk = base.join(ended, match_key() == F.col("_id"), "left").select(
        *RAW_COLUMNS, F.lit(None).cast("date").alias("valid_from"), "valid_to"
    )
    return bulk.unionByName(opened)


def _in_force(as_of: Column) -> Column:
    """Whether a version was in force after the change file of ``as_of``; NULL stands for the bulk table alone."""
    started = F.col("valid_from").isNull() | F.coalesce(F.col("valid_from") <= as_of, F.lit(False))
    return started & (as_of.isNull() | F.col("valid_to").isNull() | (F.col("valid_to") > as_of))


def monthly_revisions(history: DataFrame, file_months: Sequence[dt.date]) -> DataFrame:
    """Volume, revenue and median price of each sale month as known after each
    change file, and ``completeness`` against the last one.

    Versions are counted by sale month, price and validity first, so only these
    counts, not the sales, are repeated for every file month.
    """
    vintages = F.array(F.lit(None).cast("date"), *[F.lit(m) for m in sorted(file_months)])
    last = F.lit(max(file_months, default=None)).cast("date")
    cleaned = history.withColumns({c: clean_code(c) for c in ("property_type", "district")})
    counts = (
        with_month(cleaned.filter(validity_condition()))
        .groupBy(MONTH, "price", "valid_from", "valid_to")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("as_of", F.explode(F.filter(vintages, _in_force)))
        .groupBy("as_of", MONTH, "price")
        .agg(F.sum("_n").alias("_n"))
    )
    figures = counts.groupBy("as_of", MONTH).agg(
        F.sum("_n").alias("sales_volume"),
        F.sum(F.col("price") * F.col("_n")).alias("total_revenue"),
        F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price"),
    )
    final = F.max(F.when(F.col("as_of").eqNullSafe(last), F.col("sales_volume"))).over(Window.partitionBy(MONTH))
    return figures.withColumn("completeness", F.col("sales_volume") / final)
