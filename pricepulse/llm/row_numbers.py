"""Gapless global row numbers without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.session import ensure_checkpoint_dir

_PART = "_rt_part"
_AT = "_rt_at"


def running_totals(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each row in ``order``.

    Rows are range-partitioned and sorted, then checkpointed, so that the
    partition each row landed in is fixed before partition totals are taken.
    A lost executor therefore cannot change the numbering. Only one total per
    partition is ordered globally. Pass narrow rows: they are written once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_AT, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(_AT, 33))
        .withColumn("_rt_value", value.cast("long"))
        .checkpoint()
    )
    totals = placed.groupBy(_PART).agg(F.sum("_rt_value").alias("_sum"))
    before = totals.select(
        _PART,
        (F.sum("_sum").over(Window.orderBy(_PART)) - F.col("_sum")).alias("_rt_before"),
    )
    inside = F.sum("_rt_value").over(Window.partitionBy(_PART).orderBy(_AT)) - F.col("_rt_value")
    return (
        placed.withColumn("_rt_inside", inside)
        .join(F.broadcast(before), _PART)  # one row per partition
        .withColumn(name, F.col("_rt_before") + F.col("_rt_inside"))
        .drop(_PART, _AT, "_rt_value", "_rt_before", "_rt_inside")
    )


def row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its zero-based position in ``order`` as ``name``."""
    return running_totals(df, order, F.lit(1), name)
