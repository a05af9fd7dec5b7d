"""Intermediate tables in the shared state folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricepulse.session import state_path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for one run under the shared state folder."""
    return state_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet and read back, so that nothing before it runs again."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
