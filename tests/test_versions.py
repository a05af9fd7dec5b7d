"""Stored tables are replaced whole, evenly, and only by complete versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricepulse.session import dataset_key
from pricepulse.sources import tables


def test_a_failed_write_leaves_the_old_version(spark, scratch_dir):
    tables.materialize(spark.range(5), scratch_dir, "layer", "numbers")
    view = f"layer_{dataset_key(scratch_dir)}.numbers"
    # Made to fail after some rows are written.
    broken = spark.range(0, 1000, numPartitions=4).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(Exception, match="made up"):
        tables.materialize(broken, scratch_dir, "layer", "numbers")
    assert tables.read_stored(spark, scratch_dir, "layer", "numbers").count() == spark.table(view).count() == 5
    tables.materialize(spark.range(7), scratch_dir, "layer", "numbers", analyze=True)
    assert tables.read_stored(spark, scratch_dir, "layer", "numbers").count() == spark.table(view).count() == 7


def test_a_large_partition_is_spread_over_tasks(spark, scratch_dir):
    rows = spark.range(0, 200_000, numPartitions=8).select("id", F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(99).alias("year"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        path = tables.materialize(rows, scratch_dir, "layer", "sales", partition_by=["year"])
    finally:
        spark.conf.set(size, before)
    stored = spark.read.parquet(path)
    named = stored.select("year", F.input_file_name().alias("file")).distinct()
    files = {r["year"]: r["count"] for r in named.groupBy("year").count().collect()}
    assert files.pop(99) > 3 and min(files.values()) == 1
    assert stored.count() == spark.table(f"layer_{dataset_key(scratch_dir)}.sales").count() == 200_000
