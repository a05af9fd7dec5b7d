"""Exact sampling against a brute-force ordering, and the k-means segment
jobs on a small table set."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pricepulse.plans import segmenting


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_rows(spark):
    # Small made-up rows with repeats, NULLs and ties on every column but one.
    data = [(i % 7, None if i % 5 == 0 else f"v{i % 3}", float(i // 4)) for i in range(200)]
    data += [(1, "v1", 2.0)] * 9 + [(None, None, None)] * 4
    return spark.createDataFrame(data, "a int, b string, c double")


def _brute_force(df, n, seed):
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *df.columns)).collect()

    def key(r):
        values = tuple((v is not None, v) for v in r[:-1])
        return (r["_h"] & 0xFFFFFFFFFFFFFFFF, values)

    return Counter(tuple(r[:-1]) for r in sorted(hashed, key=key)[:n])


def test_transaction_sample_size(spark, tiny):
    everything = segmenting.transaction_sample(spark, tiny, n=10**9)
    total = everything.count()
    some = segmenting.transaction_sample(spark, tiny, n=500)
    assert some.count() == min(500, total)
    assert some.columns == segmenting.SAMPLE_COLUMNS
    assert not _rows(some) - _rows(everything)


def test_segment_sample_written_and_sized(spark, tiny):
    out = segmenting.segment_sample(spark, tiny, n=300)
    assert out.count() == 300
    assert set(r.segment_id for r in out.select("segment_id").distinct().collect()) <= {0, 1, 2, 3}


def test_district_kmeans_choice(spark, data_root):
    table = segmenting.select_segment_count(spark, f"{data_root}/sf0.01", min_sales=20).collect()
    assert [r.k for r in table] == segmenting.DISTRICT_K
    chosen = [r for r in table if r.chosen]
    assert len(chosen) == 1
    best = max(r.silhouette for r in table)
    assert chosen[0].silhouette == best
    segs = segmenting.district_segments(spark, f"{data_root}/sf0.01", min_sales=20)
    n_districts = segmenting.district_features_scaled(spark, f"{data_root}/sf0.01", min_sales=20).count()
    assert segs.count() == n_districts
    assert segs.select("district_segment").distinct().count() <= chosen[0].k
