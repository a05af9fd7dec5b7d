"""Sale segments: counted points cluster as all sales do."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricepulse.operators import segments
from pricepulse.plans import segmenting

SCHEMA = "log_price double, is_new_build int, is_freehold int, property_type string, duration string, county string"


def _sales():
    """Made-up sales of three well separated kinds, many of them alike."""
    rng = random.Random(1)
    kinds = [(4.0, 0, 1, "T", "F", "A"), (5.0, 1, 0, "F", "L", "B"), (6.0, 0, 1, "D", "F", None)]
    return [(price + rng.randint(0, 3) / 50, *rest) for price, *rest in rng.choices(kinds, [5, 2, 1], k=400)]


def test_counted_points_give_the_cost_of_all_sales(spark):
    sales = spark.createDataFrame(_sales(), SCHEMA)
    points = segments.sale_points(sales)
    assert points.count() < 15 and points.agg({"n": "sum"}).first()[0] == 400
    vectorized = segments.sale_vectors(points)
    table, model = segments.select_k(spark, vectorized(points), [2, 3, 4], restarts=4, weight="n")
    whole, on_all = segments.select_k(spark, vectorized(sales), [2, 3, 4], restarts=4)
    counted, plain = ({r["k"]: r for r in t.collect()} for t in (table, whole))
    assert [k for k, r in counted.items() if r["chosen"]] == [k for k, r in plain.items() if r["chosen"]] == [3]
    assert counted[3]["within_cost"] == pytest.approx(plain[3]["within_cost"], rel=1e-6)
    assert counted[3]["silhouette"] == pytest.approx(plain[3]["silhouette"], abs=1e-3)
    centres = np.array(model.clusterCenters())
    vectors = np.array([r[0].toArray() for r in vectorized(sales).select("features").collect()])
    cost = ((vectors[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost == pytest.approx(plain[3]["within_cost"], rel=1e-6)
    assert vectors[:, :3].mean(axis=0) == pytest.approx(0, abs=1e-9) and vectors[:, :3].std(axis=0) == pytest.approx(1)


def test_every_sale_gets_a_segment(spark, tiny):
    labelled = segmenting.transaction_segments(spark, tiny, restarts=1).cache()
    assert labelled.count() == segmenting.jobs.model_dataset(spark, tiny).count()
    k = labelled.first()["k"]
    assert k in segmenting.SALE_K and {r[0] for r in labelled.select("segment_id").distinct().collect()} <= set(range(k))
    profiles = segments.sale_segment_profiles(labelled).collect()
    assert sum(r["n"] for r in profiles) == labelled.count()


def test_segment_summary_counts_every_district(spark, data_root):
    sf = f"{data_root}/sf0.01"
    summary = segmenting.segment_summary(spark, sf, min_sales=100).collect()
    assert sum(r["districts"] for r in summary) == segmenting.district_features_scaled(spark, sf, min_sales=100).count()
    assert all(0 <= r["new_build_rate"] <= 1 for r in summary)
