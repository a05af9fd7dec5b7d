"""Stored tables and model state follow their input, on small made-up sales."""

from __future__ import annotations

import datetime

from pricepulse.operators import segments
from pricepulse.operators.marts import district_features
from pricepulse.sources import tables


def test_silhouette_in_blocks(spark, monkeypatch):
    points = [(0, 0.0), (0, 1.0), (1, 10.0), (1, 12.0), (1, 12.0), (2, 40.0)]
    df = spark.createDataFrame(points, "lab int, x double")
    want = 0.0
    for i, (lab, x) in enumerate(points):
        mean = {s: [abs(x - y) for j, (t, y) in enumerate(points) if t == s and j != i] for s in (0, 1, 2)}
        if mean[lab]:
            a = sum(mean[lab]) / len(mean[lab])
            b = min(sum(d) / len(d) for s, d in mean.items() if s != lab)
            want += (b - a) / max(a, b)
    for block in (2_000, 2):
        monkeypatch.setattr(segments, "SILHOUETTE_BLOCK", block)
        found = segments.silhouette(df, "lab", ["x"]).first()
        assert found["n_points"] == 6 and abs(found["silhouette"] - want / 6) < 1e-12
