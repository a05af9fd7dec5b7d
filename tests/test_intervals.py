"""Price estimates with intervals: coverage on held-out sales, and margins from known errors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepulse.operators import intervals


def test_margins_are_error_quantiles(spark):
    # Made-up errors: flats stray twice as far as houses, and type O has too few sales for margins of its own.
    rng = np.random.default_rng(3)
    kinds = ["F"] * 900 + ["D"] * 900 + ["O"] * 20
    errors = np.round(rng.normal(0, 1, len(kinds)) * [0.2 if k == "F" else 0.1 for k in kinds], 4)
    rows = [(k, 5.0 + float(e), 5.0) for k, e in zip(kinds, errors)]
    scored = spark.createDataFrame(rows, "property_type string, log_price double, prediction double")
    found = {r["property_type"]: (r["below"], r["above"]) for r in intervals.margins(scored).collect()}
    assert set(found) == {"F", "D", None}
    for kind, margin in found.items():
        chosen = [e for k, e in zip(kinds, errors) if kind in (k, None)]
        assert margin == pytest.approx(tuple(np.quantile(chosen, [0.025, 0.975])), abs=1e-6)
