"""Record versions and revised figures agree with merging the change files one month at a time."""

from __future__ import annotations

import pytest

from pricepulse.operators import history
from pricepulse.plans import jobs
from pricepulse.schema import RAW_COLUMNS
from pricepulse.sources import tables


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_versions_in_force_are_the_snapshot(spark, request, which):
    data_dir = request.getfixturevalue(which)
    current = jobs.sale_record_history(spark, data_dir).filter("valid_to is null").drop("valid_from", "valid_to")
    snapshot = jobs.apply_monthly_updates(spark, data_dir)
    assert current.exceptAll(snapshot).isEmpty() and snapshot.exceptAll(current).isEmpty()


def test_distinct_sales_move_once(spark):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    rows = [("a", "1"), ("a", "1"), ("a", "2"), ("b", None), ("b", None), (None, "3"), (None, "4")]
    found = history.distinct_sales(spark.createDataFrame([(*r, *[None] * (len(RAW_COLUMNS) - 2)) for r in rows], schema))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    counted = {(*r[:2], r["n_copies"], r["n_versions"]) for r in found.collect()}
    assert counted == {("a", "1", 2, 2), ("a", "2", 1, 2), ("b", None, 2, 1), (None, "3", 1, 2), (None, "4", 1, 2)}
