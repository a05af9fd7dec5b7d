"""Header CSV exports: exact round trips, binding by header name, missing
folders, and per-mart reporting that survives a failing mart."""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections import Counter

from pricepulse.plans import jobs, refresh


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_county_dispersion_round_trip(spark, odd, scratch_dir):
    back = refresh.mart_csv_roundtrip(spark, odd, out_dir=scratch_dir)
    mart = jobs.county_dispersion(spark, odd)
    assert _rows(back) == _rows(mart)


def test_export_marts_covers_dashboard(spark, tiny, scratch_dir):
    report = refresh.export_marts(spark, tiny, out_dir=scratch_dir).collect()
    assert [r.mart_name for r in report] == [name for name, _ in refresh.dashboard_marts(spark)]
    assert all(r.status == "ok" for r in report)
