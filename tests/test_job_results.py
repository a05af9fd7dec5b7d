"""Jobs whose results follow from the valid sales by a direct count in Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pricepulse.plans import jobs


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return jobs.valid(spark, f"{data_root}/odd").select("county", "district", "year", "price").collect()


def test_raw_table_check(spark, odd):
    row = jobs.raw_table_check(spark, odd).first()
    assert row["table_exists"] and row["columns_ok"] and row["raw_rows"] == jobs.tables.read_price_paid(spark, odd).count()


def test_quantiles_keep_their_rank_error(spark, odd, sales):
    prices = defaultdict(list)
    for r in sales:
        prices[r["county"]].append(r["price"])
    found = jobs.approx_county_quantiles(spark, odd).collect()
    assert {r["county"]: r["n_sales"] for r in found} == {c: len(p) for c, p in prices.items()}
    for r in found:
        county = sorted(prices[r["county"]])
        for share, value in ((0.25, r["approx_p25"]), (0.5, r["approx_median"]), (0.75, r["approx_p75"])):
            below, upto = sum(p < value for p in county), sum(p <= value for p in county)
            assert value in county and below - 1 <= share * len(county) <= upto + 1


def test_distinct_districts_are_close(spark, odd, sales):
    districts = defaultdict(set)
    for r in sales:
        districts[r["year"]].add((r["district"], r["county"]))
    found = {r["year"]: r["approx_districts"] for r in jobs.approx_distinct_districts(spark, odd).collect()}
    assert found.keys() == districts.keys()
    assert all(abs(n - len(districts[year])) <= 0.05 * len(districts[year]) + 1e-9 for year, n in found.items())


def test_cards_show_the_overall_figures(spark, odd, sales):
    card = jobs.kpi_cards(spark, odd).first()
    assert card["transactions_txt"] == f"{len(sales):,}"
    assert card["new_build_rate_txt"].endswith("%") and "£" in card["median_price_txt"]
