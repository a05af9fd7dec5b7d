"""The batch refresh: stage once, build and store every mart, train and
score the price models, segment, forecast and export.

Staging runs once per refresh and is stored as Parquet partitioned by year;
every mart then reads that stored table instead of recleaning the raw
sales. Every output becomes the new version of its table whole, so a rerun (after a
failure, or on new data) leaves the same tables as a first run.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import marts, trends
from pricepulse.plans import forecasts, jobs, models, segmenting
from pricepulse.session import dataset_key, state_path
from pricepulse.sources import csv_extracts, exports, tables, updates

log = logging.getLogger(__name__)
MartBuilder = Callable[[DataFrame], DataFrame]


def dashboard_marts(spark: SparkSession) -> list[tuple[str, MartBuilder]]:
    """The dashboard marts, each built from the valid sales table."""
    return [
        # Takes the longest, so it starts first.
        ("district_segments", lambda v: segmenting.label_districts(
            spark, marts.district_features(v, segmenting.DISTRICT_MIN_SALES))),
        ("kpi_overall", marts.kpi_overall),
        ("monthly_kpis", marts.monthly_kpis),
        ("yearly_kpis", marts.yearly_kpis),
        ("property_type_kpis", marts.property_type_kpis),
        ("county_kpis", marts.county_kpis),
        ("district_kpis", marts.district_kpis),
        ("monthly_by_property_type", marts.monthly_by_property_type),
        ("monthly_by_county", marts.monthly_by_county),
        ("seasonality_month", marts.seasonality_month),
        ("county_dispersion", marts.county_dispersion),
        ("property_type_kpis_extended", marts.property_type_kpis_extended),
        ("monthly_by_type_newbuild", marts.monthly_by_type_newbuild),
        ("monthly_by_type_tenure", marts.monthly_by_type_tenure),
        ("new_build_premium_overall", marts.new_build_premium_overall),
        ("new_build_premium_by_type", marts.new_build_premium_by_type),
        ("tenure_effect_overall", marts.tenure_effect_overall),
        ("tenure_effect_by_type", marts.tenure_effect_by_type),
        ("monthly_kpis_yoy", lambda v: trends.monthly_kpis_yoy(marts._monthly_kpis(v))),
        ("county_growth_yoy", lambda v: trends.county_growth_yoy(marts._monthly_by_county(v))),
        ("district_growth_yoy", lambda v: trends.district_growth_yoy(marts._monthly_by_district(v))),
        ("sales_concentration_county", trends.sales_concentration_county),
        ("sales_concentration_district", trends.sales_concentration_district),
        ("price_index_monthly", lambda v: trends.price_index_monthly(marts._monthly_kpis(v))),
    ]


def _root(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, "refresh", dataset_key(data_dir))


def stored_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw sales once into the stored valid table and read it."""
    root = _root(spark, data_dir)
    path = tables.materialize(jobs.valid(spark, data_dir), root, "staging", "valid_sales", partition_by=["year"])
    return spark.read.parquet(path)


def export_marts(spark, data_dir, out_dir: str | None = None):
    """Every dashboard mart as a header CSV folder, with a per-mart report."""
    valid = stored_valid_sales(spark, data_dir)
    root = out_dir or f"{_root(spark, data_dir)}/exports"
    builders = [(name, (lambda b=build: b(valid))) for name, build in dashboard_marts(spark)]
    return exports.export_marts(spark, root, builders)


def mart_csv_roundtrip(spark, data_dir, out_dir: str | None = None):
    """The county spread mart written as header CSV and read back by name
    with its own schema."""
    mart = jobs.county_dispersion(spark, data_dir)
    path = exports.write_csv(mart, out_dir or f"{_root(spark, data_dir)}/roundtrip", "county_dispersion")
    return exports.read_csv(spark, path, mart.schema)


def _publish(snapshot: DataFrame, data_dir: str) -> str:
    """Make ``snapshot`` the sale table of the folder ``data_dir``."""
    path = tables.table_path(data_dir, tables.PRICE_PAID)
    snapshot.write.mode("overwrite").parquet(path)
    return path


#: Marts that are stored but not exported to the dashboard.
STORED_ONLY = [
    ("monthly_by_district", marts.monthly_by_district),
    ("district_features", marts.district_features),
]


def market_refresh(spark, data_dir):
    """Run the whole batch and report each step: name, status, rows, seconds."""
    root = _root(spark, data_dir)
    report: list[tuple[str, str, str, int | None, float]] = []

    def step(stage: str, name: str, work: Callable[[], DataFrame | str]) -> DataFrame | None:
        start = time.perf_counter()
        try:
            out = work()
            df = spark.read.parquet(out) if isinstance(out, str) else out
            n = df.count()
            report.append((stage, name, "ok", int(n), round(time.perf_counter() - start, 3)))
            return df
        except Exception as error:  # reported; the other steps still run
            log.warning("%s %s failed: %s", stage, name, error)
            report.append((stage, name, "failed", None, round(time.perf_counter() - start, 3)))
            return None

    def store(layer: str, name: str, df_fn: Callable[[], DataFrame]) -> Callable[[], str]:
        return lambda: tables.materialize(df_fn(), root, layer, name)

    lines = tables.read_csv_lines(spark, data_dir)
    step("load", "price_paid_csv", store("raw", "price_paid_csv", lambda: csv_extracts.load_raw_sales(lines)[0]))
    step("load", "csv_quarantine", store("raw", "csv_quarantine", lambda: csv_extracts.load_raw_sales(lines)[1]))
    step("load", "price_paid_current", store("raw", "price_paid_current", lambda: updates.apply_updates(
        tables.read_price_paid(spark, data_dir), tables.read_updates(spark, data_dir))))
    # Everything below reads the merged snapshot as its sale table.
    current = f"{root}/current"
    step("load", "current_sales", lambda: _publish(tables.read_stored(spark, root, "raw", "price_paid_current"), current))
    data_dir = current
    step("stage", "sales_quality_report", store("staging", "sales_quality_report",
                                                lambda: jobs.sales_quality_report(spark, data_dir)))
    valid = step("stage", "valid_sales", lambda: stored_valid_sales(spark, data_dir))
    if valid is not None:
        for name, build in dashboard_marts(spark) + STORED_ONLY:
            step("mart", name, store("mart", name, lambda b=build: b(valid)))
    step("model", "model_dataset", lambda: models.stored_model_dataset(spark, data_dir, refresh=True))
    step("model", "train_price_models", store("model", "train_price_models",
                                              lambda: models.train_price_models(spark, data_dir)))
    step("model", "district_residual_ranking", store("model", "district_residual_ranking",
                                                     lambda: models.district_residual_ranking(spark, data_dir)))
    step("segment", "transaction_segments", store("segment", "transaction_segments",
                                                  lambda: segmenting.transaction_segments(spark, data_dir)))
    step("segment", "segment_sample", lambda: segmenting.segment_sample(spark, data_dir))
    for name in ("forecast_sales_volume", "forecast_median_price", "forecast_backtest_metrics",
                 "county_volume_forecasts"):
        step("forecast", name, store("forecast", name, lambda n=name: getattr(forecasts, n)(spark, data_dir)))

    def export_stored() -> DataFrame:
        builders = [(name, (lambda n=name: tables.read_stored(spark, root, "mart", n)))
                    for name, _ in dashboard_marts(spark)]
        return exports.export_marts(spark, f"{root}/exports", builders)

    exported = step("export", "export_marts", export_stored)
    if exported is not None:
        failed = exported.filter(F.col("status") != "ok").count()
        if failed:
            report[-1] = (*report[-1][:2], "failed", report[-1][3], report[-1][4])
    return spark.createDataFrame(report, "stage string, name string, status string, n_rows bigint, seconds double")
