"""Staging: standardise raw sales, keep the valid ones, count what fails.

``standardize`` keeps every raw row; ``valid_sales`` is the subset every mart
reads. Both are lazy projections and filters, so Catalyst prunes the Parquet
scan to the columns a mart needs and pushes the NULL checks into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.text import clean_code, strip_ws
from pricepulse.schema import CODED_COLUMNS, PROPERTY_TYPES, RAW_COLUMNS, STAGED_COLUMNS


def standardize(raw: DataFrame) -> DataFrame:
    """Trim the id; trim and upper-case the eight coded and name columns;
    add calendar parts and the new-build and freehold flags. Keeps every row.

    Flags are 0 or 1, never NULL: anything other than Y (or F) counts as 0.
    """
    cols: list[Column] = []
    for name in RAW_COLUMNS:
        if name == "transaction_id":
            cols.append(strip_ws(name).alias(name))
        elif name in CODED_COLUMNS:
            cols.append(clean_code(name).alias(name))
        else:
            cols.append(F.col(name))
    staged = raw.select(*cols)
    return add_flags(add_calendar(staged))


def add_calendar(df: DataFrame, date: str = "date_of_transfer") -> DataFrame:
    """``year``, ``month`` (1-12) and ``quarter`` as bigint, NULL with the date."""
    return (
        df.withColumn("year", F.year(date).cast("bigint"))
        .withColumn("month", F.month(date).cast("bigint"))
        .withColumn("quarter", F.quarter(date).cast("bigint"))
    )


def add_flags(df: DataFrame) -> DataFrame:
    """``is_new_build`` (old_new = Y) and ``is_freehold`` (duration = F) as int."""
    return df.withColumn(
        "is_new_build", F.when(F.col("old_new") == "Y", 1).otherwise(0).cast("int")
    ).withColumn("is_freehold", F.when(F.col("duration") == "F", 1).otherwise(0).cast("int"))


def validity_condition() -> Column:
    """Positive price, a date, a non-empty district and a known type code."""
    return (
        (F.col("price") > 0)
        & F.col("date_of_transfer").isNotNull()
        & F.col("district").isNotNull()
        & (F.col("district") != "")
        & F.col("property_type").isin(*PROPERTY_TYPES)
    )


def valid_sales(staged: DataFrame) -> DataFrame:
    """Rows of ``standardize`` that the marts read. Duplicates, re-issued ids,
    outliers, category B, unknown tenure and NULL counties all stay."""
    return staged.filter(validity_condition()).select(*STAGED_COLUMNS)


def quality_report(raw: DataFrame) -> DataFrame:
    """One row counting raw, staged and valid rows and each failed check.

    A row can fail several checks. A single aggregate, so the table is read
    once; an empty input gives one row of zeros.
    """
    s = standardize(raw)
    valid = validity_condition()

    def count_when(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return s.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.lit(1)).alias("staged_rows"),
        count_when(valid).alias("valid_rows"),
        count_when(F.col("price").isNull() | (F.col("price") <= 0)).alias("bad_price_rows"),
        count_when(F.col("date_of_transfer").isNull()).alias("missing_date_rows"),
        count_when(F.col("district").isNull() | (F.col("district") == "")).alias("missing_district_rows"),
        count_when(~F.coalesce(F.col("property_type").isin(*PROPERTY_TYPES), F.lit(False))).alias(
            "invalid_property_type_rows"
        ),
        count_when(~F.coalesce(F.col("old_new").isin("Y", "N"), F.lit(False))).alias("invalid_old_new_rows"),
        count_when(~F.coalesce(F.col("duration").isin("F", "L"), F.lit(False))).alias("invalid_duration_rows"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in [
        "raw_rows", "staged_rows", "valid_rows", "bad_price_rows", "missing_date_rows",
        "missing_district_rows", "invalid_property_type_rows", "invalid_old_new_rows",
        "invalid_duration_rows",
    ]])


MODEL_COLUMNS = [
    "transaction_id", "price", "log_price", "date_of_transfer", "year", "month", "quarter",
    "property_type", "is_new_build", "duration", "is_freehold", "district", "county",
]


def model_dataset(valid: DataFrame) -> DataFrame:
    """Valid sales with a non-empty county and the base-10 log price."""
    return (
        valid.filter(F.col("county").isNotNull() & (F.col("county") != ""))
        .withColumn("log_price", F.log10(F.col("price").cast("double")))
        .select(*MODEL_COLUMNS)
    )
