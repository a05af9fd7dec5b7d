"""Column names and types of the sale tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw columns of a price-paid record, in register order, with the
# header text that names each field in the published CSV extracts.
RAW_FIELDS = [
    ("transaction_id", T.StringType(), "Transaction unique identifier"),
    ("price", T.LongType(), "Price"),
    ("date_of_transfer", T.DateType(), "Date of Transfer"),
    ("property_type", T.StringType(), "Property Type"),
    ("old_new", T.StringType(), "Old/New"),
    ("duration", T.StringType(), "Duration"),
    ("town_city", T.StringType(), "Town/City"),
    ("district", T.StringType(), "District"),
    ("county", T.StringType(), "County"),
    ("ppd_category_type", T.StringType(), "PPDCategory Type"),
    ("record_status", T.StringType(), "Record Status - monthly file only"),
]

RAW_COLUMNS = [name for name, _, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype, _ in RAW_FIELDS])
CSV_HEADERS = {header: name for name, _, header in RAW_FIELDS}

# Text columns that staging trims and upper-cases (the id is only trimmed).
CODED_COLUMNS = [
    "property_type", "old_new", "duration", "town_city", "district", "county",
    "ppd_category_type", "record_status",
]

# Property type codes: detached, semi-detached, terraced, flat, other.
PROPERTY_TYPES = ["D", "S", "T", "F", "O"]

STAGED_COLUMNS = RAW_COLUMNS + ["year", "month", "quarter", "is_new_build", "is_freehold"]

UPDATE_EXTRA_FIELDS = [
    ("file_month", T.DateType()),
    ("received_at", T.TimestampNTZType()),
]
UPDATES_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in UPDATE_EXTRA_FIELDS]
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
