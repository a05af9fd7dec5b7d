"""Profiles of the raw sales table: NULLs per column, the price
distribution and the value counts of coded columns as stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepulse.functions.quantiles import price_counts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
CATEGORY_COLUMNS = ("property_type", "old_new", "duration", "town_city", "ppd_category_type")


def _stack(pairs: list[tuple[str, str]]) -> str:
    """A SQL stack() expression over (label, expression) pairs."""
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {body})"


def profile_missing(raw: DataFrame) -> DataFrame:
    """Per column: type name, row count and NULL count (blank is not NULL),
    most NULLs first. One aggregate over the table, then an unpivot."""
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    pairs = [(f.name, f"_n{i}") for i, f in enumerate(fields)]
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = counts.selectExpr("_rows", _stack(pairs) + " AS (column_name, n_null)")
    return long.select(
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"),
    ).orderBy(F.desc("n_null"), "column_name")


def profile_numeric(raw: DataFrame) -> DataFrame:
    """Per numeric column over its non-NULL values: count, mean, sample
    standard deviation, min, exact quartiles and max."""
    outs = []
    for f in raw.schema.fields:
        if not isinstance(f.dataType, NUMERIC_TYPES):
            continue
        vals = raw.select(F.col(f.name).alias("v")).filter(F.col("v").isNotNull())
        counted = price_counts(vals, [], price="v")
        n = F.col("_pp_n")
        # Moments from the (value, count) pairs: sums of n, n*v and n*v^2.
        agg = counted.agg(
            F.sum(n).alias("c"),
            F.sum(n * F.col("v").cast("decimal(38,0)") * F.col("v").cast("decimal(38,0)")).alias("s2"),
            F.sum(n * F.col("v").cast("decimal(38,0)")).alias("s1x"),
            F.min("v").alias("mn"),
            F.max("v").alias("mx"),
            F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias("q"),
        )
        c = F.col("c").cast("double")
        mean = F.col("s1x").cast("double") / c
        # Exact integer sums, differenced in double only at the end.
        var = F.try_divide(F.col("s2").cast("double") - c * mean * mean, c - 1)
        outs.append(agg.select(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("count"),
            mean.alias("mean"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
            F.col("mn").cast("double").alias("min"),
            F.col("q")[0].cast("double").alias("p25"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p75"),
            F.col("mx").cast("double").alias("max"),
        ))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def profile_categories(raw: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per (column, exact stored value), NULL excluded: row count, and the
    column's number of distinct values repeated on each of its rows."""
    pairs = [(c, f"`{c}`") for c in columns]
    long = raw.selectExpr(_stack(pairs) + " AS (column_name, value)").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # Counted and joined back: a window would bring all values of a column into one task.
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    found = counts.join(distinct, "column_name").select("column_name", "value", "n", "n_distinct")
    return found.orderBy("column_name", F.desc("n"), "value")


def property_type_counts(raw: DataFrame, k: int | None = 10) -> DataFrame:
    """Row count per stored property type value, NULL included, top k."""
    out = raw.groupBy("property_type").agg(F.count(F.lit(1)).cast("bigint").alias("n")).orderBy(
        F.desc("n"), F.asc_nulls_last("property_type")
    )
    return out.limit(k) if k is not None else out
