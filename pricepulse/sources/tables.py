"""Reading the stored sale tables and registering them in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.schema import RAW_COLUMNS, RAW_SCHEMA
from pricepulse.session import dataset_key
from pricepulse.sources import versions

PRICE_PAID = "price_paid"
PRICE_PAID_UPDATES = "price_paid_updates"
CSV_LINES = "ppd_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bulk sales table, its eleven columns in register order."""
    return read_table(spark, data_dir, PRICE_PAID).select(*RAW_COLUMNS)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_PAID_UPDATES)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def register_raw(spark: SparkSession, path: str, name: str = PRICE_PAID) -> None:
    """Expose a stored raw table under ``name`` for catalog checks and SQL."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def raw_table_check(spark: SparkSession, name: str = PRICE_PAID) -> DataFrame:
    """Existence, column check and row count of the raw table.

    Lists the catalog's namespaces and tables, fails with an error naming the
    table when it is absent, and otherwise returns one row: ``table_exists``,
    ``columns_ok`` (exactly the eleven raw columns by name and type) and
    ``raw_rows``.
    """
    namespaces = [db.name for db in spark.catalog.listDatabases()]
    tables = {t.name for t in spark.catalog.listTables()}
    for ns in namespaces:
        tables |= {f"{ns}.{t.name}" for t in spark.catalog.listTables(ns)}
    if name not in tables and not spark.catalog.tableExists(name):
        raise LookupError(f"raw table {name!r} not found; namespaces: {namespaces}")
    table = spark.table(name)
    expected = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    found = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    ok = found == expected
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows")).select(
        F.lit(True).alias("table_exists"), F.lit(ok).alias("columns_ok"), "raw_rows"
    )


def materialize(df: DataFrame, root: str, layer: str, name: str, partition_by: Sequence[str] = (),
                analyze: bool = False) -> str:
    """Store ``df`` as the new version of the table ``layer.name`` under
    ``root`` and return its location; optionally collect table statistics.

    The catalog holds a table for each version and a view with the plain name
    in a database of ``layer`` and a key of ``root``, so tables of different
    roots never replace each other. The view moves to the new version in one
    step, after everything else has succeeded.
    """
    spark = df.sparkSession
    location = versions.publish(df, table_folder(root, layer, name), partition_by=partition_by)
    database = f"{layer}_{dataset_key(root)}"
    version = f"{database}.{name}_{location.rsplit('/', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.catalog.createTable(version, path=location, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {version}")
    if analyze:
        spark.sql(f"ANALYZE TABLE {version} COMPUTE STATISTICS")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {version}")
    return location


def table_folder(root: str, layer: str, name: str) -> str:
    """The folder with all versions of a stored table."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_stored(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The newest complete version of a stored table."""
    return versions.read_version(spark, table_folder(root, layer, name))
