"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from pricepulse.sources.tables import table_path

TABLES = ("price_paid", "price_paid_updates", "ppd_csv_lines")


def duckdb_rows(data_dir: str, sql: str, stored: dict[str, str] | None = None):
    """``stored`` names further views by the Parquet folders behind them."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    for name, folder in (stored or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9, stored: dict[str, str] | None = None):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql, stored)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return
    # Fall back to a tolerant comparison of the sorted rows.
    for ra, rb in zip(a, b):
        for (ta, va), (tb, vb) in zip(ra, rb):
            assert ta == tb, f"types differ: {ra} vs {rb}"
            if ta == 2 and va != vb:
                assert math.isclose(float(va), float(vb), rel_tol=rel_tol, abs_tol=1e-9), f"{ra} vs {rb}"
            else:
                assert va == vb, f"{ra} vs {rb}"
