"""Shared helpers of the test suite: canonical rows and reference-SQL runs."""

from __future__ import annotations

import decimal
import os

import duckdb

INPUT_TABLES = [
    "stg_orders", "stg_order_lines", "stg_promises", "stg_shipments", "stg_shipment_lines",
    "stg_tracking_events", "customer_master", "product_master", "carrier_master",
    "warehouse_master", "service_level_master", "destination_cities",
]


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def canonical(rows):
    """Rows as normalised tuples, sorted with NULLs placed consistently."""
    tuples = [tuple(norm(v) for v in r) for r in rows]
    return sorted(tuples, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duck(tables_dir: str):
    """A DuckDB connection with every input table as a view under its name."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def run_sql(con, sql: str):
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
