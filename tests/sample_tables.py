"""Where the sample tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ("orders_refunds", "order_items", "ga4_traffic", "channels", "impressions", "messages",
          "report_files", "site_events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
