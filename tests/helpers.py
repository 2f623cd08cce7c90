"""Test helpers: DuckDB oracles over the exported tables and result comparison."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = (
    "sensor_readings",
    "click_stream",
    "device_status",
    "payment_msgs",
    "product_changes",
    "order_topics",
    "ad_events",
    "loyalty_changes",
    "ride_fares",
    "pref_updates",
    "log_lines",
    "view_requests",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _cell(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        r = round(x, 6)
        return str(int(r)) if r.is_integer() and abs(r) < 2**53 else repr(r)
    if isinstance(x, decimal.Decimal):
        return _cell(float(x))
    if isinstance(x, pd.Timestamp):
        return x.tz_localize(None).isoformat() if x.tzinfo else x.isoformat()
    if hasattr(x, "isoformat"):
        return pd.Timestamp(x).isoformat()
    if isinstance(x, (bytes, bytearray)):
        return x.hex()
    if isinstance(x, bool):
        return str(x)
    if isinstance(x, int):
        return str(x)
    return str(x)


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Order-free, type-normalised rows of a pandas frame."""
    pdf = pdf[columns].astype(object)
    out = [tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple("" if v is None else v for v in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf, list(pdf.columns))


def oracle_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    return rows(duck(base_dir).execute(sql).df(), columns)
