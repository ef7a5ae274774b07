"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("destinations", "client_accounts", "shipments", "parcels", "payments", "expenses",
          "receptions", "budgets", "dispatches", "containers", "container_packages",
          "container_payments", "part", "nation")


def data_dir(name: str) -> str:
    """A folder of the test data; TEST_DATA_DIR names the folder holding them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def compare(spark_df, base_dir: str, sql: str, places: int = 6) -> str | None:
    """None when the Spark rows equal the SQL rows as a multiset, else a short report."""
    columns, expected = duckdb_rows(base_dir, sql)
    got_columns = spark_df.columns
    if [c.lower() for c in got_columns] != [c.lower() for c in columns]:
        return f"columns differ: spark {got_columns} vs sql {columns}"
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    if got == want:
        return None
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}")
