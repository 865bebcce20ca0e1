"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "customer_entity",
    "customer_group",
    "cminds_multiuseraccounts_subaccount",
    "sales_order",
    "sales_order_address",
    "sales_order_item",
    "catalog_product_entity",
    "catalog_product_entity_varchar",
    "catalog_product_entity_decimal",
    "catalog_product_entity_int",
    "catalog_product_super_link",
    "catalog_category_entity",
    "catalog_category_product",
]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables of ``folder``; (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, folder: str, sql: str, show: int = 5) -> None:
    """The DataFrame and the DuckDB statement give the same columns and row multiset."""
    cols, expected_rows = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize(df.collect())
    expected = normalize(expected_rows)
    if got != expected:
        missing = list((expected - got).items())[:show]
        extra = list((got - expected).items())[:show]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(expected.values())}\n"
            f"missing: {missing}\nextra: {extra}"
        )
