"""Test tables and row-by-row comparison with DuckDB."""

import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_payments", "feed_lines")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f"missing e.g. {list(missing)[:5]}\nextra e.g. {list(extra)[:5]}"
    )
