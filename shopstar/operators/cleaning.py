"""Cleaners: standardise text and drop rows with unusable measures.

Each cleaner keeps its input's columns in their order and is idempotent
(cleaning twice equals cleaning once). They are narrow transformations - a
filter and a projection - so they run inside the scan's code-generated stage
with no shuffle, and the measure filters are pushed into the Parquet reader.
A NULL measure is dropped here although the checks do not report it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import lower_case, title_case, trim_spaces


def _replace(df: DataFrame, new: dict) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trimmed names, trimmed lower-case emails, trimmed title-case cities;
    no row is dropped."""
    return _replace(
        raw,
        {
            "full_name": trim_spaces(F.col("full_name")),
            "email": lower_case(trim_spaces(F.col("email"))),
            "city": title_case(trim_spaces(F.col("city"))),
        },
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with a positive price; trimmed title, trimmed lower-case category."""
    return _replace(
        raw.filter(F.col("price") > 0),
        {"title": trim_spaces(F.col("title")), "category": lower_case(trim_spaces(F.col("category")))},
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with a positive quantity; trimmed lower-case status."""
    return _replace(raw.filter(F.col("quantity") > 0), {"status": lower_case(trim_spaces(F.col("status")))})


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with a positive amount; trimmed lower-case method. Re-sent
    copies are kept, each time they occur."""
    return _replace(raw.filter(F.col("amount") > 0), {"method": lower_case(trim_spaces(F.col("method")))})


def cleaning_drop_counts(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows kept and dropped by cleaning, per source table (customers,
    products, orders, payments)."""
    names = ("customers", "products", "orders", "payments")

    def counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
        parts = [
            tables[n].agg(F.count(F.lit(1)).alias(column)).select(F.lit(n).alias("table_name"), column)
            for n in names
        ]
        return reduce(DataFrame.unionByName, parts)

    out = counts(raw, "raw_rows").join(counts(clean, "clean_rows"), "table_name")
    return out.select(
        "table_name", "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows")
    )
