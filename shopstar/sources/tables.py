"""Readers for the stored shop tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(for example ``shop_orders.parquet``). Every read applies the declared schema,
so no schema is inferred and a drifted column type fails at once; column
pruning and filter pushdown reach the Parquet scan because nothing here reads
more than the plan asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstar import schemas
from shopstar.schemas import TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """One typed source table, columns in declared order."""
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.source))


def read_feed_lines(spark: SparkSession, root: str, name: str = "feed_lines") -> DataFrame:
    """Raw CSV lines as (file_name, line_no, feed, line)."""
    return spark.read.schema(schemas.FEED_LINES_SCHEMA).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The four typed source tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    payments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "payments": self.payments,
        }


def read_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(
        customers=read_source(spark, root, schemas.CUSTOMERS),
        products=read_source(spark, root, schemas.PRODUCTS),
        orders=read_source(spark, root, schemas.ORDERS),
        payments=read_source(spark, root, schemas.PAYMENTS),
    )
