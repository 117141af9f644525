"""The whole batch ETL: snapshot, check, clean, model, report, count.

``run_etl`` runs the steps in order and stores every layer:

* ``staging.<table>_raw`` - unchanged snapshots of the four source tables;
* ``staging.quality_scorecard`` - finding counts of the seventeen checks,
  which report only and gate nothing;
* ``staging.<table>_clean`` - the cleaned tables;
* ``warehouse.dim_customers``, ``warehouse.dim_products`` - the dimensions,
  refused when their key is NULL or repeated;
* ``warehouse.fact_orders`` - the fact with its missing-payment flag, written
  in one write;
* ``warehouse.customer_totals``, ``warehouse.product_totals`` - the fact added
  up once for all reports per customer or product;
* ``reports.<name>`` - the business reports, read from the stored warehouse.

Each step reads the stored output of the step before it, so a lost executor
recomputes from the last stored table rather than from the raw sources, and
the reports read the stored warehouse. A rerun or a restart after a stop
writes a fresh set of folders and re-points the catalog entries; see
:mod:`shopstar.sources.store`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import analytics, cleaning, quality, warehouse
from shopstar.plans import reports
from shopstar.plans.reports import Warehouse
from shopstar.sources.store import STAGING, WAREHOUSE, TableStore
from shopstar.sources.tables import Sources

TABLE_ORDER = (
    "customers_raw",
    "products_raw",
    "orders_raw",
    "payments_raw",
    "customers_clean",
    "products_clean",
    "orders_clean",
    "payments_clean",
    "dim_customers",
    "dim_products",
    "fact_orders",
)


@dataclass
class CleanTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    payments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products, "orders": self.orders, "payments": self.payments}


def clean_all(src: Sources) -> CleanTables:
    return CleanTables(
        customers=cleaning.clean_customers(src.customers),
        products=cleaning.clean_products(src.products),
        orders=cleaning.clean_orders(src.orders),
        payments=cleaning.clean_payments(src.payments),
    )


class UnstoredWarehouse:
    """The star schema over clean tables. Each part is planned, and a
    dimension's key checked, when it is first read."""

    def __init__(self, clean: CleanTables):
        self.clean = clean

    @cached_property
    def customers(self) -> DataFrame:
        return warehouse.dim_customers(self.clean.customers)

    @cached_property
    def products(self) -> DataFrame:
        return warehouse.dim_products(self.clean.products)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_orders(self.clean.orders, self.clean.payments, self.clean.products)

    @cached_property
    def customer_totals(self) -> DataFrame:
        return analytics.customer_rollup(self.fact)

    @cached_property
    def product_totals(self) -> DataFrame:
        return analytics.product_rollup(self.fact)


def warehouse_from_sources(src: Sources) -> UnstoredWarehouse:
    return UnstoredWarehouse(clean_all(src))


def store_warehouse(store: TableStore, clean: CleanTables) -> Warehouse:
    """Both dimensions, the fact and its totals as stored tables."""
    built = UnstoredWarehouse(clean)
    fact = store.write(built.fact, WAREHOUSE, "fact_orders")
    return Warehouse(
        customers=store.write(built.customers, WAREHOUSE, "dim_customers"),
        products=store.write(built.products, WAREHOUSE, "dim_products"),
        fact=fact,
        customer_totals=store.write(analytics.customer_rollup(fact), WAREHOUSE, "customer_totals"),
        product_totals=store.write(analytics.product_rollup(fact), WAREHOUSE, "product_totals"),
    )


@dataclass
class EtlResult:
    tables: dict[str, DataFrame]
    checks: dict[str, DataFrame]
    warehouse: Warehouse
    reports: dict[str, DataFrame]
    as_of: dt.date
    store: TableStore
    extras: dict[str, DataFrame] = field(default_factory=dict)

    def row_counts(self) -> DataFrame:
        """One row per stored table with its row count."""
        parts = [
            self.tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in TABLE_ORDER
        ]
        return reduce(DataFrame.unionByName, parts)


def run_etl(spark: SparkSession, src: Sources, store: TableStore, as_of: dt.date | None = None) -> EtlResult:
    """Run the ETL end to end and return the stored tables."""
    as_of = quality.resolve_as_of(spark, as_of)
    store.create_namespaces()
    tables: dict[str, DataFrame] = {}
    raw = {}
    for name, df in src.by_name().items():
        raw[name] = tables[f"{name}_raw"] = store.write(df, STAGING, f"{name}_raw")
    raw_src = Sources(**raw)

    checks = quality.run_checks(raw_src, as_of)
    scorecard = store.write(quality.quality_scorecard(raw_src, as_of), STAGING, "quality_scorecard")

    clean = clean_all(raw_src)
    stored_clean = {}
    for name, df in clean.by_name().items():
        stored_clean[name] = tables[f"{name}_clean"] = store.write(df, STAGING, f"{name}_clean")
    clean = CleanTables(**stored_clean)

    stored = store_warehouse(store, clean)
    tables |= {"dim_customers": stored.customers, "dim_products": stored.products, "fact_orders": stored.fact}
    return EtlResult(
        tables=tables,
        checks=checks,
        warehouse=stored,
        reports=reports.publish(store, stored, raw_src),
        as_of=as_of,
        store=store,
        extras={"quality_scorecard": scorecard},
    )
