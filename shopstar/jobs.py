"""Runnable jobs: one function per report, check or load, each taking a
``SparkSession`` and the folder that holds the source tables
(``shop_customers.parquet``, ``shop_products.parquet``,
``shop_orders.parquet``, ``shop_payments.parquet``, ``feed_lines.parquet``).

Each job returns its result as a DataFrame. Jobs whose work is to store a
table write it under the session's working root (see
:func:`shopstar.session.work_root`) and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import analytics, cleaning, duplicates, feeds, forecasting, quality, quantiles, recommendations, sketches, warehouse
from shopstar.plans import constrained_load as constrained
from shopstar.plans import etl, load, reports
from shopstar.session import new_run_id, work_root
from shopstar.sources.csv_files import read_feed_folders
from shopstar.sources.store import STAGING, WAREHOUSE, TableStore
from shopstar.sources.tables import Sources, read_feed_lines, read_sources, table_path
from shopstar.streaming import orders as order_streams
from shopstar.streaming import payments as payment_streams
from shopstar.streaming.ingest import FeedIngest


def _src(spark: SparkSession, root: str) -> Sources:
    return read_sources(spark, root)


def _wh(spark: SparkSession, root: str) -> etl.UnstoredWarehouse:
    return etl.warehouse_from_sources(_src(spark, root))


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_root(spark) + "/tables")


# ----------------------------------------------------------------- checks


def null_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_customers(_src(spark, root).customers)


def null_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_orders(_src(spark, root).orders)


def null_payments(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_payments(_src(spark, root).payments)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_emails(_src(spark, root).customers)


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_products(_src(spark, root).products)


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_orders(_src(spark, root).orders)


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_payments(_src(spark, root).payments)


def invalid_quantities(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_quantities(_src(spark, root).orders)


def invalid_prices(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_prices(_src(spark, root).products)


def invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_amounts(_src(spark, root).payments)


def orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return quality.orders_without_customer(s.orders, s.customers)


def orders_without_product(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return quality.orders_without_product(s.orders, s.products)


def payments_without_order(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return quality.payments_without_order(s.payments, s.orders)


def payments_before_order(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return quality.payments_before_order(s.payments, s.orders)


def future_orders(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return quality.future_orders(_src(spark, root).orders, quality.resolve_as_of(spark, as_of))


def future_payments(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return quality.future_payments(_src(spark, root).payments, quality.resolve_as_of(spark, as_of))


def future_signups(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return quality.future_signups(_src(spark, root).customers, quality.resolve_as_of(spark, as_of))


def quality_scorecard(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return quality.quality_scorecard(_src(spark, root), quality.resolve_as_of(spark, as_of))


def _rejecting(violations: DataFrame, strict: bool) -> DataFrame:
    """The violations; in strict mode any row rejects the load."""
    if strict and (first := violations.first()):
        raise ValueError(f"the source tables break a rule of their schema: {first.asDict()}")
    return violations


def primary_key_violations(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _rejecting(quality.primary_key_violations(_src(spark, root)), strict)


def foreign_key_violations(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _rejecting(quality.foreign_key_violations(_src(spark, root)), strict)


def length_violations(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _rejecting(quality.length_violations(_src(spark, root)), strict)


# ------------------------------------------------------------- CSV feeds


def load_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return feeds.load_order_ids(read_feed_lines(spark, root))


def feed_header_errors(spark: SparkSession, root: str) -> DataFrame:
    return feeds.header_errors(read_feed_lines(spark, root))


def feed_type_violations(spark: SparkSession, root: str) -> DataFrame:
    return feeds.type_violations(read_feed_lines(spark, root))


def feed_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.load_summary(read_feed_lines(spark, root))


def _load_feed(spark: SparkSession, root: str, name: str, strict: bool) -> DataFrame:
    store = TableStore(spark, work_root(spark) + "/load")
    return load.load_one_feed(store, read_feed_lines(spark, root), schemas.BY_NAME[name], strict)


# The feed jobs load leniently by default: rejected lines are quarantined and
# the accepted rows written. ``strict=True`` fails the load on any rejection.


def load_customer_feed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _load_feed(spark, root, "customers", strict)


def load_product_feed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _load_feed(spark, root, "products", strict)


def load_order_feed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _load_feed(spark, root, "orders", strict)


def load_payment_feed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return _load_feed(spark, root, "payments", strict)


def create_and_load(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    store = TableStore(spark, work_root(spark) + "/load")
    return load.create_and_load(store, read_feed_lines(spark, root), strict)


def import_csv_files(spark: SparkSession, folders: dict[str, str], strict: bool = True) -> DataFrame:
    """Load the source tables from CSV files; ``folders`` maps each feed to the folder of its files."""
    store = TableStore(spark, work_root(spark) + "/import")
    return load.create_and_load(store, read_feed_folders(spark, folders), strict)


def constrained_load(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Load the tables so that keys, parent links and text lengths hold; returns the rejected rows."""
    store = TableStore(spark, work_root(spark) + "/constrained")
    return constrained.load(store, _src(spark, root), strict).rejected()


# ---------------------------------------------------------- cleaning, model


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).write(cleaning.clean_customers(_src(spark, root).customers), STAGING, "customers_clean")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).write(cleaning.clean_products(_src(spark, root).products), STAGING, "products_clean")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).write(cleaning.clean_orders(_src(spark, root).orders), STAGING, "orders_clean")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).write(cleaning.clean_payments(_src(spark, root).payments), STAGING, "payments_clean")


def cleaning_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return cleaning.cleaning_drop_counts(s.by_name(), etl.clean_all(s).by_name())


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    dims = warehouse.dim_customers(cleaning.clean_customers(_src(spark, root).customers))
    return _store(spark).write(dims, WAREHOUSE, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    dims = warehouse.dim_products(cleaning.clean_products(_src(spark, root).products))
    return _store(spark).write(dims, WAREHOUSE, "dim_products")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).write(_wh(spark, root).fact, WAREHOUSE, "fact_orders")


def merge_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Merge doubled customers and products in the dimensions and the fact; returns which key went into which."""
    store, w = TableStore(spark, work_root(spark) + "/merged"), _wh(spark, root)
    people = store.write(duplicates.duplicate_customer_keys(w.customers), STAGING, "merged_customers")
    goods = store.write(duplicates.duplicate_product_keys(w.products), STAGING, "merged_products")
    store.write(duplicates.without_merged(w.customers, "customer_id", people), WAREHOUSE, "dim_customers_merged")
    store.write(duplicates.without_merged(w.products, "product_id", goods), WAREHOUSE, "dim_products_merged")
    fact = duplicates.point_to_kept(duplicates.point_to_kept(w.fact, "customer_id", people), "product_id", goods)
    store.write(fact, WAREHOUSE, "fact_orders_merged")
    return people.select(F.lit("customer").alias("entity"), "*").unionByName(goods.select(F.lit("product").alias("entity"), "*"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return warehouse.row_counts(w.customers, w.products, w.fact)


def missing_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.missing_payment_summary(_wh(spark, root).fact)


def etl_run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    store = TableStore(spark, work_root(spark) + "/etl")
    return etl.run_etl(spark, _src(spark, root), store, as_of).row_counts()


def warehouse_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report stored as a table over one stored warehouse: report_name and row_count."""
    store, src = TableStore(spark, work_root(spark) + "/reports"), _src(spark, root)
    stored = reports.publish(store, etl.store_warehouse(store, etl.clean_all(src)), src)
    counts = [(name, table.count()) for name, table in stored.items()]
    return spark.createDataFrame(counts, "report_name string, row_count long")


# ----------------------------------------------------------------- reports


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.category_revenue(w.product_totals, w.products)


def top_customers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    w = _wh(spark, root)
    return analytics.top_customers(w.customer_totals, w.customers, n)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_trend(_wh(spark, root).fact)


def return_rates(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    w = _wh(spark, root)
    return analytics.return_rates(w.product_totals, w.products, min_orders)


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.signup_cohorts(w.customers, w.customer_totals)


def payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_methods(_wh(spark, root).fact)


def status_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    clean = etl.clean_all(_src(spark, root))
    return analytics.status_revenue_by_month(clean.orders, clean.payments, clean.products)


def order_value_quantiles(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Median and 99th percentile of order values per category, between two months if given.

    The monthly sketches are stored as ``warehouse.order_value_sketches``, for reports over other months.
    """
    w = _wh(spark, root)
    sketches = _store(spark).write(quantiles.order_value_sketches(w.clean.orders, w.products), WAREHOUSE, "order_value_sketches")
    return quantiles.order_value_quantiles(sketches, first, last)


def late_payments(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return analytics.late_payments(_wh(spark, root).fact, days)


def order_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_value_stats(_wh(spark, root).fact)


def best_sellers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    w = _wh(spark, root)
    return analytics.best_sellers(w.product_totals, w.products, n)


def customer_spending(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.customer_spending(w.customers, w.customer_totals)


def customer_lifetime_payments(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.customer_lifetime_payments(w.customers, w.clean.orders, w.clean.payments, w.clean.products)


def unpaid_completed_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unpaid_completed_orders(_wh(spark, root).fact)


def order_gaps(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return analytics.order_gaps(_src(spark, root).orders, days)


def payment_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_trend(_src(spark, root).payments)


def retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.retention(_src(spark, root).orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.cohort_retention(w.customers, w.clean.orders)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate(_wh(spark, root).customer_totals)


def city_distribution(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.city_distribution(w.customers, w.customer_totals)


def approx_city_distribution(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.approx_city_distribution(w.customers, w.customer_totals)


def approx_top_titles(spark: SparkSession, root: str, n: int = 10, error: float = 0.005) -> DataFrame:
    w = _wh(spark, root)
    units = w.fact.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    weighted = units.join(w.products.select("product_id", "title"), "product_id")
    return sketches.approx_top_titles(weighted, n, error)


def product_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    w = _wh(spark, root)
    return recommendations.product_recommendations(w.clean.orders, w.customers, w.products, n)


def demand_forecast(spark: SparkSession, root: str, month: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    w = _wh(spark, root)
    return forecasting.demand_forecast(w.clean.orders, w.products, month)


def spend_segments(spark: SparkSession, root: str, buckets: int = 4) -> DataFrame:
    w = _wh(spark, root)
    return analytics.spend_segments(w.customers, w.customer_totals, buckets)


def days_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.days_to_first_order(w.customers, w.customer_totals)


def status_share(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.status_share(w.product_totals, w.products)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _store(spark).write(analytics.customer_360(w.customers, w.customer_totals), WAREHOUSE, "customer_profile")


# ---------------------------------------------------------------- streams
# Each stream job reads its source table as a file stream, processes all that
# has landed and returns what its sink holds. Its checkpoint and sink live in
# a folder of their own under the working root.


def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}/run={new_run_id()}"


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    ingest = FeedIngest(spark, _stream_root(spark, "feed_ingest")).create()
    ingest.run(table_path(root, "feed_lines"))
    return ingest.verdicts()


def stream_payment_checks(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    source = table_path(root, schemas.PAYMENTS.source)
    out = _stream_root(spark, "payment_checks")
    return payment_streams.run_payment_checks(spark, source, out, quality.resolve_as_of(spark, as_of))


def stream_dedup_payments(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, schemas.PAYMENTS.source)
    return payment_streams.run_dedup_payments(spark, source, _stream_root(spark, "dedup_payments"))


def stream_method_totals(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, schemas.PAYMENTS.source)
    return payment_streams.run_method_totals(spark, source, _stream_root(spark, "method_totals"))


def stream_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    dims = warehouse.dim_products(cleaning.clean_products(_src(spark, root).products))
    source = table_path(root, schemas.ORDERS.source)
    return order_streams.run_monthly_orders(spark, source, dims, _stream_root(spark, "monthly_orders"))
