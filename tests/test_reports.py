"""Published reports, and payment reports on made-up orders paid in odd ways."""

from collections import Counter
from decimal import Decimal as M

import pytest
from comparing import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.operators import analytics
from shopstar.plans import reports


@pytest.fixture(scope="module")
def shop(spark):
    """Order 1 is paid in two halves, one of them sent twice; order 2 is
    completed and unpaid; order 3 is cancelled but paid."""
    orders = spark.createDataFrame(
        [(1, 1, 1, 10, "completed"), (2, 1, 1, 3, "completed"), (3, 1, 1, 3, "cancelled")],
        "order_id long, customer_id long, product_id long, quantity int, status string",
    ).withColumn("order_date", F.lit("2024-03-05").cast("date"))
    payments = spark.createDataFrame(
        [(1, 1, M(50)), (2, 1, M(50)), (2, 1, M(50)), (3, 3, M(30))],
        "payment_id long, order_id long, amount decimal(10,2)",
    )
    products = spark.createDataFrame([(1, M(10))], "product_id long, price decimal(10,2)")
    customers = spark.createDataFrame([(1, "Ana"), (2, "Bo")], "customer_id long, full_name string")
    return {"customers": customers, "orders": orders, "payments": payments, "products": products}


def test_payments_for_cancelled_orders_hide_no_shortfall(shop):
    assert rows_of(analytics.customer_lifetime_payments(**shop)) == Counter(
        [(1, "Ana", 3, M(160), M(130), M(100), M(30)), (2, "Bo", 0, None, None, None, M(0))]
    )


def test_an_order_paid_in_parts_counts_once(shop):
    got = analytics.status_revenue_by_month(shop["orders"], shop["payments"], shop["products"])
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("completed", 2, M(130), M(100), 1),
        ("cancelled", 1, M(30), M(30), 0),
    }


def test_all_ties_share_a_rank(spark):
    customers = spark.range(60).selectExpr("id customer_id", "'x' full_name")
    fact = customers.selectExpr("customer_id", "if(customer_id < 40, null, cast(customer_id div 10 as decimal(21,2))) revenue")
    fact = fact.withColumn("order_date", F.current_date())
    ranks = Counter(r["customer_rank"] for r in analytics.top_customers(analytics.customer_rollup(fact), customers, 41).collect())
    assert ranks == {1: 40, 41: 10}


def test_batch_run_publishes_every_report(spark):
    root = data_dir("sf0.001")
    jobs.etl_run(spark, root)
    for name in (*reports.OVER_WAREHOUSE, *reports.OVER_SOURCES):
        assert_same_rows(rows_of(spark.table(f"reports.{name}")), rows_of(getattr(jobs, name)(spark, root)), name)


def test_published_row_counts(spark):
    counts = {r["report_name"]: r["row_count"] for r in jobs.warehouse_reports(spark, data_dir("sf0.001")).collect()}
    assert len(counts) == 18
    assert counts["order_value_stats"] == 1
    assert all(spark.table(f"reports.{name}").count() == n for name, n in counts.items())
