"""Plan checks: no pairing of every row with every row, and no row-at-a-time
Python in any report or check; filters and column choices reach the scan."""

import contextlib
import io

import pytest

from shopstar import jobs
from shopstar.operators import sql, warehouse

from comparing import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sql.names())
def test_plan_has_no_pairing_or_python_rows(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_fact_scan_reads_only_needed_columns_with_pushed_filters(spark):
    plan = plan_text(jobs.category_revenue(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<order_id:bigint,amount:decimal(10,2)>" in plan


def test_top_customers_ranks_only_the_highest_rows(spark):
    physical = plan_text(jobs.top_customers(spark, data_dir("sf0.001"))).split("\n\n")[0]
    tree = physical.splitlines()
    window = next(i for i, line in enumerate(tree) if " Window (" in line)
    assert any("TakeOrderedAndProject" in line for line in tree[window + 1 : window + 4]), physical


def test_a_report_on_the_fact_alone_reads_no_customers(spark):
    assert "shop_customers" not in plan_text(jobs.monthly_trend(spark, data_dir("sf0.001")))
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    jobs.monthly_trend(spark, data_dir("sf0.001"))  # no key is checked either
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(None) == before


def test_the_fact_shuffles_its_orders_once(spark, tmp_path):
    orders = spark.range(50).selectExpr("nullif(id, 7) order_id", "id customer_id", "1L product_id", "2 quantity", "current_date() order_date", "'completed' status")
    orders.write.parquet(f"{tmp_path}/orders")
    payments = spark.range(0, 50, 2).selectExpr("id order_id", "current_date() payment_date", "cast(1 as decimal(10,2)) amount", "'card' method")
    products = spark.sql("select 1L product_id, cast(3 as decimal(10,2)) price")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fact = warehouse.fact_orders(spark.read.parquet(f"{tmp_path}/orders"), payments, products)
        rows = fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(threshold, before)
    assert len(rows) == 50 and sum(r["amount"] is None for r in rows) == 25
    assert "ReusedExchange" in plan
