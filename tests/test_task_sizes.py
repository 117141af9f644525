"""More rows give more tasks, not larger ones."""

from shopstar.operators import analytics, ordering
from shopstar.plans.fact_merge import FactMerge

from golden import D

ORDERS = ["id order_id", "id customer_id", "1L product_id", "2 quantity", "date'2024-01-05' order_date", "'completed' status"]


def test_a_large_batch_is_merged_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    orders = spark.range(3000).selectExpr(*ORDERS)
    payments = orders.selectExpr("order_id payment_id", "order_id", "order_date payment_date", "cast(1 as decimal(10,2)) amount", "'card' method")
    products = spark.sql("select 1L product_id, 'Tea' title, 'food' category, cast(3 as decimal(10,2)) price")
    FactMerge(spark, str(tmp_path), products).apply(0, orders, payments)
    written = spark.read.parquet(f"{tmp_path}/fact_orders").groupBy("_metadata.file_name").count().collect()
    assert sum(r["count"] for r in written) == 3000
    assert max(r["count"] for r in written) < 300


def test_cohorts_of_many_orders_are_followed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    orders = spark.range(3000).selectExpr(*ORDERS)
    cohorts = analytics.cohort_retention(orders.select("customer_id"), orders)
    assert [(r["cohort_month"], r["cohort_size"]) for r in cohorts.collect()] == [(D(2024, 1, 1), 3000)]
    assert ", 30), REPARTITION_BY_NUM" in cohorts._jdf.queryExecution().toString()
