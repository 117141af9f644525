"""The merged fact against the fact built from all sources at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shopstar.operators import cleaning, warehouse
from shopstar.plans.fact_merge import FactMerge
from shopstar.sources.tables import read_sources

from comparing import assert_same_rows, data_dir, rows_of


def cut(df, bounds):
    """``df`` cut at the given fractions of its stored row order."""
    pos = F.col("_metadata.row_index")
    total = df.count()
    edges = [0] + [int(b * total) for b in bounds] + [total]
    return [df.filter((pos >= lo) & (pos < hi)).select(*df.columns) for lo, hi in zip(edges, edges[1:])]


def expected_fact(src):
    return warehouse.fact_orders(
        cleaning.clean_orders(src.orders), cleaning.clean_payments(src.payments), cleaning.clean_products(src.products)
    )


@pytest.mark.parametrize(
    "folder, order_cuts, payment_cuts",
    [
        ("sf0.01", [0.5], [0.5]),
        # payments mostly ahead of their orders: they wait for them
        ("odd", [0.7, 0.9, 0.95], [0.05, 0.1, 0.2]),
        # all orders last
        ("odd", [1.0, 1.0], [0.3, 0.6]),
    ],
)
def test_merged_fact_equals_full_build(spark, folder, order_cuts, payment_cuts):
    src = read_sources(spark, data_dir(folder))
    products = cleaning.clean_products(src.products)
    merge = FactMerge(spark, tempfile.mkdtemp(prefix="merge-"), products, orders_a_range=1000)
    fact = merge.run(zip(cut(src.orders, order_cuts), cut(src.payments, payment_cuts)))
    assert fact.columns == warehouse.FACT_COLUMNS
    assert fact.schema == expected_fact(src).schema
    assert_same_rows(rows_of(fact), rows_of(expected_fact(src)), f"merged fact on {folder}")


def test_restart_resumes_and_failed_batch_is_invisible(spark):
    src = read_sources(spark, data_dir("odd"))
    products = cleaning.clean_products(src.products)
    root = tempfile.mkdtemp(prefix="merge-")
    orders, payments = cut(src.orders, [0.3, 0.6]), cut(src.payments, [0.3, 0.6])

    first = FactMerge(spark, root, products, orders_a_range=1000)
    assert first.apply(0, orders[0], payments[0])
    after_one = rows_of(first.fact())

    # A batch whose payments fail while being read: nothing of it is committed.
    broken = payments[1].withColumn("amount", F.expr("CAST(assert_true(false, 'stopped') AS DECIMAL(10,2))"))
    with pytest.raises(Exception):
        first.apply(1, orders[1], broken)
    assert first.last_applied() == 0
    assert rows_of(first.fact()) == after_one

    # A new process on the same folder resumes at batch 1; batch 0 is skipped.
    second = FactMerge(spark, root, products, orders_a_range=1000)
    assert not second.apply(0, orders[0], payments[0])
    with pytest.raises(ValueError):
        second.apply(2, orders[2], payments[2])
    fact = second.run(zip(orders, payments))
    assert second.last_applied() == 2
    assert_same_rows(rows_of(fact), rows_of(expected_fact(src)), "merged fact after restart")


def test_a_batch_writes_only_the_orders_it_names(spark, tmp_path):
    orders = spark.range(400).selectExpr("id order_id", "id customer_id", "1L product_id", "2 quantity", "current_date() order_date", "'completed' status")
    payments = orders.selectExpr("order_id payment_id", "order_id", "order_date payment_date", "cast(1 as decimal(10,2)) amount", "'card' method")
    products = spark.createDataFrame([(1, "Tea", "Food")], "product_id long, title string, category string").selectExpr("*", "cast(3 as decimal(10,2)) price")
    merge = FactMerge(spark, str(tmp_path), products, orders_a_range=100)
    merge.apply(0, orders.where("order_id < 300"), payments.where("order_id < 250 or order_id = 399"))
    # New orders, and a late payment for an earlier one.
    merge.apply(1, orders.where("order_id >= 300"), payments.where("order_id between 299 and 398"))
    # An order whose id came before.
    merge.apply(2, orders.where("order_id = 5"), payments.limit(0))
    sizes = sorted(r["count"] for r in spark.read.parquet(f"{tmp_path}/fact_orders").groupBy("run").count().collect())
    assert sizes == [2, 101, 300]
    paid = payments.where("order_id < 250 or order_id >= 299")
    everything = orders.union(orders.where("order_id = 5"))
    assert_same_rows(rows_of(merge.fact()), rows_of(warehouse.fact_orders(everything, paid, products)), "merged fact by batches")
