"""Streaming jobs: files land in several steps, the stream is stopped and
restarted between them, and the final sinks are compared with plain-Python
statements of the results over the whole input."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shopstar import schemas
from shopstar.operators import cleaning, warehouse
from shopstar.sources.tables import read_source
from shopstar.streaming import orders as order_streams
from shopstar.streaming import payments as payment_streams

from comparing import assert_same_rows, data_dir, rows_of

AS_OF = dt.date(2025, 6, 30)


def land_in_steps(table, landing, steps):
    """Split a table into ``steps`` consecutive chunks in stored row order,
    yielding after each chunk lands as a file of its own."""
    landing.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // steps)
    for i in range(steps):
        pq.write_table(table.slice(i * size, size), landing / f"part-{i:03d}.parquet")
        yield i


@pytest.fixture(scope="module")
def payments_table():
    return pq.read_table(data_dir("odd") + "/shop_payments.parquet")


def payment_rows(table):
    return [tuple(r.values()) for r in table.to_pylist()]


def test_payment_checks_route_and_flag(spark, tmp_path, payments_table):
    out = str(tmp_path / "checks")
    for _ in land_in_steps(payments_table, tmp_path / "landing", 3):
        checked = payment_streams.run_payment_checks(spark, str(tmp_path / "landing"), out, AS_OF)
    seen, want = Counter(), Counter()
    for row in payment_rows(payments_table):
        pid, order_id, pay_date, amount, method = row
        has_null = None in (order_id, pay_date, amount, method)
        non_positive = amount is not None and amount <= 0
        future = pay_date is not None and pay_date > AS_OF
        want[(*row, has_null, non_positive, future, seen[row] > 0)] += 1
        seen[row] += 1
    assert any(k[-1] for k in want), "the odd tables carry re-sent copies"
    assert_same_rows(rows_of(checked), want, "stream_payment_checks")
    good = spark.read.parquet(out + "/good")
    assert good.filter(payment_streams.is_bad()).count() == 0
    assert good.count() == sum(n for k, n in want.items() if not any(k[-4:]))


def test_payment_checks_read_only_the_years_of_a_batch(spark, tmp_path):
    def batch(*days):
        rows = [(1, 1, day and dt.date.fromisoformat(day), Decimal(5), "card") for day in days]
        landed = spark.createDataFrame(rows, schemas.PAYMENTS.schema)
        return landed.selectExpr("*", "'file' __file", "monotonically_increasing_id() __row")

    checks = payment_streams.PaymentChecks(spark, str(tmp_path), AS_OF)
    checks.process(batch("2024-12-31", "2025-01-01", None), 0)
    later = batch("2025-01-01", "2025-01-02")
    seen = checks.seen_before(later, 1)
    assert [str(r["payment_date"]) for r in seen.collect()] == ["2025-01-01"]
    plan = seen._jdf.queryExecution().executedPlan().toString()
    filters = [x.split("PartitionFilters: [")[1].split("PushedFilters")[0] for x in plan.splitlines() if "PartitionFilters: [" in x]
    assert any("year" in x and "2025" in x for x in filters)
    checks.process(later, 1)
    checks.process(batch(None), 2)
    repeats = checks.checked().where("is_repeat").select("payment_date").collect()
    assert sorted(str(r[0]) for r in repeats) == ["2025-01-01", "None"]


def test_dedup_keeps_each_payment_once(spark, tmp_path, payments_table):
    out = str(tmp_path / "dedup")
    for _ in land_in_steps(payments_table, tmp_path / "landing", 4):
        result = payment_streams.run_dedup_payments(spark, str(tmp_path / "landing"), out)
    want = Counter({row: 1 for row in payment_rows(payments_table)})
    assert_same_rows(rows_of(result), want, "stream_dedup_payments")
    # A restart with nothing new emits nothing.
    again = payment_streams.run_dedup_payments(spark, str(tmp_path / "landing"), out)
    assert again.count() == len(want)


def test_method_totals_count_every_row_once(spark, tmp_path, payments_table):
    out = str(tmp_path / "totals")
    for _ in land_in_steps(payments_table, tmp_path / "landing", 3):
        result = payment_streams.run_method_totals(spark, str(tmp_path / "landing"), out)
    result = payment_streams.run_method_totals(spark, str(tmp_path / "landing"), out)
    totals = {}
    for _, _, _, amount, method in payment_rows(payments_table):
        if amount is None or amount <= 0:
            continue
        key = method.strip(" ").lower() if method is not None else None
        n, s = totals.get(key, (0, Decimal(0)))
        totals[key] = (n + 1, s + amount)
    want = Counter({(k, n, s): 1 for k, (n, s) in totals.items()})
    assert_same_rows(rows_of(result), want, "stream_method_totals")


def test_monthly_orders_late_rows_update_their_month(spark, tmp_path):
    root = data_dir("odd")
    orders = pq.read_table(root + "/shop_orders.parquet")
    # Land the orders newest first, so every month is updated late.
    orders = orders.take(list(range(orders.num_rows - 1, -1, -1)))
    products = read_source(spark, root, schemas.PRODUCTS)
    dims = warehouse.dim_products(cleaning.clean_products(products))
    prices = {r["product_id"]: r["price"] for r in dims.collect()}
    out = str(tmp_path / "monthly")
    for _ in land_in_steps(orders, tmp_path / "landing", 3):
        result = order_streams.run_monthly_orders(spark, str(tmp_path / "landing"), dims, out)
    months = {}
    for r in orders.to_pylist():
        if r["quantity"] is None or r["quantity"] <= 0:
            continue
        month = r["order_date"].replace(day=1) if r["order_date"] else None
        n, s = months.get(month, (0, None))
        price = prices.get(r["product_id"])
        if price is not None:
            s = (s or Decimal(0)) + r["quantity"] * price
        months[month] = (n + 1, s)
    want = Counter({(m, n, s): 1 for m, (n, s) in months.items()})
    assert_same_rows(rows_of(result), want, "stream_monthly_orders")


def test_batch_log_reads_a_replayed_batch_once(spark, tmp_path):
    from pyspark.sql import types as T

    from shopstar.streaming.sinks import BatchLog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = BatchLog(spark, str(tmp_path / "log"), schema).create()
    assert log.read().count() == 0
    first = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], schema)
    log.append(first, 0)
    log.append(first, 0)  # the same batch written again, as after a failure
    log.append(spark.createDataFrame([("c", 3)], schema), 1)
    assert Counter(tuple(r) for r in log.read().collect()) == Counter(
        {("a", 1, 0): 2, ("b", None, 0): 1, ("c", 3, 1): 1}
    )
    assert sorted(tuple(r) for r in log.read(before=1).collect()) == [("a", 1, 0), ("a", 1, 0), ("b", None, 0)]
    assert sorted(tuple(r) for r in log.read_batch(1).collect()) == [("c", 3)]
