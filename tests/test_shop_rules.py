"""Constrained loads, merged duplicates, recommendations and forecasts beyond their SQL statements."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import duplicates, forecasting, quality, recommendations
from shopstar.plans import constrained_load, etl
from shopstar.sources.store import TableStore
from shopstar.sources.tables import Sources, read_sources

from comparing import assert_same_rows, data_dir, rows_of


def test_loaded_tables_keep_every_rule(spark, tmp_path):
    src = read_sources(spark, data_dir("odd"))
    loaded = constrained_load.load(TableStore(spark, str(tmp_path), prefix="ruled_"), src)
    tables = Sources(**loaded.tables)
    for broken in (quality.primary_key_violations, quality.foreign_key_violations, quality.length_violations):
        assert broken(tables).collect() == []
    for spec in schemas.TABLES:
        whole = loaded.tables[spec.name].unionByName(loaded.rejects[spec.name].drop("reason"))
        assert_same_rows(rows_of(whole), rows_of(src.by_name()[spec.name]), spec.source)


def test_rejections_cascade_and_a_strict_load_writes_nothing(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = {
        "customers": [(1, "x" * 101, None, None, day), (2, "Ann", None, None, None)],
        "products": [(1, "Cup", None, None)],
        "orders": [(1, 1, 1, 1, day, None), (2, 2, 1, 1, day, "open"), (3, None, None, 1, day, "s" * 51), (4, 2, 9, 1, day, None)],
        "payments": [(1, 1, day, None, None), (2, 2, day, None, None), (2, 2, day, None, None), (3, None, None, None, None)],
    }
    src = Sources(**{name: spark.createDataFrame(r, schemas.BY_NAME[name].schema) for name, r in rows.items()})
    store = TableStore(spark, str(tmp_path), prefix="cascade_")
    with pytest.raises(constrained_load.RuleBroken):
        constrained_load.load(store, src, strict=True)
    assert not spark.catalog.databaseExists("cascade_source")
    found = Counter(tuple(r) for r in constrained_load.load(store, src).rejected().collect())
    assert found == Counter(
        [
            ("shop_customers", 1, "length"), ("shop_orders", 1, "parent"), ("shop_orders", 3, "length"),
            ("shop_orders", 4, "parent"), ("shop_payments", 1, "parent"), ("shop_payments", 2, "key"),
        ]
    )


def test_merging_keeps_rows_and_revenue(spark):
    w = etl.warehouse_from_sources(read_sources(spark, data_dir("sf0.01")))
    people, goods = duplicates.duplicate_customer_keys(w.customers), duplicates.duplicate_product_keys(w.products)
    merged = duplicates.point_to_kept(duplicates.point_to_kept(w.fact, "customer_id", people), "product_id", goods)
    totals = [F.count("*"), F.sum("revenue"), F.countDistinct("order_id")]
    assert merged.agg(*totals).first() == w.fact.agg(*totals).first()
    for keys, dim, key in ((people, w.customers, "customer_id"), (goods, w.products, "product_id")):
        assert keys.count() > 0
        assert keys.join(keys.select(F.col("old_key").alias("kept_key")), "kept_key").count() == 0
        assert merged.join(keys, merged[key] == keys["old_key"]).count() == 0
        assert duplicates.without_merged(dim, key, keys).count() == dim.count() - keys.count()


@pytest.mark.parametrize("many, counters", [(200, 8_000_000), (3, 40), (0, 1)])
def test_recommendations_equal_counted_pairs(spark, monkeypatch, many, counters):
    monkeypatch.setattr(recommendations, "COUNTERS", counters)
    rng = random.Random(many)
    orders = [(rng.randrange(12), 10**17 + rng.randrange(15) ** 2) for _ in range(60)] + [(7, 10**17 + k * k) for k in range(15)] + [(None, 1), (3, None)]
    lists = defaultdict(set)
    for customer, product in orders:
        if customer is not None and product is not None:
            lists[customer].add(product)
    pairs = Counter((a, b) for products in lists.values() for a in products for b in products if a != b)
    expected = set()
    for a in {a for a, _ in pairs}:
        best = sorted((-n, b) for (x, b), n in pairs.items() if x == a)[:4]
        expected |= {(a, b, -n, k) for k, (n, b) in enumerate(best, 1)}
    table = spark.createDataFrame(orders, "customer_id long, product_id long")
    found = recommendations.product_recommendations(table, table.select("customer_id").distinct(), table.select("product_id").distinct(), 4, many)
    assert {tuple(r) for r in found.collect()} == expected
    assert recommendations.product_recommendations(table.limit(0), table, table).collect() == []


def test_forecasts_look_back_only_and_beat_the_yearly_mean(spark):
    w = etl.warehouse_from_sources(read_sources(spark, data_dir("sf0.1")))
    month = dt.date(2026, 12, 1)
    before = w.clean.orders.where(F.col("order_date") < month)
    forecast = forecasting.demand_forecast(w.clean.orders, w.products, month)
    assert_same_rows(rows_of(forecast), rows_of(forecasting.demand_forecast(before, w.products, month)), "later orders")
    in_month = F.when(F.trunc("order_date", "month") == F.lit(month), F.col("quantity"))
    in_year = F.when(F.months_between(F.lit(month), F.trunc("order_date", "month")).between(1, 12), F.col("quantity"))
    units = w.clean.orders.groupBy("product_id").agg(F.sum(in_month).alias("actual"), (F.sum(in_year) / 12).alias("mean"))
    errors = forecast.join(units, "product_id", "left").fillna(0).agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual"))), F.sum(F.abs(F.col("mean") - F.col("actual"))), F.min("forecast_units"), F.count("*")
    )
    ours, plain, least, rows = errors.first()
    assert ours < 0.9 * plain and least >= 0 and rows == w.products.count()
    with pytest.raises(ValueError):
        forecasting.demand_forecast(before, w.products, dt.date(2026, 12, 2))
