"""Restarts after a stop in mid-write, strict checks, and text and join rules on made-up rows."""

import pytest
from comparing import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import jobs
from shopstar.functions.text import lower_case, title_case
from shopstar.operators import warehouse
from shopstar.streaming.sinks import ATTEMPT, BATCH_ID, BatchLog


def test_a_stopped_attempt_is_not_read(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), T.StructType([T.StructField("id", T.LongType())])).create()
    rows = spark.range(100)
    # The first attempt stopped when part of its files were in place.
    partial = rows.limit(76).withColumn(BATCH_ID, F.lit(0).cast("long")).withColumn(ATTEMPT, F.lit("000000000000"))
    partial.write.mode("append").partitionBy(BATCH_ID, ATTEMPT).parquet(log.path)
    assert log.read().count() == 0
    log.append(rows, 0)
    log.append(rows, 0)  # a replay of the finished batch
    assert log.read().count() == log.read_batch(0).count() == 100


@pytest.mark.parametrize("word", ["ßeta", "ﬁne", "ŉ", "İzmir", "ΟΔΟΣ", "éCOLE de-paris", ""])
def test_casing_twice_equals_casing_once(spark, word):
    once = spark.createDataFrame([(word,)], "t string").select(lower_case(F.col("t")).alias("l"), title_case(F.col("t")).alias("t"))
    twice = once.select(lower_case(F.col("l")).alias("l"), title_case(F.col("t")).alias("t"))
    assert once.first() == twice.first()
    assert [len(x) for x in once.first()] == [len(word)] * 2


def test_fact_with_a_hot_order(spark):
    orders = spark.range(50).selectExpr("id order_id", "id customer_id", "1L product_id", "2 quantity", "current_date() order_date", "'completed' status")
    orders = orders.unionByName(orders.limit(1).withColumn("order_id", F.lit(None).cast("long")))
    payments = spark.range(1000).selectExpr("if(id % 2 = 0, 7L, id) order_id", "current_date() payment_date", "1.00 amount", "'card' method")
    products = spark.createDataFrame([(1,)], "product_id long").selectExpr("product_id", "cast(3 as decimal(10,2)) price")
    fact = warehouse.fact_orders(orders, payments, products)
    assert fact.columns == warehouse.FACT_COLUMNS
    per_order = dict(map(tuple, fact.groupBy("order_id").count().collect()))
    assert per_order == {None: 1, **dict.fromkeys(range(50), 1), 7: 501}
    assert fact.where("is_payment_missing").count() == 26  # the even ids but for 7's, and the order without an id


def test_strict_checks_reject_broken_tables(spark):
    assert jobs.primary_key_violations(spark, data_dir("sf0.01"), strict=False).count() >= 0
    with pytest.raises(ValueError, match="break a rule"):
        jobs.foreign_key_violations(spark, data_dir("sf0.01"), strict=True)
