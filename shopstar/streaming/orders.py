"""Streaming monthly order counts and list-price revenue.

Orders are cleaned as they arrive and priced by a stream-static left join to
the product dimension; the aggregation by order month keeps one running row
per month in the state store with no watermark, so an order arriving any
time later still updates its own month. The number of months bounds the
state, not the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.operators import cleaning
from shopstar.streaming.sinks import BatchLog, read_stream, run_update_log

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("order_month", T.DateType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(31, 2)),
    ]
)


def monthly_orders(orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Clean orders and their list-price revenue per order month (NULL dates
    one group); revenue is NULL for a month where no order has a known product."""
    clean = cleaning.clean_orders(orders).select("product_id", "quantity", "order_date")
    prices = dim_products.select(F.col("product_id").alias("price_product_id"), "price")
    priced = clean.join(prices, clean["product_id"] == prices["price_product_id"], "left")
    return priced.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("quantity") * F.col("price")).cast(T.DecimalType(31, 2)).alias("total_revenue"),
    )


def run_monthly_orders(spark: SparkSession, source: str, dim_products: DataFrame, out: str) -> DataFrame:
    """Monthly totals of orders landed at ``source``, kept up to date in
    ``out/monthly``."""
    base = out.rstrip("/")
    log = BatchLog(spark, f"{base}/monthly", MONTHLY_SCHEMA)
    orders = read_stream(spark, source, schemas.ORDERS.schema)
    run_update_log(monthly_orders(orders, dim_products), log, f"{base}/_checkpoint")
    return log.latest_per_key(["order_month"])
