"""The star schema: two dimensions and the order fact.

The fact's grain is order x payment: each clean order is paired with each of
its clean payments, or appears once with NULL payment columns when it has
none. An order with two payments therefore gives two rows with the same
quantity and revenue, and nothing is deduplicated - reports that count "orders"
count fact rows. ``revenue`` is list price x quantity for every status, NULL
when the order's product is not a clean product.

Join plan. Paid orders come from an inner join of orders and payments, whose
skewed partitions adaptive execution can split on either side, so payments or
re-sent copies may pile up on one order_id. Orders without a payment are added
by an anti join with the distinct paid ids.
Products are joined last; the catalog is small, and the planner broadcasts it
when its estimated size is under the broadcast threshold and otherwise falls
back to a sort-merge join whose skewed fact partitions adaptive execution
splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators.quality import key_violations

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "status",
    "payment_date",
    "amount",
    "method",
    "revenue",
    "is_payment_missing",
]


class KeyViolation(ValueError):
    """A dimension's key is NULL or repeated."""


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` is NULL or repeated in ``df``; reads only the key."""
    bad = key_violations(df.select(key), key).limit(1).collect()
    if bad:
        raise KeyViolation(f"{table}: key {key}={bad[0][key]!r} is null or repeated ({bad[0]['row_count']} rows)")


def dim_customers(customers_clean: DataFrame) -> DataFrame:
    """The customer dimension: the cleaned customers, keyed on customer_id."""
    require_unique_key(customers_clean, "customer_id", "dim_customers")
    return customers_clean


def dim_products(products_clean: DataFrame) -> DataFrame:
    """The product dimension: the cleaned products, keyed on product_id."""
    require_unique_key(products_clean, "product_id", "dim_products")
    return products_clean


def payment_missing_flag(amount, status):
    """True when a completed order has no clean payment; NULL when there is no
    amount and no status."""
    return amount.isNull() & (status == F.lit("completed"))


def fact_orders(orders_clean: DataFrame, payments_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Each clean order with each of its clean payments, list-price revenue
    and the missing-payment flag. Rows = sum over clean orders of
    max(1, its clean payments)."""
    pay = payments_clean.select(
        F.col("order_id").alias("pay_order_id"), "payment_date", "amount", "method"
    )
    orders = orders_clean.select("order_id", "customer_id", "product_id", "quantity", "order_date", "status")
    prices = products_clean.select(F.col("product_id").alias("price_product_id"), "price")
    paid = orders.join(pay, pay["pay_order_id"] == orders["order_id"]).drop("pay_order_id")
    paid_ids = pay.select("pay_order_id").distinct()
    # Without null ids, which match nothing, both joins read the same rows, and these are shuffled once.
    unpaid = orders.where("order_id is not null").join(paid_ids, paid_ids["pay_order_id"] == orders["order_id"], "left_anti")
    unpaid = unpaid.unionByName(orders.where("order_id is null"))
    paired = paid.unionByName(unpaid, allowMissingColumns=True)
    priced = paired.join(prices, paired["product_id"] == prices["price_product_id"], "left")
    return priced.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "order_date",
        "status",
        "payment_date",
        "amount",
        "method",
        (F.col("quantity") * F.col("price")).cast(T.DecimalType(21, 2)).alias("revenue"),
        payment_missing_flag(F.col("amount"), F.col("status")).alias("is_payment_missing"),
    )


def row_counts(dims_customers: DataFrame, dims_products: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("dim_customers", dims_customers), ("dim_products", dims_products), ("fact_orders", fact))
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_payment_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("is_payment_missing").agg(F.count(F.lit(1)).alias("count"))
