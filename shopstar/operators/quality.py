"""Source data-quality checks.

Seventeen checks read the uncleaned source tables and only report: nothing
they find stops a later step, so duplicates, orphans and future dates still
reach the warehouse. They are instances of six generic rules that take any
DataFrame:

* :func:`null_rows` - rows with a NULL in any listed column;
* :func:`duplicate_groups` - groups of more than one row on the listed
  columns, compared as stored (NULLs equal each other);
* :func:`non_positive` - a measure at most 0 (a NULL measure is not reported);
* :func:`orphans` - child rows whose key is NULL or names no parent;
* :func:`precedes_parent` - child rows dated strictly before their parent;
* :func:`future_dated` - rows dated after an as-of day.

The load-time rules that can reject a strict load are here too:
:func:`primary_key_violations`, :func:`foreign_key_violations` and
:func:`length_violations`.

Scale notes. The duplicate rules and the key rules are hash aggregations with
map-side partial counts, so a value held by a third of all rows is combined
before the shuffle. Orphans are anti-joins; the planner broadcasts the parent
keys only when its size estimate is under the broadcast threshold, and
otherwise sort-merge joins with adaptive skew splitting of the child side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.functions.text import text_length
from shopstar.sources.tables import Sources

# ---------------------------------------------------------------- generic rules


def null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(any_null(cols))


def duplicate_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def non_positive(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col) <= 0)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` is NULL or matches no parent key."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    out = child.join(keys, child[key] == keys["__parent_key"], "left_anti")
    return out.select(*child.columns)


def precedes_parent(
    child: DataFrame, parent: DataFrame, key: str, child_date: str, parent_date: str, cols: list[str]
) -> DataFrame:
    """Child rows dated strictly before their parent row (NULL dates never)."""
    p = parent.select(F.col(key).alias("__pk"), F.col(parent_date).alias("__parent_date"))
    joined = child.join(p, child[key] == p["__pk"], "inner").filter(F.col(child_date) < F.col("__parent_date"))
    return joined.select(*[F.col("__parent_date").alias(c) if c == parent_date else F.col(c) for c in cols])


def future_dated(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    return df.filter(F.col(col) > F.lit(as_of))


def resolve_as_of(spark: SparkSession, as_of: dt.date | None) -> dt.date:
    """The as-of day: the given one, or today's date in the session time zone,
    fixed once so every check of a run uses the same day."""
    if as_of is not None:
        return as_of
    return spark.range(1).select(F.current_date()).first()[0]


# ---------------------------------------------------------------- the 17 checks

CUSTOMER_REQUIRED = ["full_name", "email", "city", "signup_date"]
ORDER_REQUIRED = ["customer_id", "product_id", "quantity", "order_date", "status"]
PAYMENT_REQUIRED = ["order_id", "payment_date", "amount", "method"]
PRODUCT_IDENTITY = ["title", "category", "price"]
ORDER_IDENTITY = ["customer_id", "product_id", "quantity", "order_date", "status"]
PAYMENT_IDENTITY = ["order_id", "payment_date", "amount", "method"]


def null_customers(customers: DataFrame) -> DataFrame:
    return null_rows(customers, CUSTOMER_REQUIRED)


def null_orders(orders: DataFrame) -> DataFrame:
    return null_rows(orders, ORDER_REQUIRED)


def null_payments(payments: DataFrame) -> DataFrame:
    return null_rows(payments, PAYMENT_REQUIRED)


def duplicate_emails(customers: DataFrame) -> DataFrame:
    return duplicate_groups(customers, ["email"])


def duplicate_products(products: DataFrame) -> DataFrame:
    return duplicate_groups(products, PRODUCT_IDENTITY)


def duplicate_orders(orders: DataFrame) -> DataFrame:
    return duplicate_groups(orders, ORDER_IDENTITY)


def duplicate_payments(payments: DataFrame) -> DataFrame:
    return duplicate_groups(payments, PAYMENT_IDENTITY)


def invalid_quantities(orders: DataFrame) -> DataFrame:
    return non_positive(orders, "quantity")


def invalid_prices(products: DataFrame) -> DataFrame:
    return non_positive(products, "price")


def invalid_amounts(payments: DataFrame) -> DataFrame:
    return non_positive(payments, "amount")


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orphans(orders, customers, "customer_id")


def orders_without_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    return orphans(orders, products, "product_id")


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return orphans(payments, orders, "order_id")


def payments_before_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return precedes_parent(
        payments, orders, "order_id", "payment_date", "order_date", ["payment_id", "order_date", "payment_date"]
    )


def future_orders(orders: DataFrame, as_of: dt.date) -> DataFrame:
    return future_dated(orders, "order_date", as_of)


def future_payments(payments: DataFrame, as_of: dt.date) -> DataFrame:
    return future_dated(payments, "payment_date", as_of)


def future_signups(customers: DataFrame, as_of: dt.date) -> DataFrame:
    return future_dated(customers, "signup_date", as_of)


def run_checks(src: Sources, as_of: dt.date) -> dict[str, DataFrame]:
    """All seventeen check results by name, in the order they are reported."""
    c, p, o, pay = src.customers, src.products, src.orders, src.payments
    return {
        "null_customers": null_customers(c),
        "null_orders": null_orders(o),
        "null_payments": null_payments(pay),
        "duplicate_emails": duplicate_emails(c),
        "duplicate_products": duplicate_products(p),
        "duplicate_orders": duplicate_orders(o),
        "duplicate_payments": duplicate_payments(pay),
        "invalid_quantities": invalid_quantities(o),
        "invalid_prices": invalid_prices(p),
        "invalid_amounts": invalid_amounts(pay),
        "orders_without_customer": orders_without_customer(o, c),
        "orders_without_product": orders_without_product(o, p),
        "payments_without_order": payments_without_order(pay, o),
        "payments_before_order": payments_before_order(pay, o),
        "future_orders": future_orders(o, as_of),
        "future_payments": future_payments(pay, as_of),
        "future_signups": future_signups(c, as_of),
    }


# ------------------------------------------------------------------- scorecard


def _row_counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One pass over ``df`` counting rows for several row-level predicates."""
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, findings)").withColumn(
        "checked_table", F.lit(table)
    )


def any_null(cols: list[str]) -> Column:
    return reduce(or_, [F.col(x).isNull() for x in cols])


def _group_count(df: DataFrame, name: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("checked_table"), "findings"
    )


def quality_scorecard(src: Sources, as_of: dt.date) -> DataFrame:
    """Finding counts of the seventeen checks, one row per check.

    Row-level checks on one table share a single scan (one conditional count
    per check); grouped and joined checks count their own result rows.
    """
    c, p, o, pay = src.customers, src.products, src.orders, src.payments
    lit_as_of = F.lit(as_of)
    parts = [
        _row_counts(
            c,
            "shop_customers",
            {"null_customers": any_null(CUSTOMER_REQUIRED), "future_signups": F.col("signup_date") > lit_as_of},
        ),
        _row_counts(p, "shop_products", {"invalid_prices": F.col("price") <= 0}),
        _row_counts(
            o,
            "shop_orders",
            {
                "null_orders": any_null(ORDER_REQUIRED),
                "invalid_quantities": F.col("quantity") <= 0,
                "future_orders": F.col("order_date") > lit_as_of,
            },
        ),
        _row_counts(
            pay,
            "shop_payments",
            {
                "null_payments": any_null(PAYMENT_REQUIRED),
                "invalid_amounts": F.col("amount") <= 0,
                "future_payments": F.col("payment_date") > lit_as_of,
            },
        ),
        _group_count(duplicate_emails(c), "duplicate_emails", "shop_customers"),
        _group_count(duplicate_products(p), "duplicate_products", "shop_products"),
        _group_count(duplicate_orders(o), "duplicate_orders", "shop_orders"),
        _group_count(duplicate_payments(pay), "duplicate_payments", "shop_payments"),
        _group_count(orders_without_customer(o, c), "orders_without_customer", "shop_orders"),
        _group_count(orders_without_product(o, p), "orders_without_product", "shop_orders"),
        _group_count(payments_without_order(pay, o), "payments_without_order", "shop_payments"),
        _group_count(payments_before_order(pay, o), "payments_before_order", "shop_payments"),
    ]
    out = reduce(DataFrame.unionByName, [x.select("check_name", "checked_table", "findings") for x in parts])
    return out.select(
        F.col("check_name").cast(T.StringType()),
        F.col("checked_table").cast(T.StringType()),
        F.col("findings").cast(T.LongType()),
    )


# ------------------------------------------------------------ load-time rules


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def primary_key_violations(src: Sources) -> DataFrame:
    parts = []
    for spec, df in zip(schemas.TABLES, (src.customers, src.products, src.orders, src.payments)):
        v = key_violations(df.select(spec.key), spec.key)
        parts.append(
            v.select(
                F.lit(spec.source).alias("table_name"),
                F.col(spec.key).cast(T.LongType()).alias("key_value"),
                F.col("row_count").cast(T.LongType()),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def missing_parents(child: DataFrame, parent: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Non-NULL foreign key values naming no parent, with their row counts.

    Counting before the anti-join shrinks a hot key to one row, so the join
    sees each distinct value once however skewed the child is.
    """
    counts = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("row_count"))
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    return counts.join(keys, counts[fk] == keys["__parent_key"], "left_anti")


def foreign_key_violations(src: Sources) -> DataFrame:
    by_name = src.by_name()
    parts = []
    for spec in schemas.TABLES:
        for fk, parent_name in spec.foreign_keys:
            parent_spec = schemas.BY_NAME[parent_name]
            v = missing_parents(by_name[spec.name], by_name[parent_name], fk, parent_spec.key)
            parts.append(
                v.select(
                    F.lit(spec.source).alias("child_table"),
                    F.lit(fk).alias("fk_column"),
                    F.col(fk).cast(T.LongType()).alias("key_value"),
                    F.col("row_count").cast(T.LongType()),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def too_long(df: DataFrame, table: str, key: str, lengths: dict[str, int]) -> DataFrame:
    """One row per row and text column longer than its declared length.

    One scan per table: each row becomes an array of (column, length, limit)
    entries that is exploded and filtered, so no per-column rescans happen.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                text_length(F.col(col)).alias("length"),
                F.lit(limit).alias("max_length"),
            )
            for col, limit in lengths.items()
        ]
    )
    exploded = df.select(F.col(key).alias("row_key"), F.explode(entries).alias("e"))
    return exploded.filter(F.col("e.length") > F.col("e.max_length")).select(
        F.lit(table).alias("table_name"),
        F.col("row_key").cast(T.LongType()),
        F.col("e.column_name").alias("column_name"),
        F.col("e.length").cast(T.IntegerType()).alias("length"),
        F.col("e.max_length").cast(T.IntegerType()).alias("max_length"),
    )


def length_violations(src: Sources) -> DataFrame:
    by_name = src.by_name()
    parts = [too_long(by_name[s.name], s.source, s.key, s.lengths) for s in schemas.TABLES]
    return reduce(DataFrame.unionByName, parts)
