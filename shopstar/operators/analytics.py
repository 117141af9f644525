"""Business reports over the warehouse and, for three of them, the raw sources.

``fact`` is the order fact (grain order x payment), ``totals`` one of its
rollups, ``customers`` and ``products`` the dimensions. Averages and percentages use :func:`ratio`, which
rounds exactly and half away from zero.

Aggregate before joining. Reports per customer or per category don't take the
fact but its totals per customer_id (:func:`customer_rollup`) or per
(product_id, status) (:func:`product_rollup`), so that a run of many reports
computes each of the two once. The rollups are hash
aggregations with map-side partial aggregation, so a customer or product that
holds a third of all orders is combined inside each map task and reaches the
shuffle as one row per task. Joining a dimension then meets each key once:
no join partition is skewed, and since dimension keys are unique, the
distinct-customer counts the reports need become plain counts.

Global orders (ranks, ``ntile``, lead and lag) never run as a single-task
window over unreduced rows; see :mod:`shopstar.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.numeric import percent, ratio
from shopstar.operators import ordering

REVENUE_SUM = T.DecimalType(31, 2)

# ------------------------------------------------------------------- rollups


def customer_rollup(fact: DataFrame) -> DataFrame:
    """Per customer_id (NULL ids form one group): fact rows, revenue sum
    (NULL when all NULL) and earliest order date."""
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue_sum"),
        F.min("order_date").alias("first_order_date"),
    )


def product_rollup(fact: DataFrame) -> DataFrame:
    """Per (product_id, status): fact rows, units and revenue."""
    return fact.groupBy("product_id", "status").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue_sum"),
    )


def _with_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product rollup ``totals`` joined to its dimension row (inner: fact rows with
    no dimension product drop out)."""
    dims = products.select("product_id", "title", "category")
    return totals.join(dims, "product_id", "inner")


def _with_customers(customers: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    return customers.join(totals, "customer_id", how)


# --------------------------------------------------------------- per product


def category_revenue(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and fact rows per cleaned category, highest revenue first."""
    out = _with_products(totals, products).groupBy("category").agg(
        F.sum("revenue_sum").cast(REVENUE_SUM).alias("total_revenue"),
        F.sum("fact_rows").cast(T.LongType()).alias("total_orders"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def return_rates(totals: DataFrame, products: DataFrame, min_orders: int = 3) -> DataFrame:
    """Percent of fact rows with status 'returned' per title with at least
    ``min_orders`` rows; products sharing a title merge."""
    grouped = _with_products(totals, products).groupBy("title").agg(
        F.sum("fact_rows").cast(T.LongType()).alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("status") == "returned", F.col("fact_rows"))), F.lit(0))
        .cast(T.LongType())
        .alias("returned_orders"),
    )
    out = grouped.filter(F.col("total_orders") >= min_orders).withColumn(
        "return_rate_percent", percent(F.col("returned_orders"), F.col("total_orders"))
    )
    return out.orderBy(F.col("return_rate_percent").desc_nulls_first(), F.col("title").asc_nulls_last())


def best_sellers(totals: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most units ordered (ties broken by title,
    binary order, NULL last), with their revenue."""
    grouped = _with_products(totals, products).groupBy("title").agg(
        F.sum("quantity_sum").cast(T.LongType()).alias("total_quantity"),
        F.sum("revenue_sum").cast(REVENUE_SUM).alias("total_revenue"),
    )
    return grouped.orderBy(F.col("total_quantity").desc_nulls_first(), F.col("title").asc_nulls_last()).limit(n)


def status_share(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows per (category, status) and their percent of the category."""
    pairs = _with_products(totals, products).groupBy("category", "status").agg(
        F.sum("fact_rows").cast(T.LongType()).alias("order_count")
    )
    # One row per (category, status) pair: the window sees only the reduced pairs.
    cat_total = F.sum("order_count").over(Window.partitionBy("category"))
    out = pairs.withColumn("status_share_percent", percent(F.col("order_count"), cat_total))
    return out.orderBy(
        F.col("category").asc_nulls_last(), F.col("order_count").desc_nulls_first(), F.col("status").asc_nulls_last()
    )


# ------------------------------------------------------------ over the fact


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Fact rows and revenue per order month (first day, as a date)."""
    out = fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
    )
    return out.orderBy(F.col("order_month").asc_nulls_last())


def payment_methods(fact: DataFrame) -> DataFrame:
    """Fact rows and amount paid per cleaned method; unpaid orders fall under
    a NULL method."""
    out = fact.groupBy("method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(T.DecimalType(20, 2)).alias("total_amount"),
    )
    return out.orderBy(F.col("total_transactions").desc_nulls_first(), F.col("method").asc_nulls_last())


def late_payments(fact: DataFrame, days: int = 30) -> DataFrame:
    """Per cleaned method: fact rows whose payment is dated more than ``days``
    after the order date, their amount and the longest delay in days.
    Rows without a payment date or an order date are not late."""
    delay = F.datediff(F.col("payment_date"), F.col("order_date"))
    late = fact.select("method", "amount", delay.alias("days_late")).filter(F.col("days_late") > days)
    out = late.groupBy("method").agg(
        F.count(F.lit(1)).alias("late_payments"),
        F.sum("amount").cast(T.DecimalType(20, 2)).alias("late_amount"),
        F.max("days_late").alias("max_days_late"),
    )
    return out.orderBy(F.col("late_payments").desc(), F.col("method").asc_nulls_last())


def order_value_stats(fact: DataFrame) -> DataFrame:
    """Mean, smallest and largest non-NULL revenue; always one row."""
    return fact.agg(
        ratio(F.sum("revenue"), F.count("revenue")).alias("average_order_value"),
        F.min("revenue").alias("minimum_order"),
        F.max("revenue").alias("maximum_order"),
    )


def unpaid_completed_orders(fact: DataFrame) -> DataFrame:
    """Completed orders with no clean payment."""
    return fact.filter((F.col("status") == "completed") & F.col("amount").isNull()).select(
        "order_id", "customer_id", "status", "amount"
    )


def repeat_purchase_rate(totals: DataFrame) -> DataFrame:
    """Share of ordering customers with more than one fact row; NULL ids
    count as one customer. A one-order customer paying twice repeats."""
    return totals.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("fact_rows") > 1).alias("repeat_customers"),
    ).withColumn("repeat_purchase_rate_percent", percent(F.col("repeat_customers"), F.col("total_customers")))


# --------------------------------------------------------------- per customer


def top_customers(totals: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Customers whose spend ranks within the top ``n``; equal spends share a
    rank, and a NULL spend ranks before every number.

    The ``n`` highest rows hold every spend that ranks within ``n``, so only
    they are ranked in one task; all customers with one of these spends, however
    many tie, then find their rank by a join.
    """
    spend = _with_customers(customers.select("customer_id", "full_name"), totals, "inner").select(
        "customer_id", "full_name", F.col("revenue_sum").alias("total_spent")
    )
    highest_first = F.col("total_spent").desc_nulls_first()
    ranks = (
        spend.orderBy(highest_first)
        .limit(n)
        .select(
            F.col("total_spent").alias("spent"),
            F.rank().over(Window.orderBy(highest_first)).cast(T.LongType()).alias("customer_rank"),
        )
        .distinct()
    )
    # At most n rows.
    return spend.join(F.broadcast(ranks), F.col("total_spent").eqNullSafe(F.col("spent"))).drop("spent")


def customer_spending(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Fact rows and spend for every customer; a non-buyer has 0 rows and a
    NULL spend."""
    joined = _with_customers(customers.select("customer_id", "full_name"), totals, "left")
    out = joined.select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast(T.LongType()).alias("total_orders"),
        F.col("revenue_sum").alias("total_spent"),
    )
    return out.orderBy(F.col("total_orders").desc_nulls_first(), F.col("customer_id").asc_nulls_last())


def orders_with_payments(orders: DataFrame, payments: DataFrame, products: DataFrame, *keys: Column) -> DataFrame:
    """Clean orders next to what was paid for them, one row per order_id and
    ``keys``: order_rows, revenue (NULL when no row is priced) and paid (NULL
    when nothing was).

    The fact repeats an order's revenue for each of its payments; here an order
    counts once however it was paid, and a payment sent again as an exact copy
    counts once. Orders and payments are each combined per order before they
    meet, so no order_id is hot in the join.
    """
    prices = products.groupBy(F.col("product_id").alias("price_product_id")).agg(F.sum("price").alias("price"))
    priced = orders.join(prices, orders["product_id"] == prices["price_product_id"], "left")
    owed = priced.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum((F.col("quantity") * F.col("price")).cast(T.DecimalType(21, 2))).cast(REVENUE_SUM).alias("revenue"),
    )
    once = payments.select("payment_id", "order_id", "amount").distinct()
    paid = once.groupBy("order_id").agg(F.sum("amount").cast(REVENUE_SUM).alias("paid"))
    return owed.join(paid, "order_id", "left")


def status_revenue_by_month(orders: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month and cleaned status: orders, list-price revenue, amount
    paid and orders with no clean payment, to see how much revenue sits in
    orders that are pending, cancelled or returned."""
    month = F.trunc("order_date", "month").alias("order_month")
    out = orders_with_payments(orders, payments, products, month, F.col("status")).groupBy("order_month", "status").agg(
        F.sum("order_rows").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
        F.sum("paid").cast(REVENUE_SUM).alias("total_paid"),
        F.coalesce(F.sum(F.when(F.col("paid").isNull(), F.col("order_rows"))), F.lit(0)).alias("unpaid_orders"),
    )
    return out.orderBy(F.col("order_month").asc_nulls_last(), F.col("status").asc_nulls_last())


def customer_lifetime_payments(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """List-price spend of every customer, and what was paid for their
    completed orders, largest shortfall first.

    ``total_orders`` and ``total_spent`` cover every status. ``shortfall`` is
    ``completed_spent`` minus ``completed_paid``, NULLs as 0: money owed on
    completed orders, which payments for cancelled or pending ones don't hide.
    """
    completed = F.coalesce(F.col("status") == "completed", F.lit(False)).alias("completed")
    per_order = orders_with_payments(orders, payments, products, F.col("customer_id"), completed)
    spend = per_order.groupBy("customer_id").agg(
        F.sum("order_rows").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_SUM).alias("total_spent"),
        F.sum(F.when(F.col("completed"), F.col("revenue"))).cast(REVENUE_SUM).alias("completed_spent"),
        F.sum(F.when(F.col("completed"), F.col("paid"))).cast(REVENUE_SUM).alias("completed_paid"),
    )
    zero = F.lit(0).cast(REVENUE_SUM)
    out = customers.select("customer_id", "full_name").join(spend, "customer_id", "left").select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast(T.LongType()).alias("total_orders"),
        "total_spent",
        "completed_spent",
        "completed_paid",
        (F.coalesce(F.col("completed_spent"), zero) - F.coalesce(F.col("completed_paid"), zero))
        .cast(T.DecimalType(32, 2))
        .alias("shortfall"),
    )
    return out.orderBy(F.col("shortfall").desc(), F.col("customer_id").asc_nulls_last())


def signup_cohorts(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Customers, lifetime revenue (0 if none) and revenue per customer by
    signup month; non-buyers count."""
    joined = _with_customers(customers.select("customer_id", "signup_date"), totals, "left")
    grouped = joined.groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("revenue_sum"), F.lit(0)).cast(REVENUE_SUM).alias("total_revenue"),
    )
    out = grouped.withColumn("avg_revenue_per_customer", ratio(F.col("total_revenue"), F.col("customers")))
    return out.orderBy(F.col("signup_month").asc_nulls_last())


def city_distribution(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Customers, fact rows, revenue (0 if none) and revenue per customer by
    cleaned city; non-buyers count."""
    joined = _with_customers(customers.select("customer_id", "city"), totals, "left")
    grouped = joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast(T.LongType()).alias("total_orders"),
        F.coalesce(F.sum("revenue_sum"), F.lit(0)).cast(REVENUE_SUM).alias("total_revenue"),
    )
    out = grouped.withColumn("avg_revenue_per_customer", ratio(F.col("total_revenue"), F.col("total_customers")))
    return out.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("city").asc_nulls_last())


def approx_city_distribution(customers: DataFrame, totals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """City distribution with a HyperLogLog++ estimate of the distinct
    customers per city, which needs fixed memory per city and can be merged
    with later estimates. Fact rows and revenue stay exact."""
    joined = _with_customers(customers.select("customer_id", "city"), totals, "left")
    return joined.groupBy("city").agg(
        F.approx_count_distinct("customer_id", rsd).cast(T.DoubleType()).alias("approx_customers"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast(T.LongType()).alias("total_orders"),
        F.coalesce(F.sum("revenue_sum"), F.lit(0)).cast(REVENUE_SUM).alias("total_revenue"),
    )


def _spend_with_quartile(joined: DataFrame, buckets: int) -> DataFrame:
    """Add ``spend_quartile``: ``ntile(buckets)`` over total_spent descending,
    customer_id ascending, computed from distributed positions."""
    positioned = ordering.with_position(
        joined,
        [ordering.desc("total_spent", nulls_first=True), ordering.asc("customer_id", nulls_first=False)],
        "__position",
        total_name="__count",
    )
    return positioned.withColumn(
        "spend_quartile", ordering.ntile_from_position(F.col("__position"), F.col("__count"), buckets)
    ).drop("__position", "__count")


def spend_segments(customers: DataFrame, totals: DataFrame, buckets: int = 4) -> DataFrame:
    """All customers split into ``buckets`` near-equal groups by spend (0 if
    none); group 1 spends most, and earlier groups take the remainder."""
    joined = _with_customers(customers.select("customer_id", "full_name"), totals, "left").select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("revenue_sum"), F.lit(0)).cast(REVENUE_SUM).alias("total_spent"),
    )
    return _spend_with_quartile(joined, buckets).orderBy(
        F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc_nulls_last()
    )


def days_to_first_order(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Days from signup to the earliest fact row, for customers with fact rows."""
    joined = _with_customers(customers.select("customer_id", "full_name", "signup_date"), totals, "inner")
    out = joined.select(
        "customer_id",
        "full_name",
        "signup_date",
        "first_order_date",
        F.datediff("first_order_date", "signup_date").cast(T.IntegerType()).alias("days_to_first_order"),
    )
    return out.orderBy(F.col("days_to_first_order").desc_nulls_first(), F.col("customer_id").asc_nulls_last())


def customer_360(customers: DataFrame, totals: DataFrame, buckets: int = 4) -> DataFrame:
    """One profile row per customer: orders, spend, first order, days to
    first order, spend group and repeat flag."""
    joined = _with_customers(customers.select("customer_id", "full_name", "city", "signup_date"), totals, "left")
    base = joined.select(
        "customer_id",
        "full_name",
        "city",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast(T.LongType()).alias("total_orders"),
        F.coalesce(F.col("revenue_sum"), F.lit(0)).cast(REVENUE_SUM).alias("total_spent"),
        "first_order_date",
        F.datediff("first_order_date", "signup_date").cast(T.IntegerType()).alias("days_to_first_order"),
    )
    out = _spend_with_quartile(base, buckets)
    return out.withColumn("is_repeat", F.col("total_orders") > 1)


# ---------------------------------------------------------- over raw sources


def order_gaps(src_orders: DataFrame, days: int = 90) -> DataFrame:
    """Orders placed more than ``days`` after the same customer's previous
    order (uncleaned orders; NULL customer ids form one customer; NULL dates
    sort last and have no gap)."""
    rows = ordering.with_tiebreak(src_orders.select("customer_id", "order_date"))
    with_prev = ordering.with_neighbour(
        rows,
        [ordering.asc("order_date", nulls_first=False), ordering.asc("__tiebreak")],
        ["order_date"],
        "__prev",
        direction="previous",
        partition_by=["customer_id"],
        stored=True,
    )
    gaps = with_prev.select(
        "customer_id",
        "order_date",
        F.datediff(F.col("order_date"), F.col("__prev.order_date")).cast(T.IntegerType()).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > days)


def payment_trend(src_payments: DataFrame) -> DataFrame:
    """Each payment beside the next one in (payment_date NULLs last,
    payment_id) order across all payments, and the change in amount."""
    rows = ordering.with_tiebreak(src_payments)
    with_next = ordering.with_neighbour(
        rows,
        [
            ordering.asc("payment_date", nulls_first=False),
            ordering.asc("payment_id", nulls_first=False),
            ordering.asc("__tiebreak"),
        ],
        ["payment_date", "amount"],
        "__next",
        direction="next",
        stored=True,
    )
    return with_next.select(
        "payment_id",
        "order_id",
        "payment_date",
        "amount",
        F.col("__next.payment_date").alias("next_payment_date"),
        F.col("__next.amount").alias("next_payment_amount"),
        (F.col("__next.amount") - F.col("amount")).cast(T.DecimalType(11, 2)).alias("payment_difference"),
    )


def cohort_retention(customers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """How many of the customers won in a month order again in each later one.

    A customer belongs to the month of their first dated order. Months in which
    none of a cohort ordered have no row.

    More orders give more tasks, so that a task's share of the customers stays
    the same."""
    month = F.trunc("order_date", "month").alias("order_month")
    tasks = ordering.range_count(clean_orders.count())
    dated = clean_orders.where(F.col("order_date").isNotNull()).select("customer_id", month).distinct()
    active = dated.join(customers.select("customer_id"), "customer_id", "left_semi").repartition(tasks, "customer_id")
    # The window holds one customer's different months at a time.
    first = F.min("order_month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    months = active.select("order_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every customer of a cohort orders in its first month.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    sized = months.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
    return sized.select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).cast(T.DecimalType(5, 2)).alias("retention_percent"),
    )


def retention(src_orders: DataFrame) -> DataFrame:
    """Ordering customers (NULL ids count as one), those with two or more
    orders, those with one, and the retained share."""
    per = src_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    out = per.agg(
        F.count(F.lit(1)).alias("acquired_customers"),
        F.count_if(F.col("orders") >= 2).alias("retained_customers"),
        F.count_if(F.col("orders") == 1).alias("one_time_customers"),
    )
    return out.withColumn(
        "retention_rate_percent", percent(F.col("retained_customers"), F.col("acquired_customers"))
    )
