"""Properties of the reports and the warehouse: each report's row order,
idempotent cleaning, and the size of the order fact."""

from collections import Counter

import pytest

from shopstar import jobs
from shopstar.operators import cleaning, warehouse
from shopstar.sources.tables import read_sources

from comparing import data_dir

ASC, DESC = False, True
FIRST, LAST = True, False

# Each ordered report with its sort keys: (column, descending, nulls first).
ORDERS = {
    "category_revenue": [("total_revenue", DESC, FIRST), ("category", ASC, LAST)],
    "return_rates": [("return_rate_percent", DESC, FIRST), ("title", ASC, LAST)],
    "best_sellers": [("total_quantity", DESC, FIRST), ("title", ASC, LAST)],
    "status_share": [("category", ASC, LAST), ("order_count", DESC, FIRST), ("status", ASC, LAST)],
    "monthly_trend": [("order_month", ASC, LAST)],
    "payment_methods": [("total_transactions", DESC, FIRST), ("method", ASC, LAST)],
    "status_revenue_by_month": [("order_month", ASC, LAST), ("status", ASC, LAST)],
    "late_payments": [("late_payments", DESC, LAST), ("method", ASC, LAST)],
    "customer_spending": [("total_orders", DESC, FIRST), ("customer_id", ASC, LAST)],
    "customer_lifetime_payments": [("shortfall", DESC, LAST), ("customer_id", ASC, LAST)],
    "signup_cohorts": [("signup_month", ASC, LAST)],
    "city_distribution": [("total_revenue", DESC, FIRST), ("city", ASC, LAST)],
    "spend_segments": [("total_spent", DESC, FIRST), ("customer_id", ASC, LAST)],
    "days_to_first_order": [("days_to_first_order", DESC, FIRST), ("customer_id", ASC, LAST)],
}


def compare(a, b, spec) -> int:
    """-1, 0 or 1 as row ``a`` sorts before, with or after row ``b``."""
    for col, descending, nulls_first in spec:
        x, y = a[col], b[col]
        if x is None or y is None:
            if x is None and y is None:
                continue
            return (-1 if x is None else 1) * (1 if nulls_first else -1)
        if x != y:
            lower = -1 if x < y else 1
            return -lower if descending else lower
    return 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_rows_come_in_order(spark, name, folder):
    rows = getattr(jobs, name)(spark, data_dir(folder)).collect()
    assert len(rows) > 1, f"{name} on {folder} has too few rows to show an order"
    for a, b in zip(rows, rows[1:]):
        assert compare(a, b, ORDERS[name]) <= 0, f"{name}: {a} before {b}"


@pytest.mark.parametrize(
    "table, clean",
    [
        ("customers", cleaning.clean_customers),
        ("products", cleaning.clean_products),
        ("orders", cleaning.clean_orders),
        ("payments", cleaning.clean_payments),
    ],
)
def test_cleaning_is_idempotent(spark, table, clean):
    raw = read_sources(spark, data_dir("odd")).by_name()[table]
    once = clean(raw)
    assert once.columns == raw.columns
    assert Counter(once.collect()) == Counter(clean(once).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_rows_are_one_per_payment_or_one_per_unpaid_order(spark, folder):
    src = read_sources(spark, data_dir(folder))
    orders = cleaning.clean_orders(src.orders)
    payments = cleaning.clean_payments(src.payments)
    fact = warehouse.fact_orders(orders, payments, cleaning.clean_products(src.products))
    per_order = Counter(r["order_id"] for r in payments.select("order_id").collect() if r["order_id"] is not None)
    want = sum(max(1, per_order[r["order_id"]]) if r["order_id"] is not None else 1 for r in orders.collect())
    assert fact.count() == want
