"""Every check, the warehouse and every report on the hand-sized made-up rows
of ``golden.py``, against values worked out by hand."""

from collections import Counter

import pytest

from shopstar import jobs

from golden import AS_OF, D, M, write_golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def first_column(df):
    return sorted(r[0] for r in df.collect())


def rows(df, columns=None):
    picked = df.select(*columns) if columns else df
    return Counter(tuple(r) for r in picked.collect())


@pytest.mark.parametrize(
    "name, ids",
    [
        ("null_customers", [3, 4]),
        ("null_orders", [6, 7, 8]),
        ("null_payments", [4, 5]),
        ("invalid_quantities", [3, 8]),
        ("invalid_prices", [4]),
        ("invalid_amounts", [3]),
        ("orders_without_customer", [6, 7]),
        ("orders_without_product", [6, 7, 8]),
        ("payments_without_order", [5]),
    ],
)
def test_row_checks(spark, root, name, ids):
    assert first_column(getattr(jobs, name)(spark, root)) == ids


@pytest.mark.parametrize("name, ids", [("future_orders", [6, 7]), ("future_payments", [4]), ("future_signups", [5])])
def test_future_checks(spark, root, name, ids):
    assert first_column(getattr(jobs, name)(spark, root, as_of=AS_OF)) == ids


@pytest.mark.parametrize(
    "name, want",
    [
        ("duplicate_emails", [(None, 2)]),
        ("duplicate_products", [("Lamp", "Home", M("10.00"), 2)]),
        ("duplicate_orders", [(9, 8, 1, D(2099, 1, 1), None, 2)]),
        ("duplicate_payments", [(1, D(2024, 1, 11), M("10.00"), "Card", 2)]),
        ("payments_before_order", [(3, D(2024, 1, 15), D(2024, 1, 14))]),
    ],
)
def test_grouped_checks(spark, root, name, want):
    assert rows(getattr(jobs, name)(spark, root)) == Counter(want)


def test_warehouse(spark, root):
    fact = jobs.fact_orders(spark, root)
    assert rows(fact, ["order_id", "revenue"]) == Counter(
        [(1, M("20.00")), (1, M("20.00")), (2, M("10.00")), (4, M("50.00")), (5, None), (6, None), (7, None)]
    )
    assert rows(jobs.row_counts(spark, root)) == Counter(
        [("dim_customers", 5), ("dim_products", 3), ("fact_orders", 7)]
    )
    assert rows(jobs.missing_payment_summary(spark, root)) == Counter([(False, 4), (True, 1), (None, 2)])


REPORTS = [
    ("category_revenue", None, [("home", M("100.00"), 4)]),
    ("top_customers", ["customer_id", "total_spent", "customer_rank"],
     [(3, None, 1), (1, M("50.00"), 2), (2, M("50.00"), 2)]),
    ("monthly_trend", None, [(D(2024, 1, 1), 3, M("90.00")), (D(2024, 2, 1), 1, None),
                             (D(2024, 4, 1), 1, M("10.00")), (D(2099, 1, 1), 2, None)]),
    ("return_rates", None, [("Lamp", 3, 1, M("33.33"))]),
    ("signup_cohorts", None, [(D(2024, 1, 1), 2, M("100.00"), M("50.00")), (D(2024, 2, 1), 1, M("0.00"), M("0.00")),
                              (D(2099, 1, 1), 1, M("0.00"), M("0.00")), (None, 1, M("0.00"), M("0.00"))]),
    ("payment_methods", None, [(None, 5, M("5.00")), ("card", 2, M("20.00"))]),
    ("order_value_stats", None, [(M("25.00"), M("10.00"), M("50.00"))]),
    ("best_sellers", None, [("Mug", 20, M("50.00")), ("Lamp", 5, M("50.00"))]),
    ("customer_spending", ["customer_id", "total_orders", "total_spent"],
     [(1, 3, M("50.00")), (2, 1, M("50.00")), (3, 1, None), (4, 0, None), (5, 0, None)]),
    ("customer_lifetime_payments",
     ["customer_id", "total_orders", "total_spent", "completed_spent", "completed_paid", "shortfall"],
     [(1, 2, M("30.00"), M("20.00"), M("20.00"), M("0.00")), (2, 1, M("50.00"), M("50.00"), None, M("50.00")),
      (3, 1, None, None, M("5.00"), M("-5.00")), (4, 0, None, None, None, M("0.00")),
      (5, 0, None, None, None, M("0.00"))]),
    ("unpaid_completed_orders", None, [(4, 2, "completed", None)]),
    ("order_gaps", None, [(1, D(2024, 7, 9), 91)]),
    ("payment_trend", ["payment_id", "next_payment_date", "next_payment_amount", "payment_difference"],
     [(1, D(2024, 1, 11), M("10.00"), M("0.00")), (2, D(2024, 1, 14), M("0.00"), M("-10.00")),
      (3, D(2099, 1, 1), M("5.00"), M("5.00")), (4, None, M("3.00"), M("-2.00")), (5, None, None, None)]),
    ("retention", None, [(4, 3, 1, M("75.00"))]),
    ("repeat_purchase_rate", None, [(4, 2, M("50.00"))]),
    ("city_distribution", None, [("Port-Au-Prince", 2, 4, M("100.00"), M("50.00")),
                                 ("Oslo", 2, 1, M("0.00"), M("0.00")), (None, 1, 0, M("0.00"), M("0.00"))]),
    ("spend_segments", ["customer_id", "total_spent", "spend_quartile"],
     [(1, M("50.00"), 1), (2, M("50.00"), 1), (3, M("0.00"), 2), (4, M("0.00"), 3), (5, M("0.00"), 4)]),
    ("days_to_first_order", ["customer_id", "signup_date", "first_order_date", "days_to_first_order"],
     [(1, D(2024, 1, 5), D(2024, 1, 10), 5), (3, D(2024, 2, 1), D(2024, 2, 1), 0),
      (2, D(2024, 1, 20), D(2024, 1, 15), -5)]),
    ("status_share", None, [("home", "completed", 3, M("75.00")), ("home", "returned", 1, M("25.00"))]),
    ("cleaning_drop_counts", None, [("customers", 5, 5, 0), ("products", 4, 3, 1), ("orders", 8, 6, 2), ("payments", 5, 4, 1)]),
    ("primary_key_violations", None, []),
    ("foreign_key_violations", None, [("shop_orders", "customer_id", 9, 2), ("shop_orders", "product_id", 8, 2),
                                      ("shop_payments", "order_id", 99, 1)]),
    ("length_violations", None, []),
    ("late_payments", None, [(None, 1, M("5.00"), 75 * 365 + 19 - 31)]),
    ("cohort_retention", None, [(D(2024, 1, 1), D(2024, 1, 1), 0, 2, 2, M("100.00")),
                                (D(2024, 1, 1), D(2024, 4, 1), 3, 2, 1, M("50.00")),
                                (D(2024, 2, 1), D(2024, 2, 1), 0, 1, 1, M("100.00"))]),
    ("customer_360", ["customer_id", "total_orders", "total_spent", "days_to_first_order", "spend_quartile", "is_repeat"],
     [(1, 3, M("50.00"), 5, 1, True), (2, 1, M("50.00"), -5, 1, False), (3, 1, M("0.00"), 0, 2, False),
      (4, 0, M("0.00"), None, 3, False), (5, 0, M("0.00"), None, 4, False)]),
]


@pytest.mark.parametrize("name, columns, want", REPORTS, ids=[r[0] for r in REPORTS])
def test_reports(spark, root, name, columns, want):
    assert rows(getattr(jobs, name)(spark, root), columns) == Counter(want)


def test_scorecard_counts_what_each_check_finds(spark, root):
    counts = {r["check_name"]: r["findings"] for r in jobs.quality_scorecard(spark, root, as_of=AS_OF).collect()}
    assert counts == {
        "null_customers": 2, "null_orders": 3, "null_payments": 2,
        "duplicate_emails": 1, "duplicate_products": 1, "duplicate_orders": 1, "duplicate_payments": 1,
        "invalid_quantities": 2, "invalid_prices": 1, "invalid_amounts": 1,
        "orders_without_customer": 2, "orders_without_product": 3, "payments_without_order": 1,
        "payments_before_order": 1, "future_orders": 2, "future_payments": 1, "future_signups": 1,
    }
