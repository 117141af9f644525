"""Publishing the business reports as tables over one stored warehouse.

Readers get finished tables, all from the same build: later changes to the
source tables reach the reports with the next build only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shopstar.operators import analytics
from shopstar.sources.store import REPORTS, TableStore
from shopstar.sources.tables import Sources

#: Reports written at the same time, so that small ones fill the gaps of large ones.
WRITERS = 4


@dataclass
class Warehouse:
    """The star schema, two dimensions and the fact, with the fact's totals
    per customer and per product that most reports start from."""

    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    customer_totals: DataFrame
    product_totals: DataFrame


OVER_WAREHOUSE = {
    "category_revenue": lambda w: analytics.category_revenue(w.product_totals, w.products),
    "top_customers": lambda w: analytics.top_customers(w.customer_totals, w.customers),
    "monthly_trend": lambda w: analytics.monthly_trend(w.fact),
    "return_rates": lambda w: analytics.return_rates(w.product_totals, w.products),
    "signup_cohorts": lambda w: analytics.signup_cohorts(w.customers, w.customer_totals),
    "payment_methods": lambda w: analytics.payment_methods(w.fact),
    "order_value_stats": lambda w: analytics.order_value_stats(w.fact),
    "best_sellers": lambda w: analytics.best_sellers(w.product_totals, w.products),
    "customer_spending": lambda w: analytics.customer_spending(w.customers, w.customer_totals),
    "unpaid_completed_orders": lambda w: analytics.unpaid_completed_orders(w.fact),
    "repeat_purchase_rate": lambda w: analytics.repeat_purchase_rate(w.customer_totals),
    "city_distribution": lambda w: analytics.city_distribution(w.customers, w.customer_totals),
    "spend_segments": lambda w: analytics.spend_segments(w.customers, w.customer_totals),
    "days_to_first_order": lambda w: analytics.days_to_first_order(w.customers, w.customer_totals),
    "status_share": lambda w: analytics.status_share(w.product_totals, w.products),
}
OVER_SOURCES = {
    "order_gaps": lambda s: analytics.order_gaps(s.orders),
    "payment_trend": lambda s: analytics.payment_trend(s.payments),
    "retention": lambda s: analytics.retention(s.orders),
}


def publish(store: TableStore, warehouse: Warehouse, sources: Sources) -> dict[str, DataFrame]:
    """Write every report as a table of the reports namespace; the stored tables by name."""
    store.create_namespaces((REPORTS,))
    work = [(name, report, warehouse) for name, report in OVER_WAREHOUSE.items()]
    work += [(name, report, sources) for name, report in OVER_SOURCES.items()]

    def write(name, report, tables):
        return name, store.write(report(tables), REPORTS, name)

    with ThreadPoolExecutor(WRITERS) as pool:
        written = [pool.submit(inheritable_thread_target(store.spark)(write), *item) for item in work]
        return dict(w.result() for w in written)
