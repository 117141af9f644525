"""The heavy-hitter title sketch against exact totals computed by brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from shopstar import jobs

from comparing import data_dir

WEIGHTED = T.StructType([T.StructField("title", T.StringType()), T.StructField("quantity", T.IntegerType())])


def exact_totals(rows) -> Counter:
    totals: Counter = Counter()
    for title, quantity in rows:
        totals[title] += quantity
    return totals


def check_bounds(result, totals: Counter, n: int, tolerance: float, inclusion: float) -> None:
    """Each estimate within ``tolerance * U`` of the exact total; titles far
    above the exact n-th total present and titles far below it absent."""
    u = sum(totals.values())
    got = {r["title"]: r["approx_quantity"] for r in result}
    assert len(result) == min(n, len(totals))
    assert len(got) == len(result)
    for title, estimate in got.items():
        assert title in totals
        assert abs(estimate - totals[title]) <= tolerance * u + 1e-9
    q = sorted(totals.values(), reverse=True)[min(n, len(totals)) - 1]
    for title, total in totals.items():
        if total > q + inclusion * u:
            assert title in got, f"{title!r} ({total}) missing; n-th total {q}"
        if total < q - inclusion * u:
            assert title not in got, f"{title!r} ({total}) present; n-th total {q}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_titles_on_test_tables(spark, folder):
    root = data_dir(folder)
    w = jobs._wh(spark, root)
    weighted = w.fact.select("product_id", "quantity").join(w.products.select("product_id", "title"), "product_id")
    totals = exact_totals((r["title"], r["quantity"]) for r in weighted.collect())
    result = jobs.approx_top_titles(spark, root).collect()
    assert [f.name for f in jobs.approx_top_titles(spark, root).schema] == ["title", "approx_quantity"]
    check_bounds(result, totals, 10, 0.01, 0.02)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_city_distribution_against_exact(spark, folder):
    root = data_dir(folder)
    exact = {r["city"]: r for r in jobs.city_distribution(spark, root).collect()}
    approx = {r["city"]: r for r in jobs.approx_city_distribution(spark, root).collect()}
    assert set(approx) == set(exact)
    for city, row in approx.items():
        want = exact[city]
        assert row["total_orders"] == want["total_orders"]
        assert row["total_revenue"] == want["total_revenue"]
        assert abs(row["approx_customers"] - want["total_customers"]) <= 0.05 * want["total_customers"]
