"""Units of each product to expect in a month, from the months before it.

Orders for a product are few in most months, and now and then a bulk order
outweighs a year of usual ones. The number that is wrong by the least on average
is then the middle of the past months and not their mean. How many months to
look back on, whether to follow the season, and whether to lean towards the
mean after all is decided by trying every choice on the latest months whose
units are known.
"""

from __future__ import annotations

import datetime as dt
from itertools import product as every

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.sources.store import cut_lineage

LOOK_BACK = (12, 18, 24)
#: Months to look back on, how much of the mean to take in, and whether to follow the season.
CHOICES = tuple(every(LOOK_BACK, (0.0, 0.25, 0.5, 1.0), (False, True)))
#: Latest known months on which the choices are tried.
TRIALS = 6
HISTORY = 24 + TRIALS


def monthly_units(orders: DataFrame, month: dt.date) -> DataFrame:
    """``product_id`` and ``units`` ordered in each of the HISTORY months before ``month``, the latest first."""
    ago = F.months_between(F.lit(month), F.trunc("order_date", "month")).cast("int")
    before = orders.where(F.col("order_date") < F.lit(month)).select("product_id", ago.alias("ago"), "quantity")
    sums = before.where((F.col("ago") <= HISTORY) & F.col("product_id").isNotNull()).groupBy("product_id", "ago").agg(F.sum("quantity").alias("units"))
    by_month = F.map_from_entries(F.collect_list(F.struct("ago", "units")))
    filled = F.transform(F.sequence(F.lit(1), F.lit(HISTORY)), lambda i: F.coalesce(F.col("by_month")[i], F.lit(0)))
    return sums.groupBy("product_id").agg(by_month.alias("by_month")).select("product_id", filled.alias("units"))


def _levels(units: DataFrame, seasons: list[float]) -> DataFrame:
    """What was known before the wanted month (``back`` 0) and before each trial month (``back`` months earlier).

    ``middle_n`` and ``mean_n`` are those of the last n months, ``actual`` the month's units.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(TRIALS))).alias("back")
    rows = units.select("product_id", "units", back)
    levels = []
    for months in LOOK_BACK:
        past = F.slice("units", F.col("back") + 1, months)
        ordered = F.array_sort(past)
        levels.append(((F.get(ordered, F.lit((months - 1) // 2)) + F.get(ordered, F.lit(months // 2))) / 2).alias(f"middle_{months}"))
        levels.append((F.aggregate(past, F.lit(0).cast("long"), lambda total, x: total + x) / months).alias(f"mean_{months}"))
    season = F.get(F.array(*map(F.lit, seasons)), F.col("back")).alias("season")
    return rows.select("product_id", "back", F.get("units", F.col("back") - 1).alias("actual"), season, *levels)


def _expected(months: int, lean: float, seasonal: bool) -> Column:
    level = (1 - lean) * F.col(f"middle_{months}") + lean * F.col(f"mean_{months}")
    return level * F.col("season") if seasonal else level


def _seasons(units: DataFrame) -> list[float]:
    """For the wanted month and each trial month: how many products sold a year earlier, against that year's average."""
    sold = [F.sum((F.col("units")[i] > 0).cast("long")).alias(f"m{i}") for i in range(HISTORY)]
    row = units.agg(*sold).first()
    counts = [row[f"m{i}"] or 0 for i in range(HISTORY)]
    # The same month a year before place k - 1 is place k + 11; its year begins at k.
    years = [(counts[k + 11], sum(counts[k : k + 12]) / 12) for k in range(TRIALS + 1)]
    return [same / average if average else 1.0 for same, average in years]


def demand_forecast(orders: DataFrame, products: DataFrame, month: dt.date) -> DataFrame:
    """``product_id`` and ``forecast_units`` in ``month`` for every product; one never ordered before gets 0.

    ``month`` is the first day of a month. Orders in it, after it or without a
    date have no influence.
    """
    if month.day != 1:
        raise ValueError(f"{month} is not the first day of a month")
    units = cut_lineage(monthly_units(orders, month), "monthly_units")
    levels = _levels(units, _seasons(units))
    missed = [F.sum(F.abs(_expected(*choice) - F.col("actual"))).alias(str(nth)) for nth, choice in enumerate(CHOICES)]
    total = levels.where("back > 0").agg(*missed).first()
    best = min(range(len(CHOICES)), key=lambda i: (round(total[i] or 0, 6), i))
    forecast = levels.where("back = 0").select("product_id", _expected(*CHOICES[best]).alias("expected"))
    return products.select("product_id").join(forecast, "product_id", "left").select(
        "product_id", F.coalesce("expected", F.lit(0.0)).cast("double").alias("forecast_units")
    )
