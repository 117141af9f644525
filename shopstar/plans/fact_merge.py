"""Keep the order fact up to date by merging batches of new orders and
payments into it, instead of rebuilding it from all sources.

Each batch is merged by order_id. Every order the batch names, by an order row
or by a payment, has its fact rows replaced by rows built from the order and
all its clean payments received so far. A payment whose order has not arrived
yet waits and joins its order in the batch that brings it. After any sequence
of batches the fact is exactly ``fact_orders`` over everything received,
however the input was cut.

The tables are those of :mod:`shopstar.plans.feed_warehouse`: plain Parquet
with a partition per batch, read only once the whole batch is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopstar.plans.feed_warehouse import ORDERS_A_RANGE, FeedWarehouse


class FactMerge:
    """The merged fact stored under ``root``, with ``products`` (the fixed
    product dimension) for list prices."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, orders_a_range: int = ORDERS_A_RANGE) -> None:
        self.tables = FeedWarehouse(spark, root, orders_a_range)
        self.products = products

    def last_applied(self) -> int:
        """The number of the last whole batch, -1 before the first."""
        return len(self.tables.runs()) - 1

    def fact(self) -> DataFrame:
        """The merged fact after the last whole batch."""
        return self.tables.fact()

    def apply(self, batch: int, orders: DataFrame, payments: DataFrame) -> bool:
        """Merge one batch of source-shaped orders and payments. Returns False
        when ``batch`` was already merged; batches must come in order."""
        last = self.last_applied()
        if batch <= last:
            return False
        if batch != last + 1:
            raise ValueError(f"batch {batch} follows {last}; batches are merged in order")
        self.tables.merge(orders, payments, self.products if batch == 0 else None)
        return True

    def run(self, batches: Iterable[tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Merge ``(orders, payments)`` batches numbered from 0, skipping the
        ones already merged, and return the merged fact."""
        for number, (orders, payments) in enumerate(batches):
            self.apply(number, orders, payments)
        return self.fact()
