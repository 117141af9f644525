"""Products bought by the same customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.store import cut_lineage

#: Customers with more different products than this are counted by blocks of products instead of by pairs.
MANY_PRODUCTS = 200
#: Counters a task holds at once.
COUNTERS = 8_000_000
RESULT = "product_id long, other_product_id long, customers long, position int"


def _best_partners(catalog: np.ndarray, size: int, n: int):
    """Adds up the pairs and shopping lists of one block of products after the other, and ranks each product's partners."""

    def ranked(block: int, counts: np.ndarray) -> Iterator[pd.DataFrame]:
        for row, product in enumerate(catalog[block * size : (block + 1) * size]):
            counts[row, block * size + row] = 0
            held = np.flatnonzero(counts[row])
            # The catalog ascends, so a stable sort leaves ties by product id.
            best = held[np.argsort(-counts[row, held], kind="stable")[:n]]
            if len(best):
                yield pd.DataFrame(
                    {
                        "product_id": product,
                        "other_product_id": catalog[best],
                        "customers": counts[row, best],
                        "position": np.arange(1, len(best) + 1),
                    }
                )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, counts = None, np.zeros((0, 0), np.int64)
        for batch in batches:
            for at, part in batch.groupby("block", sort=True):
                if at != block:
                    if block is not None:
                        yield from ranked(block, counts)
                    block, counts = at, np.zeros((size, len(catalog)), np.int64)
                pairs = part[part["places"].isna()]
                if len(pairs):
                    one, other = (pairs[c].to_numpy("int64") for c in ("place", "other"))
                    np.add.at(counts, (one - block * size, other), pairs["customers"].to_numpy("int64"))
                for places in part["places"].dropna():
                    own = places[places // size == block]
                    counts[np.ix_(own - block * size, places)] += 1
        if block is not None:
            yield from ranked(block, counts)

    return run


def product_recommendations(orders: DataFrame, customers: DataFrame, products: DataFrame, n: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """The ``n`` products that most customers of a product also ordered.

    ``customers`` counts who ordered both, on any dates; ties go by product id.

    Customers with up to ``many`` different products are counted by pairs in
    the JVM, combined in each task. The pairs of a customer with more, such as
    a shared guest account that ordered most of the catalog, would outnumber all
    others, so they are never written out: the customer's list of products goes
    to every block of products, where it is added to the block's counters. A
    task ranks a block's partners once all is added. The catalog's ids are
    sent to every task; it does not grow with orders.
    """
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")
    bought = cut_lineage(known.select("customer_id", "product_id").distinct(), "bought_products")
    catalog = np.sort(np.array([r[0] for r in bought.select("product_id").distinct().collect()], np.int64))
    size = max(1, COUNTERS // max(len(catalog), 1))
    # Products by their place in the catalog, which needs few bytes.
    places = bought.sparkSession.createDataFrame([(int(p), k) for k, p in enumerate(catalog)], "product_id long, place long")
    bought = bought.join(places, "product_id").select("customer_id", "place")
    busy = bought.groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > many).select("customer_id")

    usual = bought.join(busy, "customer_id", "left_anti")
    both = usual.join(usual.withColumnRenamed("place", "other"), "customer_id").where("place < other")
    pairs = both.groupBy("place", "other").agg(F.count("*").alias("customers"))
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("place"), F.col("place").alias("other"), "customers"))
    pairs = pairs.withColumn("block", F.floor(F.col("place") / size))

    whole = bought.join(busy, "customer_id", "left_semi").groupBy("customer_id").agg(F.collect_list("place").alias("places"))
    last = max(len(catalog) - 1, 0) // size
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    work = pairs.unionByName(whole.select("places", everywhere.alias("block")), allowMissingColumns=True)
    dealt = work.repartition("block").sortWithinPartitions("block")
    return dealt.mapInPandas(_best_partners(catalog, size, n), RESULT)
