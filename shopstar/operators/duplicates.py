"""Customers registered twice and products listed twice, merged into one each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_keys(dim: DataFrame, key: str, same: list[str], texts: list[str]) -> DataFrame:
    """``old_key`` and ``kept_key`` of every row that is merged into another.

    Rows with equal ``same`` columns are duplicates, and the one with the
    smallest key is kept. A null in them matches nothing, nor does an empty
    text. The kept key comes from an aggregate that is combined in each task,
    so a value shared by very many rows is no trouble.
    """
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in same] + [F.col(c) != "" for c in texts])
    rows = dim.where(usable).select(F.col(key).alias("old_key"), *same)
    kept = rows.groupBy(*same).agg(F.min("old_key").alias("kept_key"), F.count("*").alias("n")).where("n > 1")
    return rows.join(kept, same).where("old_key <> kept_key").select("old_key", "kept_key")


def duplicate_customer_keys(customers: DataFrame) -> DataFrame:
    """Customers of one cleaned email."""
    return merged_keys(customers, "customer_id", ["email"], ["email"])


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Products of one cleaned title, cleaned category and price."""
    return merged_keys(products, "product_id", ["title", "category", "price"], ["title", "category"])


def without_merged(dim: DataFrame, key: str, merged: DataFrame) -> DataFrame:
    """The rows of ``dim`` that are kept."""
    return dim.join(merged, dim[key] == merged["old_key"], "left_anti")


def point_to_kept(fact: DataFrame, key: str, merged: DataFrame) -> DataFrame:
    """``fact`` with merged keys replaced by the kept ones; no row is lost or added."""
    kept = F.coalesce("kept_key", key).alias(key)
    joined = fact.join(merged, fact[key] == merged["old_key"], "left")
    return joined.select(*[kept if c == key else F.col(c) for c in fact.columns])
