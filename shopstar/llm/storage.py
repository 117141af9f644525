"""Stored intermediate results and joins whose smaller side is measured first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.session import new_run_id, work_root

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    The stored copy is computed once however often it is read, and a lost
    executor rereads it instead of recomputing what came before.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}/run={new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    documents: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str
) -> DataFrame:
    """``function`` over batches of ``doc_id`` and ``text``; its result has ``doc_id`` and ``columns``.

    Ids go through Python as text, which keeps large ones exact beside nulls.
    """
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = rows.mapInPandas(function, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def join_measured(left: DataFrame, right: DataFrame, on: list[str] | Column, how: str = "inner") -> DataFrame:
    """Join with ``right`` sent to every task if it has at most BROADCAST_ROWS
    narrow rows; a larger ``right`` is shuffled with ``left``. ``right`` should
    be a stored table: its rows are counted here."""
    few = right.count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if few else right, on, how)
