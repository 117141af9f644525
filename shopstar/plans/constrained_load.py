"""Load the typed source tables so that every declared rule holds.

Tables load parents first, so a rejected customer or product also rejects its
orders, and a rejected order its payments. Each row is judged once and stored
with its verdict; loaded rows and quarantined rows are read from there.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions.text import text_length
from shopstar.schemas import TableSpec
from shopstar.sources.store import SOURCE, STAGING, TableStore, cut_lineage
from shopstar.sources.tables import Sources

REASON = "reason"
ROW = "__row"


class RuleBroken(ValueError):
    """A strict load found a row that breaks a rule."""


class Load(NamedTuple):
    """The loaded tables and the rows set aside, by table name."""

    tables: dict[str, DataFrame]
    rejects: dict[str, DataFrame]

    def rejected(self) -> DataFrame:
        """One row per rejected row: table_name, row_key and reason."""
        parts = [
            self.rejects[s.name].select(F.lit(s.source).alias("table_name"), F.col(s.key).alias("row_key"), REASON)
            for s in schemas.TABLES
        ]
        return reduce(DataFrame.unionByName, parts)


def judge(rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the first ``reason`` that applies, null if they may load.

    'length': a text is over its limit. 'parent': a parent id names no loaded
    row. 'key': the key is null, or a row before has it. Joins carry keys only
    from the parents, and each is an outer join from the rows, so adaptive
    execution can split the rows of a parent or key that very many share.
    """
    reason = F.when(F.greatest(*[F.coalesce(text_length(F.col(c)) > n, F.lit(False)) for c, n in spec.lengths.items()], F.lit(False)), "length")
    judged = rows.withColumn(REASON, reason)
    for column, parent in spec.foreign_keys:
        known = loaded[parent].select(F.col(schemas.BY_NAME[parent].key).alias("__known"))
        orphan = F.col(column).isNotNull() & F.col("__known").isNull()
        judged = judged.join(known, F.col(column) == F.col("__known"), "left").withColumn(
            REASON, F.coalesce(REASON, F.when(orphan, "parent"))
        )
        judged = judged.drop("__known")
    # Rows are numbered in storage, as a number must stay with its row.
    numbered = cut_lineage(judged.withColumn(ROW, F.monotonically_increasing_id()), f"judged_{spec.name}")
    first = numbered.where(F.col(REASON).isNull()).groupBy(spec.key).agg(F.min(ROW).alias("__first"), F.count("*").alias("__n"))
    again = first.where((F.col("__n") > 1) | F.col(spec.key).isNull()).select(F.col(spec.key).alias("__key"), "__first")
    repeated = F.col(spec.key).isNull() | (F.col(ROW) != F.col("__first"))
    with_first = numbered.join(again, F.col(spec.key) == F.col("__key"), "left")
    return with_first.withColumn(REASON, F.coalesce(REASON, F.when(repeated, "key"))).select(*spec.columns, REASON)


def load(store: TableStore, src: Sources, strict: bool = False) -> Load:
    """Load the four tables into the source layer, and rejected rows whole into ``staging.<table>_set_aside``.

    A strict load raises :class:`RuleBroken` if any row is rejected, before it
    writes a table. A rerun gives the same tables.
    """
    judged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for spec in schemas.TABLES:
        judged[spec.name] = cut_lineage(judge(src.by_name()[spec.name], spec, loaded), f"verdicts_{spec.name}")
        loaded[spec.name] = judged[spec.name].where(F.col(REASON).isNull()).drop(REASON)
        if strict and (broken := judged[spec.name].where(F.col(REASON).isNotNull()).first()):
            raise RuleBroken(f"{spec.source}: {spec.key}={broken[spec.key]} rejected ({broken[REASON]})")
    tables = {s.name: store.write(loaded[s.name], SOURCE, s.source) for s in schemas.TABLES}
    rejects = {
        s.name: store.write(judged[s.name].where(F.col(REASON).isNotNull()), STAGING, f"{s.name}_set_aside") for s in schemas.TABLES
    }
    return Load(tables, rejects)
