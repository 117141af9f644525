"""Window functions over a global order without a single-task window.

``Window.orderBy(...)`` with no partition sends every row to one task, and
``Window.partitionBy(key)`` sends every row of a key to one task - fatal when
one key (a guest-checkout customer, a NULL date, a group of re-sent copies)
holds a third of the data. The helpers here compute the same results in
parallel:

1. The input is stored once, so that it is evaluated once and its row count is
   known. Every ``ROWS_PER_RANGE`` rows add a range, so a task's share stays
   the same however large the input grows.
2. ``repartitionByRange`` deals the stored rows out to the ranges, each range is
   sorted, and every row is stored with its range and its place in it, and with
   its neighbour if that is asked for, so that no later step sorts again.
3. What ranges need from each other - their last row or their row count - is one
   row per range, sent to all tasks.

Sort keys must order rows totally (add :func:`with_tiebreak` when identical
rows can repeat); then one huge group of otherwise equal keys is spread over
several ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources.store import cut_lineage

ROWS_PER_RANGE = 500_000
RANGE = "__range"
PLACE = "__place"
TIEBREAK = "__tiebreak"
#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place below.
PLACE_BITS = 33


@dataclass(frozen=True)
class Sort:
    """One sort key: a column, its direction and where NULLs go."""

    col: str
    descending: bool = False
    nulls_first: bool = True

    def column(self) -> Column:
        c = F.col(self.col)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def reversed(self) -> Sort:
        return Sort(self.col, not self.descending, not self.nulls_first)


def asc(col: str, nulls_first: bool = True) -> Sort:
    return Sort(col, False, nulls_first)


def desc(col: str, nulls_first: bool = True) -> Sort:
    return Sort(col, True, nulls_first)


def with_tiebreak(df: DataFrame) -> DataFrame:
    """A unique per-row number that orders otherwise identical rows. It is
    dropped once they are ordered."""
    return df.withColumn(TIEBREAK, F.monotonically_increasing_id())


def range_count(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_RANGE))


def in_ranges(
    df: DataFrame,
    sorts: Sequence[Sort],
    num_ranges: int | None = None,
    stored: bool = False,
    extend: Callable[[DataFrame], DataFrame] = lambda ordered: ordered,
) -> DataFrame:
    """``df`` stored in the order ``sorts``, each row with its ``RANGE``
    (numbered in order) and its ``PLACE`` in that range, from 0. ``extend`` may
    add columns to the ordered rows. ``stored`` tells that ``df`` only reads a
    stored table, which needn't be copied to be read twice."""
    rows = df if stored else cut_lineage(df, "unordered")
    order = [s.column() for s in sorts]
    ranged = rows.repartitionByRange(num_ranges or range_count(rows.count()), *order).sortWithinPartitions(*order)
    placed = cut_lineage(extend(ranged.drop(TIEBREAK)).withColumn(PLACE, F.monotonically_increasing_id()), "ordered")
    return placed.withColumn(RANGE, F.shiftright(PLACE, PLACE_BITS)).withColumn(
        PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    )


def _with_row_before(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Add struct ``name`` with ``cols`` of the row before in the same partition, NULL in its first row."""

    def extended(batches):
        last = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.StructArray.from_arrays([batch.column(c) for c in cols], names=list(cols))
                before = pa.concat_arrays([pa.nulls(1, rows.type) if last is None else last, rows[:-1]])
                yield pa.RecordBatch.from_arrays([*batch.columns, before], names=[*batch.schema.names, name])
                last = rows[-1:]

    before = T.StructField(name, T.StructType([df.schema[c] for c in cols]))
    return df.mapInArrow(extended, T.StructType([*df.schema.fields, before]))


def with_neighbour(
    df: DataFrame,
    sorts: Sequence[Sort],
    cols: Sequence[str],
    name: str,
    direction: str = "next",
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the next (or previous)
    row in the order ``partition_by`` (ascending, NULLs first) then
    ``sorts``; NULL where no such row exists within the same partition.
    Partition keys compare NULL-safely, so all NULL keys form one group."""
    if direction not in ("next", "previous"):
        raise ValueError(f"direction must be 'next' or 'previous', not {direction!r}")
    order = [asc(c) for c in partition_by] + list(sorts)
    if direction == "next":
        # The next row is the one before in reverse order.
        order = [s.reversed() for s in order]
    payload = [*partition_by, *cols]
    ordered = in_ranges(df, order, num_ranges, stored, lambda rows: _with_row_before(rows, payload, "__within"))
    edges = ordered.groupBy(RANGE).agg(F.max_by(F.struct(*payload), F.col(PLACE)).alias("__edge"))
    across = edges.select(RANGE, F.lag("__edge").over(Window.orderBy(RANGE)).alias("__across"))
    found = F.coalesce("__within", "__across")
    same_group = F.lit(True)
    for c in partition_by:
        same_group = same_group & found[c].eqNullSafe(F.col(c))
    kept = [c for c in df.columns if c != TIEBREAK]
    return ordered.join(F.broadcast(across), RANGE).select(*kept, F.when(same_group, found).alias(name))


def with_position(
    df: DataFrame,
    sorts: Sequence[Sort],
    name: str,
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based row number in the order ``sorts`` within
    each ``partition_by`` group (the whole frame when empty), and optionally
    ``total_name``, the group's row count."""
    ordered = in_ranges(df, [asc(c) for c in partition_by] + list(sorts), num_ranges)
    sizes = ordered.groupBy(RANGE).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        RANGE,
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    numbered = ordered.join(F.broadcast(offsets), RANGE).withColumn("__number", F.col("__offset") + F.col(PLACE) + 1)
    position = F.col("__number")
    if partition_by:
        groups = numbered.groupBy(*[F.col(c).alias(f"__of_{c}") for c in partition_by]).agg(
            F.min("__number").alias("__first"), F.count(F.lit(1)).alias("__total")
        )
        same_group = F.lit(True)
        for c in partition_by:
            same_group = same_group & F.col(c).eqNullSafe(F.col(f"__of_{c}"))
        numbered = numbered.drop("__total").join(groups, same_group)
        position = position - F.col("__first") + 1
    extra = [F.col("__total").alias(total_name)] if total_name else []
    return numbered.select(*[c for c in df.columns if c != TIEBREAK], position.alias(name), *extra)


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` group of the row at 1-based ``position`` among
    ``total`` rows: with ``q, r = divmod(total, buckets)`` the first ``r``
    groups take ``q + 1`` rows and the rest ``q``."""
    q = F.call_function("div", total, F.lit(buckets))
    r = F.pmod(total, F.lit(buckets))
    big = r * (q + 1)
    first_part = F.call_function("div", position - 1, q + 1) + 1
    second_part = r + F.call_function("div", position - big - 1, F.nullif(q, F.lit(0))) + 1
    return F.when(position <= big, first_part).otherwise(second_part).cast("int")
