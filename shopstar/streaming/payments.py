"""Streaming payment jobs: quality checks with routing, de-duplication and
running totals per method.

* :class:`PaymentChecks` flags each arriving payment (missing fields,
  non-positive amount, dated after the as-of day, re-sent copy) and routes
  good rows and bad rows to two sinks. The first three flags are column
  expressions. ``is_repeat`` marks all but one of the identical rows that
  ever arrived, and is worked out per micro-batch in the JVM: every row
  carries a stable id (its file and row index), one aggregate per distinct
  value picks the smallest id as the batch's first copy, and a replay-safe
  log of the values seen in earlier batches says whether that first copy had
  arrived before. Identical rows share their date, so the log is split by
  payment year and a batch reads only the years that it holds. The aggregate
  combines map-side, so a value with millions of copies reaches the shuffle as
  one row per task, and the join back to the rows meets each value once on the
  build side.
* :func:`dedup_payments` is Spark's own streaming ``dropDuplicates`` on
  ``payment_id``: the state store remembers every id seen, so a copy is
  dropped however late it arrives, and the file sink's commit log makes the
  output exactly-once across restarts.
* :func:`method_totals` is a streaming aggregation (partial aggregation
  before the state shuffle, so a hot method costs no more than a cold one)
  whose updated rows go to a :class:`~shopstar.streaming.sinks.BatchLog`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.operators import cleaning
from shopstar.streaming.sinks import BatchLog, read_sink, read_stream, run_available, run_to_sink, run_update_log

PAYMENT_COLUMNS = ["payment_id", "order_id", "payment_date", "amount", "method"]
FLAGS = ["has_null", "non_positive", "future_dated", "is_repeat"]
ROW_ID = ["__file", "__row"]

CHECKED_SCHEMA = T.StructType(
    [*schemas.PAYMENTS.schema.fields, *[T.StructField(f, T.BooleanType()) for f in FLAGS]]
)
_LOGGED_SCHEMA = T.StructType(
    [*CHECKED_SCHEMA.fields, T.StructField("__file", T.StringType()), T.StructField("__row", T.LongType())]
)
YEAR = "year"
_SEEN_SCHEMA = T.StructType([*schemas.PAYMENTS.schema.fields, T.StructField(YEAR, T.StringType())])


def with_row_id(stream: DataFrame) -> DataFrame:
    """The payment columns with a stable id per input row: its file and its
    index within the file, the same on every recomputation and replay."""
    return stream.select(
        *PAYMENT_COLUMNS,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )


def payment_flags(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """The three flags that need no memory of earlier rows (other columns kept)."""
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PAYMENT_COLUMNS[1:]])
    return payments.select(
        "*",
        has_null.alias("has_null"),
        F.coalesce(F.col("amount") <= 0, F.lit(False)).alias("non_positive"),
        F.coalesce(F.col("payment_date") > F.lit(as_of), F.lit(False)).alias("future_dated"),
    )


def _same_value(left: DataFrame, right: DataFrame, prefix: str):
    """Null-safe equality of all payment columns, ``right``'s prefixed."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[prefix + c]) for c in PAYMENT_COLUMNS])


def mark_repeats(flagged: DataFrame, seen_before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``is_repeat`` to one batch of flagged rows with ids, given the
    distinct values of earlier batches. Returns the marked rows and the values
    first seen in this batch."""
    firsts = flagged.groupBy(*PAYMENT_COLUMNS).agg(F.min(F.struct(*ROW_ID)).alias("__first"))
    seen = seen_before.select(*[F.col(c).alias("__s_" + c) for c in PAYMENT_COLUMNS]).withColumn("__seen", F.lit(True))
    firsts = firsts.join(seen, _same_value(firsts, seen, "__s_"), "left").select(
        *[F.col(c).alias("__k_" + c) for c in PAYMENT_COLUMNS],
        "__first",
        F.coalesce(F.col("__seen"), F.lit(False)).alias("__seen"),
    )
    marked = flagged.join(firsts, _same_value(flagged, firsts, "__k_"), "inner").select(
        *PAYMENT_COLUMNS,
        "has_null",
        "non_positive",
        "future_dated",
        (F.col("__seen") | (F.struct(*ROW_ID) != F.col("__first"))).alias("is_repeat"),
        *ROW_ID,
    )
    new_values = firsts.filter(~F.col("__seen")).select(*[F.col("__k_" + c).alias(c) for c in PAYMENT_COLUMNS])
    return marked, new_values


def payment_year() -> F.Column:
    return F.coalesce(F.date_format("payment_date", "yyyy"), F.lit("none"))


def is_bad() -> F.Column:
    return F.col("has_null") | F.col("non_positive") | F.col("future_dated") | F.col("is_repeat")


def dedup_payments(payments: DataFrame) -> DataFrame:
    """Each payment_id once: later copies are dropped."""
    return payments.dropDuplicates(["payment_id"])


METHOD_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(20, 2)),
    ]
)


def method_totals(payments: DataFrame) -> DataFrame:
    """Rows and amount per cleaned method (NULL is a method of its own);
    every row counts, copies included."""
    clean = cleaning.clean_payments(payments)
    return clean.groupBy("method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(T.DecimalType(20, 2)).alias("total_amount"),
    )


# ------------------------------------------------------------ runnable streams


@dataclass
class PaymentChecks:
    """Checks payment micro-batches into a good sink and a quarantine sink
    under ``out``. Both sinks and the log of seen values are
    :class:`BatchLog` tables, so a replayed batch is read once."""

    spark: SparkSession
    out: str
    as_of: dt.date

    def __post_init__(self) -> None:
        base = self.out.rstrip("/")
        self.good = BatchLog(self.spark, f"{base}/good", _LOGGED_SCHEMA).create()
        self.quarantine = BatchLog(self.spark, f"{base}/quarantine", _LOGGED_SCHEMA).create()
        self.seen = BatchLog(self.spark, f"{base}/seen", _SEEN_SCHEMA, split_by=(YEAR,)).create()

    def seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The values of earlier batches in the payment years of ``batch``."""
        years = [r[YEAR] for r in batch.select(payment_year().alias(YEAR)).distinct().collect()]
        return self.seen.read(before=batch_id).filter(F.col(YEAR).isin(years)).drop("batch_id", YEAR)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        flagged = payment_flags(batch, self.as_of)
        marked, new_values = mark_repeats(flagged, self.seen_before(batch, batch_id))
        marked = marked.persist()
        self.good.append(marked.filter(~is_bad()), batch_id)
        self.quarantine.append(marked.filter(is_bad()), batch_id)
        marked.unpersist()
        self.seen.append(new_values.withColumn(YEAR, payment_year()), batch_id)

    def checked(self) -> DataFrame:
        """Every checked row so far, good and bad."""
        rows = self.good.read().unionByName(self.quarantine.read())
        return rows.select(*[f.name for f in CHECKED_SCHEMA.fields])


def run_payment_checks(spark: SparkSession, source: str, out: str, as_of: dt.date) -> DataFrame:
    """Check payments landed at ``source``: good rows to ``out/good``, bad
    rows to ``out/quarantine``. Returns all checked rows so far."""
    checks = PaymentChecks(spark, out, as_of)
    stream = with_row_id(read_stream(spark, source, schemas.PAYMENTS.schema))
    run_available(stream.writeStream.foreachBatch(checks.process), f"{out.rstrip('/')}/_checkpoint")
    return checks.checked()


def run_dedup_payments(spark: SparkSession, source: str, out: str) -> DataFrame:
    """De-duplicate payments landed at ``source`` into ``out/payments``."""
    base = out.rstrip("/")
    run_to_sink(dedup_payments(read_stream(spark, source, schemas.PAYMENTS.schema)), f"{base}/payments",
                f"{base}/_checkpoint")
    return read_sink(spark, f"{base}/payments", schemas.PAYMENTS.schema)


def run_method_totals(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running totals per method of payments landed at ``source``."""
    base = out.rstrip("/")
    log = BatchLog(spark, f"{base}/totals", METHOD_TOTALS_SCHEMA)
    run_update_log(method_totals(read_stream(spark, source, schemas.PAYMENTS.schema)), log, f"{base}/_checkpoint")
    return log.latest_per_key(["method"])
