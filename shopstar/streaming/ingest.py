"""Continuous CSV feed ingestion, resumable after a stop.

Feed files land as raw lines ``(file_name, line_no, feed, line)``; each
landed Parquet file holds whole CSV files, and files land in binary
``file_name`` order. Every micro-batch is judged with the same rules as a
batch load (:func:`shopstar.operators.feeds.ingest`) and numbered from 1
within the batch; the per-feed numbering then continues from the highest
``row_id`` logged by earlier batches, read from a tiny counters log (one row
per feed per batch) and joined in as a broadcast table of one row per feed.

Outputs are :class:`~shopstar.streaming.sinks.BatchLog` tables under one
folder: ``lines`` (every data line with its verdict and text), ``rejects``
(the quarantine: file, line, reason, text), one typed table per feed with
its accepted rows, and ``counters``. The file source's checkpoint ensures a
landed file is read in exactly one batch, and a replayed batch rewrites the
same rows, which readers drop; so ids have no gaps or repeats across
restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.operators import feeds
from shopstar.streaming.sinks import BATCH_ID, BatchLog, read_stream, run_available

JUDGED_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [f for f in JUDGED_SCHEMA.fields if f.name not in ("accepted",)]
)
COUNTERS_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("last_row_id", T.LongType())]
)


@dataclass
class FeedIngest:
    """The logs of one continuous ingestion, all under ``root``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        base = self.root.rstrip("/")
        self.lines = BatchLog(self.spark, f"{base}/lines", JUDGED_SCHEMA)
        self.rejects = BatchLog(self.spark, f"{base}/rejects", REJECTS_SCHEMA)
        self.counters = BatchLog(self.spark, f"{base}/counters", COUNTERS_SCHEMA)
        self.tables = {t.name: BatchLog(self.spark, f"{base}/{t.source}", t.schema) for t in schemas.TABLES}
        self.checkpoint = f"{base}/_checkpoint"

    def create(self) -> FeedIngest:
        for log in (self.lines, self.rejects, self.counters, *self.tables.values()):
            log.create()
        return self

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Judge, number and store one micro-batch of landed lines."""
        judged = feeds.ingest(batch)
        offsets = self.counters.read(before=batch_id).groupBy("feed").agg(F.max("last_row_id").alias("__offset"))
        numbered = judged.join(F.broadcast(offsets), "feed", "left").withColumn(
            feeds.ROW_ID, F.col(feeds.ROW_ID) + F.coalesce(F.col("__offset"), F.lit(0))
        )
        self.lines.append(numbered, batch_id)
        # Everything else derives from the stored lines of this batch, so the
        # judging is not recomputed and the lineage stops at the log.
        stored = self.lines.read_batch(batch_id)
        self.rejects.append(stored.filter(~F.col("accepted")), batch_id)
        with_fields = feeds.with_fields(stored)
        for spec in schemas.TABLES:
            self.tables[spec.name].append(feeds.typed_rows(with_fields, spec), batch_id)
        counts = stored.groupBy("feed").agg(F.max(feeds.ROW_ID).alias("last_row_id"))
        self.counters.append(counts, batch_id)

    def run(self, landing: str, files_per_batch: int | None = None) -> None:
        """Ingest everything landed at ``landing`` since the last run."""
        stream = read_stream(self.spark, landing, schemas.FEED_LINES_SCHEMA, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self.process_batch), self.checkpoint)

    def verdicts(self) -> DataFrame:
        """Every ingested data line: feed, file_name, line_no, row_id,
        accepted, reason."""
        return self.lines.read().select("feed", "file_name", "line_no", "row_id", "accepted", "reason")

    def table(self, feed: str) -> DataFrame:
        """The typed source rows accepted so far for one feed."""
        return self.tables[feed].read().drop(BATCH_ID)
