"""Stream plumbing: sources over stored tables, run-to-completion triggers and
replay-safe batch logs.

Sources. The file stream source reads a folder (or a glob). A table may be
one Parquet file or a folder of them, so :func:`stream_path` turns any path
into a glob that matches exactly that path; new files landing in a folder
are picked up as they arrive.

Batch logs. ``foreachBatch`` may run a micro-batch twice after a failure
(the sink wrote but the checkpoint did not record it). A :class:`BatchLog`
therefore appends each batch's rows into a ``batch_id=<n>/attempt=<id>``
partition, a fresh attempt id per write, and never rewrites or deletes
anything. A replay of batch ``n`` writes the same rows again (its input and
the state it starts from are fixed by the checkpoint), so readers keep one
attempt per batch: a small aggregate of the partition columns, one row per
batch, broadcast into a semi-join. No read shuffles the logged rows, and
identical rows within one batch stay as many as they were. Reading the log
``before`` a batch prunes to the earlier partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shopstar.session import new_run_id

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, file or folder: its last character
    as a one-character class."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The committed output of a file sink (its commit log decides which files
    count, so a replayed batch's files are read once)."""
    return spark.read.schema(schema).parquet(path)


def run_to_sink(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet file sink, processing what has arrived."""
    run_available(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def run_update_log(df: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Write a streaming aggregation's updated rows to ``log`` each batch."""
    log.create()
    run_available(df.writeStream.outputMode("update").foreachBatch(log.append), checkpoint)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything that has arrived, then stop. A later call resumes
    from the checkpoint and processes only what arrived since."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@dataclass
class BatchLog:
    """An append-only table of per-batch outputs, safe under batch replay."""

    spark: SparkSession
    path: str
    schema: T.StructType
    #: Columns of ``schema`` that split each batch into folders, for reads that filter on them.
    split_by: tuple[str, ...] = ()

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(
            [*self.schema.fields, T.StructField(BATCH_ID, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )

    def create(self) -> BatchLog:
        """Make the folder exist, so reads before the first batch see an
        empty table with the right columns."""
        empty = self.spark.createDataFrame([], self.full_schema)
        empty.write.mode("append").partitionBy(BATCH_ID, ATTEMPT, *self.split_by).parquet(self.path)
        self._commit(self.spark.createDataFrame([], self._commit_schema))
        return self

    def append(self, df: DataFrame, batch_id: int) -> None:
        attempt = new_run_id()
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        tagged = out.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).withColumn(ATTEMPT, F.lit(attempt))
        tagged.write.mode("append").partitionBy(BATCH_ID, ATTEMPT, *self.split_by).parquet(self.path)
        # Written last and in one file: an attempt counts only once all its rows are in place.
        self._commit(tagged.sparkSession.createDataFrame([(batch_id, attempt)], self._commit_schema))

    @property
    def _commit_schema(self) -> T.StructType:
        return T.StructType(self.full_schema.fields[-2:])

    def _commit(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}_commits")

    def _complete(self) -> DataFrame:
        """One complete attempt per logged batch: a row for each batch."""
        commits = self.spark.read.schema(self._commit_schema).parquet(f"{self.path}_commits")
        return commits.groupBy(BATCH_ID).agg(F.min(ATTEMPT).alias(ATTEMPT))

    def read(self, before: int | None = None) -> DataFrame:
        """All logged rows, one attempt per batch, optionally only those of
        batches before ``before``."""
        rows = self.spark.read.schema(self.full_schema).parquet(self.path)
        if before is not None:
            rows = rows.filter(F.col(BATCH_ID) < before)
        kept = rows.join(self._complete(), [BATCH_ID, ATTEMPT], "left_semi")
        return kept.select(*[f.name for f in self.schema.fields], BATCH_ID)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch (one attempt)."""
        rows = self.spark.read.schema(self.full_schema).parquet(self.path).filter(F.col(BATCH_ID) == batch_id)
        kept = rows.join(self._complete(), [BATCH_ID, ATTEMPT], "left_semi")
        return kept.select(*[f.name for f in self.schema.fields])

    def latest_per_key(self, keys: list[str]) -> DataFrame:
        """For update-mode logs, which hold one row per key per batch: each
        key's row from the last batch that updated it."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        last = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("__last")
        picked = self.read().groupBy(*keys).agg(last)
        return picked.select(*keys, *[F.col("__last")[v].alias(v) for v in values])
