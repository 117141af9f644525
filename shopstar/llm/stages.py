"""The steps of the corpus pipeline: ``stage(spark, docs, source_dir) -> DataFrame``.

All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import decontamination, jobs, line_dedup, near_duplicates, packing
from shopstar.llm.storage import join_measured, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``."""
    ids = stored(dropped.select(F.col("doc_id").alias("__dropped")).distinct(), "dropped_documents")
    return join_measured(docs, ids, docs["doc_id"] == ids["__dropped"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return _without(docs, jobs.classify_quality(spark, source_dir, docs).where(~F.col("kept")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes lines that many sources share, and documents that had nothing else."""
    left = line_dedup.remove_widespread(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.where(F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.link(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("class_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark question."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents into training sequences: a row per piece with its place."""
    return jobs.pack_documents(spark, source_dir, docs)
