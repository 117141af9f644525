"""From crawled documents to packed training sequences.

STAGES names the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.llm import stages
from shopstar.llm.storage import stored

STAGES = [
    ("quality classifier", stages.keep_good),
    ("line dedup", stages.remove_shared_lines),
    ("n-gram Jaccard join", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("best-fit packing", stages.pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each result stored as Parquet and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
