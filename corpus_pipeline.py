"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written as Parquet
and read again as the next stage's documents. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnstate.llm import decontaminate, line_dedup, packing, quality_cascade, simhash
from vulnstate.llm.staging import limit_batches, stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_cascade.keep_good_documents(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without words go."""
    limit_batches(spark)
    cut = line_dedup.remove_repeated_passages(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^ \t-\r]")
    return cut.where(~F.coalesce(emptied, F.lit(False))).drop("lines_removed")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    limit_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    limit_batches(spark)
    return decontaminate.remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    limit_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
