"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vulnstate.session import shared_folder


def new_folder(df: DataFrame, label: str) -> str:
    """The path of a new folder under the shared one; nothing is created yet."""
    return f"{shared_folder(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    This cuts lineage: what follows reads files that outlive any executor, work that has
    side effects or costs much is done once, and plans see the true size of the table.
    """
    path = new_folder(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at once, or fewer if the session says so.

    Spark's default of 10,000 suits short rows; that many whole documents fill a worker's
    memory. The setting holds for the session and changes no result.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
