"""Places of rows in a sorted table, without bringing the rows of a group together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage


def with_ranks(df: DataFrame, group: str, order: Sequence[str], rank: str, size: str) -> DataFrame:
    """``df`` with each row's place (from 0) within its group by ``order``, and the group's row count.

    Rows are sorted by range partitions, so that a group of any size is spread over tasks,
    and numbered within each; one count per partition and group turns these numbers into
    places. ``group`` must not be NULL, and no column may begin with ``_rank``.
    """
    by = [group, *order]
    ordered = stage(
        df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_rank_place", F.monotonically_increasing_id()), "ranked"
    )
    part = F.shiftrightunsigned("_rank_place", 33)
    runs = ordered.groupBy(part.alias("_rank_part"), F.col(group).alias("_rank_group")).agg(
        F.min("_rank_place").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_n")
    )
    of_group = Window.partitionBy("_rank_group")
    runs = runs.withColumns(
        {
            "_rank_before": F.sum("_rank_n").over(of_group.orderBy("_rank_part")) - F.col("_rank_n"),
            size: F.sum("_rank_n").over(of_group),
        }
    )
    same_run = (part == F.col("_rank_part")) & (F.col(group) == F.col("_rank_group"))
    placed = ordered.join(runs, same_run).withColumn(rank, F.col("_rank_before") + F.col("_rank_place") - F.col("_rank_first"))
    return placed.select(*df.columns, rank, size)
