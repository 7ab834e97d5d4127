"""Removing old raw feed rows, but none that the current state still rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.schemas import SOURCE_CORPUS, SOURCE_NVD, SOURCE_OSV, SOURCE_OVERRIDES

RAW_TABLES = {
    SOURCE_CORPUS: "corpus_docs",
    SOURCE_OVERRIDES: "override_lines",
    SOURCE_NVD: "nvd_records",
    SOURCE_OSV: "osv_records",
}


def retained_rows(plan: AdvisoryPlan, days: int) -> dict[str, DataFrame]:
    """The rows to keep of each raw table, by source, as of the plan's run.

    Rows fetched within ``days`` before the run stay, and so do those of later runs. Of
    older ones stay the corpus shards and the override file in force, and the latest
    record of each OSV id and CVE: one row each, also where it landed more than once.
    """
    run, tables = plan.single, plan.tables
    old = (F.col("run_no") <= run.run_no) & (F.col("started_at") < run.ts - F.make_dt_interval(days=F.lit(days)))
    expired = tables.fetch_log.where(old).select("fetch_id")
    needed = {
        SOURCE_CORPUS: tables.corpus_docs.join(plan.chosen(SOURCE_CORPUS), "fetch_id", "left_semi"),
        SOURCE_OVERRIDES: tables.override_lines.join(plan.chosen(SOURCE_OVERRIDES), "fetch_id", "left_semi"),
        SOURCE_NVD: plan.nvd_latest,
        SOURCE_OSV: plan.osv_latest,
    }
    kept = {}
    for source, name in RAW_TABLES.items():
        rows = getattr(tables, name)
        still_needed = needed[source].select(rows.columns).join(expired, "fetch_id", "left_semi")
        kept[source] = rows.join(expired, "fetch_id", "left_anti").unionByName(still_needed)
    return kept


def expire_landings(plan: AdvisoryPlan, folder: str, days: int = 90) -> DataFrame:
    """Write the rows to keep to ``folder`` and report landed and kept rows per fetch.

    The given tables stay as they are. With the run calendar and the fetch log, which are
    written along, ``folder`` holds all that the run and later ones need: runs applied to it
    give the same advisories, and expiring it again removes nothing more.
    """
    tables = plan.tables
    for name in ("feed_runs", "fetch_log"):
        tables.table(name).write.parquet(f"{folder}/{name}.parquet")
    counts = []
    for source, rows in retained_rows(plan, days).items():
        path = f"{folder}/{RAW_TABLES[source]}.parquet"
        rows.write.parquet(path)
        written = tables.spark.read.schema(rows.schema).parquet(path)
        landed = getattr(tables, RAW_TABLES[source]).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
        kept = written.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("kept_rows"))
        counts.append(landed.join(kept, "fetch_id", "left"))
    corpus, overrides, nvd, osv = counts
    fetched = tables.fetch_log.where(F.col("run_no") <= plan.single.run_no).select("fetch_id", "source", "run_no")
    return (
        corpus.unionByName(overrides).unionByName(nvd).unionByName(osv)
        .join(fetched, "fetch_id")
        .select("fetch_id", "source", "run_no", "landed_rows", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))
    )
