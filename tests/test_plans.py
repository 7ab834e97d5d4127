"""Physical plans stay JVM-side, partitioned and pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from vulnstate import jobs
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.plans.warehouse import RunInterrupted, Warehouse
from vulnstate.sources import corpus
from vulnstate.sources.tables import FeedTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]

PLANNED = [
    "land_corpus",
    "land_osv",
    "stage_overrides",
    "union_observations",
    "enrich_advisories",
    "decide_advisories",
    "primary_advisory",
    "packages_by_cve",
    "rejected_feed_records",
    "distro_rule_decisions",
    "trace_rules",
    "render_explanations",
    "staleness_score",
    "agreement_confidence",
    "changed_shards",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_no_cross_no_single_partition(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_top_one_per_cve_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.primary_advisory(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_examples_per_reason_limited_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.rejected_feed_records(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_nested_nvd_fields_are_pruned(spark, small_dir):
    text = plan_text(jobs.cvss_severity(spark, small_dir))
    nvd_scans = [line for line in text.split("\n") if "FileScan parquet" in line and "page_no" in line]
    assert nvd_scans and all("descriptions" not in line and "references" not in line for line in nvd_scans)


def test_rejects_parse_each_corpus_body_once(spark, small_dir):
    plan = AdvisoryPlan.through(FeedTables(spark, small_dir))
    docs, chosen = plan.tables.corpus_docs, plan.tables.fetch_log.selectExpr("run_no AS asof_run", "fetch_id")
    text = corpus.corpus_rejects(docs, docs, chosen, chosen)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Generate posexplode") == 2  # the packages of a body, and the CVEs of a package


class Planned(Exception):
    """Ends a back-fill whose plans are known."""


def test_back_fill_merges_each_feed_once(spark, small_dir, tmp_path):
    plans = {}

    class PlansOnly(Warehouse):
        def write(self, df, rel, fmt="parquet", lookup=None):
            return df

        def write_runs(self, df, rel, run_nos, fmt="parquet", lookup=None):
            plans[rel] = df._jdf.queryExecution().optimizedPlan().toString()
            if rel == "raw/osv":
                raise Planned

        def read_runs(self, rel, run_nos, schema=None, fmt="parquet"):
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("run_no", T.IntegerType())]))

    wh = PlansOnly(FeedTables(spark, small_dir), str(tmp_path))
    with pytest.raises(Planned):
        wh.backfill(wh.calendar())
    for source in ("nvd", "osv"):
        assert "Window" in plans[f"feed_state/{source}"] and "Window" not in plans[f"raw/{source}"]


def test_a_run_parses_its_corpus_bodies_once(spark, small_dir, tmp_path):
    plans = {}

    class PlansKept(Warehouse):
        def write(self, df, rel, fmt="parquet", lookup=None):
            plans[rel] = df._jdf.queryExecution().optimizedPlan().toString()
            return super().write(df, rel, fmt, lookup)

    wh = PlansKept(FeedTables(spark, small_dir), str(tmp_path))
    with pytest.raises(RunInterrupted):
        wh.apply_run(1, stop_after="landing")
    assert sum(text.count("Generate posexplode") for text in plans.values()) == 2  # packages, and their CVEs
    # Records that fail are looked for among the landed rows, which are not put together again.
    assert "Window" in plans["raw/corpus/run_no=1"] and "Window" not in plans["quarantine/run_no=1"]
