"""Advisories that stay the same over many runs are decided and dated once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vulnstate.operators import history as hist
from vulnstate.operators.enrich import enrich, enrich_once
from vulnstate.operators.staging import UNION_COLUMNS
from vulnstate.sources import corpus
from vulnstate.sources.landing import landed_for
from vulnstate.sources.tables import RunInfo

DAY = 86_400_000_000
RUNS = [RunInfo(n, f"run_{n:02d}", i * DAY) for i, n in enumerate([2, 3, 5, 8])]
DECIDING = ["advisory_id", "override_status", "override_reason", "fix_available", "fixed_version", "cvss_score", "is_rejected"]


@pytest.fixture(scope="module")
def observations(spark):
    def seen(runs, source, cve, package=None, **values):
        return [{"asof_run": n, "source_id": source, "cve_id": cve, "package_name": package, **values} for n in runs]

    rows = [
        *seen([2, 3, 5, 8], "corpus", "CVE-1", "a"),
        *seen([2, 8], "osv", "CVE-1", "b", fix_available=True, fixed_version="1.0", notes="summary"),
        *seen([3], "nvd", "CVE-1", rejection_status="none", cvss_score=7.5, notes="first text"),
        *seen([5], "nvd", "CVE-1", rejection_status="none", cvss_score=7.5, notes="second text"),
        *seen([8], "nvd", "CVE-1", rejection_status="rejected"),
        *seen([8], "overrides", "CVE-1", status="not_applicable", notes="not shipped"),
        *seen([2, 3], "corpus", "CVE-2", "a", fix_available=True, fixed_version="2.0"),
        *seen([5, 8], "corpus", "CVE-2", "a", fix_available=True, fixed_version="2.1"),
        *seen([3], "overrides", "CVE-2", "a", status="not_applicable", notes="unused code"),
    ]
    schema = ", ".join(["asof_run int", *[f"{name} {kind}" for name, kind in UNION_COLUMNS]])
    return spark.createDataFrame(rows, schema)


def test_signals_put_together_over_runs_equal_those_of_each_run(observations):
    once = enrich_once(observations)
    by_run = sorted(map(repr, once.select(F.explode("runs").alias("asof_run"), *DECIDING, "contributing_sources").collect()))
    assert by_run == sorted(map(repr, enrich(observations).select("asof_run", *DECIDING, "contributing_sources").collect()))
    assert once.count() < len(by_run)
    # A new text about a CVE decides nothing, so it starts nothing new.
    unchanged = once.where((F.col("advisory_id") == "a:CVE-1") & F.col("override_status").isNull() & (F.col("cvss_score") == 7.5))
    assert [sorted(r["runs"]) for r in unchanged.collect()] == [[3, 5]]


def test_stretches_of_runs_give_the_history_of_single_runs(spark):
    runs_of = {("a", "fixed"): [2, 3, 8], ("a", "unknown"): [5], ("b", "fixed"): [2, 5, 8], ("c", "fixed"): [3, 5], ("d", "fixed"): [8]}
    versioned = [c for c in hist.SNAPSHOT_COLUMNS if c not in ("advisory_id", "state", "run_id", "effective_from", "effective_to")]
    once = spark.createDataFrame([(*key, runs) for key, runs in runs_of.items()], "advisory_id string, state string, runs array<int>")
    once = once.select(
        "advisory_id",
        "state",
        *[F.lit(None).cast("string").alias(c) for c in versioned],
        landed_for(F.col("runs"), RUNS).alias("landed_for"),
    )
    stretches = hist.stretches(once, RUNS)
    assert stretches.count() == 7
    calendar = hist.run_calendar(spark, RUNS)
    single = once.select("*", F.inline("landed_for")).drop("landed_for")
    found = sorted(map(repr, hist.history_from_runs(stretches, calendar).collect()))
    assert found == sorted(map(repr, hist.history_from_runs(single, calendar).collect()))
    assert len(found) == 7


def test_corpus_rows_are_sent_without_their_ids(spark):
    flat = spark.createDataFrame([], "fetch_id long, shard_no int, fetched_at timestamp, pkg_pos int, package string, package_is_object boolean, package_value string, cve_pos int, cve_key string, cve_value string")
    chosen = spark.createDataFrame([], "asof_run int, fetch_id long")
    runs = spark.createDataFrame([], "asof_run int, run_id string")
    plan = corpus.land_corpus(None, chosen, runs, flat)._jdf.queryExecution().executedPlan().toString()
    assert "md5" in plan and "md5" not in plan[plan.rindex("Exchange hashpartitioning") :]
