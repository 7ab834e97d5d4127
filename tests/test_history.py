"""Laws of the decision history built over the six runs of the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vulnstate import jobs
from vulnstate.operators.history import history_view, state_as_of, valid_at
from vulnstate.operators.transitions import transition_counts
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.plans.warehouse import RunInterrupted, RunOrderError, Warehouse
from vulnstate.schemas import HISTORY_COLUMNS, TRACKED_COLUMNS
from vulnstate.sources.tables import FeedTables

KEY = ["advisory_id", "effective_from"]


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return jobs.replay_run_history(spark, small_dir).cache()


@pytest.fixture(scope="module")
def calendar(spark, small_dir):
    return FeedTables(spark, small_dir).run_list()


def test_columns(history):
    assert history.columns == HISTORY_COLUMNS


def test_one_open_version_and_no_overlap(history):
    assert history.where("is_current").groupBy("advisory_id").count().where("count > 1").count() == 0
    a, b = history.alias("a"), history.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.advisory_id") == F.col("b.advisory_id"))
        & (F.col("a.effective_from") < F.col("b.effective_from"))
        & (F.col("a.effective_to").isNull() | (F.col("a.effective_to") > F.col("b.effective_from"))),
    )
    assert overlaps.count() == 0
    assert history.select("history_id").distinct().count() == history.count()


def test_each_run_is_recoverable(spark, small_dir, history, calendar):
    plan = AdvisoryPlan(FeedTables(spark, small_dir), calendar)
    current = plan.current.cache()
    for run in calendar:
        at_run = history.where(valid_at(run.ts)).select("advisory_id", *TRACKED_COLUMNS)
        decided = current.where(F.col("asof_run") == run.run_no).select("advisory_id", *TRACKED_COLUMNS)
        assert rows(at_run) == rows(decided), run.run_id


def test_later_history_starts_from_stored_versions(spark, small_dir, history, calendar):
    wh = Warehouse.for_feeds(spark, small_dir)
    last, everything = calendar[-1].run_no, history.select("cve_id").distinct()
    columns = ["advisory_id", "state", "effective_from", "effective_to"]
    for run in (calendar[0], calendar[2], calendar[-1]):
        later = wh.history_since(last, run.run_ts_micros, everything, "cve_id")
        assert rows(later, columns) == rows(history.where(F.col("effective_to").isNull() | (F.col("effective_to") > run.ts)), columns)
        first_changes = f"history/run_no={calendar[0].run_no}/"
        assert not any(first_changes in file for file in later.inputFiles())
    before = wh.history_since(last, calendar[0].run_ts_micros - 1, everything, "cve_id")
    assert rows(before, columns) == rows(history, columns)


def test_back_fill_stores_unchanged_records_once(spark, small_dir, history, calendar):
    wh = Warehouse.for_feeds(spark, small_dir)
    for rel, landed in (("raw/nvd", wh.tables.nvd_records), ("feed_state/osv", wh.tables.osv_records), ("versions", history)):
        files = spark.read.option("recursiveFileLookup", "true").parquet(wh.path(rel))
        assert 0 < files.count() <= landed.count(), rel
    # Every run still has its own state of the feeds and its own open versions.
    plan = AdvisoryPlan(wh.tables, calendar)
    landed = {r["asof_run"]: r["count"] for r in plan.landed_nvd.groupBy("asof_run").count().collect()}
    for run in calendar:
        stored = wh.plan_as_landed(run).landed_nvd
        assert {r["run_id"] for r in stored.select("run_id").distinct().collect()} == {run.run_id}
        assert stored.count() == landed[run.run_no]
        assert rows(wh.open_versions(run.run_no), ["advisory_id"]) == rows(history.where(valid_at(run.ts)), ["advisory_id"])


def test_recorded_transitions_equal_a_recount(spark, small_dir, history, calendar):
    assert rows(jobs.transition_counts(spark, small_dir)) == rows(transition_counts(history))
    assert rows(jobs.transition_counts(spark, small_dir, run_only=True)) == rows(transition_counts(history, calendar[-1].ts))


def test_run_by_run_equals_backfill(spark, small_dir, history, calendar):
    wh = Warehouse.for_feeds(spark, small_dir, "one-by-one")
    for run in calendar:
        if run.run_no not in wh.applied_runs():
            wh.apply_run(run.run_no)
    assert rows(wh.history_view(calendar[-1].run_no)) == rows(history)
    for run in calendar:
        assert rows(wh.current(run.run_no)) == rows(Warehouse.for_feeds(spark, small_dir).current(run.run_no))
    backfilled = Warehouse.for_feeds(spark, small_dir).run_records(calendar[-1].run_no)
    assert rows(wh.run_records(calendar[-1].run_no), backfilled.columns) == rows(backfilled)
    # Re-applying the newest run changes nothing; an older one is refused.
    wh.apply_run(calendar[-1].run_no)
    assert rows(wh.history_view(calendar[-1].run_no)) == rows(history)
    with pytest.raises(RunOrderError):
        wh.apply_run(calendar[-2].run_no)


def test_run_records_and_checks(spark, small_dir, history, calendar):
    summary = jobs.run_summary(spark, small_dir).collect()
    assert [r["run_id"] for r in sorted(summary, key=lambda r: r["started_at"])] == [r.run_id for r in calendar]
    for r in summary:
        assert sum(r["states"].values()) == r["advisories_processed"] == sum(r["rules"].values())
        assert r["status"] == ("completed_with_errors" if r["errors"] else "completed")
    last = calendar[-1]
    changes = jobs.state_change_count(spark, small_dir).collect()[0]
    closed = history.where(F.col("effective_to") == last.ts).select("advisory_id").distinct().count()
    assert changes["state_changes"] == closed
    checks = {r["check_name"]: r for r in jobs.current_quality_checks(spark, small_dir).collect()}
    assert set(checks) == {"no_null_states", "explanation_completeness", "fixed_has_version", "cve_format", "stalled_cves"}


def test_resume_after_any_step(spark, small_dir, history, calendar):
    # The job: stop after the history step, then run again twice; an older run is refused.
    assert rows(jobs.resume_interrupted_run(spark, small_dir)) == rows(history)
    wh = Warehouse.for_feeds(spark, small_dir, "resume")
    last = calendar[-1].run_no
    for step in ("landing", "current", "checks"):
        with pytest.raises(RunInterrupted):
            wh.apply_run(last, stop_after=step)
        wh.apply_run(last)
        assert rows(wh.history_view(last)) == rows(history), step
        assert rows(wh.current(last)) == rows(Warehouse.for_feeds(spark, small_dir).current(last)), step


def test_incremental_equals_full(spark, small_dir, calendar):
    full = jobs.full_advisory_run(spark, small_dir)
    assert rows(jobs.incremental_redecide(spark, small_dir)) == rows(full)


def test_stream_equals_replay(spark, small_dir, history):
    assert rows(jobs.stream_advisory_updates(spark, small_dir)) == rows(history)
    # A restart finds nothing new and repeats nothing.
    assert rows(jobs.stream_advisory_updates(spark, small_dir)) == rows(history)


def test_interrupted_run_is_not_applied(spark, small_dir, calendar):
    wh = Warehouse.for_feeds(spark, small_dir, "interrupted")
    wh.ensure_through(calendar[-2].run_no)
    with pytest.raises(RunInterrupted):
        wh.apply_run(calendar[-1].run_no, stop_after="current")
    assert wh.applied_runs()[-1] == calendar[-2].run_no


def test_questions_about_a_whole_cve_are_answered_in_parts(spark, tmp_path):
    """A CVE with many packages and many probes does not end up in one task. The rows are made up."""
    cve, start = "CVE-2024-0001", "timestamp'2025-01-01'"
    given = {"advisory_id": f"concat('p', id, ':{cve}')", "cve_id": f"'{cve}'", "package_name": "concat('p', id)", "effective_from": start}
    columns = [c for c in HISTORY_COLUMNS if c not in ("history_id", "is_current", "created_at")]
    versions = spark.range(400).selectExpr(
        *[f"{given.get(c, 'cast(null as timestamp)' if c == 'effective_to' else 'cast(null as string)')} as {c}" for c in columns]
    )
    probes = spark.range(50).selectExpr(
        "id as probe_id", f"' {cve.lower()}' as cve_id", "cast(null as string) as package_name",
        "if(id = 0, timestamp'2024-01-01', if(id = 1, null, timestamp'2025-02-01')) as as_of",
    )
    versions.write.parquet(f"{tmp_path}/versions")
    probes.write.parquet(f"{tmp_path}/probes")
    versions, probes = spark.read.parquet(f"{tmp_path}/versions"), spark.read.parquet(f"{tmp_path}/probes")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        answers = state_as_of(history_view(versions), probes).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted((a["probe_id"], a["advisory_id"]) for a in answers) == sorted(
        (probe, f"p{k}:{cve}") for probe in range(1, 50) for k in range(400)
    )
    per_task = {t: sum(a["task"] == t for a in answers) for t in {a["task"] for a in answers}}
    assert len(per_task) > 4 and max(per_task.values()) < len(answers) / 2
