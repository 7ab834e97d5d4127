"""Column checks, drift, volumes, timelines and record filters on small made-up tables."""

from __future__ import annotations

from feeds import nvd_cve, ts
from pyspark.sql import functions as F

from vulnstate.operators import history, metrics, quality
from vulnstate.plans.warehouse import Warehouse
from vulnstate.schemas import TABLE_SCHEMAS
from vulnstate.sources import nvd, osv
from vulnstate.sources.tables import FeedTables
from vulnstate.streaming.updates import apply_arrivals


def test_column_checks_count_violations(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), ("b", 3), (None, 4)], "name string, n int")
    spec = [("t", "name", "unique", None), ("t", "n", "not_null", None), ("t", "name", "accepted_values", ["a"]), ("t", "name", "not_null", None)]
    found = {(r.column_name, r.test): (r.violations, r.passed) for r in quality.check_columns({"t": table}, spec).collect()}
    assert found == {
        ("name", "unique"): (2, False),
        ("n", "not_null"): (1, False),
        ("name", "accepted_values"): (2, False),
        ("name", "not_null"): (1, False),
    }


def test_drift_compares_shares_with_earlier_runs(spark):
    states = [(1, "r1", "fixed", 5), (1, "r1", "unknown", 5), (2, "r2", "fixed", 10), (3, "r3", "fixed", 6), (3, "r3", "wont_fix", 2)]
    df = spark.createDataFrame(states, "run_pos int, run_id string, state string, n long")
    found = {(r.run_id, r.state): (r.share, r.baseline, r.flagged) for r in metrics.state_drift(df, 3).collect()}
    assert found == {
        ("r2", "fixed"): (1.0, 0.5, True),
        ("r2", "unknown"): (0.0, 0.5, True),
        ("r2", "wont_fix"): (0.0, 0.0, False),
        ("r3", "fixed"): (0.75, 0.75, False),
        ("r3", "unknown"): (0.0, 0.25, True),
        ("r3", "wont_fix"): (0.25, 0.0, True),
    }


def test_volumes_that_collapse_or_jump(spark):
    loaded = {"steady": [10, 9], "gone": [10, 0], "fewer": [10, 4], "more": [10, 21], "new": [0, 5]}
    rows = [(k + 1, f"r{k + 1}", s, n) for s, counts in loaded.items() for k, n in enumerate(counts)]
    health = spark.createDataFrame(rows, "asof_run int, run_id string, source_id string, records_loaded long")
    found = {r.source_id: (r.anomaly, r.ratio) for r in metrics.source_volume_anomaly(health).collect()}
    assert found == {"steady": (None, 0.9), "gone": ("zero", 0.0), "fewer": ("drop", 0.4), "more": ("spike", 2.1), "new": (None, None)}


def test_timeline_takes_cves_and_advisories_once_each(spark):
    versions = [("a1", "CVE-1", "r2"), ("a1", "CVE-1", "r1"), ("a2", "CVE-2", "r1"), ("a3", "CVE-3", "r1")]
    df = spark.createDataFrame(versions, "advisory_id string, cve_id string, effective_from string")
    for name in ("state", "fixed_version", "reason_code", "explanation", "effective_to", "is_current"):
        df = df.withColumn(name, F.lit(None).cast("string"))
    ids = spark.createDataFrame([("CVE-1",), ("a1",), ("a3",)], "id string")
    found = [(r.advisory_id, r.effective_from) for r in history.advisory_timeline(df, ids).collect()]
    assert found == [("a1", "r1"), ("a1", "r2"), ("a3", "r1")]


def test_nvd_filters_and_cap(spark):
    def record(item, *args, **kw):
        return (1, 0, item, 4, nvd_cve(*args, **kw))

    rows = [record(0, "CVE-1", modified="2024-01-01T00:00:00"), record(1, None), record(2, "cve-2 ", modified="2024-03-01T00:00:00"), record(3, "CVE-3", modified="?")]
    records = spark.createDataFrame(rows, TABLE_SCHEMAS["nvd_records"])
    log = spark.createDataFrame([(1, 1, "nvd")], "fetch_id long, run_no int, source string").select(
        "*", *(F.lit(None).cast(t).alias(n) for n, t in [("shard_no", "int"), ("status", "string"), ("started_at", "timestamp"), ("error_text", "string")])
    )
    assert [r.cve_id for r in nvd.cap_records(records, log, 1, n=2).collect()] == ["CVE-1", "CVE-2"]
    assert nvd.cap_records(records, log, 1).count() == 3
    runs = spark.createDataFrame([(1,)], "asof_run int")
    latest = nvd.merge_nvd_landings(nvd.nvd_with_runs(records, log), runs, (1, 1))

    def kept(**kw):
        return {r.cve_key for r in nvd.filter_nvd(latest, F.lit(ts("2024-03-05")), **kw).collect()}

    assert kept() == {"CVE-2"}
    assert kept(days_back=100) == {"CVE-1", "CVE-2"}
    assert kept(end="2024-02-01") == {"CVE-1"}
    assert kept(start="2024-02-01") == {"CVE-2"}
    assert kept(cve_ids=[" cve-3"], start="2024-02-01") == {"CVE-3"}


def test_osv_filter_by_ecosystem_and_time(spark):
    rows = [("old", ["PyPI"], "2024-01-01"), ("new", ["PyPI", "npm"], "2024-03-01"), ("go", ["Go"], "2024-03-01"), ("none", [None], None)]
    latest = spark.createDataFrame(
        [(i, [((None, e),) for e in systems], ts(at) if at else None) for i, systems, at in rows],
        "id string, affected array<struct<package: struct<name: string, ecosystem: string>>>, modified_ts timestamp",
    )
    assert {r.id for r in osv.filter_osv(latest, ["PyPI"]).collect()} == {"old", "new", "none"}
    assert {r.id for r in osv.filter_osv(latest, ["npm"], F.lit(ts("2024-02-01"))).collect()} == {"new", "none"}


def test_written_tables_are_renewed_not_replaced(spark, tmp_path):
    wh = Warehouse(FeedTables(spark, str(tmp_path)), str(tmp_path / "out"))
    first = wh.write(spark.range(3), "current/run_no=1")
    second = wh.write(spark.range(5), "current/run_no=1")
    assert (first.count(), second.count(), wh.read("current/run_no=1").count()) == (3, 5, 5)
    both = spark.range(4).withColumn("run_no", F.lit(2))
    wh.write_runs(both, "current", [2, 3])
    counts = {r.run_no: r["count"] for r in wh.read_runs("current", [1, 2, 3], spark.range(0).schema).groupBy("run_no").count().collect()}
    assert counts == {1: 5, 2: 4}
    (tmp_path / "out/current/run_no=1/attempt=9").mkdir()
    assert wh.read("current/run_no=1").count() == 5


def test_arrivals_apply_their_runs_and_late_ones_the_newest(spark):
    class Applied:
        """Notes which runs would be applied."""

        class tables:
            fetch_log = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "fetch_id long, run_no int")

        def __init__(self):
            self.calls = {}

        def applied_runs(self):
            return sorted(self.calls)

        def apply_run(self, run_no, merge_all):
            self.calls[run_no] = merge_all

    wh = Applied()
    batch = spark.createDataFrame([(1,), (3,), (3,), (99,)], "fetch_id long")
    assert apply_arrivals(wh, batch) == [1, 2] and wh.calls == {1: False, 2: False}
    assert apply_arrivals(wh, batch.where("fetch_id = 99")) == []
    assert apply_arrivals(wh, spark.createDataFrame([(2,), (4,)], "fetch_id long")) == [2, 3]
    assert wh.calls == {1: False, 2: True, 3: False}
