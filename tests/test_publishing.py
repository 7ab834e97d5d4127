"""VEX documents, change feeds, alerts, rules kept as data, and the removal of old raw rows."""

from __future__ import annotations

import tempfile

from feeds import ts
from pyspark.sql import functions as F

from vulnstate.operators import alerts, publishing, retention, rule_registry
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.schemas import EVIDENCE_TYPE, TRACKED_COLUMNS
from vulnstate.sources.tables import FeedTables

NO_EVIDENCE = (None,) * len(EVIDENCE_TYPE)


def advisories(spark, rows):
    """Made-up advisories from ``(id, state, fixed_version, evidence)``."""
    schema = "advisory_id string, state string, fixed_version string, confidence string, reason_code string, explanation string"
    df = spark.createDataFrame([(i, s, v, "low", "X", None) for i, s, v, _ in rows], schema)
    evidence = spark.createDataFrame([(i, e) for i, _, _, e in rows], f"advisory_id string, evidence {EVIDENCE_TYPE.simpleString()}")
    return df.join(evidence, "advisory_id")


def test_each_package_has_one_vex_status(spark):
    rows = [("b", "fixed"), ("B", "fixed"), ("a", "wont_fix"), ("c", "pending_upstream"), ("d", "not_applicable"), ("e", "unknown")]
    current = spark.createDataFrame([("CVE-1", p, s, f"why {p}") for p, s in rows] + [("CVE-2", "é", "under_investigation", None)],
                                    "cve_id string, package_name string, state string, explanation string")
    documents = publishing.vex_documents(current, F.lit("2025-01-01").cast("timestamp"))
    first, second = documents.orderBy("cve_id").collect()
    assert (first.fixed, first.known_affected, first.known_not_affected, first.under_investigation) == (["B", "b"], ["a", "c"], ["d"], ["e"])
    assert [tuple(r) for r in first.remediations] == [
        ("B", "vendor_fix", "why B"), ("a", "no_fix_planned", "why a"), ("b", "vendor_fix", "why b"), ("c", "none_available", "why c"),
    ]
    assert [tuple(r) for r in first.impacts] == [("d", "why d")]
    assert (second.under_investigation, second.fixed, second.remediations, second.impacts) == (["é"], [], [], [])


def test_change_feed_turns_the_old_advisories_into_the_new(spark):
    scored = (*NO_EVIDENCE[:5], 7.5, None)
    old = advisories(spark, [("same", "fixed", None, NO_EVIDENCE), ("score", "fixed", None, NO_EVIDENCE), ("gone", "unknown", None, NO_EVIDENCE),
                             ("moved", "unknown", None, NO_EVIDENCE)])
    new = advisories(spark, [("same", "fixed", None, NO_EVIDENCE), ("score", "fixed", None, scored), ("new", "fixed", "1", NO_EVIDENCE),
                             ("moved", "fixed", "2", scored)])
    feed = {r.advisory_id: r for r in publishing.change_feed(old, new).collect()}
    found = {i: (r.change, r.changed_fields, r.changed_evidence, r.old_state, r.state) for i, r in feed.items()}
    assert found == {
        "gone": ("removed", [], [], "unknown", None),
        "new": ("added", [], [], None, "fixed"),
        "moved": ("changed", ["fixed_version", "state"], ["cvss_score"], "unknown", "fixed"),
    }
    columns = ["advisory_id", *TRACKED_COLUMNS]
    applied = {r.advisory_id: tuple(r) for r in old.select(columns).collect() if r.advisory_id not in feed}
    applied |= {i: tuple(r[c] for c in columns) for i, r in feed.items() if r.change != "removed"}
    assert applied == {r.advisory_id: tuple(r) for r in new.select(columns).collect()}


def alert_values(spark, records, run_no):
    runs = spark.createDataFrame(records, "run_no int, state_changes long, health map<string,boolean>, rules map<string,long>")
    scores = spark.createDataFrame([("a", 0.95), ("b", 0.9)], "advisory_id string, staleness_score double")
    log = [(1, "nvd", "ok", 10), (2, "nvd", "ok", 30), (3, "nvd", "ok", 50), (3, "nvd", "error", 999), (1, "osv", "ok", 0), (3, "osv", "ok", 5)]
    fetches = spark.createDataFrame(
        [(n, s, status, ts("2025-01-01 00:00:00"), ts(f"2025-01-01 00:{took // 60:02d}:{took % 60:02d}")) for n, s, status, took in log],
        "run_no int, source string, status string, started_at timestamp, finished_at timestamp",
    )
    found = alerts.run_alerts(runs.where(F.col("run_no") <= run_no), scores, fetches, run_no, run_no - 1)
    return {(r.alert, r.subject): (r.value, r.fired) for r in found.collect()}


def test_alerts(spark):
    records = [
        (1, 0, {"nvd": False, "osv": False}, {"R1": 10, "R2": 4}),
        (2, 5, {"nvd": False, "osv": True}, {"R2": 6}),
        (3, 0, {"nvd": False, "osv": False}, {"R2": 5, "R3": 1}),
    ]
    assert alert_values(spark, records, 3) == {
        ("no_state_changes", "run"): (0.0, True),
        ("stale_advisories", "run"): (0.5, True),
        ("source_failing", "nvd"): (3.0, True),
        ("source_failing", "osv"): (1.0, False),
        ("slow_source", "nvd"): (2.5, True),
        ("slow_source", "osv"): (None, False),
        ("slow_source", "corpus"): (None, False),
        ("slow_source", "overrides"): (None, False),
        ("silent_rule", "R1"): (0.0, True),
        ("silent_rule", "R2"): (1.0, False),
        ("silent_rule", "R3"): (None, False),
    }
    first = alert_values(spark, records, 1)
    assert first["no_state_changes", "run"] == first["silent_rule", "R1"] == (None, False)


def test_registry_applies_the_versions_in_force(spark):
    inputs = spark.createDataFrame(
        [("a", "12", "high"), ("b", "no number", "low"), ("c", None, None)], "advisory_id string, score string, confidence string"
    ).withColumn("fixed_version", F.lit(None).cast("string"))
    month = [ts(f"2025-0{m}-01 00:00:00") for m in range(1, 5)]
    registry = spark.createDataFrame(
        [
            ("N", 1, month[0], 1, "cast(score AS int) > 10", "fixed", "NUMBER", "Old."),
            ("N", 2, month[1], 1, "cast(score AS int) > 10", "fixed", "NUMBER", " {advisory_id} scores {score}, {fixed_version}. "),
            ("N", 3, month[3], 1, "true", "fixed", "NUMBER", "Not yet."),
            ("B", 1, month[0], 0, "no such (", "fixed", "BROKEN", ""),
            ("C", 1, month[0], 0, "missing_column = 1", "fixed", "BROKEN", ""),
            ("D", 1, month[0], 0, None, "fixed", "BROKEN", ""),
            ("T", 1, month[0], 1, "score IS NOT NULL", "unknown", "TEXT", "{nothing}"),
        ],
        rule_registry.REGISTRY_TYPE,
    )

    def decide(at):
        in_force = rule_registry.rules_in_force(registry, F.lit(at))
        return {r.advisory_id: tuple(r)[1:] for r in rule_registry.decide_by_registry(inputs, in_force).collect()}

    error = ("unknown", "ERROR", None, None, "No decision rule matched this advisory.")
    assert decide(month[2]) == {
        "a": ("fixed", "NUMBER", "N", 2, "a scores 12, unknown."),
        "b": ("unknown", "TEXT", "T", 1, "State unknown by reason code TEXT."),
        "c": error,
    }
    assert decide(ts("2024-01-01 00:00:00")) == dict.fromkeys("abc", error)


def test_expired_feeds_give_the_same_advisories(spark, small_dir):
    def decided(folder, run_no):
        return {tuple(r) for r in AdvisoryPlan.for_run(FeedTables(spark, folder), run_no).current.select("advisory_id", *TRACKED_COLUMNS).collect()}

    def expire(source):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        return folder, retention.expire_landings(AdvisoryPlan.for_run(FeedTables(spark, source), 5), folder, days=40).collect()

    kept, counts = expire(small_dir)
    assert 0 < sum(r.kept_rows for r in counts) < sum(r.landed_rows for r in counts)
    for run_no in (5, 6):
        assert decided(kept, run_no) == decided(small_dir, run_no)
    _, again = expire(kept)
    assert {(r.fetch_id, r.kept_rows) for r in again} == {(r.fetch_id, r.kept_rows) for r in counts if r.kept_rows}
    assert all(r.kept_rows == r.landed_rows for r in again)
