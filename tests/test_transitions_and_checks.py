"""State-machine judgements and data-quality checks on small made-up histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vulnstate.operators import quality, transitions

T0 = dt.datetime(2025, 1, 1, 2, 0)


def pairs(spark, rows):
    return spark.createDataFrame(rows, "advisory_id string, from_state string, to_state string")


def test_validation_order(spark):
    df = pairs(
        spark,
        [
            ("a", None, "fixed"),
            ("b", "fixed", "pending_upstream"),
            ("c", "pending_upstream", "fixed"),
            ("d", "bogus", "fixed"),
            ("e", "fixed", "bogus"),
            ("f", "fixed", "fixed"),
            ("g", None, None),
            ("h", "wont_fix", "not_applicable"),
        ],
    )
    got = {r["advisory_id"]: (r["is_valid"], r["reason"]) for r in transitions.validate(df).collect()}
    assert got["a"] == (True, None)
    assert got["b"] == (False, "Regression not allowed: fixed (final) -> pending_upstream (non-final)")
    assert got["c"] == (True, None)
    assert got["d"] == (False, "Invalid current state: bogus")
    assert got["e"] == (False, "Invalid target state: bogus")
    assert got["f"] == (True, None)
    assert got["g"][0] is False
    assert got["h"] == (True, None)
    allowed = {r["advisory_id"]: r["is_valid"] for r in transitions.validate(df, allow_regressions=True).collect()}
    assert allowed["b"] is True
    described = {r["advisory_id"]: r for r in transitions.describe(df).collect()}
    assert described["b"]["is_regression"] is True and described["b"]["from_type"] == "final"
    assert described["d"]["from_type"] is None and described["c"]["is_regression"] is False


def test_custom_state_sets(spark):
    df = pairs(spark, [("a", "closed", "open"), ("b", "open", "closed")])
    got = {r["advisory_id"]: r["is_valid"] for r in transitions.validate(df, ["closed"], ["open"]).collect()}
    assert got == {"a": False, "b": True}
    states = spark.createDataFrame([("open",), ("weird",)], "state string")
    out = {r["state"]: (r["state_type"], r["allowed_targets"]) for r in transitions.allowed_transitions(states, ["closed"], ["open"]).collect()}
    assert out == {"open": ("non_final", ["closed", "open"]), "closed": ("final", ["closed"]), "weird": (None, [])}


def history(spark, rows):
    schema = (
        "advisory_id string, cve_id string, state string, state_type string, fixed_version string, "
        "explanation string, effective_from timestamp, effective_to timestamp, "
        "evidence struct<cvss_score:double>"
    )
    return spark.createDataFrame(rows, schema)


def test_current_checks_fail_and_pass(spark):
    as_of = dt.datetime(2025, 6, 1, 2, 0)
    old = as_of - dt.timedelta(days=91)
    exactly = as_of - dt.timedelta(days=90)
    rows = [
        ("a", "CVE-2024-0001", None, "non_final", None, "x", as_of, None, None),
        ("b", "CVE-2024-0002", "fixed", "final", "  ", "  ", as_of, None, None),
        ("c", "CVE-24-1", "fixed", "final", "1", "y", as_of, None, None),
        ("d", "CVE-2024-0003\n", "pending_upstream", "non_final", None, "y", exactly, None, None),
        ("z", "CVE-2024-0004", None, "non_final", None, None, old, as_of, None),
    ] + [(f"s{i}", "CVE-2024-0005", "pending_upstream", "non_final", None, "y", old, None, None) for i in range(9)]
    checks = {r["check_name"]: r for r in quality.current_checks(history(spark, rows), F.lit(as_of)).collect()}
    assert checks["no_null_states"]["violations"] == 1 and not checks["no_null_states"]["passed"]
    assert checks["explanation_completeness"]["violations"] == 1
    assert checks["fixed_has_version"]["violations"] == 1
    assert checks["cve_format"]["violations"] == 2
    # Nine stalled advisories pass; the one exactly 90 days old is not stalled; the closed one is ignored.
    assert checks["stalled_cves"]["violations"] == 9 and checks["stalled_cves"]["passed"]
    rows.append(("s9", "CVE-2024-0005", "under_investigation", "non_final", None, "y", old, None, None))
    checks = {r["check_name"]: r for r in quality.current_checks(history(spark, rows), F.lit(as_of)).collect()}
    assert checks["stalled_cves"]["violations"] == 10 and not checks["stalled_cves"]["passed"]
    stalled = {r["advisory_id"]: r["days_stalled"] for r in quality.stalled_advisories(history(spark, rows), F.lit(as_of)).collect()}
    assert "d" not in stalled and stalled["s0"] == 91


def test_stall_limits(spark):
    as_of = dt.datetime(2025, 6, 1, 2, 0)
    rows = [
        ("p", "C", "pending_upstream", "non_final", None, "y", as_of - dt.timedelta(days=40), None, (None,)),
        ("u", "C", "under_investigation", "non_final", None, "y", as_of - dt.timedelta(days=31), None, (None,)),
        ("h", "C", "pending_upstream", "non_final", None, "y", as_of - dt.timedelta(days=15), None, (7.0,)),
        ("k", "C", "under_investigation", "non_final", None, "y", as_of - dt.timedelta(days=14), None, (9.0,)),
    ]
    got = {r["advisory_id"]: (r["limit_days"], r["days_in_state"]) for r in quality.stalled_by_limits(history(spark, rows), F.lit(as_of)).collect()}
    assert got == {"u": (30, 31), "h": (14, 15)}


def test_final_evidence_and_duplicates(spark):
    schema = "advisory_id string, state string, state_type string, evidence struct<csv_override:string,is_rejected:boolean,fix_available:boolean>"
    df = spark.createDataFrame(
        [
            ("a", "fixed", "final", (None, None, True)),
            ("b", "not_applicable", "final", (None, None, False)),
            ("c", "not_applicable", "final", None),
            ("d", "pending_upstream", "non_final", (None, None, None)),
            ("a", "fixed", "final", ("x", None, None)),
        ],
        schema,
    )
    assert sorted(r["advisory_id"] for r in quality.check_final_evidence(df).collect()) == ["b", "c"]
    assert [(r["advisory_id"], r["decisions"]) for r in quality.check_duplicates(df).collect()] == [("a", 2)]


def test_transition_counts(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=31), T0 + dt.timedelta(days=59)
    rows = [
        ("a", "C", "pending_upstream", "non_final", None, "e", t1, t2, None),
        ("a", "C", "fixed", "final", "1", "e", t2, t3, None),
        ("a", "C", "fixed", "final", "2", "e", t3, None, None),
        ("b", "C", "fixed", "final", "1", "e", t2, None, None),
    ]
    got = {(r["from_state"], r["to_state"]): r["transitions"] for r in transitions.transition_counts(history(spark, rows)).collect()}
    assert got == {("unknown", "pending_upstream"): 1, ("pending_upstream", "fixed"): 1, ("unknown", "fixed"): 1}
    only = transitions.transition_counts(history(spark, rows), F.lit(t2)).collect()
    assert {(r["from_state"], r["to_state"]) for r in only} == {("pending_upstream", "fixed"), ("unknown", "fixed")}
