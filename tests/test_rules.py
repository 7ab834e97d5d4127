"""The rule chains against a brute-force statement of the rules over every signal combination."""

from __future__ import annotations

import itertools

import pytest

from vulnstate.operators import enrich, rules
from vulnstate.operators.explain import render_explanations

OVERRIDES = [None, "not_applicable", "wont_fix"]
REJECTED = [None, True, False]
FIX = [True, False]
VERSIONS = [None, "", "1.0"]
SCORES = [None, 5.0]

SCHEMA = (
    "advisory_id string, override_status string, is_rejected boolean, fix_available boolean, "
    "fixed_version string, cvss_score double, contributing_sources array<string>"
)


def has_signal(o, r, f, v, s):
    return o is not None or r is True or f is True or s is not None


def published(o, r, f, v, s):
    """The chain that publishes current advisories, as stated: (state, rule, confidence, version)."""
    conf = "high" if (o is not None or (f and v is not None) or r is True) else ("medium" if s is not None else "low")
    version = v if (f and v is not None) else None
    if o == "not_applicable":
        return "not_applicable", "R0", conf, version
    if r is True:
        return "not_applicable", "R1", conf, version
    if f and v is not None:
        return "fixed", "R2", conf, version
    if not has_signal(o, r, f, v, s):
        return "under_investigation", "R5", conf, version
    return "pending_upstream", "R6", conf, version


def library(o, r, f, v, s):
    """The library chain with each rule's own outputs."""
    if o == "not_applicable":
        return "not_applicable", "R0", "high", None
    if r is True:
        return "not_applicable", "R1", "high", None
    if f and v:
        return "fixed", "R2", "high", v
    if not has_signal(o, r, f, v, s):
        return "under_investigation", "R5", "low", None
    return "pending_upstream", "R6", "medium", None


@pytest.fixture(scope="module")
def signals(spark):
    combos = list(itertools.product(OVERRIDES, REJECTED, FIX, VERSIONS, SCORES))
    data = [(f"a{i}", *c, ["corpus"]) for i, c in enumerate(combos)]
    return enrich.with_decision_inputs(spark.createDataFrame(data, SCHEMA)), {f"a{i}": c for i, c in enumerate(combos)}


def _decide(df, chain):
    out = rules.flatten_decision(rules.apply_rules(df, chain))
    return {r["advisory_id"]: (r["state"], r["applied_rule"], r["confidence"], r["fixed_version"]) for r in out.collect()}


def test_published_chain(signals):
    df, combos = signals
    got = _decide(df, rules.decision_rules())
    assert got == {k: published(*c) for k, c in combos.items()}


def test_library_chain(signals):
    df, combos = signals
    got = _decide(df, None)
    assert got == {k: library(*c) for k, c in combos.items()}


def test_fallback_equals_chain_and_catches_unmatched(signals, spark):
    df, combos = signals
    assert _decide(df, None) == {
        r["advisory_id"]: (r["state"], r["applied_rule"], r["confidence"], r["fixed_version"])
        for r in rules.flatten_decision(rules.apply_rules(df, None, fallback=True)).collect()
    }
    from pyspark.sql import functions as F

    only_r0 = [r for r in rules.library_rules() if r.rule_id == "R0"]
    broken = rules.Rule("RX", 1, F.col("no_such_column") == "x", "fixed", "final", "X", "high")
    out = rules.flatten_decision(rules.apply_rules(df, only_r0 + [broken], fallback=True))
    unmatched = out.where(F.col("applied_rule").isNull()).collect()
    assert unmatched and all((r["state"], r["reason_code"], r["state_type"]) == ("unknown", "ERROR", "non_final") for r in unmatched)
    assert out.count() == df.count()


def test_no_match_fails_without_fallback(signals):
    df, _ = signals
    only_r0 = [r for r in rules.library_rules() if r.rule_id == "R0"]
    with pytest.raises(Exception):
        rules.apply_rules(df, only_r0).collect()


def test_stable_priority_sort():
    from pyspark.sql import functions as F

    a = rules.Rule("A", 1, F.lit(True), "fixed", "final", "A")
    b = rules.Rule("B", 1, F.lit(True), "fixed", "final", "B")
    c = rules.Rule("C", 0, F.lit(True), "fixed", "final", "C")
    assert [r.rule_id for r in rules.sort_rules([a, b, c])] == ["C", "A", "B"]


def test_trace_marks_one_winner(signals):
    df, combos = signals
    traced = rules.trace_rules(df).collect()
    per = {}
    for r in traced:
        per.setdefault(r["advisory_id"], []).append(r)
    for key, entries in per.items():
        assert len(entries) == 5 and all(e["rules_evaluated"] == 5 for e in entries)
        winners = [e["rule_id"] for e in entries if e["is_winner"]]
        assert winners == [library(*combos[key])[1]]
        assert all((e["result_state"] is not None) == e["matched"] for e in entries)


def test_rendered_explanations(spark):
    import datetime as dt

    rows = [
        ("a", "CSV_OVERRIDE", None, dt.datetime(2024, 3, 5, 23, 30), None, ["corpus", "osv"], "not_applicable"),
        ("b", "AWAITING_FIX", None, None, None, [], "pending_upstream"),
        ("c", "UPSTREAM_FIX", None, None, "2.0", ["osv"], "fixed"),
        ("d", "SOMETHING_NEW", None, None, None, None, "x"),
        ("e", "CSV_OVERRIDE", "r", None, None, ["osv"], "not_applicable"),
    ]
    df = spark.createDataFrame(
        rows,
        "advisory_id string, reason_code string, override_reason string, csv_updated_at timestamp, "
        "fixed_version string, contributing_sources array<string>, state string",
    )
    got = {r["advisory_id"]: r["explanation"] for r in render_explanations(df).collect()}
    assert got["a"] == "Marked as not applicable by the security team. Reason: unknown. Updated: 2024-03-05."
    assert got["b"] == "No fix currently available upstream. Sources consulted: none."
    assert got["c"] == "Fixed in version 2.0. Fix available from upstream."
    assert got["d"] == "Status determined by enrichment pipeline."
    assert got["e"].endswith("Reason: r. Updated: unknown date.")
    custom = render_explanations(df, {"AWAITING_FIX": "  Waiting on {nobody}  "}).collect()
    text = {r["advisory_id"]: r["explanation"] for r in custom}
    assert text["b"] == "State pending_upstream by reason code AWAITING_FIX."
    assert text["a"] == ""
