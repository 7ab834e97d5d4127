"""History jobs against plain-Python statements of the same rules on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vulnstate import jobs
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.schemas import SNAPSHOT_COLUMNS, TRACKED_COLUMNS
from vulnstate.sources.tables import FeedTables


def _key(row):
    return (row["advisory_id"], row["effective_from"])


@pytest.fixture(scope="module")
def per_run(spark, small_dir):
    """Each run's published advisories, by run, as plain dicts."""
    t = FeedTables(spark, small_dir)
    cal = t.run_list()
    rows = AdvisoryPlan(t, cal).current.collect()
    by_run = {r.run_no: {} for r in cal}
    for row in rows:
        by_run[row["asof_run"]][row["advisory_id"]] = row.asDict(recursive=True)
    return cal, by_run


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return [r.asDict(recursive=True) for r in jobs.replay_run_history(spark, small_dir).collect()]


def fold(cal, by_run):
    """Type 2 fold, run by run: open, close, reopen, or keep the old row untouched."""
    versions = []
    open_rows = {}
    for run in cal:
        ts = dt.datetime.fromtimestamp(run.run_ts_micros / 1e6, dt.timezone.utc).replace(tzinfo=None)
        current = by_run[run.run_no]
        for key in list(open_rows):
            if key not in current:
                open_rows.pop(key)["effective_to"] = ts
        for key, row in current.items():
            old = open_rows.get(key)
            if old is not None and all(old[c] == row[c] for c in TRACKED_COLUMNS):
                continue
            if old is not None:
                old["effective_to"] = ts
            new = {c: row[c] for c in SNAPSHOT_COLUMNS if c not in ("effective_from", "effective_to")}
            new.update(effective_from=ts, effective_to=None)
            versions.append(new)
            open_rows[key] = new
    return versions


def test_replay_equals_the_fold(per_run, history):
    cal, by_run = per_run
    expected = {_key(v): v for v in fold(cal, by_run)}
    got = {_key(h): {c: h[c] for c in SNAPSHOT_COLUMNS} for h in history}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == v, k
    assert all(h["is_current"] == (h["effective_to"] is None) and h["created_at"] == h["effective_from"] for h in history)


def test_state_as_of(spark, small_dir, history):
    probes = [r.asDict() for r in FeedTables(spark, small_dir).audit_probes.collect()]
    expected = set()
    for p in probes:
        cve = p["cve_id"].strip().upper()
        pkg = p["package_name"].strip() if p["package_name"] is not None else None
        for h in history:
            if h["cve_id"] != cve or (pkg is not None and h["package_name"] != pkg):
                continue
            t = p["as_of"]
            valid = h["effective_to"] is None if t is None else (
                h["effective_from"] <= t and (h["effective_to"] is None or h["effective_to"] > t)
            )
            if valid:
                expected.add((p["probe_id"], h["advisory_id"], h["state"], h["effective_from"]))
    got = {(r["probe_id"], r["advisory_id"], r["state"], r["effective_from"]) for r in jobs.state_as_of(spark, small_dir).collect()}
    assert got == expected and expected


def test_fix_latency_and_regressions(spark, small_dir, history):
    first_seen, first_fixed = {}, {}
    for h in history:
        k = h["advisory_id"]
        first_seen[k] = min(first_seen.get(k, h["effective_from"]), h["effective_from"])
        if h["state"] == "fixed":
            first_fixed[k] = min(first_fixed.get(k, h["effective_from"]), h["effective_from"])
    expected = {k: math.floor((v - first_seen[k]).total_seconds() / 86400) for k, v in first_fixed.items()}
    got = {r["advisory_id"]: r["latency_days"] for r in jobs.fix_latency(spark, small_dir).collect()}
    assert got == expected
    final = {"fixed", "not_applicable", "wont_fix"}
    ordered = sorted(history, key=lambda h: (h["advisory_id"], h["effective_from"]))
    regressions = set()
    for a, b in zip(ordered, ordered[1:]):
        if a["advisory_id"] == b["advisory_id"] and a["state"] in final and b["state"] not in final:
            regressions.add((b["advisory_id"], b["effective_from"]))
    got = {(r["advisory_id"], r["at"]) for r in jobs.regression_report(spark, small_dir).collect()}
    assert got == regressions


def test_stalled_as_of_last_run(spark, small_dir, history, per_run):
    cal, _ = per_run
    as_of = dt.datetime.fromtimestamp(cal[-1].run_ts_micros / 1e6, dt.timezone.utc).replace(tzinfo=None)
    expected = {
        h["advisory_id"]
        for h in history
        if h["effective_to"] is None and h["state_type"] == "non_final" and h["effective_from"] < as_of - dt.timedelta(days=90)
    }
    got = {r["advisory_id"] for r in jobs.stalled_advisories(spark, small_dir).collect()}
    assert got == expected
