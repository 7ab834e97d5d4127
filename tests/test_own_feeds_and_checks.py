"""A deployment's own feeds and checks, and installed packages against advisories, on made-up rows."""

from __future__ import annotations

import itertools
import re

import pytest
from feeds import body, ts, write_feeds
from pyspark.sql import functions as F

from vulnstate import jobs
from vulnstate.functions.versions import debian_order
from vulnstate.operators import own_checks
from vulnstate.operators.exposure import exposed_packages
from vulnstate.plans.warehouse import Warehouse
from vulnstate.sources.own_feeds import OwnFeed
from vulnstate.sources.tables import FeedTables

OBSERVATION = "cve_id string, package_name string, fix_available boolean, fixed_version string"
EVIDENCE_COLUMNS = ["state", "fixed_version", "contributing_sources"]


@pytest.fixture(scope="module")
def feeds_dir(spark):
    """Two runs whose corpus knows two advisories: one fixed in 1.0, one without a fix."""
    dump = body([("lib", [("CVE-2024-0001", {"fixed_version": "1.0"}), ("CVE-2024-0002", {})])])
    runs = [(1, "run_01", ts("2025-01-01 02:00:00")), (2, "run_02", ts("2025-02-01 02:00:00"))]
    return write_feeds(
        spark,
        {
            "feed_runs": [{"run_no": n, "run_id": i, "run_ts": t} for n, i, t in runs],
            "fetch_log": [
                {"fetch_id": n, "run_no": n, "source": "corpus", "shard_no": 0, "started_at": t, "status": "ok"} for n, _, t in runs
            ],
            "corpus_docs": [{"fetch_id": n, "shard_no": 0, "fetched_at": t, "body": dump} for n, _, t in runs],
        },
    )


def feed(name, rows, schema=OBSERVATION):
    return OwnFeed(name, lambda tables, run_ts: tables.spark.createDataFrame(rows, schema))


def by_id(df, columns):
    return {r.advisory_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_own_feeds_reach_the_advisories(spark, feeds_dir):
    vendor = feed("vendor", [
        ("CVE-2024-0001", "lib", True, "9.9"),  # the corpus comes first
        (" cve-2024-0002 ", " LIB ", True, "2.0"), ("CVE-2024-0002", "lib", True, "2.0"), ("CVE-2024-0002", "lib", None, None),
        ("CVE-2024-0003", "only-here", None, None),
        (" ", "lib", True, "1"), (None, "lib", True, "1"), ("CVE-2024-0001", "", True, "1"), ("CVE-2024-0001", None, True, "1"),
    ])
    other = feed("other", [("CVE-2024-0002", "lib", False, "3.0")])
    found = by_id(jobs.run_with_own_feeds(spark, feeds_dir, feeds=[vendor, other]), EVIDENCE_COLUMNS)
    assert found == {
        "lib:CVE-2024-0001": ("fixed", "1.0", ["corpus", "vendor"]),
        "lib:CVE-2024-0002": ("fixed", "3.0", ["corpus", "other", "vendor"]),
        "only-here:CVE-2024-0003": ("under_investigation", None, ["vendor"]),
    }


def test_without_own_feeds_nothing_changes(spark, feeds_dir):
    plain = jobs.current_advisories(spark, feeds_dir)
    assert jobs.run_with_own_feeds(spark, feeds_dir, feeds=[]).collect() == plain.collect()
    assert by_id(jobs.run_with_own_feeds(spark, feeds_dir, feeds=[feed("empty", [])]), plain.columns) == by_id(plain, plain.columns)


@pytest.mark.parametrize("bad, message", [
    ([feed("nvd", [])], "already taken"),
    ([feed("a", []), feed("a", [])], "already taken"),
    ([feed(" ", [])], "needs a source id"),
    ([feed("a", []), feed("b", [], "cve_id string, package_name string, fix_available string")],
     "fix_available boolean .found string.*fixed_version string .found none"),
])
def test_unusable_feeds_are_refused_before_any_job(spark, feeds_dir, bad, message):
    # The folder does not exist, so that any read of the run calendar would fail first.
    with pytest.raises(ValueError, match=message):
        jobs.run_with_own_feeds(spark, "/nowhere", feeds=bad)
    with pytest.raises(ValueError, match=message):
        Warehouse(FeedTables(spark, feeds_dir), "/nowhere", bad)


def test_scheduled_runs_publish_own_feeds(spark, feeds_dir, tmp_path):
    def known_later(tables, run_ts):
        rows = tables.spark.createDataFrame([("CVE-2024-0002", "lib", True, "2.0")], OBSERVATION)
        return rows.where(run_ts > F.lit("2025-01-15").cast("timestamp"))

    histories = []
    for name, runs in (("at-once", [None]), ("run-by-run", [1, 2])):
        wh = Warehouse(FeedTables(spark, feeds_dir), str(tmp_path / name), [OwnFeed("vendor", known_later)])
        for n in runs:
            wh.ensure_through(n)
        histories.append({(r.advisory_id, r.effective_from): (r.state, r.effective_to) for r in wh.history_view(2).collect()})
        assert wh.read_runs("raw/own", [1, 2]).select("run_no", "source_id", "run_id").collect() == [(2, "vendor", "run_02")]
    assert histories[0] == histories[1]
    assert sorted(state for (i, _), (state, _) in histories[0].items() if i == "lib:CVE-2024-0002") == ["fixed", "under_investigation"]


VERSION_COLUMNS = "advisory_id string, cve_id string, state string, state_type string, fixed_version string, explanation string, confidence string, effective_from timestamp"


def test_own_checks_run_with_the_standard_ones(spark):
    versions = ["1.2.3", " 1.2.3-rc.1+b7 ", "1.2", "01.2.3", "1.2.3-01", "1.2.3\n", "v1.2.3", "", None]
    rows = [(f"a{i}", "CVE-2024-0001", "fixed", "final", v, "why", "low" if i < 4 else "high", ts("2025-01-01 00:00:00")) for i, v in enumerate(versions)]
    current = spark.createDataFrame(rows, VERSION_COLUMNS)
    checks = [*own_checks.DEFAULT_CHECKS, own_checks.OwnCheck("no_low", "confidence = 'low'"), own_checks.OwnCheck("unknown", "state = NULL", None)]
    own = own_checks.usable_checks(spark.createDataFrame(checks, own_checks.CHECKS_TYPE), current)
    found = {r.check_name: (r.passed, r.violations, r.checked) for r in own_checks.run_checks(current, F.lit("2025-01-02").cast("timestamp"), own).collect()}
    assert found == {
        "no_null_states": (True, 0, 9), "explanation_completeness": (True, 0, 9), "fixed_has_version": (False, 2, 9),
        "cve_format": (True, 0, 9), "stalled_cves": (True, 0, 9),
        "fixed_version_semver": (False, 5, 9), "low_confidence": (True, 4, 9), "no_low": (False, 4, 9), "unknown": (True, 0, 9),
    }
    empty = own_checks.run_checks(current.where("false"), F.current_timestamp(), own)
    assert [tuple(r)[1:] for r in empty.collect()] == [(True, 0, 0)] * 9


def test_a_tolerated_share_is_taken_exactly(spark):
    rows = [(f"a{i}", "low" if i < 29 else "high") for i in range(100)]
    current = spark.createDataFrame(rows, "advisory_id string, confidence string")
    for column in ("cve_id", "state", "state_type", "fixed_version", "explanation", "effective_from"):
        current = current.withColumn(column, F.lit(None).cast("timestamp" if column == "effective_from" else "string"))
    own = [own_checks.OwnCheck("at", "confidence = 'low'", 0.29), own_checks.OwnCheck("below", "confidence = 'low'", 0.28)]
    found = {r.check_name: r.passed for r in own_checks.run_checks(current, F.current_timestamp(), own).collect()}
    assert (found["at"], found["below"]) == (True, False)


@pytest.mark.parametrize("check", [
    ("stalled_cves", "true", 0.0), (None, "true", 0.0), ("x", "nonsense = 1", 0.0), ("x", "state =", 0.0), ("x", None, 0.0),
    ("x", "count(*) > 1", 0.0), ("x", "explanation || 'a'", 0.0), ("x", "true", 1.5),
])
def test_unusable_checks_are_refused(spark, check):
    versions = spark.createDataFrame([], VERSION_COLUMNS)
    with pytest.raises(ValueError, match="check"):
        own_checks.usable_checks(spark.createDataFrame([("fine", "true", 0.0), check], own_checks.CHECKS_TYPE), versions)


def order_of(c: str) -> int:
    if c == "~":
        return -1
    return ord(c) + (0 if c.isascii() and c.isalpha() else 256)


def sort_key(version: str):
    """The order of versions written plainly: stretches of other characters and numbers in turn."""
    epoch, rest = re.fullmatch(r"(?:([0-9]+):)?(.*)", version, re.S).groups()
    upstream, _, revision = rest.rpartition("-") if "-" in rest else (rest, "", "")
    parts = []
    for part in (upstream, revision):
        found = re.findall(r"([^0-9]*)([0-9]*)", part)
        pairs = [([*map(order_of, other), 0], int(digits or 0)) for other, digits in found if other or digits]
        parts.append([*(pairs or [([0], 0)]), ([0], -1)])
    return int(epoch or 0), parts


def test_versions_sort_as_debian_orders_them(spark):
    pieces = ["", "0", "1", "01", "10", "~", "a", "Z", ".", "+", "é", "{"]
    versions = ["".join(p) for p in itertools.product(pieces, pieces, ["", "1"], ["", "-1", "-0"])]
    versions += ["1:0", "0:9", "a:1", "1-1-2", "12345678901234567890123", "~~", "~", "1:1:1"]
    df = spark.createDataFrame([(v,) for v in sorted(set(versions))], "v string").select("v", debian_order("v").alias("k"))
    found = sorted((r.k.encode(), r.v) for r in df.collect())
    expected = {v: sort_key(v) for _, v in found}
    for (key, version), (next_key, next_version) in itertools.pairwise(found):
        same = expected[version] == expected[next_version]
        assert (key == next_key) == same and (same or expected[version] < expected[next_version]), (version, next_version)


def test_installed_packages_are_exposed_until_the_fix(spark):
    advisories = [("1", "fixed", " 1.10 "), ("2", "fixed", "1.9"), ("3", "fixed", " "), ("4", "wont_fix", "1.0"), ("5", "not_applicable", "9"), ("6", "fixed", "1.010")]
    rows = [(f"Lib:{i}", f"CVE-{i}", "Lib", state, version) for i, state, version in advisories] + [("x:1", "CVE-1", "x", "unknown", None)]
    current = spark.createDataFrame(rows, "advisory_id string, cve_id string, package_name string, state string, fixed_version string")
    inventory = spark.createDataFrame([("lib", "1.9"), (" LIB", "1.9 "), ("lib", "2"), ("lib", None), ("absent", "1"), (None, "1")], "package_name string, installed_version string")
    found = {}
    for r in exposed_packages(current, inventory).collect():
        found.setdefault((r.package_name, r.installed_version, r.upgrade_to), []).append((r.cve_id[4:], r.fixed_version))
    assert {k: sorted(v) for k, v in found.items()} == {
        ("lib", "1.9", "1.10"): [("1", "1.10"), ("3", None), ("4", None), ("6", "1.010")],
        ("lib", "2", None): [("3", None), ("4", None)],
        ("lib", None, "1.10"): [("1", "1.10"), ("2", "1.9"), ("3", None), ("4", None), ("6", "1.010")],
    }
