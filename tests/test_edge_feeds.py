"""Two made-up runs of small, dirty feeds that exercise the parsing and precedence rules.

All ids, package names, versions and texts below are invented for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, spark_rows
from feeds import body, nvd_cve, osv_affected, ts, write_feeds
from vulnstate import jobs
from vulnstate.sql import reference_sql

RUN1 = "2025-01-01 02:00:00"
RUN2 = "2025-02-01 02:00:00"


def _corpus_run1():
    return body(
        [
            (
                "pkg-a",
                [
                    ("CVE-2024-0001", {"fixed_version": "1.2.3"}),
                    ("CVE-2024-0002", {}),
                    ("cve-2024-0003", {}),
                    ("CVE-2024-0010", {"fixed_version": None, "note": "x"}),
                ],
            ),
            ("Pkg-A ", [("CVE-2024-0001", None)]),
            ("   ", [("CVE-2024-0009", {})]),
            ("arr", ["x", "y"]),
            (
                "pkg-b",
                [
                    ("CVE-2024-0004", "text"),
                    ("CVE-24-1", {}),
                    ("CVE-2024-0005", {"fixed_version": ""}),
                    ("GHSX-0001", {}),
                ],
            ),
            ("pkg-a", [("CVE-2024-0001", {"fixed_version": "9.9"}), ("CVE-2024-0011", {})]),
        ]
    )


def _corpus_run2():
    return body(
        [
            ("pkg-a", [("CVE-2024-0001", {"fixed_version": "1.2.3"}), ("CVE-2024-0002", {})]),
            ("pkg-b", [("CVE-2024-0005", {"fixed_version": ""}), ("CVE-2024-0004", {"fixed_version": "3.0"})]),
            ("pkg-d", []),
        ]
    )


@pytest.fixture(scope="module")
def edge_dir(spark):
    tables = {
        "feed_runs": [
            {"run_no": 1, "run_id": "run_01", "run_ts": ts(RUN1), "label": "first"},
            {"run_no": 2, "run_id": "run_02", "run_ts": ts(RUN2), "label": "second"},
        ],
        "fetch_log": [
            {"fetch_id": 11, "run_no": 1, "source": "corpus", "shard_no": 0, "started_at": ts("2025-01-01 01:00:00"), "status": "ok"},
            {"fetch_id": 12, "run_no": 1, "source": "corpus", "shard_no": 1, "started_at": ts("2025-01-01 01:01:00"), "status": "ok"},
            {"fetch_id": 13, "run_no": 1, "source": "overrides", "shard_no": 0, "started_at": ts("2025-01-01 01:02:00"), "status": "not_found"},
            {"fetch_id": 14, "run_no": 1, "source": "nvd", "shard_no": 0, "started_at": ts("2025-01-01 01:03:00"), "status": "ok"},
            {"fetch_id": 15, "run_no": 1, "source": "osv", "shard_no": 0, "started_at": ts("2025-01-01 01:04:00"), "status": "ok"},
            {"fetch_id": 21, "run_no": 2, "source": "corpus", "shard_no": 0, "started_at": ts("2025-02-01 01:00:00"), "status": "ok"},
            {"fetch_id": 22, "run_no": 2, "source": "corpus", "shard_no": 1, "started_at": ts("2025-02-01 01:01:00"), "status": "error", "error_text": "timeout"},
            {"fetch_id": 23, "run_no": 2, "source": "overrides", "shard_no": 0, "started_at": ts("2025-02-01 01:02:00"), "status": "ok"},
            {"fetch_id": 24, "run_no": 2, "source": "nvd", "shard_no": 0, "started_at": ts("2025-02-01 01:03:00"), "status": "ok"},
            {"fetch_id": 25, "run_no": 2, "source": "osv", "shard_no": 0, "started_at": ts("2025-02-01 01:04:00"), "status": "ok"},
        ],
        "corpus_docs": [
            {"fetch_id": 11, "shard_no": 0, "fetched_at": ts("2025-01-01 01:00:00"), "body": _corpus_run1()},
            # A body cut off in transfer: it cannot be used and the shard has no good landing yet.
            {"fetch_id": 12, "shard_no": 1, "fetched_at": ts("2025-01-01 01:01:00"), "body": '{"pkg-c": {"CVE-2024-0006": {'},
            {"fetch_id": 21, "shard_no": 0, "fetched_at": ts("2025-02-01 01:00:00"), "body": _corpus_run2()},
        ],
        "override_lines": [
            {"fetch_id": 23, "line_no": 1, "cve_id": " CVE-2024-0002\t", "package": "PKG-A", "status": " Not_Applicable",
             "internal_status": "vendor, says no"},
            {"fetch_id": 23, "line_no": 1, "cve_id": " CVE-2024-0002\t", "package": "PKG-A", "status": " Not_Applicable",
             "internal_status": "vendor, says no"},
            {"fetch_id": 23, "line_no": 2, "cve_id": "CVE-2024-0004", "package": "", "status": "not_applicable",
             "internal_status": ""},
            {"fetch_id": 23, "line_no": 3, "cve_id": "cve-2024-0005", "package": "pkg-b", "status": "not_applicable"},
            {"fetch_id": 23, "line_no": 4, "cve_id": "  ", "package": "pkg-b", "status": "not_applicable"},
            {"fetch_id": 23, "line_no": 5, "cve_id": "CVE-2024-0002", "package": "pkg-a", "status": "wont_fix",
             "internal_status": "zz later"},
            {"fetch_id": 23, "line_no": 6, "cve_id": "CVE-2024-0011", "package": "pkg-a", "status": "under_review"},
            {"fetch_id": 23, "line_no": 7, "cve_id": "CVE-2024-0008", "package": "pkg-x", "status": None},
        ],
        "nvd_records": [
            {"fetch_id": 14, "page_no": 0, "item_no": 0, "total_results": 5,
             "cve": nvd_cve("CVE-2024-0001", v31=[(7.5, "AV:N")], descriptions=[("en", ""), ("fr", "texte")],
                            urls=["https://example.invalid/a", ""])},
            {"fetch_id": 14, "page_no": 0, "item_no": 1, "total_results": 5,
             "cve": nvd_cve("CVE-2024-0002", status="Rejected", v2=[(5.0, "AV:L")])},
            {"fetch_id": 14, "page_no": 0, "item_no": 2, "total_results": 5, "cve": nvd_cve(None)},
            {"fetch_id": 14, "page_no": 0, "item_no": 3, "total_results": 5,
             "cve": nvd_cve("cve-2024-0004 ", v31=[], v30=[(9.0, "AV:N/C")], descriptions=[("en", "desc")])},
            {"fetch_id": 14, "page_no": 0, "item_no": 4, "total_results": 5,
             "cve": nvd_cve("CVE-2024-0005", status="rejected", modified="not a time", v31=[(0.0, "v")])},
            {"fetch_id": 24, "page_no": 0, "item_no": 0, "total_results": 2,
             "cve": nvd_cve("CVE-2024-0001", modified="2024-11-01T10:00:00.000", v31=[(1.0, "old")])},
            {"fetch_id": 24, "page_no": 0, "item_no": 1, "total_results": 2,
             "cve": nvd_cve("CVE-2024-0005", status="Disputed", modified="2025-01-15T00:00:00", v31=[(4.0, "new")])},
        ],
        "osv_records": [
            {"fetch_id": 15, "member_path": "Debian/OSV-1.json", "id": "OSV-1", "aliases": ["GHSA-x", "CVE-2024-0001"],
             "summary": "first", "modified": "2024-12-01T00:00:00Z",
             "affected": [osv_affected("pkg-a", "Debian:12", [[""], ["1.10"]]),
                          osv_affected("pkg-a", "Debian:12", [["1.9"]]),
                          osv_affected("PKG-E", "PyPI", [[]])],
             "references": [{"type": "WEB", "url": "https://example.invalid/o"}]},
            {"fetch_id": 15, "member_path": "PyPI/OSV-2.json", "id": "OSV-2", "aliases": ["cve-2024-0002"],
             "summary": "", "modified": None, "affected": [osv_affected("pkg-a", "PyPI", [["2.0"]])], "references": []},
            {"fetch_id": 15, "member_path": "OSV-3.json", "id": "OSV-3", "aliases": ["CVE-2024-0004", "CVE-2024-0099"],
             "summary": None, "modified": "2025-02-30T25:61:00Z", "affected": None, "references": []},
            {"fetch_id": 15, "member_path": "npm/OSV-4.json", "id": "OSV-4", "aliases": ["GHSA-y"],
             "summary": "s", "modified": "2024-12-01T00:00:00Z",
             "affected": [osv_affected(None, None, [["1"]])], "references": []},
            {"fetch_id": 25, "member_path": "Debian/OSV-1.json", "id": "OSV-1", "aliases": ["GHSA-x", "CVE-2024-0001"],
             "summary": "stale re-send", "modified": "2024-10-01T00:00:00Z",
             "affected": [osv_affected("pkg-a", "Debian:12", [["0.1"]])], "references": []},
            {"fetch_id": 25, "member_path": "OSV-3.json", "id": "OSV-3", "aliases": ["CVE-2024-0004"],
             "summary": "now dated", "modified": "2025-01-20T00:00:00Z",
             "affected": [osv_affected("pkg-b", "Go", [["3.1"]])], "references": []},
        ],
        "distro_notices": [
            {"notice_id": 1, "cve_id": "cve-2024-0011 ", "package": "PKG-A", "distro": "debian", "distro_status": "Not-Affected",
             "distro_url": "u", "published_at": ts("2025-01-01 00:00:00")},
            {"notice_id": 2, "cve_id": "CVE-2024-0011", "package": "pkg-a", "distro": "ubuntu", "distro_status": "won't fix",
             "distro_url": "u", "published_at": ts("2025-01-02 00:00:00")},
        ],
        "audit_probes": [
            {"probe_id": 1, "cve_id": " cve-2024-0001", "package_name": None, "as_of": ts(RUN1)},
            {"probe_id": 2, "cve_id": "CVE-2024-0002", "package_name": "pkg-a ", "as_of": None},
        ],
    }
    return write_feeds(spark, tables)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, edge_dir, name):
    expected = duck(edge_dir, reference_sql()[name])
    got = spark_rows(getattr(jobs, name)(spark, edge_dir))
    assert diff(got, expected) == ""


def test_corpus_keeps_first_of_repeated_keys(spark, edge_dir):
    rows = {r["observation_id"]: r for r in jobs.land_corpus(spark, edge_dir, 1).collect()}
    first = [r for r in rows.values() if r["package_name"] == "pkg-a" and r["cve_id"] == "CVE-2024-0001"]
    assert len(first) == 1 and first[0]["fixed_version"] == "1.2.3"
    keys = {(r["package_name"], r["cve_id"]) for r in rows.values()}
    assert ("pkg-a", "CVE-2024-0011") in keys and ("arr", None) not in keys
    assert not any(c.startswith("GHSX") for _, c in keys)


def test_unparseable_body_is_unhealthy_and_quarantined(spark, edge_dir):
    health = {r["source_id"]: r for r in jobs.source_health(spark, edge_dir, 1).collect()}
    assert health["corpus"]["healthy"] is False and health["corpus"]["error"] == "unparseable body"
    assert health["overrides"]["healthy"] is True and health["overrides"]["records_loaded"] == 0
    assert health["nvd"]["records_loaded"] == 5
    rejects = {(r["source"], r["reason"]): r["failures"] for r in jobs.rejected_feed_records(spark, edge_dir, 1).collect()}
    assert rejects[("corpus", "unparseable body")] == 1
    assert rejects[("corpus", "package value not object")] == 1
    # 'cve-2024-0003' (lower case) and 'GHSX-0001'; 'CVE-24-1' passes here and is flagged in staging.
    assert rejects[("corpus", "cve key not CVE-")] == 2
    assert rejects[("nvd", "missing id")] == 1
    assert rejects[("osv", "missing cve and package")] == 1


def test_failed_shard_keeps_last_good_landing(spark, edge_dir):
    chosen = {(r["source"], r["shard_no"]): r for r in jobs.last_good_landing(spark, edge_dir, 2).collect()}
    assert chosen[("corpus", 0)]["fetch_id"] == 21 and not chosen[("corpus", 0)]["stale"]
    assert ("corpus", 1) not in chosen
    assert chosen[("overrides", 0)]["fetch_id"] == 23


def test_late_nvd_resend_does_not_replace_newer(spark, edge_dir):
    nvd = {r["cve_id"]: r for r in jobs.land_nvd(spark, edge_dir, 2).collect()}
    assert nvd["CVE-2024-0001"]["cvss_score"] == 7.5
    # The English text is empty, so the first description of any language is used: the same one.
    assert nvd["CVE-2024-0001"]["notes"] == ""
    assert nvd["CVE-2024-0004"]["cvss_score"] == 9.0
    # An unparseable time ranks lowest, so any dated re-send replaces it.
    assert nvd["CVE-2024-0005"]["rejection_status"] == "disputed"


def test_osv_entries_merge_and_fix_rules(spark, edge_dir):
    rows = jobs.land_osv(spark, edge_dir, 1).collect()
    merged = [r for r in rows if r["osv_id"] == "OSV-1" and r["package_name"] == "pkg-a"]
    assert len(merged) == 1
    assert merged[0]["fix_available"] is True and merged[0]["fixed_version"] == "1.10"
    no_fix = [r for r in rows if r["package_name"] == "PKG-E"][0]
    assert no_fix["fix_available"] is False and no_fix["status"] == "affected"
    # OSV-2's only CVE alias is lower-cased, so it has no CVE and is dropped in staging.
    assert [r["cve_id"] for r in rows if r["osv_id"] == "OSV-2"] == [None]


def test_override_precedence(spark, edge_dir):
    staged = {(r["cve_id"], r["package_name"]): r for r in jobs.stage_overrides(spark, edge_dir, 2).collect()}
    assert staged[("CVE-2024-0002", "pkg-a")]["status"] == "not_applicable"
    assert staged[("CVE-2024-0004", None)]["status"] == "not_applicable"
    current = {r["advisory_id"]: r for r in jobs.current_advisories(spark, edge_dir, 2).collect()}
    assert current["pkg-a:CVE-2024-0002"]["reason_code"] == "CSV_OVERRIDE"
    assert current["pkg-a:CVE-2024-0002"]["explanation"] == (
        "Marked as not applicable by the security team. Reason: Internal classification: vendor, says no."
    )
    # A package override with another status shadows nothing it cannot decide: pending at high.
    assert current["pkg-a:CVE-2024-0011"]["state"] == "pending_upstream"
    assert current["pkg-a:CVE-2024-0011"]["confidence"] == "high"
    # CVE-wide override reaches every package of its CVE.
    assert current["pkg-b:CVE-2024-0004"]["reason_code"] == "CSV_OVERRIDE"
    assert current["pkg-b:CVE-2024-0004"]["dissenting_sources"] == ["osv"]
    # An empty corpus version hides nothing else and still counts as a version.
    assert current["pkg-b:CVE-2024-0005"]["state"] == "pending_upstream"
    assert current["pkg-x:CVE-2024-0008"]["contributing_sources"] == ["overrides"]


def test_distro_rules_use_latest_notice(spark, edge_dir):
    rows = {r["advisory_id"]: r for r in jobs.distro_rule_decisions(spark, edge_dir, 2).collect()}
    r = rows["pkg-a:CVE-2024-0011"]
    assert (r["distro"], r["distro_status"], r["state"], r["applied_rule"]) == ("ubuntu", "wont_fix", "wont_fix", "R4")


def test_normalized_case_never_adds_keys(spark, edge_dir):
    plain = jobs.advisory_keys(spark, edge_dir, 1)
    folded = jobs.normalize_package_case(spark, edge_dir, 1)
    expected = plain.select(F.lower("package_name").alias("p"), "cve_id").distinct()
    assert folded.count() == expected.count() <= plain.count()


def test_state_as_of_and_timeline(spark, edge_dir):
    answers = jobs.state_as_of(spark, edge_dir).collect()
    first = [a for a in answers if a["probe_id"] == 1]
    assert {a["advisory_id"] for a in first} >= {"pkg-a:CVE-2024-0001"}
    assert all(str(a["effective_from"]) <= RUN1 for a in first)
    # Probe 2 names a package that is trimmed but not case-folded.
    assert [a["advisory_id"] for a in answers if a["probe_id"] == 2] == ["pkg-a:CVE-2024-0002"]
