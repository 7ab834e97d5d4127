"""Alias components against a plain union-find, and source agreement on small made-up rows."""

from __future__ import annotations

import re

from vulnstate import jobs
from vulnstate.operators import agreement

CVE = re.compile(r"CVE-[0-9]{4}-[0-9]{4,}")


def test_alias_components_match_union_find(spark, small_dir):
    records = jobs.merge_osv_latest(spark, small_dir).select("id", "aliases").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records:
        node = r["id"].strip()
        find(node)
        for a in r["aliases"] or []:
            if a is None or not a.strip():
                continue
            parent[find(a.strip())] = find(node)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        cves = sorted(n for n in nodes if CVE.fullmatch(n))
        for n in nodes:
            if not CVE.fullmatch(n):
                expected[n] = (cves[0] if cves else None, len(nodes))
    got = {
        r["vuln_id"]: (r["canonical_cve"], r["component_size"])
        for r in jobs.vulnerability_alias_resolution(spark, small_dir).collect()
    }
    assert got == expected


def test_agreement_and_dissent(spark):
    # Made-up observations of three advisories.
    obs = spark.createDataFrame(
        [
            ("corpus", "CVE-2024-0001", "a", None, True, "1.0", None),
            ("osv", "CVE-2024-0001", "a", None, True, "1.1", None),
            ("corpus", "CVE-2024-0002", "b", None, False, None, None),
            ("osv", "CVE-2024-0002", "b", None, True, "2.0", None),
            ("overrides", "CVE-2024-0002", None, "not_applicable", None, None, None),
            ("corpus", "CVE-2024-0003", "c", None, None, None, None),
            ("nvd", "CVE-2024-0003", None, None, None, None, "none"),
        ],
        "source_id string, cve_id string, package_name string, status string, fix_available boolean, "
        "fixed_version string, rejection_status string",
    )
    got = {r["advisory_id"]: r for r in agreement.agreement_confidence(obs).collect()}
    assert got["a:CVE-2024-0001"]["agreement_confidence"] == "high"
    assert got["a:CVE-2024-0001"]["majority_stance"] == "fixed"
    b = got["b:CVE-2024-0002"]
    assert (b["stating_sources"], b["majority_stance"], b["agreement_confidence"]) == (3, None, "low")
    assert got["c:CVE-2024-0003"]["agreement_confidence"] == "low"
    current = spark.createDataFrame(
        [("b:CVE-2024-0002", "not_applicable", "final", "R0:csv_override"),
         ("a:CVE-2024-0001", "fixed", "final", "R2:upstream_fix")],
        "advisory_id string, state string, state_type string, decision_rule string",
    )
    dissent = {(r["advisory_id"], r["source_id"], r["source_stance"]) for r in agreement.dissent(obs, current).collect()}
    assert dissent == {("b:CVE-2024-0002", "corpus", "affected"), ("b:CVE-2024-0002", "osv", "fixed")}
