"""Reference SQL (DuckDB dialect) stating what the latest run's jobs return.

The statements read the feed tables registered as views under their own names
(``feed_runs``, ``fetch_log``, ``corpus_docs``, ``override_lines``, ``nvd_records``,
``osv_records``, ``distro_notices``, ``audit_probes``). They are an independent
statement of the rules, used by the tests to check the Spark jobs row for row.
"""

from __future__ import annotations

from pathlib import Path

ADVISORY_CHAIN = (Path(__file__).with_name("advisory_chain.sql")).read_text()


def _over_chain(select: str) -> str:
    return "WITH\n" + ADVISORY_CHAIN + "\n" + select


# Final selections over the chain, by job name.
_SELECTS = {
    "last_good_landing": "SELECT source, shard_no, fetch_id, run_no, stale FROM last_good_landing",
    "land_corpus": "SELECT * FROM land_corpus",
    "land_overrides": "SELECT * FROM land_overrides",
    "land_nvd": "SELECT * FROM land_nvd",
    "land_osv": "SELECT * FROM land_osv",
    "merge_osv_latest": (
        'SELECT id, member_path, aliases, summary, details, modified, affected, "references", '
        "landed_run AS run_no FROM merge_osv_latest"
    ),
    "stage_corpus": "SELECT * FROM stage_corpus",
    "stage_overrides": "SELECT * FROM stage_overrides",
    "stage_nvd": "SELECT * FROM stage_nvd",
    "stage_osv": "SELECT * FROM stage_osv",
    "cvss_severity": "SELECT * FROM cvss_severity",
    "union_observations": "SELECT * FROM union_observations",
    "advisory_keys": "SELECT * FROM advisory_keys",
    "resolve_overrides": "SELECT * FROM resolve_overrides",
    "nvd_signals": "SELECT * FROM nvd_signals",
    "osv_signals": "SELECT * FROM osv_signals",
    "corpus_signals": "SELECT * FROM corpus_signals",
    "contributing_sources": "SELECT * FROM contributing_sources",
    "enrich_advisories": "SELECT * FROM enrich_advisories",
    "decision_inputs": "SELECT * FROM decision_inputs",
    "decide_advisories": "SELECT * FROM decide_advisories",
    "current_advisories": "SELECT * FROM current_advisories",
    "full_advisory_run": "SELECT * FROM current_advisories",
    "primary_advisory": "SELECT * FROM primary_advisory",
    "packages_by_cve": "SELECT * FROM packages_by_cve",
    "rollup_by_cve": "SELECT * FROM rollup_by_cve",
    "state_distribution": (
        "SELECT state, count(*)::BIGINT AS advisories, sum(count(*)) OVER ()::BIGINT AS total "
        "FROM current_advisories GROUP BY state ORDER BY advisories DESC, state"
    ),
    "rules_fired": "SELECT decision_rule, count(*)::BIGINT AS advisories FROM current_advisories GROUP BY decision_rule",
    "check_coverage": (
        "SELECT k.advisory_id, k.cve_id, k.package_name FROM advisory_keys k "
        "ANTI JOIN current_advisories c USING (advisory_id)"
    ),
    "check_duplicates": (
        "SELECT advisory_id, count(*)::BIGINT AS decisions FROM decide_advisories GROUP BY advisory_id HAVING count(*) > 1"
    ),
    "check_final_evidence": (
        "SELECT advisory_id, state FROM decide_advisories WHERE state_type = 'final' AND (evidence IS NULL OR "
        "(evidence.csv_override IS NULL AND NOT coalesce(evidence.is_rejected, false) "
        "AND NOT coalesce(evidence.fix_available, false)))"
    ),
    "lookup_cve": (
        "SELECT advisory_id, cve_id, package_name, state, fixed_version, confidence, explanation "
        "FROM current_advisories WHERE cve_id IN (SELECT upper(trim(cve_id)) FROM audit_probes) "
        "ORDER BY cve_id, package_name NULLS LAST"
    ),
    "apply_rule_chain": (
        "SELECT e.advisory_id, "
        "CASE WHEN e.override_status = 'not_applicable' THEN 'not_applicable' WHEN e.is_rejected THEN 'not_applicable' "
        "WHEN e.fix_available AND e.fixed_version IS NOT NULL AND e.fixed_version <> '' THEN 'fixed' "
        "WHEN NOT coalesce(d.has_signal, false) THEN 'under_investigation' ELSE 'pending_upstream' END AS state, "
        "CASE WHEN e.override_status = 'not_applicable' OR e.is_rejected "
        "OR (e.fix_available AND e.fixed_version <> '') THEN 'final' ELSE 'non_final' END AS state_type, "
        "CASE WHEN e.override_status = 'not_applicable' OR e.is_rejected "
        "OR (e.fix_available AND e.fixed_version <> '') THEN 'high' "
        "WHEN NOT coalesce(d.has_signal, false) THEN 'low' ELSE 'medium' END AS confidence, "
        "CASE WHEN e.override_status = 'not_applicable' THEN 'CSV_OVERRIDE' WHEN e.is_rejected THEN 'NVD_REJECTED' "
        "WHEN e.fix_available AND e.fixed_version <> '' THEN 'UPSTREAM_FIX' "
        "WHEN NOT coalesce(d.has_signal, false) THEN 'NEW_CVE' ELSE 'AWAITING_FIX' END AS reason_code, "
        "CASE WHEN e.override_status = 'not_applicable' THEN 'R0' WHEN e.is_rejected THEN 'R1' "
        "WHEN e.fix_available AND e.fixed_version <> '' THEN 'R2' "
        "WHEN NOT coalesce(d.has_signal, false) THEN 'R5' ELSE 'R6' END AS applied_rule, "
        "CASE WHEN e.override_status = 'not_applicable' THEN NULL WHEN e.is_rejected THEN NULL "
        "WHEN e.fix_available AND e.fixed_version <> '' THEN e.fixed_version END AS fixed_version "
        "FROM enrich_advisories e JOIN decision_inputs d USING (advisory_id)"
    ),
    "latest_distro_notices": (
        "SELECT upper(trim(cve_id)) AS cve_id, lower(trim(package)) AS package, distro, notice_id, "
        "CASE WHEN replace(lower(trim(distro_status)), '-', '_') = 'won''t fix' THEN 'wont_fix' "
        "ELSE replace(lower(trim(distro_status)), '-', '_') END AS distro_status, "
        "distro_notes, distro_url, published_at FROM distro_notices "
        "QUALIFY row_number() OVER (PARTITION BY upper(trim(cve_id)), lower(trim(package)), distro "
        "ORDER BY published_at DESC, notice_id DESC) = 1"
    ),
}
_SELECTS.update(
    {
        "trace_rules": (
            "SELECT advisory_id, rule_id, priority, matched, CASE WHEN matched THEN state END AS result_state, "
            "is_winner, rules_evaluated FROM trace_rules"
        ),
        "render_explanations": "SELECT advisory_id, reason_code, explanation FROM render_explanations",
        "explanation_context": (
            "SELECT advisory_id, explanation, reason_code, coalesce(confidence, 'unknown') AS confidence, "
            "coalesce(applied_rule, 'unknown') AS applied_rule, coalesce(source_count, 0)::BIGINT AS source_count, "
            "list_sort(coalesce(contributing_sources, []::VARCHAR[])) AS contributing_sources FROM render_explanations"
        ),
        "distro_rule_decisions": "SELECT * FROM distro_rule_decisions",
        "rule_change_impact": (
            "SELECT b.state AS baseline_state, p.state AS proposed_state, "
            "CASE b.decision_rule WHEN 'R0:csv_override' THEN 'R0' WHEN 'R1:nvd_rejected' THEN 'R1' "
            "WHEN 'R2:upstream_fix' THEN 'R2' WHEN 'R5:under_investigation' THEN 'R5' ELSE 'R6' END AS baseline_rule, "
            "p.applied_rule AS proposed_rule, count(*)::BIGINT AS advisories "
            "FROM decide_advisories b JOIN distro_rule_decisions p USING (advisory_id) GROUP BY ALL"
        ),
        "filter_nvd_records": "SELECT * FROM filter_nvd_records",
        "filter_osv_records": "SELECT * FROM filter_osv_records",
        "cap_records": "SELECT * FROM cap_records",
        "observation_ids": "SELECT source_id, id_text, left(md5(id_text), 16) AS observation_id FROM observation_ids",
        "changed_shards": "SELECT * FROM changed_shards",
        "source_health": "SELECT * FROM source_health",
        "staleness_score": "SELECT * FROM staleness_score",
        "normalize_package_case": (
            "SELECT DISTINCT p || ':' || cve_id AS advisory_id, cve_id, p AS package_name FROM ("
            "SELECT cve_id, CASE WHEN source_id = 'corpus' THEN lower(package_name) ELSE package_name END AS p "
            "FROM union_observations WHERE package_name IS NOT NULL AND cve_id IS NOT NULL)"
        ),
        "merge_nvd_latest": (
            "SELECT cve_key AS cve_id, cve, last_modified, fetch_id, page_no, item_no, landed_run AS run_no "
            "FROM nvd_latest"
        ),
        "export_current_json": (
            "SELECT advisory_id, cve_id, package_name, state, state_type, fixed_version, confidence, explanation, "
            "reason_code, contributing_sources, dissenting_sources, "
            "strftime(decided_at, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS decided_at, run_id FROM current_advisories"
        ),
    }
)
_SELECTS["apply_rules_with_fallback"] = _SELECTS["apply_rule_chain"]

# Statements that read the feed tables directly, without the chain.
_STANDALONE = {
    "conform_landed_schema": (
        "SELECT id, modified, NULL::VARCHAR AS withdrawn, NULL::VARCHAR[] AS severity FROM osv_records"
    ),
}

REFERENCE_SQL = {
    name: (select if name == "latest_distro_notices" else _over_chain(select)) for name, select in _SELECTS.items()
}
REFERENCE_SQL.update(_STANDALONE)


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return dict(REFERENCE_SQL)
