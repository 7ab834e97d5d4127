-- Reference SQL (DuckDB) for the decision chain of the latest run, written independently
-- of the Spark code from the same rules: the feeds in force (last good corpus shards and
-- override file, NVD and OSV merged as of the run), landing, staging, the union, the
-- per-advisory signals, decision inputs, the rule chain and the published explanation.
-- Each named CTE below is the reference result of the job of the same name.
params AS (
    SELECT max(run_no) AS n FROM feed_runs
),
the_run AS (
    SELECT r.run_no, r.run_id, r.run_ts FROM feed_runs r JOIN params p ON r.run_no = p.n
),
fetches AS (
    SELECT f.* FROM fetch_log f JOIN params p ON f.run_no <= p.n
),
-- Corpus shards in force: per shard the newest ok fetch whose body is one JSON object.
corpus_chosen AS (
    SELECT f.fetch_id, f.shard_no, f.run_no, d.fetched_at, d.body
    FROM fetches f JOIN corpus_docs d USING (fetch_id)
    WHERE f.source = 'corpus' AND f.status = 'ok'
      AND CASE WHEN json_valid(d.body) THEN json_type(d.body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY f.shard_no ORDER BY f.run_no DESC, f.fetch_id DESC) = 1
),
override_chosen AS (
    SELECT f.fetch_id, f.run_no
    FROM fetches f
    WHERE f.source = 'overrides' AND f.status IN ('ok', 'not_found')
    QUALIFY row_number() OVER (ORDER BY f.run_no DESC, f.fetch_id DESC) = 1
),
last_good_landing AS (
    SELECT 'corpus' AS source, shard_no, fetch_id, run_no, run_no < (SELECT n FROM params) AS stale FROM corpus_chosen
    UNION ALL
    SELECT 'overrides', 0, fetch_id, run_no, run_no < (SELECT n FROM params) FROM override_chosen
),
corpus_packages AS (
    SELECT c.fetch_id, c.shard_no, c.fetched_at, p.key AS package, p.value AS package_value, p.type AS package_type,
           p.id AS package_pos
    FROM corpus_chosen c, json_each(c.body) p
),
corpus_entries AS (
    SELECT k.shard_no, k.fetched_at, k.package, k.package_pos, e.key AS cve_key, e.value AS cve_value,
           e.type AS cve_type, e.id AS cve_pos
    FROM corpus_packages k, json_each(k.package_value) e
    WHERE k.package_type = 'OBJECT' AND starts_with(e.key, 'CVE-')
),
corpus_versions AS (
    SELECT *,
           CASE WHEN cve_type = 'OBJECT' AND json_type(cve_value, '$.fixed_version') = 'VARCHAR'
                THEN json_extract_string(cve_value, '$.fixed_version') END AS fixed_version
    FROM corpus_entries
),
land_corpus AS (
    SELECT left(md5('corpus:' || package || ':' || cve_key), 16) AS observation_id,
           'corpus' AS source_id,
           cve_key AS cve_id,
           package AS package_name,
           CASE WHEN fixed_version <> '' THEN 'fixed' END AS status,
           CASE WHEN fixed_version <> '' THEN true END AS fix_available,
           fixed_version,
           fetched_at AS observed_at,
           CASE cve_type WHEN 'VARCHAR' THEN json_extract_string(cve_value, '$') WHEN 'NULL' THEN NULL
                ELSE CAST(cve_value AS VARCHAR) END AS raw_payload,
           (SELECT run_id FROM the_run) AS run_id
    FROM corpus_versions
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY shard_no, package_pos, cve_pos) = 1
),
override_raw AS (
    SELECT DISTINCT l.*
    FROM override_lines l JOIN override_chosen c USING (fetch_id)
),
override_stripped AS (
    SELECT line_no,
           trim(cve_id, ' ' || chr(9) || chr(10) || chr(13)) AS cve,
           nullif(trim(package, ' ' || chr(9) || chr(10) || chr(13)), '') AS pkg,
           lower(nullif(trim(status, ' ' || chr(9) || chr(10) || chr(13)), '')) AS st,
           nullif(trim(fixed_version, ' ' || chr(9) || chr(10) || chr(13)), '') AS fv,
           nullif(trim(internal_status, ' ' || chr(9) || chr(10) || chr(13)), '') AS internal
    FROM override_raw
),
land_overrides AS (
    SELECT left(md5(CASE WHEN pkg IS NULL THEN 'overrides:' || cve ELSE 'overrides:' || pkg || ':' || cve END), 16)
               AS observation_id,
           'overrides' AS source_id,
           cve AS cve_id,
           pkg AS package_name,
           st AS status,
           fv AS fixed_version,
           'Internal classification: ' || internal AS notes,
           (SELECT run_id FROM the_run) AS run_id
    FROM override_stripped
    WHERE starts_with(cve, 'CVE-')
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY line_no) = 1
),
nvd_in_force AS (
    SELECT r.*, f.run_no AS landed_run,
           upper(trim(r.cve.id)) AS cve_key,
           CASE WHEN regexp_full_match(r.cve.lastModified,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_cast(r.cve.lastModified AS TIMESTAMP) END AS last_modified
    FROM nvd_records r JOIN fetches f ON f.fetch_id = r.fetch_id AND f.source = 'nvd'
),
nvd_latest AS (
    SELECT * FROM nvd_in_force
    WHERE cve_key IS NOT NULL AND cve_key <> ''
    QUALIFY row_number() OVER (PARTITION BY cve_key ORDER BY last_modified DESC NULLS LAST, landed_run DESC,
                                fetch_id DESC, page_no DESC, item_no DESC) = 1
),
nvd_metric AS (
    SELECT *,
           CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1]
                WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1]
                WHEN len(cve.metrics.cvssMetricV2) > 0 THEN cve.metrics.cvssMetricV2[1] END AS metric,
           list_filter(cve.descriptions, lambda d: d.lang = 'en')[1].value AS english,
           list_filter(list_transform(cve."references", lambda x: x.url), lambda u: u IS NOT NULL AND u <> '') AS urls
    FROM nvd_latest
),
land_nvd AS (
    SELECT left(md5('nvd:' || cve_key), 16) AS observation_id,
           cve_key AS cve_id,
           CASE cve.vulnStatus WHEN 'Rejected' THEN 'rejected' WHEN 'Disputed' THEN 'disputed' ELSE 'none' END
               AS rejection_status,
           metric.cvssData.baseScore AS cvss_score,
           metric.cvssData.vectorString AS cvss_vector,
           CASE WHEN english IS NOT NULL AND english <> '' THEN english ELSE cve.descriptions[1].value END AS notes,
           CASE WHEN len(urls) > 0 THEN urls END AS "references",
           last_modified AS source_updated_at,
           (SELECT run_id FROM the_run) AS run_id
    FROM nvd_metric
),
osv_in_force AS (
    SELECT r.*, f.run_no AS landed_run,
           CASE WHEN regexp_full_match(r.modified,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                THEN try_cast(rtrim(r.modified, 'Z') AS TIMESTAMP) END AS modified_ts
    FROM osv_records r JOIN fetches f ON f.fetch_id = r.fetch_id AND f.source = 'osv'
),
merge_osv_latest AS (
    SELECT * FROM osv_in_force
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_ts DESC NULLS LAST, landed_run DESC,
                                fetch_id DESC, member_path DESC) = 1
),
osv_entries AS (
    SELECT o.id, o.aliases, o.summary, o."references", i AS pos,
           CASE WHEN len(o.affected) > 0 THEN o.affected[i] END AS entry
    FROM merge_osv_latest o,
         generate_series(1, CASE WHEN len(o.affected) > 0 THEN len(o.affected) ELSE 1 END) s(i)
),
osv_entry_fixes AS (
    SELECT *,
           list_filter(list_transform(entry.ranges,
                                      lambda r: list_filter(r.events, lambda ev: ev.fixed IS NOT NULL)[1].fixed),
                       lambda f: f IS NOT NULL) AS fixes
    FROM osv_entries
),
osv_entry_values AS (
    SELECT id, aliases, summary, "references", pos, entry.package.name AS name,
           entry.package.ecosystem AS ecosystem,
           coalesce(len(fixes), 0) > 0 AS fix_available,
           coalesce(list_filter(fixes, lambda f: f <> '')[1], CASE WHEN len(fixes) > 0 THEN '' END) AS fixed_version
    FROM osv_entry_fixes
),
osv_merged AS (
    SELECT id, name, ecosystem,
           first(aliases) AS aliases, first(summary) AS summary, first("references") AS refs,
           min(pos) AS pos,
           bool_or(fix_available) AS fix_available,
           coalesce(first(fixed_version ORDER BY pos) FILTER (WHERE fixed_version <> ''),
                    max(fixed_version)) AS fixed_version,
           first(fix_available ORDER BY pos) AS first_fix
    FROM osv_entry_values
    GROUP BY id, name, ecosystem
),
land_osv AS (
    SELECT left(md5('osv:' || id || ':' || coalesce(ecosystem, 'none') || ':' || coalesce(name, 'none')), 16)
               AS observation_id,
           id AS osv_id,
           list_filter(aliases, lambda a: starts_with(a, 'CVE-'))[1] AS cve_id,
           name AS package_name,
           ecosystem,
           fix_available,
           fixed_version,
           CASE WHEN NOT first_fix THEN 'affected' END AS status,
           nullif(summary, '') AS notes,
           list_transform(refs, lambda x: x.url) AS "references",
           (SELECT run_id FROM the_run) AS run_id
    FROM osv_merged
    WHERE list_filter(aliases, lambda a: starts_with(a, 'CVE-'))[1] IS NOT NULL OR name IS NOT NULL
),
stage_corpus AS (
    SELECT observation_id,
           CASE WHEN regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}') THEN cve_id END AS cve_id,
           trim(package_name, ' ') AS package_name,
           lower(status) AS status,
           fix_available,
           fixed_version,
           cve_id IS NOT NULL AND NOT regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}') AS has_invalid_cve
    FROM land_corpus
    WHERE package_name IS NOT NULL AND trim(package_name, ' ') <> ''
),
stage_overrides AS (
    SELECT observation_id, cve_id, package_name, status, notes
    FROM (
        SELECT observation_id,
               upper(trim(cve_id, ' ')) AS cve_id,
               nullif(lower(trim(package_name, ' ')), '') AS package_name,
               lower(trim(status, ' ')) AS status,
               notes
        FROM land_overrides
        WHERE cve_id IS NOT NULL AND trim(cve_id, ' ') <> ''
    )
    QUALIFY row_number() OVER (PARTITION BY cve_id, package_name
                               ORDER BY (status = 'not_applicable') DESC NULLS LAST, notes DESC NULLS LAST,
                                        observation_id DESC) = 1
),
stage_nvd AS (
    SELECT observation_id, upper(trim(cve_id, ' ')) AS cve_id, lower(rejection_status) AS rejection_status,
           cvss_score, cvss_vector, notes
    FROM land_nvd
    WHERE cve_id IS NOT NULL AND trim(cve_id, ' ') <> ''
),
stage_osv AS (
    SELECT observation_id, upper(trim(cve_id, ' ')) AS cve_id, lower(trim(package_name, ' ')) AS package_name,
           coalesce(fix_available, false) AS fix_available,
           CASE WHEN trim(fixed_version, ' ') <> '' THEN fixed_version END AS fixed_version,
           notes
    FROM land_osv
    WHERE cve_id IS NOT NULL AND package_name IS NOT NULL
),
cvss_severity AS (
    SELECT cve_id, cvss_score,
           CASE WHEN cvss_score IS NULL THEN NULL WHEN cvss_score >= 9.0 THEN 'critical'
                WHEN cvss_score >= 7.0 THEN 'high' WHEN cvss_score >= 4.0 THEN 'medium'
                WHEN cvss_score >= 0.1 THEN 'low' ELSE 'none' END AS severity
    FROM stage_nvd
),
union_observations AS (
    SELECT observation_id, 'overrides' AS source_id, cve_id, package_name, status, NULL::BOOLEAN AS fix_available,
           NULL::VARCHAR AS fixed_version, NULL::VARCHAR AS rejection_status, NULL::DOUBLE AS cvss_score,
           NULL::VARCHAR AS cvss_vector, notes, 0 AS source_priority
    FROM stage_overrides
    UNION ALL
    SELECT observation_id, 'nvd', cve_id, NULL, NULL, NULL, NULL, rejection_status, cvss_score, cvss_vector, notes, 1
    FROM stage_nvd
    UNION ALL
    SELECT observation_id, 'osv', cve_id, package_name, NULL, fix_available, fixed_version, NULL, NULL, NULL, notes, 2
    FROM stage_osv
    UNION ALL
    SELECT observation_id, 'corpus', cve_id, package_name, status, fix_available, fixed_version, NULL, NULL, NULL,
           NULL, 3
    FROM stage_corpus
    WHERE NOT has_invalid_cve
),
advisory_keys AS (
    SELECT DISTINCT package_name || ':' || cve_id AS advisory_id, cve_id, package_name
    FROM union_observations
    WHERE package_name IS NOT NULL AND cve_id IS NOT NULL
),
resolve_overrides AS (
    SELECT k.advisory_id,
           coalesce(p.status, c.status) AS override_status,
           coalesce(p.notes, c.notes) AS override_reason,
           NULL::TIMESTAMP AS csv_updated_at
    FROM advisory_keys k
    LEFT JOIN (SELECT * FROM stage_overrides WHERE status IS NOT NULL AND package_name IS NOT NULL) p
           ON p.cve_id = k.cve_id AND p.package_name = k.package_name
    LEFT JOIN (SELECT * FROM stage_overrides WHERE status IS NOT NULL AND package_name IS NULL) c
           ON c.cve_id = k.cve_id
),
nvd_signals AS (
    SELECT cve_id, max(rejection_status) AS nvd_rejection_status, max(cvss_score) AS nvd_cvss_score,
           max(cvss_vector) AS nvd_cvss_vector, max(notes) AS nvd_description
    FROM union_observations WHERE source_id = 'nvd' GROUP BY cve_id
),
osv_signals AS (
    SELECT package_name || ':' || cve_id AS advisory_id, coalesce(bool_or(fix_available), false) AS osv_fix_available,
           max(fixed_version) AS osv_fixed_version, max(notes) AS osv_summary
    FROM union_observations WHERE source_id = 'osv' AND package_name IS NOT NULL AND cve_id IS NOT NULL
    GROUP BY package_name, cve_id
),
corpus_signals AS (
    SELECT package_name || ':' || cve_id AS advisory_id, bool_or(fix_available) AS corpus_fix_available,
           max(fixed_version) AS corpus_fixed_version
    FROM union_observations WHERE source_id = 'corpus' AND package_name IS NOT NULL AND cve_id IS NOT NULL
    GROUP BY package_name, cve_id
),
contributing_sources AS (
    SELECT package_name || ':' || cve_id AS advisory_id, list_sort(list(DISTINCT source_id)) AS contributing_sources,
           count(DISTINCT source_id)::BIGINT AS source_count
    FROM union_observations WHERE package_name IS NOT NULL AND cve_id IS NOT NULL
    GROUP BY package_name, cve_id
),
enrich_advisories AS (
    SELECT k.advisory_id, k.cve_id, k.package_name,
           o.override_status, o.override_reason,
           n.nvd_rejection_status, n.nvd_cvss_score,
           s.osv_fix_available, s.osv_fixed_version,
           c.corpus_fix_available, c.corpus_fixed_version,
           coalesce(c.corpus_fix_available, s.osv_fix_available, false) AS fix_available,
           coalesce(c.corpus_fixed_version, s.osv_fixed_version) AS fixed_version,
           n.nvd_cvss_score AS cvss_score,
           n.nvd_rejection_status = 'rejected' AS is_rejected,
           cs.contributing_sources,
           0.0::DOUBLE AS staleness_score
    FROM advisory_keys k
    LEFT JOIN resolve_overrides o USING (advisory_id)
    LEFT JOIN nvd_signals n ON n.cve_id = k.cve_id
    LEFT JOIN osv_signals s USING (advisory_id)
    LEFT JOIN corpus_signals c USING (advisory_id)
    LEFT JOIN contributing_sources cs USING (advisory_id)
),
decision_inputs AS (
    SELECT advisory_id,
           CASE WHEN override_status IS NOT NULL OR (fix_available AND fixed_version IS NOT NULL)
                     OR coalesce(is_rejected, false) THEN 'high'
                WHEN cvss_score IS NOT NULL THEN 'medium' ELSE 'low' END AS confidence,
           override_status IS NOT NULL OR coalesce(is_rejected, false) OR coalesce(fix_available, false)
               OR cvss_score IS NOT NULL AS has_signal,
           len(contributing_sources)::BIGINT AS source_count
    FROM enrich_advisories
),
decided AS (
    SELECT e.*, d.confidence, d.has_signal, d.source_count,
           CASE WHEN e.override_status = 'not_applicable' THEN 0
                WHEN coalesce(e.is_rejected, false) THEN 1
                WHEN coalesce(e.fix_available, false) AND e.fixed_version IS NOT NULL THEN 2
                WHEN NOT d.has_signal THEN 5
                ELSE 6 END AS rule_no
    FROM enrich_advisories e JOIN decision_inputs d USING (advisory_id)
),
decide_advisories AS (
    SELECT advisory_id, cve_id, package_name,
           CASE rule_no WHEN 0 THEN 'not_applicable' WHEN 1 THEN 'not_applicable' WHEN 2 THEN 'fixed'
                        WHEN 5 THEN 'under_investigation' ELSE 'pending_upstream' END AS state,
           CASE WHEN rule_no <= 2 THEN 'final' ELSE 'non_final' END AS state_type,
           CASE WHEN coalesce(fix_available, false) AND fixed_version IS NOT NULL THEN fixed_version END
               AS fixed_version,
           confidence,
           CASE rule_no WHEN 0 THEN 'CSV_OVERRIDE' WHEN 1 THEN 'NVD_REJECTED' WHEN 2 THEN 'UPSTREAM_FIX'
                        WHEN 5 THEN 'NEW_CVE' ELSE 'AWAITING_FIX' END AS reason_code,
           {'csv_override': override_status, 'csv_reason': override_reason, 'is_rejected': is_rejected,
            'fix_available': fix_available, 'fixed_version': fixed_version, 'cvss_score': cvss_score,
            'source_count': source_count} AS evidence,
           CASE rule_no WHEN 0 THEN 'R0:csv_override' WHEN 1 THEN 'R1:nvd_rejected' WHEN 2 THEN 'R2:upstream_fix'
                        WHEN 5 THEN 'R5:under_investigation' ELSE 'R6:pending_upstream' END AS decision_rule,
           contributing_sources,
           CASE WHEN rule_no = 0 AND coalesce(fix_available, false) THEN ['osv'] ELSE []::VARCHAR[] END
               AS dissenting_sources,
           staleness_score,
           (SELECT run_ts FROM the_run) AS decided_at,
           (SELECT run_id FROM the_run) AS run_id
    FROM decided
),
current_advisories AS (
    SELECT advisory_id, cve_id, package_name, state, state_type, fixed_version, confidence,
           CASE reason_code
               WHEN 'CSV_OVERRIDE' THEN 'Marked as not applicable by the security team. Reason: '
                                        || coalesce(evidence.csv_reason, 'Internal policy') || '.'
               WHEN 'NVD_REJECTED' THEN 'This CVE has been rejected by the National Vulnerability Database.'
               WHEN 'UPSTREAM_FIX' THEN 'Fixed in version ' || coalesce(evidence.fixed_version, 'unknown')
                                        || '. Fix available from upstream.'
               WHEN 'NEW_CVE' THEN 'Recently published CVE under analysis. Awaiting upstream signals.'
               WHEN 'AWAITING_FIX' THEN 'No fix currently available upstream. Monitoring for updates.'
               ELSE 'Status determined by enrichment pipeline.' END AS explanation,
           reason_code, evidence, decision_rule, contributing_sources, dissenting_sources, staleness_score,
           decided_at, run_id
    FROM decide_advisories
),
primary_advisory AS (
    SELECT * FROM current_advisories
    QUALIFY row_number() OVER (
        PARTITION BY cve_id
        ORDER BY CASE state WHEN 'under_investigation' THEN 1 WHEN 'pending_upstream' THEN 2 WHEN 'wont_fix' THEN 3
                            WHEN 'not_applicable' THEN 4 WHEN 'fixed' THEN 5 ELSE 99 END,
                 fixed_version DESC NULLS LAST, package_name ASC NULLS LAST) = 1
),
packages_by_cve AS (
    SELECT cve_id, list_sort(list(DISTINCT package_name)) AS affected_packages,
           count(DISTINCT package_name)::BIGINT AS package_count
    FROM current_advisories WHERE package_name IS NOT NULL GROUP BY cve_id
),
rollup_by_cve AS (
    SELECT p.cve_id AS advisory_id, p.cve_id, p.state, p.state_type, p.fixed_version, p.confidence, p.explanation,
           p.reason_code, p.evidence, p.decision_rule, p.contributing_sources, p.dissenting_sources,
           p.staleness_score, p.decided_at, p.run_id, k.affected_packages, k.package_count,
           p.package_name AS primary_package,
           CASE WHEN k.package_count > 1
                THEN 'This CVE affects ' || k.package_count || ' packages. Showing state for primary package: '
                     || coalesce(p.package_name, 'N/A') || '. ' || p.explanation
                ELSE p.explanation END AS explanation_with_context
    FROM primary_advisory p JOIN packages_by_cve k USING (cve_id)
)
,
-- Library rule chain (each rule's own outputs), its trace and rendered explanations.
library_inputs AS (
    SELECT e.*, d.confidence AS signal_confidence, d.has_signal, d.source_count
    FROM enrich_advisories e JOIN decision_inputs d USING (advisory_id)
),
library_matches AS (
    SELECT *,
           coalesce(override_status = 'not_applicable', false) AS m0,
           coalesce(is_rejected, false) AS m1,
           coalesce(fix_available AND fixed_version IS NOT NULL AND fixed_version <> '', false) AS m2,
           NOT coalesce(has_signal, false) AS m5
    FROM library_inputs
),
library_decisions AS (
    SELECT *,
           CASE WHEN m0 THEN 'R0' WHEN m1 THEN 'R1' WHEN m2 THEN 'R2' WHEN m5 THEN 'R5' ELSE 'R6' END AS applied_rule
    FROM library_matches
),
library_decided AS (
    SELECT advisory_id, cve_id, package_name, override_reason, contributing_sources, source_count,
           CASE applied_rule WHEN 'R0' THEN 'not_applicable' WHEN 'R1' THEN 'not_applicable' WHEN 'R2' THEN 'fixed'
                             WHEN 'R5' THEN 'under_investigation' ELSE 'pending_upstream' END AS state,
           CASE WHEN applied_rule IN ('R0', 'R1', 'R2') THEN 'final' ELSE 'non_final' END AS state_type,
           CASE WHEN applied_rule IN ('R0', 'R1', 'R2') THEN 'high' WHEN applied_rule = 'R5' THEN 'low'
                ELSE 'medium' END AS confidence,
           CASE applied_rule WHEN 'R0' THEN 'CSV_OVERRIDE' WHEN 'R1' THEN 'NVD_REJECTED' WHEN 'R2' THEN 'UPSTREAM_FIX'
                             WHEN 'R5' THEN 'NEW_CVE' ELSE 'AWAITING_FIX' END AS reason_code,
           applied_rule,
           CASE WHEN applied_rule = 'R2' THEN fixed_version END AS fixed_version
    FROM library_decisions
),
trace_rules AS (
    SELECT d.advisory_id, r.rule_id, r.priority,
           CASE r.rule_id WHEN 'R0' THEN d.m0 WHEN 'R1' THEN d.m1 WHEN 'R2' THEN d.m2 WHEN 'R5' THEN d.m5 ELSE true END
               AS matched,
           r.state,
           r.rule_id = d.applied_rule AS is_winner,
           5 AS rules_evaluated
    FROM library_decisions d,
         (VALUES ('R0', 0, 'not_applicable'), ('R1', 1, 'not_applicable'), ('R2', 2, 'fixed'),
                 ('R5', 5, 'under_investigation'), ('R6', 6, 'pending_upstream')) r(rule_id, priority, state)
),
render_explanations AS (
    SELECT advisory_id, reason_code,
           trim(CASE reason_code
               WHEN 'CSV_OVERRIDE' THEN 'Marked as not applicable by the security team. Reason: '
                                        || coalesce(override_reason, 'unknown') || '. Updated: unknown date.'
               WHEN 'NVD_REJECTED' THEN 'This CVE has been rejected by the National Vulnerability Database.'
               WHEN 'UPSTREAM_FIX' THEN 'Fixed in version ' || coalesce(fixed_version, 'unknown')
                                        || '. Fix available from upstream.'
               WHEN 'NEW_CVE' THEN 'Recently published CVE under analysis. Awaiting upstream signals.'
               WHEN 'AWAITING_FIX' THEN 'No fix currently available upstream. Sources consulted: '
                                        || CASE WHEN len(contributing_sources) > 0
                                                THEN array_to_string(contributing_sources, ', ') ELSE 'none' END || '.'
               ELSE 'Status determined by enrichment pipeline.' END) AS explanation,
           confidence, applied_rule, source_count, contributing_sources
    FROM library_decided
),
-- Distro statements: the latest notice per advisory across distros, then the chain with R3 and R4.
distro_latest AS (
    SELECT upper(trim(cve_id)) AS cve_id, lower(trim(package)) AS package_name, distro,
           CASE WHEN replace(lower(trim(distro_status)), '-', '_') = 'won''t fix' THEN 'wont_fix'
                ELSE replace(lower(trim(distro_status)), '-', '_') END AS distro_status
    FROM distro_notices
    QUALIFY row_number() OVER (PARTITION BY upper(trim(cve_id)), lower(trim(package))
                               ORDER BY published_at DESC, notice_id DESC) = 1
),
distro_rule_decisions AS (
    SELECT d.advisory_id,
           CASE rule WHEN 'R0' THEN 'not_applicable' WHEN 'R1' THEN 'not_applicable' WHEN 'R2' THEN 'fixed'
                     WHEN 'R3' THEN 'not_applicable' WHEN 'R4' THEN 'wont_fix'
                     WHEN 'R5' THEN 'under_investigation' ELSE 'pending_upstream' END AS state,
           CASE WHEN rule IN ('R0', 'R1', 'R2', 'R3', 'R4') THEN 'final' ELSE 'non_final' END AS state_type,
           CASE WHEN rule IN ('R0', 'R1', 'R2', 'R3', 'R4') THEN 'high' WHEN rule = 'R5' THEN 'low'
                ELSE 'medium' END AS confidence,
           CASE rule WHEN 'R0' THEN 'CSV_OVERRIDE' WHEN 'R1' THEN 'NVD_REJECTED' WHEN 'R2' THEN 'UPSTREAM_FIX'
                     WHEN 'R3' THEN 'DISTRO_NOT_AFFECTED' WHEN 'R4' THEN 'DISTRO_WONT_FIX'
                     WHEN 'R5' THEN 'NEW_CVE' ELSE 'AWAITING_FIX' END AS reason_code,
           rule AS applied_rule, distro, distro_status
    FROM (
        SELECT m.advisory_id, n.distro, n.distro_status,
               CASE WHEN m.m0 THEN 'R0' WHEN m.m1 THEN 'R1' WHEN m.m2 THEN 'R2'
                    WHEN n.distro_status = 'not_affected' THEN 'R3' WHEN n.distro_status = 'wont_fix' THEN 'R4'
                    WHEN m.m5 THEN 'R5' ELSE 'R6' END AS rule
        FROM library_matches m
        LEFT JOIN distro_latest n ON n.cve_id = m.cve_id AND n.package_name = m.package_name
    ) d
),
-- Feed selections of the run.
filter_nvd_records AS (
    SELECT cve_key AS cve_id, last_modified FROM nvd_latest
    WHERE last_modified >= (SELECT run_ts FROM the_run)::TIMESTAMP - INTERVAL 30 DAY
),
filter_osv_records AS (
    SELECT id, modified FROM merge_osv_latest
    WHERE modified_ts IS NULL OR modified_ts >= (SELECT run_ts FROM the_run)::TIMESTAMP - INTERVAL 30 DAY
),
cap_records AS (
    SELECT upper(trim(r.cve.id)) AS cve_id, r.page_no, r.item_no
    FROM nvd_records r JOIN fetch_log f ON f.fetch_id = r.fetch_id AND f.source = 'nvd'
    WHERE f.run_no = (SELECT n FROM params) AND trim(r.cve.id) <> ''
),
observation_ids AS (
    SELECT 'corpus' AS source_id, 'corpus:' || package || ':' || cve_key AS id_text FROM corpus_entries
    UNION ALL
    SELECT 'overrides', CASE WHEN pkg IS NULL THEN 'overrides:' || cve ELSE 'overrides:' || pkg || ':' || cve END
    FROM override_stripped WHERE starts_with(cve, 'CVE-')
    UNION ALL
    SELECT 'nvd', 'nvd:' || cve_key FROM nvd_latest
    UNION ALL
    SELECT 'osv', 'osv:' || id || ':' || coalesce(ecosystem, 'none') || ':' || coalesce(name, 'none')
    FROM osv_merged
    WHERE list_filter(aliases, lambda a: starts_with(a, 'CVE-'))[1] IS NOT NULL OR name IS NOT NULL
),
-- Units whose content changed since the run before: corpus bodies and the override file.
unit_fetches AS (
    SELECT f.run_no, f.source, f.shard_no, f.fetch_id FROM fetch_log f
    WHERE f.status = 'ok' AND f.source IN ('corpus', 'overrides')
      AND f.run_no IN ((SELECT n FROM params) - 1, (SELECT n FROM params))
),
override_files AS (
    SELECT fetch_id,
           string_agg(coalesce(cve_id, '') || ',' || coalesce(package, '') || ',' || coalesce(status, '') || ','
                      || coalesce(fixed_version, '') || ',' || coalesce(internal_status, ''), chr(10)
                      ORDER BY line_no) AS content
    FROM (SELECT DISTINCT * FROM override_lines) GROUP BY fetch_id
),
unit_hashes AS (
    SELECT u.run_no, u.source, u.shard_no,
           CASE u.source WHEN 'corpus' THEN md5(d.body) ELSE md5(coalesce(o.content, '')) END AS content_hash
    FROM unit_fetches u
    LEFT JOIN corpus_docs d ON d.fetch_id = u.fetch_id AND u.source = 'corpus'
    LEFT JOIN override_files o ON o.fetch_id = u.fetch_id AND u.source = 'overrides'
),
changed_shards AS (
    SELECT k.source, k.shard_no, p.content_hash AS previous_hash, c.content_hash AS current_hash,
           p.content_hash IS DISTINCT FROM c.content_hash AS changed
    FROM (SELECT DISTINCT source, shard_no FROM fetch_log
          WHERE source IN ('corpus', 'overrides')
            AND run_no IN ((SELECT n FROM params) - 1, (SELECT n FROM params))) k
    LEFT JOIN unit_hashes p ON p.source = k.source AND p.shard_no = k.shard_no AND p.run_no = (SELECT n FROM params) - 1
    LEFT JOIN unit_hashes c ON c.source = k.source AND c.shard_no = k.shard_no AND c.run_no = (SELECT n FROM params)
)
,
-- Source health of the run: its own fetches only.
own_fetches AS (
    SELECT * FROM fetch_log WHERE run_no = (SELECT n FROM params)
),
own_corrupt AS (
    SELECT f.fetch_id FROM own_fetches f JOIN corpus_docs d USING (fetch_id)
    WHERE f.source = 'corpus' AND f.status = 'ok'
      AND NOT CASE WHEN json_valid(d.body) THEN json_type(d.body) = 'OBJECT' ELSE false END
),
own_corpus_observations AS (
    SELECT DISTINCT left(md5('corpus:' || p.key || ':' || e.key), 16) AS observation_id
    FROM own_fetches f JOIN corpus_docs d USING (fetch_id), json_each(d.body) p, json_each(p.value) e
    WHERE f.source = 'corpus' AND f.status = 'ok' AND f.fetch_id NOT IN (SELECT fetch_id FROM own_corrupt)
      AND p.type = 'OBJECT' AND starts_with(e.key, 'CVE-')
),
own_records AS (
    SELECT 'corpus' AS source_id, count(*) AS n FROM own_corpus_observations
    UNION ALL
    SELECT 'overrides', count(*) FROM (SELECT DISTINCT l.fetch_id, l.line_no FROM override_lines l
                                       JOIN own_fetches f ON f.fetch_id = l.fetch_id AND f.source = 'overrides')
    UNION ALL
    SELECT 'nvd', count(*) FROM nvd_records r JOIN own_fetches f ON f.fetch_id = r.fetch_id AND f.source = 'nvd'
    UNION ALL
    SELECT 'osv', count(*) FROM osv_records r JOIN own_fetches f ON f.fetch_id = r.fetch_id AND f.source = 'osv'
),
source_health AS (
    SELECT s.source_id,
           coalesce(count(f.fetch_id) > 0 AND bool_and(f.status IN ('ok', 'not_found'))
                    AND NOT bool_or(f.fetch_id IN (SELECT fetch_id FROM own_corrupt)), false) AS healthy,
           coalesce(any_value(r.n), 0)::BIGINT AS records_loaded,
           max(f.started_at) FILTER (WHERE f.status IN ('ok', 'not_found')) AS last_fetch,
           coalesce(arg_min(f.error_text, f.fetch_id) FILTER (WHERE f.status NOT IN ('ok', 'not_found')),
                    CASE WHEN bool_or(f.fetch_id IN (SELECT fetch_id FROM own_corrupt)) THEN 'unparseable body' END)
               AS error
    FROM (VALUES ('corpus'), ('overrides'), ('nvd'), ('osv')) s(source_id)
    LEFT JOIN own_fetches f ON f.source = s.source_id
    LEFT JOIN own_records r ON r.source_id = s.source_id
    GROUP BY s.source_id
)
,
-- Staleness: per advisory and source, the freshest update time (own time if known, else
-- fetch time), aged to the run instant, scored 1 - exp(-age / expected days), averaged.
source_times_pkg AS (
    SELECT s.cve_id, s.package_name, 'corpus' AS source_id, l.observed_at AS t
    FROM stage_corpus s JOIN land_corpus l USING (observation_id)
    WHERE NOT s.has_invalid_cve
    UNION ALL
    SELECT s.cve_id, s.package_name, 'osv',
           coalesce(m.modified_ts, f.started_at::TIMESTAMP)
    FROM stage_osv s JOIN land_osv l USING (observation_id)
    JOIN merge_osv_latest m ON m.id = l.osv_id
    JOIN fetch_log f ON f.fetch_id = m.fetch_id
    UNION ALL
    SELECT s.cve_id, s.package_name, 'overrides', f.started_at::TIMESTAMP
    FROM stage_overrides s, override_chosen c JOIN fetch_log f ON f.fetch_id = c.fetch_id
    WHERE s.package_name IS NOT NULL
),
source_times_cve AS (
    SELECT s.cve_id, 'nvd' AS source_id, coalesce(n.last_modified, f.started_at::TIMESTAMP) AS t
    FROM stage_nvd s JOIN nvd_latest n ON n.cve_key = s.cve_id JOIN fetch_log f ON f.fetch_id = n.fetch_id
    UNION ALL
    SELECT s.cve_id, 'overrides', f.started_at::TIMESTAMP
    FROM stage_overrides s, override_chosen c JOIN fetch_log f ON f.fetch_id = c.fetch_id
    WHERE s.package_name IS NULL
),
advisory_source_times AS (
    SELECT k.advisory_id, p.source_id, p.t FROM advisory_keys k
    JOIN source_times_pkg p ON p.cve_id = k.cve_id AND p.package_name = k.package_name
    UNION ALL
    SELECT k.advisory_id, c.source_id, c.t FROM advisory_keys k JOIN source_times_cve c ON c.cve_id = k.cve_id
),
staleness_score AS (
    SELECT advisory_id,
           avg(1 - exp(-greatest((epoch_us((SELECT run_ts FROM the_run)) - epoch_us(t)) / 86400000000.0, 0.0)
                       / CASE source_id WHEN 'overrides' THEN 30.0 ELSE 7.0 END)) AS staleness_score
    FROM (SELECT advisory_id, source_id, max(t) AS t FROM advisory_source_times GROUP BY advisory_id, source_id)
    GROUP BY advisory_id
)
