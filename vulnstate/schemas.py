"""Declared schemas of the landed feed tables and the vocabularies of the decision model."""

from __future__ import annotations

from pyspark.sql import types as T

# Source ids, and the priority each has in the unified observation table.
SOURCE_CORPUS = "corpus"
SOURCE_OVERRIDES = "overrides"
SOURCE_NVD = "nvd"
SOURCE_OSV = "osv"
ALL_SOURCES = (SOURCE_CORPUS, SOURCE_OVERRIDES, SOURCE_NVD, SOURCE_OSV)
SOURCE_PRIORITY = {SOURCE_OVERRIDES: 0, SOURCE_NVD: 1, SOURCE_OSV: 2, SOURCE_CORPUS: 3}
OWN_FEED_PRIORITY = 99

# Advisory states: final ones never need more work, non-final ones do.
FINAL_STATES = ("fixed", "not_applicable", "wont_fix")
NON_FINAL_STATES = ("pending_upstream", "under_investigation", "unknown")

# Severity order used to pick a CVE's primary advisory (smaller is worse); other states rank 99.
STATE_SEVERITY_RANK = {
    "under_investigation": 1,
    "pending_upstream": 2,
    "wont_fix": 3,
    "not_applicable": 4,
    "fixed": 5,
}

DEFAULT_TEAM = "the security team"

# Explanation sentence per reason code in the published current table.
# "{team}", "{reason}" and "{version}" are filled per advisory.
CURRENT_EXPLANATIONS = {
    "CSV_OVERRIDE": "Marked as not applicable by {team}. Reason: {reason}.",
    "NVD_REJECTED": "This CVE has been rejected by the National Vulnerability Database.",
    "UPSTREAM_FIX": "Fixed in version {version}. Fix available from upstream.",
    "NEW_CVE": "Recently published CVE under analysis. Awaiting upstream signals.",
    "AWAITING_FIX": "No fix currently available upstream. Monitoring for updates.",
}
DEFAULT_EXPLANATION = "Status determined by enrichment pipeline."

EVIDENCE_TYPE = T.StructType(
    [
        T.StructField("csv_override", T.StringType()),
        T.StructField("csv_reason", T.StringType()),
        T.StructField("is_rejected", T.BooleanType()),
        T.StructField("fix_available", T.BooleanType()),
        T.StructField("fixed_version", T.StringType()),
        T.StructField("cvss_score", T.DoubleType()),
        T.StructField("source_count", T.LongType()),
    ]
)

# Columns of a published current advisory, in order.
CURRENT_COLUMNS = [
    "advisory_id",
    "cve_id",
    "package_name",
    "state",
    "state_type",
    "fixed_version",
    "confidence",
    "explanation",
    "reason_code",
    "evidence",
    "decision_rule",
    "contributing_sources",
    "dissenting_sources",
    "staleness_score",
    "decided_at",
    "run_id",
]

# Decision columns compared between runs; a change in any opens a new history version.
TRACKED_COLUMNS = ["state", "fixed_version", "confidence", "reason_code", "explanation"]

# Columns of a history version (the snapshot), in order.
SNAPSHOT_COLUMNS = [c for c in CURRENT_COLUMNS if c != "decided_at"] + ["effective_from", "effective_to"]

HISTORY_COLUMNS = [c for c in CURRENT_COLUMNS if c != "decided_at"] + [
    "history_id",
    "effective_from",
    "effective_to",
    "is_current",
    "created_at",
]

_EVENT = T.StructType([T.StructField("introduced", T.StringType()), T.StructField("fixed", T.StringType())])
_RANGE = T.StructType([T.StructField("type", T.StringType()), T.StructField("events", T.ArrayType(_EVENT))])
OSV_AFFECTED_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "package",
                T.StructType([T.StructField("name", T.StringType()), T.StructField("ecosystem", T.StringType())]),
            ),
            T.StructField("ranges", T.ArrayType(_RANGE)),
        ]
    )
)
OSV_REFERENCES_TYPE = T.ArrayType(
    T.StructType([T.StructField("type", T.StringType()), T.StructField("url", T.StringType())])
)

_CVSS_LIST = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "cvssData",
                T.StructType(
                    [T.StructField("baseScore", T.DoubleType()), T.StructField("vectorString", T.StringType())]
                ),
            )
        ]
    )
)
NVD_CVE_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vulnStatus", T.StringType()),
        T.StructField("lastModified", T.StringType()),
        T.StructField(
            "descriptions",
            T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("cvssMetricV31", _CVSS_LIST),
                    T.StructField("cvssMetricV30", _CVSS_LIST),
                    T.StructField("cvssMetricV2", _CVSS_LIST),
                ]
            ),
        ),
        T.StructField("references", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    ]
)

# Landed feed tables, as declared. Reading with these schemas never infers types, and a
# column missing from older files comes back as a typed NULL.
TABLE_SCHEMAS = {
    "package_aliases": T.StructType(
        [
            T.StructField("alias_id", T.LongType()),
            T.StructField("package_name", T.StringType()),
            T.StructField("ecosystem", T.StringType()),
            T.StructField("ecosystem_package", T.StringType()),
        ]
    ),
    "feed_runs": T.StructType(
        [
            T.StructField("run_no", T.IntegerType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("run_ts", T.TimestampType()),
            T.StructField("label", T.StringType()),
        ]
    ),
    "fetch_log": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("run_no", T.IntegerType()),
            T.StructField("source", T.StringType()),
            T.StructField("shard_no", T.IntegerType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("finished_at", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("record_count", T.LongType()),
            T.StructField("error_text", T.StringType()),
        ]
    ),
    "corpus_docs": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("shard_no", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "override_lines": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("cve_id", T.StringType()),
            T.StructField("package", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("fixed_version", T.StringType()),
            T.StructField("internal_status", T.StringType()),
        ]
    ),
    "nvd_records": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("item_no", T.IntegerType()),
            T.StructField("total_results", T.LongType()),
            T.StructField("cve", NVD_CVE_TYPE),
        ]
    ),
    "osv_records": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("member_path", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("aliases", T.ArrayType(T.StringType())),
            T.StructField("summary", T.StringType()),
            T.StructField("details", T.StringType()),
            T.StructField("modified", T.StringType()),
            T.StructField("affected", OSV_AFFECTED_TYPE),
            T.StructField("references", OSV_REFERENCES_TYPE),
        ]
    ),
    "distro_notices": T.StructType(
        [
            T.StructField("notice_id", T.LongType()),
            T.StructField("cve_id", T.StringType()),
            T.StructField("package", T.StringType()),
            T.StructField("distro", T.StringType()),
            T.StructField("distro_status", T.StringType()),
            T.StructField("distro_notes", T.StringType()),
            T.StructField("distro_url", T.StringType()),
            T.StructField("published_at", T.TimestampType()),
        ]
    ),
    "audit_probes": T.StructType(
        [
            T.StructField("probe_id", T.LongType()),
            T.StructField("cve_id", T.StringType()),
            T.StructField("package_name", T.StringType()),
            T.StructField("as_of", T.TimestampType()),
        ]
    ),
}
