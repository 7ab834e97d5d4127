"""The decision chain on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck, spark_rows
from vulnstate import jobs
from vulnstate.sql import reference_sql

CHECKED = [
    "last_good_landing",
    "land_corpus",
    "land_overrides",
    "land_nvd",
    "land_osv",
    "stage_overrides",
    "union_observations",
    "enrich_advisories",
    "current_advisories",
    "rollup_by_cve",
    "source_health",
    "observation_ids",
]


@pytest.mark.parametrize("name", CHECKED)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    expected = duck(odd_dir, reference_sql()[name])
    assert diff(spark_rows(getattr(jobs, name)(spark, odd_dir)), expected) == ""


def test_quarantine_counts_add_up(spark, odd_dir):
    quarantine = jobs.quarantine_bad_records(spark, odd_dir)
    counts = {(r["source"], r["reason"]): r["count"] for r in quarantine.groupBy("source", "reason").count().collect()}
    rejected = {(r["source"], r["reason"]): r["failures"] for r in jobs.rejected_feed_records(spark, odd_dir).collect()}
    staged = jobs.stage_corpus(spark, odd_dir).where("has_invalid_cve").count()
    assert {k: v for k, v in counts.items() if k in rejected} == rejected
    assert counts.get(("corpus", "invalid cve id"), 0) == staged
    assert set(counts) - set(rejected) <= {("corpus", "invalid cve id"), ("osv", "missing cve or package")}
