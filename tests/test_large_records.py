"""Feeds whose data comes in few large pieces, and lookups in published runs, on made-up rows."""

from __future__ import annotations

import json

from feeds import nvd_cve, ts, write_feeds
from pyspark.sql import functions as F

from vulnstate import jobs
from vulnstate.plans.warehouse import Warehouse
from vulnstate.schemas import TABLE_SCHEMAS
from vulnstate.sources import corpus, osv
from vulnstate.sources.tables import FeedTables
from vulnstate.streaming.updates import run_stream


def observations(spark, bodies):
    docs = [(1, k, ts("2025-01-01 00:00:00"), json.dumps(b)) for k, b in enumerate(bodies)]
    return corpus.corpus_observations(corpus.flatten_bodies(spark.createDataFrame(docs, TABLE_SCHEMAS["corpus_docs"])))


def test_one_large_body_gives_the_rows_of_many_small_ones(spark):
    packages = {f"p{k}": {f"CVE-2024-{k:04d}": {"fixed_version": f"{k}.0"}, "CVE-2024-9999": {}} for k in range(300)}
    columns = ["observation_id", "package_name", "cve_id", "fixed_version"]
    one = observations(spark, [packages])
    many = observations(spark, [{name: value} for name, value in packages.items()])
    assert sorted(map(tuple, one.select(columns).collect())) == sorted(map(tuple, many.select(columns).collect()))
    assert one.select(F.spark_partition_id()).distinct().count() > 1


def test_only_a_text_is_a_fixed_version(spark):
    values = {
        "CVE-2024-0001": {"fixed_version": "1"},
        "CVE-2024-0002": {"fixed_version": 5, "x": {"fixed_version": "1"}},
        "CVE-2024-0003": {"x": {"fixed_version": "1"}},
        "CVE-2024-0004": {"fixed_version": None, "x": '"fixed_version":"1"'},
        "CVE-2024-0005": {"fixed_version": ""},
        "CVE-2024-0006": {"fixed_version": 'a "b" \\ é'},
        "CVE-2024-0007": '{"fixed_version":"1"}',
    }
    found = {r.cve_id[-1]: (r.fixed_version, r.status) for r in observations(spark, [{"p": values}]).collect()}
    nothing = (None, None)
    assert found == {"1": ("1", "fixed"), "2": nothing, "3": nothing, "4": nothing, "5": ("", None), "6": ('a "b" \\ é', "fixed"), "7": nothing}


def test_a_streamed_run_in_several_files_is_applied_once(spark, tmp_path):
    when = ts("2025-01-01 02:00:00")
    tables = {
        "feed_runs": [{"run_no": 1, "run_id": "run_01", "run_ts": when}],
        "fetch_log": [{"fetch_id": n, "run_no": 1, "source": "nvd", "shard_no": n, "started_at": when, "status": "ok"} for n in (1, 2, 3)],
        "nvd_records": [{"fetch_id": n, "page_no": n, "item_no": 0, "total_results": 3, "cve": nvd_cve(f"CVE-2024-000{n}")} for n in (1, 2, 3)],
    }
    root = write_feeds(spark, tables)
    landed = str(tmp_path / "landed")
    for name in ("fetch_log", "corpus_docs", "override_lines", "nvd_records", "osv_records"):
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root}/{name}.parquet").repartition(3, "fetch_id").write.parquet(f"{landed}/{name}.parquet")
    wh = Warehouse(FeedTables(spark, root), str(tmp_path / "published"))
    applied = []
    apply_run = wh.apply_run
    wh.apply_run = lambda n, **kw: (applied.append(n), apply_run(n, **kw))[1]
    assert run_stream(wh, landed) == [1] == applied


def test_lookups_read_published_advisories(spark, small_dir):
    n = 2
    jobs.full_advisory_run(spark, small_dir, n)
    some = jobs.current_advisories(spark, small_dir, n).orderBy("advisory_id").first()
    found = jobs.lookup_cve(spark, small_dir, n, [f" {some.cve_id.lower()} "])
    assert some.advisory_id in {r.advisory_id for r in found.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(cve_id,{some.cve_id})" in plan and "corpus_docs" not in plan


def test_entries_of_a_large_record_merge_by_package(spark):
    half, fixed = 10_000, [None, "", "1.0"]
    entries = [(f"p{k % half}", "npm" if k % 2 else None, fixed[(k // half + k) % 3]) for k in range(2 * half)] + [(None, None, None)] * 2
    affected = [((name, system), [("SEMVER", [("0", None), (None, version)])]) for name, system, version in entries]
    rows = [(1, "m", "OSV-1", ["CVE-2024-0001"], None, None, None, affected, None)]
    found = osv.osv_candidates(spark.createDataFrame(rows, TABLE_SCHEMAS["osv_records"])).collect()
    merged = {}
    for at, (name, system, version) in enumerate(entries):
        first = merged.setdefault((name, system), [at, False, None, None if version is not None else "affected"])
        first[1] |= version is not None
        first[2] = first[2] or version or (first[2] if version is None else version)
    assert len(found) == len(merged)
    assert {(r.package_name, r.ecosystem): [r.entry_pos, r.fix_available, r.fixed_version, r.status] for r in found} == merged
