"""Feed edge cases with results written out by hand, and state that outlives a session.

All feed rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vulnstate import jobs
from vulnstate.operators import aliases, rules
from vulnstate.operators.components import connected_components
from vulnstate.plans.warehouse import Warehouse, feeds_tag
from vulnstate.sources import corpus


def test_a_body_is_one_json_object(spark):
    bodies = ['{"a": {}}', '{"a": {}}{"b": {}}', '{"a": {}},{"b": {}}', '[{"a": {}}]', '{"a": {', "", None, "{}"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(corpus.body_is_object(F.col("body"))).collect()] == [True, False, False, False, False, False, False, True]


def test_text_that_looks_like_an_object_is_text(spark):
    body = r'{"p": "{\"CVE-2024-1000\": {}}", "q": {"CVE-2024-2000": "{\"fixed_version\":\"1\"}", "CVE-2024-3000": {"fixed_version": "2"}}}'
    docs = spark.createDataFrame([(1, 0, None, body)], "fetch_id long, shard_no int, fetched_at timestamp, body string")
    found = corpus.corpus_observations(corpus.flatten_bodies(docs)).collect()
    assert {(r.package_name, r.cve_id, r.fixed_version) for r in found} == {("q", "CVE-2024-2000", None), ("q", "CVE-2024-3000", "2")}
    assert all("\x02" not in r.raw_payload and "u0002" not in r.raw_payload for r in found)


def test_a_failing_cast_does_not_match(spark):
    df = spark.createDataFrame([("a", "7"), ("b", "x"), ("c", None)], "advisory_id string, v string")
    rule = rules.Rule("R9", 1, F.col("v").cast("int") > 5, "fixed", "final", "BIG", "high")
    decided = rules.apply_rules(df, [rule], fallback=True).select("advisory_id", "decision.state").collect()
    assert dict(map(tuple, decided)) == {"a": "fixed", "b": "unknown", "c": "unknown"}


def test_a_long_chain_is_one_component(spark):
    names = [f"n{k:04d}" for k in range(1000)]
    edges = spark.createDataFrame([*zip(names, names[1:], strict=False), ("x", "y"), ("y", "y"), ("z", None)], "src string, dst string")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**dict.fromkeys(names, "n0000"), "x": "x", "y": "x"}
    assert connected_components(edges.limit(0)).count() == 0


def test_the_registry_brings_aliased_packages_together(spark):
    registry = spark.createDataFrame(
        [(1, " Foo ", "Debian", "libfoo"), (2, "foo", "Debian", "LIBFOO"), (3, "foo", None, "x"), (4, "gone", "Debian", "y")],
        "alias_id long, package_name string, ecosystem string, ecosystem_package string",
    )
    corpus_names = spark.createDataFrame([("Foo",), ("bar",)], "package_name string")
    mapped = aliases.resolve_package_aliases(corpus_names, registry)
    assert sorted(map(tuple, mapped.collect())) == [("Foo", "Debian", "libfoo"), ("bar", None, None)]
    landed = spark.createDataFrame(
        [(1, "o1", "DSA-1", None, "libfoo", "Debian:12", True, "2", None), (1, "o2", "DSA-2", None, "zed", "Debian", True, "3", None)],
        "asof_run int, observation_id string, osv_id string, cve_id string, package_name string, ecosystem string, "
        "fix_available boolean, fixed_version string, notes string",
    )
    ids = spark.createDataFrame([("DSA-1", "CVE-2024-1000")], "vuln_id string, canonical_cve string")
    resolved = aliases.resolve_osv_identities(landed, ids, mapped).collect()
    assert [(r.cve_id, r.package_name, r.fixed_version) for r in resolved] == [("CVE-2024-1000", "Foo", "2")]


def test_resolved_identities_keep_every_cve(spark, small_dir):
    current = {r.cve_id for r in jobs.current_advisories(spark, small_dir).collect()}
    resolved = jobs.identity_resolved_advisories(spark, small_dir).collect()
    assert current <= {r.cve_id for r in resolved}
    assert len({r.advisory_id for r in resolved}) == len(resolved)


def test_feeds_have_one_name_from_anywhere(spark, small_dir, tmp_path, monkeypatch):
    before = feeds_tag(spark, small_dir), feeds_tag(spark, "file:///feeds/a")
    monkeypatch.chdir(tmp_path)
    assert before == (feeds_tag(spark, small_dir), feeds_tag(spark, "file:/feeds/a"))


def test_published_tables_stay_outside_the_session_folder(spark, small_dir):
    session_folder = spark.sparkContext.getCheckpointDir()
    assert not Warehouse.for_feeds(spark, small_dir).root.startswith(session_folder)


def test_questions_do_not_change_what_a_run_published(spark, small_dir):
    jobs.full_advisory_run(spark, small_dir, 2)
    wh = Warehouse.for_feeds(spark, small_dir)
    published = {r.advisory_id: r.explanation for r in wh.current(2).collect()}
    jobs.current_advisories(spark, small_dir, run_no=2, team="another team")
    assert {r.advisory_id: r.explanation for r in wh.current(2).collect()} == published


@pytest.mark.parametrize("source", ["nvd", "corpus"])
def test_a_source_that_fails_in_the_first_run_comes_in_the_next(spark, small_dir, tmp_path, source):
    feeds = str(tmp_path / "feeds")
    for name in ("feed_runs", "corpus_docs", "override_lines", "nvd_records", "osv_records", "distro_notices"):
        os.makedirs(feeds, exist_ok=True)
        os.symlink(f"{small_dir}/{name}.parquet", f"{feeds}/{name}.parquet")
    failed = (F.col("source") == source) & (F.col("run_no") == 1)
    log = spark.read.parquet(f"{small_dir}/fetch_log.parquet")
    lost = log.where(failed).select("fetch_id")
    table = {"nvd": "nvd_records", "corpus": "corpus_docs"}[source]
    os.unlink(f"{feeds}/{table}.parquet")
    spark.read.parquet(f"{small_dir}/{table}.parquet").join(lost, "fetch_id", "left_anti").write.parquet(f"{feeds}/{table}.parquet")
    log.withColumn("status", F.when(failed, "error").otherwise(F.col("status"))).write.parquet(f"{feeds}/fetch_log.parquet")
    wh = Warehouse.for_feeds(spark, feeds)
    wh.ensure_through(1)
    wh.apply_run(2)
    stepwise = {tuple(r)[:6] for r in wh.current(2).collect()}
    assert stepwise == {tuple(r)[:6] for r in jobs.current_advisories(spark, feeds, run_no=2).collect()}
