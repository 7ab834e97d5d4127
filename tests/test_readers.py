"""Feed files written from the smallest tables read back into the same landed rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import canon
from vulnstate.sources.files import read_corpus_files, read_nvd_pages, read_osv_files
from vulnstate.sources.overrides import OVERRIDE_FIELDS, read_override_csv
from vulnstate.sources.tables import FeedTables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return FeedTables(spark, small_dir)


def _bag(rows):
    return sorted((canon(tuple(r)) for r in rows), key=repr)


def test_corpus_shards_round_trip(spark, tables):
    docs = tables.corpus_docs.orderBy("fetch_id").collect()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in docs:
        with open(os.path.join(folder, f"dump-{d['fetch_id']}-shard-{d['shard_no']:04d}.json"), "w", encoding="utf-8") as f:
            f.write(d["body"])
    got = read_corpus_files(spark, folder, fetch_id=7).collect()
    assert _bag((r["shard_no"], r["body"]) for r in got) == _bag((d["shard_no"], d["body"]) for d in docs)
    assert {r["fetch_id"] for r in got} == {7}


def test_nvd_pages_round_trip(spark, tables):
    fetch = tables.nvd_records.agg(F.min("fetch_id")).collect()[0][0]
    recs = tables.nvd_records.where(F.col("fetch_id") == fetch).dropDuplicates(["fetch_id", "page_no", "item_no"])
    pages = recs.groupBy("page_no", "total_results").agg(
        F.array_sort(F.collect_list(F.struct("item_no", "cve"))).alias("items")
    ).select(
        (F.col("page_no") * 2000).cast("long").alias("startIndex"),
        F.lit(2000).cast("long").alias("resultsPerPage"),
        F.col("total_results").alias("totalResults"),
        F.transform("items", lambda x: F.struct(x.getField("cve").alias("cve"))).alias("vulnerabilities"),
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages.write.mode("overwrite").json(folder)
    got = read_nvd_pages(spark, folder, fetch_id=fetch)
    assert _bag(got.select("page_no", "total_results", "cve").collect()) == _bag(
        recs.select("page_no", "total_results", "cve").collect()
    )
    per_page = got.groupBy("page_no").agg(F.min("item_no").alias("lo"), F.max("item_no").alias("hi"), F.count("*").alias("n"))
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per_page.collect())


def test_osv_records_round_trip(spark, tables):
    cols = ["id", "aliases", "summary", "details", "modified", "affected", "references"]
    recs = tables.osv_records.select(*cols)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
    got = read_osv_files(spark, folder, multi_line=False).select(*cols)
    assert _bag(got.collect()) == _bag(recs.collect())


def test_osv_wrapped_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "Debian"))
    # Two made-up records wrapped in one file, and one bare record at top level.
    with open(os.path.join(folder, "Debian", "batch.json"), "w", encoding="utf-8") as f:
        f.write('{"vulns": [{"id": "OSV-A", "aliases": ["CVE-2024-0001"]},\n {"id": "OSV-B"}]}')
    with open(os.path.join(folder, "OSV-C.json"), "w", encoding="utf-8") as f:
        f.write('{"id": "OSV-C", "modified": "2024-01-01T00:00:00Z"}')
    got = {r["id"]: r for r in read_osv_files(spark, folder, root=folder).collect()}
    assert set(got) == {"OSV-A", "OSV-B", "OSV-C"}
    assert got["OSV-A"]["member_path"] == "Debian/batch.json" and got["OSV-C"]["member_path"] == "OSV-C.json"
    assert got["OSV-B"]["aliases"] == [] and got["OSV-B"]["references"] == []


def test_override_csv_round_trip(spark, tables):
    fetch = tables.override_lines.agg(F.max("fetch_id")).collect()[0][0]
    lines = tables.override_lines.where(F.col("fetch_id") == fetch).dropDuplicates(["fetch_id", "line_no"])
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "overrides")
    (
        lines.orderBy("line_no")
        .select(F.col("cve_id"), F.col("package"), F.col("status"), F.col("fixed_version"), F.col("internal_status"))
        .coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(folder)
    )
    got = read_override_csv(spark, folder, fetch_id=fetch)
    def norm(v):
        return None if v is None or v == "" else v
    assert _bag(tuple(norm(x) if i else x for i, x in enumerate(r)) for r in got.select("line_no", *OVERRIDE_FIELDS).collect()) == _bag(
        tuple(norm(x) if i else x for i, x in enumerate(r)) for r in lines.select("line_no", *OVERRIDE_FIELDS).collect()
    )


def test_override_csv_needs_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "o.csv"), "w", encoding="utf-8") as f:
        f.write("CVE,Package,Reason\nCVE-2024-0001,pkg,made up\n")
    with pytest.raises(ValueError):
        read_override_csv(spark, folder)
