"""Results do not depend on the number of shuffle partitions or on the order of input rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from vulnstate import jobs
from vulnstate.schemas import TABLE_SCHEMAS
from vulnstate.sources.tables import FeedTables

JOBS = ["land_corpus", "land_osv", "stage_overrides", "current_advisories", "rollup_by_cve", "trace_rules"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def reversed_dir(spark, small_dir):
    """The smallest tables rewritten with every table's rows in reverse order, several files each."""
    t = FeedTables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_SCHEMAS:
        df = t.table(name)
        key = df.columns[0]
        scratch = os.path.join(root, f"_{name}")
        df.orderBy(df[key].desc()).coalesce(1).write.parquet(scratch)
        part = sorted(glob.glob(os.path.join(scratch, "part-*.parquet")))[0]
        shutil.move(part, os.path.join(root, f"{name}.parquet"))
        shutil.rmtree(scratch)
    return root


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_whatever_the_partitioning_and_order(spark, small_dir, reversed_dir, name):
    job = getattr(jobs, name)
    base = rows(job(spark, small_dir))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(job(spark, small_dir)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert rows(job(spark, reversed_dir)) == base
