"""Re-deciding only the advisories whose inputs changed, or that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.schemas import CURRENT_COLUMNS, SOURCE_NVD

FINGERPRINT_COLUMNS = [
    "source_id",
    "observation_id",
    "status",
    "fix_available",
    "fixed_version",
    "rejection_status",
    "cvss_score",
    "cvss_vector",
    "notes",
    "source_updated_at",
]


def _fingerprints(obs: DataFrame, keys: list[str], rows: DataFrame) -> DataFrame:
    """One sorted list of a key's observation values per run (a key has only a few)."""
    return rows.groupBy("asof_run", *keys).agg(
        F.sort_array(F.collect_list(F.struct(*FINGERPRINT_COLUMNS))).alias("fp")
    )


def _changed(fp: DataFrame, keys: list[str], prev: int, run: int) -> DataFrame:
    """Keys whose fingerprint differs between the two runs (including keys in one run only)."""
    a = fp.where(F.col("asof_run") == prev).select(*keys, F.col("fp").alias("_a"))
    b = fp.where(F.col("asof_run") == run).select(*keys, F.col("fp").alias("_b"))
    return a.join(b, keys, "full_outer").where(~F.col("_a").eqNullSafe(F.col("_b"))).select(*keys)


def redecide(before: AdvisoryPlan, after: AdvisoryPlan, prev_current: DataFrame) -> DataFrame:
    """The current advisories of the run that ``after`` plans, deciding only candidates afresh.

    Candidates are advisories whose package-level observations changed, whose CVE's NVD
    record or CVE-wide override changed, that were non-final in the run before, or that are new.
    Everything else is carried over from ``prev_current`` with the new run's time and id;
    advisories gone from the feeds are simply absent. The result equals a full decision
    of the run, because an advisory's decision depends only on those observations.
    """
    prev, run = before.single, after.single
    # The observations feed three comparisons; checkpointing them to the shared folder
    # computes them once and keeps the later plans short.
    obs = before.observations.unionByName(after.observations).checkpoint()
    pkg_rows = obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
    cve_rows = obs.where(
        F.col("cve_id").isNotNull() & ((F.col("source_id") == SOURCE_NVD) | F.col("package_name").isNull())
    )
    pkg_changed = _changed(_fingerprints(obs, ["cve_id", "package_name"], pkg_rows), ["cve_id", "package_name"], prev.run_no, run.run_no)
    cve_changed = _changed(_fingerprints(obs, ["cve_id"], cve_rows), ["cve_id"], prev.run_no, run.run_no)

    now_keys = pkg_rows.where(F.col("asof_run") == run.run_no).select("cve_id", "package_name").distinct()
    open_before = prev_current.where(F.col("state_type") == "non_final").select("cve_id", "package_name")
    candidates = (
        now_keys.join(pkg_changed, ["cve_id", "package_name"], "left_semi")
        .unionByName(now_keys.join(cve_changed, "cve_id", "left_semi"))
        .unionByName(now_keys.join(open_before, ["cve_id", "package_name"], "left_semi"))
        .distinct()
    )

    run_obs = obs.where(F.col("asof_run") == run.run_no)
    cand_obs = run_obs.join(candidates, ["cve_id", "package_name"], "left_semi").unionByName(
        run_obs.where(F.col("package_name").isNull()).join(candidates.select("cve_id").distinct(), "cve_id", "left_semi")
    )
    fresh = AdvisoryPlan(after.tables, [run], given={"observations": cand_obs}).current.drop("asof_run")

    carried = (
        prev_current.join(now_keys, ["cve_id", "package_name"], "left_semi")
        .join(candidates, ["cve_id", "package_name"], "left_anti")
        .withColumn("decided_at", run.ts)
        .withColumn("run_id", F.lit(run.run_id))
    )
    return fresh.select(*CURRENT_COLUMNS).unionByName(carried.select(*CURRENT_COLUMNS))
