"""How stale each advisory's evidence is, from the age of each contributing source's update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnstate.functions import real_days_between
from vulnstate.schemas import SOURCE_CORPUS, SOURCE_NVD, SOURCE_OSV, SOURCE_OVERRIDES

# Days after which a source's statement is expected to be refreshed.
DEFAULT_EXPECTED_DAYS = {SOURCE_NVD: 7, SOURCE_CORPUS: 7, SOURCE_OVERRIDES: 30, SOURCE_OSV: 7}


def source_times(plan) -> tuple[DataFrame, DataFrame]:
    """Update times of package-level and CVE-level observations of each planned run.

    A source's time is its own update time when known (NVD ``lastModified``, OSV
    ``modified``), else the time the observation was fetched. Returns
    ``(asof_run, cve_id, package_name, source_id, t)`` and ``(asof_run, cve_id, source_id, t)``.
    """
    fetched = plan.tables.fetch_log.select("fetch_id", F.col("started_at").alias("_fetched"))
    corpus = (
        plan.staged_corpus.where(~F.col("has_invalid_cve"))
        .join(plan.landed_corpus.select("asof_run", "observation_id", "observed_at"), ["asof_run", "observation_id"])
        .select("asof_run", "cve_id", "package_name", F.lit(SOURCE_CORPUS).alias("source_id"), F.col("observed_at").alias("t"))
    )
    osv_time = plan.landed_osv.join(fetched, "fetch_id", "left").select(
        "asof_run", "observation_id", F.coalesce("modified_ts", "_fetched").alias("t")
    )
    osv = plan.staged_osv.join(osv_time, ["asof_run", "observation_id"]).select(
        "asof_run", "cve_id", "package_name", F.lit(SOURCE_OSV).alias("source_id"), "t"
    )
    override_fetch = plan.chosen(SOURCE_OVERRIDES).join(fetched, "fetch_id").select("asof_run", F.col("_fetched").alias("t"))
    overrides = plan.staged_overrides.join(F.broadcast(override_fetch), "asof_run").select(
        "asof_run", "cve_id", "package_name", F.lit(SOURCE_OVERRIDES).alias("source_id"),
        F.coalesce("source_updated_at", "t").alias("t"),
    )
    nvd_time = plan.landed_nvd.join(fetched, "fetch_id", "left").select(
        "asof_run", "observation_id", F.coalesce("source_updated_at", "_fetched").alias("t")
    )
    nvd = plan.staged_nvd.join(nvd_time, ["asof_run", "observation_id"]).select(
        "asof_run", "cve_id", F.lit(SOURCE_NVD).alias("source_id"), "t"
    )
    pkg = corpus.unionByName(osv).unionByName(overrides.where(F.col("package_name").isNotNull()))
    cve = nvd.unionByName(overrides.where(F.col("package_name").isNull()).drop("package_name"))
    return pkg, cve


def staleness_scores(plan, expected_days: dict[str, float] | None = None) -> DataFrame:
    """``(advisory_id, staleness_score)``: mean over sources of ``1 - exp(-age_days / expected_days)``.

    Each source counts once per advisory with its freshest observation; NVD and CVE-wide
    overrides reach every package of their CVE. Ages are real days from the source time
    to the run instant, never negative, so scores lie in [0, 1).
    """
    expected = {**DEFAULT_EXPECTED_DAYS, **(expected_days or {})}
    pkg_times, cve_times = source_times(plan)
    keys = plan.enriched.select("asof_run", "advisory_id", "cve_id", "package_name")
    by_pkg = keys.join(pkg_times, ["asof_run", "cve_id", "package_name"]).select("asof_run", "advisory_id", "source_id", "t")
    by_cve = keys.join(cve_times, ["asof_run", "cve_id"]).select("asof_run", "advisory_id", "source_id", "t")
    freshest = by_pkg.unionByName(by_cve).groupBy("asof_run", "advisory_id", "source_id").agg(F.max("t").alias("t"))
    days = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(float(v)))])
    age = F.greatest(real_days_between(F.col("run_ts"), F.col("t")), F.lit(0.0))
    per_source = freshest.join(F.broadcast(plan.runs.select("asof_run", "run_ts")), "asof_run").select(
        "asof_run", "advisory_id", (F.lit(1.0) - F.exp(-age / days[F.col("source_id")])).alias("s")
    )
    out = per_source.groupBy("asof_run", "advisory_id").agg(F.avg("s").alias("staleness_score"))
    return out.drop("asof_run") if len(plan.run_infos) == 1 else out
