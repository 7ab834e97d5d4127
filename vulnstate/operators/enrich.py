"""Reconciling the sources into one enriched row per advisory (package, CVE).

Package-level observations are grouped once by (CVE, package) with conditional
aggregates, which yields the advisory keys, the OSV and corpus signals, the package
override and the contributing sources in a single shuffle. CVE-level facts (NVD and
CVE-wide overrides) are grouped once by CVE and joined back, so the six lookups of a
naive plan become one aggregation per grain and one join. Whether that join broadcasts
is left to adaptive execution, which measures the per-CVE side at run time; a CVE with
thousands of packages is a skewed key on the advisory side only, which adaptive skew
handling splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.operators.staging import advisory_id
from vulnstate.schemas import ALL_SOURCES, SOURCE_CORPUS, SOURCE_NVD, SOURCE_OSV, SOURCE_OVERRIDES


def _run_cols(df: DataFrame) -> list[str]:
    return [c for c in ("asof_run",) if c in df.columns]


def _of(source: str, value: str, extra: Column | None = None) -> Column:
    cond = F.col("source_id") == source
    if extra is not None:
        cond = cond & extra
    return F.when(cond, F.col(value))


def _of_own_feeds(value: str) -> Column:
    return F.when(~F.col("source_id").isin(*ALL_SOURCES), F.col(value))


def _deciding() -> Column:
    """Only overrides with a status are applied."""
    return F.col("status").isNotNull()


def package_signals(obs: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Per advisory: OSV, corpus, own-feed and package-override signals and the contributing sources.

    All-NULL corpus fix flags stay NULL (a maximum ignores NULLs), so the effective fix
    can fall through to OSV. Only overrides with a status are applied, but any package
    override makes the advisory exist and counts as a contributor. Rows that are equal in the
    columns ``together`` (default: run and CVE) end up in one task.
    """
    pkg = obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
    # Few rows share an advisory, so they are sent by CVE as they are: the grouping and the join
    # of CVE-level facts then both find them in place.
    return pkg.repartition(*(together or [*_run_cols(obs), "cve_id"])).groupBy(*_run_cols(obs), "cve_id", "package_name").agg(
        F.max(_of(SOURCE_OSV, "fix_available")).alias("osv_fix_available"),
        F.max(_of(SOURCE_OSV, "fixed_version")).alias("osv_fixed_version"),
        F.max(_of(SOURCE_OSV, "notes")).alias("osv_summary"),
        F.max(_of(SOURCE_CORPUS, "fix_available")).alias("corpus_fix_available"),
        F.max(_of(SOURCE_CORPUS, "fixed_version")).alias("corpus_fixed_version"),
        F.max(_of_own_feeds("fix_available")).alias("own_fix_available"),
        F.max(_of_own_feeds("fixed_version")).alias("own_fixed_version"),
        F.max(_of(SOURCE_OVERRIDES, "status", _deciding())).alias("pkg_override_status"),
        F.max(_of(SOURCE_OVERRIDES, "notes", _deciding())).alias("pkg_override_reason"),
        F.max(_of(SOURCE_OVERRIDES, "source_updated_at", _deciding())).alias("pkg_override_updated"),
        F.array_sort(F.collect_set("source_id")).alias("contributing_sources"),
    )


def cve_signals(obs: DataFrame) -> DataFrame:
    """Per CVE: independent maxima of the NVD fields, and the CVE-wide override."""
    cve_level = obs.where(
        F.col("cve_id").isNotNull()
        & (
            (F.col("source_id") == SOURCE_NVD)
            | ((F.col("source_id") == SOURCE_OVERRIDES) & F.col("package_name").isNull())
        )
    )
    return cve_level.groupBy(*_run_cols(obs), "cve_id").agg(
        F.max(_of(SOURCE_NVD, "rejection_status")).alias("nvd_rejection_status"),
        F.max(_of(SOURCE_NVD, "cvss_score")).alias("nvd_cvss_score"),
        F.max(_of(SOURCE_NVD, "cvss_vector")).alias("nvd_cvss_vector"),
        F.max(_of(SOURCE_NVD, "notes")).alias("nvd_description"),
        F.max(_of(SOURCE_OVERRIDES, "status", _deciding())).alias("cve_override_status"),
        F.max(_of(SOURCE_OVERRIDES, "notes", _deciding())).alias("cve_override_reason"),
        F.max(_of(SOURCE_OVERRIDES, "source_updated_at", _deciding())).alias("cve_override_updated"),
    )


def nvd_signals(obs: DataFrame) -> DataFrame:
    """Per CVE, maxima of NVD rejection status, score, vector and description."""
    return cve_signals(obs.where(F.col("source_id") == SOURCE_NVD)).select(
        *_run_cols(obs), "cve_id", "nvd_rejection_status", "nvd_cvss_score", "nvd_cvss_vector", "nvd_description"
    )


def _resolved() -> dict[str, Column]:
    """What decides an advisory, from its own signals and those of its CVE."""
    return {
        "override_status": F.coalesce("pkg_override_status", "cve_override_status"),
        "override_reason": F.coalesce("pkg_override_reason", "cve_override_reason"),
        "fix_available": F.coalesce("corpus_fix_available", "osv_fix_available", "own_fix_available", F.lit(False)),
        "fixed_version": F.coalesce("corpus_fixed_version", "osv_fixed_version", "own_fixed_version"),
        "cvss_score": F.col("nvd_cvss_score"),
        "is_rejected": F.col("nvd_rejection_status") == "rejected",
        "contributing_sources": F.col("contributing_sources"),
        "staleness_score": F.lit(0.0),
    }


def enrich(obs: DataFrame) -> DataFrame:
    """One enriched row per advisory with the resolved fix, score, rejection and override.

    ``fix_available`` is the first non-NULL of the corpus flag, the OSV flag, that of own
    feeds and false; ``fixed_version`` is the corpus version when present (even empty),
    else OSV's, else that of own feeds;
    ``is_rejected`` is NULL for a CVE without an NVD record. The package override wins
    over the CVE-wide one column by column.
    """
    pkg = package_signals(obs)
    cve = cve_signals(obs)
    joined = pkg.join(cve, [*_run_cols(obs), "cve_id"], "left")
    resolved = {name: column.alias(name) for name, column in _resolved().items()}
    return joined.select(
        *_run_cols(obs),
        advisory_id().alias("advisory_id"),
        "cve_id",
        "package_name",
        resolved["override_status"],
        resolved["override_reason"],
        F.coalesce("pkg_override_updated", "cve_override_updated").alias("csv_updated_at"),
        "nvd_rejection_status",
        "nvd_cvss_score",
        "nvd_cvss_vector",
        "nvd_description",
        "osv_fix_available",
        "osv_fixed_version",
        "osv_summary",
        "corpus_fix_available",
        "corpus_fixed_version",
        *[resolved[c] for c in list(resolved)[2:]],
    )


#: The signals of a CVE that decide its advisories.
CVE_FACTS = ["nvd_rejection_status", "nvd_cvss_score", "cve_override_status", "cve_override_reason"]


def _once(signals: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of many runs, equal ones put together; ``runs`` lists the runs that they were in."""
    values = [c for c in signals.columns if c not in ("asof_run", *keys)]
    return signals.groupBy(*keys, *values).agg(F.collect_list("asof_run").alias("runs"))


def enrich_once(obs: DataFrame) -> DataFrame:
    """What decides each advisory in many runs, once for all runs in which it is the same, listed in ``runs``.

    The values are those of :func:`enrich`. Sources repeat most of what they say from run to run,
    so these are far fewer rows than one for each run. What is known of a CVE is kept in one row
    with its runs and laid over the runs of each of its advisories.
    """
    keys = ["cve_id", "package_name"]
    # Descriptions and summaries decide nothing and are long, so only the reasons of overrides are sent.
    obs = obs.withColumn("notes", F.when(F.col("source_id") == SOURCE_OVERRIDES, F.col("notes")))
    pkg = package_signals(obs, keys).drop("osv_summary", "pkg_override_updated")
    facts = _once(cve_signals(obs.repartition("cve_id")).select("asof_run", "cve_id", *CVE_FACTS), ["cve_id"])
    of_cve = facts.groupBy("cve_id").agg(F.collect_list(F.struct("runs", *CVE_FACTS)).alias("facts"))
    joined = _once(pkg, keys).join(of_cve, "cve_id", "left")
    known = F.coalesce("facts", F.array().cast(of_cve.schema["facts"].dataType))
    nothing = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in CVE_FACTS]
    unknown_in = F.array_except("runs", F.flatten(F.transform(known, lambda f: f.getField("runs"))))
    laid_over = joined.withColumn("facts", F.concat(known, F.array(F.struct(unknown_in.alias("runs"), *nothing))))
    in_both = laid_over.withColumnRenamed("runs", "_runs").select("*", F.inline("facts"))
    in_both = in_both.withColumn("runs", F.array_intersect("_runs", "runs")).where(F.size("runs") > 0)
    return in_both.select("runs", advisory_id().alias("advisory_id"), *keys, *[c.alias(n) for n, c in _resolved().items()])


def with_decision_inputs(enriched: DataFrame) -> DataFrame:
    """Add ``confidence``, ``has_signal`` (never NULL) and ``source_count``."""
    override = F.col("override_status").isNotNull()
    rejected = F.coalesce(F.col("is_rejected"), F.lit(False))
    fixed = F.coalesce(F.col("fix_available"), F.lit(False))
    return enriched.withColumns(
        {
            "confidence": F.when(override | (fixed & F.col("fixed_version").isNotNull()) | rejected, F.lit("high"))
            .when(F.col("cvss_score").isNotNull(), F.lit("medium"))
            .otherwise(F.lit("low")),
            "has_signal": override | rejected | fixed | F.col("cvss_score").isNotNull(),
            "source_count": F.size("contributing_sources").cast("bigint"),
        }
    )


def osv_signals(obs: DataFrame) -> DataFrame:
    """Per advisory seen by OSV: any fix flag, greatest version (as text) and greatest summary."""
    rows = obs.where((F.col("source_id") == SOURCE_OSV) & F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
    return rows.groupBy(*_run_cols(obs), "cve_id", "package_name").agg(
        F.coalesce(F.bool_or("fix_available"), F.lit(False)).alias("osv_fix_available"),
        F.max("fixed_version").alias("osv_fixed_version"),
        F.max("notes").alias("osv_summary"),
    ).select(*_run_cols(obs), advisory_id().alias("advisory_id"), "osv_fix_available", "osv_fixed_version", "osv_summary")


def corpus_signals(obs: DataFrame) -> DataFrame:
    """Per advisory seen by the corpus: any fix flag (NULL when all are NULL) and greatest version."""
    rows = obs.where((F.col("source_id") == SOURCE_CORPUS) & F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
    return rows.groupBy(*_run_cols(obs), "cve_id", "package_name").agg(
        F.bool_or("fix_available").alias("corpus_fix_available"),
        F.max("fixed_version").alias("corpus_fixed_version"),
    ).select(*_run_cols(obs), advisory_id().alias("advisory_id"), "corpus_fix_available", "corpus_fixed_version")
