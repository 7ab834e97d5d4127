"""Per-CVE views of the published advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.schemas import CURRENT_COLUMNS, STATE_SEVERITY_RANK


def state_rank(state="state") -> F.Column:
    """Severity rank of a state (smaller is worse); unknown states rank 99."""
    s = F.col(state) if isinstance(state, str) else state
    expr = None
    for name, rank in STATE_SEVERITY_RANK.items():
        expr = F.when(s == name, F.lit(rank)) if expr is None else expr.when(s == name, F.lit(rank))
    return expr.otherwise(F.lit(99))


def _run_cols(df: DataFrame) -> list[str]:
    return [c for c in ("asof_run",) if c in df.columns]


def primary_advisory(current: DataFrame) -> DataFrame:
    """The most severe advisory of each CVE, with deterministic ties.

    Worst state first, then fixed version descending as text (NULLs last), then package
    ascending (NULLs last). Top-1 per group with ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so a CVE with thousands of packages sends one row per
    task, not all of them, to the task that finishes the ranking.
    """
    order = Window.partitionBy(*_run_cols(current), "cve_id").orderBy(
        state_rank().asc(), F.col("fixed_version").desc_nulls_last(), F.col("package_name").asc_nulls_last()
    )
    return current.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def packages_by_cve(current: DataFrame) -> DataFrame:
    """Sorted distinct package names of each CVE and their exact count.

    ``collect_set`` aggregates partially before the shuffle, so each task sends one set
    per CVE; the set itself is the output and holds each package once.
    """
    return (
        current.where(F.col("package_name").isNotNull())
        .groupBy(*_run_cols(current), "cve_id")
        .agg(F.array_sort(F.collect_set("package_name")).alias("affected_packages"))
        .withColumn("package_count", F.size("affected_packages").cast("bigint"))
    )


def rollup_by_cve(current: DataFrame) -> DataFrame:
    """One published row per CVE: the primary advisory's decision plus its package list."""
    keys = [*_run_cols(current), "cve_id"]
    primary = primary_advisory(current)
    packages = packages_by_cve(current)
    joined = primary.join(packages, keys, "inner")
    context = F.concat(
        F.lit("This CVE affects "),
        F.col("package_count").cast("string"),
        F.lit(" packages. Showing state for primary package: "),
        F.coalesce(F.col("package_name"), F.lit("N/A")),
        F.lit(". "),
        F.col("explanation"),
    )
    cols = [c for c in CURRENT_COLUMNS if c not in ("advisory_id", "package_name")]
    return joined.select(
        *_run_cols(current),
        F.col("cve_id").alias("advisory_id"),
        *cols,
        "affected_packages",
        "package_count",
        F.col("package_name").alias("primary_package"),
        F.when(F.col("package_count") > 1, context).otherwise(F.col("explanation")).alias("explanation_with_context"),
    )


def lookup_cve(current: DataFrame, cve_ids: DataFrame) -> DataFrame:
    """Advisories of the CVEs in ``cve_ids.cve_id`` (trimmed, upper-cased), ordered by package."""
    wanted = cve_ids.select(F.upper(F.trim("cve_id")).alias("cve_id")).distinct()
    return (
        current.join(wanted, "cve_id", "left_semi")
        .select("advisory_id", "cve_id", "package_name", "state", "fixed_version", "confidence", "explanation")
        .orderBy("cve_id", F.col("package_name").asc_nulls_last())
    )
