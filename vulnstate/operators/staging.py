"""Cleaning landed observations and stacking them into one table.

Every function keeps the columns it is given that it does not touch (notably
``asof_run``), so the same code cleans one run or a back-fill of many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.functions import is_valid_cve
from vulnstate.schemas import (
    OWN_FEED_PRIORITY,
    SOURCE_CORPUS,
    SOURCE_NVD,
    SOURCE_OSV,
    SOURCE_OVERRIDES,
    SOURCE_PRIORITY,
)


def _run_cols(df: DataFrame) -> list[str]:
    return [c for c in ("asof_run",) if c in df.columns]


def stage_corpus(landed: DataFrame, normalize_case: bool = False) -> DataFrame:
    """Drop blank packages, trim the rest (keeping case), flag and null malformed CVE ids.

    ``has_invalid_cve`` is true for a non-NULL id that does not fully match the CVE
    pattern; such ids become NULL. With ``normalize_case`` package names are also
    lower-cased, like the other sources, so case variants form one advisory.
    """
    package = F.trim("package_name")
    if normalize_case:
        package = F.lower(package)
    invalid = F.col("cve_id").isNotNull() & ~is_valid_cve("cve_id")
    return landed.where(F.col("package_name").isNotNull() & (F.trim("package_name") != "")).select(
        *_run_cols(landed),
        "observation_id",
        F.when(~invalid, F.col("cve_id")).alias("cve_id"),
        package.alias("package_name"),
        F.lower("status").alias("status"),
        "fix_available",
        "fixed_version",
        invalid.alias("has_invalid_cve"),
    )


def stage_overrides(landed: DataFrame) -> DataFrame:
    """Normalize overrides and keep one per (CVE, package); a NULL package is CVE-wide.

    Among rows of one key the preferred is status 'not_applicable', then the greatest
    reason, then the greatest observation id, so lines differing only in package case
    collapse into one.
    """
    package = F.lower(F.trim("package_name"))
    cleaned = landed.where(F.col("cve_id").isNotNull() & (F.trim("cve_id") != "")).select(
        *_run_cols(landed),
        "observation_id",
        F.upper(F.trim("cve_id")).alias("cve_id"),
        F.when(package != "", package).alias("package_name"),
        F.lower(F.trim("status")).alias("status"),
        "notes",
        *[c for c in ("source_updated_at",) if c in landed.columns],
    )
    pick = Window.partitionBy(*_run_cols(landed), "cve_id", "package_name").orderBy(
        F.when(F.col("status") == "not_applicable", 0).otherwise(1),
        F.col("notes").desc_nulls_last(),
        F.col("observation_id").desc(),
    )
    return cleaned.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1).drop("_rank")


def stage_nvd(landed: DataFrame) -> DataFrame:
    """Require a CVE id (trimmed, upper-cased) and lower-case the rejection status."""
    return landed.where(F.col("cve_id").isNotNull() & (F.trim("cve_id") != "")).select(
        *_run_cols(landed),
        "observation_id",
        F.upper(F.trim("cve_id")).alias("cve_id"),
        F.lower("rejection_status").alias("rejection_status"),
        "cvss_score",
        "cvss_vector",
        "notes",
        *[c for c in ("source_updated_at",) if c in landed.columns],
    )


def stage_osv(landed: DataFrame) -> DataFrame:
    """Require CVE and package; normalize case, default the fix flag, blank versions to NULL."""
    return landed.where(F.col("cve_id").isNotNull() & F.col("package_name").isNotNull()).select(
        *_run_cols(landed),
        "observation_id",
        F.upper(F.trim("cve_id")).alias("cve_id"),
        F.lower(F.trim("package_name")).alias("package_name"),
        F.coalesce("fix_available", F.lit(False)).alias("fix_available"),
        F.when(F.trim("fixed_version") != "", F.col("fixed_version")).alias("fixed_version"),
        "notes",
    )


def cvss_severity(score) -> F.Column:
    """Severity band of a CVSS score: critical, high, medium, low or none; NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= 9.0, F.lit("critical"))
        .when(s >= 7.0, F.lit("high"))
        .when(s >= 4.0, F.lit("medium"))
        .when(s >= 0.1, F.lit("low"))
        .otherwise(F.lit("none"))
    )


UNION_COLUMNS = [
    ("observation_id", "string"),
    ("source_id", "string"),
    ("cve_id", "string"),
    ("package_name", "string"),
    ("status", "string"),
    ("fix_available", "boolean"),
    ("fixed_version", "string"),
    ("rejection_status", "string"),
    ("cvss_score", "double"),
    ("cvss_vector", "string"),
    ("notes", "string"),
    ("source_updated_at", "timestamp"),
]


def union_observations(
    corpus: DataFrame, overrides: DataFrame, nvd: DataFrame, osv: DataFrame, own: DataFrame | None = None
) -> DataFrame:
    """Stack the staged sources with aligned, typed columns and a source priority.

    Corpus rows flagged with an invalid CVE id are left out. Columns a source lacks are
    NULL of the declared type; there is no deduplication across sources. ``own`` holds the
    staged observations of a deployment's own feeds, which name their source themselves.
    """
    parts = [
        (SOURCE_OVERRIDES, overrides),
        (SOURCE_NVD, nvd),
        (SOURCE_OSV, osv),
        (SOURCE_CORPUS, corpus.where(~F.col("has_invalid_cve"))),
    ]
    if own is not None:
        parts.append((None, own))
    out = None
    for source, df in parts:
        cols = [*_run_cols(df)]
        for name, dtype in UNION_COLUMNS:
            if name == "source_id" and source:
                cols.append(F.lit(source).alias(name))
            elif name in df.columns:
                cols.append(F.col(name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        cols.append(F.lit(SOURCE_PRIORITY.get(source, OWN_FEED_PRIORITY)).alias("source_priority"))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def advisory_id(package="package_name", cve="cve_id") -> F.Column:
    return F.concat(F.col(package), F.lit(":"), F.col(cve))


def advisory_keys(obs: DataFrame) -> DataFrame:
    """Distinct (package, CVE) pairs observed at package level by any source."""
    return (
        obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
        .select(*_run_cols(obs), "cve_id", "package_name")
        .distinct()
        .select(*_run_cols(obs), advisory_id().alias("advisory_id"), "cve_id", "package_name")
    )
