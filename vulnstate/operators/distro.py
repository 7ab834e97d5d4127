"""Distribution statements (distro notices) about advisories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalize_distro_status(status) -> Column:
    """Trimmed, lower-cased, '-' as '_', and "won't fix" spelled 'wont_fix'."""
    s = F.col(status) if isinstance(status, str) else status
    folded = F.regexp_replace(F.lower(F.trim(s)), "-", "_")
    return F.when(folded == "won't fix", F.lit("wont_fix")).otherwise(folded)


def _normalized(notices: DataFrame) -> DataFrame:
    return notices.select(
        "notice_id",
        F.upper(F.trim("cve_id")).alias("cve_id"),
        F.lower(F.trim("package")).alias("package"),
        "distro",
        normalize_distro_status("distro_status").alias("distro_status"),
        "distro_notes",
        "distro_url",
        "published_at",
    )


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Top notice per key: latest ``published_at``, ties to the greatest ``notice_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col("published_at").desc_nulls_last(), F.col("notice_id").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_notices(notices: DataFrame) -> DataFrame:
    """The current statement per (CVE, package, distro) with normalized keys and status."""
    return _latest(_normalized(notices), ["cve_id", "package", "distro"]).select(
        "cve_id", "package", "distro", "notice_id", "distro_status", "distro_notes", "distro_url", "published_at"
    )


def attach_latest_notice(advisories: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the advisory's latest notice across distros: ``distro``, ``distro_status``, notes and url.

    The notice side is reduced to one row per (CVE, package) before the join, so the
    join is one-to-one and advisories without a notice keep NULLs.
    """
    latest = _latest(_normalized(notices), ["cve_id", "package"]).select(
        "cve_id",
        F.col("package").alias("package_name"),
        "distro",
        "distro_status",
        "distro_notes",
        "distro_url",
    )
    return advisories.join(latest, ["cve_id", "package_name"], "left")
