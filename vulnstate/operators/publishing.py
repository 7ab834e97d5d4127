"""What subscribers of published advisories receive: VEX documents and the changes since the last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.schemas import EVIDENCE_TYPE, TRACKED_COLUMNS

# The VEX status list that each state belongs to; any other state is under investigation.
VEX_STATUS = {
    "fixed": "fixed",
    "not_applicable": "known_not_affected",
    "pending_upstream": "known_affected",
    "wont_fix": "known_affected",
}
# What a user of a fixed or affected package can do about it, by state.
VEX_REMEDIES = {"fixed": "vendor_fix", "pending_upstream": "none_available", "wont_fix": "no_fix_planned"}


def _by_state(values: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("state")]


def vex_documents(current: DataFrame, released_at: Column) -> DataFrame:
    """One VEX document per CVE: its packages by status, remedies, and why others aren't affected.

    A document names every package of its CVE, so those are gathered in one row: once, in
    the shape that all its lists are then taken from.
    """
    product = F.struct(
        "package_name",
        F.coalesce(_by_state(VEX_STATUS), F.lit("under_investigation")).alias("status"),
        _by_state(VEX_REMEDIES).alias("category"),
        F.col("explanation").alias("details"),
    )
    by_cve = current.groupBy("cve_id").agg(F.array_sort(F.collect_list(product)).alias("products"))

    def packages(status: str) -> Column:
        listed = F.filter("products", lambda p: p["status"] == status)
        return F.transform(listed, lambda p: p["package_name"]).alias(status)

    def entries(wanted: Column, *fields: str) -> Column:
        return F.transform(wanted, lambda p: F.struct(*(p[f].alias(f) for f in fields)))

    remedied = F.filter("products", lambda p: p["category"].isNotNull())
    unaffected = F.filter("products", lambda p: p["status"] == "known_not_affected")
    return by_cve.select(
        "cve_id",
        *(packages(s) for s in ("fixed", "known_affected", "known_not_affected", "under_investigation")),
        entries(remedied, "package_name", "category", "details").alias("remediations"),
        entries(unaffected, "package_name", "details").alias("impacts"),
        released_at.alias("released_at"),
    )


def change_feed(previous: DataFrame, current: DataFrame) -> DataFrame:
    """One row per advisory that was added, removed or decided differently since ``previous``.

    An advisory changed if one of the tracked columns did (NULL equals NULL). The feed
    names those columns and the evidence that moved, and carries the new values: applied
    to ``previous``, it gives the tracked columns of ``current``.
    """
    values = F.struct(*TRACKED_COLUMNS, "evidence")
    old = previous.select("advisory_id", values.alias("old"))
    new = current.select("advisory_id", values.alias("new"))

    def differing(names: list[str], within: str = "") -> Column:
        differs = (F.when(~F.col(f"old{within}.{n}").eqNullSafe(F.col(f"new{within}.{n}")), F.lit(n)) for n in sorted(names))
        kept = F.array_compact(F.array(*differs))
        return F.when(F.col("change") == "changed", kept).otherwise(F.array().cast("array<string>"))

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = old.join(new, "advisory_id", "full_outer").withColumn("change", change)
    feed = compared.select(
        "advisory_id",
        "change",
        differing(TRACKED_COLUMNS).alias("changed_fields"),
        differing(EVIDENCE_TYPE.names, ".evidence").alias("changed_evidence"),
        F.col("old.state").alias("old_state"),
        *(F.col(f"new.{c}").alias(c) for c in TRACKED_COLUMNS),
    )
    return feed.where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
