"""Resolving vulnerability ids and package names to the keys the advisories use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.functions import CVE_PATTERN
from vulnstate.operators.components import connected_components
from vulnstate.operators.staging import stage_osv


def alias_components(osv_latest: DataFrame) -> DataFrame:
    """``(vuln_id, is_cve, canonical_cve, component_size)`` for every id that OSV records name.

    Ids are record ids and alias strings (trimmed); each record links to its aliases. The
    canonical CVE of a component is its smallest well-formed CVE id, NULL without one.
    """
    records = osv_latest.select(F.trim("id").alias("src"), F.explode_outer("aliases").alias("alias"))
    edges = records.select("src", F.trim("alias").alias("dst")).where(F.col("dst").isNotNull() & (F.col("dst") != ""))
    nodes = records.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labelled = (
        nodes.join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("is_cve", F.col("node").rlike(CVE_PATTERN))
    )
    per_component = labelled.groupBy("component").agg(
        F.min(F.when(F.col("is_cve"), F.col("node"))).alias("canonical_cve"),
        F.count(F.lit(1)).cast("bigint").alias("component_size"),
    )
    return labelled.join(per_component, "component").select(
        F.col("node").alias("vuln_id"), "is_cve", "canonical_cve", "component_size"
    )


def resolve_vulnerability_aliases(osv_latest: DataFrame) -> DataFrame:
    """Every id that is no CVE with its component's canonical CVE and size."""
    return alias_components(osv_latest).where(~F.col("is_cve")).drop("is_cve")


def ecosystem_name(ecosystem: str) -> Column:
    """An ecosystem without its release, such as ``Debian`` for ``Debian:12``."""
    return F.trim(F.substring_index(ecosystem, ":", 1))


def resolve_package_aliases(staged_corpus: DataFrame, registry: DataFrame) -> DataFrame:
    """What each corpus package is called elsewhere: ``(package_name, ecosystem, ecosystem_package)``.

    ``registry`` is the maintained alias table. Names match by their trimmed, lower-cased
    form, in which ``ecosystem_package`` is given; entries without an ecosystem or a package
    are left out and repeated ones count once. A corpus package without an entry has NULLs.
    """
    names = staged_corpus.select("package_name").distinct().withColumn("_name", F.lower(F.trim("package_name")))
    entries = (
        registry.select(
            F.lower(F.trim("package_name")).alias("_name"),
            ecosystem_name("ecosystem").alias("ecosystem"),
            F.lower(F.trim("ecosystem_package")).alias("ecosystem_package"),
        )
        .where((F.col("ecosystem") != "") & (F.col("ecosystem_package") != ""))
        .distinct()
    )
    return names.join(entries, "_name", "left").drop("_name")


def resolve_osv_identities(landed_osv: DataFrame, vulnerabilities: DataFrame, packages: DataFrame) -> DataFrame:
    """Staged OSV observations under the CVE ids and package names that the other feeds use.

    An observation without a CVE takes the canonical CVE of its record's component in
    ``vulnerabilities`` (see ``alias_components``) and is dropped if there is none. It then
    goes to every corpus package that ``packages`` maps to its ecosystem and package, and
    keeps its own name if there is none.
    """
    canonical = vulnerabilities.where(F.col("canonical_cve").isNotNull()).select(F.col("vuln_id").alias("_id"), "canonical_cve")
    without = landed_osv.withColumn("_id", F.when(F.col("cve_id").isNull(), F.trim("osv_id")))
    named = without.join(canonical, "_id", "left").withColumn("cve_id", F.coalesce("cve_id", "canonical_cve"))
    ecosystems = landed_osv.select("asof_run", "observation_id", ecosystem_name("ecosystem").alias("ecosystem")).distinct()
    aliases = packages.where(F.col("ecosystem").isNotNull()).select(
        F.col("package_name").alias("_corpus_name"), "ecosystem", F.col("ecosystem_package").alias("package_name")
    )
    staged = stage_osv(named)
    return (
        staged.join(ecosystems, ["asof_run", "observation_id"], "left")
        .join(aliases, ["ecosystem", "package_name"], "left")
        .withColumn("package_name", F.coalesce("_corpus_name", "package_name"))
        .select(staged.columns)
    )
