"""Which installed packages are exposed to which advisories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.functions.versions import debian_order


def newest_version(version: str, order: str) -> Column:
    """Aggregate: the greatest ``version`` by its ``order``; of equal ones, the greatest as text."""
    return F.max(F.when(F.col(version).isNotNull(), F.struct(order, version)))[version]


def exposed_packages(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per installed package and advisory that it is exposed to, with the version that mends all it can.

    ``inventory`` has ``package_name`` and ``installed_version``; repeated items count once. A
    fixed advisory exposes a package below its fixed version, or at any version if it names
    none; one that does not apply exposes nothing, and any other exposes every version. A
    package installed at an unknown version is exposed to every fix. ``upgrade_to`` is the
    highest fixed version among the item's rows, NULL if no fix is known.
    """
    items = inventory.select(
        F.lower(F.trim("package_name")).alias("package_name"), F.trim("installed_version").alias("installed_version")
    ).distinct()
    items = items.withColumn("_installed", debian_order("installed_version"))
    fix = F.when((F.col("state") == "fixed") & (F.trim("fixed_version") != ""), F.trim("fixed_version"))
    advisories = current.where(F.col("state") != "not_applicable").select(
        F.lower(F.trim("package_name")).alias("package_name"), "advisory_id", "cve_id", "state", fix.alias("fixed_version")
    )
    advisories = advisories.withColumn("_fixed", debian_order("fixed_version"))
    exposed = items.join(advisories, "package_name").where(F.coalesce(F.col("_fixed") > F.col("_installed"), F.lit(True)))
    # Two narrow columns per item are grouped and joined back, so that no item's rows have to meet in one task.
    upgrades = exposed.groupBy(F.col("package_name").alias("_package"), F.col("installed_version").alias("_version")).agg(
        newest_version("fixed_version", "_fixed").alias("upgrade_to")
    )
    same_item = (F.col("package_name") == F.col("_package")) & F.col("installed_version").eqNullSafe(F.col("_version"))
    return exposed.join(upgrades, same_item).select(
        "package_name", "installed_version", "advisory_id", "cve_id", "state", "fixed_version", "upgrade_to"
    )
