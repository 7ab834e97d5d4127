"""How far the sources agree about an advisory, and which of them dissent from its decision.

Each source's observation is read as a stance on the advisory: 'fixed' (a fix with a
version), 'affected' (observed without a fix, or an override saying it will not be
fixed) or 'not_applicable' (an override or an NVD rejection saying it does not apply).
NVD rows that are not rejections and overrides with other statuses take no stance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.operators.staging import advisory_id
from vulnstate.schemas import SOURCE_CORPUS, SOURCE_NVD, SOURCE_OSV, SOURCE_OVERRIDES

# Strength used when one source states several stances about an advisory.
_STANCE_RANK = {"not_applicable": 3, "fixed": 2, "affected": 1}


def _stance() -> Column:
    src, status = F.col("source_id"), F.col("status")
    fixed = F.coalesce(F.col("fix_available"), F.lit(False)) & F.col("fixed_version").isNotNull()
    return (
        F.when(src.isin(SOURCE_CORPUS, SOURCE_OSV), F.when(fixed, F.lit("fixed")).otherwise(F.lit("affected")))
        .when((src == SOURCE_OVERRIDES) & (status == "not_applicable"), F.lit("not_applicable"))
        .when((src == SOURCE_OVERRIDES) & (status == "wont_fix"), F.lit("affected"))
        .when((src == SOURCE_NVD) & (F.col("rejection_status") == "rejected"), F.lit("not_applicable"))
    )


def source_stances(obs: DataFrame) -> DataFrame:
    """``(advisory_id, source_id, stance)``: one stance per source and advisory.

    Package-level rows speak for their advisory; NVD and CVE-wide overrides speak for
    every advisory of their CVE, a package override taking precedence over a CVE-wide
    one. When a source states several stances the strongest wins.
    """
    rank = F.create_map(*[x for k, v in _STANCE_RANK.items() for x in (F.lit(k), F.lit(v))])
    rows = obs.where(F.col("cve_id").isNotNull()).withColumn("stance", _stance()).where(F.col("stance").isNotNull())
    pkg = rows.where(F.col("package_name").isNotNull()).select(
        "cve_id", "package_name", "source_id", "stance", F.lit(0).alias("_cve_level")
    )
    keys = obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull()).select("cve_id", "package_name").distinct()
    cve = (
        rows.where(F.col("package_name").isNull())
        .select("cve_id", "source_id", "stance", F.lit(1).alias("_cve_level"))
        .join(keys, "cve_id")
    )
    both = pkg.unionByName(cve.select(*pkg.columns))
    best = both.groupBy("cve_id", "package_name", "source_id").agg(
        F.max_by("stance", F.struct(-F.col("_cve_level"), rank[F.col("stance")])).alias("stance")
    )
    return best.select(advisory_id().alias("advisory_id"), "source_id", "stance")


def agreement_confidence(obs: DataFrame) -> DataFrame:
    """Per advisory: stances by source, the majority stance and a confidence from agreement.

    'high' when at least two sources take a stance and all agree; 'medium' when a strict
    majority agrees; 'low' on a tie, a single source or none.
    """
    stances = source_stances(obs)
    keys = (
        obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
        .select(advisory_id().alias("advisory_id"))
        .distinct()
    )
    per_stance = stances.groupBy("advisory_id", "stance").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("advisory_id").orderBy(F.col("n").desc(), F.col("stance"))
    ranked = per_stance.withColumn("_rank", F.row_number().over(w)).withColumn("_next", F.lead("n").over(w))
    top = ranked.where(F.col("_rank") == 1).select(
        "advisory_id",
        F.when(F.col("_next").isNull() | (F.col("_next") < F.col("n")), F.col("stance")).alias("majority_stance"),
        F.col("n").alias("agreeing_sources"),
    )
    maps = stances.groupBy("advisory_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source_id", "stance")))).alias("stances"),
        F.count(F.lit(1)).alias("stating_sources"),
    )
    out = keys.join(maps, "advisory_id", "left").join(top, "advisory_id", "left")
    n = F.coalesce(F.col("stating_sources"), F.lit(0))
    agree = F.coalesce(F.col("agreeing_sources"), F.lit(0))
    return out.select(
        "advisory_id",
        F.coalesce("stances", F.create_map().cast("map<string,string>")).alias("stances"),
        "majority_stance",
        agree.cast("bigint").alias("agreeing_sources"),
        n.cast("bigint").alias("stating_sources"),
        F.when((n >= 2) & (agree == n), F.lit("high"))
        .when((n >= 2) & (agree * 2 > n), F.lit("medium"))
        .otherwise(F.lit("low"))
        .alias("agreement_confidence"),
    )


def dissent(obs: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (advisory with a final decision, source whose stance contradicts it)."""
    decided = current.where(F.col("state_type") == "final").select(
        "advisory_id",
        "state",
        "decision_rule",
        F.when(F.col("state") == "wont_fix", F.lit("affected")).otherwise(F.col("state")).alias("_decided"),
    )
    return (
        decided.join(source_stances(obs), "advisory_id")
        .where(F.col("stance") != F.col("_decided"))
        .select("advisory_id", "state", "decision_rule", "source_id", F.col("stance").alias("source_stance"))
    )
