"""Named jobs over a folder of landed feed tables.

Each job takes ``(spark, sf_dir)`` plus keyword parameters and returns a DataFrame; the
folder holds the Parquet tables ``feed_runs``, ``fetch_log``, ``corpus_docs``,
``override_lines``, ``nvd_records``, ``osv_records``, ``distro_notices``, ``audit_probes``
and ``package_aliases``. ``run_no`` defaults to the latest run of the calendar. Jobs that publish
(landing, current advisories, roll-up, history, checks, health, export, run records) write
through :class:`vulnstate.plans.warehouse.Warehouse` and return what they wrote: runs into
the published tables, single questions into folders of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnstate.functions import observation_key
from vulnstate.operators import (
    agreement,
    alerts,
    aliases,
    distro,
    enrich,
    explain,
    exposure,
    history as hist,
    incremental,
    metrics,
    own_checks,
    publishing,
    quality,
    retention,
    rollup,
    rule_registry,
    rules,
    staging,
    staleness,
    transitions,
)
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.plans.warehouse import RunInterrupted, RunOrderError, Warehouse
from vulnstate.schemas import (
    CURRENT_COLUMNS,
    FINAL_STATES,
    NON_FINAL_STATES,
    SOURCE_CORPUS,
    SOURCE_NVD,
    SOURCE_OSV,
    SOURCE_OVERRIDES,
)
from vulnstate.sources import corpus, nvd, osv, overrides
from vulnstate.sources.landing import changed_units
from vulnstate.sources.own_feeds import DISTRO_FEED, OwnFeed, check_feeds
from vulnstate.sources.tables import FeedTables


# ---------------------------------------------------------------------------
# Helpers


def _tables(spark: SparkSession, sf_dir: str) -> FeedTables:
    return FeedTables(spark, sf_dir)


def _plan(spark: SparkSession, sf_dir: str, run_no: int | None = None, **kw) -> AdvisoryPlan:
    return AdvisoryPlan.for_run(_tables(spark, sf_dir), run_no, **kw)


def _one(df: DataFrame, *cols) -> DataFrame:
    """A single run's rows without the run key, optionally projected."""
    df = df.drop("asof_run")
    return df.select(*cols) if cols else df


def _warehouse(spark: SparkSession, sf_dir: str, name: str = "main") -> Warehouse:
    return Warehouse.for_feeds(spark, sf_dir, name)


def _answers(spark: SparkSession, sf_dir: str) -> Warehouse:
    """A new folder for one question's tables, so that it never replaces what a run published."""
    return Warehouse.for_feeds(spark, sf_dir, f"answers/{uuid.uuid4().hex}")


def _probe_cves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default CVE set of the audit queries: the distinct normalized CVE ids of the probes."""
    return _tables(spark, sf_dir).audit_probes.select(F.upper(F.trim("cve_id")).alias("cve_id")).distinct()


def _id_list(spark: SparkSession, ids, name: str = "cve_id") -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], f"{name} string")


# ---------------------------------------------------------------------------
# Landing


def land_corpus(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Flatten the run's corpus shards (last good landing) into one observation per (package, CVE).

    Writes the corpus raw table of the run and the run's quarantine (unparseable bodies,
    skipped package values and keys with their reason).
    """
    plan = _plan(spark, sf_dir, run_no)
    wh = _answers(spark, sf_dir)
    n = plan.single.run_no
    wh.write(_one(plan.quarantine), f"quarantine/run_no={n}")
    return wh.write(_one(plan.landed_corpus), f"raw/corpus/run_no={n}").select(
        "observation_id", "source_id", "cve_id", "package_name", "status", "fix_available",
        "fixed_version", "observed_at", "raw_payload", "run_id",
    )


def land_overrides(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Read the run's override file (last good landing) by header name into observations."""
    plan = _plan(spark, sf_dir, run_no)
    wh = _answers(spark, sf_dir)
    n = plan.single.run_no
    return wh.write(_one(plan.landed_overrides), f"raw/overrides/run_no={n}").select(
        "observation_id", "source_id", "cve_id", "package_name", "status", "fixed_version", "notes", "run_id"
    )


def land_nvd(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One CVE-level observation per merged NVD record as of the run."""
    plan = _plan(spark, sf_dir, run_no)
    wh = _answers(spark, sf_dir)
    n = plan.single.run_no
    return wh.write(_one(plan.landed_nvd), f"raw/nvd/run_no={n}").select(
        "observation_id", "cve_id", "rejection_status", "cvss_score", "cvss_vector", "notes",
        "references", "source_updated_at", "run_id",
    )


def land_osv(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One observation per (OSV record, package, ecosystem) as of the run; drops go to quarantine."""
    plan = _plan(spark, sf_dir, run_no)
    wh = _answers(spark, sf_dir)
    n = plan.single.run_no
    wh.write(_one(plan.quarantine), f"quarantine/run_no={n}")
    return wh.write(_one(plan.landed_osv), f"raw/osv/run_no={n}").select(
        "observation_id", "osv_id", "cve_id", "package_name", "ecosystem", "fix_available",
        "fixed_version", "status", "notes", "references", "run_id",
    )


def observation_ids(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The id text and stable id of every landed observation of the run, before duplicate removal."""
    plan = _plan(spark, sf_dir, run_no)
    t = plan.tables
    corpus_docs = t.corpus_docs.join(plan.chosen(SOURCE_CORPUS).select("fetch_id"), "fetch_id", "left_semi")
    c = corpus.corpus_observations(corpus.flatten_bodies(corpus_docs)).select(
        F.lit(SOURCE_CORPUS).alias("source_id"),
        observation_key(F.lit(SOURCE_CORPUS), "package_name", "cve_id").alias("id_text"),
    )
    lines = t.override_lines.dropDuplicates(["fetch_id", "line_no"]).join(
        plan.chosen(SOURCE_OVERRIDES).select("fetch_id"), "fetch_id", "left_semi"
    )
    o = overrides.override_observations(lines).select(
        F.lit(SOURCE_OVERRIDES).alias("source_id"),
        F.when(F.col("package_name").isNull(), observation_key(F.lit(SOURCE_OVERRIDES), "cve_id"))
        .otherwise(observation_key(F.lit(SOURCE_OVERRIDES), "package_name", "cve_id"))
        .alias("id_text"),
    )
    nv = plan.nvd_latest.select(
        F.lit(SOURCE_NVD).alias("source_id"), observation_key(F.lit(SOURCE_NVD), "cve_key").alias("id_text")
    )
    ov = osv.osv_observations(plan.osv_latest).select(
        F.lit(SOURCE_OSV).alias("source_id"),
        observation_key(
            F.lit(SOURCE_OSV), "osv_id", F.coalesce("ecosystem", F.lit("none")), F.coalesce("package_name", F.lit("none"))
        ).alias("id_text"),
    )
    return (
        c.unionByName(o)
        .unionByName(nv)
        .unionByName(ov)
        .withColumn("observation_id", F.substring(F.md5("id_text"), 1, 16))
    )


def merge_osv_latest(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One latest record per OSV id among members landed up to the run; written as the run's OSV state."""
    plan = _plan(spark, sf_dir, run_no)
    out = _one(plan.osv_latest).select(
        "id", "member_path", "aliases", "summary", "details", "modified", "affected", "references",
        F.col("fetch_run_no").alias("run_no"),
    )
    return _warehouse(spark, sf_dir).write(out, f"osv_state/run_no={plan.single.run_no}")


def merge_nvd_latest(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One latest record per normalized CVE id among NVD pages landed up to the run."""
    plan = _plan(spark, sf_dir, run_no)
    out = _one(plan.nvd_latest).select(
        F.col("cve_key").alias("cve_id"), "cve", "last_modified", "fetch_id", "page_no", "item_no",
        F.col("fetch_run_no").alias("run_no"),
    )
    return _warehouse(spark, sf_dir).write(out, f"nvd_state/run_no={plan.single.run_no}")


def last_good_landing(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per corpus shard and override file, the latest usable landing at or before the run."""
    plan = _plan(spark, sf_dir, run_no)
    return _one(plan.landings, "source", "shard_no", "fetch_id", "run_no", "stale")


def changed_shards(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Corpus shards and override files whose content hash changed since the previous run."""
    t = _tables(spark, sf_dir)
    run = t.run(run_no)
    cal = [r.run_no for r in t.run_list(run.run_no)]
    if len(cal) < 2:
        raise ValueError("changed_shards needs a run with a previous run")
    return changed_units(t.fetch_log, t.corpus_docs, t.override_lines, cal[-2], cal[-1])


def conform_landed_schema(spark: SparkSession, sf_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the landed OSV records under a newer declared layout; absent columns read as typed NULLs."""
    declared = schema or T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("modified", T.StringType()),
            T.StructField("withdrawn", T.StringType()),
            T.StructField("severity", T.ArrayType(T.StringType())),
        ]
    )
    t = _tables(spark, sf_dir)
    return t.table("osv_records", declared).select(*[f.name for f in declared.fields])


def filter_osv_records(
    spark: SparkSession,
    sf_dir: str,
    run_no: int | None = None,
    ecosystems=None,
    cutoff=None,
    days_back: int | None = 30,
) -> DataFrame:
    """OSV records (merged as of the run) relevant to the wanted ecosystems and modified since a cutoff."""
    plan = _plan(spark, sf_dir, run_no)
    if cutoff is not None:
        cut = F.lit(cutoff).cast("timestamp")
    elif days_back is not None:
        cut = plan.single.ts - F.make_dt_interval(days=F.lit(days_back))
    else:
        cut = None
    return _one(osv.filter_osv(plan.osv_latest, ecosystems, cut), "id", "modified")


def filter_nvd_records(
    spark: SparkSession,
    sf_dir: str,
    run_no: int | None = None,
    cve_ids=None,
    start=None,
    end=None,
    days_back: int = 30,
) -> DataFrame:
    """NVD records (merged as of the run) by id list, else modification bounds, else look-back."""
    plan = _plan(spark, sf_dir, run_no)
    kept = nvd.filter_nvd(plan.nvd_latest, plan.single.ts, cve_ids, start, end, days_back)
    return _one(kept).select(F.col("cve_key").alias("cve_id"), "last_modified")


def cap_records(spark: SparkSession, sf_dir: str, run_no: int | None = None, n: int = 0) -> DataFrame:
    """The first ``n`` valid NVD observations of the run's own pages in arrival order (all when 0)."""
    t = _tables(spark, sf_dir)
    return nvd.cap_records(t.nvd_records, t.fetch_log, t.run(run_no).run_no, n)


def rejected_feed_records(spark: SparkSession, sf_dir: str, run_no: int | None = None, examples: int = 3) -> DataFrame:
    """Failing feed records per source and reason, with a few examples cut to 500 characters."""
    plan = _plan(spark, sf_dir, run_no)
    return quality.summarize_rejects(_one(plan.rejects), examples)


def quarantine_bad_records(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Every failing feed record of the run with its reason, written as the run's quarantine table."""
    plan = _plan(spark, sf_dir, run_no)
    return _answers(spark, sf_dir).write(_one(plan.quarantine), f"quarantine/run_no={plan.single.run_no}")


# ---------------------------------------------------------------------------
# Staging and reconciliation


def stage_corpus(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Cleaned corpus observations: blank packages dropped, names trimmed, bad CVE ids flagged."""
    return _one(_plan(spark, sf_dir, run_no).staged_corpus)


def stage_overrides(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Cleaned overrides, one per (CVE, package) key."""
    return _one(_plan(spark, sf_dir, run_no).staged_overrides, "observation_id", "cve_id", "package_name", "status", "notes")


def stage_nvd(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Cleaned NVD observations."""
    return _one(
        _plan(spark, sf_dir, run_no).staged_nvd,
        "observation_id", "cve_id", "rejection_status", "cvss_score", "cvss_vector", "notes",
    )


def stage_osv(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Cleaned OSV observations with CVE and package."""
    return _one(_plan(spark, sf_dir, run_no).staged_osv)


def cvss_severity(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Severity band of each staged NVD score."""
    staged = _one(_plan(spark, sf_dir, run_no).staged_nvd)
    return staged.select("cve_id", "cvss_score", staging.cvss_severity("cvss_score").alias("severity"))


def union_observations(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The four staged sources stacked with aligned columns and a source priority."""
    return _one(_plan(spark, sf_dir, run_no).observations).drop("source_updated_at")


def advisory_keys(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Distinct (package, CVE) pairs observed at package level."""
    return _one(staging.advisory_keys(_plan(spark, sf_dir, run_no).observations))


def normalize_package_case(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Advisory keys with corpus package names folded to lower case like the other sources."""
    return _one(staging.advisory_keys(_plan(spark, sf_dir, run_no, normalize_case=True).observations))


def resolve_overrides(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Each advisory's applicable override: package-level first, then CVE-wide, column by column."""
    return _one(_plan(spark, sf_dir, run_no).enriched, "advisory_id", "override_status", "override_reason", "csv_updated_at")


def nvd_signals(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per CVE, maxima of the NVD rejection status, score, vector and description."""
    return _one(enrich.nvd_signals(_plan(spark, sf_dir, run_no).observations))


def osv_signals(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per advisory seen by OSV: fix flag, greatest version as text, greatest summary."""
    return _one(enrich.osv_signals(_plan(spark, sf_dir, run_no).observations))


def corpus_signals(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per advisory seen by the corpus: fix flag (all-NULL stays NULL) and greatest version."""
    return _one(enrich.corpus_signals(_plan(spark, sf_dir, run_no).observations))


def contributing_sources(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per advisory, the sorted distinct sources that observed it at package level."""
    enriched = _one(_plan(spark, sf_dir, run_no).enriched)
    return enriched.select(
        "advisory_id", "contributing_sources", F.size("contributing_sources").cast("bigint").alias("source_count")
    )


def enrich_advisories(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One enriched row per advisory with the resolved fix, score, rejection and override."""
    return _one(_plan(spark, sf_dir, run_no).enriched).drop("nvd_cvss_vector", "nvd_description", "osv_summary", "csv_updated_at")


def decision_inputs(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Confidence, signal presence and source count of each enriched advisory."""
    return _one(_plan(spark, sf_dir, run_no).inputs, "advisory_id", "confidence", "has_signal", "source_count")


def decide_advisories(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Each advisory's state by the first matching rule, with evidence and dissent."""
    return _one(_plan(spark, sf_dir, run_no).decisions)


def current_advisories(spark: SparkSession, sf_dir: str, run_no: int | None = None, team: str | None = None) -> DataFrame:
    """Decided advisories with their explanation; written as the run's current table."""
    kw = {"team": team} if team else {}
    plan = _plan(spark, sf_dir, run_no, **kw)
    return _answers(spark, sf_dir).write(_one(plan.current), f"current/run_no={plan.single.run_no}")


def run_with_own_feeds(
    spark: SparkSession, sf_dir: str, run_no: int | None = None, feeds: Sequence[OwnFeed] = (DISTRO_FEED,)
) -> DataFrame:
    """Current advisories decided with a deployment's own feeds beside the four built-in ones.

    By default these are the distributions' statements. Unusable feeds are refused before
    anything is read. To publish scheduled runs with own feeds, give them to the
    :class:`~vulnstate.plans.warehouse.Warehouse`.
    """
    tables = _tables(spark, sf_dir)
    check_feeds(feeds, tables)
    plan = AdvisoryPlan.for_run(tables, run_no, own_feeds=feeds)
    run, wh = plan.single, _answers(spark, sf_dir)
    if feeds:
        own = wh.write(_one(plan.landed_own), f"raw/own/run_no={run.run_no}").withColumn("asof_run", F.lit(run.run_no))
        plan = AdvisoryPlan(tables, [run], own_feeds=feeds, landed={"own": own})
    return wh.write(_one(plan.current), f"current/run_no={run.run_no}")


def _current(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The run's advisories as published; only a run not applied yet is decided here."""
    wh = _warehouse(spark, sf_dir)
    return wh.decided(wh.tables.run(run_no))


def primary_advisory(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The most severe advisory of each CVE."""
    return rollup.primary_advisory(_current(spark, sf_dir, run_no))


def packages_by_cve(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Sorted distinct packages of each CVE and their count."""
    return rollup.packages_by_cve(_current(spark, sf_dir, run_no))


def rollup_by_cve(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """One published row per CVE; written as the run's roll-up table."""
    plan = _plan(spark, sf_dir, run_no)
    out = rollup.rollup_by_cve(_one(plan.current))
    return _answers(spark, sf_dir).write(out, f"rollup/run_no={plan.single.run_no}")


def lookup_cve(spark: SparkSession, sf_dir: str, run_no: int | None = None, cve_ids=None) -> DataFrame:
    """Current advisories of the given CVEs (default: those the audit probes ask about), by package."""
    current = _current(spark, sf_dir, run_no)
    if not cve_ids:
        return rollup.lookup_cve(current, _probe_cves(spark, sf_dir))
    # As literals the ids reach the scan, which skips the files and row groups without them.
    wanted = sorted({i.strip(" ").upper() for i in cve_ids})
    return rollup.lookup_cve(current.where(F.col("cve_id").isin(wanted)), _id_list(spark, wanted))


def state_distribution(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Current advisories per state with the total, largest first."""
    current = _current(spark, sf_dir, run_no)
    return _one(metrics.state_distribution(current.select(F.lit(0).alias("asof_run"), "*")))


def rules_fired(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Current advisories per deciding rule."""
    return metrics.rules_fired(_current(spark, sf_dir, run_no))


# ---------------------------------------------------------------------------
# Checks on one run


def check_coverage(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Package-level observed advisories without a decision (empty passes)."""
    plan = _plan(spark, sf_dir, run_no)
    return quality.check_coverage(_one(plan.observations), _one(plan.current))


def check_duplicates(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Advisories decided more than once (empty passes)."""
    return quality.check_duplicates(_one(_plan(spark, sf_dir, run_no).decisions))


def check_final_evidence(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Final decisions without an override, rejection or fix in their evidence (empty passes)."""
    return quality.check_final_evidence(_one(_plan(spark, sf_dir, run_no).decisions))


def check_columns(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Declared column tests on the published current and per-CVE tables of the run."""
    current = current_advisories(spark, sf_dir, run_no)
    tables = {"current_advisories": current, "rollup_by_cve": rollup.rollup_by_cve(current)}
    return quality.check_columns(tables, quality.published_column_tests(tables))


# ---------------------------------------------------------------------------
# Rule library


def _rule_input(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    return _one(_plan(spark, sf_dir, run_no).inputs)


RULE_OUTPUT = ["advisory_id", "state", "state_type", "confidence", "reason_code", "applied_rule", "fixed_version"]


def apply_rule_chain(spark: SparkSession, sf_dir: str, run_no: int | None = None, chain=None) -> DataFrame:
    """Decide with a prioritized rule chain (default: the five library rules); no match fails."""
    decided = rules.apply_rules(_rule_input(spark, sf_dir, run_no), chain)
    return rules.flatten_decision(decided).select(*RULE_OUTPUT)


def apply_rules_with_fallback(spark: SparkSession, sf_dir: str, run_no: int | None = None, chain=None) -> DataFrame:
    """Decide with a rule chain where unusable rules are skipped and unmatched rows get an error decision."""
    decided = rules.apply_rules(_rule_input(spark, sf_dir, run_no), chain, fallback=True)
    return rules.flatten_decision(decided).select(*RULE_OUTPUT)


def decide_by_rule_registry(
    spark: SparkSession, sf_dir: str, run_no: int | None = None, registry: DataFrame | None = None
) -> DataFrame:
    """Decide and explain with versioned rules kept as data, those in force at the run's time.

    ``registry`` has one row per rule version, as ``rule_registry.default_registry`` gives.
    """
    plan = _plan(spark, sf_dir, run_no)
    registry = rule_registry.default_registry(spark) if registry is None else registry
    return rule_registry.decide_by_registry(_one(plan.inputs), rule_registry.rules_in_force(registry, plan.single.ts))


def latest_distro_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current distro statement per (CVE, package, distro), status normalized."""
    return distro.latest_notices(_tables(spark, sf_dir).distro_notices)


def _with_distro(spark: SparkSession, sf_dir: str, run_no: int | None) -> DataFrame:
    notices = _tables(spark, sf_dir).distro_notices
    return distro.attach_latest_notice(_rule_input(spark, sf_dir, run_no), notices)


def distro_rule_decisions(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Decide with the library chain plus the two distro-statement rules."""
    decided = rules.apply_rules(_with_distro(spark, sf_dir, run_no), rules.library_rules() + rules.distro_rules())
    return rules.flatten_decision(decided).select(
        "advisory_id", "state", "state_type", "confidence", "reason_code", "applied_rule", "distro", "distro_status"
    )


def rule_change_impact(spark: SparkSession, sf_dir: str, run_no: int | None = None, baseline=None, proposed=None) -> DataFrame:
    """Cross-tabulate decisions under the current chain against a proposed chain."""
    df = _with_distro(spark, sf_dir, run_no)
    return rules.compare_chains(
        df,
        baseline or rules.decision_rules(),
        proposed or (rules.library_rules() + rules.distro_rules()),
    )


def trace_rules(spark: SparkSession, sf_dir: str, run_no: int | None = None, chain=None) -> DataFrame:
    """Every rule evaluated on every advisory, with the winner marked."""
    traced = rules.trace_rules(_rule_input(spark, sf_dir, run_no), chain)
    return traced.select("advisory_id", "rule_id", "priority", "matched", "result_state", "is_winner", "rules_evaluated")


def render_explanations(spark: SparkSession, sf_dir: str, run_no: int | None = None, templates=None, team: str | None = None) -> DataFrame:
    """Each library decision's explanation rendered from its reason-code template."""
    decided = rules.flatten_decision(rules.apply_rules(_rule_input(spark, sf_dir, run_no)))
    return explain.render_explanations(decided, templates, team).select("advisory_id", "reason_code", "explanation")


def explanation_context(spark: SparkSession, sf_dir: str, run_no: int | None = None, templates=None, team: str | None = None) -> DataFrame:
    """Rendered explanations with the decision's metadata."""
    decided = rules.flatten_decision(rules.apply_rules(_rule_input(spark, sf_dir, run_no)))
    return explain.explanation_context(explain.render_explanations(decided, templates, team))


# ---------------------------------------------------------------------------
# Published runs and history


def full_advisory_run(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Apply scheduled run N (and any earlier runs not yet applied); return its current advisories."""
    wh = _warehouse(spark, sf_dir)
    n = wh.tables.run(run_no).run_no
    applied = wh.applied_runs()
    if applied and max(applied) > n:
        return wh.current(n)
    if n not in applied:
        wh.ensure_through(n)
    return wh.current(n)


def replay_run_history(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The type 2 history of every advisory after applying runs 1..N in order."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return wh.history_view(n)


def scd2_snapshot(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The history after folding run N's current advisories into the history of runs before it."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return wh.history_after(n)


def history_view(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The history after run N with version id, validity interval, creation time and current flag."""
    return replay_run_history(spark, sf_dir, run_no)


def resume_interrupted_run(
    spark: SparkSession, sf_dir: str, run_no: int | None = None, stop_after: str = "history"
) -> DataFrame:
    """Stop run N after a step, run it again (twice), and return the history after it.

    Uses its own warehouse so the main one is untouched. Re-applying an older run is
    refused; re-applying the newest run renews only its own outputs.
    """
    wh = _warehouse(spark, sf_dir, "resume")
    cal = wh.calendar(wh.tables.run(run_no).run_no)
    n = cal[-1].run_no
    if len(cal) > 1:
        wh.ensure_through(cal[-2].run_no)
    try:
        wh.apply_run(n, stop_after=stop_after)
    except RunInterrupted:
        pass
    wh.apply_run(n)
    wh.apply_run(n)
    if len(cal) > 1:
        try:
            wh.apply_run(cal[-2].run_no)
        except RunOrderError:
            pass
        else:
            raise AssertionError("an older run was applied after a newer one")
    return wh.history_view(n)


def _history(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    wh = _warehouse(spark, sf_dir)
    return wh.history_view(wh.ensure_through(run_no))


def state_as_of(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Answers to the audit probes: each matching advisory's version valid at the probe time.

    Only the history of the CVEs that the probes name is put together, from the versions
    open at the time of the earliest probe and the changes since.
    """
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    probes = wh.tables.audit_probes
    latest = wh.tables.run(n).run_ts_micros
    earliest = probes.agg(F.min(F.unix_micros(F.col("as_of").cast("timestamp")))).first()[0]
    since = latest if earliest is None else min(earliest, latest)
    asked = wh.history_since(n, since, _probe_cves(spark, sf_dir), "cve_id")
    return hist.state_as_of(hist.history_view(asked), probes)


def advisory_timeline(spark: SparkSession, sf_dir: str, run_no: int | None = None, ids=None) -> DataFrame:
    """Every version of the chosen CVEs or advisories (default: the probes' CVEs) in start order."""
    wanted = _id_list(spark, ids, "id") if ids else _probe_cves(spark, sf_dir).withColumnRenamed("cve_id", "id")
    return hist.advisory_timeline(_history(spark, sf_dir, run_no), wanted)


def validate_transitions(
    spark: SparkSession, sf_dir: str, run_no: int | None = None,
    final=FINAL_STATES, non_final=NON_FINAL_STATES, allow_regressions: bool = False,
) -> DataFrame:
    """Each history version's state change judged under the final/non-final state machine."""
    pairs = transitions.version_pairs(_history(spark, sf_dir, run_no))
    return transitions.validate(pairs, final, non_final, allow_regressions).select(
        "advisory_id", "effective_from", "from_state", "to_state", "is_valid", "reason"
    )


def describe_transitions(
    spark: SparkSession, sf_dir: str, run_no: int | None = None,
    final=FINAL_STATES, non_final=NON_FINAL_STATES, allow_regressions: bool = False,
) -> DataFrame:
    """Each history transition with both state types, validity and a regression flag."""
    pairs = transitions.version_pairs(_history(spark, sf_dir, run_no))
    return transitions.describe(pairs, final, non_final, allow_regressions).select(
        "advisory_id", "effective_from", "from_state", "to_state", "from_type", "to_type", "is_valid", "is_regression"
    )


def allowed_transitions(
    spark: SparkSession, sf_dir: str, run_no: int | None = None, final=FINAL_STATES, non_final=NON_FINAL_STATES
) -> DataFrame:
    """Each state in use (and each declared state): its type and allowed targets."""
    return transitions.allowed_transitions(_history(spark, sf_dir, run_no), final, non_final)


def regression_report(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Transitions from a final to a non-final state, with when and the new reason."""
    return transitions.regression_report(_history(spark, sf_dir, run_no))


def fix_latency(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Days from first appearance to first fixed state, per advisory that became fixed."""
    return transitions.fix_latency(_history(spark, sf_dir, run_no))


def transition_counts(spark: SparkSession, sf_dir: str, run_no: int | None = None, run_only: bool = False) -> DataFrame:
    """State transitions between consecutive versions (new advisories from 'unknown').

    Every run recorded its own, so these are summed and no history is read.
    """
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    records = wh.run_records(n)
    return transitions.recorded_transitions(records.where(F.col("run_no") == n) if run_only else records)


def state_change_count(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Advisories whose tracked decision changed or disappeared at run N."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    run = wh.tables.run(n)
    return metrics.state_change_count(wh.changes_of(n), run.run_id, run.ts)


def stalled_advisories(spark: SparkSession, sf_dir: str, run_no: int | None = None, days: int = 90) -> DataFrame:
    """Advisories non-final for more than ``days`` as of run N."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return quality.stalled_advisories(wh.open_versions(n), wh.tables.run(n).ts, days)


def stall_limits_by_severity(spark: SparkSession, sf_dir: str, run_no: int | None = None, limits=None) -> DataFrame:
    """Advisories stalled beyond state- and severity-specific limits as of run N."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return quality.stalled_by_limits(wh.open_versions(n), wh.tables.run(n).ts, limits)


def current_quality_checks(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The five checks on the current history versions after run N, as stored with the run."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return wh.read(f"checks/run_no={n}")


def own_quality_checks(
    spark: SparkSession, sf_dir: str, run_no: int | None = None, checks: DataFrame | None = None
) -> DataFrame:
    """The standard checks and a deployment's own ones on the current history versions after run N.

    ``checks`` has one row per check, as ``own_checks.default_checks`` gives. Results are
    stored with the run. Unusable checks are refused before any runs.
    """
    wh = _warehouse(spark, sf_dir)
    run = wh.tables.run(run_no)
    ends = {c: F.lit(None).cast("timestamp") for c in ("effective_from", "effective_to")}
    declared = hist.history_view(_current(spark, sf_dir, run.run_no).withColumns(ends))
    own = own_checks.usable_checks(own_checks.default_checks(spark) if checks is None else checks, declared)
    wh.ensure_through(run.run_no)
    current = hist.history_view(wh.open_versions(run.run_no))
    return wh.write(own_checks.run_checks(current, run.ts, own), f"own_checks/run_no={run.run_no}")


def source_health(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Per source: fetched completely in run N, records loaded, last fetch, error; stored with the run."""
    plan = _plan(spark, sf_dir, run_no)
    out = _one(plan.source_health)
    return _answers(spark, sf_dir).write(out, f"health/run_no={plan.single.run_no}")


def run_summary(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The run records of runs 1..N."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    return wh.run_records(n).drop("run_no")


def state_drift(spark: SparkSession, sf_dir: str, run_no: int | None = None, window: int = 3, threshold: float = 0.25) -> DataFrame:
    """Each run's state shares against the rolling mean of the previous runs."""
    wh = _warehouse(spark, sf_dir)
    n = wh.ensure_through(run_no)
    records = wh.run_records(n)
    pos = {r.run_no: i + 1 for i, r in enumerate(wh.calendar(n))}
    mapping = F.create_map(*[x for k, v in pos.items() for x in (F.lit(k), F.lit(v))])
    states = records.select(
        mapping[F.col("run_no")].alias("run_pos"), "run_id", F.explode("states").alias("state", "n")
    )
    return metrics.state_drift(states, len(pos), window, threshold)


def source_volume_anomaly(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Sources whose landed volume collapses or jumps against the previous run, by the runs' stored health."""
    wh = _warehouse(spark, sf_dir)
    runs = [r.run_no for r in wh.calendar(wh.ensure_through(run_no))]
    named = wh.tables.feed_runs.select("run_no", "run_id")
    health = wh.read_runs("health", runs).join(named, "run_no").withColumnRenamed("run_no", "asof_run")
    return metrics.source_volume_anomaly(health)


def export_current_json(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Run N's current advisories as JSON records (nulls kept) with a manifest; returns the records."""
    wh = _answers(spark, sf_dir)
    t = wh.tables
    run = t.run(run_no)
    plan = AdvisoryPlan(t, [run])
    current = wh.write(_one(plan.current), f"current/run_no={run.run_no}")
    wh.export(current.select(F.lit(run.run_no).alias("asof_run"), "*"), [run.run_no])
    return wh.exported(run.run_no)[0]


def export_vex(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Run N's decisions as VEX documents, one per CVE, written as JSON beside the run's tables."""
    wh = _warehouse(spark, sf_dir)
    run = wh.tables.run(run_no)
    documents = publishing.vex_documents(wh.decided(run), run.ts)
    return wh.write(documents, f"vex/run_no={run.run_no}", fmt="json").withColumn("released_at", run.ts)


def publish_change_feed(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """What changed between the run before N and run N, written beside the run's tables.

    Both sides are the published advisories where the runs were applied, in this session
    or an earlier one. For the first run everything is new.
    """
    wh = _warehouse(spark, sf_dir)
    *earlier, run = wh.calendar(wh.tables.run(run_no).run_no)
    current = wh.decided(run)
    previous = wh.decided(earlier[-1]) if earlier else current.where(F.lit(False))
    return wh.write(publishing.change_feed(previous, current), f"changes/run_no={run.run_no}")


def exposed_packages(spark: SparkSession, sf_dir: str, inventory: DataFrame, run_no: int | None = None) -> DataFrame:
    """Advisories of run N that the installed packages of ``inventory`` are exposed to, and what mends them.

    ``inventory`` has ``package_name`` and ``installed_version``.
    """
    wh = _warehouse(spark, sf_dir)
    return exposure.exposed_packages(wh.decided(wh.tables.run(run_no)), inventory)


def run_alerts(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Run N checked for stuck decisions, failing or slow sources, stale evidence and silent rules."""
    wh = _warehouse(spark, sf_dir)
    *earlier, run = wh.calendar(wh.ensure_through(run_no))
    scores = staleness.staleness_scores(wh.plan_as_landed(run))
    found = alerts.run_alerts(wh.run_records(run.run_no), scores, wh.tables.fetch_log, run.run_no, len(earlier))
    return wh.write(found, f"alerts/run_no={run.run_no}")


def expire_raw_landings(spark: SparkSession, sf_dir: str, run_no: int | None = None, days: int = 90) -> DataFrame:
    """Landed and kept rows per fetch after dropping raw rows older than ``days`` that no run needs.

    The kept rows go to a new folder, which can take the place of the given one.
    """
    return retention.expire_landings(_plan(spark, sf_dir, run_no), _answers(spark, sf_dir).path("feeds"), days)


def staleness_score(spark: SparkSession, sf_dir: str, run_no: int | None = None, expected_days=None) -> DataFrame:
    """How stale each advisory's evidence is, from the age of each contributing source's update."""
    plan = _plan(spark, sf_dir, run_no)
    return staleness.staleness_scores(plan, expected_days)


def incremental_redecide(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Run N's current advisories, re-deciding only advisories whose inputs changed or that are non-final."""
    wh = _warehouse(spark, sf_dir)
    t = wh.tables
    cal = t.run_list(t.run(run_no).run_no)
    if len(cal) < 2:
        raise ValueError("incremental_redecide needs a run with a previous run")
    prev, run = cal[-2], cal[-1]
    applied = wh.applied_runs()
    if not applied or max(applied) < prev.run_no:
        wh.ensure_through(prev.run_no)
    return incremental.redecide(wh.plan_as_landed(prev), wh.plan_after(prev, run), wh.current(prev.run_no))


def agreement_confidence(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Each advisory's confidence by how far its sources agree on its state."""
    return agreement.agreement_confidence(_one(_plan(spark, sf_dir, run_no).observations))


def full_dissent_list(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Every source whose observation contradicts each advisory's final decision."""
    plan = _plan(spark, sf_dir, run_no)
    return agreement.dissent(_one(plan.observations), _one(plan.current))


def vulnerability_alias_resolution(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """Non-CVE vulnerability ids mapped to a canonical CVE through OSV alias links."""
    plan = _plan(spark, sf_dir, run_no)
    return aliases.resolve_vulnerability_aliases(_one(plan.osv_latest))


def package_alias_resolution(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """What each corpus package is called in other ecosystems, by the maintained alias registry."""
    plan = _plan(spark, sf_dir, run_no)
    return aliases.resolve_package_aliases(_one(plan.staged_corpus), plan.tables.package_aliases)


def identity_resolved_advisories(spark: SparkSession, sf_dir: str, run_no: int | None = None) -> DataFrame:
    """The run's advisories after OSV's ids and package names were mapped to those of the other feeds.

    Written to a folder of its own, apart from the published advisories.
    """
    plan = _plan(spark, sf_dir, run_no)
    packages = aliases.resolve_package_aliases(plan.staged_corpus, plan.tables.package_aliases)
    staged = aliases.resolve_osv_identities(plan.landed_osv, aliases.alias_components(plan.osv_latest), packages)
    resolved = AdvisoryPlan(plan.tables, [plan.single], given={"staged_osv": staged})
    columns = [c for c in CURRENT_COLUMNS if c not in ("evidence", "staleness_score")]
    written = _answers(spark, sf_dir).write(_one(resolved.current), f"resolved/run_no={plan.single.run_no}")
    return written.select(columns)


def stream_advisory_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the landed feeds as streams, apply each arriving run once, return the history."""
    from vulnstate.streaming.updates import run_stream

    wh = _warehouse(spark, sf_dir, "stream")
    run_stream(wh)
    return wh.history_view(wh.applied_runs()[-1])
