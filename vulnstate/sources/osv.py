"""The OSV feed: archive members (one vulnerability record each), re-sent when they change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.functions import first_element, parse_iso_timestamp, short_md5
from vulnstate.schemas import SOURCE_OSV
from vulnstate.sources.tables import RunInfo
from vulnstate.sources.landing import by_run, fetches, latest_as_of, latest_once

RECORD_COLUMNS = ["id", "member_path", "aliases", "summary", "details", "modified", "affected", "references"]


def osv_with_runs(osv_records: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """OSV records with the run that landed them (``fetch_run_no``)."""
    runs_of_fetch = fetches(fetch_log, SOURCE_OSV).select("fetch_id", "fetch_run_no")
    return osv_records.join(runs_of_fetch, "fetch_id")


OSV_STATE_COLUMNS = [*RECORD_COLUMNS, "fetch_id", "fetch_run_no"]


def with_merge_columns(landings: DataFrame) -> DataFrame:
    """Records with the time that they are merged by."""
    return landings.withColumn("modified_ts", parse_iso_timestamp(F.col("modified")))


MERGE = {
    "keys": ["id"],
    "arrival": "fetch_run_no",
    "order": ["modified_ts", "fetch_run_no", "fetch_id", "member_path"],
}


def merge_osv_landings(landings: DataFrame, runs: DataFrame, span: tuple[int, int]) -> DataFrame:
    """The OSV state as of every run: one record per OSV id (case-sensitive).

    The greatest ``modified`` wins (NULL or unparseable ranks lowest), then the latest run,
    then the greatest fetch id. A re-sent older version never replaces a newer one, and a
    record with an unparseable time gives way to any later landing with a parseable one.

    ``landings`` carry ``fetch_run_no``. They may be a previous run's merged state plus the
    new run's records: the latest record is a maximum over a total order, so that gives the
    same result as merging every landing ever made.
    """
    order = [F.col(c) for c in MERGE["order"]]
    return latest_as_of(with_merge_columns(landings), MERGE["keys"], MERGE["arrival"], order, runs=runs, span=span)


def merge_osv_once(landings: DataFrame, runs: Sequence[RunInfo]) -> DataFrame:
    """The records of :func:`merge_osv_landings`, each once with the runs in which it is in force."""
    order = [F.col(c) for c in MERGE["order"]]
    merged = latest_once(with_merge_columns(landings), MERGE["keys"], MERGE["arrival"], order, runs)
    return merged.select(*OSV_STATE_COLUMNS, "landed_for")


# Per affected entry: the first fixed event of each range, walking ranges in order.
_ENTRY_FIXES = "filter(transform(e.ranges, r -> get(filter(r.events, ev -> ev.fixed IS NOT NULL), 0).fixed), f -> f IS NOT NULL)"

# Entries of a record annotated with position, fix flag and first non-empty fixed version
# ('' when only empty ones were met). A NULL or empty list acts as one blank entry.
_ENTRIES = f"""
transform(
  IF(size(affected) > 0, affected, array(named_struct('package', CAST(NULL AS STRUCT<name: STRING, ecosystem: STRING>),
                                                     'ranges', CAST(NULL AS ARRAY<STRUCT<type: STRING, events: ARRAY<STRUCT<introduced: STRING, fixed: STRING>>>>)))),
  (e, i) -> named_struct(
    'pos', i,
    'name', e.package.name,
    'ecosystem', e.package.ecosystem,
    'fix_available', size(coalesce({_ENTRY_FIXES}, array())) > 0,
    'fixed_version', coalesce(get(filter({_ENTRY_FIXES}, f -> f != ''), 0), IF(size(coalesce({_ENTRY_FIXES}, array())) > 0, '', NULL)),
    'entry', to_json(e)
  )
)
"""

# Entries sharing (package, ecosystem) merge: fix flags OR-ed, first non-empty version,
# position and payload of the first. Sorted, they stand together, so each is visited once and
# no shuffle is needed. The arrays of one element bind a value that is then used many times.
_MERGED = """
flatten(flatten(transform(
  array(sort_array(transform(entries, x -> named_struct(
    'name', x.name, 'ecosystem', x.ecosystem, 'pos', x.pos,
    'fix_available', x.fix_available, 'fixed_version', x.fixed_version, 'entry', x.entry)))),
  sorted -> transform(
    array(filter(sequence(0, size(sorted) - 1), i ->
      i = 0 OR NOT (sorted[i].name <=> get(sorted, i - 1).name AND sorted[i].ecosystem <=> get(sorted, i - 1).ecosystem))),
    starts -> transform(starts, (start, k) -> aggregate(
      slice(sorted, start + 1, coalesce(get(starts, k + 1), size(sorted)) - start),
      named_struct('pos', sorted[start].pos, 'name', sorted[start].name, 'ecosystem', sorted[start].ecosystem,
                   'fix_available', false, 'fixed_version', CAST(NULL AS STRING),
                   'first_fix', sorted[start].fix_available, 'entry', sorted[start].entry),
      (acc, x) -> named_struct(
        'pos', acc.pos,
        'name', acc.name,
        'ecosystem', acc.ecosystem,
        'fix_available', acc.fix_available OR x.fix_available,
        'fixed_version', IF(acc.fixed_version != '', acc.fixed_version, coalesce(nullif(x.fixed_version, ''), acc.fixed_version, x.fixed_version)),
        'first_fix', acc.first_fix,
        'entry', acc.entry
      )
    ))
  )
)))
"""


def first_cve_alias(aliases: Column) -> Column:
    """The first alias starting with ``CVE-`` (case-sensitive), else NULL."""
    return first_element(F.filter(aliases, lambda a: a.startswith("CVE-")))


def osv_candidates(latest: DataFrame) -> DataFrame:
    """One candidate per (record, package, ecosystem), before dropping unusable ones."""
    keep = [c for c in ("asof_run", "landed_for", "fetch_id", "fetch_run_no", "modified_ts") if c in latest.columns]
    merged = latest.withColumn("entries", F.expr(_ENTRIES)).withColumn("merged", F.expr(_MERGED))
    return merged.select(
        *keep,
        "id",
        "aliases",
        "summary",
        "references",
        F.explode("merged").alias("m"),
    ).select(
        *keep,
        F.col("id").alias("osv_id"),
        first_cve_alias(F.col("aliases")).alias("cve_id"),
        F.col("m.name").alias("package_name"),
        F.col("m.ecosystem").alias("ecosystem"),
        F.col("m.pos").alias("entry_pos"),
        F.col("m.fix_available").alias("fix_available"),
        F.col("m.fixed_version").alias("fixed_version"),
        F.when(~F.col("m.first_fix"), F.lit("affected")).alias("status"),
        F.when(F.col("summary") != "", F.col("summary")).alias("notes"),
        F.transform("references", lambda r: r.getField("url")).alias("references"),
        F.col("m.entry").alias("raw_payload"),
    )


def osv_observations(latest: DataFrame) -> DataFrame:
    """OSV observations: candidates with a CVE or a package, and their stable id."""
    return (
        osv_candidates(latest)
        .where(F.col("cve_id").isNotNull() | F.col("package_name").isNotNull())
        .withColumn(
            "observation_id",
            short_md5(
                F.lit(SOURCE_OSV),
                "osv_id",
                F.coalesce("ecosystem", F.lit("none")),
                F.coalesce("package_name", F.lit("none")),
            ),
        )
        .withColumn("source_id", F.lit(SOURCE_OSV))
    )


def land_osv(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """The OSV raw table of every run in ``runs``."""
    return osv_observations(latest).join(F.broadcast(runs.select("asof_run", "run_id")), "asof_run")


def filter_osv(latest: DataFrame, ecosystems=None, cutoff: Column | None = None) -> DataFrame:
    """Keep records relevant to the wanted ecosystems and modified on or after ``cutoff``.

    A record is dropped when ecosystems are wanted, it names at least one non-NULL
    ecosystem, and none of them is wanted; or when its time parses and is before the
    cutoff. Records with no usable time are kept, and a kept record keeps all entries.
    """
    named = F.filter(F.transform("affected", lambda e: e.getField("package").getField("ecosystem")), lambda x: x.isNotNull())
    cond = F.lit(True)
    if ecosystems:
        wanted = F.array(*[F.lit(e) for e in sorted(set(ecosystems))])
        cond = cond & ((F.coalesce(F.size(named), F.lit(0)) == 0) | F.arrays_overlap(named, wanted))
    if cutoff is not None:
        cond = cond & (F.col("modified_ts").isNull() | (F.col("modified_ts") >= cutoff))
    return latest.where(cond)


def osv_rejects(latest: DataFrame) -> DataFrame:
    """OSV candidates failing validation: no CVE and no package, or no CVE alias.

    Both lack a CVE alias, so the entries of other records are never looked at. ``latest``
    has a row per run, or names each record's runs in ``landed_for``.
    """
    failing = osv_candidates(latest.where(first_cve_alias(F.col("aliases")).isNull()))
    found = failing.select(
        "landed_for" if "landed_for" in latest.columns else "asof_run",
        F.when(F.col("package_name").isNull(), "missing cve and package").otherwise("no cve alias").alias("reason"),
        F.concat_ws("/", "osv_id", F.col("entry_pos").cast("string")).alias("locator"),
        F.to_json(F.struct("osv_id", "package_name", "ecosystem", "raw_payload")).alias("record"),
        F.lit(SOURCE_OSV).alias("source"),
    )
    return by_run(found).drop("run_id") if "landed_for" in latest.columns else found
