"""The NVD feed: one record per CVE, re-sent whenever it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.functions import first_element, parse_iso_timestamp, short_md5
from vulnstate.schemas import SOURCE_NVD
from vulnstate.sources.tables import RunInfo
from vulnstate.sources.landing import fetches, latest_as_of, latest_once


def nvd_key(cve: Column | str = "cve") -> Column:
    """Merge key of an NVD record: its CVE id trimmed and upper-cased (NULL when blank)."""
    cve = F.col(cve) if isinstance(cve, str) else cve
    key = F.upper(F.trim(cve.getField("id")))
    return F.when(key != "", key)


def nvd_with_runs(nvd_records: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """NVD records with the run that landed them (``fetch_run_no``)."""
    runs_of_fetch = fetches(fetch_log, SOURCE_NVD).select("fetch_id", "fetch_run_no")
    return nvd_records.join(runs_of_fetch, "fetch_id")


NVD_STATE_COLUMNS = ["fetch_id", "page_no", "item_no", "total_results", "cve", "fetch_run_no"]


def with_merge_columns(landings: DataFrame) -> DataFrame:
    """Records that have an id, with their merge key, time and the fields that observations need.

    Nested fields are lifted to top-level columns here, before any window, so later
    projections never reach into the struct above it.
    """
    return (
        landings
        .withColumn("cve_key", nvd_key())
        .where(F.col("cve_key").isNotNull())
        .withColumns(
            {
                "last_modified": parse_iso_timestamp(F.col("cve.lastModified")),
                "vuln_status": F.col("cve.vulnStatus"),
                "descriptions": F.col("cve.descriptions"),
                "metrics": F.col("cve.metrics"),
                "reference_urls": F.transform(F.col("cve.references"), lambda r: r.getField("url")),
            }
        )
    )


MERGE = {
    "keys": ["cve_key"],
    "arrival": "fetch_run_no",
    "order": ["last_modified", "fetch_run_no", "fetch_id", "page_no", "item_no"],
}


def merge_nvd_landings(landings: DataFrame, runs: DataFrame, span: tuple[int, int]) -> DataFrame:
    """The NVD state as of every run: one record per CVE key.

    Per key the record with the greatest ``lastModified`` wins (unparseable ranks
    lowest), then the latest run, fetch, page and item. A late re-send of an older version
    never replaces a newer one. Records without an id cannot be merged and are left out.

    ``landings`` carry ``fetch_run_no``. They may be a previous run's merged state (``NVD_STATE_COLUMNS``) plus the new
    run's pages: the latest record is a maximum over a total order, so merging the state
    with the delta gives the same result as merging every landing ever made.
    """
    order = [F.col(c) for c in MERGE["order"]]
    return latest_as_of(with_merge_columns(landings), MERGE["keys"], MERGE["arrival"], order, runs=runs, span=span)


def merge_nvd_once(landings: DataFrame, runs: Sequence[RunInfo]) -> DataFrame:
    """The records of :func:`merge_nvd_landings`, each once with the runs in which it is in force.

    Only what decides between records is worked out before they are sorted.
    """
    keyed = landings.withColumns({"cve_key": nvd_key(), "last_modified": parse_iso_timestamp(F.col("cve.lastModified"))})
    order = [F.col(c) for c in MERGE["order"]]
    merged = latest_once(keyed.where(F.col("cve_key").isNotNull()), MERGE["keys"], MERGE["arrival"], order, runs)
    return merged.select(*NVD_STATE_COLUMNS, "landed_for")


def nvd_cvss(metrics: Column) -> Column:
    """Score and vector of the first entry of the first non-empty list among v3.1, v3.0, v2.

    There is no fallback when that entry lacks a score.
    """
    lists = [metrics.getField(n) for n in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")]
    chosen = F.when(F.size(lists[0]) > 0, lists[0]).when(F.size(lists[1]) > 0, lists[1]).when(
        F.size(lists[2]) > 0, lists[2]
    )
    return first_element(chosen).getField("cvssData")


def nvd_observations(latest: DataFrame) -> DataFrame:
    """CVE-level observations from merged NVD records.

    ``rejection_status`` is 'rejected' or 'disputed' for those exact statuses, otherwise
    'none'. ``notes`` is the first English description, falling back to the first of any
    language when that is missing or empty. ``references`` keeps non-empty URLs in order,
    NULL when there are none.
    """
    cve = F.col("cve")
    status = F.col("vuln_status")
    descriptions = F.col("descriptions")
    english = first_element(F.filter(descriptions, lambda d: d.getField("lang") == "en")).getField("value")
    urls = F.filter(F.col("reference_urls"), lambda u: u.isNotNull() & (u != ""))
    cvss = nvd_cvss(F.col("metrics"))
    return latest.select(
        *[c for c in ("asof_run", "landed_for") if c in latest.columns],
        short_md5(F.lit(SOURCE_NVD), "cve_key").alias("observation_id"),
        F.lit(SOURCE_NVD).alias("source_id"),
        F.col("cve_key").alias("cve_id"),
        F.when(status == "Rejected", F.lit("rejected"))
        .when(status == "Disputed", F.lit("disputed"))
        .otherwise(F.lit("none"))
        .alias("rejection_status"),
        cvss.getField("baseScore").alias("cvss_score"),
        cvss.getField("vectorString").alias("cvss_vector"),
        F.coalesce(F.when(english != "", english), first_element(descriptions).getField("value")).alias("notes"),
        F.when(F.size(urls) > 0, urls).alias("references"),
        F.col("last_modified").alias("source_updated_at"),
        F.to_json(cve).alias("raw_payload"),
        "fetch_id",
        "fetch_run_no",
    )


def land_nvd(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """The NVD raw table of every run in ``runs``."""
    return nvd_observations(latest).join(F.broadcast(runs.select("asof_run", "run_id")), "asof_run")


def filter_nvd(
    latest: DataFrame,
    run_ts: Column,
    cve_ids: list[str] | None = None,
    start=None,
    end=None,
    days_back: int = 30,
) -> DataFrame:
    """Select merged NVD records: an id list wins, then explicit bounds, then a look-back.

    Ids are compared after trimming and upper-casing both sides; records whose
    ``lastModified`` does not parse are dropped by the time filters but kept by the list.
    """
    if cve_ids:
        wanted = sorted({c.strip().upper() for c in cve_ids if c is not None})
        return latest.where(F.col("cve_key").isin(wanted))
    ts = F.col("last_modified")
    if start is not None or end is not None:
        cond = ts.isNotNull()
        if start is not None:
            cond = cond & (ts >= F.lit(start).cast("timestamp"))
        if end is not None:
            cond = cond & (ts <= F.lit(end).cast("timestamp"))
        return latest.where(cond)
    return latest.where(ts >= run_ts - F.make_dt_interval(days=F.lit(days_back)))


def nvd_rejects(nvd_records: DataFrame, own_fetches: DataFrame) -> DataFrame:
    """NVD records of each run's own pages that have no CVE id ('missing id')."""
    failing = nvd_records.where(nvd_key().isNull()).dropDuplicates(["fetch_id", "item_no"])
    return failing.join(own_fetches.select("asof_run", "fetch_id"), "fetch_id").select(
        "asof_run",
        F.lit(SOURCE_NVD).alias("source"),
        F.lit("missing id").alias("reason"),
        F.concat_ws("/", F.col("fetch_id").cast("string"), F.col("item_no").cast("string")).alias("locator"),
        F.to_json("cve").alias("record"),
    )


def cap_records(nvd_records: DataFrame, fetch_log: DataFrame, run_no: int, n: int = 0) -> DataFrame:
    """The first ``n`` valid NVD observations landed in ``run_no``, in arrival order.

    Valid means a non-NULL, non-blank ``cve.id``; arrival order is page, item, then fetch.
    Identical re-sent rows count as separate arrivals. ``n`` of 0 (or None) means no cap.
    """
    landed = nvd_with_runs(nvd_records, fetch_log).where(F.col("fetch_run_no") == run_no)
    valid = landed.where(nvd_key().isNotNull()).select(
        nvd_key().alias("cve_id"), "page_no", "item_no", "fetch_id"
    )
    ordered = valid.orderBy("page_no", "item_no", "fetch_id")
    if n:
        ordered = ordered.limit(int(n))
    return ordered.select("cve_id", "page_no", "item_no")
