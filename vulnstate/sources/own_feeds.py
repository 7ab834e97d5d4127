"""A deployment's own feeds, read beside the four built-in ones.

An :class:`OwnFeed` names a source and how to read its observations. Such a feed takes the
same way as the others: its observations are landed with the run, staged, stacked under
the lowest priority and grouped into advisories, which name it as a contributor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.functions import short_md5
from vulnstate.operators.distro import latest_notices
from vulnstate.schemas import ALL_SOURCES
from vulnstate.sources.tables import FeedTables, RunInfo

#: The columns that every own feed has to give; others are ignored.
OBSERVATION_TYPES = {
    "cve_id": "string",
    "package_name": "string",
    "fix_available": "boolean",
    "fixed_version": "string",
}


class OwnFeed(NamedTuple):
    """A source of observations.

    ``read(tables, run_ts)`` returns what the source says as of the instant ``run_ts`` (a
    column expression), with at least the columns of ``OBSERVATION_TYPES``. A NULL fix flag
    or version says nothing about the fix.
    """

    source_id: str
    read: Callable[[FeedTables, Column], DataFrame]


def _distro_statements(tables: FeedTables, run_ts: Column) -> DataFrame:
    current = latest_notices(tables.distro_notices.where(F.col("published_at") <= run_ts))
    return current.select(
        "cve_id",
        F.col("package").alias("package_name"),
        F.when(F.col("distro_status") == "fixed", F.lit(True)).alias("fix_available"),
        F.lit(None).cast("string").alias("fixed_version"),
    )


#: What distributions say about their packages, by the notices published until the run.
DISTRO_FEED = OwnFeed("distro", _distro_statements)


def check_feeds(feeds: Sequence[OwnFeed], tables: FeedTables) -> None:
    """Refuse feeds without a name of their own, and those with missing or wrongly typed columns.

    Only plans are looked at; no data is read.
    """
    names = [feed.source_id for feed in feeds]
    for name in names:
        if not name or not name.strip():
            raise ValueError("an own feed needs a source id")
        if name in ALL_SOURCES or names.count(name) > 1:
            raise ValueError(f"source id {name!r} is already taken")
    for feed in feeds:
        given = {f.name: f.dataType.simpleString() for f in feed.read(tables, F.current_timestamp()).schema}
        wrong = [f"{c} {t} (found {given.get(c, 'none')})" for c, t in OBSERVATION_TYPES.items() if given.get(c) != t]
        if wrong:
            raise ValueError(f"feed {feed.source_id!r} lacks the columns: {', '.join(wrong)}")


def land_own_feeds(feeds: Sequence[OwnFeed], tables: FeedTables, runs: Sequence[RunInfo]) -> DataFrame:
    """Every own feed's observations as of each run, as the feed gives them, with the run's id."""
    landed = [
        feed.read(tables, run.ts).select(
            F.lit(run.run_no).alias("asof_run"),
            F.lit(run.run_id).alias("run_id"),
            F.lit(feed.source_id).alias("source_id"),
            *OBSERVATION_TYPES,
        )
        for run in runs
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, landed)


def stage_own_feeds(landed: DataFrame) -> DataFrame:
    """Normalize ids and names like the built-in feeds; rows without either are left out."""
    named = landed.withColumns({"cve_id": F.upper(F.trim("cve_id")), "package_name": F.lower(F.trim("package_name"))})
    return named.where((F.col("cve_id") != "") & (F.col("package_name") != "")).withColumn(
        "observation_id", short_md5("source_id", "package_name", "cve_id")
    )
