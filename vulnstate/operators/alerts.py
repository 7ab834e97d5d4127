"""Alerts on a run: stuck decisions, failing or slow sources, stale evidence and silent rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.schemas import ALL_SOURCES

STALE_SCORE = 0.9


def _alert(name: str, subject: Column, severity: str, value: Column, fires: Column) -> list[Column]:
    """The columns of one kind of alert; one without a value never fires."""
    return [
        F.lit(name).alias("alert"),
        subject.alias("subject"),
        F.lit(severity).alias("severity"),
        value.cast("double").alias("value"),
        F.coalesce(fires, F.lit(False)).alias("fired"),
    ]


def _ratio(part: Column, whole: Column) -> Column:
    """A quotient, NULL if a part is missing or the divisor is 0."""
    return F.when(whole != 0, part / whole)


def run_alerts(records: DataFrame, staleness: DataFrame, fetch_log: DataFrame, run_no: int, earlier_runs: int) -> DataFrame:
    """One row per check and subject for run ``run_no``: ``alert, subject, severity, value, fired``.

    ``records`` are the run records up to that run, which ``earlier_runs`` runs came before;
    ``staleness`` has its advisories' scores.

    * ``no_state_changes``: decisions that changed; fires at 0, never in the first run.
    * ``stale_advisories``: share of advisories with a staleness above 0.9; fires above 0.1.
    * ``source_failing``: runs in a row in which a source was not healthy; fires from 3.
    * ``slow_source``: mean time of a successful fetch against all earlier ones; fires above 2.
    * ``silent_rule``: advisories that a rule decided against its mean in earlier runs;
      fires at 0.1 or less.
    """
    value, subject, now = F.col("value"), F.col("subject"), F.col("run_no") == run_no

    changes = records.where(now).select(F.when(F.lit(earlier_runs > 0), F.col("state_changes")).alias("value"))
    stale = staleness.agg((F.count_if(F.col("staleness_score") > STALE_SCORE) / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("value"))

    health = records.select("run_no", F.explode("health").alias("subject", "healthy"))
    in_order = F.array_sort(F.collect_list(F.struct("run_no", "healthy")))
    failing = health.groupBy("subject").agg(
        F.aggregate(in_order, F.lit(0), lambda n, run: F.when(run["healthy"], 0).otherwise(n + 1)).alias("value")
    )

    took = F.unix_micros("finished_at") - F.unix_micros("started_at")
    timed = fetch_log.where((F.col("run_no") <= run_no) & (F.col("status") == "ok")).groupBy(F.col("source").alias("subject"))
    means = timed.agg(F.avg(F.when(now, took)).alias("own"), F.avg(F.when(~now, took)).alias("earlier"))
    sources = records.where(now).select(F.explode(F.array(*(F.lit(s) for s in ALL_SOURCES))).alias("subject"))
    slow = sources.join(means, "subject", "left").select("subject", _ratio(F.col("own"), F.col("earlier")).alias("value"))

    decided = records.select("run_no", F.explode("rules").alias("subject", "n"))
    per_rule = decided.groupBy("subject").agg(
        F.coalesce(F.sum(F.when(now, F.col("n"))), F.lit(0)).alias("own"), F.sum(F.when(~now, F.col("n"))).alias("earlier")
    )
    silent = per_rule.select("subject", _ratio(F.col("own") * earlier_runs, F.col("earlier")).alias("value"))

    return (
        changes.select(_alert("no_state_changes", F.lit("run"), "critical", value, value == 0))
        .unionByName(stale.select(_alert("stale_advisories", F.lit("run"), "critical", value, value > 0.1)))
        .unionByName(failing.select(_alert("source_failing", subject, "critical", value, value >= 3)))
        .unionByName(slow.select(_alert("slow_source", subject, "warning", value, value > 2)))
        .unionByName(silent.select(_alert("silent_rule", subject, "warning", value, value <= 0.1)))
    )
