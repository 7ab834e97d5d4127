"""Run metrics: distributions, change counts, source health, drift and volume anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.schemas import ALL_SOURCES

KEY = "advisory_id"


def _run_cols(df: DataFrame) -> list[str]:
    return [c for c in ("asof_run",) if c in df.columns]


def state_distribution(current: DataFrame) -> DataFrame:
    """Advisories per state with the run's total, largest first."""
    counts = current.groupBy("asof_run", "state").agg(F.count(F.lit(1)).alias("advisories"))
    # One total per run: the run calendar bounds this side, so it is broadcast.
    totals = current.groupBy("asof_run").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(F.broadcast(totals), "asof_run").orderBy("asof_run", F.col("advisories").desc(), "state")


def rules_fired(current: DataFrame) -> DataFrame:
    """Advisories decided by each rule."""
    return current.groupBy(*_run_cols(current), "decision_rule").agg(F.count(F.lit(1)).alias("advisories"))


def source_health(fetch_log: DataFrame, runs: DataFrame, records: DataFrame, unparseable: DataFrame) -> DataFrame:
    """Per run and source: healthy, records loaded, last successful fetch and first error.

    ``records`` has ``(asof_run, source_id, records_loaded)`` from each run's own
    fetches; ``unparseable`` lists ``(asof_run, fetch_id)`` of corpus bodies that did not
    parse. Every source appears for every run, even without fetch rows (then unhealthy).
    A source is healthy when all its fetches of the run succeeded or found no file and
    none of its bodies is corrupt.
    """
    f = fetch_log.select(
        F.col("run_no").alias("asof_run"),
        F.col("source").alias("source_id"),
        "fetch_id",
        "status",
        "started_at",
        "error_text",
    ).join(F.broadcast(runs.select("asof_run")), "asof_run")
    bad = unparseable.select("asof_run", "fetch_id", F.lit(True).alias("_corrupt"))
    f = f.join(bad, ["asof_run", "fetch_id"], "left")
    ok = F.col("status").isin("ok", "not_found")
    per = f.groupBy("asof_run", "source_id").agg(
        F.count(F.lit(1)).alias("_fetches"),
        F.count_if(~ok).alias("_failed"),
        F.count_if(F.coalesce("_corrupt", F.lit(False))).alias("_corrupt"),
        F.max(F.when(ok, F.col("started_at"))).alias("last_fetch"),
        F.min_by(F.col("error_text"), F.when(~ok, F.col("fetch_id"))).alias("_first_error"),
    )
    expanded = runs.select("asof_run", F.explode(F.array(*[F.lit(s) for s in ALL_SOURCES])).alias("source_id"))
    out = expanded.join(per, ["asof_run", "source_id"], "left").join(records, ["asof_run", "source_id"], "left")
    return out.select(
        "asof_run",
        "source_id",
        (
            (F.coalesce(F.col("_fetches"), F.lit(0)) > 0)
            & (F.coalesce(F.col("_failed"), F.lit(0)) == 0)
            & (F.coalesce(F.col("_corrupt"), F.lit(0)) == 0)
        ).alias("healthy"),
        F.coalesce("records_loaded", F.lit(0)).cast("bigint").alias("records_loaded"),
        "last_fetch",
        F.when(F.col("_failed") > 0, F.col("_first_error"))
        .when(F.col("_corrupt") > 0, F.lit("unparseable body"))
        .alias("error"),
    )


def state_drift(run_states: DataFrame, runs: int, window: int = 3, threshold: float = 0.25) -> DataFrame:
    """Each run's state shares against the mean share of up to ``window`` previous runs.

    ``run_states`` has ``(run_pos, run_id, state, n)``: advisory counts per state of each
    run, ``run_pos`` numbering the ``runs`` runs 1, 2, ... in order. Every state seen in any run
    gets a row for every run from the second on, a missing state counting as 0. The
    grid is made by expanding each state over the run positions (no join of all pairs),
    and the baseline is a window over the state's previous rows. ``flagged`` when the
    drift exceeds ``threshold`` times the baseline, or the baseline is 0 and the share is
    positive.
    """
    states = run_states.select("state").distinct()
    totals = run_states.groupBy("run_pos", "run_id").agg(F.sum("n").alias("_total"))
    grid = states.select("state", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run_pos"))
    filled = (
        grid.join(run_states.select("run_pos", "state", "n"), ["run_pos", "state"], "left")
        .join(F.broadcast(totals), "run_pos")
        .withColumn("share", F.coalesce(F.col("n"), F.lit(0)) / F.col("_total"))
    )
    prev = Window.partitionBy("state").orderBy("run_pos").rowsBetween(-window, -1)
    out = filled.withColumn("baseline", F.avg("share").over(prev))
    drift = F.col("share") - F.col("baseline")
    return out.where(F.col("run_pos") >= 2).select(
        "run_id",
        "state",
        F.col("share").cast("double").alias("share"),
        F.col("baseline").cast("double").alias("baseline"),
        drift.cast("double").alias("drift"),
        ((F.abs(drift) > F.lit(threshold) * F.col("baseline")) | ((F.col("baseline") == 0) & (F.col("share") > 0))).alias(
            "flagged"
        ),
    )


def source_volume_anomaly(health: DataFrame) -> DataFrame:
    """Per run from the second on and source: records loaded against the previous run's.

    ``health`` has ``asof_run, run_id, source_id, records_loaded`` for consecutive runs.
    ``anomaly`` is 'zero' when nothing landed after something did, 'drop' below half the
    previous volume, 'spike' above double; the ratio is NULL when the previous run loaded 0.
    """
    w = Window.partitionBy("source_id").orderBy("asof_run")
    prev = F.lag("records_loaded").over(w)
    out = health.select(
        "asof_run", "run_id", "source_id", F.col("records_loaded").alias("records"), prev.alias("previous")
    )
    ratio = F.when(F.col("previous") != 0, F.col("records") / F.col("previous"))
    return (
        out.where(F.col("previous").isNotNull())
        .withColumn("ratio", ratio.cast("double"))
        .withColumn(
            "anomaly",
            F.when((F.col("records") == 0) & (F.col("previous") > 0), F.lit("zero"))
            .when(F.col("ratio") < 0.5, F.lit("drop"))
            .when(F.col("ratio") > 2.0, F.lit("spike")),
        )
        .select("run_id", "source_id", "records", "previous", "ratio", "anomaly")
    )


def run_records(current: DataFrame, history: DataFrame, health: DataFrame, calendar: DataFrame) -> DataFrame:
    """One run record per calendar run: totals, errors and maps of states, transitions, rules, health.

    ``current`` and ``health`` carry ``asof_run``; ``history`` is the history after the
    last calendar run (snapshot columns), at least of the advisories that these runs changed; ``calendar`` has ``asof_run, run_id,
    run_ts``. A run's transitions are the version changes that start at its instant and
    its state changes the versions that end at it. ``completed_at`` is the run's own
    instant, so re-running a run writes an identical record. The small per-kind counts
    are stacked and folded by one aggregation per run.
    """
    from vulnstate.operators.transitions import version_pairs

    cal = F.broadcast(calendar.select("asof_run", "run_id", "run_ts"))

    def part(df: DataFrame, kind: str, key: Column, n: Column, flag: Column | None = None) -> DataFrame:
        return df.select(
            "asof_run",
            F.lit(kind).alias("kind"),
            key.cast("string").alias("key"),
            n.cast("bigint").alias("n"),
            (flag if flag is not None else F.lit(None)).cast("boolean").alias("flag"),
        )

    pairs = (
        version_pairs(history)
        .withColumn("from_state", F.coalesce("from_state", F.lit("unknown")))
        .where(~F.col("from_state").eqNullSafe(F.col("to_state")))
        .join(cal.select("asof_run", F.col("run_ts").alias("effective_from")), "effective_from")
        .groupBy("asof_run", F.concat_ws("->", "from_state", "to_state").alias("pair"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    changes = (
        history.where(F.col("effective_to").isNotNull())
        .join(cal.select("asof_run", F.col("run_ts").alias("effective_to")), "effective_to")
        .select("asof_run", KEY)
        .distinct()
    )
    parts = [
        part(current.groupBy("asof_run", "state").agg(F.count(F.lit(1)).alias("n")), "state", F.col("state"), F.col("n")),
        part(
            current.groupBy("asof_run", "decision_rule").agg(F.count(F.lit(1)).alias("n")),
            "rule", F.col("decision_rule"), F.col("n"),
        ),
        part(pairs, "transition", F.col("pair"), F.col("n")),
        part(changes, "change", F.lit(None), F.lit(1)),
        part(health, "health", F.col("source_id"), F.lit(None), F.col("healthy")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def entries(kind: str, value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct(F.col("key"), value))))

    folded = stacked.groupBy("asof_run").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "state", F.col("n"))), F.lit(0)).alias("advisories_processed"),
        F.coalesce(F.sum(F.when(F.col("kind") == "change", F.col("n"))), F.lit(0)).alias("state_changes"),
        F.count_if((F.col("kind") == "health") & ~F.col("flag")).alias("errors"),
        entries("state", F.col("n")).alias("states"),
        entries("transition", F.col("n")).alias("transitions"),
        entries("rule", F.col("n")).alias("rules"),
        entries("health", F.col("flag")).alias("health"),
    )
    return folded.join(cal, "asof_run").select(
        "asof_run",
        "run_id",
        F.col("run_ts").alias("started_at"),
        F.col("run_ts").alias("completed_at"),
        F.when(F.col("errors") > 0, F.lit("completed_with_errors")).otherwise(F.lit("completed")).alias("status"),
        F.col("advisories_processed").cast("bigint").alias("advisories_processed"),
        F.col("state_changes").cast("bigint").alias("state_changes"),
        F.col("errors").cast("bigint").alias("errors"),
        F.col("states").cast("map<string,bigint>").alias("states"),
        F.col("transitions").cast("map<string,bigint>").alias("transitions"),
        F.col("rules").cast("map<string,bigint>").alias("rules"),
        F.col("health").cast("map<string,boolean>").alias("health"),
    )


def state_change_count(history: DataFrame, run_id: str, run_ts: Column) -> DataFrame:
    """Advisories with a version closed at ``run_ts``: changed or gone in that run (first appearances do not count)."""
    return history.where(F.col("effective_to") == run_ts).agg(
        F.count_distinct(KEY).cast("bigint").alias("state_changes")
    ).select(F.lit(run_id).alias("run_id"), "state_changes")
