"""Type 2 history of advisory decisions.

A version of an advisory is valid on ``[effective_from, effective_to)``; ``effective_to``
is NULL for the open version. Two ways to build it give identical rows:

* ``scd2_snapshot`` folds one run's current advisories into an existing history
  (the scheduled, incremental path): a full outer join of the open versions with the
  current rows, emitting one or two rows per key.
* ``history_from_runs`` builds the history of many runs at once from their current
  advisories (the back-fill path): consecutive runs with equal tracked values form one
  version (gaps and islands with window functions partitioned by advisory).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnstate.schemas import HISTORY_COLUMNS, SNAPSHOT_COLUMNS, TRACKED_COLUMNS

KEY = "advisory_id"
#: Into how many parts a CVE's advisories are dealt to answer questions about all of them.
PARTS_OF_A_CVE = 256
_VERSION_VALUE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("effective_from", "effective_to")]


def _same_tracked(left: str, right: str, tracked: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked])


def run_calendar(spark: SparkSession, runs: list) -> DataFrame:
    """``(asof_run, run_ts, prev_run, next_run_ts)`` for a list of ``RunInfo`` in run order.

    The calendar has one row per scheduled run, so it is built on the driver and broadcast.
    """
    rows = []
    for i, r in enumerate(runs):
        prev = runs[i - 1].run_no if i > 0 else None
        nxt = runs[i + 1].run_ts_micros if i + 1 < len(runs) else None
        rows.append((r.run_no, r.run_ts_micros, prev, nxt))
    df = spark.createDataFrame(rows, "asof_run int, ts long, prev_run int, next_ts long")
    return df.select(
        "asof_run",
        F.timestamp_micros("ts").alias("run_ts"),
        "prev_run",
        F.timestamp_micros("next_ts").alias("next_run_ts"),
    )


def stretches(once: DataFrame, runs: list) -> DataFrame:
    """Rows that name their runs in ``landed_for``, once for each stretch of successive runs.

    ``asof_run`` and ``run_id`` are those of a stretch's first run and ``until_run`` is its last.
    """
    numbers = [r.run_no for r in runs]
    present = F.col("landed_for.asof_run")

    def without(neighbours: list) -> Column:
        neighbour = F.create_map(*[F.lit(n) for pair in zip(numbers, neighbours) for n in pair])
        return F.filter(
            "landed_for", lambda r: ~F.array_contains(present, F.element_at(neighbour, r.getField("asof_run")))
        )

    # Before the first and after the last run stands a number that no run has.
    none = min(numbers) - 1
    ends = F.arrays_zip(without([none, *numbers[:-1]]), without([*numbers[1:], none]))
    return (
        once.select("*", F.inline(ends).alias("_first", "_last"))
        .withColumns({"asof_run": F.col("_first.asof_run"), "run_id": F.col("_first.run_id"), "until_run": F.col("_last.asof_run")})
        .drop("landed_for", "_first", "_last")
    )


def history_from_runs(current_by_run: DataFrame, calendar: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """The history after the last calendar run, from every run's current advisories.

    ``current_by_run`` holds published advisories with ``asof_run``. A version starts at a
    run where the advisory is new, returns after a gap, or has a tracked value different
    from the previous run (NULL-safe). The version keeps the row of the run that opened it
    (including its evidence and run id) and ends at the instant of the first run after its
    last one, or stays open when its last run is the last calendar run.

    A row may stand for several runs in a row, up to ``until_run`` (:func:`stretches`).
    """
    if "until_run" not in current_by_run.columns:
        current_by_run = current_by_run.withColumn("until_run", F.col("asof_run"))
    by_key = Window.partitionBy(KEY).orderBy("asof_run")
    cal = F.broadcast(calendar)
    cur = current_by_run.join(cal.select("asof_run", "run_ts", "prev_run"), "asof_run")
    changed = reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in tracked]
    )
    prev_present = F.lag("until_run").over(by_key)
    start = prev_present.isNull() | ~prev_present.eqNullSafe(F.col("prev_run")) | changed
    versions = (
        cur.withColumn("_start", start)
        .withColumn("_version", F.sum(F.col("_start").cast("int")).over(by_key))
        .withColumn("_last_run", F.max("until_run").over(Window.partitionBy(KEY, "_version")))
        .where(F.col("_start"))
    )
    ends = cal.select(F.col("asof_run").alias("_last_run"), F.col("next_run_ts").alias("effective_to"))
    return versions.join(ends, "_last_run").select(
        *_VERSION_VALUE_COLUMNS, F.col("run_ts").alias("effective_from"), "effective_to"
    )


def scd2_snapshot(history: DataFrame, current: DataFrame, run_ts: Column, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """Fold one run's current advisories into ``history`` at instant ``run_ts``.

    New key: a version opens at ``run_ts``. Changed tracked value: the open version closes
    at ``run_ts`` and a new one opens at the same instant. Key missing from ``current``:
    its open version closes. Unchanged: the old row is kept untouched. Closed versions
    never change, so applying the same run twice changes nothing. Output: the full history.
    """
    closed = history.where(F.col("effective_to").isNotNull()).select(*SNAPSHOT_COLUMNS)
    open_ = history.where(F.col("effective_to").isNull()).select(*SNAPSHOT_COLUMNS).alias("o")
    cur = current.select(*_VERSION_VALUE_COLUMNS).alias("c")
    j = open_.join(cur, F.col(f"o.{KEY}") == F.col(f"c.{KEY}"), "full_outer")
    has_old = F.col(f"o.{KEY}").isNotNull()
    has_new = F.col(f"c.{KEY}").isNotNull()
    same = has_old & has_new & _same_tracked("o", "c", tracked)
    old_row = F.when(
        has_old,
        F.struct(
            *[F.col(f"o.{c}").alias(c) for c in _VERSION_VALUE_COLUMNS],
            F.col("o.effective_from").alias("effective_from"),
            F.when(same, F.col("o.effective_to")).otherwise(run_ts).alias("effective_to"),
        ),
    )
    new_row = F.when(
        has_new & ~same,
        F.struct(
            *[F.col(f"c.{c}").alias(c) for c in _VERSION_VALUE_COLUMNS],
            run_ts.alias("effective_from"),
            F.lit(None).cast("timestamp").alias("effective_to"),
        ),
    )
    folded = j.select(F.inline(F.filter(F.array(old_row, new_row), lambda x: x.isNotNull())))
    return closed.unionByName(folded.select(*SNAPSHOT_COLUMNS))


def history_id(key: Column, effective_from: Column) -> Column:
    """A stable version id: MD5 of the advisory id and the version's start instant."""
    return F.md5(F.concat_ws("|", key, F.unix_micros(effective_from).cast("string")))


def history_view(snapshot: DataFrame) -> DataFrame:
    """Versions with ``history_id``, ``is_current`` (no end) and ``created_at`` (the start)."""
    return snapshot.select(
        *[c for c in SNAPSHOT_COLUMNS if c not in ("effective_from", "effective_to")],
        history_id(F.col(KEY), F.col("effective_from")).alias("history_id"),
        "effective_from",
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
        F.col("effective_from").alias("created_at"),
    ).select(*HISTORY_COLUMNS)


def valid_at(ts: Column) -> Column:
    """A version answers at ``ts`` when it started at or before and ends after ``ts``."""
    return (F.col("effective_from") <= ts) & (F.col("effective_to").isNull() | (F.col("effective_to") > ts))


def state_as_of(history: DataFrame, probes: DataFrame) -> DataFrame:
    """Answer point-in-time probes ``(probe_id, cve_id, package_name, as_of)`` from history.

    Probe CVE ids are trimmed and upper-cased; a probe package is trimmed and matched
    exactly (case-sensitive), and a NULL package asks for every package of the CVE. A NULL
    ``as_of`` means the current versions. Probes naming a package join on (CVE, package)
    and the others on CVE alone, so a CVE with thousands of packages is only fanned out
    for probes that ask for all of them. Those answers are many more rows than either side
    holds, so a CVE's advisories are dealt into parts and each part is answered on its own.
    """
    p = probes.select(
        "probe_id",
        F.upper(F.trim("cve_id")).alias("p_cve"),
        F.trim("package_name").alias("p_pkg"),
        F.col("as_of").alias("p_as_of"),
    )
    h = history.select(KEY, "cve_id", "package_name", "state", "fixed_version", "reason_code", "effective_from", "effective_to")
    when_ok = F.when(F.col("p_as_of").isNull(), F.col("effective_to").isNull()).otherwise(valid_at(F.col("p_as_of")))
    by_pkg = p.where(F.col("p_pkg").isNotNull()).join(
        h, (F.col("p_cve") == F.col("cve_id")) & (F.col("p_pkg") == F.col("package_name"))
    )
    dealt = h.withColumn("_part", F.pmod(F.xxhash64(KEY), F.lit(PARTS_OF_A_CVE)))
    parts = dealt.select(F.col("cve_id").alias("p_cve"), F.col("_part").alias("p_part")).distinct()
    # With a number of its own, adaptive execution does not put the small inputs of large answers together.
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = p.where(F.col("p_pkg").isNull()).join(parts, "p_cve").repartition(tasks, "p_cve", "p_part")
    by_cve = asked.join(dealt.hint("merge"), (F.col("p_cve") == F.col("cve_id")) & (F.col("p_part") == F.col("_part")))
    cols = ["probe_id", KEY, "state", "fixed_version", "reason_code", "effective_from", "effective_to"]
    return by_pkg.where(when_ok).select(*cols).unionByName(by_cve.where(when_ok).select(*cols))


def advisory_timeline(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Every version of advisories whose CVE id or advisory id is listed in ``ids.id``."""
    wanted = ids.select(F.col("id").alias("_id")).distinct()
    by_cve = history.join(wanted, history["cve_id"] == wanted["_id"], "left_semi")
    by_adv = history.join(wanted, history[KEY] == wanted["_id"], "left_semi")
    matched = by_cve.unionByName(by_adv).dropDuplicates([KEY, "effective_from"])
    return matched.select(
        KEY, "state", "fixed_version", "reason_code", "explanation", "effective_from", "effective_to", "is_current"
    ).orderBy(KEY, "effective_from")


def snapshots_by_run(versions: DataFrame, calendar: DataFrame, last_run: int) -> DataFrame:
    """The history as it stood after each calendar run: ``asof_run`` plus snapshot columns.

    Run k's part holds the versions closed at k's instant and the versions open right
    after k (their end, if any, lies in the future of run k and reads as NULL). Versions
    start and end at run instants, so each is expanded over the run numbers it spans.
    A back-fill stores them for all of its runs at once.
    """
    cal = F.broadcast(calendar.select("asof_run", "run_ts"))
    starts = cal.select(F.col("asof_run").alias("_from_run"), F.col("run_ts").alias("effective_from"))
    ends = cal.select(F.col("asof_run").alias("_to_run"), F.col("run_ts").alias("effective_to"))
    spans = versions.join(starts, "effective_from").join(ends, "effective_to", "left")
    expanded = spans.withColumn(
        "asof_run", F.explode(F.sequence(F.col("_from_run"), F.coalesce(F.col("_to_run"), F.lit(last_run))))
    ).withColumn(
        "effective_to", F.when(F.col("asof_run") == F.col("_to_run"), F.col("effective_to"))
    )
    return expanded.select("asof_run", *SNAPSHOT_COLUMNS)


def changes_at(folded: DataFrame, run_ts: Column) -> DataFrame:
    """What the run at ``run_ts`` changed in a folded history: versions it opened or closed."""
    return folded.where((F.col("effective_from") == run_ts) | (F.col("effective_to") == run_ts)).select(
        *SNAPSHOT_COLUMNS
    )


def changes_by_run(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each version's opening row (end open) at its start run and closing row at its end run.

    ``asof_run`` names the run that made the change, so every run's part is exactly what
    applying that run on its own writes.
    """
    still_open = F.lit(None).cast("timestamp")
    changes = F.array(
        F.struct(F.col("effective_from").alias("run_ts"), still_open.alias("_to")),
        F.struct(F.col("effective_to").alias("run_ts"), F.col("effective_to").alias("_to")),
    )
    made = versions.select("*", F.inline(changes)).where(F.col("run_ts").isNotNull())
    return (
        made.join(F.broadcast(calendar.select("asof_run", "run_ts")), "run_ts")
        .withColumn("effective_to", F.col("_to"))
        .select("asof_run", *SNAPSHOT_COLUMNS)
    )


def fold_changes(changes: DataFrame) -> DataFrame:
    """The history from stored changes: closing rows, plus opening rows that were not closed."""
    closed = changes.where(F.col("effective_to").isNotNull())
    opened = changes.where(F.col("effective_to").isNull())
    still_open = opened.join(closed.select(KEY, "effective_from"), [KEY, "effective_from"], "left_anti")
    return closed.unionByName(still_open.select(*closed.columns))
