"""Choosing, for every run, which landed data is in force.

Feeds arrive in pieces: corpus shards and the override file are replaced whole when a
fetch succeeds, while NVD and OSV send changed records only (and sometimes re-send an
older version late). ``latest_as_of`` answers "which row wins for this key as of run N"
for every run of a calendar in one pass, so a back-fill of many runs costs one shuffle
by key instead of one job per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.schemas import SOURCE_CORPUS, SOURCE_OVERRIDES
from vulnstate.sources.corpus import body_is_object
from vulnstate.sources.tables import RunInfo


def latest_as_of(
    df: DataFrame,
    keys: list[str],
    arrival: str,
    order: list[Column],
    runs: DataFrame,
    span: tuple[int, int],
) -> DataFrame:
    """For every run in ``runs``, the best row per key among rows that arrived by then.

    ``arrival`` names the run number at which a row became available and ``order`` ranks
    rows (greatest wins; NULLs rank lowest). ``span`` holds the least and the greatest run
    number in ``runs``. The result has every input column plus ``asof_run``.

    For a single run this is the top row per key among those that arrived by then, which
    Spark limits per task before it shuffles.

    For several runs, rows are sorted once per key by (arrival, rank). A row can win at
    some run only if it ranks at least as high as every row before it; such "leader" rows
    are kept, each valid from its arrival up to the next leader's arrival. Expanding a
    leader to its runs joins the run calendar, which has one row per scheduled run and is
    broadcast.
    """
    first, last = F.lit(span[0]), F.lit(span[1])
    arrived = df.where(F.col(arrival) <= last)
    if span[0] == span[1]:
        best_first = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order], F.col(arrival).desc())
        top = arrived.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") == 1).drop("_rank")
        return top.withColumn("asof_run", F.explode(F.array(last)))
    leaders = _leaders(arrived, keys, arrival, order)
    until = F.least(F.coalesce(F.col("_next_arrival") - 1, last), last)
    in_force = F.sequence(F.greatest(F.col(arrival), first), until)
    expanded = leaders.where(until >= first).withColumn("asof_run", F.explode(in_force)).drop("_next_arrival")
    return expanded.join(F.broadcast(runs.select("asof_run")), "asof_run")


def _leaders(arrived: DataFrame, keys: list[str], arrival: str, order: list[Column]) -> DataFrame:
    """Rows in force at some time, with ``_next_arrival``: the run at which another one took over.

    They rank at least as high as everything that arrived before them. Of several such rows
    arriving in the same run only the last (the best) is in force after it.
    """
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    w_sorted = Window.partitionBy(*keys).orderBy(F.col(arrival), *order)
    return (
        arrived.withColumn("_ord", order_struct)
        .withColumn("_prev_best", F.max("_ord").over(w_sorted.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("_prev_best").isNull() | (F.col("_ord") >= F.col("_prev_best")))
        .withColumn("_next_arrival", F.lead(arrival).over(w_sorted))
        .where(F.col("_next_arrival").isNull() | (F.col("_next_arrival") > F.col(arrival)))
        .withColumn("_next_arrival", F.lead(arrival).over(w_sorted))
        .drop("_ord", "_prev_best")
    )


def latest_once(
    df: DataFrame, keys: list[str], arrival: str, order: list[Column], runs: Sequence[RunInfo]
) -> DataFrame:
    """The rows of :func:`latest_as_of` over ``runs``, each once, with the runs in which it is in force.

    Most rows stay in force for many runs, so this is far smaller than a row per run.
    ``landed_for`` lists the runs as ``(asof_run, run_id)``; :func:`by_run` expands it.
    """
    calendar = F.array(*[F.struct(F.lit(r.run_no).alias("asof_run"), F.lit(r.run_id).alias("run_id")) for r in runs])
    arrived = df.where(F.col(arrival) <= max(r.run_no for r in runs))
    until = F.col("_next_arrival")
    in_force = F.filter(
        calendar,
        lambda r: (r.getField("asof_run") >= F.col(arrival)) & (until.isNull() | (r.getField("asof_run") < until)),
    )
    leaders = _leaders(arrived, keys, arrival, order).withColumn("landed_for", in_force)
    return leaders.where(F.size("landed_for") > 0).drop("_next_arrival")


def landed_for(numbers: Column, runs: Sequence[RunInfo]) -> Column:
    """The runs with the given numbers, in order, as a list of ``(asof_run, run_id)``."""
    run_id = F.create_map(*[F.lit(value) for r in runs for value in (r.run_no, r.run_id)])
    return F.transform(F.sort_array(numbers), lambda n: F.struct(n.alias("asof_run"), F.element_at(run_id, n).alias("run_id")))


def by_run(df: DataFrame) -> DataFrame:
    """Rows that name their runs in ``landed_for``, once for each, with ``asof_run`` and ``run_id``."""
    return df.select("*", F.inline("landed_for")).drop("landed_for")


def fetches(fetch_log: DataFrame, source: str) -> DataFrame:
    """Fetch attempts of one source with their run number and status."""
    return fetch_log.where(F.col("source") == source).select(
        "fetch_id", F.col("run_no").alias("fetch_run_no"), "shard_no", "status", "started_at", "error_text"
    )


def parse_results(corpus_docs: DataFrame) -> DataFrame:
    """``(fetch_id, parses)``: whether each corpus body is one JSON object."""
    return corpus_docs.select("fetch_id", body_is_object(F.col("body")).alias("parses"))


def usable_landings(fetch_log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Fetches whose payload can be used: ``(source, shard_no, fetch_id, fetch_run_no)``.

    A corpus shard is usable when its fetch succeeded and its body parses as one JSON
    object, as ``parsed`` (:func:`parse_results`) tells. An override file is usable when its fetch succeeded (even with no lines) or
    when the file was reported missing, which means "no overrides".
    """
    corpus_ok = (
        fetches(fetch_log, SOURCE_CORPUS)
        .where(F.col("status") == "ok")
        .join(parsed.where("parses").select("fetch_id"), "fetch_id", "left_semi")
    )
    overrides_ok = fetches(fetch_log, SOURCE_OVERRIDES).where(F.col("status").isin("ok", "not_found"))
    cols = [F.col("source"), "shard_no", "fetch_id", "fetch_run_no"]
    return corpus_ok.withColumn("source", F.lit(SOURCE_CORPUS)).select(*cols).unionByName(
        overrides_ok.withColumn("source", F.lit(SOURCE_OVERRIDES)).select(*cols)
    )


def last_good_landings(fetch_log: DataFrame, parsed: DataFrame, runs: DataFrame, span: tuple[int, int]) -> DataFrame:
    """Per run and unit, the latest usable landing at or before that run.

    Output: ``asof_run, source, shard_no, fetch_id, run_no`` (the chosen fetch's run) and
    ``stale`` (true when that run is older than the as-of run). Units with no usable
    landing yet are absent.
    """
    chosen = latest_as_of(
        usable_landings(fetch_log, parsed),
        keys=["source", "shard_no"],
        arrival="fetch_run_no",
        order=[F.col("fetch_run_no"), F.col("fetch_id")],
        runs=runs,
        span=span,
    )
    return chosen.select(
        "asof_run",
        "source",
        "shard_no",
        "fetch_id",
        F.col("fetch_run_no").alias("run_no"),
        (F.col("fetch_run_no") < F.col("asof_run")).alias("stale"),
    )


OVERRIDE_LINE_FIELDS = ["cve_id", "package", "status", "fixed_version", "internal_status"]


def unit_contents(fetch_log: DataFrame, corpus_docs: DataFrame, override_lines: DataFrame, run_nos: list[int]) -> DataFrame:
    """``(run_no, source, shard_no, content_hash)`` of each unit fetched ok in the given runs.

    A corpus shard's content is the MD5 of its body. An override file's content is the MD5
    of its lines in line order, fields joined by commas (NULL as empty text) and lines by
    newlines; an ok file with no lines hashes the empty text. The hash of one file needs
    that file's lines in one place, which is bounded by the size of one analyst file.
    """
    f = fetch_log.where(F.col("run_no").isin(*run_nos) & (F.col("status") == "ok")).select(
        "fetch_id", "run_no", "source", "shard_no"
    )
    corpus_hash = (
        f.where(F.col("source") == SOURCE_CORPUS)
        .join(corpus_docs.select("fetch_id", F.md5("body").alias("content_hash")), "fetch_id", "left")
    )
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in OVERRIDE_LINE_FIELDS])
    files = (
        override_lines.dropDuplicates(["fetch_id", "line_no"])
        .groupBy("fetch_id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", line.alias("text")))).alias("_lines"))
        .select("fetch_id", F.array_join(F.transform("_lines", lambda x: x.getField("text")), "\n").alias("_text"))
    )
    override_hash = (
        f.where(F.col("source") == SOURCE_OVERRIDES)
        .join(files, "fetch_id", "left")
        .select("fetch_id", "run_no", "source", "shard_no", F.md5(F.coalesce("_text", F.lit(""))).alias("content_hash"))
    )
    cols = ["run_no", "source", "shard_no", "fetch_id", "content_hash"]
    return corpus_hash.select(*cols).unionByName(override_hash.select(*cols))


def changed_units(
    fetch_log: DataFrame, corpus_docs: DataFrame, override_lines: DataFrame, previous_run: int, run: int
) -> DataFrame:
    """Corpus shards and override files whose content changed between two runs.

    Units are those with a fetch_log row in either run; a unit without an ok landing in
    a run has NULL content there. ``changed`` is false only when both hashes are equal
    and non-NULL, or both are NULL.
    """
    units = (
        fetch_log.where(F.col("run_no").isin(previous_run, run) & F.col("source").isin(SOURCE_CORPUS, SOURCE_OVERRIDES))
        .select("source", "shard_no")
        .distinct()
    )
    contents = unit_contents(fetch_log, corpus_docs, override_lines, [previous_run, run])

    def hash_in(r: int, name: str) -> DataFrame:
        # One ok fetch per unit and run is expected; the latest wins if there are several.
        w = Window.partitionBy("source", "shard_no").orderBy(F.col("fetch_id").desc())
        c = contents.where(F.col("run_no") == r).withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
        return c.select("source", "shard_no", F.col("content_hash").alias(name))

    out = units.join(hash_in(previous_run, "previous_hash"), ["source", "shard_no"], "left").join(
        hash_in(run, "current_hash"), ["source", "shard_no"], "left"
    )
    same = F.col("previous_hash").eqNullSafe(F.col("current_hash"))
    return out.select("source", "shard_no", "previous_hash", "current_hash", (~same).alias("changed"))


def landings_after(previous: DataFrame, fetch_log: DataFrame, parsed: DataFrame, run_no: int) -> DataFrame:
    """The units in force after ``run_no`` from those in force after the run before.

    ``previous`` has ``source, shard_no, fetch_id, run_no``. A unit takes the run's own
    usable fetch when there is one and keeps its previous landing otherwise, so ``parsed``
    needs the results of the run's own bodies only. The result equals the full choice over every landing.
    Output: ``asof_run, source, shard_no, fetch_id, run_no, stale``.
    """
    own_log = fetch_log.where(F.col("run_no") == run_no)
    w = Window.partitionBy("source", "shard_no").orderBy(F.col("fetch_id").desc())
    own = (
        usable_landings(own_log, parsed)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("source", "shard_no", "fetch_id", F.col("fetch_run_no").alias("run_no"))
    )
    kept = previous.select("source", "shard_no", "fetch_id", "run_no").join(
        own.select("source", "shard_no"), ["source", "shard_no"], "left_anti"
    )
    return own.unionByName(kept).select(
        F.lit(run_no).alias("asof_run"),
        "source",
        "shard_no",
        "fetch_id",
        "run_no",
        (F.col("run_no") < F.lit(run_no)).alias("stale"),
    )
