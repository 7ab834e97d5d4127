"""Applying scheduled runs to a folder of published tables, and reading them back.

Every output of a run lives in a folder of its own::

    <root>/raw/<source>/run_no=N   landed observations, stamped with the run id (those of
                                   own feeds under 'own')
    <root>/feed_state/<nvd|osv>/run_no=N   merged NVD / OSV records as of run N
    <root>/parsed/run_no=N         which of the run's own corpus bodies parse; a back-fill
                                   stores those of all runs with its last one
    <root>/members/run_no=N        what the corpus bodies in force or fetched hold, parsed once
                                   for all outputs; a back-fill stores it likewise
    <root>/landings/run_no=N       corpus shards and override file in force at run N
    <root>/quarantine/run_no=N     feed records that failed parsing or validation
    <root>/current/run_no=N        current advisories
    <root>/rollup/run_no=N         one row per CVE
    <root>/history/run_no=N        the history changes of run N: versions it opened
                                   and versions it closed
    <root>/versions/run_no=N       versions open before or after run N, where the next run
                                   and questions about that time go on
    <root>/checks/run_no=N         data-quality results
    <root>/health/run_no=N         source health
    <root>/export/run_no=N/...     JSON records and manifest
    <root>/runs/run_no=N           the run record, written last

A run writes only what it changes: a row for each version it opens (end still open) and
a closing row for each version it closes (with its end). The history after run N is the
closing rows of runs up to N plus the opening rows of runs up to N that no such run
closed, so storage grows with changes, not with runs times advisories.

A back-fill applies many runs at once, and most landed records and versions stay the same
from run to run. It stores those tables (``feed_state``, ``raw/nvd``, ``raw/osv``, ``current``
and ``versions``) once for all of its runs, in a folder ``all_runs`` in place of the runs' own
ones. Landed records and current advisories there name the runs, by number and id, that they
were landed for or decided alike in.

Nothing is ever replaced or deleted: each write of such a folder adds ``attempt=1``,
``attempt=2`` and so on, and readers take the newest complete one. A table that someone
still reads stays whole, and a write that was cut off is never seen. Each step reads the
previous step's written table, which also cuts lineage: a lost executor recomputes from
the last written table, not from the raw feeds.

Runs must be applied in calendar order. Re-applying the newest run recomputes it from
the history after the run before and adds attempts to its own folders only, so a run that
stopped part-way is finished by simply running it again; a run older than the newest
applied one is refused.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnstate.operators import history as hist
from vulnstate.operators import metrics, quality, rollup
from vulnstate.plans.feeds import AdvisoryPlan
from vulnstate.schemas import CURRENT_COLUMNS, SNAPSHOT_COLUMNS
from vulnstate.session import shared_folder
from vulnstate.sources import nvd, osv
from vulnstate.sources.landing import by_run, landings_after
from vulnstate.sources.own_feeds import OwnFeed, check_feeds
from vulnstate.sources.tables import FeedTables, RunInfo

SOURCES = ("corpus", "overrides", "nvd", "osv")
STEPS = ("landing", "current", "history", "checks")

EXPORT_COLUMNS = [
    "advisory_id",
    "cve_id",
    "package_name",
    "state",
    "state_type",
    "fixed_version",
    "confidence",
    "explanation",
    "reason_code",
    "contributing_sources",
    "dissenting_sources",
    "decided_at",
    "run_id",
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.ArrayType(T.StringType()) if c.endswith("_sources") else T.StringType())
        for c in EXPORT_COLUMNS
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("generated_at", T.StringType()), T.StructField("advisory_count", T.LongType())]
)

#: Texts repeat much from row to row; any reader of the format decompresses these.
COMPRESSION = {"parquet": "zstd", "json": "gzip"}

#: The runs that a record stored once was landed for.
LANDED_FOR = T.StructField(
    "landed_for",
    T.ArrayType(T.StructType([T.StructField("asof_run", T.IntegerType()), T.StructField("run_id", T.StringType())])),
)

#: Stands for ``run_no=N`` in the path of a table that a back-fill stored once for all of its runs.
ALL_RUNS = "all_runs"

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"


class RunOrderError(ValueError):
    """Raised when a run older than the newest applied run is applied."""


class RunInterrupted(RuntimeError):
    """Raised on purpose after a chosen step, to exercise recovery of a half-done run."""


def published_folder(spark: SparkSession) -> str:
    """Where published tables live, the same for every session of a deployment.

    ``spark.vulnstate.output.dir`` names the folder. Without it, published tables stand
    in the folder that ``spark.checkpoint.dir`` names, beside and not in the folder that
    Spark makes there for each session's checkpoints.
    """
    named = spark.conf.get("spark.vulnstate.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (named or shared_folder(spark).rstrip("/").rpartition("/")[0]).rstrip("/")


def feeds_tag(spark: SparkSession, sf_dir: str) -> str:
    """A short stable name for a folder of feed tables, from wherever it is named."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sf_dir)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.md5(system.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]


class Warehouse:
    """The published tables of one deployment, under ``root``."""

    def __init__(self, tables: FeedTables, root: str, own_feeds: Sequence[OwnFeed] = ()):
        check_feeds(own_feeds, tables)
        self.tables = tables
        self.own_feeds = own_feeds
        self.sources = (*SOURCES, "own") if own_feeds else SOURCES
        self.spark = tables.spark
        self.root = root.rstrip("/")

    @classmethod
    def for_feeds(
        cls, spark: SparkSession, sf_dir: str, name: str = "main", own_feeds: Sequence[OwnFeed] = ()
    ) -> "Warehouse":
        """The warehouse of the feeds in ``sf_dir``, inside the folder of published tables.

        ``own_feeds`` are decided on together with the built-in feeds in every run applied.
        """
        shared_folder(spark)
        root = f"{published_folder(spark)}/vulnstate/{feeds_tag(spark, sf_dir)}/{name}"
        return cls(FeedTables(spark, sf_dir), root, own_feeds)

    def _plan(self, runs: list[RunInfo], **kw) -> AdvisoryPlan:
        return AdvisoryPlan(self.tables, runs, own_feeds=self.own_feeds, **kw)

    # File-system helpers (driver-side metadata only; no data passes through the driver).
    def path(self, *parts) -> str:
        return "/".join([self.root, *[str(p) for p in parts]])

    def _fs(self, p: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _attempts(self, rel: str, complete: bool = True) -> dict[str, int]:
        """The newest attempt in each folder that the pattern ``rel`` matches, by the folder's name.

        A complete one holds ``_SUCCESS``, which is written last.
        """
        fs, pattern = self._fs(self.path(rel, "attempt=*", *(["_SUCCESS"] if complete else [])))
        newest: dict[str, int] = {}
        for status in fs.globStatus(pattern) or []:
            attempt = status.getPath().getParent() if complete else status.getPath()
            folder = attempt.getParent().getName()
            newest[folder] = max(newest.get(folder, 0), int(attempt.getName().split("=", 1)[1]))
        return newest

    def _next_attempt(self, rel: str) -> int:
        return max(self._attempts(rel, complete=False).values(), default=0) + 1

    def committed(self, rel: str) -> bool:
        """Whether a table was completely written."""
        return bool(self._attempts(rel))

    def newest(self, rel: str) -> str:
        """The folder of the newest complete attempt to write the table at ``rel``."""
        attempts = self._attempts(rel)
        if not attempts:
            raise ValueError(f"{self.path(rel)} was never written")
        return self.path(rel, f"attempt={max(attempts.values())}")

    def write(self, df: DataFrame, rel: str, fmt: str = "parquet", lookup: str | None = None) -> DataFrame:
        """Write ``df`` as the newest attempt of the table at ``rel`` and return it read back.

        With ``lookup``, files are sorted by that column and carry a Bloom filter on it, so that
        a reader that asks for few values skips most of the table. ``df`` should be partitioned
        by it, as decided advisories are by CVE.
        """
        target = self.path(rel, f"attempt={self._next_attempt(rel)}")
        self._writer(df.sortWithinPartitions(lookup) if lookup else df, fmt, lookup).save(target)
        return self.spark.read.schema(df.schema).format(fmt).load(target)

    @staticmethod
    def _writer(df: DataFrame, fmt: str, lookup: str | None) -> DataFrameWriter:
        writer = df.write.format(fmt).option("compression", COMPRESSION[fmt]).option("ignoreNullFields", "false")
        return writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true") if lookup else writer

    def write_runs(
        self, df: DataFrame, rel: str, run_nos: list[int], fmt: str = "parquet", lookup: str | None = None
    ) -> None:
        """Write the per-run table ``rel`` of several runs at once; ``df`` has a ``run_no`` column.

        ``lookup`` is as in :meth:`write`.

        Spark marks only the root folder of a partitioned write as complete, so each run's
        folder is marked here, also where a run has no rows. Rows that name their runs in
        ``landed_for`` are stored once for all of them.
        """
        if "landed_for" in df.columns:
            self.write(df, f"{rel}/{ALL_RUNS}", fmt, lookup)
            return
        attempt = self._next_attempt(f"{rel}/run_no=*")
        if lookup:
            df = df.sortWithinPartitions("run_no", lookup)
        writer = self._writer(df.withColumn("attempt", F.lit(attempt)), fmt, lookup)
        writer.mode("append").partitionBy("run_no", "attempt").save(self.path(rel))
        for n in run_nos:
            fs, jpath = self._fs(self.path(rel, f"run_no={n}", f"attempt={attempt}", "_SUCCESS"))
            fs.create(jpath, False).close()

    def read(self, rel: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.newest(rel))

    def read_runs(self, rel: str, run_nos: list[int], schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        """Rows of the per-run table ``rel`` for the given runs, with a ``run_no`` column.

        With a ``schema`` that has ``landed_for`` these are the rows stored once for all runs.
        """
        if schema is not None and "landed_for" in schema.names:
            return self.read(f"{rel}/{ALL_RUNS}", schema)
        written = self._attempts(f"{rel}/run_no=*")
        folders = [self.path(rel, f"run_no={n}", f"attempt={written[f'run_no={n}']}") for n in run_nos if f"run_no={n}" in written]
        reader = self.spark.read.format(fmt).option("basePath", self.path(rel))
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("run_no", T.IntegerType())]))
        return reader.load(folders).drop("attempt")

    def _has_landed(self, rel: str, run_no: int) -> bool:
        return self.committed(f"{rel}/run_no={run_no}") or self.committed(f"{rel}/{ALL_RUNS}")

    def _read_landed(self, rel: str, run_no: int, schema: T.StructType) -> DataFrame:
        """What an applied run landed in ``rel``: from its own folder, else from that of its back-fill."""
        own = f"run_no={run_no}"
        if self.committed(f"{rel}/{own}") or not self.committed(f"{rel}/{ALL_RUNS}"):
            return self.read(f"{rel}/{own}", schema)
        stored = T.StructType([*[f for f in schema.fields if f.name != "run_id"], LANDED_FOR])
        return by_run(self.read(f"{rel}/{ALL_RUNS}", stored)).where(F.col("asof_run") == run_no).select(schema.names)

    # Calendar and progress.
    def calendar(self, upto: int | None = None) -> list[RunInfo]:
        return self.tables.run_list(upto)

    def applied_runs(self) -> list[int]:
        """Runs whose run record was written (the last step of a run)."""
        return sorted(int(folder.split("=", 1)[1]) for folder in self._attempts("runs/run_no=*"))

    # Reading published state.
    # A source can fail in any run and leave a table without files, so stored tables are
    # read with the schema that a run's plan declares for them.
    def current(self, run_no: int) -> DataFrame:
        schema = self._declared(run_no).current.drop("asof_run").schema
        if self.committed(f"current/run_no={run_no}") or not self.committed(f"current/{ALL_RUNS}"):
            return self.read(f"current/run_no={run_no}", schema)
        undated = T.StructType([f for f in schema.fields if f.name != "decided_at"])
        decided = self._read_landed("current", run_no, undated)
        return decided.withColumn("decided_at", self.tables.run(run_no).ts).select(schema.names)

    def decided(self, run: RunInfo) -> DataFrame:
        """The run's current advisories as published, or computed from the feeds if it was not applied yet."""
        if self.committed(f"current/run_no={run.run_no}") or run.run_no in self.applied_runs():
            return self.current(run.run_no)
        return self._declared(run.run_no).current.drop("asof_run")

    def _declared(self, run_no: int) -> AdvisoryPlan:
        return self._plan([self.tables.run(run_no)])

    def _feed_state(self, source: str, run_no: int) -> DataFrame:
        schema = self._declared(run_no).feed_state(source).drop("asof_run").schema
        return self._read_landed(f"feed_state/{source}", run_no, schema)

    def _landings(self, run_no: int) -> DataFrame:
        declared = self._declared(run_no).landings.drop("asof_run").withColumnRenamed("run_no", "fetch_run_no")
        return self.read(f"landings/run_no={run_no}", declared.schema).withColumnRenamed("fetch_run_no", "run_no")

    @cached_property
    def _version_schema(self) -> T.StructType:
        fields = {f.name: f for f in self._declared(self.calendar()[-1].run_no).current.schema}
        fields |= {c: T.StructField(c, T.TimestampType()) for c in ("effective_from", "effective_to")}
        return T.StructType([fields[c] for c in SNAPSHOT_COLUMNS])

    def history_after(self, run_no: int, of: DataFrame | None = None, key: str = "advisory_id") -> DataFrame:
        """Snapshot rows of the history right after ``run_no``: closed versions and the open ones.

        ``of`` limits them to the advisories, or with another ``key`` the CVEs, that it names,
        before changes are put together.
        """
        runs = [r.run_no for r in self.calendar(run_no)]
        changes = self.read_runs("history", runs).select(*SNAPSHOT_COLUMNS)
        return hist.fold_changes(changes if of is None else changes.join(of.select(key), key, "left_semi"))

    def history_since(self, run_no: int, since: int, of: DataFrame, key: str = "advisory_id") -> DataFrame:
        """:meth:`history_after` without the versions that ended at or before ``since``, in microseconds since the epoch.

        It starts from the versions open after the last run before then, and reads only the
        changes of the runs that followed.
        """
        stored = {int(folder.split("=", 1)[1]) for folder in self._attempts("versions/run_no=*")}
        if self.committed(f"versions/{ALL_RUNS}"):
            stored.update(self.applied_runs())
        runs = self.calendar(run_no)
        start = max((r.run_no for r in runs if r.run_ts_micros <= since and r.run_no in stored), default=None)
        if start is None:
            return self.history_after(run_no, of, key)
        wanted = of.select(key)
        versions = self.open_versions(start).join(wanted, key, "left_semi")
        later = [r.run_no for r in runs if r.run_no > start]
        if not later:
            return versions
        changes = self.read_runs("history", later, self._version_schema).select(*SNAPSHOT_COLUMNS)
        return hist.fold_changes(versions.unionByName(changes.join(wanted, key, "left_semi").select(*versions.columns)))

    def changes_of(self, run_no: int) -> DataFrame:
        """The versions that the run opened or closed."""
        return self.read_runs("history", [run_no], self._version_schema).select(*SNAPSHOT_COLUMNS)

    def open_versions(self, run_no: int) -> DataFrame:
        """The versions still open after ``run_no``, which that run stored so that no one folds all changes again."""
        rel = f"versions/run_no={run_no}"
        if self.committed(rel):
            versions = self.read(rel, self._version_schema)
        elif self.committed(f"versions/{ALL_RUNS}"):
            ts = self.tables.run(run_no).ts
            ended = F.col("effective_to") <= ts
            versions = (
                self.read(f"versions/{ALL_RUNS}", self._version_schema)
                .where((F.col("effective_from") <= ts) & (F.col("effective_to").isNull() | ~ended))
                .withColumn("effective_to", F.lit(None).cast("timestamp"))
            )
        else:
            versions = self.history_after(run_no)
        return versions.where(F.col("effective_to").isNull()).select(*SNAPSHOT_COLUMNS)

    def history_view(self, run_no: int) -> DataFrame:
        return hist.history_view(self.history_after(run_no))

    # Applying runs.
    def ensure_through(self, run_no: int | None = None) -> int:
        """Make sure every run up to ``run_no`` (default: the latest) is applied; return it."""
        cal = self.calendar(run_no)
        last = cal[-1].run_no
        applied = self.applied_runs()
        if applied and max(applied) >= last:
            return last
        if not applied:
            self.backfill(cal)
            return last
        for r in cal:
            if r.run_no > max(applied):
                self.apply_run(r.run_no)
        return last

    def apply_run(
        self, run_no: int, stop_after: str | None = None, team: str | None = None, merge_all: bool = False
    ) -> DataFrame:
        """Apply one scheduled run and return its current advisories.

        Steps, each writing its own folder: land the four feeds and the quarantine; decide
        and write the current advisories and the per-CVE roll-up; fold them into the
        history; run the checks; write source health, the JSON export and, last, the run
        record. ``stop_after`` names a step after which to stop (to exercise recovery).
        With ``merge_all`` the feeds are merged from all landings, not from what the run
        before stored, which takes in records that reached an earlier run late.
        """
        cal = self.calendar()
        pos = [i for i, r in enumerate(cal) if r.run_no == run_no]
        if not pos:
            raise ValueError(f"run {run_no} is not in the run calendar")
        run = cal[pos[0]]
        prev = cal[pos[0] - 1] if pos[0] > 0 else None
        applied = self.applied_runs()
        if applied and run_no < max(applied):
            raise RunOrderError(f"run {run_no} is older than the newest applied run {max(applied)}")
        if prev is not None and prev.run_no not in applied:
            self.ensure_through(prev.run_no)
        kw = {"team": team} if team else {}

        # 1. Landing. What was written is read back by later steps, which also cuts the lineage.
        parsed = self.write(self._plan([run]).parsed, f"parsed/run_no={run_no}")
        plan = self._plan([run], **kw) if prev is None or merge_all else self.plan_after(prev, run, parsed, **kw)
        # Stored with the chosen fetch's run as ``fetch_run_no``: ``run_no`` names the folders.
        self._note_fetches([run_no])
        chosen = self.write(
            plan.landings.drop("asof_run").withColumnRenamed("run_no", "fetch_run_no"), f"landings/run_no={run_no}"
        ).withColumnRenamed("fetch_run_no", "run_no")
        for source in ("nvd", "osv"):
            self.write(plan.feed_state(source).drop("asof_run"), f"feed_state/{source}/run_no={run_no}")
        given = {
            "nvd_latest": self._stored_latest("nvd", run),
            "osv_latest": self._stored_latest("osv", run),
            "landings": chosen.select(F.lit(run_no).alias("asof_run"), "*"),
            "parsed": parsed,
        }
        given["members"] = self.write(self._plan([run], given=given, **kw).parsed_members(), f"members/run_no={run_no}")
        plan = self._plan([run], given=given, **kw)
        landed = {}
        for source in self.sources:
            df = getattr(plan, f"landed_{source}").drop("asof_run")
            landed[source] = self.write(df, f"raw/{source}/run_no={run_no}").withColumn(
                "asof_run", F.lit(run_no)
            )
        plan = self._plan([run], landed=landed, given=given, **kw)
        self.write(plan.quarantine.drop("asof_run"), f"quarantine/run_no={run_no}")
        if stop_after == "landing":
            raise RunInterrupted(stop_after)

        # 2. Decide and publish.
        current = self.write(plan.current.drop("asof_run"), f"current/run_no={run_no}", lookup="cve_id")
        self.write(rollup.rollup_by_cve(current), f"rollup/run_no={run_no}")
        if stop_after == "current":
            raise RunInterrupted(stop_after)

        # 3. History: fold the current advisories into the versions open after the run before.
        if prev is None:
            no_time = F.lit(None).cast("timestamp")
            open_before = current.withColumns({"effective_from": no_time, "effective_to": no_time}).where(F.lit(False))
        else:
            open_before = self.open_versions(prev.run_no)
        folded = hist.scd2_snapshot(open_before.select(*SNAPSHOT_COLUMNS), current, run.ts)
        versions = self.write(folded, f"versions/run_no={run_no}")
        changes = self.write(hist.changes_at(versions, run.ts), f"history/run_no={run_no}")
        if stop_after == "history":
            raise RunInterrupted(stop_after)

        # 4. Checks on the current history versions.
        self.write(quality.current_checks(versions, run.ts), f"checks/run_no={run_no}")
        if stop_after == "checks":
            raise RunInterrupted(stop_after)

        # 5. Source health, export and the run record (last: it marks the run as applied).
        health = self.write(plan.source_health.drop("asof_run"), f"health/run_no={run_no}")
        by_run = F.lit(run_no).alias("asof_run")
        self.export(current.select(by_run, "*"), [run_no])
        calendar = self.spark.createDataFrame([(run_no, run.run_id)], "asof_run int, run_id string").withColumn(
            "run_ts", run.ts
        )
        record = metrics.run_records(
            current.select(by_run, "*"), self.history_after(run_no, of=changes), health.select(by_run, "*"), calendar
        )
        self.write(record.drop("asof_run"), f"runs/run_no={run_no}")
        return current

    def plan_after(self, prev: RunInfo, run: RunInfo, parsed: DataFrame | None = None, **kw) -> AdvisoryPlan:
        """The plan of ``run`` that starts from what the run before it stored.

        ``parsed`` tells which of the run's own corpus bodies parse, where that is known.

        NVD and OSV merge the run's own landings into the state of the run before, and
        corpus shards and the override file come from its choice plus the run's own usable
        fetches, so that only what landed in ``run`` is read and parsed. If a fetch of an
        earlier run came late, all landings are merged.
        """
        states = {}
        given = {}
        if self._nothing_late(prev.run_no):
            for source in ("nvd", "osv"):
                if self._has_landed(f"feed_state/{source}", prev.run_no):
                    states[source] = self._feed_state(source, prev.run_no)
            if self.committed(f"landings/run_no={prev.run_no}"):
                given["landings"] = landings_after(
                    self._landings(prev.run_no),
                    self.tables.fetch_log,
                    self._plan([run]).parsed if parsed is None else parsed,
                    run.run_no,
                )
        return self._plan([run], feed_states=states, given=given, **kw)

    def plan_as_landed(self, run: RunInfo) -> AdvisoryPlan:
        """The plan of an applied run over the observations that it landed, without the feeds."""
        declared = self._declared(run.run_no)
        landed = {}
        for source in self.sources:
            if source == "own" and not self.committed(f"raw/own/run_no={run.run_no}"):
                # Applied before the deployment had feeds of its own.
                landed[source] = declared.landed_own.where(F.lit(False))
                continue
            schema = getattr(declared, f"landed_{source}").drop("asof_run").schema
            stored = self._read_landed(f"raw/{source}", run.run_no, schema)
            landed[source] = stored.withColumn("asof_run", F.lit(run.run_no))
        in_force = self._landings(run.run_no).select(F.lit(run.run_no).alias("asof_run"), "*")
        return self._plan([run], landed=landed, given={"landings": in_force})

    def _fetches_until(self, run_no: int) -> int:
        return self.tables.fetch_log.where(F.col("run_no") <= run_no).count()

    def _note_fetches(self, run_nos: list[int]) -> None:
        """Remember how many fetches had landed for each run and those before it."""
        for n in run_nos:
            self.write(self.spark.createDataFrame([(self._fetches_until(n),)], "fetches long"), f"fetches/run_no={n}")

    def _nothing_late(self, run_no: int) -> bool:
        """Whether no fetch of a run up to ``run_no`` landed after that run was applied.

        The fetch log only grows, so its length tells. If something came late, the next
        run merges all landings instead of its own into the stored state.
        """
        rel = f"fetches/run_no={run_no}"
        return self.committed(rel) and self.read(rel).first()["fetches"] == self._fetches_until(run_no)

    def _stored_latest(self, source: str, run: RunInfo) -> DataFrame:
        """The run's merged NVD or OSV records read back, with the derived merge columns."""
        merged = {"nvd": nvd, "osv": osv}[source].with_merge_columns(self._feed_state(source, run.run_no))
        return merged.withColumn("asof_run", F.lit(run.run_no))

    def export(self, current: DataFrame, run_nos: list[int]) -> None:
        """Write current advisories as JSON records (nulls kept) and a manifest, per run.

        ``current`` carries ``asof_run``. The manifest's count is taken from the records as
        written, so the two always agree.
        """
        run_no = run_nos[0] if len(run_nos) == 1 else None
        records = current.select(
            F.col("asof_run").alias("run_no"),
            *[
                F.date_format("decided_at", ISO_FORMAT).alias(c) if c == "decided_at" else F.col(c)
                for c in EXPORT_COLUMNS
            ],
        )
        if run_no is not None:
            written = self.write(records.drop("run_no"), f"export/records/run_no={run_no}", fmt="json")
            written = written.select(F.lit(run_no).alias("run_no"), "*")
        else:
            self.write_runs(records, "export/records", run_nos, fmt="json")
            written = self.read_runs("export/records", run_nos, EXPORT_SCHEMA, fmt="json")
        ts = current.groupBy(F.col("asof_run").alias("run_no")).agg(F.max("decided_at").alias("_ts"))
        counts = written.groupBy("run_no").agg(F.count(F.lit(1)).alias("advisory_count"))
        manifest = counts.join(F.broadcast(ts), "run_no").select(
            "run_no", F.date_format("_ts", ISO_FORMAT).alias("generated_at"), "advisory_count"
        )
        if run_no is not None:
            self.write(manifest.drop("run_no").coalesce(1), f"export/manifest/run_no={run_no}", fmt="json")
        else:
            self.write_runs(manifest.repartition("run_no"), "export/manifest", run_nos, fmt="json")

    def exported(self, run_no: int) -> tuple[DataFrame, DataFrame]:
        records = self.spark.read.schema(EXPORT_SCHEMA).json(self.newest(f"export/records/run_no={run_no}"))
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(self.newest(f"export/manifest/run_no={run_no}"))
        return records, manifest

    def run_records(self, run_no: int) -> DataFrame:
        runs = [r.run_no for r in self.calendar(run_no)]
        return self.read_runs("runs", runs)

    def backfill(self, cal: list[RunInfo], team: str | None = None) -> None:
        """Apply the runs of ``cal`` (in order, from an empty warehouse) in a few batched jobs.

        All runs are decided by one plan keyed by run, so each feed is read and shuffled
        once for the whole back-fill instead of once per run. What was written is read back
        by the steps after it, so that no feed is merged twice. The per-run folders of
        published tables are exactly those ``apply_run`` writes run after run.
        """
        if self.applied_runs():
            raise RunOrderError("back-fill needs an empty warehouse")
        kw = {"team": team} if team else {}
        nos = [r.run_no for r in cal]
        parsed = self.write(self._plan(cal).parsed, f"parsed/run_no={nos[-1]}")
        plan = self._plan(cal, given={"parsed": parsed}, **kw)

        def write_by_run(df: DataFrame, rel: str) -> DataFrame:
            numbered = df.withColumnRenamed("asof_run", "run_no")
            self.write_runs(numbered, rel, nos)
            schema = T.StructType([f for f in numbered.schema.fields if f.name != "run_no"])
            return self.read_runs(rel, nos, schema).withColumnRenamed("run_no", "asof_run")

        def write_once(df: DataFrame, rel: str, lookup: str | None = None) -> DataFrame:
            self.write_runs(df, rel, nos, lookup=lookup)
            return self.read_runs(rel, nos, df.schema)

        self._note_fetches(nos[-1:])
        chosen = write_by_run(plan.landings.withColumnRenamed("run_no", "fetch_run_no"), "landings")
        given = {"parsed": parsed, "landings": chosen.withColumnRenamed("fetch_run_no", "run_no")}
        given["members"] = self.write(self._plan(cal, given=given, **kw).parsed_members(), f"members/run_no={nos[-1]}")
        merged_nvd = nvd.with_merge_columns(write_once(plan.merged_once("nvd"), "feed_state/nvd"))
        merged_osv = osv.with_merge_columns(write_once(plan.merged_once("osv"), "feed_state/osv"))
        given |= {"nvd_latest": by_run(merged_nvd), "osv_latest": by_run(merged_osv), "osv_records_in_force": merged_osv}
        plan = self._plan(cal, given=given, **kw)
        landed = {s: write_by_run(getattr(plan, f"landed_{s}"), f"raw/{s}") for s in self.sources if s not in ("nvd", "osv")}
        landed["nvd"] = by_run(write_once(nvd.nvd_observations(merged_nvd), "raw/nvd"))
        landed["osv"] = by_run(write_once(osv.osv_observations(merged_osv), "raw/osv"))
        plan = self._plan(cal, landed=landed, given=given, **kw)
        write_by_run(plan.quarantine, "quarantine")
        calendar = hist.run_calendar(self.spark, cal)
        decided = write_once(plan.current_once(), "current", lookup="cve_id")
        decided_at = F.broadcast(calendar.select("asof_run", F.col("run_ts").alias("decided_at")))
        current = by_run(decided).join(decided_at, "asof_run").select("asof_run", *CURRENT_COLUMNS)
        write_by_run(rollup.rollup_by_cve(current), "rollup")

        versions = self.write(hist.history_from_runs(hist.stretches(decided, cal), calendar), f"versions/{ALL_RUNS}")
        write_by_run(hist.changes_by_run(versions, calendar), "history")

        health = write_by_run(plan.source_health, "health")
        snapshots = hist.snapshots_by_run(versions, calendar, nos[-1])
        with_ts = snapshots.join(F.broadcast(calendar.select("asof_run", "run_ts")), "asof_run")
        write_by_run(quality.current_checks(with_ts, F.col("run_ts"), by=["asof_run"]), "checks")
        self.export(current, nos)
        cal_ids = self.spark.createDataFrame([(r.run_no, r.run_id) for r in cal], "asof_run int, run_id string")
        cal_ids = cal_ids.join(F.broadcast(calendar.select("asof_run", "run_ts")), "asof_run")
        records = metrics.run_records(current, versions, health, cal_ids)
        write_by_run(records, "runs")
