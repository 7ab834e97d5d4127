"""The decision pipeline for one run or a back-fill of runs, as one lazy plan.

``AdvisoryPlan`` wires the feed readers and operators together. Every intermediate is
keyed by ``asof_run``, so the same plan computes one scheduled run or all runs of a
calendar in a single Spark job: a back-fill shuffles each feed once by key instead of
re-running the pipeline per run. Intermediates are cached properties, so a DataFrame
used twice is the same plan object and Spark can reuse its exchanges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnstate.operators import decide as decide_ops
from vulnstate.operators import enrich as enrich_ops
from vulnstate.operators import metrics, staging
from vulnstate.schemas import DEFAULT_TEAM, SOURCE_CORPUS, SOURCE_NVD, SOURCE_OSV, SOURCE_OVERRIDES
from vulnstate.sources import corpus, nvd, osv, overrides
from vulnstate.sources.landing import fetches, landed_for, last_good_landings, parse_results
from vulnstate.sources.own_feeds import OwnFeed, land_own_feeds, stage_own_feeds
from vulnstate.sources.tables import FeedTables, RunInfo


class AdvisoryPlan:
    """Feeds as of each run in ``runs`` and everything derived from them."""

    def __init__(
        self,
        tables: FeedTables,
        runs: list[RunInfo],
        team: str = DEFAULT_TEAM,
        normalize_case: bool = False,
        landed: dict[str, DataFrame] | None = None,
        given: dict[str, DataFrame] | None = None,
        feed_states: dict[str, DataFrame] | None = None,
        own_feeds: Sequence[OwnFeed] = (),
    ):
        if not runs:
            raise ValueError("no runs to plan")
        self.tables = tables
        self.run_infos = sorted(runs, key=lambda r: r.run_no)
        self.last_run = self.run_infos[-1].run_no
        self.span = (self.run_infos[0].run_no, self.last_run)
        self.team = team
        self.normalize_case = normalize_case
        self.own_feeds = own_feeds
        # Raw tables already written for these runs (keyed 'corpus', 'overrides', 'nvd',
        # 'osv', 'own'); when given, staging reads them instead of re-deriving them from the feeds.
        for source, df in (landed or {}).items():
            self.__dict__[f"landed_{source}"] = df
        # Merged NVD/OSV records as of the run before ('nvd', 'osv'): with them a single-run
        # plan reads only the run's own landings instead of every landing ever made.
        self.feed_states = feed_states or {}
        if self.feed_states and len(self.run_infos) != 1:
            raise ValueError("feed states apply to a single-run plan")
        # Any other intermediate (for example 'observations') supplied by the caller. 'members'
        # are the parsed corpus bodies; without them each output parses those that it needs.
        self.members: DataFrame | None = None
        for name, df in (given or {}).items():
            self.__dict__[name] = df

    @classmethod
    def for_run(cls, tables: FeedTables, run_no: int | None = None, **kw) -> "AdvisoryPlan":
        """The plan of one run (the latest when ``run_no`` is None)."""
        return cls(tables, [tables.run(run_no)], **kw)

    @classmethod
    def through(cls, tables: FeedTables, run_no: int | None = None, **kw) -> "AdvisoryPlan":
        """The plan of every run up to ``run_no`` (the latest when None)."""
        last = tables.run(run_no).run_no
        return cls(tables, tables.run_list(upto=last), **kw)

    @property
    def spark(self):
        return self.tables.spark

    @cached_property
    def runs(self) -> DataFrame:
        """The calendar rows of the planned runs: ``(asof_run, run_id, run_ts)``."""
        rows = [(r.run_no, r.run_id, r.run_ts_micros) for r in self.run_infos]
        df = self.spark.createDataFrame(rows, "asof_run int, run_id string, ts long")
        return df.select("asof_run", "run_id", F.timestamp_micros("ts").alias("run_ts"))

    @property
    def single(self) -> RunInfo:
        if len(self.run_infos) != 1:
            raise ValueError("this output is defined for a single run")
        return self.run_infos[0]

    # Which landed data is in force.
    @cached_property
    def landings(self) -> DataFrame:
        # A single run's own results lack the bodies that earlier runs fetched.
        parsed = self.parsed if len(self.run_infos) > 1 else parse_results(self.tables.corpus_docs)
        return last_good_landings(self.tables.fetch_log, parsed, self.runs, self.span)

    def chosen(self, source: str) -> DataFrame:
        return self.landings.where(F.col("source") == source).select("asof_run", "fetch_id", "shard_no")

    def own_fetches(self, source: str) -> DataFrame:
        """Each planned run's own fetches of ``source`` that succeeded."""
        f = fetches(self.tables.fetch_log, source).where(F.col("status") == "ok")
        return f.withColumnRenamed("fetch_run_no", "asof_run").join(
            F.broadcast(self.runs.select("asof_run")), "asof_run"
        )

    @cached_property
    def own_corpus_docs(self) -> DataFrame:
        """Corpus bodies that the planned runs fetched themselves.

        For a single run its fetch ids are pushed to the Parquet scan, so that no other body is
        read; a join alone would have them parsed before it drops them.
        """
        docs = self.tables.corpus_docs
        if len(self.run_infos) > 1:
            return docs
        return docs.where(F.col("fetch_id").isin(self.tables.fetch_ids(SOURCE_CORPUS, self.last_run)))

    @cached_property
    def parsed(self) -> DataFrame:
        """``(fetch_id, parses)`` of those bodies; an applied run stores it and reads it from there."""
        return parse_results(self.own_corpus_docs)

    def parsed_members(self) -> DataFrame:
        """What the bodies hold that the planned runs fetched or use, to be stored and given as ``members``."""
        wanted = self.chosen(SOURCE_CORPUS).select("fetch_id").union(self.own_fetches(SOURCE_CORPUS).select("fetch_id"))
        return corpus.flatten_bodies(corpus.bodies_of(self.tables.corpus_docs, wanted))

    def _landings(self, source: str, records: DataFrame, with_runs) -> DataFrame:
        """Landed records of ``source`` with their run: all of them, or state plus the run's own."""
        if source not in self.feed_states:
            return with_runs(records, self.tables.fetch_log)
        # The run's fetch ids come from the fetch log (a control table, bounded by the
        # units of one run); as literals they reach the Parquet scan as a pushed filter.
        ids = self.tables.fetch_ids(source, self.last_run)
        own = with_runs(records.where(F.col("fetch_id").isin(ids)), self.tables.fetch_log)
        state = self.feed_states[source]
        return state.unionByName(own.select(*state.columns))

    @cached_property
    def nvd_latest(self) -> DataFrame:
        landings = self._landings(SOURCE_NVD, self.tables.nvd_records, nvd.nvd_with_runs)
        return nvd.merge_nvd_landings(landings, self.runs, self.span)

    @cached_property
    def osv_latest(self) -> DataFrame:
        landings = self._landings(SOURCE_OSV, self.tables.osv_records, osv.osv_with_runs)
        return osv.merge_osv_landings(landings, self.runs, self.span)

    def merged_once(self, source: str) -> DataFrame:
        """The merged NVD or OSV records of all planned runs, each once with its runs in ``landed_for``."""
        if source == SOURCE_NVD:
            return nvd.merge_nvd_once(self._landings(source, self.tables.nvd_records, nvd.nvd_with_runs), self.run_infos)
        return osv.merge_osv_once(self._landings(source, self.tables.osv_records, osv.osv_with_runs), self.run_infos)

    @cached_property
    def osv_records_in_force(self) -> DataFrame:
        """``osv_latest``, or from a back-fill the same records once each with ``landed_for``."""
        return self.osv_latest

    def feed_state(self, source: str) -> DataFrame:
        """The merged NVD or OSV records of each planned run, as stored for the next run."""
        if source == SOURCE_NVD:
            return self.nvd_latest.select("asof_run", *nvd.NVD_STATE_COLUMNS)
        return self.osv_latest.select("asof_run", *osv.OSV_STATE_COLUMNS)

    # Landed raw tables.
    @cached_property
    def landed_corpus(self) -> DataFrame:
        return corpus.land_corpus(self.tables.corpus_docs, self.chosen(SOURCE_CORPUS), self.runs, self.members)

    @cached_property
    def landed_overrides(self) -> DataFrame:
        return overrides.land_overrides(self.tables.override_lines, self.chosen(SOURCE_OVERRIDES), self.runs)

    @cached_property
    def landed_nvd(self) -> DataFrame:
        return nvd.land_nvd(self.nvd_latest, self.runs)

    @cached_property
    def landed_osv(self) -> DataFrame:
        return osv.land_osv(self.osv_latest, self.runs)

    @cached_property
    def landed_own(self) -> DataFrame:
        return land_own_feeds(self.own_feeds, self.tables, self.run_infos)

    # Staged sources.
    @cached_property
    def staged_corpus(self) -> DataFrame:
        return staging.stage_corpus(self.landed_corpus, normalize_case=self.normalize_case)

    @cached_property
    def staged_overrides(self) -> DataFrame:
        return staging.stage_overrides(self.landed_overrides)

    @cached_property
    def staged_nvd(self) -> DataFrame:
        return staging.stage_nvd(self.landed_nvd)

    @cached_property
    def staged_osv(self) -> DataFrame:
        return staging.stage_osv(self.landed_osv)

    @cached_property
    def observations(self) -> DataFrame:
        own = stage_own_feeds(self.landed_own) if self.own_feeds else None
        return staging.union_observations(self.staged_corpus, self.staged_overrides, self.staged_nvd, self.staged_osv, own)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_ops.enrich(self.observations)

    @cached_property
    def inputs(self) -> DataFrame:
        return enrich_ops.with_decision_inputs(self.enriched)

    @cached_property
    def decisions(self) -> DataFrame:
        return decide_ops.decide(self.inputs, self.runs)

    @cached_property
    def current(self) -> DataFrame:
        return decide_ops.current_advisories(self.decisions, self.team)

    def current_once(self) -> DataFrame:
        """``current`` of all planned runs, each advisory once for all runs that decide it alike, named in ``landed_for``.

        Time and id of the run are left out, as these differ from run to run.
        """
        inputs = enrich_ops.with_decision_inputs(enrich_ops.enrich_once(self.observations))
        decided = decide_ops.decide(inputs.withColumn("landed_for", landed_for(F.col("runs"), self.run_infos)))
        return decide_ops.current_advisories(decided, self.team)

    # Records failing validation.
    @cached_property
    def rejects(self) -> DataFrame:
        """Failing feed records per run: ``asof_run, source, reason, locator, record``."""
        parts = [
            corpus.corpus_rejects(
                self.tables.corpus_docs,
                self.own_corpus_docs,
                self.unparseable_corpus,
                self.chosen(SOURCE_CORPUS),
                self.members,
            ),
            overrides.override_rejects(self.tables.override_lines, self.chosen(SOURCE_OVERRIDES)),
            nvd.nvd_rejects(self.tables.nvd_records, self.own_fetches(SOURCE_NVD)),
            osv.osv_rejects(self.osv_records_in_force),
        ]
        cols = ["asof_run", "source", "reason", "locator", "record"]
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return out

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every failing record of each run: feed rejects plus rows dropped by staging."""
        from vulnstate.operators.quality import staging_drops

        dropped = staging_drops(self.landed_corpus, self.landed_osv)
        return self.rejects.unionByName(dropped.select(*self.rejects.columns))

    # Source health of each planned run.
    @cached_property
    def unparseable_corpus(self) -> DataFrame:
        """``(asof_run, fetch_id)`` of each run's own corpus bodies that do not parse."""
        own = self.own_fetches(SOURCE_CORPUS).select("asof_run", "fetch_id")
        return own.join(self.parsed.where("NOT parses").select("fetch_id"), "fetch_id")

    @cached_property
    def records_loaded(self) -> DataFrame:
        """``(asof_run, source_id, records_loaded)`` from each run's own fetches.

        Corpus: the observations derived from the run's own usable bodies; overrides:
        distinct lines of the run's file; NVD and OSV: records of the run's pages and
        batches as landed.
        """
        runs = F.broadcast(self.runs.select("asof_run", "run_id"))
        own_corpus = self.own_fetches(SOURCE_CORPUS).select("asof_run", "fetch_id", "shard_no")
        corpus_count = (
            corpus.own_observation_ids(self.own_corpus_docs, own_corpus, self.members)
            .groupBy("asof_run")
            .agg(F.count(F.lit(1)).alias("records_loaded"))
            .withColumn("source_id", F.lit(SOURCE_CORPUS))
        )
        parts = [corpus_count]
        # Override lines repeated verbatim under one line number are one line; feed
        # records count as landed, re-sent copies included.
        for source, table in (
            (SOURCE_OVERRIDES, self.tables.override_lines.select("fetch_id", "line_no").distinct()),
            (SOURCE_NVD, self.tables.nvd_records),
            (SOURCE_OSV, self.tables.osv_records),
        ):
            own = self.own_fetches(source).select("asof_run", "fetch_id")
            parts.append(
                table.select("fetch_id")
                .join(own, "fetch_id")
                .groupBy("asof_run")
                .agg(F.count(F.lit(1)).alias("records_loaded"))
                .withColumn("source_id", F.lit(source))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.join(runs, "asof_run").select("asof_run", "source_id", "records_loaded")

    @cached_property
    def source_health(self) -> DataFrame:
        return metrics.source_health(self.tables.fetch_log, self.runs, self.records_loaded, self.unparseable_corpus)
