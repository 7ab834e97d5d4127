"""Access to the landed feed tables of one folder, and the run calendar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnstate.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class RunInfo:
    """One scheduled run: its number, id and instant (micro-seconds since the epoch, UTC)."""

    run_no: int
    run_id: str
    run_ts_micros: int

    @property
    def ts(self) -> Column:
        """The run instant as a timestamp literal."""
        return F.timestamp_micros(F.lit(self.run_ts_micros))


class FeedTables:
    """Lazy DataFrames over the Parquet tables ``<root>/<name>.parquet``.

    Every table is read with its declared schema, so types are never inferred and
    columns added to the declaration after older files were written read as NULL.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, schema=None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")

    @property
    def feed_runs(self) -> DataFrame:
        return self.table("feed_runs")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def corpus_docs(self) -> DataFrame:
        return self.table("corpus_docs")

    @property
    def override_lines(self) -> DataFrame:
        return self.table("override_lines")

    @property
    def nvd_records(self) -> DataFrame:
        return self.table("nvd_records")

    @property
    def osv_records(self) -> DataFrame:
        return self.table("osv_records")

    @property
    def distro_notices(self) -> DataFrame:
        return self.table("distro_notices")

    @property
    def package_aliases(self) -> DataFrame:
        return self.table("package_aliases")

    @property
    def audit_probes(self) -> DataFrame:
        return self.table("audit_probes")

    # The run calendar is a control table with one row per scheduled run; reading a
    # single row of it on the driver is bounded by the number of runs, not the data.
    def run(self, run_no: int | None = None) -> RunInfo:
        """The calendar row of ``run_no``, or of the latest run when it is None."""
        cal = self.feed_runs
        if run_no is not None:
            cal = cal.where(F.col("run_no") == run_no)
        row = (
            cal.select("run_no", "run_id", F.unix_micros("run_ts").alias("micros"))
            .orderBy(F.col("run_no").desc())
            .first()
        )
        if row is None:
            raise ValueError(f"run {run_no} is not in the run calendar")
        return RunInfo(int(row["run_no"]), row["run_id"], int(row["micros"]))

    def runs(self, upto: int | None = None, only: int | None = None) -> DataFrame:
        """Calendar rows ``(asof_run, run_id, run_ts)``: all runs up to ``upto``, or just ``only``."""
        cal = self.feed_runs
        if only is not None:
            cal = cal.where(F.col("run_no") == only)
        elif upto is not None:
            cal = cal.where(F.col("run_no") <= upto)
        return cal.select(F.col("run_no").alias("asof_run"), "run_id", "run_ts")

    def run_list(self, upto: int | None = None) -> list[RunInfo]:
        """All calendar rows up to ``upto`` in run order (one small row per run)."""
        cal = self.feed_runs
        if upto is not None:
            cal = cal.where(F.col("run_no") <= upto)
        rows = cal.select("run_no", "run_id", F.unix_micros("run_ts").alias("micros")).orderBy("run_no").collect()
        return [RunInfo(int(r["run_no"]), r["run_id"], int(r["micros"])) for r in rows]

    def fetch_ids(self, source: str, run_no: int) -> list[int]:
        """Fetch ids of one source in one run (one per shard, page or member batch)."""
        rows = (
            self.fetch_log.where((F.col("source") == source) & (F.col("run_no") == run_no))
            .select("fetch_id")
            .collect()
        )
        return sorted(int(r["fetch_id"]) for r in rows)
