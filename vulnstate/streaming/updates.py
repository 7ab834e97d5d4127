"""The continuous form of the scheduled run.

The landed feeds and the landing log are read as streams of arrivals. Each micro-batch is
grouped by the run that its fetches belong to, and every such run is applied in order,
exactly as the batch run does, so the history stays current. Progress lives in two places
that agree: the stream's checkpoint (which landed files were consumed) and the warehouse's
run records (which runs were applied). A restart therefore neither skips a run (its
arrivals are re-read until the run record is written) nor repeats one (consumed arrivals
don't return).

No watermark is used: any advisory may change at any time, and late NVD or OSV versions
are resolved by the as-of merges when the run is applied, not by event time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from vulnstate.plans.warehouse import Warehouse
from vulnstate.schemas import TABLE_SCHEMAS

#: What arrives: the four feeds, and the log, which alone tells of fetches that brought nothing.
STREAMED = ("fetch_log", "corpus_docs", "override_lines", "nvd_records", "osv_records")


def apply_arrivals(wh: Warehouse, batch: DataFrame) -> list[int]:
    """Apply the runs whose fetches have arrivals in ``batch``, in order; return them.

    What arrives for a run already applied is not lost: the newest run is applied again
    over all landings, which takes it in and renews only that run's own outputs. Records
    whose fetch is not logged yet wait for the log, whose arrival applies their run.

    The distinct run numbers of a batch are bounded by the run calendar, so reading
    them on the driver is cheap; the runs themselves are applied by Spark jobs.
    """
    fetched = wh.tables.fetch_log.select("fetch_id", "run_no").join(batch, "fetch_id", "left_semi")
    arrived = sorted(r["run_no"] for r in fetched.select("run_no").distinct().collect())
    applied = wh.applied_runs()
    newest = max(applied, default=0)
    due = sorted({max(run_no, newest) for run_no in arrived})
    for run_no in due:
        wh.apply_run(run_no, merge_all=run_no in applied)
    return due


def start_stream(wh: Warehouse, landed: str | None = None, checkpoint: str | None = None):
    """Start the stream over the folder of landed tables; returns the ``StreamingQuery``.

    A trigger takes every file that has arrived, so that a run is applied once however many
    files its tables came in. Only fetch ids are read from them.
    """
    folder = landed or wh.tables.root

    def arrivals(name: str) -> DataFrame:
        # A brace pattern lets the file source take a single landed file as well as a folder.
        return wh.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{{{name}.parquet}}").select("fetch_id")

    return (
        reduce(DataFrame.unionByName, map(arrivals, STREAMED))
        .writeStream.foreachBatch(lambda batch, _id: apply_arrivals(wh, batch))
        .option("checkpointLocation", checkpoint or wh.path("stream", "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def run_stream(wh: Warehouse, landed: str | None = None, checkpoint: str | None = None) -> list[int]:
    """Consume everything that has landed so far and stop; returns the applied runs."""
    query = start_stream(wh, landed, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return wh.applied_runs()
