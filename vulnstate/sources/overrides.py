"""Analyst overrides: a CSV file read by header name, replaced whole on every good fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnstate.functions import short_md5, strip_ws
from vulnstate.schemas import SOURCE_OVERRIDES, TABLE_SCHEMAS

OVERRIDE_FIELDS = ["cve_id", "package", "status", "fixed_version", "internal_status"]


def read_override_csv(spark: SparkSession, path: str, fetch_id: int = 0) -> DataFrame:
    """Read an override CSV file into the ``override_lines`` layout.

    Columns are bound by header name (not position), quoted fields may hold commas and
    doubled quotes, and a header without the expected names is refused instead of being
    silently read as CVE-wide overrides. ``line_no`` counts data lines from 1 in file order.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [c for c in ("cve_id", "package", "status") if c not in raw.columns]
    if missing:
        raise ValueError(f"override file {path} lacks the columns {missing}")
    for c in OVERRIDE_FIELDS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    # A multi-line CSV file is read whole by one task, so numbering within the file
    # follows the file's own order.
    numbered = raw.select(*OVERRIDE_FIELDS).withColumns(
        {"_file": F.input_file_name(), "_order": F.monotonically_increasing_id()}
    )
    line_no = F.row_number().over(Window.partitionBy("_file").orderBy("_order")).cast("int")
    schema = TABLE_SCHEMAS["override_lines"]
    return numbered.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"), line_no.alias("line_no"), *OVERRIDE_FIELDS
    ).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def override_observations(lines: DataFrame) -> DataFrame:
    """Override observations from raw lines (white space stripped from every field).

    Lines whose CVE id is empty or lacks the case-sensitive ``CVE-`` prefix are dropped.
    A blank package makes the override CVE-wide. ``notes`` carries the internal status as
    "Internal classification: <status>".
    """
    s = {c: strip_ws(c) for c in OVERRIDE_FIELDS}
    package = F.when(s["package"] != "", s["package"])
    status = F.when(s["status"] != "", F.lower(s["status"]))
    return (
        lines.where(s["cve_id"].startswith("CVE-"))
        .select(
            "fetch_id",
            "line_no",
            s["cve_id"].alias("cve_id"),
            package.alias("package_name"),
            status.alias("status"),
            F.when(s["fixed_version"] != "", s["fixed_version"]).alias("fixed_version"),
            F.when(
                s["internal_status"] != "", F.concat(F.lit("Internal classification: "), s["internal_status"])
            ).alias("notes"),
        )
        .withColumn(
            "observation_id",
            F.when(
                F.col("package_name").isNull(), short_md5(F.lit(SOURCE_OVERRIDES), "cve_id")
            ).otherwise(short_md5(F.lit(SOURCE_OVERRIDES), "package_name", "cve_id")),
        )
        .withColumn("source_id", F.lit(SOURCE_OVERRIDES))
    )


def land_overrides(override_lines: DataFrame, chosen: DataFrame, runs: DataFrame) -> DataFrame:
    """The override raw table of every run: lines of the file in force, one per observation id.

    ``chosen`` maps ``(asof_run, fetch_id)`` to the override file in force. A repeated
    observation id keeps the lowest line number; packages differing only in case stay
    separate rows here (staging folds them).
    """
    obs = override_observations(override_lines).join(chosen.select("asof_run", "fetch_id"), "fetch_id")
    first = Window.partitionBy("asof_run", "observation_id").orderBy("line_no")
    return (
        obs.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .join(F.broadcast(runs.select("asof_run", "run_id")), "asof_run")
        .select(
            "asof_run",
            "observation_id",
            "source_id",
            "cve_id",
            "package_name",
            "status",
            "fixed_version",
            "notes",
            F.lit(None).cast("timestamp").alias("source_updated_at"),
            "run_id",
        )
    )


def override_rejects(override_lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Override lines failing validation in the file in force: missing CVE or no ``CVE-`` prefix."""
    lines = override_lines.dropDuplicates(["fetch_id", "line_no"]).join(
        chosen.select("asof_run", "fetch_id"), "fetch_id"
    )
    cve = strip_ws("cve_id")
    reason = (
        F.when(F.col("cve_id").isNull() | (cve == ""), F.lit("missing cve"))
        .when(~cve.startswith("CVE-"), F.lit("cve without CVE- prefix"))
    )
    return (
        lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "asof_run",
            F.lit(SOURCE_OVERRIDES).alias("source"),
            "reason",
            F.concat_ws("/", F.col("fetch_id").cast("string"), F.col("line_no").cast("string")).alias("locator"),
            F.to_json(F.struct(*OVERRIDE_FIELDS), {"ignoreNullFields": "false"}).alias("record"),
        )
    )
