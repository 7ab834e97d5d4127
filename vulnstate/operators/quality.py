"""Data-quality checks on published advisories and their history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.functions import CVE_PATTERN, is_valid_cve, real_days_between, whole_days_between

KEY = "advisory_id"
STALL_DAYS = 90
STALL_TOLERANCE = 10


def standard_violations(as_of: Column, stall_days: int = STALL_DAYS) -> dict[str, Column]:
    """The five standard checks: name and the aggregate that counts the violations among current versions."""
    stalled_since = as_of - F.make_dt_interval(days=F.lit(stall_days))
    return {
        "no_null_states": F.count_if(F.col("state").isNull()),
        "explanation_completeness": F.count_if(F.col("explanation").isNull() | (F.trim("explanation") == "")),
        "fixed_has_version": F.count_if(
            (F.col("state") == "fixed") & (F.col("fixed_version").isNull() | (F.trim("fixed_version") == ""))
        ),
        "cve_format": F.count_if(F.col("cve_id").isNotNull() & ~F.col("cve_id").rlike(CVE_PATTERN)),
        "stalled_cves": F.count_distinct(
            F.when((F.col("state_type") == "non_final") & (F.col("effective_from") < stalled_since), F.col(KEY))
        ),
    }


def standard_limit(name: str, stall_tolerance: int = STALL_TOLERANCE) -> int:
    """The number of violations from which on a standard check fails."""
    return stall_tolerance if name == "stalled_cves" else 1


def current_checks(
    history: DataFrame,
    as_of: Column,
    stall_days: int = STALL_DAYS,
    stall_tolerance: int = STALL_TOLERANCE,
    by: list[str] | None = None,
) -> DataFrame:
    """The five checks on current history versions, computed in one aggregation.

    Rows: ``check_name, passed, violations, message`` (plus the ``by`` columns, which
    lets one pass check the history after every run of a back-fill: ``as_of`` is then a
    column of the rows). Every check passes with no violations, except ``stalled_cves``,
    which tolerates fewer than ``stall_tolerance``.
    """
    keys = by or []
    cur = history.where(F.col("effective_to").isNull())
    counts = cur.groupBy(*keys).agg(*[count.alias(name) for name, count in standard_violations(as_of, stall_days).items()])
    messages = {
        "no_null_states": "advisories with a NULL state",
        "explanation_completeness": "advisories with a missing or blank explanation",
        "fixed_has_version": "fixed advisories without a fixed version",
        "cve_format": "advisories whose CVE id is malformed",
        "stalled_cves": f"advisories non-final for more than {stall_days} days",
    }
    rows = []
    for name, text in messages.items():
        limit = standard_limit(name, stall_tolerance)
        v = F.col(name).cast("bigint")
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                (v < F.lit(limit)).alias("passed"),
                v.alias("violations"),
                F.concat(v.cast("string"), F.lit(" " + text)).alias("message"),
            )
        )
    return counts.select(*keys, F.inline(F.array(*rows)))


def check_columns(tables: dict[str, DataFrame], spec: list[tuple[str, str, str, list[str] | None]]) -> DataFrame:
    """Declared column tests over named tables.

    ``spec`` rows are ``(table, column, test, accepted)`` with test ``unique``,
    ``not_null`` or ``accepted_values``. ``unique`` counts values occurring more than once
    (each once) and, like ``accepted_values``, ignores NULLs. One aggregation per table.
    """
    results = []
    for table_name in sorted({s[0] for s in spec}):
        df = tables[table_name]

        def result(column: str, test: str, violations: Column, table_name: str = table_name) -> Column:
            return F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(test).alias("test"),
                violations.cast("bigint").alias("violations"),
            )

        counts = []
        for _, column, test, accepted in (s for s in spec if s[0] == table_name):
            value = F.col(column)
            if test == "not_null":
                counts.append(result(column, test, F.count_if(value.isNull())))
            elif test == "accepted_values":
                counts.append(result(column, test, F.count_if(value.isNotNull() & ~value.isin(*accepted))))
            elif test == "unique":
                repeated = df.where(value.isNotNull()).groupBy(column).count().where(F.col("count") > 1)
                results.append(repeated.agg(F.array(result(column, test, F.count(F.lit(1)))).alias("found")))
            else:
                raise ValueError(f"unknown column test {test}")
        if counts:
            results.append(df.agg(F.array(*counts).alias("found")))
    out = reduce(DataFrame.unionByName, results).select(F.inline("found"))
    return out.withColumn("passed", F.col("violations") == 0)


def check_coverage(obs: DataFrame, current: DataFrame) -> DataFrame:
    """Package-level observed advisories that have no published decision."""
    keys = (
        obs.where(F.col("package_name").isNotNull() & F.col("cve_id").isNotNull())
        .select("cve_id", "package_name")
        .distinct()
        .withColumn(KEY, F.concat(F.col("package_name"), F.lit(":"), F.col("cve_id")))
    )
    return keys.join(current.select(KEY), KEY, "left_anti").select(KEY, "cve_id", "package_name")


def check_duplicates(decisions: DataFrame) -> DataFrame:
    """Advisories with more than one decision, with their count."""
    return (
        decisions.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("decisions"))
        .where(F.col("decisions") > 1)
    )


def check_final_evidence(decisions: DataFrame) -> DataFrame:
    """Final decisions whose evidence shows no override, rejection or fix."""
    e = F.col("evidence")
    lacking = e.isNull() | (
        e.getField("csv_override").isNull()
        & ~F.coalesce(e.getField("is_rejected"), F.lit(False))
        & ~F.coalesce(e.getField("fix_available"), F.lit(False))
    )
    return decisions.where((F.col("state_type") == "final") & lacking).select(KEY, "state")


def stalled_advisories(history: DataFrame, as_of: Column, days: int = STALL_DAYS) -> DataFrame:
    """Current non-final versions opened more than ``days`` before ``as_of``."""
    cur = history.where(F.col("effective_to").isNull() & (F.col("state_type") == "non_final"))
    return cur.where(F.col("effective_from") < as_of - F.make_dt_interval(days=F.lit(days))).select(
        KEY, "state", "effective_from", whole_days_between(as_of, F.col("effective_from")).alias("days_stalled")
    )


DEFAULT_STALL_LIMITS = [("state", "pending_upstream", 90), ("state", "under_investigation", 30), ("severity", 7.0, 14)]


def stalled_by_limits(history: DataFrame, as_of: Column, limits=None) -> DataFrame:
    """Current non-final versions stalled beyond any applicable limit.

    ``limits`` rows are ``("state", name, days)`` or ``("severity", min_score, days)``; a
    severity limit applies to a non-final advisory whose evidence score is at least the
    minimum. The reported limit is the applicable one with the fewest days (state limits
    win ties). Age is compared strictly, in real days.
    """
    limits = limits or DEFAULT_STALL_LIMITS
    cur = history.where(F.col("effective_to").isNull() & (F.col("state_type") == "non_final")).withColumns(
        {"cvss_score": F.col("evidence.cvss_score"), "_age": real_days_between(as_of, F.col("effective_from"))}
    )
    candidates = []
    for kind, value, days in limits:
        if kind == "state":
            applies = F.col("state") == value
            tie = 0
        else:
            applies = F.col("cvss_score") >= F.lit(float(value))
            tie = 1
        candidates.append(F.when(applies, F.struct(F.lit(days).alias("days"), F.lit(tie).alias("tie"))))
    applicable = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    chosen = F.array_min(applicable)
    stalled = F.exists(applicable, lambda x: F.col("_age") > x.getField("days"))
    return cur.where(stalled).select(
        KEY,
        "state",
        "cvss_score",
        chosen.getField("days").cast("int").alias("limit_days"),
        F.floor(F.col("_age")).cast("int").alias("days_in_state"),
    )


def summarize_rejects(rejects: DataFrame, examples: int = 3, width: int = 500) -> DataFrame:
    """Failures per ``(source, reason)`` with up to ``examples`` records cut to ``width`` characters.

    Examples are the failing records with the smallest locators. Ranking with a
    ``row_number`` limit lets Spark keep only a few rows per group in each task before
    the shuffle, so a reason with millions of failures never gathers them in one place.
    """
    counts = rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    w = Window.partitionBy("source", "reason").orderBy("locator", "record")
    sample = (
        rejects.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= examples)
        .groupBy("source", "reason")
        .agg(F.array_sort(F.collect_list(F.struct("_rank", F.substring("record", 1, width).alias("r")))).alias("_ex"))
        .select("source", "reason", F.transform("_ex", lambda x: x.getField("r")).alias("examples"))
    )
    return counts.join(sample, ["source", "reason"], "left").select("source", "reason", "failures", "examples")


def staging_drops(landed_corpus: DataFrame, landed_osv: DataFrame) -> DataFrame:
    """Records dropped by staging: corpus rows with a malformed CVE id, OSV rows lacking CVE or package."""
    run = [c for c in ("asof_run",) if c in landed_corpus.columns]
    named = F.trim("package_name") != ""
    bad_cve = landed_corpus.where(named & F.col("cve_id").isNotNull() & ~is_valid_cve("cve_id")).select(
        *run,
        F.lit("corpus").alias("source"),
        F.lit("invalid cve id").alias("reason"),
        F.concat_ws("/", F.col("fetch_id").cast("string"), "package_name", "cve_id").alias("locator"),
        F.to_json(F.struct("package_name", "cve_id", F.col("raw_payload").alias("value"))).alias("record"),
    )
    osv_drop = landed_osv.where(F.col("cve_id").isNull() | F.col("package_name").isNull()).select(
        *run,
        F.lit("osv").alias("source"),
        F.lit("missing cve or package").alias("reason"),
        F.concat_ws("/", "osv_id", F.col("entry_pos").cast("string")).alias("locator"),
        F.to_json(F.struct("osv_id", "cve_id", "package_name", "ecosystem"), {"ignoreNullFields": "false"}).alias("record"),
    )
    return bad_cve.unionByName(osv_drop)


STATE_VALUES = ["fixed", "not_applicable", "wont_fix", "pending_upstream", "under_investigation", "unknown"]
STATE_TYPE_VALUES = ["final", "non_final"]
CONFIDENCE_VALUES = ["high", "medium", "low"]


def published_column_tests(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, list[str] | None]]:
    """The declared tests of the published tables: ids unique and present, enums accepted."""
    spec = []
    for name in tables:
        spec += [
            (name, "advisory_id", "unique", None),
            (name, "advisory_id", "not_null", None),
            (name, "cve_id", "not_null", None),
            (name, "state", "accepted_values", STATE_VALUES),
            (name, "state_type", "accepted_values", STATE_TYPE_VALUES),
            (name, "confidence", "accepted_values", CONFIDENCE_VALUES),
        ]
    return spec
