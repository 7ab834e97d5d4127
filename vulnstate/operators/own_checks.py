"""Data-quality checks of a deployment's own, kept as data and run with the standard ones."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnstate.operators.quality import standard_limit, standard_violations

CHECKS_TYPE = "check_name string, violation string, tolerated double"

# A valid version under Semantic Versioning 2.0.0.
SEMVER_PATTERN = (
    r"\A(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)"
    r"(-(0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)(\.(0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*))*)?"
    r"(\+[0-9A-Za-z-]+(\.[0-9A-Za-z-]+)*)?\z"
)


class OwnCheck(NamedTuple):
    """A check that fails when too many current versions violate it.

    ``violation`` is a Spark SQL condition over the columns of the history view; where it is
    NULL, the row is fine. ``tolerated`` is the share of rows that may violate the check.
    """

    check_name: str
    violation: str
    tolerated: float | None = 0.0


DEFAULT_CHECKS = (
    OwnCheck(
        "fixed_version_semver",
        f"state = 'fixed' AND trim(fixed_version) != '' AND NOT trim(fixed_version) RLIKE r'{SEMVER_PATTERN}'",
    ),
    OwnCheck("low_confidence", "confidence = 'low'", 0.5),
)


def default_checks(spark: SparkSession) -> DataFrame:
    """Fixed versions should be semantic ones, and at most half of the advisories of low confidence."""
    return spark.createDataFrame(list(DEFAULT_CHECKS), CHECKS_TYPE)


def usable_checks(checks: DataFrame, versions: DataFrame) -> list[OwnCheck]:
    """The rows of ``checks``, refused as a whole if one of them cannot run.

    That is so for a missing or repeated name, the name of a standard check, a condition that
    names an unknown column, is none or aggregates, and a share outside 0 to 1. Only the few
    rows of ``checks`` reach the driver; ``versions`` is not read.
    """
    rows = [OwnCheck(*row) for row in checks.select(*OwnCheck._fields).collect()]
    taken = set(standard_violations(F.current_timestamp()))
    for check in rows:
        if not check.check_name or check.check_name in taken:
            raise ValueError(f"check name {check.check_name!r} is missing or already taken")
        taken.add(check.check_name)
        try:
            versions.where(F.expr(check.violation or ""))
        except (AnalysisException, ParseException) as e:
            raise ValueError(f"check {check.check_name!r} cannot run: {e}") from e
        if not 0 <= (check.tolerated or 0.0) <= 1:
            raise ValueError(f"check {check.check_name!r} tolerates a share outside 0 to 1")
    return rows


def run_checks(current: DataFrame, as_of: Column, own: list[OwnCheck]) -> DataFrame:
    """The standard checks and ``own`` over the current versions, counted in one aggregation.

    Rows: ``check_name, passed, violations, checked``. An own check passes when its violations
    are at most its share of the checked rows, so always on an empty history.
    """
    checked = F.col("checked")
    standard = standard_violations(as_of)
    counts = [count.alias(f"standard_{i}") for i, count in enumerate(standard.values())]
    counts += [F.count_if(F.expr(check.violation)).alias(f"own_{i}") for i, check in enumerate(own)]
    results = [(name, f"standard_{i}", F.col(f"standard_{i}") < standard_limit(name)) for i, name in enumerate(standard)]
    for i, check in enumerate(own):
        # As a decimal the share is the one written down: 0.29 of 100 rows are 29.
        share = F.lit(Decimal(repr(float(check.tolerated or 0.0)))).cast("decimal(18,17)")
        results.append((check.check_name, f"own_{i}", F.col(f"own_{i}") <= share * checked.cast("decimal(20,0)")))
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            passed.alias("passed"),
            F.col(violations).cast("bigint").alias("violations"),
            checked.alias("checked"),
        )
        for name, violations, passed in results
    ]
    return current.agg(F.count(F.lit(1)).alias("checked"), *counts).select(F.inline(F.array(*rows)))
