"""Decision rules kept as data: versioned rows with a condition and a template in text."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnstate.operators.explain import LIBRARY_TEMPLATES, fallback_sentence, placeholder_values, template_expr
from vulnstate.operators.rules import Rule, apply_rules, flatten_decision
from vulnstate.schemas import DEFAULT_TEAM, FINAL_STATES

REGISTRY_TYPE = (
    "rule_id string, version int, effective_from timestamp, priority int, condition string, state string, "
    "reason_code string, template string"
)


class RuleVersion(NamedTuple):
    """One version of a rule. ``condition`` is a Spark SQL expression over the decision inputs."""

    rule_id: str
    version: int
    effective_from: dt.datetime
    priority: int
    condition: str | None
    state: str
    reason_code: str
    template: str


def _since(month: int) -> dt.datetime:
    return dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc)


def _library(rule_id: str, priority: int, condition: str, state: str, reason_code: str) -> RuleVersion:
    return RuleVersion(rule_id, 1, _since(1), priority, condition, state, reason_code, LIBRARY_TEMPLATES[reason_code])


DEFAULT_REGISTRY = (
    _library("R0", 0, "override_status = 'not_applicable'", "not_applicable", "CSV_OVERRIDE"),
    _library("R1", 1, "is_rejected", "not_applicable", "NVD_REJECTED"),
    _library("R2", 2, "fix_available AND fixed_version != ''", "fixed", "UPSTREAM_FIX"),
    _library("R5", 5, "has_signal IS NOT TRUE", "under_investigation", "NEW_CVE"),
    _library("R6", 6, "true", "pending_upstream", "AWAITING_FIX"),
    RuleVersion(
        "R7", 1, _since(3), 4, "nvd_rejection_status = 'disputed'", "under_investigation", "NVD_DISPUTED",
        "This CVE is disputed.",
    ),
    RuleVersion(
        "R7", 2, _since(5), 4, "nvd_rejection_status = 'disputed'", "under_investigation", "NVD_DISPUTED",
        "{cve_id} is disputed for {package_name}. Override: {override_status}.",
    ),
)


def default_registry(spark: SparkSession) -> DataFrame:
    """The library rules, and a rule for disputed CVEs that came later and was reworded once."""
    return spark.createDataFrame(list(DEFAULT_REGISTRY), REGISTRY_TYPE)


def rules_in_force(registry: DataFrame, at: Column) -> list[RuleVersion]:
    """The newest version of each rule that took effect by ``at``, by priority, then id.

    Only these few rows reach the driver, which makes one expression of them.
    """
    newest = Window.partitionBy("rule_id").orderBy(F.col("effective_from").desc(), F.col("version").desc())
    in_force = registry.where(F.col("effective_from") <= at).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    rows = in_force.select(*RuleVersion._fields).collect()
    return sorted((RuleVersion(*row) for row in rows), key=lambda r: (r.priority, r.rule_id))


def _as_rule(version: RuleVersion) -> Rule | None:
    """The rule as expressions that pass the inputs' confidence and fix on; None if it cannot be read."""
    try:
        condition = F.expr(version.condition or "NULL").cast("boolean")
    except ParseException:
        return None
    state_type = "final" if version.state in FINAL_STATES else "non_final"
    return Rule(
        version.rule_id, version.priority, condition, version.state, state_type, version.reason_code,
        fixed_version=F.col("fixed_version"),
    )


def decide_by_registry(inputs: DataFrame, in_force: list[RuleVersion], team: str = DEFAULT_TEAM) -> DataFrame:
    """Decide and explain each advisory by the first rule that matches, and name its version.

    A condition that is NULL, fails on a row or cannot be read does not match. Rows without
    a match get the error decision. Templates may name any column of ``inputs``.
    """
    chain = [rule for rule in map(_as_rule, in_force) if rule]
    decided = flatten_decision(apply_rules(inputs, chain, fallback=True))
    values, fallback = placeholder_values(decided, team), fallback_sentence(decided)
    version, explanation = F.lit(None).cast("int"), template_expr(LIBRARY_TEMPLATES["ERROR"], values, fallback)
    for rule in in_force:
        applied = F.col("applied_rule") == rule.rule_id
        version = F.when(applied, F.lit(rule.version)).otherwise(version)
        explanation = F.when(applied, template_expr(rule.template, values, fallback)).otherwise(explanation)
    return decided.select(
        "advisory_id",
        "state",
        "reason_code",
        "applied_rule",
        version.cast("int").alias("rule_version"),
        F.trim(explanation).alias("explanation"),
    )
