"""Prioritized decision rules, folded into one conditional expression.

A rule is a predicate plus the decision it gives. A chain is sorted stably by priority
and the first rule whose predicate is true wins; a NULL predicate does not match. The
whole chain is a single ``CASE WHEN`` returning a struct, evaluated in one projection, so
deciding millions of advisories is a narrow, code-generated pass with no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

DECISION_FIELDS = ["state", "state_type", "confidence", "reason_code", "applied_rule", "decision_rule", "fixed_version"]
DECISION_TYPE = "struct<" + ",".join(f"{f}:string" for f in DECISION_FIELDS) + ">"


@dataclass(frozen=True)
class Rule:
    """One decision rule.

    ``confidence`` and ``fixed_version`` are the rule's outputs; a ``None`` confidence
    passes the input's ``confidence`` column through, a ``None`` version gives NULL.
    ``rule_id`` is the short id recorded as ``applied_rule``; ``label`` is the longer
    ``decision_rule`` text.
    """

    rule_id: str
    priority: int
    predicate: Column
    state: str
    state_type: str
    reason_code: str
    confidence: Column | str | None = None
    fixed_version: Column | None = None
    label: str | None = None

    def decision(self) -> Column:
        conf = self.confidence
        if conf is None:
            conf = F.col("confidence")
        elif isinstance(conf, str):
            conf = F.lit(conf)
        version = self.fixed_version if self.fixed_version is not None else F.lit(None).cast("string")
        return F.struct(
            F.lit(self.state).alias("state"),
            F.lit(self.state_type).alias("state_type"),
            conf.cast("string").alias("confidence"),
            F.lit(self.reason_code).alias("reason_code"),
            F.lit(self.rule_id).alias("applied_rule"),
            F.lit(self.label or self.rule_id).alias("decision_rule"),
            version.cast("string").alias("fixed_version"),
        )


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _has_version(c: str = "fixed_version") -> Column:
    return F.col(c).isNotNull()


def decision_rules() -> list[Rule]:
    """The chain that publishes current advisories.

    Confidence comes from the signals (so the fallback rule can be any level), and the
    published version is the fix version whenever a fix with a version exists, under any
    rule; an empty version counts as a version.
    """
    version = F.when(_true(F.col("fix_available")) & _has_version(), F.col("fixed_version"))
    return [
        Rule("R0", 0, F.col("override_status") == "not_applicable", "not_applicable", "final", "CSV_OVERRIDE",
             fixed_version=version, label="R0:csv_override"),
        Rule("R1", 1, F.col("is_rejected"), "not_applicable", "final", "NVD_REJECTED",
             fixed_version=version, label="R1:nvd_rejected"),
        Rule("R2", 2, F.col("fix_available") & _has_version(), "fixed", "final", "UPSTREAM_FIX",
             fixed_version=version, label="R2:upstream_fix"),
        Rule("R5", 5, ~F.col("has_signal"), "under_investigation", "non_final", "NEW_CVE",
             fixed_version=version, label="R5:under_investigation"),
        Rule("R6", 6, F.lit(True), "pending_upstream", "non_final", "AWAITING_FIX",
             fixed_version=version, label="R6:pending_upstream"),
    ]


def library_rules() -> list[Rule]:
    """The five library rules with their own outputs.

    Each rule sets its own confidence; overrides and rejections give no version, and an
    empty version does not count as a fix.
    """
    return [
        Rule("R0", 0, F.col("override_status") == "not_applicable", "not_applicable", "final", "CSV_OVERRIDE", "high",
             label="R0:csv_override"),
        Rule("R1", 1, F.col("is_rejected"), "not_applicable", "final", "NVD_REJECTED", "high",
             label="R1:nvd_rejected"),
        Rule("R2", 2, F.col("fix_available") & _has_version() & (F.col("fixed_version") != ""), "fixed", "final",
             "UPSTREAM_FIX", "high", fixed_version=F.col("fixed_version"), label="R2:upstream_fix"),
        Rule("R5", 5, ~_true(F.col("has_signal")), "under_investigation", "non_final", "NEW_CVE", "low",
             label="R5:under_investigation"),
        Rule("R6", 6, F.lit(True), "pending_upstream", "non_final", "AWAITING_FIX", "medium",
             label="R6:pending_upstream"),
    ]


def distro_rules() -> list[Rule]:
    """Two rules on the advisory's current distribution statement (``distro_status``)."""
    return [
        Rule("R3", 3, F.col("distro_status") == "not_affected", "not_applicable", "final", "DISTRO_NOT_AFFECTED",
             "high", label="R3:distro_not_affected"),
        Rule("R4", 4, F.col("distro_status") == "wont_fix", "wont_fix", "final", "DISTRO_WONT_FIX", "high",
             label="R4:distro_wont_fix"),
    ]


def sort_rules(rules: list[Rule]) -> list[Rule]:
    """Stable sort by priority: rules of equal priority keep their given order."""
    return sorted(rules, key=lambda r: r.priority)


def error_decision() -> Column:
    """The decision given to a row that no rule matched, when failures are tolerated."""
    return F.struct(
        F.lit("unknown").alias("state"),
        F.lit("non_final").alias("state_type"),
        F.lit("low").alias("confidence"),
        F.lit("ERROR").alias("reason_code"),
        F.lit(None).cast("string").alias("applied_rule"),
        F.lit(None).cast("string").alias("decision_rule"),
        F.lit(None).cast("string").alias("fixed_version"),
    )


def _usable(df: DataFrame, rule: Rule) -> bool:
    """Whether a rule's expressions resolve against ``df`` (checked on the plan, not the data)."""
    try:
        df.select(rule.predicate, rule.decision()).schema
        return True
    except AnalysisException:
        return False


def apply_rules(df: DataFrame, rules: list[Rule] | None = None, fallback: bool = False, out: str = "decision") -> DataFrame:
    """Add the winning rule's decision as struct column ``out``.

    Without ``fallback`` a row that no rule matches fails the job. With ``fallback`` a rule
    whose expressions cannot be resolved (for example a missing column) is skipped, and an
    unmatched row gets the 'unknown' / 'ERROR' decision. Expressions that fail on a row,
    such as a cast of text that is no number, are then NULL, and a NULL predicate does not
    match.
    """
    with _null_on_error(df) if fallback else nullcontext():
        return _apply_rules(df, rules, fallback, out)


@contextmanager
def _null_on_error(df: DataFrame) -> Iterator[None]:
    """Expressions resolved inside give NULL where they would fail; Spark fixes this as it resolves them."""
    conf, name = df.sparkSession.conf, "spark.sql.ansi.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        yield
    finally:
        conf.set(name, before)


def _apply_rules(df: DataFrame, rules: list[Rule] | None, fallback: bool, out: str) -> DataFrame:
    chain = sort_rules(library_rules() if rules is None else rules)
    if fallback:
        chain = [r for r in chain if _usable(df, r)]
    expr = None
    for rule in chain:
        cond = _true(rule.predicate)
        expr = F.when(cond, rule.decision()) if expr is None else expr.when(cond, rule.decision())
    if fallback:
        default = error_decision()
    else:
        default = F.raise_error(F.concat(F.lit("no decision rule matched advisory "), F.col("advisory_id"))).cast(
            DECISION_TYPE
        )
    expr = default if expr is None else expr.otherwise(default)
    return df.withColumn(out, expr)


def trace_rules(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Evaluate every rule on every row without stopping.

    One row per (input row, rule): ``rule_id``, ``priority``, ``matched``, ``result_state``
    (the rule's state when matched), ``is_winner`` (the first match by priority) and
    ``rules_evaluated`` (the chain length).
    """
    chain = sort_rules(rules if rules else library_rules())
    entries = []
    for i, rule in enumerate(chain):
        entries.append(
            F.struct(
                F.lit(i).alias("idx"),
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.priority).alias("priority"),
                _true(rule.predicate).alias("matched"),
                F.lit(rule.state).alias("rule_state"),
            )
        )
    traced = df.withColumn("_trace", F.array(*entries))
    first_match = F.get(F.filter("_trace", lambda t: t.getField("matched")), 0).getField("idx")
    return (
        traced.withColumn("_winner", first_match)
        .select("*", F.inline("_trace"))
        .withColumn("result_state", F.when(F.col("matched"), F.col("rule_state")))
        .withColumn("is_winner", F.coalesce(F.col("idx") == F.col("_winner"), F.lit(False)))
        .withColumn("rules_evaluated", F.lit(len(chain)))
        .drop("_trace", "_winner", "idx", "rule_state")
    )


def flatten_decision(df: DataFrame, col: str = "decision") -> DataFrame:
    """Replace the decision struct by its fields; the rule's version replaces the input's."""
    fields = [F.col(f"{col}.{f}").alias(f) for f in DECISION_FIELDS]
    keep = [c for c in df.columns if c != col and c not in DECISION_FIELDS]
    return df.select(*keep, *fields)


def compare_chains(df: DataFrame, baseline: list[Rule], proposed: list[Rule]) -> DataFrame:
    """Cross-tabulate two rule chains on the same rows: advisories per (states, rules) combination."""
    both = apply_rules(apply_rules(df, baseline, out="_base"), proposed, out="_prop")
    return both.groupBy(
        F.col("_base.state").alias("baseline_state"),
        F.col("_prop.state").alias("proposed_state"),
        F.col("_base.applied_rule").alias("baseline_rule"),
        F.col("_prop.applied_rule").alias("proposed_rule"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("advisories"))
