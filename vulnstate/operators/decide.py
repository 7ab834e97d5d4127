"""Deciding each advisory's state and publishing it with an explanation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.operators.rules import apply_rules, decision_rules
from vulnstate.schemas import CURRENT_COLUMNS, CURRENT_EXPLANATIONS, DEFAULT_EXPLANATION, DEFAULT_TEAM

_PLACEHOLDER = re.compile(r"\{([a-zA-Z_][a-zA-Z0-9_]*)\}")


def render_template(template: str, values: dict[str, Column], missing: Column | None = None) -> Column:
    """A ``concat`` expression filling ``{name}`` placeholders of ``template`` from ``values``.

    A placeholder with no entry in ``values`` gives ``missing`` (or fails when that is None).
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        name = m.group(1)
        if name in values:
            parts.append(values[name])
        elif missing is not None:
            return missing
        else:
            raise KeyError(f"template placeholder {{{name}}} has no value")
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def decide(inputs: DataFrame, runs: DataFrame | None = None, rules=None) -> DataFrame:
    """Decide every advisory of every run in ``runs`` with the publishing rule chain.

    Inputs that name their runs in ``landed_for`` need no ``runs``; they are decided once for
    all of them, without a time and a run id.

    Output columns are those of a published advisory except ``explanation``. The evidence
    struct is the same for every rule; ``dissenting_sources`` is ``['osv']`` when the
    override rule fires while a fix is flagged, else empty.
    """
    decided = apply_rules(inputs, rules or decision_rules())
    d = F.col("decision")
    evidence = F.struct(
        F.col("override_status").alias("csv_override"),
        F.col("override_reason").alias("csv_reason"),
        F.col("is_rejected").alias("is_rejected"),
        F.col("fix_available").alias("fix_available"),
        F.col("fixed_version").alias("fixed_version"),
        F.col("cvss_score").alias("cvss_score"),
        F.col("source_count").cast("bigint").alias("source_count"),
    )
    empty = F.array().cast("array<string>")
    dissent = F.when(
        (d.getField("reason_code") == "CSV_OVERRIDE") & F.coalesce(F.col("fix_available"), F.lit(False)),
        F.array(F.lit("osv")),
    ).otherwise(empty)
    if runs is None:
        of_run, stamp = "landed_for", []
    else:
        decided = decided.join(F.broadcast(runs.select("asof_run", "run_id", "run_ts")), "asof_run")
        of_run, stamp = "asof_run", [F.col("run_ts").alias("decided_at"), "run_id"]
    return decided.select(
        of_run,
        "advisory_id",
        "cve_id",
        "package_name",
        d.getField("state").alias("state"),
        d.getField("state_type").alias("state_type"),
        d.getField("fixed_version").alias("fixed_version"),
        d.getField("confidence").alias("confidence"),
        d.getField("reason_code").alias("reason_code"),
        evidence.alias("evidence"),
        d.getField("decision_rule").alias("decision_rule"),
        "contributing_sources",
        dissent.alias("dissenting_sources"),
        F.col("staleness_score").cast("double").alias("staleness_score"),
        *stamp,
    )


def current_explanation(team: str = DEFAULT_TEAM) -> Column:
    """The published sentence for a decision, chosen by reason code.

    A missing override reason reads 'Internal policy' and a missing version 'unknown'.
    """
    values = {
        "team": F.lit(team),
        "reason": F.coalesce(F.col("evidence.csv_reason"), F.lit("Internal policy")),
        "version": F.coalesce(F.col("evidence.fixed_version"), F.lit("unknown")),
    }
    expr = None
    for code, template in CURRENT_EXPLANATIONS.items():
        sentence = render_template(template, values)
        cond = F.col("reason_code") == code
        expr = F.when(cond, sentence) if expr is None else expr.when(cond, sentence)
    return expr.otherwise(F.lit(DEFAULT_EXPLANATION))


def current_advisories(decisions: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Published advisories: decisions plus their explanation, in published column order."""
    explained = decisions.withColumn("explanation", current_explanation(team))
    return explained.select(*[c for c in ("asof_run", "landed_for", *CURRENT_COLUMNS) if c in explained.columns])
