"""Explanations rendered from reason-code templates filled with evidence values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from vulnstate.schemas import DEFAULT_TEAM

# Library explanation templates by reason code; "{team}" is the analyst team's name and
# the other placeholders are filled from the decision and its evidence.
LIBRARY_TEMPLATES = {
    "CSV_OVERRIDE": "Marked as not applicable by {team}. Reason: {csv_reason}. Updated: {csv_updated_at}.",
    "NVD_REJECTED": "This CVE has been rejected by the National Vulnerability Database.",
    "UPSTREAM_FIX": "Fixed in version {fixed_version}. Fix available from upstream.",
    "NEW_CVE": "Recently published CVE under analysis. Awaiting upstream signals.",
    "AWAITING_FIX": "No fix currently available upstream. Sources consulted: {sources_list}.",
    "DISTRO_NOT_AFFECTED": "The {distro} package does not have this flaw. Its maintainers note: {distro_notes}.",
    "DISTRO_WONT_FIX": "The maintainers of the {distro} package do not plan a fix. They note: {distro_notes}.",
    "ERROR": "No decision rule matched this advisory.",
    "DEFAULT": "Status determined by enrichment pipeline.",
}

# Placeholders whose evidence column has another name.
EVIDENCE_COLUMNS = {"csv_reason": "override_reason", "csv_override": "override_status"}

_PLACEHOLDER = re.compile(r"\{([a-zA-Z_][a-zA-Z0-9_]*)\}")


def placeholder_values(df: DataFrame, team: str) -> dict[str, Column]:
    """The text of every placeholder that a template may name for the rows of ``df``.

    Any column can be named; NULL reads 'unknown'. Lists are joined by commas, and nested
    values are given as JSON. ``csv_updated_at`` is a date, and ``sources_list`` reads 'none'
    if no source contributed.
    """

    def text(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StringType):
            return F.array_join(column, ", ")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return F.to_json(column) if nested else column.cast("string")

    unknown = F.lit("unknown")
    values = {field.name: F.coalesce(text(field), unknown) for field in df.schema}
    for name, column in EVIDENCE_COLUMNS.items():
        values[name] = values.get(column, unknown)
    updated = F.date_format("csv_updated_at", "yyyy-MM-dd") if "csv_updated_at" in df.columns else F.lit(None)
    values["csv_updated_at"] = F.coalesce(updated, F.lit("unknown date"))
    sources = values.get("contributing_sources", F.lit(""))
    values["sources_list"] = F.when(sources.isin("", "unknown"), F.lit("none")).otherwise(sources)
    values["team"] = F.lit(team)
    return values


def fallback_sentence(df: DataFrame) -> Column:
    """What is said where a template names something that the rows don't have."""
    state = F.coalesce(F.col("state"), F.lit("unknown")) if "state" in df.columns else F.lit("unknown")
    return F.concat(F.lit("State "), state, F.lit(" by reason code "), F.col("reason_code"), F.lit("."))


def template_expr(template: str, values: dict[str, Column], fallback: Column) -> Column:
    """A ``concat`` of the template's text and placeholder values; unknown names give the fallback."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        name = m.group(1)
        if name not in values:
            return fallback
        parts.append(values[name])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_explanations(decided: DataFrame, templates: dict[str, str] | None = None, team: str | None = None) -> DataFrame:
    """Add ``explanation`` rendered from the template of each row's ``reason_code``.

    Custom ``templates`` replace the whole set. A code without a template uses
    ``DEFAULT``, or the empty text when there is none. The result is trimmed. Each
    template becomes one branch of a single conditional expression.
    """
    templates = templates or LIBRARY_TEMPLATES
    values = placeholder_values(decided, team or DEFAULT_TEAM)
    fallback = fallback_sentence(decided)
    expr = None
    for code, template in templates.items():
        if code == "DEFAULT":
            continue
        branch = template_expr(template, values, fallback)
        cond = F.col("reason_code") == code
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    default = template_expr(templates["DEFAULT"], values, fallback) if "DEFAULT" in templates else F.lit("")
    expr = default if expr is None else expr.otherwise(default)
    return decided.withColumn("explanation", F.trim(expr))


def explanation_context(rendered: DataFrame) -> DataFrame:
    """The explanation with reason, confidence and applied rule (default 'unknown'), and sources."""
    sources = F.coalesce(F.col("contributing_sources"), F.array().cast("array<string>"))
    return rendered.select(
        "advisory_id",
        "explanation",
        "reason_code",
        F.coalesce(F.col("confidence"), F.lit("unknown")).alias("confidence"),
        F.coalesce(F.col("applied_rule"), F.lit("unknown")).alias("applied_rule"),
        F.coalesce(F.col("source_count"), F.lit(0)).cast("bigint").alias("source_count"),
        F.array_sort(sources).alias("contributing_sources"),
    )
