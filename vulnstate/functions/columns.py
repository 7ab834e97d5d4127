"""Column expressions shared by the feed readers, the decision rules and the checks.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed CVE id: the whole text, case-sensitive, no trailing newline.
CVE_PATTERN = r"\ACVE-[0-9]{4}-[0-9]{4,}\z"

# ISO-8601 date-time as the feeds write it, with an optional fraction and zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

MICROS_PER_DAY = 86_400_000_000


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_or_name(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-space text; the text itself otherwise."""
    c = col_or_name(c)
    return F.when(F.trim(c) != "", c)


def is_valid_cve(c) -> Column:
    return col_or_name(c).rlike(CVE_PATTERN)


def observation_key(*parts) -> Column:
    """The identifying parts of an observation joined by ':'."""
    return F.concat_ws(":", *[col_or_name(p) for p in parts])


def short_md5(*parts) -> Column:
    """First 16 hex digits of MD5 over the parts joined by ':' (UTF-8)."""
    return F.substring(F.md5(observation_key(*parts)), 1, 16)


def parse_iso_timestamp(c) -> Column:
    """Parse an ISO-8601 text as a UTC instant; NULL when it is not a valid one.

    Text without a zone is read as UTC whatever the session time zone is. The
    pattern guard rejects forms that Spark's cast would accept but ISO does not,
    such as a bare year.
    """
    c = col_or_name(c)
    zoned = F.when(c.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def whole_days_between(later, earlier) -> Column:
    """Whole days (floor) from ``earlier`` to ``later``, independent of time zone."""
    diff = F.unix_micros(col_or_name(later)) - F.unix_micros(col_or_name(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def real_days_between(later, earlier) -> Column:
    diff = F.unix_micros(col_or_name(later)) - F.unix_micros(col_or_name(earlier))
    return diff / F.lit(float(MICROS_PER_DAY))


def first_element(arr) -> Column:
    """First element of an array, NULL for a NULL or empty array (ANSI-safe)."""
    return F.get(col_or_name(arr), 0)


def non_empty_array(arr) -> Column:
    arr = col_or_name(arr)
    return F.when(F.size(arr) > 0, arr)
