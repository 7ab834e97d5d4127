"""Ordering package versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnstate.functions.columns import col_or_name

# Where a stretch of other characters ends, and what sorts before even that ('~').
_END, _BEFORE_END = "\x02", "\x01"


def _number(digits: Column) -> Column:
    """Digits as text that sorts like their number: its length, then the digits."""
    significant = F.ltrim(digits, F.lit("0"))
    return F.concat(F.lpad(F.length(significant).cast("string"), 10, "0"), significant)


def _part(text: Column) -> Column:
    """A version's upstream or revision part as text that sorts in its place."""

    def piece(p: Column) -> Column:
        other = F.regexp_extract(p, r"^[^0-9]*", 0)
        # Letters sort before everything else but '~'.
        other = F.replace(F.regexp_replace(other, r"([^A-Za-z~])", r"{$1"), F.lit("~"), F.lit(_BEFORE_END))
        return F.concat(other, F.lit(_END), _number(F.regexp_extract(p, r"[0-9]*\z", 0)))

    pieces = F.regexp_extract_all(F.when(text == "", F.lit("0")).otherwise(text), F.lit(r"[^0-9]*[0-9]+|[^0-9]+"), F.lit(0))
    return F.concat(F.array_join(F.transform(pieces, piece), ""), F.lit(_END))


def debian_order(version) -> Column:
    """A text that sorts as Debian Policy orders versions; equal versions (1.0 and 1.00) give equal texts.

    Only digits before the first ``:`` are an epoch, and only ASCII letters count as letters.
    What follows the last ``-`` is the revision; none is the same as ``0``.
    """
    v = col_or_name(version)
    epoch = F.regexp_extract(v, r"^([0-9]+):", 1)
    rest = F.regexp_replace(v, r"^[0-9]+:", "")
    upstream = F.regexp_replace(rest, r"(?s)-[^-]*\z", "")
    revision = F.regexp_extract(rest, r"(?s)-([^-]*)\z", 1)
    return F.concat(_number(epoch), _part(upstream), _part(revision))
