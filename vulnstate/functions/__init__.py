"""Reusable column expressions."""

from vulnstate.functions.columns import (
    CVE_PATTERN,
    blank_to_null,
    first_element,
    is_valid_cve,
    non_empty_array,
    observation_key,
    parse_iso_timestamp,
    real_days_between,
    short_md5,
    strip_ws,
    whole_days_between,
)

__all__ = [
    "CVE_PATTERN",
    "blank_to_null",
    "first_element",
    "is_valid_cve",
    "non_empty_array",
    "observation_key",
    "parse_iso_timestamp",
    "real_days_between",
    "short_md5",
    "strip_ws",
    "whole_days_between",
]
