"""Finding credentials in text, by form and by the entropy of their characters."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds told by their form, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a random string of some encoding uses, and the entropy that gives it away."""

    run: re.Pattern[str]
    window: int
    bits: float


#: Random hexadecimal of 24 characters has about 3.5 bits each, random base64 of 20 about 4.1.
CLASSES = (
    CharacterClass(re.compile(r"[0-9a-fA-F]{24,}"), 24, 3.2),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.7),
)

#: Pairs of letters that hardly occur within words of European languages, but do in most random strings.
ODD_PAIRS = (
    "q[a-tv-z]|[bfghjkmpvwxyz]q|j[b-df-hj-np-tv-xz]|v[bcdfghjmptwxz]|w[jvxz]|x[bdgjkmnrvxz]|[bcdfghjkmpstvwz]x|c[bfgjpvw]|y[jy]|[jpx]v|[fgmp]j|z[jr]"
)
LOWER = f"(?:(?!{ODD_PAIRS})[a-z])"
UPPER = f"(?:(?!{ODD_PAIRS.upper()})[A-Z])"
#: Words written together, such as getHttpStatus or PartOfSpeech.
CAMEL = f"{LOWER}*+(?:[A-Z]{{0,4}}(?:[A-Z]{LOWER}{{2,}}+|(?:As|At|By|Db|Do|Id|If|In|Is|It|Ms|My|No|Of|On|Or|Py|To|Up)(?![a-z])))*+[A-Z]{{0,5}}"
#: One part of a name or path. It is matched once and for all, so that long paths take linear time.
WORD = f"(?>(?:[A-Z]?[a-z]{{0,7}}|[A-Z]{{1,7}}|[0-9]{{1,8}}|{UPPER}++|{CAMEL})(?![A-Za-z0-9]))"

#: Random-looking strings that are no secrets: UUIDs, and names or paths made of words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    f"/?{WORD}(?:[-_/=+]++{WORD})*+",
)

SPANS = "array<struct<start int, end int, kind string>>"


def high_entropy_runs(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows of at least ``bits`` bits of entropy per character.

    Sliding the window by one changes two character counts, so the entropy is kept up to
    date from those counts alone.
    """
    weight = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    most = window * (log2(window) - bits)
    counts: dict[str, int] = {}
    total, runs = 0.0, []
    for end, char in enumerate(text, 1):
        if end > window:
            gone = text[end - window - 1]
            n = counts[gone]
            total += weight[n - 1] - weight[n]
            counts[gone] = n - 1
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n]
        counts[char] = n + 1
        if end >= window and total <= most + 1e-9:
            if runs and runs[-1][1] >= end - window:
                runs[-1] = (runs[-1][0], end)
            else:
                runs.append((end - window, end))
    return runs


def has_letters(text: str) -> bool:
    """Whether a string is more than a number or a ruler, as encoded random bytes are."""
    return any(c.isalpha() for c in text)


def _uncovered(start: int, end: int, spans: Sequence[tuple[int, int, str]], at: int) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that no span covers and that hold a window; ``spans`` are sorted and begin at ``at``."""
    least = min(kind.window for kind in CLASSES)
    while at < len(spans) and spans[at][0] < end:
        if spans[at][0] - start >= least:
            yield start, spans[at][0]
        start = max(start, spans[at][1])
        at += 1
    if end - start >= least:
        yield start, end


def find_secrets(text: str | None, allowed: Sequence[re.Pattern[str]] = ()) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then in the order of ``KINDS``.

    Values assigned to a credential's name (8 or more characters), access-key ids and long
    hexadecimal strings are told by form. What these leave of other candidate strings is
    searched for windows of high entropy, one character class at a time; strings that wholly
    match an allowed pattern are left out.
    """
    text = text or ""
    found = []
    folded = text.lower()
    if "passw" in folded or "secret" in folded or "token" in folded or "key" in folded:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    by_form = sorted(found)
    at = 0
    for candidate in CANDIDATE.finditer(text):
        while at < len(by_form) and by_form[at][1] <= candidate.start():
            at += 1
        for first, last in _uncovered(*candidate.span(), by_form, at):
            part = text[first:last]
            if not has_letters(part) or any(p.fullmatch(part) for p in allowed):
                continue
            runs = {
                (first + run.start() + a, first + run.start() + b)
                for kind in CLASSES
                for run in kind.run.finditer(part)
                for a, b in high_entropy_runs(run[0], kind.window, kind.bits)
            }
            end = -1
            for a, b in sorted(runs):
                if a > end:
                    found.append((a, b, "entropy"))
                elif b > end:
                    found[-1] = (found[-1][0], b, "entropy")
                end = max(end, b)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def with_secret_spans(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED, name: str = "secrets") -> DataFrame:
    """``docs`` with the places of secrets as ``array<struct<start, end, kind>>``.

    ``allowed`` holds regular expressions of strings that are no secrets however random they
    look. NULL and empty texts have none. Each row is scanned alone and whole.
    """
    patterns = list(allowed)

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [re.compile(p) for p in patterns]
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, compiled)] for t in texts])

    return docs.withColumn(name, scan(F.col(text)))
