"""Removing passages that an earlier document already holds, by aligning documents line by line."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.columns import let
from vulnstate.llm.staging import stage

LINES = "did long, version long, lines array<long>, words array<int>, places array<int>, keys array<long>, total int"
#: Stands for a missing doc_id, which sorts before all others.
NO_ID = -(1 << 63)


def line_profile(text: str | None, min_words: int) -> tuple[list[int], list[int], list[int], list[int], int]:
    """Hash, word count and place of each line with a word, the passage keys, and the number of lines.

    A passage key hashes the shortest run of lines from one line on that has ``min_words``
    words. Any common passage of that many words has such a run in common, and runs that
    long are rare, so equal keys find overlapping documents. White space does not count.
    """
    lines, words, places, keys = [], [], [], []
    for place, line in enumerate((text or "").split("\n")):
        tokens = line.encode("utf-8", "surrogatepass").split()
        if tokens:
            lines.append(xxhash.xxh64_intdigest(b" ".join(tokens)) - (1 << 63))
            words.append(len(tokens))
            places.append(place)
    total = end = 0
    packed = np.asarray(lines, dtype="<i8").tobytes()
    for start in range(len(lines)):
        while total < min_words and end < len(lines):
            total += words[end]
            end += 1
        if total < min_words:
            break
        keys.append(xxhash.xxh64_intdigest(packed[8 * start : 8 * end]) - (1 << 63))
        total -= words[start]
    return lines, words, places, keys, place + 1


def patience_matches(later: Sequence[int], earlier: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned ``(index in later, index in earlier)`` pairs of a patience diff, in order.

    Lines held once by both sides are anchors; the longest run of anchors that rises on
    both sides is kept and grown over equal neighbours. Where no line is unique, equal
    lines are told apart by how often they came before.
    """
    once_later, once_earlier = Counter(later), Counter(earlier)
    where = {h: j for j, h in enumerate(earlier) if once_earlier[h] == 1}
    anchors = [(i, where[h]) for i, h in enumerate(later) if once_later[h] == 1 and h in where]
    if not anchors:
        nth: Counter = Counter()
        numbered = {}
        for j, h in enumerate(earlier):
            numbered[h, nth[h]] = j
            nth[h] += 1
        nth = Counter()
        for i, h in enumerate(later):
            if (h, nth[h]) in numbered:
                anchors.append((i, numbered[h, nth[h]]))
            nth[h] += 1
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(anchors)
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(tails, j)
        before[k] = ends[pile - 1] if pile else -1
        tails[pile : pile + 1] = [j]
        ends[pile : pile + 1] = [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(anchors[k])
        k = before[k]
    chain.reverse()
    matches: list[tuple[int, int]] = []
    for n, (i, j) in enumerate(chain):
        low_i, low_j = matches[-1] if matches else (-1, -1)
        if i <= low_i or j <= low_j:
            continue
        grown = []
        a, b = i - 1, j - 1
        while a > low_i and b > low_j and later[a] == earlier[b]:
            grown.append((a, b))
            a, b = a - 1, b - 1
        matches += [*reversed(grown), (i, j)]
        next_i, next_j = chain[n + 1] if n + 1 < len(chain) else (len(later), len(earlier))
        a, b = i + 1, j + 1
        while a < next_i and b < next_j and later[a] == earlier[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
    return matches


def _passages(lines: Sequence[int], words: Sequence[int], min_words: int) -> Iterator[tuple[int, int]]:
    """The shortest run ``(start, end)`` of at least ``min_words`` words from each line on, where there is one.

    A line without words ends all runs.
    """
    total = end = 0
    for start in range(len(lines)):
        if end <= start:
            total, end = 0, start
        while total < min_words and end < len(lines) and words[end]:
            total += words[end]
            end += 1
        if total >= min_words:
            yield start, end
        if end > start:
            total -= words[start]


def common_blocks(later: Sequence[int], words: Sequence[int], earlier: Sequence[int], min_words: int) -> list[tuple[int, int]]:
    """Runs ``(start, end)`` of lines of ``later`` that ``earlier`` holds, of at least ``min_words`` words.

    What the alignment leaves is searched once more for passages of ``earlier``, wherever they
    stand there, so that passages in another order and passages repeated inside the later
    document are found too.
    """
    held = set(earlier)
    rest = [i for i, line in enumerate(later) if line in held]
    runs: list[list[int]] = []
    before = (-2, -2)
    for i, j in patience_matches([later[i] for i in rest], earlier):
        if (rest[i] - 1, j - 1) != before:
            runs.append([rest[i], rest[i]])
        runs[-1][1] += 1
        before = (rest[i], j)
    found = [(a, b) for a, b in runs if sum(words[a:b]) >= min_words]

    free = list(words)
    for a, b in found:
        free[a:b] = [0] * (b - a)
    size = dict(zip(later, words, strict=True))
    where: dict[tuple[int, ...], int] = {}
    for a, b in _passages(earlier, [size.get(line, 0) for line in earlier], min_words):
        where.setdefault(tuple(earlier[a:b]), a)
    end = 0
    for a, b in _passages(later, free, min_words) if where else ():
        if a >= end and (j := where.get(tuple(later[a:b]))) is not None:
            end = b
            while end < len(later) and free[end] and j + end - a < len(earlier) and later[end] == earlier[j + end - a]:
                end += 1
            found.append((a, end))
    return sorted(found)


def kept_ranges(cuts: list, total: int) -> list[dict[str, int]]:
    """The lines between the cuts, as ranges of 1-based first line and number of lines."""
    kept, at = [], 0
    for cut in cuts:
        if cut["start"] > at:
            kept.append({"first": at + 1, "count": cut["start"] - at})
        at = max(at, cut["end"])
    return [*kept, {"first": at + 1, "count": total - at}] if total > at else kept


def unrepeated_lines(docs: DataFrame, text: str = "text", min_words: int = 30) -> DataFrame:
    """``(did, version, kept, removed)`` for documents of which an earlier one holds a passage.

    ``did`` is the doc_id, ``version`` a hash of the text, ``kept`` the ranges of lines that
    remain and ``removed`` the number of lines that don't.

    Every passage key names the first document that holds it, found with one minimum per
    key that is combined before the shuffle. A document is then aligned with the first
    holders of its passages alone: candidates grow with the lines, however many documents
    share one, and what is removed always remains in its first holder.
    """

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [line_profile(t, min_words) for t in batch["text"]]
            out = pd.DataFrame(parts, columns=["lines", "words", "places", "keys", "total"])
            yield pd.concat([batch[["did", "version"]], out], axis=1)

    named = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("did"), F.xxhash64(text).alias("version"), F.col(text).alias("text")
    )
    lined = stage(named.mapInPandas(profiles, LINES), "document-lines")
    keyed = lined.select("did", "version", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("did").alias("holder"), F.max("did").alias("_last")).where("holder < _last")
    pairs = keyed.join(shared.select("key", "holder"), "key").where("holder < did").select("did", "version", "holder").distinct()
    holders = lined.select(F.col("did").alias("holder"), F.col("lines").alias("earlier"))
    sides = pairs.join(holders, "holder").join(lined.select("did", "version", "lines", "words", "places", "total"), ["did", "version"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = []
            for later, words, places, earlier in zip(batch["lines"], batch["words"], batch["places"], batch["earlier"], strict=True):
                blocks = common_blocks(later.tolist(), words.tolist(), earlier.tolist(), min_words)
                cuts.append([{"start": int(places[a]), "end": int(places[b - 1]) + 1} for a, b in blocks])
            yield batch[["did", "version", "total"]].assign(cuts=cuts)

    columns = sides.select("did", "version", "total", "lines", "words", "places", "earlier")
    aligned = columns.mapInPandas(align, "did long, version long, total int, cuts array<struct<start int, end int>>")
    united = aligned.where(F.size("cuts") > 0).groupBy("did", "version", "total").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cuts")))).alias("cuts")
    )

    @F.pandas_udf("array<struct<first int, count int>>")
    def between(cuts: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([kept_ranges(c, int(n)) for c, n in zip(cuts, total, strict=True)])

    kept = united.select("did", "version", "total", between("cuts", "total").alias("kept"))
    remaining = F.aggregate("kept", F.lit(0), lambda n, r: n + r["count"])
    return kept.select("did", "version", "kept", (F.col("total") - remaining).cast("long").alias("removed"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", min_words: int = 30) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id holds, and ``lines_removed``.

    A passage is a run of lines with at least ``min_words`` words that two documents have in
    common, white space aside. A copy of an earlier document becomes an empty text; its row
    stays. NULL and empty texts are unchanged. Rows that share a doc_id are versions of one
    document and never cut each other; rows without one count as the earliest document.
    Columns of ``docs`` pass through, but for one named ``lines_removed``, which is replaced.
    """
    did, version, kept, removed = "_line_did", "_line_version", "_line_kept", "_line_removed"
    changed = stage(unrepeated_lines(docs, text, min_words), "unrepeated-lines").toDF(did, version, kept, removed)
    keyed = docs.withColumns({did: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), version: F.xxhash64(text)})

    def join_ranges(lines: Column) -> Column:
        return F.array_join(F.flatten(F.transform(kept, lambda r: F.slice(lines, r["first"], r["count"]))), "\n")

    shortened = F.when(F.col(kept).isNull(), F.col(text)).otherwise(let(F.split(text, "\n"), join_ranges))
    # The table of changes grows with the corpus, so it is merged, never broadcast.
    return keyed.join(changed.hint("merge"), [did, version], "left").select(
        *(shortened.alias(c) if c == text else F.col(c) for c in docs.columns if c != "lines_removed"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("lines_removed"),
    )
