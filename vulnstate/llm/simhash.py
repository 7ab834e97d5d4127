"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage
from vulnstate.operators.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without ASCII white space. A shorter text is one
    shingle; a text without words has fingerprint zero. A bit is set if more than half of
    the shingles' XXH64 hashes have it.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """``(first bit, mask)`` of so few segments that one of them differs by at most one bit."""
    parts = max_distance // 2 + 1
    bounds = [BITS * k // parts for k in range(parts + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:], strict=False)]
    return [(lo, m - (1 << BITS) if m >> (BITS - 1) else m) for lo, m in zip(bounds, masks, strict=False)]


def near_pairs(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    Each fingerprint is indexed under all variants of its segments with one bit left out.
    Two fingerprints within the distance agree in at least one such variant, so an equality
    join finds them; the join itself verifies the distance. Segments that are equal agree
    in every variant: a pair is only taken at the first variant in which it can meet, so
    it is found once.

    The index has as many rows a fingerprint as there are bits, which Spark's size estimate
    does not see, so its two sides are merged, never broadcast.
    """
    segments = _segments(max_distance)
    own = F.col("fp")

    def variant(bit: int, mask: int) -> Column:
        left_out = ~(1 << bit) if bit < BITS - 1 else (1 << BITS - 1) - 1
        return F.struct(F.lit(bit).cast("byte").alias("bit"), F.xxhash64(F.lit(bit), own.bitwiseAND(mask & left_out)).alias("rest"))

    ends = [lo for lo, _ in segments[1:]] + [BITS]
    variants = [variant(bit, mask) for (lo, mask), hi in zip(segments, ends, strict=False) for bit in range(lo, hi)]
    index = fingerprints.select(own, F.explode(F.array(*variants)).alias("key")).select("fp", "key.bit", "key.rest")

    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first_meeting = F.lit(False)
    earlier = F.lit(True)
    for (lo, mask), hi in zip(segments, ends, strict=False):
        part = differ.bitwiseAND(mask)
        here = F.col("a.bit").between(lo, hi - 1)
        own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("a.bit").cast("int"))
        first_meeting |= here & earlier & ((part == own_bit) | ((part == 0) & (F.col("a.bit") == lo)))
        earlier &= F.bit_count(part) > 1
    same_key = (F.col("a.rest") == F.col("b.rest")) & (F.col("a.bit") == F.col("b.bit"))
    close = (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differ) <= max_distance)
    return index.alias("a").join(index.alias("b").hint("merge"), same_key & close & first_meeting).select(
        F.col("a.fp").alias("a"), F.col("b.fp").alias("b")
    )


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id that such links reach, the document's own
    included. Documents with equal fingerprints are one node of the graph, so a large
    group of copies costs one row, not its pairs. NULL and empty texts share fingerprint
    zero. Repeated rows get one result row each. A NULL doc_id is never smallest; a group
    of such rows alone has a NULL component.

    The tables of fingerprints and groups grow with the corpus, so they are merged, never
    broadcast: the driver's memory does not limit the number of documents.
    """
    prints = stage(with_fingerprint(docs.select("doc_id", text), text, shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    nodes = stage(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    groups = connected_components(near_pairs(nodes.select("fp"), max_distance).toDF("src", "dst"))
    grouped = nodes.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that repeat that doc_id one stays. Rows without a doc_id cannot be told apart
    from copies and all stay. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, text, shingle_words, max_distance)
    # The list of spare copies grows with the corpus, so it is merged, never broadcast.
    spare = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct().hint("merge")
    named = docs.where(F.col("doc_id").isNotNull()).join(spare, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
