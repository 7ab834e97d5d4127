"""A Merkle tree over a dataset: one root to sign, and for each row a proof that it belongs to it.

Rows are the leaves. Each group of rows (such as a language) has a tree of its own, whose
nodes are the digests of up to ``FANOUT`` nodes below; the groups' roots are in turn the
leaves of one tree above. A node is labelled with the interval of leaf ranks that it
covers. Its ancestors are the nodes whose intervals contain its own, found by one equality
join per level on the interval's bucket, and its siblings are what the parent's children
cover besides it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.ordering import with_ranks
from vulnstate.llm.staging import stage

FANOUT = 8

PROOF = "array<struct<before: string, after: string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(proof: str, digest: str) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, F.col(digest), lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: str) -> Column:
    """SHA-256 of all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _is_root(height: int) -> Column:
    """Whether a node of this height covers its whole group."""
    return F.col("_leaves") <= FANOUT**height


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each height: ``_group``, ``_leaves`` (of the group), ``_low``, ``_high``, ``_digest`` and ``_below``.

    ``leaves`` are of height 0. Groups end at different heights, each with one node.
    """
    levels = [leaves]
    most = leaves.agg(F.max("_leaves")).first()[0] or 0
    while most > FANOUT ** (len(levels) - 1):
        height = len(levels)
        below = levels[-1].where(~_is_root(height - 1)).withColumn("_bucket", F.expr(f"_low div {FANOUT**height}"))
        # At most FANOUT nodes meet in a list.
        nodes = below.groupBy("_group", "_leaves", "_bucket").agg(
            F.array_sort(F.collect_list(F.struct("_low", "_high", "_digest"))).alias("_below")
        )
        nodes = nodes.select(
            "_group",
            "_leaves",
            F.array_min(F.col("_below._low")).alias("_low"),
            F.array_max(F.col("_below._high")).alias("_high"),
            F.sha2(F.array_join("_below._digest", ""), 256).alias("_digest"),
            "_below",
        )
        levels.append(stage(nodes, f"merkle-{height}"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``_group`` and ``_digest`` of the node that covers each whole group."""
    tops = [nodes.where(_is_root(height)).select("_group", "_digest") for height, nodes in enumerate(levels)]
    return reduce(DataFrame.unionByName, tops)


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs and the columns of ``above``.

    ``above`` has one row per group: what the proofs of all its rows end with, as ``_proof``,
    and any other columns. Proofs grow from the roots down, so that each level is joined once.
    """
    carried = [c for c in above.columns if c not in ("_group", "_proof")]
    parents = None
    for height in range(len(levels) - 1, -1, -1):
        nodes = levels[height]
        placed = nodes.where(_is_root(height)).join(above, "_group")
        if parents is not None:
            inner = nodes.where(~_is_root(height)).withColumn("_bucket", F.expr(f"_low div {FANOUT ** (height + 1)}"))
            contained = (F.col("_low") >= F.col("_from")) & (F.col("_high") <= F.col("_to"))
            inner = inner.join(parents, ["_group", "_bucket"]).where(contained)

            def siblings(which) -> Column:
                return F.array_join(F.transform(F.filter("_siblings", which), lambda node: node["_digest"]), "")

            level = F.struct(
                siblings(lambda node: node["_high"] <= F.col("_low")).alias("before"),
                siblings(lambda node: node["_low"] >= F.col("_high")).alias("after"),
            )
            inner = inner.withColumn("_proof", F.concat(F.array(level), F.col("_proof")))
            placed = inner.select(*placed.columns).unionByName(placed)
        if height:
            parents = placed.select(
                "_group",
                F.expr(f"_low div {FANOUT**height}").alias("_bucket"),
                F.col("_low").alias("_from"),
                F.col("_high").alias("_to"),
                F.col("_below").alias("_siblings"),
                "_proof",
                *carried,
            )
    return placed


def _as_leaves(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df``'s rows as nodes of height 0 that cover one rank each."""
    ranked = with_ranks(df, "_group", order, "_low", "_leaves")
    return ranked.withColumn("_high", F.col("_low") + 1)


def with_membership_proofs(df: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` with ``subroot`` (its group's root), ``root`` and ``proof``.

    ``digest`` names the column of leaf digests, as :func:`row_digest` gives them; leaves
    stand in each group by ``order``, then by digest, so that equal rows are
    interchangeable. Groups are ordered by their UTF-8 bytes, NULL first. A row is intact if
    its digest, computed anew, leads with the proof to the root (:func:`folded`). Keep
    wide columns out of ``df``: it is sorted and joined. An empty table gives an empty
    result; columns of ``df`` with the names of the new ones are replaced.
    """
    # A text that sorts like the group, with NULL first, and is never NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Written first, since sorting reads its input twice and the digests come from wide rows.
    rows = stage(df.select(F.struct("*").alias("_row"), key.alias("_group"), F.col(digest).alias("_digest")), "leaves")
    levels = _tree(_as_leaves(rows, [*(f"_row.{c}" for c in order), "_digest"]))
    subroots = _roots(levels).select(F.lit("").alias("_group"), F.col("_group").alias("_of"), "_digest")
    upper = _tree(_as_leaves(subroots, ["_of"]))
    root = _roots(upper).select("_group", F.col("_digest").alias("root"), F.array().cast(PROOF).alias("_proof"))
    above = _with_proofs(upper, root).select(F.col("_of").alias("_group"), F.col("_digest").alias("subroot"), "root", "_proof")
    kept = [F.col(f"_row.{c}") for c in df.columns if c not in ("subroot", "root", "proof")]
    return _with_proofs(levels, above).select(*kept, "subroot", "root", F.col("_proof").alias("proof"))
