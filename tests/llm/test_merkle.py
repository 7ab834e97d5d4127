"""Membership proofs against a tree built plainly, over small made-up tables."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vulnstate.llm import merkle

SCHEMA = "doc_id long, lang string, text string, left string, _n int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(leaves):
    """The root, and each leaf's siblings level by level as ``(before, after)``."""
    nodes, members, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    proofs[leaf].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        nodes, members = [h(*(nodes[i] for i in run)) for run in runs], [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    found = []
    for k, lang in enumerate(langs):
        for (_, _, leaf), proof in zip(sorted(by_lang[lang]), trees[lang][1], strict=True):
            found.append((leaf, trees[lang][0], root, tuple(proof + upper[k])))
    return sorted(found)


def made_up_rows(sizes, seed=3):
    rng = random.Random(seed)
    rows = [(rng.randrange(10**6), lang, f"text {rng.random()} É", "x", 1) for lang, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1},
    {"en": 8, None: 1},
    {"en": 65, "de": 9, None: 64, "": 2, "Zz": 1, "é": 7, "fr": 1, "it": 1, "es": 3, "pt": 1},
    {"en": 600, "de": 1},
])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = made_up_rows(sizes)
    rows += [rows[0], (None, rows[0][1], None, None, None), (rows[0][0], rows[0][1], "other text, same id", None, None), (5, rows[0][1], "long " * 50_000, "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.withColumn("leaf", merkle.row_digest([F.col(c) for c in ("doc_id", "lang", "text")])).drop("text")
    found = merkle.with_membership_proofs(df, "leaf", "lang", ["doc_id"])
    found = found.withColumns({"folded": merkle.folded("proof", "leaf"), "hash": merkle.proof_digest("proof")}).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.proof)) for r in found) == plain_manifest(rows)
    for r in found:
        assert r.folded == r.root
        assert r.hash == h(*(s for level in r.proof for s in level))


def test_a_changed_row_leads_elsewhere(spark):
    df = spark.createDataFrame([(i, h(str(i)), h("changed" if i == 7 else str(i))) for i in range(30)], "id int, leaf string, now string")
    proven = merkle.with_membership_proofs(df.withColumn("all", F.lit(None).cast("string")), "leaf", "all", ["id"])
    assert [r.id for r in proven.where(merkle.folded("proof", "now") != F.col("root")).collect()] == [7]


def test_fields_cannot_be_shifted(spark):
    rows = [("a", "bc", None), ("ab", "c", None), ("a", None, "bc"), ("", "", ""), (None, None, None), ("-", "-", "-")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    assert df.select(merkle.row_digest([F.col(c) for c in "xyz"])).distinct().count() == len(rows)


def test_an_empty_table_has_no_root(spark):
    df = spark.createDataFrame([], "id int, lang string, leaf string")
    assert merkle.with_membership_proofs(df, "leaf", "lang", ["id"]).collect() == []
