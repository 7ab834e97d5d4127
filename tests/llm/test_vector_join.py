"""The top-k join against all scores computed plainly, over small made-up vectors."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from vulnstate.llm import queries, vector_join


def plain_search(rows, k):
    """``(query_id, rank, vec_id, score)`` of every query by comparing it with every other row."""
    usable = [(i, q, v) for i, q, v in rows if v is not None and None not in v and sum(x * x for x in v) < 2**62]
    found = []
    for at, (query_id, is_query, query) in enumerate(usable):
        if not is_query:
            continue
        scores = [(-sum(a * b for a, b in zip(query, v)), i is None, i or 0, i) for n, (i, _, v) in enumerate(usable) if n != at]
        found += [(query_id, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def clustered(rng, n, width, centres, spread):
    points = [[rng.randint(-200, 200) for _ in range(width)] for _ in range(centres)]
    return [[x + rng.randint(-spread, spread) for x in rng.choice(points)] for _ in range(n)]


@pytest.mark.parametrize("case", ["clusters", "ties", "odd", "few", "large numbers", "none"])
def test_search_equals_all_scores(spark, case, monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(vector_join, "BLOCK_NUMBERS", 200)  # so that cells are cut into several blocks
    if case == "clusters":
        vectors = clustered(rng, 600, 6, 12, 3)
    elif case == "ties":  # a third of all rows are the same vector
        vectors = [[1, 2]] * 100 + [[rng.randint(-2, 2), rng.randint(-2, 2)] for _ in range(200)]
    elif case == "odd":
        vectors = [None, [], [None, 1], [2**40, 1], *([rng.randint(-9, 9) for _ in range(rng.randint(0, 4))] for _ in range(80))]
    elif case == "few":
        vectors = [[1, 1], [2, 2], [3, -3]]
    elif case == "large numbers":  # scores beyond what floating point holds exactly
        vectors = [[2**30 - rng.randint(0, 3), rng.randint(-3, 3)] for _ in range(60)]
    else:
        vectors = [None]
    rows = [(i, i % 5 == 0, v) for i, v in enumerate(vectors)]
    if case == "odd":
        rows += [rows[10], rows[15], (None, False, [9, 9, 9, 9]), (None, True, [9, 9]), (7, None, [1])]
    df = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, is_query boolean, vector array<long>, cell int")
    found = vector_join.top_inner_products(df, F.col("is_query"), k=4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_search(rows, 4)


def test_distant_cells_are_left_out(spark):
    import numpy as np

    pivots = np.array([[100, 0], [0, 100], [-100, 0]])
    cells = vector_join.Cells(pivots, np.array([5.0, 5.0, 5.0]), np.arange(3), np.ones(3, int), np.array([[99, 0], [98, 1]]), np.array([7, 8]))
    least, needed = vector_join.reachable(np.array([[10, 0], [0, 10]]), np.array([1, 8]), cells, 1)
    assert least.tolist() == [990, 0]
    assert needed.tolist() == [[True, False, False], [True, True, True]]


def test_embeddings_are_searched_in_whole_steps(spark, tmp_path):
    rng = random.Random(1)
    vectors = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(120)] + [None, [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [None, 1.0, 1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    df.write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    stored = {r.vec_id: r.embedding for r in df.collect()}
    rows = [(i, i % 50 == 0, [int(x * 256 // 1) for x in stored[i]]) for i in range(120)]
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_search(rows, 5)
