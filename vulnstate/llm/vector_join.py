"""Exact top-k search by inner product, as a join over Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage

#: Cells of a small table; larger ones get one per ROWS_PER_CELL rows.
CELLS = 16
ROWS_PER_CELL = 50_000
#: Numbers that the pivots may hold together, which every task reads.
PIVOT_NUMBERS = 200_000
#: Numbers in the part of a cell that a task keeps in memory.
BLOCK_NUMBERS = 8_000_000
#: Scores that are computed at once.
SCORES = 4_000_000
#: Squared lengths below it give scores that fit in a long.
LONGEST = 2.0**62
NO_SCORE = np.iinfo(np.int64).min


class Cells(NamedTuple):
    """What the driver knows of the cells: a few rows each, however large the table is."""

    pivots: np.ndarray
    radius: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray
    #: The rows nearest to each pivot, whose scores tell what any query can reach at least.
    near: np.ndarray
    near_rows: np.ndarray


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    x, y = a.astype(float), b.astype(float)
    longest = [np.sqrt(np.einsum("ij,ij->i", m, m).max(initial=0)) for m in (x, y)]
    # Below 2**53 floating point holds every sum of products exactly, and is much faster.
    return (x @ y.T).astype(np.int64) if longest[0] * longest[1] < 2**52 else a @ b.T


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones in order; places without a score are left out."""
    found = np.flatnonzero(scores > NO_SCORE)
    if len(found) > k:
        found = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    return found[np.argsort(-scores[found], kind="stable")][:k]


def _without_itself(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``scores`` of the rows ``queries`` with the rows ``rows``, none of a row with itself."""
    order = np.argsort(rows)
    at = order[np.minimum(np.searchsorted(rows, queries, sorter=order), len(rows) - 1)]
    same = np.flatnonzero(rows[at] == queries)
    scores[same, at[same]] = NO_SCORE
    return scores


def reachable(vectors: np.ndarray, rows: np.ndarray, cells: Cells, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the score that its k-th best row has at least, and the cells that may hold a row as good."""
    known = _without_itself(inner_products(vectors, cells.near), rows, cells.near_rows)
    least = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(vectors), NO_SCORE)
    length = np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    # A row of a cell is its pivot plus a step no longer than the radius.
    most = inner_products(vectors, cells.pivots) + length * cells.radius
    slack = 1 + 1e-9 * length * (cells.radius + np.linalg.norm(cells.pivots.astype(float), axis=1))
    return least, most + slack >= least[:, None]


def _solve(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for each query sent to it; a block's rows come before its queries."""
    block, parts, rows = None, [], None
    for batch in batches:
        numbers = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "is_query")]
        cuts = np.flatnonzero(np.any([np.diff(c.astype(np.int64)) for c in numbers], axis=0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            part = batch.slice(low, high - low)
            if numbers[0][low] != block:
                block, parts, rows = numbers[0][low], [], None
            if not numbers[1][low]:
                parts.append(part)
                continue
            if rows is None:
                if not parts:
                    continue
                table = pa.Table.from_batches(parts)
                data = np.concatenate([matrix(p.column("vector"), width) for p in parts])
                rows, keys = table.column("row").to_numpy(), table.column("key").combine_chunks()
                parts = []
            step = max(1, SCORES // len(rows))
            for first in range(0, part.num_rows, step):
                queries = part.slice(first, step)
                query_rows, least = queries.column("row").to_numpy(), queries.column("least").to_numpy()
                scores = inner_products(matrix(queries.column("vector"), width), data)
                scores = _without_itself(scores, query_rows, rows)
                scores[scores < least[:, None]] = NO_SCORE
                found = [best(each, k) for each in scores]
                of = np.repeat(np.arange(len(found)), [len(f) for f in found])
                at = np.concatenate(found).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_rows[of]), queries.column("key").take(pa.array(of)), keys.take(pa.array(at)), pa.array(rows[at]), pa.array(scores[of, at])],
                    names=["query_row", "query_id", "key", "row", "score"],
                )


def _cells(placed: DataFrame, pivots: np.ndarray, width: int, k: int) -> Cells:
    """Each cell's size and radius, and its rows nearest to the pivot."""
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()
    nearest = Window.partitionBy("cell").orderBy("distance", "row")
    near = placed.withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= k + 1).select("row", "vector").toArrow()
    n, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in sizes:
        n[r.cell], radius[r.cell] = r.n, r.radius
    # Cells are cut to an even size, so that one that holds a third of all rows is spread like the others.
    even = min(max(1, BLOCK_NUMBERS // max(width, 1)), -(-n.sum() // len(pivots)))
    blocks = -(-n // even)
    return Cells(pivots, radius, np.cumsum(blocks) - blocks, blocks, matrix(near.column("vector").combine_chunks(), width), near.column("row").to_numpy())


def top_inner_products(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "vector", k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id, rank, <key>, score``.

    ``vector`` holds arrays of integers, ``is_query`` marks the rows to search for; a query is
    compared with every row but itself. Ties go to the smaller key, NULL last. Vectors that
    are NULL, hold a NULL or are 2**31 long or longer take no part; shorter ones count as
    filled up with zeros. Repeated rows are rows of their own, also as queries. Fewer rows than
    ``k`` give them all; an empty table gives an empty result.

    Rows are dealt to the cells of pivots drawn by hash. From each cell's radius and the rows
    nearest to its pivot follow a score that a query's k-th best row has at least, and one
    that no row of a cell can pass. Queries go only to the cells that may hold a row as good,
    whose rows stay where they are. Where vectors have no clusters, few cells can be left out,
    and the search compares each query with nearly all rows, in blocks.
    """
    squared = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = df.select(
        F.col(key).cast("long").alias("key"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(vector).cast("array<long>").alias("vector")
    ).where(squared < LONGEST)
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    count = max(CELLS, min(n // ROWS_PER_CELL, PIVOT_NUMBERS // max(width, 1)))
    if not n:
        return df.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score long")
    drawn = rows.orderBy(F.xxhash64("key", "vector")).limit(count).select("vector").toArrow()
    pivots = np.unique(matrix(drawn.column("vector").combine_chunks(), width), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.astype(float)
        for batch in batches:
            vectors = matrix(batch.column("vector"), width).astype(float)
            cell = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1) if batch.num_rows else np.zeros(0, int)
            distance = np.linalg.norm(vectors - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype("i4")), pa.array(distance)], names=[*batch.schema.names, "cell", "distance"])

    typed = "key long, is_query boolean, vector array<long>"
    placed = rows.mapInArrow(place, f"{typed}, cell int, distance double")
    # Row numbers and cells are written once, so that a task that runs again sees the same ones.
    placed = stage(placed.withColumn("row", F.monotonically_increasing_id()), "vector-cells")
    cells = _cells(placed, pivots, width, k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, needed = reachable(matrix(batch.column("vector"), width), batch.column("row").to_numpy(), cells, k)
            blocks = [np.concatenate([np.arange(cells.blocks[c]) + cells.first_block[c] for c in np.flatnonzero(each)]) for each in needed]
            columns = [batch.column(c) for c in ("key", "is_query", "vector", "row")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(least), pa.array(blocks, pa.list_(pa.int32()))], names=["key", "is_query", "vector", "row", "least", "blocks"])

    asked = placed.where("is_query").select("key", "is_query", "vector", "row").mapInArrow(route, f"{typed}, row long, least long, blocks array<int>")
    asked = asked.select("key", "is_query", "vector", "row", "least", F.explode("blocks").alias("block"))
    where = [(c, int(cells.first_block[c]), int(cells.blocks[c])) for c in range(len(pivots)) if cells.blocks[c]]
    dealt = placed.join(F.broadcast(df.sparkSession.createDataFrame(where, "cell int, first int, n int")), "cell").select(
        "key", F.lit(False).alias("is_query"), "vector", "row", F.lit(0).cast("long").alias("least"),
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("n"))).cast("int").alias("block"),
    )
    together = dealt.unionByName(asked).repartitionById(int(cells.blocks.sum()), "block")
    together = together.sortWithinPartitions("block", "is_query", F.col("key").asc_nulls_last(), "row")
    found = together.mapInArrow(lambda batches: _solve(batches, width, k), "query_row long, query_id long, key long, row long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("key").asc_nulls_last(), "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")
