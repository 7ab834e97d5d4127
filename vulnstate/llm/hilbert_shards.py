"""Sharding rows along a Hilbert curve, so that files can be skipped on several columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage


def hilbert_index(df: DataFrame, axes: Sequence[str], bits: int, name: str) -> DataFrame:
    """``df`` with the position of each row's cell on the Hilbert curve through the axes' grid.

    Axes hold integers from 0 to ``2**bits - 1``; ``name`` becomes a long. Cells that follow
    one another on the curve differ by one step on one axis. The coordinates are first
    freed of the rotations of the larger cells around them, then Gray-decoded, and their
    bits are interleaved. Each step is a projection, so that no expression is repeated.
    """
    x = [f"_{name}_{k}" for k in range(len(axes))]
    df = df.withColumns({new: F.col(old).cast("long") for new, old in zip(x, axes, strict=True)})
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = F.col(axis).bitwiseAND(1 << bit) != 0
            swap = F.col(x[0]).bitwiseXOR(F.col(axis)).bitwiseAND(low)
            first = F.when(turned, F.col(x[0]).bitwiseXOR(low)).otherwise(F.col(x[0]).bitwiseXOR(swap))
            changed = {x[0]: first}
            if axis != x[0]:
                changed[axis] = F.when(turned, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, axis in zip(x, x[1:], strict=False):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flip = F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        flip = flip.bitwiseXOR(F.when(F.col(x[-1]).bitwiseAND(1 << bit) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    df = df.withColumn(f"_{name}_flip", flip)
    index: Column = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index * 2 + F.shiftright(F.col(axis).bitwiseXOR(F.col(f"_{name}_flip")), bit).bitwiseAND(1)
    return df.withColumn(name, index).drop(*x, f"_{name}_flip")


def scaled(column: Column, low: float, high: float, bits: int) -> Column:
    """A number's cell among ``2**bits`` equal ranges from ``low`` to ``high``; NULL is in the first."""
    width = max(high - low, 1e-9)
    cell = F.floor((column.cast("double") - low) / width * (1 << bits))
    return F.coalesce(F.least(F.greatest(cell, F.lit(0)), F.lit((1 << bits) - 1)), F.lit(0)).cast("long")


def hilbert_shards(
    df: DataFrame, numbers: Mapping[str, Column], labels: Sequence[str], ties: Sequence[str], shards: int, bits: int = 5
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within it).

    ``numbers`` are quantised into equal ranges between their least and greatest value,
    ``labels`` (such as languages) by hash, so that equal labels share a cell. Rows are
    sorted by their cell's place on the Hilbert curve, then by ``ties``, and cut into runs
    whose row counts differ by at most one. Each shard so covers small ranges of every
    dimension, and a reader can skip most files whatever column it filters on.

    The sort is by range partitions: a cell that holds a third of all rows is split on the
    ties. Rows are numbered within partitions, and one count per partition turns that into
    places in the whole order. NULLs share the first cell or a cell of their own; repeated
    rows are placed one after another; an empty table gives an empty result. Columns of
    ``df`` pass through and must not start with ``_cell`` or be named shard or slot.
    """
    bounds = df.agg(*(f(c.cast("double")) for c in numbers.values() for f in (F.min, F.max))).first()
    cells = {}
    for k, column in enumerate(numbers.values()):
        low, high = bounds[2 * k] or 0.0, bounds[2 * k + 1] or 0.0
        cells[f"_cell_n{k}"] = scaled(column, low, high, bits)
    for k, label in enumerate(labels):
        cells[f"_cell_l{k}"] = F.pmod(F.xxhash64(label), F.lit(1 << bits))
    on_curve = hilbert_index(df.withColumns(cells), list(cells), bits, "_cell").drop(*cells)
    order = ["_cell", *ties]
    ordered = stage(
        on_curve.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_cell_row", F.monotonically_increasing_id()),
        "hilbert-order",
    )
    part, row = F.shiftrightunsigned("_cell_row", 33), F.col("_cell_row").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("_cell_part")).agg(F.count(F.lit(1)).alias("_cell_n"))
    before = counts.select(
        "_cell_part",
        (F.sum("_cell_n").over(Window.orderBy("_cell_part")) - F.col("_cell_n")).alias("_cell_before"),
        F.sum("_cell_n").over(Window.partitionBy()).alias("_cell_total"),
    )
    placed = ordered.withColumn("_cell_part", part).join(before, "_cell_part").withColumn("_cell_place", F.col("_cell_before") + row)
    shard = F.expr(f"_cell_place * {shards} div _cell_total")
    first = F.expr(f"(shard * _cell_total + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("_cell_place") - first)
        .select(*df.columns, F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, its rows in slot order."""
    together = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    together.write.partitionBy("shard").parquet(path)
