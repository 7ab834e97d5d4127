"""Packing tokenized documents into training sequences by length classes."""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage

SEQUENCE = 1024
#: The smallest length class: a shorter rest takes a place of this size.
SMALLEST = 8
END_OF_TEXT = "<|endoftext|>"
END_OF_DOCUMENT = 0
#: The split pattern of the byte-level vocabulary, in its possessive (faster) form.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, task int, nth long, ids array<int>"


@lru_cache(maxsize=1)
def tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level BPE of ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str | None, folder: str | None = None) -> np.ndarray:
    """The text's token ids and the id that ends a document."""
    text, model = text or "", tokenizer(folder)
    ids = model.encode(text, allowed_special="all") if END_OF_TEXT in text else model.encode_ordinary(text)
    ids.append(END_OF_DOCUMENT)
    return np.asarray(ids, dtype="<u4")


def cut_lengths(total: int, sequence: int = SEQUENCE, smallest: int = SMALLEST) -> list[tuple[int, int]]:
    """``(length, size)`` of the pieces of a document: their tokens and the class they fill.

    Classes are the sequence length over 1, 2, 4 and so on. Whole sequences are cut first,
    then the rest falls into one piece of each class that its length contains; only a last
    rest below the smallest class leaves part of its place empty.
    """
    pieces = [(sequence, sequence)] * (total // sequence)
    rest, size = total % sequence, sequence // 2
    while rest and size > smallest:
        if rest >= size:
            pieces.append((size, size))
            rest -= size
        size //= 2
    if rest > smallest:
        pieces.append((smallest, smallest))
        rest -= smallest
    return [*pieces, (rest, smallest)] if rest else pieces


def pack(docs: DataFrame, text: str = "text", folder: str | None = None, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``sequence`` tokens.

    ``sequence`` must be a power of two. Every class of pieces has a fixed number of places
    in a sequence: one of the full length, two of half of it, and so on. Tasks number their
    own pieces of each class; one small table of their counts then turns these numbers into
    sequences and places, so bins fill up without any task knowing another's pieces. Since
    each class divides the next larger one, classes follow one another without gaps: only
    the last sequence of all can be partly empty, besides places of the smallest class.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``, and ``ids`` with ``with_ids``. A NULL or empty text is a
    document of one token; repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: Counter = Counter()
        kinds = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
        names = [field.split()[0] for field in PIECE.split(", ")]
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(first, 500)
                for doc_id, each in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids, start = encode(each, folder), 0
                    for length, size in cut_lengths(len(ids), sequence):
                        piece = ids[start : start + length]
                        rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), size, task, seen[size], piece.astype("i4") if with_ids else None))
                        seen[size] += 1
                        start += length
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stage(named.mapInArrow(cut, PIECE), "pieces")
    by_task = pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n"))
    before = by_task.withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n"))
    sizes = by_task.groupBy("size").agg((F.sum("n") * F.col("size")).alias("room"))
    bases = sizes.withColumn("base", F.sum("room").over(Window.orderBy(F.desc("size"))) - F.col("room")).drop("room")
    place = F.col("base") + (F.col("before") + F.col("nth")) * F.col("size")
    in_sequence = Window.partitionBy("sequence_id").orderBy("place")
    placed = (
        pieces.join(before.drop("n").join(bases, "size"), ["size", "task"])
        .withColumn("place", place)
        .withColumn("sequence_id", F.floor(F.col("place") / sequence).cast("long"))
        .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def sequences(pieces: DataFrame, sequence: int = SEQUENCE, padding: int = END_OF_DOCUMENT) -> DataFrame:
    """``(sequence_id, input_ids)`` from pieces packed with ids, padded to ``sequence`` tokens."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.flatten(F.transform(ordered, lambda piece: piece["ids"]))
    packed = pieces.groupBy("sequence_id").agg(joined.alias("input_ids"))
    return packed.withColumn("input_ids", F.concat("input_ids", F.array_repeat(F.lit(padding), sequence - F.size("input_ids"))))
