"""Mining phrases whose words stand together more often than their parts suggest."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage

#: A chunk begins at every pair of words whose hash this number divides.
TRIGGER = 32
#: Places in chunks whose phrases a task counts at once. It keeps word numbers below 2**21.
COUNTED = 1_000_000
#: Bytes of text whose phrases are summed in one task.
BUCKET_BYTES = 16_000_000
#: What no phrase reaches across.
BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]+")
NO_LANGUAGE = "und"
#: Stand for the end of a piece and, after a word, for whatever follows it.
END, ANY = b"", b"\r"


def chunks_of(text: bytes) -> Iterator[bytes]:
    """The text's words cut into overlapping chunks: its own words, a carriage return and the next two words.

    Words are followed by a space, or by a line feed where a piece between two breaks ends. A
    chunk begins with the text and at every two words with a certain hash, which also end the
    chunk before it. So equal passages give equal chunks whatever surrounds them, and each
    phrase of up to three words lies wholly in the chunk that owns its first word.
    """
    pieces = [words for piece in BREAKS.split(text.lower()) if (words := piece.split())]
    words = [word for piece in pieces for word in piece]
    if not words:
        return
    joined = b"\n".join(map(b" ".join, pieces)) + b"\n"
    starts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    at = np.flatnonzero((pairs >> np.uint64(32)) % np.uint64(TRIGGER) == 0)
    at = at[at > 0]
    begin = 0
    for cut, end in zip(starts[at - 1].tolist(), starts[at + 1].tolist(), strict=True):
        yield joined[begin:cut] + b"\r" + joined[cut:end]
        begin = cut
    yield joined[begin:] + b"\r"


def _tokens(words: bytes) -> list[bytes]:
    """Words in order, with two empty ones where a piece ends, so that no three words reach across."""
    return words.replace(b"\n", b"   ").split(b" ")[:-1]


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _summed(n: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys without repetitions, in order, and the sums of ``n`` for each."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = tuple(key[order] for key in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return *(key[new] for key in keys), np.add.reduceat(n[order], np.flatnonzero(new)) if len(order) else n


def _bytes_of(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _numbers_of(data: bytes, kind: str, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8, n * size).reshape(size, n).T.copy().view(kind).ravel()


def count_places(words: list[bytes], times: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, int, bytes]]:
    """The three words from each place, counted ``times`` it: ``(bucket, words, number of phrases, packed counts)``.

    All phrases that begin with the same two words share a bucket. The last two places only
    complete the phrases before them. Each word is also counted by itself, as one with ``ANY``.
    """
    numbers = Numbers({END: 0, ANY: 1})
    at = numbers.of(words)
    first, second, third = at[:-2], at[1:-1], at[2:]
    n = len(numbers)
    owned = (times > 0) & (first > 0)
    inside = owned & (second > 0)
    # Numbers stay below 2**21, so that three of them fit in a long.
    codes = np.concatenate([(first[inside] * n + second[inside]) * n + third[inside], (first[owned] * n + 1) * n])
    codes, counts = _summed(np.concatenate([times[inside], times[owned]]), codes)
    triple = np.stack([codes // (n * n), codes // n % n, codes % n])
    hashes = np.fromiter(map(zlib.crc32, numbers), np.uint64, n)
    mixed = (hashes[triple[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[triple[1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
    bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    triple, counts, bucket = triple[:, order], counts[order], bucket[order]
    names = list(numbers)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(bucket)], strict=True):
        used, local = np.unique(triple[:, low:high], return_inverse=True)
        packed = _bytes_of(local.ravel().astype("<u4")) + _bytes_of(counts[low:high].astype("<i8"))
        yield int(bucket[low]), b" ".join([names[k] for k in used]), int(high - low), zlib.compress(packed, 1)


def sum_bucket(parts: Iterator[tuple[bytes, int, bytes]], least: int) -> Iterator[tuple[bytes, int]]:
    """The phrases of a bucket and their counts over all parts: every single word, and longer ones with ``least``."""
    numbers = Numbers({END: 0, ANY: 1})
    triples, counts = [], []
    for words, size, packed in parts:
        data = zlib.decompress(packed)
        local = numbers.of(words.split(b" "))
        triples.append(local[_numbers_of(data, "<u4", 3 * size).reshape(3, size)])
        counts.append(_numbers_of(data[12 * size :], "<i8", size))
    first, second, third = np.concatenate(triples, axis=1)
    n = len(numbers)
    pairs, third, counts = _summed(np.concatenate(counts), first * n + second, third)
    names = list(numbers)
    single = pairs % n == 1
    for pair, count in zip(pairs[single].tolist(), counts[single].tolist(), strict=True):
        yield names[pair // n], count
    often = (counts >= least) & (third > 0)
    for pair, last, count in zip(pairs[often].tolist(), third[often].tolist(), counts[often].tolist(), strict=True):
        yield b" ".join((names[pair // n], names[pair % n], names[last])), count
    pairs, counts = _summed(counts[~single], pairs[~single])
    often = counts >= least
    for pair, count in zip(pairs[often].tolist(), counts[often].tolist(), strict=True):
        yield b" ".join((names[pair // n], names[pair % n])), count


def phrase_counts(docs: DataFrame, text: str, language: str, least: int) -> DataFrame:
    """How often phrases of up to three words occur: ``lang, phrase`` (as bytes) and ``n``.

    Single words are all counted, longer phrases only returned with ``least`` occurrences.
    Equal chunks are first counted as a whole, then the phrases inside each different chunk
    with the chunk's count, so that repeated passages are taken apart only once. Counts
    travel packed, with each word named once in a pack, to the bucket of their first two words.
    """
    named = docs.where(F.col(text) != "").select(F.coalesce(F.col(language), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("binary").alias("text"))
    buckets = (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, each in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunks = pa.array(chunks_of(each.as_py()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(chunks)), chunks], names=["lang", "chunk"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, tuple[list[bytes], list[int], list[int]]] = defaultdict(lambda: ([], [], []))

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, (words, times, lengths) in gathered.items():
                weights = np.repeat(np.array(times, np.int64), lengths)
                words += [END, END]
                for low in range(0, len(weights), COUNTED):
                    rows = list(count_places(words[low : low + COUNTED + 2], weights[low : low + COUNTED], buckets))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(rows)), *map(pa.array, zip(*rows, strict=True))], names=["lang", "bucket", "words", "size", "packed"]
                        )
            gathered.clear()

        for batch in batches:
            for lang, chunk, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, times, lengths = gathered[lang]
                own, _, following = chunk.partition(b"\r")
                for part, weight in ((_tokens(own), n), (_tokens(following), 0)):
                    words += part
                    times.append(weight)
                    lengths.append(len(part))
            if sum(len(words) for words, _, _ in gathered.values()) >= COUNTED:
                yield from counts()
        yield from counts()

    def total(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        rows = list(sum_bucket(zip(*(bucket.column(c).to_pylist() for c in ("words", "size", "packed")), strict=True), least))
        phrases, n = zip(*rows, strict=True) if rows else ((), ())
        return pa.table([pa.repeat(key[0], len(rows)), pa.array(phrases, pa.binary()), pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    chunks = named.mapInArrow(parse, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times"))
    packs = chunks.mapInArrow(count, "lang string, bucket long, words binary, size long, packed binary")
    return packs.groupBy("lang", "bucket").applyInArrow(total, "lang string, phrase binary, n long")


def _part(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    least: int = 10,
    share: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Each language's ``top`` phrases of two and three words: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; words are what
    spaces and tabs part. A phrase that occurs ``a`` times, ``least`` or more, is cut in two
    where its parts, occurring ``l`` and ``r`` times, explain it best, and scores a million
    times a * a / (l * r), rounded down. A phrase is left out if a longer one holds it in
    ``share`` percent or more of its occurrences. ``n`` counts all words of the language.

    A missing language is ``und``; missing and empty texts have no words, and repeated rows
    count each. An empty table gives an empty result. Other columns are not read.
    """
    phrase = F.col("phrase").cast("string")
    counted = phrase_counts(docs, text, language, least)
    counted = stage(counted.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("length"), "n"), "phrases")
    frequent = counted.where(F.col("n") >= least).select("lang", "phrase", "length", F.col("n").alias("a"))
    found = frequent.where(F.col("length") > 1).withColumn("words", F.split("phrase", " "))

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("length") - 1),
        lambda k: F.struct(k.alias("k"), _part(F.col("words"), F.lit(1), k).alias("first"), _part(F.col("words"), k + 1, F.col("length") - k).alias("rest")),
    )
    cut = found.select("lang", "phrase", "a", F.inline(cuts))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # Decimals hold the products, which can pass 64 bits.
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cut = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    cut = cut.withColumns({"_above": F.lit(1_000_000).cast("decimal(7,0)") * a * a, "_below": l * r}).withColumn("score", F.expr("_above div _below"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    shorter = F.array(_part(F.col("words"), F.lit(1), F.lit(2)), _part(F.col("words"), F.lit(2), F.lit(2)))
    inside = found.where(F.col("length") == 3).select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    # Spark keeps only the first rows of each language in every task before it brings them together.
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counted.where(F.col("length") == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
