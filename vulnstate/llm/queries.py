"""The operators of this package applied to the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnstate.llm import (
    collocations,
    decontaminate,
    hilbert_shards,
    line_dedup,
    main_text,
    packing,
    quality_cascade,
    secret_scan,
    simhash,
    url_rules,
    vector_join,
    warc,
)
from vulnstate.llm.staging import limit_batches, new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's surface measures, whether a base rule fails it, and the final verdict."""
    judged = quality_cascade.judge_documents(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*columns, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "rejected_by")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, in runs along a curve through size, language and source."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = hilbert_shards.hilbert_shards(docs, {"size": F.log2("size")}, ["lang", "source"], ["text_crc32", "doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.with_secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secret_scan.KINDS),
        F.sha2(listed(by_form).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back through the capture index."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    archive = new_folder(pages, "archive")
    index = warc.write_index(warc.write_archives(pages, archive), archive)
    return warc.captured_payloads(pages, index)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    extracted = main_text.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every 50th embedding, in steps of 1/256, with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    return vector_join.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
