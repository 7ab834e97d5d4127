"""Readers for feed files as they are delivered, into the landed-table layouts.

* Corpus dumps: one JSON object per file (a shard), read whole.
* NVD: API response pages ``{"startIndex", "resultsPerPage", "totalResults",
  "vulnerabilities": [{"cve": {...}}]}``, one per line or one per file.
* OSV: one vulnerability record per file (archive members), or files wrapping several
  records in ``{"vulns": [...]}``.

Each reader takes a path (file, folder or glob) and returns the columns of the table the
rest of the library reads, so files and landed tables are interchangeable. Files are
split across tasks by Spark's file sources; nothing is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnstate.schemas import NVD_CVE_TYPE, OSV_AFFECTED_TYPE, OSV_REFERENCES_TYPE, TABLE_SCHEMAS


def _file_number(path: Column) -> Column:
    """The last run of digits in a file's name (``shard-0003.json`` gives 3), else 0."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"([0-9]+)[^0-9]*$", 1)
    return F.coalesce(F.when(digits != "", digits.cast("int")), F.lit(0))


def read_corpus_files(spark: SparkSession, path: str, fetch_id: int = 0) -> DataFrame:
    """Corpus dump shards in the ``corpus_docs`` layout.

    The shard number comes from the file name's last digits and ``fetched_at`` is the
    file's modification time. Bodies are kept as text; parsing happens when landing.
    """
    docs = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("_mtime")
    )
    return docs.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        _file_number(F.col("_path")).alias("shard_no"),
        F.col("_mtime").alias("fetched_at"),
        F.col("value").alias("body"),
    )


NVD_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("startIndex", T.LongType()),
        T.StructField("resultsPerPage", T.LongType()),
        T.StructField("totalResults", T.LongType()),
        T.StructField("vulnerabilities", T.ArrayType(T.StructType([T.StructField("cve", NVD_CVE_TYPE)]))),
    ]
)


def read_nvd_pages(spark: SparkSession, path: str, fetch_id: int = 0, multi_line: bool = False) -> DataFrame:
    """NVD API pages in the ``nvd_records`` layout: one row per element of ``vulnerabilities``.

    The page number is ``startIndex / resultsPerPage`` when the page says so, else the
    file name's last digits; ``item_no`` is the element's index within the page.
    """
    pages = (
        spark.read.schema(NVD_PAGE_SCHEMA)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .json(path)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    page_no = F.coalesce(
        F.when(F.col("resultsPerPage") > 0, (F.col("startIndex") / F.col("resultsPerPage")).cast("int")),
        _file_number(F.col("_path")),
    )
    return pages.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        page_no.alias("page_no"),
        "totalResults",
        F.posexplode("vulnerabilities").alias("item_no", "v"),
    ).select(
        "fetch_id",
        "page_no",
        F.col("item_no").cast("int").alias("item_no"),
        F.col("totalResults").alias("total_results"),
        F.col("v.cve").alias("cve"),
    )


_OSV_RECORD_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("summary", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("modified", T.StringType()),
    T.StructField("affected", OSV_AFFECTED_TYPE),
    T.StructField("references", OSV_REFERENCES_TYPE),
]
OSV_FILE_SCHEMA = T.StructType(
    [*_OSV_RECORD_FIELDS, T.StructField("vulns", T.ArrayType(T.StructType(_OSV_RECORD_FIELDS)))]
)


def read_osv_files(
    spark: SparkSession, path: str, fetch_id: int = 0, multi_line: bool = True, root: str | None = None
) -> DataFrame:
    """OSV records in the ``osv_records`` layout, one row per record.

    ``member_path`` is the file's path below ``root`` (``<Ecosystem>/<id>.json``, or just
    the file name for a member at top level); without ``root`` it is the last two path
    segments. Missing lists read as empty, as the landed table promises non-NULL
    ``aliases`` and ``references``.
    """
    files = (
        spark.read.schema(OSV_FILE_SCHEMA)
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .json(path)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    own = F.struct(*[F.col(f.name) for f in _OSV_RECORD_FIELDS])
    records = files.select(
        "_path",
        F.explode(F.when(F.col("vulns").isNotNull(), F.col("vulns")).otherwise(F.array(own))).alias("r"),
    )
    if root:
        member = F.substring_index(F.col("_path"), root.rstrip("/") + "/", -1)
    else:
        member = F.substring_index(F.col("_path"), "/", -2)
    schema = TABLE_SCHEMAS["osv_records"]
    return records.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        member.alias("member_path"),
        F.col("r.id").alias("id"),
        F.coalesce(F.col("r.aliases"), F.array().cast("array<string>")).alias("aliases"),
        F.col("r.summary").alias("summary"),
        F.col("r.details").alias("details"),
        F.col("r.modified").alias("modified"),
        F.col("r.affected").alias("affected"),
        F.coalesce(F.col("r.references"), F.array().cast(OSV_REFERENCES_TYPE)).alias("references"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
