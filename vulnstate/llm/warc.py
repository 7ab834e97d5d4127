"""Web archives with a two-level capture index."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.staging import stage
from vulnstate.llm.url_rules import host_of

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Index lines that are compressed together, and so read together.
BLOCK_LINES = 1000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def url_key(url: Column) -> Column:
    """A URL's place in the index: the host's labels from the top domain down, then the rest.

    Pages of a site and of its subdomains so stand together. White space is escaped.
    """
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    return F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\x00-\x20]", "%20")


def _record(
    date: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, refers_to_url: str | None
) -> bytes:
    """One archive record, compressed by itself so that it can be read by itself.

    Its block is an HTTP response with the payload as its body; a revisit has only the head
    of that response. Ids of pages stand in fields of their own, since pages can share one.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    original = [
        f"WARC-Profile: {REVISIT_PROFILE}",
        f"WARC-Refers-To-Target-URI: {_address(refers_to_url)}",
        f"WARC-Refers-To-Date: {date}",
        f"Refers-To-Page: {refers_to}",
    ]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_address(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if page_id is None else [f"Page: {page_id}"]),
        *(original if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    packer = zlib.compressobj(1, wbits=31)
    parts = ["\r\n".join(lines).encode() + b"\r\n\r\n" + http, b"" if revisit else payload, b"\r\n\r\n"]
    return b"".join([*map(packer.compress, parts), packer.flush()])


def _address(url: str | None) -> str:
    """A URL as a header value: white space is escaped, and a page without a URL has a blank address."""
    return re.sub(r"\s", "%20", url or "") or "about:blank"


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and the body of the HTTP response in it."""
    record = zlib.decompress(packed, wbits=31)
    block = record.index(b"\r\n\r\n") + 4
    headers = dict(line.split(": ", 1) for line in record[: block - 4].decode().split("\r\n")[1:])
    body = record.index(b"\r\n\r\n", block) + 4
    return headers, record[body : block + int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, captured: datetime | None = None) -> DataFrame:
    """Write a record per page into archives under ``folder`` and return where each one lies.

    Of pages with the same content of at least ``min_revisit_bytes`` bytes, the one with the
    largest page_id is stored; the others become revisits that refer to it. NULL content is
    empty. ``captured`` is the time of the crawl, by default now. The result has ``key``,
    ``page_id``, ``file``, ``start`` and ``size``.

    Each task writes one archive under a new name, so a task that is run again leaves at
    most a file that nothing refers to.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    sizes = pages.select("page_id", "url", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    stored = (
        sizes.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("_first"), F.max_by("url", "page_id").alias("stored_url"))
        .where("_first < stored")
        .drop("_first")
    )
    refers_to = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))
    records = digested.join(stored, "digest", "left").select(
        url_key(F.col("url")).alias("key"), "page_id", "url", "payload", "digest", refers_to.alias("refers_to"), "stored_url"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(folder)
        system.create_dir(top, recursive=True)
        name, out, start = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or system.open_output_stream(f"{top}/{name}", compression=None)
            starts, sizes = [], []
            for row in zip(*(batch.column(k) for k in range(1, 7)), strict=True):
                record = _record(date, *(value.as_py() for value in row))
                out.write(record)
                starts.append(start)
                sizes.append(len(record))
                start += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([name] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                ["key", "page_id", "file", "start", "size"],
            )
        if out:
            out.close()

    return stage(records.mapInArrow(write, "key string, page_id long, file string, start long, size long"), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The first key of each index file, in order; each file has a directory of its blocks."""

    folder: str
    firsts: list[tuple[bytes, int]]
    files: list[str]


def _place(key: str, page_id: int | None) -> tuple[bytes, int]:
    """Index order: by the key's bytes, as Spark sorts text, then by page; a missing id is first."""
    return key.encode(), -(1 << 63) if page_id is None else page_id


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort captures by URL key into compressed blocks and note where each block begins.

    Captures are sorted across range partitions, on the page too, so that a URL captured
    very often is split over files. A task writes its lines in blocks of ``BLOCK_LINES`` and
    a directory with each block's first key and place. The driver learns one row per file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(folder)
        system.create_dir(top, recursive=True)
        name, directory, start = f"index-{uuid.uuid4().hex}", [], 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        first = next(rows, None)
        if first is None:
            return
        with system.open_output_stream(f"{top}/{name}.gz", compression=None) as out:
            lines = [first]
            while lines:
                lines += [row for _, row in zip(range(BLOCK_LINES - len(lines)), rows, strict=False)]
                block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
                out.write(block)
                directory.append([lines[0][0], lines[0][1], start, len(block)])
                start += len(block)
                following = next(rows, None)
                lines = [] if following is None else [following]
        with system.open_output_stream(f"{top}/{name}.json", compression=None) as out:
            out.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pylist([{"key": first[0], "page_id": first[1], "name": name}])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = ordered.mapInArrow(write, "key string, page_id long, name string").collect()
    listed = sorted((*_place(f["key"], f["page_id"]), f["name"]) for f in files)
    return CaptureIndex(folder, [f[:2] for f in listed], [f[2] for f in listed])


@lru_cache(maxsize=4)
def _directory(folder: str, name: str) -> tuple[list[tuple[bytes, int]], list[tuple[int, int]]]:
    """An index file's blocks: their first entries and their places."""
    system, top = _open(folder)
    with system.open_input_file(f"{top}/{name}.json") as file:
        entries = json.loads(file.read())
    return [_place(key, page) for key, page, _, _ in entries], [(start, size) for *_, start, size in entries]


@lru_cache(maxsize=4)
def _block(folder: str, name: str, start: int, size: int) -> dict[tuple[str, int | None], list[tuple[str, int, int]]]:
    """The captures of one block, by URL key and page, which several may share."""
    system, top = _open(folder)
    with system.open_input_file(f"{top}/{name}.gz") as file:
        lines = zlib.decompress(file.read_at(size, start)).decode().split("\n")
    found: dict[tuple[str, int | None], list[tuple[str, int, int]]] = {}
    for key, page, *place in map(json.loads, lines):
        found.setdefault((key, page), []).append(tuple(place))
    return found


def find_captures(index: CaptureIndex, key: str, page_id: int | None) -> Iterator[tuple[str, int, int]]:
    """Where the records of a URL key and page lie: a search among files, one among blocks, and the blocks that hold them.

    Equal entries are in one file, but may go on over several of its blocks.
    """
    place = _place(key, page_id)
    file = bisect_right(index.firsts, place) - 1
    if file < 0:
        return
    firsts, places = _directory(index.folder, index.files[file])
    for block in range(max(bisect_left(firsts, place) - 1, 0), bisect_right(firsts, place)):
        yield from _block(index.folder, index.files[file], *places[block]).get((key, page_id), ())


def read_captures(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to``, ``declared`` digest and ``payload`` of the wanted ``(url, page_id)``.

    Every capture of a wanted pair is returned once, however often the pair is asked for.
    Requests are sorted like the index, so that each task reads its blocks once and in
    order. The records found are then read file by file, in the order in which they lie. Captures
    that the index doesn't have give no row. A revisit has no payload of its own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column(1).to_pylist()
            rows = [(page, *place) for key, page in zip(batch.column(0).to_pylist(), pages, strict=True) for place in find_captures(index, key, page)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "file", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(index.folder)
        kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("declared", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name, places in groupby(batch.to_pylist(), key=lambda row: row["file"]):
                with system.open_input_file(f"{top}/{name}") as file:
                    rows, held = [], 0
                    for row in places:
                        headers, payload = parse_record(file.read_at(row["size"], row["start"]))
                        other = headers.get("Refers-To-Page")
                        declared = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((row["page_id"], headers["WARC-Type"], int(other) if other else None, declared, None if other else payload))
                        held += len(payload)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    asked = wanted.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id")).distinct()
    ordered = asked.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    places = ordered.mapInArrow(find, "page_id long, file string, start long, size long")
    by_file = places.repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return by_file.mapInArrow(read, "page_id long, record_type string, refers_to long, declared string, payload binary")


def captured_payloads(pages: DataFrame, index: CaptureIndex) -> DataFrame:
    """Size and SHA-1 of every page's full content as archived, following revisits to what they refer to."""
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    read = read_captures(pages, index).select(
        "page_id", "record_type", "refers_to", "declared", size.alias("payload_bytes"), digest.alias("payload_digest")
    )
    read = stage(read, "captures-read")
    responses, revisits = read.where("refers_to IS NULL"), read.where("refers_to IS NOT NULL")
    # Pages with different content can share an id, so an original is told by its digest too.
    wanted = revisits.select(F.col("refers_to").alias("page_id"), F.col("declared").alias("payload_digest")).distinct()
    referred = responses.join(wanted, ["page_id", "payload_digest"], "left_semi").dropDuplicates(["page_id", "payload_digest"])
    originals = stage(
        referred.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared"), "payload_bytes", "payload_digest"),
        "originals",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    followed = revisits.drop("payload_bytes", "payload_digest").join(originals, ["refers_to", "declared"], "left").select(columns)
    return responses.select(columns).unionByName(followed)
