"""Operators on web pages and their addresses, and sharding."""

from __future__ import annotations

import gzip
import hashlib
import itertools
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from vulnstate.llm import hilbert_shards, url_rules, warc
from vulnstate.llm.main_text import main_text
from vulnstate.llm.staging import new_folder

PAGES = "page_id long, url string, html string"


def test_archived_pages_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    large, small = "<p>é" + "x" * 1000, "<p>small"
    rows = [(k, f"http://www.h{k % 3}.example.com/a b{k}?q#f", [large, small, large + str(k), None, ""][k % 5]) for k in range(30)]
    rows += [(100, None, large), (101, "no address", small), (7, *rows[7][1:]), (None, "http://x.example/", "without id")]
    pages = spark.createDataFrame(rows, PAGES)
    folder = new_folder(pages, "archive")
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    found = warc.captured_payloads(pages, index).collect()
    assert len(found) == len(rows)
    content = {page: (html or "").encode() for page, _, html in rows}
    for row in found:
        own = content[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
        copy = own == large.encode() and row.page_id != 100
        assert (row.record_type, row.refers_to) == (("revisit", 100) if copy else ("response", None))
    assert warc.read_captures(spark.createDataFrame([("http://absent.example/", 1)], "url string, page_id long"), index).count() == 0
    empty = new_folder(pages, "archive")
    assert warc.captured_payloads(pages.limit(0), warc.write_index(warc.write_archives(pages.limit(0), empty), empty)).count() == 0


def test_records_are_whole_http_responses(spark):
    large = "é" * 600
    rows = [(1, "http://a.example/x y", large), (2, "http://b.example/", large), (2, "http://b.example/2", "<p>\r\n\r\nx"), (None, None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    folder = new_folder(pages, "archive")
    when = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    places = warc.write_archives(pages, folder, captured=when).collect()
    system, top = warc._open(folder)
    archives = {name: system.open_input_file(f"{top}/{name}").read() for name in {p.file for p in places}}
    records = []
    for data in archives.values():
        content = gzip.decompress(data)
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            http, _, body = rest[:size].partition(b"\r\n\r\n")
            assert version == "WARC/1.1" and http.startswith(b"HTTP/1.1 200 OK\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            records.append((fields, body))
            content = rest[size + 4 :]
    assert len({fields["WARC-Record-ID"] for fields, _ in records}) == len(rows)
    assert {fields["WARC-Date"] for fields, _ in records} == {"2024-05-06T07:08:09Z"}
    bodies = {fields["WARC-Target-URI"]: body.decode() for fields, body in records}
    assert bodies == {"http://a.example/x%20y": "", "http://b.example/": large, "http://b.example/2": "<p>\r\n\r\nx", "about:blank": ""}
    revisit = next(fields for fields, _ in records if fields["WARC-Type"] == "revisit")
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/" and revisit["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(large.encode()).hexdigest()}"


def test_captures_that_share_url_and_id_are_all_read(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    url, large = "http://x.example/", "y" * 2000
    rows = [(page, url, f"{page} {k}") for page in (None, 5) for k in range(8)] + [(5, url, large), (1, url, large), (9, url, "last")]
    pages = spark.createDataFrame(rows, PAGES)
    folder = new_folder(pages, "archive")
    found = warc.captured_payloads(pages, warc.write_index(warc.write_archives(pages, folder), folder)).collect()
    expected = [(str(page), hashlib.sha1(html.encode()).hexdigest()) for page, _, html in rows]
    assert sorted((str(r.page_id), r.payload_digest) for r in found) == sorted(expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup,\n at all", "no markup, at all"),
        ("<script>var a='<p>x</p>'</script><style>p{}</style>", ""),
        (
            "<body><nav><a href=/>Home</a></nav><div class='ad'>Buy, buy, buy.</div><article><h1>Title &amp;amp; more</h1>"
            "<p><b>First   one,<br>with a break.<p>Second.</p><ul><li>a<li>b</ul><form>Search</form>"
            "<div class='comments'><p>Nice, nice, nice, nice.</p></div></article><footer>&copy; Site</footer>",
            "Title &amp; more\n\nFirst one, with a break.\n\nSecond.\n\na\n\nb",
        ),
        (
            "<body><div><a href=1>Home</a> <a href=2>News</a></div><h1>Head</h1><p>Some long text, with marks. It goes on, and on.</p>"
            "<p title='a > b'>Short.</p><!-- <p>gone</p> --><div>Legal</div>",
            "Head\n\nSome long text, with marks. It goes on, and on.\n\nShort.",
        ),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


LONG = "The first line of it, with marks. It goes on, and on, for long enough."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article class='post category-social'><p>{LONG}</article>", LONG),
        (f"<div class='content-sidebar-wrap'><p>{LONG}<p>Short.<div class='sidebar'>Side, side.</div></div>", f"{LONG}\n\nShort."),
        (f"<form><h1>Head</h1><p>{LONG}</form><form>Search</form>", f"Head\n\n{LONG}"),
        (f"<form><div class='page-widget'><main><p>Short.</main></div></form><div class='promo'>{LONG[:9]}</div>", "Short."),
        (
            "<div class='widget widget-heading'><h2>Head</h2></div>"
            + f"<div class='widget widget-text'><div class='widget-container'><p>{LONG}</div></div>" * 3
            + "<div class='widget widget-share'>Share, share.</div>",
            "\n\n".join(["Head", *[LONG] * 3]),
        ),
        (
            f"<main><article><p>{LONG}</article><ol class='comment-list'>" + f"<li><article class='comment-body'><p>I say: {LONG}</article>" * 20 + "</ol></main>",
            LONG,
        ),
    ],
)
def test_names_of_asides_yield_to_the_running_text(page, text):
    assert main_text(f"<body>{page}") == text


@pytest.mark.parametrize(
    ("attributes", "shown"),
    [
        ("data-title='A hidden gem'", True),
        ('class="hidden md:block"', True),
        ("title='set display:none or aria-hidden=true'", True),
        ("data-hidden=1 aria-hidden=false style='--display:none'", True),
        ("hidden", False),
        ("class=a HIDDEN=''", False),
        ("aria-hidden = 'true'", False),
        ("style='color:red; display: none'", False),
    ],
)
def test_only_attributes_that_hide_an_element_hide_its_text(attributes, shown):
    assert main_text(f"<body><article {attributes}><p>{LONG}</article>") == (LONG if shown else "")


MENU = "<div><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></div>"
STORIES = "<section><h2>More stories</h2><ul><li><a href=4>A long title of another story, from today</a></ul></section>"
LISTS = "<h2>Parts</h2><ol><li>one<li>two, as <a href=5>told</a></ol><table><tr><td>k<td>v</table>"


@pytest.mark.parametrize(
    "page",
    [
        f"<main>{MENU}<h1>Head</h1><p>{LONG}</p>{LISTS}{STORIES}</main>",
        f"<main>{MENU}<h1>Head</h1><article><p>{LONG}</p>{LISTS}</article>{STORIES}<div>Tail</div></main>",
        f"<article>{MENU}<h1><a href=6>Head</a></h1><p>{LONG}</p>{LISTS}{STORIES}</article>",
    ],
)
def test_paths_of_links_are_no_part_of_the_article_around_them(page):
    assert main_text(f"<body>{page}").split("\n\n") == ["Head", LONG, "Parts", "one", "two, as told", "k", "v"]


def test_an_article_of_links_is_kept():
    items = "".join(f"<li><a href={k}>Entry {k}, a link</a>" for k in range(3))
    assert main_text(f"<body><main><h1>Links</h1><ul>{items}</ul></main>") == "\n\n".join(["Links", *(f"Entry {k}, a link" for k in range(3))])


def test_lists_tables_and_code_directly_in_the_body_are_kept():
    items = "<ul><li>one<li>two</ul><table><tr><th>k<td>v</table><pre>x = 1</pre>"
    kept = ["one", "two", "k", "v", "x = 1"]
    menu, legal = "<div><a href=1>Home</a></div>", "<div>Legal</div>"
    assert main_text(f"<body>{menu}<p>{LONG}</p>{items}{menu}<p>{LONG}</p>{legal}").split("\n\n") == [LONG, *kept, LONG]
    assert main_text(f"<body>{menu}<p>{LONG}</p><h2>Parts</h2>{items}{legal}").split("\n\n") == [LONG, "Parts", *kept]
    assert main_text(f"<body>{menu}<div><p>{LONG}</p></div>{items}<section><p>{LONG}</p></section>{legal}").split("\n\n") == [LONG, *kept, LONG]


def test_longest_rule_wins_and_blocks_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://WWW.Example.com/en/1", None),
        (2, "http://a.example.com/en/1", ""),
        (3, "http://a.example.com/de", "x"),
        (4, "https://example.net/es/2#f", None),
        (5, "https://example.org/x", link.format("https://mirror.example.org/x")),
        (6, "https://mirror.example.org/x/", "<META http-equiv=refresh content='0; url=//a.example.com/en/7'>"),
        (7, "https://example.org/y", "<!-- " + link.format("http://a.example.com/en/7") + " -->"),
        (8, "http://other.com/", link.format("http://a.example.com/en/7")),
        (9, None, None),
        (10, "no address", link.format("http://a.example.com/en/7")),
        (11, "http://notexample.com?en", None),
        (12, "https://example.org/x?utm_source=feed", None),
    ]
    judged = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert judged == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("a.example.com", "/de", "com/", "allow"),
        4: ("example.net", "/es/2", "net/es/", "block"),
        5: ("example.org", "/x", None, "block"),
        6: ("mirror.example.org", "/x/", None, "block"),
        7: ("example.org", "/y", None, "allow"),
        8: ("other.com", "/", "com/", "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
        11: ("notexample.com", "", None, "allow"),
        12: ("example.org", "/x", None, "block"),
    }
    logged = spark.createDataFrame([("https://example.org/y", "http://a.example.com/en/7")], "source string, target string")
    assert url_rules.judge_urls(spark.createDataFrame(rows, PAGES), redirects=logged).where("page_id = 7").first().verdict == "block"


@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2)])
def test_hilbert_curve_visits_each_cell_by_single_steps(spark, axes, bits):
    names = [f"x{k}" for k in range(axes)]
    cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), ", ".join(f"{n} int" for n in names))
    on_curve = sorted((r.h, [r[n] for n in names]) for r in hilbert_shards.hilbert_index(cells, names, bits, "h").collect())
    assert [h for h, _ in on_curve] == list(range(1 << (axes * bits)))
    assert all(sum(abs(p - q) for p, q in zip(a, b, strict=True)) == 1 for (_, a), (_, b) in itertools.pairwise(on_curve))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(k if k % 7 else None, "en" if k % 3 else None, 5) for k in range(103)] + [(1, "en", 5)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long")
    for df, shards in ((docs, 10), (docs.limit(3), 10), (docs.limit(0), 10)):
        placed = hilbert_shards.hilbert_shards(df, {"size": F.col("size")}, ["lang"], ["doc_id"], shards).collect()
        slots = defaultdict(list)
        for row in placed:
            slots[row.shard].append(row.slot)
        counts = [len(slots[k]) for k in range(shards)]
        assert sum(counts) == df.count() and max(counts) - min(counts) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_all_rows(spark):
    docs = spark.range(20).withColumn("lang", F.lit("en"))
    folder = new_folder(docs, "shards")
    hilbert_shards.write_shards(hilbert_shards.hilbert_shards(docs, {"id": F.col("id")}, ["lang"], ["id"], 4), folder)
    assert spark.read.parquet(folder).groupBy("shard").count().orderBy("shard").collect() == [(k, 5) for k in range(4)]
