"""Link extraction, manifest rules, archive expansion and download bookkeeping."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from collections import Counter

import duckdb
import pytest

from conftest import rows
from folio.functions.archive import Unreadable, archive_text, decode_lossy, read_entries
from folio.operators import archives as arch
from folio.operators.missing import trace_missing_books
from folio.plans.harvest import harvest_archives
from folio.plans.ingest import ingest_from_listings, ingest_new_books
from folio.sources.fetch import fetch_urls
from folio.sources.tables import ARCHIVES_SCHEMA, LISTINGS_SCHEMA

PREFIX = "http://m.example/"

# A made-up listing page mixing anchor styles, entities, comments and scripts.
PAGE = """<html><head><link href="x"><script>var s = '<a href="http://m.example/9.zip">';</script>
<style>a { content: '<a href="http://m.example/8.zip">' }</style></head><body>
<a href="http://m.example/1/101.zip">one</a>
<a href="http://m.example/1/101-8.zip">dup</a>
<A HREF='http://m.example/1/102-0.zip'>two</A>
<a class=k href=http://m.example/103.txt.zip>three</a>
<!-- <a href="http://m.example/commented.zip"> -->
<a href="https://m.example/104.zip">https</a>
<a href="next?a=1&amp;b=2">next</a>
<a name="n">anchor</a>
<a href="http://m.example/1/101.zip">again</a>
<a href="http://m.example/1/">folder</a>
<a href>bare</a>
</body></html>"""

PAGE_HREFS = [
    "http://m.example/1/101.zip",
    "http://m.example/1/101-8.zip",
    "http://m.example/1/102-0.zip",
    "http://m.example/103.txt.zip",
    "https://m.example/104.zip",
    "next?a=1&b=2",
    "http://m.example/1/101.zip",
    "http://m.example/1/",
    "",
]


def _listings(spark, pages):
    return spark.createDataFrame(pages, LISTINGS_SCHEMA)


def _zip(entries: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_zip_helpers():
    body = _zip([("b.txt", b"red"), ("d/", b""), ("d/a.txt", b"caf\xe9s")])
    entries = read_entries(body)
    assert [e.name for e in entries] == ["b.txt", "d/", "d/a.txt"]
    assert archive_text(entries) == "red\n\ncafs"
    assert archive_text(read_entries(_zip([]))) == ""
    assert decode_lossy(b"a\xef\xbf\xbdb") == "a\ufffdb"
    assert decode_lossy(b"\xef\xbb\xbfx") == "\ufeffx"
    with pytest.raises(Unreadable):
        read_entries(b"<html>not a zip</html>")
    with pytest.raises(Unreadable):
        read_entries(body[: len(body) // 2])
    with pytest.raises(Unreadable):
        read_entries(None)


def test_archive_operators(spark):
    t = [dt.datetime(2026, 3, d) for d in range(1, 7)]
    good = _zip([("b.txt", b"red"), ("d/", b""), ("d/a.txt", b"caf\xe9s")])
    u1 = "http://m.example/files/1/101.zip"
    u2 = "http://m.example/files/2/102-0.zip"
    u3 = "http://m.example/files/3/103.zip"
    archives = spark.createDataFrame(
        [
            (1, u1, t[0], 503, None, None),
            (2, u1, t[1], 200, good, None),
            (3, u2, t[0], 200, b"<html>oops</html>", None),
            (4, u2, t[2], None, None, "timed out"),
            (5, u3, t[0], 200, _zip([]), None),
            (6, u3, t[3], 404, None, None),
        ],
        ARCHIVES_SCHEMA,
    )
    members = sorted(rows(arch.archive_members(archives)))
    assert members == [
        (2, 0, "b.txt", False, 3),
        (2, 1, "d/", True, 0),
        (2, 2, "d/a.txt", False, 5),
    ]
    assert rows(arch.archive_decode_losses(archives)) == [(2, 2, "d/a.txt", 5, 1)]
    corpus, quarantine = arch.extract_corpus(archives)
    assert sorted(rows(corpus)) == [
        (1, "101", u1, ""),
        (2, "101", u1, "red\n\ncafs"),
        (5, "103", u3, ""),
        (6, "103", u3, ""),
    ]
    assert sorted(rows(quarantine)) == [(3, u2, "unreadable"), (4, u2, "network")]
    failures = sorted(rows(arch.archive_fetch_failures(archives)))
    assert failures == [
        (1, u1, 503, "http_status", True),
        (3, u2, 200, "unreadable", False),
        (4, u2, None, "network", False),
        (6, u3, 404, "http_status", False),
    ]
    current = sorted(rows(arch.current_downloads(archives)))
    assert current == [
        (u1, 2, 200, t[1], True, 2),
        (u2, 3, 200, t[0], False, 2),
        (u3, 6, 404, t[3], False, 2),
    ]


def test_ingest_from_listings_counts_repeated_links(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    page = (
        "<a href='http://m.example/f/1.zip'>a</a><a href='http://m.example/f/1.zip'>again</a>"
        "<a href='http://m.example/f/2.zip'>b</a><a href='http://m.example/f/3.zip'>c</a>"
        "<a href='http://m.example/f/4.zip'>d</a>"
    )
    listing = _listings(spark, [(1, "http://c.example/h?offset=0", 200, t, page)])
    archives = spark.createDataFrame(
        [
            (1, "http://m.example/f/1.zip", t, 200, _zip([("a.txt", b"Red fish")]), None),
            (2, "http://m.example/f/2.zip", t, 200, b"broken", None),
            (3, "http://m.example/f/3.zip", t, 404, None, None),
        ],
        ARCHIVES_SCHEMA,
    )
    out = ingest_from_listings(listing, archives, f"{scratch}/index", prefix=PREFIX)
    assert sorted(rows(out["index"])) == [("1", "fish", 2), ("1", "red", 2)]
    assert rows(out["links_without_download"]) == [("http://m.example/f/4.zip", "4", 1)]
    assert rows(out["quarantine"]) == [(2, "http://m.example/f/2.zip", "unreadable")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


def test_archives_match_python_over_tables(spark, folder):
    archives = spark.read.parquet(f"{folder}/archives.parquet")
    con = duckdb.connect()
    raw = con.execute(
        f"SELECT fetch_id, url, status, body FROM '{folder}/archives.parquet'"
    ).fetchall()
    want_corpus, want_members = Counter(), Counter()
    for fid, url, status, body in raw:
        if status is None:
            continue
        if status != 200:
            want_corpus[(fid, url.rsplit("/", 1)[-1].split(".", 1)[0], url, "")] += 1
            continue
        try:
            entries = read_entries(body)
        except Unreadable:
            continue
        want_corpus[(fid, url.rsplit("/", 1)[-1].split(".", 1)[0], url, archive_text(entries))] += 1
        for pos, e in enumerate(entries):
            want_members[(fid, pos, e.name, e.is_dir, e.size)] += 1
    corpus, _ = arch.extract_corpus(archives)
    assert Counter(rows(corpus)) == want_corpus
    assert Counter(rows(arch.archive_members(archives))) == want_members


def test_harvest_stops_at_the_first_usable_archive(spark, scratch):
    good = _zip([("a.txt", b"text")])
    replies = {"a": [(503, None), (200, good[:9]), (200, good), (200, b"later")], "b": [(404, None)] * 9}

    def answer(url, attempt):
        return replies[url][attempt - 1]

    asked = []

    def request(pending):
        asked.append(pending.count())
        return fetch_urls(pending, answer, retries=0)

    urls = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "url string")
    harvest_archives(urls, f"{scratch}/store", request, attempts=4, runs=2)
    stored = harvest_archives(urls, f"{scratch}/store", request, attempts=4)
    expected = [("a", 1, 503), ("a", 2, 200), ("a", 3, 200)] + [("b", n, 404) for n in (1, 2, 3, 4)]
    assert sorted(rows(stored, "url", "attempt", "status")) == expected
    assert rows(stored.where("url = 'a' AND attempt = 3"), "body") == [(good,)]
    assert asked == [2, 2, 2, 1, 0]
