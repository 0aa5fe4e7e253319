"""Fetching with retries, and streaming jobs that stop and restart."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from folio.operators.requests import dedup_search_requests
from folio.sources.fetch import fetch_archives, fetch_urls, http_fetcher

# Made-up replies of a flaky mirror: a 503 that recovers, a host that never
# answers, and a missing file.
REPLIES = {
    "http://m.example/a.zip": [(503, None), (200, b"zip-a")],
    "http://m.example/b.zip": [],
    "http://m.example/c.zip": [(404, None)],
}


def test_fetch_records_every_attempt(spark):
    replies_by_url = dict(REPLIES)

    # Defined inside the test so that it travels to the Python workers by value.
    def flaky(url, attempt):
        replies = replies_by_url[url]
        if not replies:
            raise ConnectionError("connection refused")
        return replies[min(attempt, len(replies) - 1)]

    urls = spark.createDataFrame([(u,) for u in REPLIES], "url string")
    got = sorted(
        (u, a, s, b, e is not None)
        for u, a, _, s, b, e in rows(fetch_urls(urls, flaky, retries=2, backoff=0.0, partitions=2))
    )
    assert got == [
        ("http://m.example/a.zip", 0, 503, None, False),
        ("http://m.example/a.zip", 1, 200, b"zip-a", False),
        ("http://m.example/b.zip", 0, None, None, True),
        ("http://m.example/b.zip", 1, None, None, True),
        ("http://m.example/b.zip", 2, None, None, True),
        ("http://m.example/c.zip", 0, 404, None, False),
    ]
    shaped = fetch_archives(urls, flaky, retries=0, backoff=0.0)
    assert shaped.columns == ["fetch_id", "url", "fetched_at", "status", "body", "error"]
    assert shaped.select("fetch_id").distinct().count() == 3


def test_http_fetcher_refuses_other_schemes():
    fetch = http_fetcher(timeout=1.0)
    for url in ["file:///etc/hostname", "ftp://m.example/a.zip"]:
        try:
            fetch(url, 0)
        except OSError as exc:
            assert "scheme" in str(exc)
        else:
            raise AssertionError(url)


def _land(spark, df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
