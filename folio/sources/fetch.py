"""Downloading URLs on executors, one row per attempt.

Fetching runs in ``mapInArrow`` tasks.  The number of partitions of the input
bounds the number of concurrent requests, so callers repartition the URL table
to the parallelism a remote host tolerates.  Every attempt becomes a row with
its status, body and error, so failures are data, not job failures: a network
error gives a NULL status and the error text; a 5xx reply or a network error
is retried after a growing pause, up to ``retries`` more times.

Fetching is a side effect: a retried task downloads again.  Only ``http`` and
``https`` URLs are fetched unless ``allow_file`` is set, because harvested
links are untrusted.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        pa.field("url", pa.large_string()),
        pa.field("attempt", pa.int32()),
        pa.field("fetched_at", pa.timestamp("us")),
        pa.field("status", pa.int32()),
        pa.field("body", pa.large_binary()),
        pa.field("error", pa.large_string()),
    ]
)

_OUT_ROWS = 64
_OUT_BYTES = 32 << 20

# A fetcher takes (url, attempt number from 0), and the url's context if the table has
# one, and returns (status, body); it raises OSError for network failures.
Fetcher = Callable[..., tuple[int, bytes | None]]


def http_fetcher(timeout: float = 30.0, allow_file: bool = False) -> Fetcher:
    """A fetcher using the standard library HTTP client with a timeout."""
    schemes = ("http://", "https://") + (("file://",) if allow_file else ())

    def fetch(url: str, attempt: int) -> tuple[int, bytes | None]:
        if not url.startswith(schemes):
            raise OSError(f"scheme not allowed: {url}")
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return getattr(reply, "status", 200) or 200, reply.read()
        except urllib.error.HTTPError as err:
            return err.code, None

    return fetch


def _attempts(
    url: str, fetcher: Fetcher, retries: int, backoff: float, first: int = 0, context: tuple = ()
) -> Iterator[tuple]:
    for attempt in range(first, first + retries + 1):
        status, body, error = None, None, None
        try:
            status, body = fetcher(url, attempt, *context)
        except (OSError, ValueError, http.client.HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield (url, attempt, dt.datetime.now(dt.UTC).replace(tzinfo=None), status, body, error)
        if status is not None and status < 500:
            return
        if attempt < first + retries and backoff > 0:
            time.sleep(backoff * (2 ** (attempt - first)))


def fetch_urls(
    urls: DataFrame,
    fetcher: Fetcher | None = None,
    retries: int = 2,
    backoff: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Download every ``url`` of ``urls``: one row per attempt (``ATTEMPT_SCHEMA``).

    ``partitions`` spreads the URLs over that many tasks first (and so caps the
    concurrent requests at that number).  A column ``attempt`` gives the number to
    count a url's attempts from, else 0.  A column ``context`` is handed to the
    fetcher with its url: what one url's requests need, such as a mirror's headers.
    """
    fetch = fetcher or http_fetcher()
    rows = urls.select("url", *[c for c in ("attempt", "context") if c in urls.columns])
    if partitions:
        rows = rows.repartition(partitions)

    def emit(out: list[tuple]) -> pa.RecordBatch:
        cols = list(zip(*out))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)],
            schema=_ARROW_SCHEMA,
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Attempts are handed back in small batches (by rows and by body
        # bytes), so a task never holds many downloaded bodies at once.
        out: list[tuple] = []
        held = 0
        for batch in batches:
            for row in range(batch.num_rows):
                url, *rest = (column[row].as_py() for column in batch.columns)
                if url is None:
                    continue
                first = rest.pop(0) if "attempt" in batch.schema.names else 0
                for attempt in _attempts(url, fetch, retries, backoff, first, tuple(rest)):
                    out.append(attempt)
                    held += len(attempt[4] or b"")
                    if len(out) >= _OUT_ROWS or held >= _OUT_BYTES:
                        yield emit(out)
                        out, held = [], 0
        if out:
            yield emit(out)

    return rows.mapInArrow(task, ATTEMPT_SCHEMA)


def fetch_listing_pages(urls: DataFrame, fetcher: Fetcher | None = None, **kw) -> DataFrame:
    """Fetch listing pages: rows shaped like the listings table.

    ``page_id`` is a 64-bit hash of url, time and attempt; ``html`` is the body
    decoded as UTF-8 with invalid bytes replaced, NULL without a body.
    """
    got = fetch_urls(urls, fetcher, **kw)
    return got.select(
        F.xxhash64("url", "fetched_at", "attempt").alias("page_id"),
        "url",
        "status",
        "fetched_at",
        F.when(
            F.col("body").isNotNull(), F.make_valid_utf8(F.col("body").cast("string"))
        ).alias("html"),
    )


def fetch_archives(urls: DataFrame, fetcher: Fetcher | None = None, **kw) -> DataFrame:
    """Fetch archives: rows shaped like the archives table, one per attempt."""
    got = fetch_urls(urls, fetcher, **kw)
    return got.select(
        F.xxhash64("url", "fetched_at", "attempt").alias("fetch_id"),
        "url",
        "fetched_at",
        "status",
        "body",
        "error",
    )
