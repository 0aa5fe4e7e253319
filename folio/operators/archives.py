"""Downloaded archives: entries, decoded corpus rows, failures and the current download.

ZIP expansion runs in ``mapInArrow`` tasks (Spark has no ZIP reader).  Only the
``fetch_id`` and ``body`` columns cross into Python, and each task emits small
Arrow batches, so a task holds one archive and its entries at a time.  Which
download counts, whether it recovered, and what is still pending are plain
aggregates and joins on the JVM side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import archive as zip_helpers
from folio.functions import ship_with_tasks
from folio.functions.text import id_from_url

ship_with_tasks(zip_helpers, sys.modules[__name__])

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("member_pos", T.IntegerType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("dropped_bytes", T.LongType()),
    ]
)

CONTENT_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("content", T.StringType()),
    ]
)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("content", T.StringType()),
    ]
)

READABLE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("readable", T.BooleanType()),
    ]
)

# Output Arrow batches are flushed at this many rows or bytes, whichever comes
# first, so a task holds only a few archives' texts at a time.
_OUT_BATCH = 64
_OUT_BYTES = 32 << 20


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes | None]]:
    for batch in batches:
        ids = batch.column("fetch_id").to_pylist()
        bodies = batch.column("body")
        for i, fid in enumerate(ids):
            yield fid, bodies[i].as_py()


def _entries_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {f.name: [] for f in ENTRY_SCHEMA.fields}
    for fid, body in _rows(batches):
        try:
            entries = zip_helpers.read_entries(body)
        except zip_helpers.Unreadable:
            continue
        for pos, e in enumerate(entries):
            text = zip_helpers.decode_lossy(e.data)
            cols["fetch_id"].append(fid)
            cols["member_pos"].append(pos)
            cols["member_name"].append(e.name)
            cols["is_dir"].append(e.is_dir)
            cols["size"].append(e.size)
            cols["dropped_bytes"].append(zip_helpers.dropped_bytes(e.data, text))
        if len(cols["fetch_id"]) >= _OUT_BATCH:
            yield pa.RecordBatch.from_pydict(cols, schema=_arrow(ENTRY_SCHEMA))
            cols = {k: [] for k in cols}
    if cols["fetch_id"]:
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow(ENTRY_SCHEMA))


def _content_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {"fetch_id": [], "readable": [], "content": []}
    held = 0
    for fid, body in _rows(batches):
        try:
            text = zip_helpers.archive_text(zip_helpers.read_entries(body))
            readable = True
        except zip_helpers.Unreadable:
            text, readable = None, False
        cols["fetch_id"].append(fid)
        cols["readable"].append(readable)
        cols["content"].append(text)
        held += len(text or "")
        if len(cols["fetch_id"]) >= _OUT_BATCH or held >= _OUT_BYTES:
            yield pa.RecordBatch.from_pydict(cols, schema=_arrow(CONTENT_SCHEMA))
            cols = {k: [] for k in cols}
            held = 0
    if cols["fetch_id"]:
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow(CONTENT_SCHEMA))


def _decoded_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # One row at a time: a batch holds one text, and its url and status stay beside it.
    for batch in batches:
        for i in range(batch.num_rows):
            fid, url, status = (batch.column(c)[i].as_py() for c in ("fetch_id", "url", "status"))
            text, readable = None, None
            if status == 200:
                try:
                    text = zip_helpers.archive_text(zip_helpers.read_entries(batch.column("body")[i].as_py()))
                    readable = True
                except zip_helpers.Unreadable:
                    readable = False
            row = {"fetch_id": [fid], "url": [url], "status": [status], "readable": [readable], "content": [text]}
            yield pa.RecordBatch.from_pydict(row, schema=_arrow(DECODED_SCHEMA))


def _readable_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Every download passes through with its light columns; only status-200
    # bodies are opened.  No body is handed back, so nothing large leaves.
    for batch in batches:
        status = batch.column("status").to_pylist()
        bodies = batch.column("body")
        flags = []
        for i, code in enumerate(status):
            if code != 200:
                flags.append(None)
                continue
            try:
                zip_helpers.read_entries(bodies[i].as_py())
                flags.append(True)
            except zip_helpers.Unreadable:
                flags.append(False)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("fetch_id"),
                batch.column("url").cast(pa.large_string()),
                batch.column("status"),
                batch.column("fetched_at"),
                pa.array(flags, type=pa.bool_()),
            ],
            schema=_arrow(READABLE_SCHEMA),
        )


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.large_string(),
        "boolean": pa.bool_(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    return pa.schema([pa.field(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])


def _ok_status() -> F.Column:
    return F.col("status") == 200


def archive_entries(archives: DataFrame) -> DataFrame:
    """Every entry of every readable archive downloaded with status 200.

    ``(fetch_id, member_pos, member_name, is_dir, size, dropped_bytes)``:
    positions from 0 in archive order, sizes uncompressed, and the bytes lossy
    UTF-8 decoding deletes from the entry.
    """
    bodies = archives.where(_ok_status() & F.col("body").isNotNull()).select("fetch_id", "body")
    return bodies.mapInArrow(_entries_task, ENTRY_SCHEMA)


def archive_members(archives: DataFrame) -> DataFrame:
    """``(fetch_id, member_pos, member_name, is_dir, size)`` of readable archives."""
    return archive_entries(archives).select(
        "fetch_id", "member_pos", "member_name", "is_dir", "size"
    )


def archive_decode_losses(archives: DataFrame) -> DataFrame:
    """Non-directory entries whose lossy decoding deletes at least one byte."""
    return archive_entries(archives).where(
        ~F.col("is_dir") & (F.col("dropped_bytes") > 0)
    ).select("fetch_id", "member_pos", "member_name", "size", "dropped_bytes")


def archive_readability(archives: DataFrame) -> DataFrame:
    """``(fetch_id, url, status, fetched_at, usable, reason)`` for every download.

    Usable means status 200 and a readable ZIP body.  Otherwise ``reason`` is
    ``network`` (NULL status), ``http_status`` (another status) or
    ``unreadable`` (status 200 with a NULL or unreadable body).
    """
    rows = archives.select("fetch_id", "url", "status", "fetched_at", "body").mapInArrow(
        _readable_task, READABLE_SCHEMA
    )
    usable = _ok_status() & F.coalesce(F.col("readable"), F.lit(False))
    reason = (
        F.when(F.col("status").isNull(), F.lit("network"))
        .when(~_ok_status(), F.lit("http_status"))
        .when(~usable, F.lit("unreadable"))
    )
    return rows.select(
        "fetch_id",
        "url",
        "status",
        "fetched_at",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        reason.alias("reason"),
    )


def archive_fetch_failures(archives: DataFrame) -> DataFrame:
    """Downloads that cannot be indexed, with the reason and whether a later one can.

    ``recovered`` is true when the same url has a usable download with a later
    ``fetched_at``.
    """
    checked = archive_readability(archives)
    last_good = checked.where("usable").groupBy("url").agg(
        F.max("fetched_at").alias("last_good")
    )
    return (
        checked.where(~F.col("usable"))
        .join(last_good, "url", "left")
        .select(
            "fetch_id",
            "url",
            "status",
            "reason",
            F.coalesce(F.col("last_good") > F.col("fetched_at"), F.lit(False)).alias(
                "recovered"
            ),
        )
    )


def deciding_downloads(archives: DataFrame) -> DataFrame:
    """Per url, the download that counts: latest ``fetched_at`` with a status.

    Ties go to the largest ``fetch_id``.  Returns ``(url, fetch_id, status,
    fetched_at, attempts)`` where ``attempts`` counts every row of the url,
    NULL status included.  One partially aggregated group-by.
    """
    return (
        archives.groupBy("url")
        .agg(
            F.max(
                F.when(
                    F.col("status").isNotNull(),
                    F.struct("fetched_at", "fetch_id", "status"),
                )
            ).alias("d"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .where(F.col("d").isNotNull())
        .select(
            "url",
            F.col("d.fetch_id").alias("fetch_id"),
            F.col("d.status").alias("status"),
            F.col("d.fetched_at").alias("fetched_at"),
            "attempts",
        )
    )


def current_downloads(archives: DataFrame) -> DataFrame:
    """Each url's deciding download, whether it is usable, and all attempts."""
    decided = deciding_downloads(archives)
    usable = archive_readability(archives).select("fetch_id", "usable")
    return decided.join(usable, "fetch_id", "left").select(
        "url", "fetch_id", "status", "fetched_at", "usable", "attempts"
    )


def archive_contents(archives: DataFrame) -> DataFrame:
    """Decoded text of each status-200 archive: ``(fetch_id, readable, content)``."""
    return (
        archives.where(_ok_status())
        .select("fetch_id", "body")
        .mapInArrow(_content_task, CONTENT_SCHEMA)
    )


def extract_corpus(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corpus rows of the downloads, and the quarantined downloads.

    Returns ``(corpus, quarantine)``.  ``corpus`` is ``(fetch_id, book_id,
    book_url, content)``: a readable status-200 archive gives its entries'
    texts joined by newlines, another non-NULL status gives ``''``.
    ``quarantine`` is ``(fetch_id, url, reason)`` for NULL statuses
    (``network``) and status-200 downloads that are unreadable.
    """
    rows = archives.select("fetch_id", "url", "status", "body").mapInArrow(_decoded_task, DECODED_SCHEMA)
    content = F.when(_ok_status(), F.col("content")).otherwise(F.lit(""))
    kept = F.col("status").isNotNull() & (~_ok_status() | F.coalesce(F.col("readable"), F.lit(False)))
    corpus = rows.where(kept).select(
        "fetch_id",
        id_from_url("url").alias("book_id"),
        F.col("url").alias("book_url"),
        content.alias("content"),
    )
    quarantine = rows.where(~kept).select(
        "fetch_id",
        "url",
        F.when(F.col("status").isNull(), F.lit("network"))
        .otherwise(F.lit("unreadable"))
        .alias("reason"),
    )
    return corpus, quarantine


def pending_downloads(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Manifest urls that still lack a usable download.

    ``(book_url, book_id, links, attempts, last_status)``: manifest rows for the
    url, download rows for it (0 if none), and the status of its latest
    download row by ``fetched_at`` then ``fetch_id`` (NULL if none).
    """
    wanted = manifest.groupBy("book_url").agg(
        F.first("book_id").alias("book_id"), F.count(F.lit(1)).alias("links")
    )
    checked = archive_readability(archives)
    per_url = checked.groupBy(F.col("url").alias("book_url")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("last"),
        F.max(F.col("usable").cast("int")).alias("any_usable"),
    )
    return (
        wanted.join(per_url, "book_url", "left")
        .where(F.coalesce(F.col("any_usable"), F.lit(0)) == 0)
        .select(
            "book_url",
            "book_id",
            "links",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            F.col("last.status").alias("last_status"),
        )
    )
