"""Ingest jobs: corpus to stored index, merges into it, and a copy ordered by word."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.text import id_from_url
from folio.operators import archives as archive_ops
from folio.operators import links as links_ops
from folio.operators.index import (
    WORD_INDEX_SQL,
    build_word_index,
    explode_tokens,
    order_for_storage,
)
from folio.plans.harvest import harvest, is_archive, is_page, request_once
from folio.sources.store import checkpoint_root, new_version, read_current, write_version
from folio.sources.tables import INDEX_SCHEMA

# Takes (url, attempt) rows and returns their replies, as harvests do.
Request = Callable[[DataFrame], DataFrame]

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("folder", T.StringType())]
)
# Progress step number recorded once the corpus has been staged by batch.
STAGED = -1
# Tasks that share the texts of one batch, so that a huge book is not one task's work.
TEXT_SLICES = 16

# DuckDB statements that state what the ingest jobs return, over tables
# registered as views under their own names.
MERGED_INDEX_SQL = f"""
WITH fresh AS ({WORD_INDEX_SQL})
SELECT book_id, word, count FROM fresh
UNION ALL
SELECT book_id, word, count FROM word_counts
WHERE book_id NOT IN (SELECT book_id FROM fresh)
"""

INDEX_BY_WORD_SQL = "SELECT book_id, word, count FROM word_counts"


def store_index(index: DataFrame, root: str) -> DataFrame:
    """Store ``index`` at ``root`` as its new current version and read it back.

    Rows are written ordered by book id, then count, both descending, which is
    the order the book search scans best.  The previous version stays on disk
    but is no longer current, so no row of it is visible to readers.
    """
    write_version(order_for_storage(index.select("book_id", "word", "count")), root)
    return read_index(index.sparkSession, root)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the index stored at ``root``."""
    return read_current(spark, root, INDEX_SCHEMA)


def ingest_index(corpus: DataFrame, root: str) -> DataFrame:
    """Build the word index of ``corpus`` and store it as the new index at ``root``.

    Running it twice leaves the same stored rows as running it once.
    """
    return store_index(build_word_index(corpus), root)


def merge_books(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the stored rows of every book that has rows in ``fresh``.

    Books only in ``stored`` keep their rows; a book in both keeps only its fresh
    rows, so its counts are replaced, not added, and words it no longer uses
    disappear.  Ids match as exact strings.
    """
    fresh = fresh.select("book_id", "word", "count")
    fresh_books = fresh.select("book_id").distinct()
    kept = stored.select("book_id", "word", "count").join(fresh_books, "book_id", "left_anti")
    return kept.unionByName(fresh)


def upsert_books(stored: DataFrame, corpus: DataFrame, root: str) -> DataFrame:
    """Index ``corpus``, merge it into ``stored`` and store the result at ``root``.

    The merged rows become one new version, so readers see either the old index
    or the merged one, never a mix.
    """
    # Stored once: the merge reads the fresh rows twice.
    checkpoint_root(corpus.sparkSession)
    return store_index(merge_books(stored, build_word_index(corpus).checkpoint()), root)


def rewrite_by_word(index: DataFrame, root: str) -> DataFrame:
    """Store a copy of ``index`` ordered by word, then book id.

    ``repartitionByRange`` on ``(word, book_id)`` gives each output file a
    contiguous word range, so a word search reads the few files whose Parquet
    statistics cover its word.  The book id as second key lets a word used by
    very many books span several files instead of one oversized task.
    """
    spark = index.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        index.select("book_id", "word", "count")
        .repartitionByRange(parts, F.col("word"), F.col("book_id"))
        .sortWithinPartitions("word", "book_id")
    )
    write_version(ordered, root)
    return read_index(spark, root)


def ingest_from_listings(
    listings: DataFrame,
    archives: DataFrame,
    root: str,
    prefix: str = links_ops.MIRROR_PREFIX,
    excluded_suffix: str = links_ops.EXCLUDED_SUFFIX,
) -> dict:
    """The whole ingest: listing pages to manifest, downloads to text, text to index.

    Every manifest row contributes its url's current download under its book
    id, so a link listed twice counts twice.  The current download of a url is
    its latest row with a status; a status other than 200, or no download at
    all, contributes nothing (empty text), and an unreadable archive is
    quarantined.

    Archive texts are tokenized and counted per download inside the tasks that
    decode them, so only ``(fetch_id, word, count)`` rows are shuffled, never
    archive bodies or texts.  Each url's count rows are then weighted by the
    number of manifest rows naming it and summed per ``(book_id, word)``.

    Returns a dict of DataFrames: ``index`` (the stored index, read back),
    ``pages_without_fetch``, ``links_without_download`` and ``quarantine``.
    """
    manifest = links_ops.discover_manifest(listings, prefix, excluded_suffix)
    index, reports, counts = index_links(manifest, archives, root)
    stored = store_index(index, root)
    counts.unpersist()
    reports["pages_without_fetch"] = links_ops.urls_without_page(listings)
    return {"index": stored, **reports}


def ingest_from_web(
    urls: DataFrame,
    root: str,
    request_pages: Request = request_once,
    request_archives: Request = request_once,
    attempts: int | None = 5,
) -> dict[str, DataFrame]:
    """One run from listing urls to the stored word index.

    Requests every listing ``url`` until a page arrives, then every archive that the
    pages name until a readable one does, and stores the index of what arrived below
    ``root``.  All replies are kept there, so a run that was stopped goes on with what
    is missing, and the earlier index stays readable until the new one is complete.
    A link listed twice counts twice; links that share a book id add up.

    Returns ``index``, and as reports ``pages_without_fetch``, ``links_without_download``
    and ``replies``, every stored reply without its body.
    """
    pages = harvest(urls, f"{root}/pages", request_pages, is_page(), attempts)
    html = F.make_valid_utf8(F.col("body").cast("string")).alias("html")
    listings = pages.select(F.col("fetch_id").alias("page_id"), "url", "status", "fetched_at", html)
    manifest = links_ops.discover_manifest(listings)
    wanted = manifest.select(F.col("book_url").alias("url"))
    archives = harvest(wanted, f"{root}/archives", request_archives, is_archive(), attempts)

    index, reports, counts = index_links(manifest, archives.where("usable"), root)
    stored = store_index(index, f"{root}/index")
    counts.unpersist()
    asked = urls.where(F.col("url").isNotNull()).select("url").distinct()
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), F.max("usable").alias("usable"))
    without = asked.join(fetches, "url", "left").where(~F.coalesce("usable", F.lit(False)))
    return {
        "index": stored,
        "pages_without_fetch": without.select("url", F.coalesce("fetches", F.lit(0)).alias("fetches")),
        "links_without_download": reports["links_without_download"],
        "replies": pages.unionByName(archives).drop("body"),
    }


def index_links(
    manifest: DataFrame, archives: DataFrame, root: str
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """The word index of a manifest's links, its reports, and the counts it holds cached.

    What each url needs is stored first, in a small table under ``root``.  Spark then
    knows its size and can pick out the archives that count without moving the
    others; only those are unpacked.  The caller frees the counts when the index is
    stored.
    """
    spark = manifest.sparkSession
    per_url = manifest.groupBy("book_url").agg(
        F.first("book_id").alias("book_id"), F.count(F.lit(1)).alias("links")
    )
    decided = archive_ops.deciding_downloads(archives).select(
        F.col("url").alias("book_url"), "fetch_id", "status"
    )
    folder = f"{root}/links/{new_version()}"
    per_url.join(decided, "book_url", "left").write.parquet(folder)
    wanted = spark.read.parquet(folder)
    ok = wanted.where(F.col("status") == 200)

    counting = archives.join(ok.select("fetch_id"), "fetch_id", "left_semi")
    counts = (
        explode_tokens(
            archive_ops.archive_contents(counting), ["fetch_id", "readable"], keep_empty=True
        )
        .groupBy("fetch_id", "readable", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    index = (
        ok.join(counts.where(F.col("readable") & F.col("word").isNotNull()), "fetch_id")
        .groupBy("book_id", "word")
        .agg(F.sum(F.col("n") * F.col("links")).cast("long").alias("count"))
    )
    unreadable = counts.where(~F.col("readable")).select("fetch_id").distinct()
    quarantine = ok.join(unreadable, "fetch_id").select(
        "fetch_id", F.col("book_url").alias("url"), F.lit("unreadable").alias("reason")
    )
    # Written down while the counts are cached, so reading it later unpacks nothing.
    checkpoint_root(spark)
    reports = {
        "links_without_download": wanted.where(F.col("fetch_id").isNull()).select(
            "book_url", "book_id", "links"
        ),
        "quarantine": quarantine.checkpoint(eager=True),
    }
    return index, reports, counts


def ingest_new_books(
    listings: DataFrame, archives: DataFrame, stored: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Index only the listed books that ``stored`` lacks, and store old and new rows together.

    Archives of indexed books are not unpacked.  A new book without words gets no rows,
    so the next run looks at it again.  Running the job on its own result changes
    nothing.  Returns ``index``, ``links_without_download`` and ``quarantine``.
    """
    indexed = stored.select("book_id").distinct()
    manifest = links_ops.discover_manifest(listings).join(indexed, "book_id", "left_anti")
    fresh, reports, counts = index_links(manifest, archives, root)
    index = store_index(stored.select("book_id", "word", "count").unionByName(fresh), root)
    counts.unpersist()
    return {"index": index, **reports}


def ingest_in_batches(
    corpus: DataFrame,
    root: str,
    batches: int = 16,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Ingest ``corpus`` batch by batch, with a durable progress record.

    The corpus is first staged once, split by a hash of the book id into
    ``batches`` folders, so all rows of a book fall in the same batch and each
    batch later reads only its own folder.  Each batch's index rows are then
    written to a folder of their own and only afterwards recorded in
    ``<root>/_progress``.  A rerun skips recorded batches and redoes a batch that
    was written but not recorded; that half-finished folder is never read, so
    no book is counted twice.  When every batch is recorded, their rows are
    stored as the index at ``<root>/index`` and returned.

    ``stop_after`` ends the run after that many newly finished steps (staging
    or batches), as a stop would, and returns None.
    """
    spark = corpus.sparkSession
    progress_path = f"{root}/_progress"
    try:
        done_rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        done_rows = []
    # The progress record has one row per finished step, so it stays tiny.
    done: dict[int, str] = {}
    for row in done_rows:
        done.setdefault(row["batch"], row["folder"])
    finished = 0

    def record(step: int, folder: str) -> None:
        spark.createDataFrame([(step, folder)], PROGRESS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(progress_path)
        done[step] = folder

    if STAGED not in done:
        folder = f"{root}/staged/attempt={new_version()}"
        (
            corpus.select("book_id", "content")
            .withColumn("batch", F.pmod(F.xxhash64("book_id"), F.lit(batches)))
            .repartition("batch", F.pmod(F.xxhash64("content"), F.lit(TEXT_SLICES)))
            .write.partitionBy("batch")
            .parquet(folder)
        )
        record(STAGED, folder)
        finished += 1
    staged = spark.read.schema("book_id string, content string, batch long").parquet(done[STAGED])
    # The staged batches count, not the argument: a rerun may pass another number.
    steps = sorted(r["batch"] for r in staged.select("batch").distinct().collect())
    for b in steps:
        if b in done:
            continue
        if stop_after is not None and finished >= stop_after:
            return None
        folder = f"{root}/batches/batch={b}/attempt={new_version()}"
        rows = staged.where(F.col("batch") == b).select("book_id", "content")
        build_word_index(rows).write.parquet(folder)
        record(b, folder)
        finished += 1
    if not steps:
        return store_index(spark.createDataFrame([], INDEX_SCHEMA), f"{root}/index")
    complete = spark.read.schema(INDEX_SCHEMA).parquet(*[done[b] for b in steps])
    return store_index(complete, f"{root}/index")


def index_latest_downloads(archives: DataFrame) -> DataFrame:
    """The index of every url's latest download, summed over urls sharing a book id.

    Each url's latest row with a status decides its text; a status other than
    200 gives no words and an unreadable archive gives none either.  Texts are
    counted per download in the decoding tasks, so only count rows shuffle.
    """
    decided = archive_ops.deciding_downloads(archives).where(F.col("status") == 200)
    counts = (
        archive_ops.archive_contents(archives)
        .where("readable")
        .transform(lambda df: explode_tokens(df, ["fetch_id"]))
        .groupBy("fetch_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.join(decided.select("fetch_id", "url"), "fetch_id")
        .groupBy(id_from_url("url").alias("book_id"), "word")
        .agg(F.sum("n").cast("long").alias("count"))
    )
