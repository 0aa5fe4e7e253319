"""Downloading every page or archive that still lacks a usable copy, run after run."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import ship_with_tasks
from folio.functions.archive import Unreadable, read_entries
from folio.sources.fetch import fetch_urls

ship_with_tasks(sys.modules[__name__])

STORED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("usable", T.BooleanType()),
    ]
)


@F.udf(T.BooleanType(), useArrow=True)
def _is_archive(body):
    try:
        read_entries(body)
    except Unreadable:
        return False
    return True


def request_once(pending: DataFrame) -> DataFrame:
    """One HTTP request for every pending url."""
    return fetch_urls(pending, retries=0)


def is_archive() -> Column:
    """A reply of status 200 whose body is a readable ZIP archive."""
    return F.coalesce(F.col("status") == 200, F.lit(False)) & _is_archive("body")


def is_page() -> Column:
    """A reply of status 200 with a body."""
    return F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("body").isNotNull()


def harvest(
    urls: DataFrame,
    root: str,
    request: Callable[[DataFrame], DataFrame],
    usable: Column,
    attempts: int | None = 5,
    runs: int | None = None,
) -> DataFrame:
    """Request each ``url`` until a reply is ``usable``; every reply is stored.

    Each run asks once for every url that has no usable reply yet and appends the
    replies, failures included, to the table at ``root``.  The next run starts from
    that table, so a stopped harvest goes on where it was and nothing usable is
    fetched twice.  A url is given up after ``attempts`` replies (None: never), and
    the job ends when a run brings nothing new or after ``runs`` runs.

    ``request`` takes ``(url, attempt)``, attempts numbered from 1, and returns
    ``url, attempt, status, body, error``, and ``fetched_at`` if it knows it.  Returns
    the stored table: these columns, a ``fetch_id`` for each reply, and ``usable``.
    """
    spark = urls.sparkSession
    wanted = urls.where(F.col("url").isNotNull()).select("url").distinct()
    spark.createDataFrame([], STORED_SCHEMA).write.mode("append").parquet(root)
    done = 0
    while runs is None or done < runs:
        stored = spark.read.schema(STORED_SCHEMA).parquet(root)
        tried = stored.groupBy("url").agg(F.max("attempt").alias("last"), F.max("usable").alias("usable"))
        pending = (
            wanted.join(tried, "url", "left")
            .where(~F.coalesce("usable", F.lit(False)))
            .select("url", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("attempt"))
        )
        if attempts is not None:
            pending = pending.where(F.col("attempt") <= attempts)
        before, newest = stored.agg(F.count(F.lit(1)), F.coalesce(F.max("fetch_id"), F.lit(-1))).first()
        replies = request(pending)
        at = F.col("fetched_at") if "fetched_at" in replies.columns else F.localtimestamp()
        numbered = replies.withColumn("fetch_id", F.monotonically_increasing_id() + newest + 1)
        numbered.withColumns({"fetched_at": at.cast("timestamp_ntz"), "usable": usable}).select(
            STORED_SCHEMA.fieldNames()
        ).write.mode("append").parquet(root)
        done += 1
        if spark.read.schema(STORED_SCHEMA).parquet(root).count() == before:
            break
    return spark.read.schema(STORED_SCHEMA).parquet(root)


def harvest_archives(
    urls: DataFrame,
    root: str,
    request: Callable[[DataFrame], DataFrame] = request_once,
    attempts: int | None = 5,
    runs: int | None = None,
) -> DataFrame:
    """Request each ``url`` until a reply is a readable archive (see ``harvest``).

    Returns ``url, attempt, status, body, error`` of every stored reply.
    """
    return harvest(urls, root, request, is_archive(), attempts, runs).select("url", "attempt", "status", "body", "error")
