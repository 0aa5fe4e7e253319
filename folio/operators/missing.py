"""Why a book cannot be found: the step on the way to the index that lost it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import has_token, id_from_url
from folio.operators.archives import archive_contents
from folio.operators.links import discover_manifest, rejected_links
from folio.operators.requests import missing_books


def trace_missing_books(
    listings: DataFrame, archives: DataFrame, index: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Books that are listed or asked for but not indexed: ``(book_id, requests, reason)``.

    ``reason`` names the first step that lost the book: ``rejected`` (its only links
    are ones the manifest drops), ``not_listed``, ``not_fetched``, ``fetch_failed``,
    ``no_words``, or ``not_ingested`` when its text is ready but the index is older.

    The urls of lost books are stored in ``folder`` first, so Spark knows how few they
    are when it picks their archives; other archives are not unpacked.
    """
    spark = index.sparkSession
    indexed = index.select("book_id").distinct()
    listed = discover_manifest(listings).select("book_id", "book_url").distinct()
    listed.join(indexed, "book_id", "left_anti").write.parquet(folder)
    lost_urls = spark.read.parquet(folder)

    downloads = archives.select("fetch_id", F.col("url").alias("book_url"))
    wanted = archives.join(lost_urls.select(F.col("book_url").alias("url")), "url", "left_semi")
    texts = archive_contents(wanted).where("readable").select(
        "fetch_id", F.coalesce(has_token("content"), F.lit(False)).alias("words")
    )
    # How far the best download of a book came: 1 fetched, 2 readable, 3 has words.
    step = F.when(F.col("words"), 3).when(F.col("words").isNotNull(), 2)
    reached = (
        lost_urls.join(downloads, "book_url", "left")
        .join(texts, "fetch_id", "left")
        .groupBy("book_id")
        .agg(F.max(step.when(F.col("fetch_id").isNotNull(), 1).otherwise(0)).alias("reached"))
    )
    dropped = (
        rejected_links(listings)
        .select(id_from_url("href").alias("book_id"))
        .distinct()
        .withColumn("dropped", F.lit(True))
    )
    reason = (
        F.when(F.col("reached").isNull() & F.col("dropped"), "rejected")
        .when(F.col("reached").isNull(), "not_listed")
        .when(F.col("reached") == 0, "not_fetched")
        .when(F.col("reached") == 1, "fetch_failed")
        .when(F.col("reached") == 2, "no_words")
        .otherwise("not_ingested")
    )
    return (
        reached.join(missing_books(requests, index), "book_id", "full_outer")
        .join(dropped, "book_id", "left")
        .select("book_id", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), reason.alias("reason"))
    )
