"""What was known at a moment: the latest earlier row of the same key.

Rows of one key are compared in order of time, but a key can hold a large part of all
rows.  So each day is ordered on its own, and begins with what the days before it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import id_from_url, lower_text
from folio.operators.archives import archive_readability

# A visitor who searches again after this pause begins a new session.
SESSION_PAUSE = "30 minutes"


def with_latest(rows: DataFrame, key: str, time: str, order: list[str], value: str, name: str, own: bool = True) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the row's ``key`` up to the row.

    Rows follow each other by ``time``, then by the columns in ``order``, which must
    tell them apart.  With ``own`` a row's own value counts, otherwise only earlier ones.
    """
    days = rows.withColumn("_day", F.to_date(time))
    inside = Window.partitionBy(key, "_day").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    known = F.col(value).isNotNull()
    left = days.groupBy(key, "_day").agg(F.max_by(F.when(known, F.col(value)), F.when(known, F.struct(time, *order))).alias("_left"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(key, "_day", F.last("_left", ignorenulls=True).over(before).alias("_carried"))
    return (
        days.withColumn(name, F.last(value, ignorenulls=True).over(inside))
        .join(carried, [key, "_day"], "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_day", "_carried")
    )


def clock_micros(time: str) -> Column:
    """Microseconds since 1970, read off the clock without any time zone."""
    seconds = F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def downloads_at_request(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """The download of the requested book that was current when a user asked for it.

    One row for each different book request with an id: ``request_id, book_id,
    requested_at``, and of the book's latest download with a status up to that moment
    ``fetch_id, fetched_at, status, usable`` and ``age_seconds``; NULL without one.  Ids
    are compared as typed, over all urls that hold the book.
    """
    asked = (
        requests.where((F.col("kind") == "book") & F.col("book_id").isNotNull())
        .dropDuplicates(["request_id"])
        .select("book_id", F.col("requested_at").alias("at"), F.lit(1).alias("asks"), F.col("request_id").alias("id"))
    )
    download = F.struct("fetch_id", "fetched_at", "status", "usable").alias("download")
    loaded = (
        archive_readability(archives)
        .where(F.col("status").isNotNull())
        .select(id_from_url("url").alias("book_id"), F.col("fetched_at").alias("at"), F.lit(0).alias("asks"), F.col("fetch_id").alias("id"), download)
    )
    both = loaded.unionByName(asked, allowMissingColumns=True)
    found = with_latest(both, "book_id", "at", ["asks", "id"], "download", "current").where("asks = 1")
    age = (clock_micros("at") - clock_micros("current.fetched_at")) / 1_000_000
    return found.select(F.col("id").alias("request_id"), "book_id", F.col("at").alias("requested_at"), "current.*", age.alias("age_seconds"))


def search_sessions(searches: DataFrame) -> DataFrame:
    """Each visitor's searches with their session and the search before.

    Searches that were delivered twice count once; those without a word are left out.
    Returns ``(visitor_id, search_id, searched_at, term, session_at, before)``: the
    lower-cased word, the moment at which the session began, and the term searched just
    before in the same session, NULL for its first search.
    """
    clean = (
        searches.where(F.col("word").isNotNull())
        .dropDuplicates(["search_id"])
        .select("visitor_id", "search_id", "searched_at", lower_text("word").alias("term"))
        .withColumn("this", F.struct("searched_at", "term"))
    )
    linked = with_latest(clean, "visitor_id", "searched_at", ["search_id"], "this", "last", own=False)
    new = F.col("last").isNull() | (F.col("searched_at") >= F.col("last.searched_at") + F.expr(f"INTERVAL {SESSION_PAUSE}"))
    opened = linked.withColumn("opened", F.when(new, F.col("searched_at"))).withColumn("before", F.when(~new, F.col("last.term")))
    return with_latest(opened, "visitor_id", "searched_at", ["search_id"], "opened", "session_at").select(
        "visitor_id", "search_id", "searched_at", "term", "session_at", "before"
    )


def session_table(searches: DataFrame) -> DataFrame:
    """``(visitor_id, first_at, last_at, searches)`` of every session of ``search_sessions``."""
    return searches.groupBy("visitor_id", F.col("session_at").alias("first_at")).agg(
        F.max("searched_at").alias("last_at"), F.count(F.lit(1)).alias("searches")
    )


def follow_up_searches(searches: DataFrame) -> DataFrame:
    """Which term is searched right after which, in the sessions of ``search_sessions``.

    ``(term, next_term, times, visitors, share)``, where ``share`` is the part of all
    follow-ups of ``term``.  Searching a term again is no follow-up.
    """
    pairs = searches.where(F.col("before") != F.col("term")).select(F.col("before").alias("term"), F.col("term").alias("next_term"), "visitor_id")
    by_visitor = pairs.groupBy("term", "next_term", "visitor_id").agg(F.count(F.lit(1)).alias("times"))
    counted = by_visitor.groupBy("term", "next_term").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("visitors"))
    total = counted.groupBy("term").agg(F.sum("times").alias("total"))
    return counted.join(total, "term").select("term", "next_term", "times", "visitors", (F.col("times") / F.col("total")).alias("share"))
