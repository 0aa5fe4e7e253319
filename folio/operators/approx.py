"""Approximate statistics with mergeable sketches.

Each estimate is one aggregate whose per-task state is a fixed-size sketch,
merged on the reduce side: HyperLogLog (Apache DataSketches, via Spark's
``hll_sketch_agg``) for distinct counts, Greenwald-Khanna (``percentile_approx``)
for quantiles, and a frequent-items sketch (``approx_top_k``) for heavy hitters.
No exact per-book word set or per-term id set is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import lower_text
from folio.operators.index import explode_tokens
from folio.operators.requests import dedup_search_requests
from folio.operators.stats import book_token_totals

# HyperLogLog sizes as log2 of the register count.  lgK 12 gives a relative
# standard error near 1.6% (within 10% at over six standard errors); lgK 14
# near 0.8% (within 5% at six).  Small sets stay exact in the sketch's list mode.
PER_KEY_LG_K = 12
GLOBAL_LG_K = 14

# Items a frequent-items sketch tracks.  A count is off by at most 3.5 / tracked of all
# requests, so a term asked for in one request of a thousand stays within 5%.
TRACKED_ITEMS = round(3.5 / (0.05 * 0.001))


def _hll(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_words_per_book(corpus: DataFrame, lg_k: int = PER_KEY_LG_K) -> DataFrame:
    """Per corpus book id, the estimated number of distinct tokens.

    Every book appears; a book with no tokens gets exactly 0.
    """
    occurrences = explode_tokens(corpus, ["book_id"], keep_empty=True)
    return occurrences.groupBy("book_id").agg(
        F.coalesce(_hll("word", lg_k), F.lit(0.0)).alias("est_words")
    )


def approx_word_book_frequency(corpus: DataFrame, lg_k: int = PER_KEY_LG_K) -> DataFrame:
    """Per corpus token, the estimated number of distinct books containing it."""
    # The sketch passes over empty strings, so every id gets a character in front.
    occurrences = explode_tokens(corpus, ["book_id"]).withColumn("id", F.concat(F.lit("#"), "book_id"))
    return occurrences.groupBy("word").agg(_hll("id", lg_k).alias("est_books"))


def approx_vocabulary_size(corpus: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """The estimated number of distinct tokens of the whole corpus, as one row."""
    occurrences = explode_tokens(corpus, [])
    return occurrences.agg(F.coalesce(_hll("word", lg_k), F.lit(0.0)).alias("est_words"))


def approx_book_length_quantiles(
    corpus: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of per-book token totals: ``(q, est_tokens)``.

    The rank error is at most ``1 / accuracy`` of the number of books.
    """
    totals = book_token_totals(corpus)
    est = totals.agg(
        F.percentile_approx("tokens", list(quantiles), accuracy).alias("v")
    )
    return est.select(
        F.posexplode("v").alias("i", "est_tokens")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("est_tokens").cast("double"),
    )


def approx_top_search_words(
    requests: DataFrame, k: int = 20, tracked: int = TRACKED_ITEMS
) -> DataFrame:
    """The ``k`` most searched terms with estimated request counts.

    Redelivered copies are dropped first (exact, by request id); the terms are
    then counted by a frequent-items sketch of bounded size in a single pass.
    """
    terms = (
        dedup_search_requests(requests)
        .where((F.col("kind") == "word") & F.col("word").isNotNull())
        .select(lower_text("word").alias("term"))
    )
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_requests")
    )
