"""Passages that one set of books quotes from another, also with a few changed words.

A passage of 40 words with at most a tenth of them changed still has ``SEED`` words in a
row that are the same in both texts, so texts are compared only where such a run meets.
Runs near one another become one stretch, and each stretch is aligned word by word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import ship_with_tasks
from folio.functions.text import tokens
from folio.sources.store import work_root

ship_with_tasks(sys.modules[__name__])

# Words of the shortest quotation, and how many words may stand for one change.
SHORTEST = 40
WORDS_A_CHANGE = 10
# 36 unchanged words around 4 changes leave a run of at least 8; longer passages too.
SEED = 7


def _texts(df: DataFrame, key: str, folder: str) -> DataFrame:
    """``(row, key, words)`` of all different texts that are long enough."""
    words = df.where(F.col("content").isNotNull()).select(F.col("book_id").alias(key), tokens("content").alias("words"))
    long = words.where(F.size("words") >= SHORTEST - SHORTEST // WORDS_A_CHANGE).distinct()
    long.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _runs(texts: DataFrame, row: str, at: str) -> DataFrame:
    starts = F.sequence(F.lit(1), F.size("words") - (SEED - 1))
    return texts.select(F.col("row").alias(row), F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, SEED)))).alias(at, "run"))


def join_runs(hits: pd.DataFrame) -> pd.DataFrame:
    """Stretches of two texts in which equal runs follow each other at nearly the same distance."""
    slant = (hits["book_at"] - hits["at"]).to_numpy()
    order = np.lexsort((hits["at"], slant))
    at, slant = hits["at"].to_numpy()[order], slant[order]
    stretches: list[list[int]] = []  # first and last place, least and most distance
    for a, s in zip(at.tolist(), slant.tolist(), strict=True):
        for own in stretches[::-1]:
            reach = SHORTEST + (own[1] - own[0])
            if s - own[3] <= reach // WORDS_A_CHANGE and own[0] - reach <= a <= own[1] + reach:
                own[0], own[1], own[3] = min(own[0], a), max(own[1], a), max(own[3], s)
                break
        else:
            stretches.append([a, a, s, s])
    found = pd.DataFrame(stretches, columns=["first", "last", "least", "most"])
    # Beyond its last equal run a passage goes on for at most 7/3 of what lies between them.
    found["margin"] = (found["last"] - found["first"] + SEED) * 12 // 5 + SHORTEST
    return found


def align(a: np.ndarray, b: np.ndarray, shift: int, slack: int) -> tuple[np.ndarray, ...]:
    """The cheapest way through ``a`` and ``b``, word by word.

    Word ``i`` of ``a`` stands near word ``i + shift`` of ``b``, at most ``slack`` places
    off.  Returns, for each place between words of ``a``, where the way comes to it and
    where it leaves it in ``b``, and the changes made by then.  Words of ``a`` beyond the
    ends of ``b`` count as changed.
    """
    width, first = 2 * slack + 1, shift - slack
    before, after = max(-first, 0) + 1, max(len(a) + first + width - len(b), 0) + 1
    longer = np.concatenate([np.full(before, -1), b, np.full(after, -1)])
    steps = np.arange(width)
    cost, other = np.zeros((len(a) + 1, width), np.int32), np.zeros((len(a) + 1, width), bool)
    for i in range(1, len(a) + 1):
        there = before + first + i - 1
        other[i] = longer[there : there + width] != a[i - 1]
        best = cost[i - 1] + other[i]
        best[:-1] = np.minimum(best[:-1], cost[i - 1][1:] + 1)  # a word left out of b
        cost[i] = np.minimum.accumulate(best - steps) + steps  # words put in
    come, leave, spent_come, spent_leave = np.zeros((4, len(a) + 1), np.int64)
    j = int(cost[-1].argmin())
    for i in range(len(a), -1, -1):
        leave[i], spent_leave[i] = first + i + j, cost[i, j]
        if i:
            kept = cost[i - 1] + other[i]
            while cost[i, j] != kept[j] and not (j + 1 < width and cost[i, j] == cost[i - 1, j + 1] + 1):
                j -= 1
        come[i], spent_come[i] = first + i + j, cost[i, j]
        j += int(i > 0 and cost[i, j] != kept[j])
    return np.clip(come, 0, len(b)), np.clip(leave, 0, len(b)), spent_come, spent_leave


def longest_passages(come: np.ndarray, leave: np.ndarray, spent_come: np.ndarray, spent_leave: np.ndarray) -> Iterator[tuple[int, ...]]:
    """``(start, length, book start, book length, changes)`` of passages with few enough changes.

    The longest comes first.  Another follows if less than four fifths of it, or of its
    last ``SHORTEST`` words where they are a passage by themselves, lie in those so far.
    """
    places = np.arange(len(come))
    credit = np.maximum.accumulate(WORDS_A_CHANGE * spent_leave - places)
    start = np.minimum(np.searchsorted(credit, WORDS_A_CHANGE * spent_come - places, "left"), places)
    covered = np.zeros(len(come), bool)
    for end in np.argsort(start - places, kind="stable").tolist():
        begin = int(start[end])
        if end - begin < SHORTEST:
            return
        last = end - SHORTEST
        alone = WORDS_A_CHANGE * (spent_come[end] - spent_leave[last]) <= SHORTEST
        if covered[begin:end].mean() < 0.8 or (alone and covered[last:end].mean() < 0.8):
            covered[begin:end] = True
            yield begin, end - begin, int(leave[begin]), int(come[end] - leave[begin]), int(spent_come[end] - spent_leave[begin])


def _align_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for r in batch.itertuples(index=False):
            ids: dict[str, int] = {}
            a, b = (np.array([ids.setdefault(w, len(ids)) for w in part], np.int64) for part in (r.words, r.book_words))
            shift = r.least + r.begin - r.book_begin
            slack = int(r.most - r.least + (len(a) // WORDS_A_CHANGE) + 2)
            for start, length, book_start, book_length, changes in longest_passages(*align(a, b, int(shift), slack)):
                found.append((r.anthology_id, r.begin + start, length, r.book_id, r.book_begin + book_start, book_length, changes))
        yield pd.DataFrame(found, columns=["anthology_id", "start", "length", "book_id", "book_start", "book_length", "distance"])


def quoted_passages(anthologies: DataFrame, corpus: DataFrame) -> DataFrame:
    """Every passage of an anthology that stands in a book of the corpus, nearly word for word.

    A quotation has at least ``SHORTEST`` words, and one change (a word replaced, left
    out or put in) for every ``WORDS_A_CHANGE`` of them at most.  Both tables hold
    ``book_id`` and ``content``.  Returns ``(anthology_id, start, length, book_id,
    book_start, book_length, distance)``, places counted in tokens of the row's text.  A
    quotation inside a longer one from the same book is not reported again.

    A passage in thousands of books gives a row for each of them, but rows that repeat a
    text are compared once.
    """
    folder = work_root(corpus.sparkSession, "quotations")
    quoting, books = _texts(anthologies, "anthology_id", f"{folder}/quoting"), _texts(corpus, "book_id", f"{folder}/books")
    hits = _runs(quoting, "row", "at").join(_runs(books, "book_row", "book_at"), "run").select("row", "book_row", "at", "book_at")

    def stretches(pair: tuple, own: pd.DataFrame) -> pd.DataFrame:
        found = join_runs(own)
        found.insert(0, "book_row", pair[1])
        found.insert(0, "row", pair[0])
        return found

    kinds = "row long, book_row long, first long, last long, least long, most long, margin long"
    near = hits.groupBy("row", "book_row").applyInPandas(stretches, kinds)
    begin = F.greatest(F.col("first") - F.col("margin"), F.lit(0))
    end = F.col("last") + SEED + F.col("margin")
    slack = (end - begin) / WORDS_A_CHANGE + 2
    book_begin = F.greatest((begin + F.col("least") - slack).cast("long"), F.lit(0))
    book_end = (end + F.col("most") + slack).cast("long")
    parts = near.select("*", begin.alias("begin"), end.alias("end"), book_begin.alias("book_begin"), book_end.alias("book_end"))
    cut = lambda words, start, stop: F.slice(words, (F.col(start) + 1).cast("int"), (F.col(stop) - F.col(start)).cast("int"))
    texts = (
        parts.join(quoting, "row").withColumn("words", cut("words", "begin", "end"))
        .join(books.select(F.col("row").alias("book_row"), "book_id", F.col("words").alias("book_words")), "book_row")
        .where("book_id <> anthology_id")
        .select("anthology_id", "book_id", "begin", "book_begin", "least", "most", "words", cut("book_words", "book_begin", "book_end").alias("book_words"))
    )
    found = texts.mapInPandas(
        _align_stretches, "anthology_id string, start long, length long, book_id string, book_start long, book_length long, distance long"
    )
    before = Window.partitionBy("anthology_id", "book_id").orderBy("start", F.desc("length"), "distance", "book_start", "book_length")
    reach = F.max(F.col("start") + F.col("length")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reach", reach).where("reach IS NULL OR start + length > reach").drop("reach")
