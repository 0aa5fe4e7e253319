"""Similar books, approximate statistics and learning jobs, against exact or planted answers."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows
from folio.operators import approx
from folio.sources.tables import read_book_texts, read_search_requests, table_path


def _index(spark, sets: dict[str, list[str]]):
    data = [(b, w, 1 + (i % 3)) for b, ws in sets.items() for i, w in enumerate(ws)]
    return spark.createDataFrame(data, "book_id string, word string, count bigint")


def _brute_force_pairs(sets: dict[str, list[str]], t: float):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= t:
            out[(a, b)] = (len(sa & sb), j)
    return out


# Made-up vocabularies: near-identical editions, a superset book, and strangers.
SETS = {
    "a": [f"w{i}" for i in range(50)],
    "a-0": [f"w{i}" for i in range(50)],
    "b": [f"w{i}" for i in range(45)] + ["x1", "x2"],
    "c": [f"w{i}" for i in range(10)] + [f"y{i}" for i in range(40)],
    "d": [f"z{i}" for i in range(5)],
    "e": [f"z{i}" for i in range(4)],
    "f": ["w1"],
    "big": [f"w{i}" for i in range(50)] + [f"q{i}" for i in range(500)],
}


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def _exact_tokens(folder):
    con = duckdb.connect()
    from folio.operators.index import TOKENS_SQL

    con.execute(f"CREATE VIEW book_texts AS SELECT * FROM '{folder}/book_texts.parquet'")
    return con.execute(TOKENS_SQL).fetchall(), con


def test_distinct_estimates_within_bounds(spark, sf01):
    corpus = read_book_texts(spark, table_path(sf01, "book_texts"))
    toks, con = _exact_tokens(sf01)
    per_book, per_word = defaultdict(set), defaultdict(set)
    for b, w in toks:
        per_book[b].add(w)
        per_word[w].add(b)
    books = {r[0] for r in con.execute("SELECT DISTINCT book_id FROM book_texts").fetchall()}
    est_books = dict(rows(approx.approx_distinct_words_per_book(corpus)))
    assert set(est_books) == books
    for b in books:
        exact = len(per_book.get(b, ()))
        assert (est_books[b] == 0) if exact == 0 else abs(est_books[b] - exact) <= 0.1 * exact
    est_words = dict(rows(approx.approx_word_book_frequency(corpus)))
    assert set(est_words) == set(per_word)
    assert all(abs(est_words[w] - len(bs)) <= 0.1 * len(bs) for w, bs in per_word.items())
    (vocab,) = rows(approx.approx_vocabulary_size(corpus))[0]
    assert abs(vocab - len(per_word)) <= 0.05 * len(per_word)


def test_length_quantiles_within_rank_bounds(spark, sf01):
    corpus = read_book_texts(spark, table_path(sf01, "book_texts"))
    toks, con = _exact_tokens(sf01)
    totals = Counter(b for b, _ in toks)
    books = [r[0] for r in con.execute("SELECT DISTINCT book_id FROM book_texts").fetchall()]
    values = sorted(totals.get(b, 0) for b in books)
    n = len(values)
    for q, est in rows(approx.approx_book_length_quantiles(corpus)):
        lo = sum(v < est for v in values)
        hi = sum(v <= est for v in values)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_search_terms_within_bounds(spark, sf01):
    reqs = read_search_requests(spark, table_path(sf01, "search_requests"))
    exact = dict(
        rows(
            reqs.where("kind = 'word' AND word IS NOT NULL")
            .groupBy(F.lower("word").alias("t"))
            .agg(F.count_distinct("request_id"))
        )
    )
    got = dict(rows(approx.approx_top_search_words(reqs, 20)))
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[19]
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.05 * exact[term]
    for term, c in exact.items():
        if c > 1.1 * twentieth:
            assert term in got


# Made-up books drawn from two disjoint vocabularies, for the learning jobs.
def _two_topic_index(spark):
    a = [f"sea{i}" for i in range(30)]
    b = [f"hill{i}" for i in range(30)]
    data = []
    for n in range(12):
        words = a if n % 2 == 0 else b
        data += [(f"book{n}", w, 1 + (i + n) % 4) for i, w in enumerate(words)]
    return spark.createDataFrame(data, "book_id string, word string, count bigint")
