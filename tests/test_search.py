"""Single-key and batch searches, request answering, and their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import rows
from folio.operators import requests as request_ops
from folio.operators import search
from folio.operators.index import build_word_index

# A made-up small corpus: ids that look numeric, accents, contractions, empty texts.
SMALL_CORPUS = [
    ("1", "The fish, the FISH! One fish."),
    ("2", "Red fish; blue fish."),
    ("10", "fish fish"),
    ("12-0", "Été été don't"),
    ("007", "bond"),
    ("7", "seven"),
    ("3", ""),
    ("4", "*** !!!"),
    ("5", None),
]


@pytest.fixture(scope="module")
def index(spark):
    corpus = spark.createDataFrame(
        [(b, None, t) for b, t in SMALL_CORPUS], "book_id string, book_url string, content string"
    )
    return build_word_index(corpus).cache()


def test_search_word(index):
    assert rows(search.search_word(index, "FISH", 2)) == [("1", "fish", 3), ("10", "fish", 2)]
    for word in ["whale", "don't", "red fish", "x' OR '1'='1", " fish"]:
        assert rows(search.search_word(index, word)) == []
    assert rows(search.search_word(index, "fish", 0)) == []
    with pytest.raises(ValueError):
        search.search_word(index, "fish", -1)
    with pytest.raises(ValueError):
        search.search_word(index, None)


def test_search_book(index):
    assert rows(search.search_book(index, "2", 2)) == [("fish", 2), ("blue", 1)]
    assert rows(search.search_book(index, "7")) == [("seven", 1)]
    assert rows(search.search_book(index, "12-0", 1)) == [("été", 2)]
    assert rows(search.search_book(index, "2", 0)) == []
    for unknown in ["3", "4", "5", "999", "07", " 7"]:
        with pytest.raises(search.UnknownBook, match=unknown.strip()):
            search.search_book(index, unknown)
    with pytest.raises(ValueError):
        search.search_book(index, "2", -1)


def test_batch_searches_agree_with_single_searches(spark, index):
    words = spark.createDataFrame([("fish",), ("été",), ("whale",)], "word string")
    batch = rows(search.top_books_per_word(index, words, 2))
    for w in ["fish", "été", "whale"]:
        single = rows(search.search_word(index, w, 2))
        mine = sorted((r for r in batch if r[0] == w), key=lambda r: r[1])
        assert [(b, w2, c) for w2, _, b, c in mine] == single
    per_book = rows(search.top_words_per_book(index, 2))
    for book in ["1", "2", "12-0", "007"]:
        mine = sorted((r for r in per_book if r[0] == book), key=lambda r: r[1])
        assert [(w, c) for _, _, w, c in mine] == rows(search.search_book(index, book, 2))


@settings(max_examples=8, deadline=None)
@given(k=st.integers(min_value=0, max_value=6))
def test_top_k_is_prefix_of_top_k_plus_one(index, k):
    assert rows(search.search_word(index, "fish", k)) == rows(search.search_word(index, "fish", k + 1))[:k]


# A made-up request log: copies, mixed case, blank and NULL inputs, bad limits.
REQUESTS = [
    (1, "word", "FISH", None, None),
    (1, "word", "FISH", None, None),
    (2, "word", "fish", None, 1),
    (3, "word", "whale", None, None),
    (4, "word", None, None, None),
    (5, "word", "fish", None, 0),
    (6, "book", None, "2", 2),
    (7, "book", None, "999", None),
    (8, "book", None, None, None),
    (9, "book", None, "1", -1),
    (10, "word", "  ", None, None),
]


@pytest.fixture(scope="module")
def requests(spark):
    t = dt.datetime(2026, 3, 1, 12, 0)
    return spark.createDataFrame(
        [(i, t, t, kind, w, b, k, "cli") for i, kind, w, b, k in REQUESTS],
        "request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, kind string, "
        "word string, book_id string, max_rows int, source string",
    )


def test_answer_search_requests(requests, index):
    got = sorted(rows(search.answer_search_requests(requests, index)))
    assert got == [
        (1, "word", 1, "1", "fish", 3),
        (1, "word", 2, "10", "fish", 2),
        (1, "word", 3, "2", "fish", 2),
        (2, "word", 1, "1", "fish", 3),
        (6, "book", 1, "2", "fish", 2),
        (6, "book", 2, "2", "blue", 1),
    ]


def test_unanswered_search_requests(requests, index):
    got = sorted(rows(search.unanswered_search_requests(requests, index)))
    assert got == [
        (3, "word", "unknown_word"),
        (4, "word", "missing_input"),
        (5, "word", "bad_limit"),
        (7, "book", "unknown_book"),
        (8, "book", "missing_input"),
        (9, "book", "bad_limit"),
        (10, "word", "unknown_word"),
    ]


def test_multi_term_and_prefix_search(spark, index):
    terms = search.query_terms(spark, "The FISH, the!")
    assert terms == ["fish", "the"]
    assert rows(search.search_all_terms(index, terms)) == [(1, "1", 5, 2)]
    assert rows(search.search_all_terms(index, [])) == []
    assert rows(search.search_word_prefix(index, "F", 2)) == [(1, "1", 3, 1), (2, "10", 2, 1)]
    with pytest.raises(ValueError):
        search.search_word_prefix(index, "")


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_suggestions_match_brute_force(spark, index):
    t = dt.datetime(2026, 3, 1, 12, 0)
    typed = ["fsh", "Fishh", " sevn ", "bnod", "zzzzzz", "fish", "étè", "blu"]
    reqs = spark.createDataFrame(
        [(i, t, t, "word", w, None, None, "web") for i, w in enumerate(typed)],
        "request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, kind string, "
        "word string, book_id string, max_rows int, source string",
    )
    got = sorted(rows(search.fuzzy_word_suggestions(reqs, index)))
    vocab = {}
    for b, w, _ in rows(index):
        vocab.setdefault(w, set()).add(b)
    want = []
    for q in sorted({w.lower().strip() for w in typed} - set(vocab)):
        cands = [(levenshtein(q, w), w) for w in vocab]
        cands = [(d, w) for d, w in cands if d <= 2]
        if not cands:
            continue
        best = min(d for d, _ in cands)
        ranked = sorted((-len(vocab[w]), w) for d, w in cands if d == best)[:3]
        want += [(q, r + 1, w, best, -nb) for r, (nb, w) in enumerate(ranked)]
    assert got == sorted(want)


def test_fuzzy_suggestions_for_long_words_match_brute_force(spark):
    random = np.random.default_rng(6)
    letters = list("abcé")
    words = {"".join(random.choice(letters, n)) for n in random.integers(5, 19, 400)}
    typed = set()
    for word in sorted(words):
        marks = list(word)
        for _ in range(random.integers(1, 4)):
            at = int(random.integers(len(marks)))
            marks[at : at + int(random.integers(2))] = random.choice(["", "a", "é"])
        typed.add("".join(marks))
    table = spark.createDataFrame([("1", w, 1) for w in words], "book_id string, word string, count bigint")
    asked = spark.createDataFrame([("word", w) for w in [*typed, "ab" * 2500]], "kind string, word string")
    found = search.fuzzy_word_suggestions(asked, table, per_query=1000).collect()
    wanted = set()
    for query in typed - words - {""}:
        near = [(levenshtein(query, w), w) for w in words if abs(len(w) - len(query)) <= 2]
        best = min((d for d, _ in near), default=3)
        wanted |= {(query, w, d) for d, w in near if d == best <= 2}
    assert {(r["query"], r["suggestion"], r["distance"]) for r in found} == wanted
    assert len(found) == len(wanted) > 300


def test_fuzzy_suggestions_expand_only_short_words(spark, monkeypatch):
    # Odd rows made up for the test: repeated index rows, NULL words, empty searches.
    table = spark.createDataFrame(
        [("1", "lanterns", 2), ("1", "lanterns", 2), ("2", "lanterns", 1), ("1", "landers", 1), ("1", None, 1), ("3", "", 1)],
        "book_id string, word string, count bigint",
    )
    asked = spark.createDataFrame([("word", w) for w in ["lantersn", "lanter", None, "", "  "]], "kind string, word string")
    expanded, expand = [], search._deletion_variants

    def recorded(words, col, max_edits):
        expanded.extend(r[0] for r in words.select(col).collect() if col == "word")
        return expand(words, col, max_edits)

    monkeypatch.setattr(search, "_deletion_variants", recorded)
    assert sorted(rows(search.fuzzy_word_suggestions(asked, table))) == [
        ("lanter", 1, "lanterns", 2, 2),
        ("lanter", 2, "landers", 2, 1),
        ("lantersn", 1, "lanterns", 2, 2),
        ("lantersn", 2, "landers", 2, 1),
    ]
    # Eight letters have 37 deletion variants, but six pairs of segments.
    assert expanded == ["landers"]


def test_sql_view_searches(spark, index):
    view = search.register_index(index, "test_word_counts")
    assert rows(search.sql_search_word(spark, view, "FISH", 2)) == [("1", "fish", 3), ("10", "fish", 2)]
    assert rows(search.sql_search_word(spark, view, "x' OR '1'='1")) == []
    assert rows(search.sql_search_book(spark, view, "2", 2)) == [("fish", 2), ("blue", 1)]
    with pytest.raises(search.UnknownBook):
        search.sql_search_book(spark, view, "07")


def test_ranking_above_the_window_limit_threshold_is_the_same(spark, index):
    words = spark.createDataFrame([("fish",), ("été",)], "word string")
    want = sorted(rows(search.top_books_per_word(index, words, 2)))
    old = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    try:
        got = sorted(rows(search.top_books_per_word(index, words, 2)))
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", old)
    assert got == want



def test_hours_and_delays_ignore_the_session_time_zone(spark):
    # A made-up request on the night the clocks go forward in Berlin.
    log = spark.sql(
        "SELECT 1L AS request_id, timestamp_ntz'2026-03-29 02:10:30.5' AS requested_at, "
        "timestamp_ntz'2026-03-29 03:20:30.75' AS logged_at, 'word' AS kind, 'web' AS source"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        hour = log.transform(request_ops.hourly_search_volume).first()["hour"]
        delay = log.transform(request_ops.late_search_requests).first()["delay_seconds"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (str(hour), delay) == ("2026-03-29 02:00:00", 4200.25)


def test_exposure_counts_answers_without_writing_them_out(spark):
    # Made up: a million searches for one word of a thousand books would give a billion answer rows.
    books = spark.range(1000).selectExpr("lpad(id, 4, '0') AS book_id", "'sea' AS word", "2000 - id AS count")
    asked = spark.range(1_000_000).selectExpr(
        "id AS request_id", "'word' AS kind", "'Sea' AS word", "string(NULL) AS book_id", "if(id < 10, 1, 1000) AS max_rows"
    )
    found = {b: tuple(r) for b, *r in rows(search.book_result_exposure(asked, books))}
    assert len(found) == 1000
    assert found["0000"] == (1_000_000, 1_000_000, 1_000_000, 1)
    assert found["0001"] == found["0999"] == (999_990, 0, 999_990, 1)


def test_answers_of_every_size_are_the_first_rows_of_their_list(spark):
    books = spark.range(40).selectExpr("lpad(id, 2, '0') AS book_id", "'sea' AS word", "100 - id AS count")
    asked = spark.range(-1, 50).selectExpr(
        "id AS request_id", "'word' AS kind", "'sea' AS word", "string(NULL) AS book_id", "int(id) AS max_rows"
    )
    found = sorted((r, rank, b) for r, _, rank, b, _, _ in rows(search.answer_search_requests(asked, books)))
    assert found == [(k, i + 1, f"{i:02}") for k in range(1, 50) for i in range(min(k, 40))]
