"""Tokenizer, word index, storage order and index merges on hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows
from folio.functions.text import id_from_url, is_blank, is_single_token, strip_white_space, tokens
from folio.operators.index import build_word_index, order_for_storage, tokenize_corpus
from folio.plans.ingest import ingest_in_batches, ingest_index, merge_books, read_index

TOKEN_CASES = [
    ("The fish, the FISH!", ["the", "fish", "the", "fish"]),
    ("don't well-known", ["don", "t", "well", "known"]),
    ("_very_ snake_case", ["_very_", "snake_case"]),
    ("3.14 1,000", ["3", "14", "1", "000"]),
    ("\u00c9t\u00e9 Stra\u00dfe ni\u00f1o", ["\u00e9t\u00e9", "stra\u00dfe", "ni\u00f1o"]),
    ("cafe\u0301s", ["cafe", "s"]),
    ("x\u00b2 \u00bd \u2167", ["x\u00b2", "\u00bd", "\u2177"]),
    ("\u4f60\u597d\u4e16\u754c ok", ["\u4f60\u597d\u4e16\u754c", "ok"]),
    ("\u039f\u0394\u039f\u03a3", ["\u03bf\u03b4\u03bf\u03c2"]),
    ("\u0130stanbul", ["i", "stanbul"]),
    ("\ufeffTitle\r\nline", ["title", "line"]),
    ("a\u00a0b\u200bc", ["a", "b", "c"]),
    ("\uff21\uff22\uff23", ["\uff41\uff42\uff43"]),
    ("", []),
    ("*** !!!", []),
]


def test_tokens_match_expected(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", tokens("t").alias("w")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i][0]


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([("1", None)], "book_id string, content string")
    assert tokenize_corpus(df).count() == 0


def test_id_from_url_and_word_checks(spark):
    df = spark.createDataFrame(
        [
            ("http://m.example/1/101.zip", "101"),
            ("http://m.example/1/102-0.zip", "102-0"),
            ("http://m.example/103.txt.zip", "103"),
            ("http://m.example/1/", ""),
            ("plain", "plain"),
        ],
        "u string, want string",
    )
    for r in df.select(id_from_url("u").alias("got"), "want").collect():
        assert r["got"] == r["want"]
    checks = spark.createDataFrame(
        [("fish", True), ("Fish", False), ("two words", False), ("don't", False), ("", False)],
        "w string, want boolean",
    )
    for r in checks.select(is_single_token("w").alias("got"), "want").collect():
        assert r["got"] == r["want"]
    blanks = spark.createDataFrame([("  　 x \t",)], "w string")
    r = blanks.select(strip_white_space("w").alias("s"), is_blank("w").alias("b")).first()
    assert r["s"] == "x" and r["b"] is False


# A made-up small corpus covering repeated ids, ids that look numeric, and empty texts.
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
    ("6", "echo"),
    ("6", "Echo echo"),
]

SMALL_INDEX = {
    ("1", "fish"): 3, ("1", "the"): 2, ("1", "one"): 1,
    ("2", "fish"): 2, ("2", "blue"): 1, ("2", "red"): 1,
    ("10", "fish"): 2,
    ("12-0", "été"): 2, ("12-0", "don"): 1, ("12-0", "t"): 1,
    ("007", "bond"): 1, ("7", "seven"): 1,
    ("6", "echo"): 3,
}


@pytest.fixture()
def small_corpus(spark):
    return spark.createDataFrame(
        [(b, None, t) for b, t in SMALL_CORPUS], "book_id string, book_url string, content string"
    )


def test_build_word_index_small(small_corpus):
    got = {(b, w): c for b, w, c in rows(build_word_index(small_corpus))}
    assert got == SMALL_INDEX


def test_index_laws(spark, small_corpus):
    index = build_word_index(small_corpus)
    sums = dict(rows(index.groupBy("book_id").agg(F.sum("count"))))
    token_totals = Counter(b for b, _ in rows(tokenize_corpus(small_corpus)))
    assert sums == dict(token_totals)
    upper = small_corpus.withColumn("content", F.upper("content"))
    assert sorted(rows(build_word_index(upper))) == sorted(rows(index))
    spread = small_corpus.repartition(7)
    assert sorted(rows(build_word_index(spread))) == sorted(rows(index))


def test_storage_order_and_round_trip(spark, small_corpus, scratch):
    ordered = [b for b, _, _ in rows(order_for_storage(build_word_index(small_corpus)))]
    seen = []
    for b in ordered:
        if not seen or seen[-1] != b:
            seen.append(b)
    assert seen == ["7", "6", "2", "12-0", "10", "1", "007"]
    root = f"{scratch}/index"
    first = ingest_index(small_corpus, root)
    assert {(b, w): c for b, w, c in rows(first)} == SMALL_INDEX
    # Replacing: an earlier, different index leaves no row behind.
    other = spark.createDataFrame([("99", None, "whale")], small_corpus.schema)
    ingest_index(other, root)
    assert rows(read_index(spark, root)) == [("99", "whale", 1)]
    ingest_index(small_corpus, root)
    ingest_index(small_corpus, root)
    stored = read_index(spark, root)
    assert {(b, w): c for b, w, c in rows(stored)} == SMALL_INDEX
    counts = [c for b, _, c in rows(stored) if b == "1"]
    assert counts == sorted(counts, reverse=True)


def test_merge_books_replaces_whole_books(spark):
    stored = spark.createDataFrame(
        [("1", "old", 5), ("1", "fish", 9), ("2", "keep", 1)], "book_id string, word string, count bigint"
    )
    fresh = spark.createDataFrame([("1", "fish", 3), ("3", "new", 1)], stored.schema)
    got = sorted(rows(merge_books(stored, fresh)))
    assert got == [("1", "fish", 3), ("2", "keep", 1), ("3", "new", 1)]


def test_batched_ingest_resumes_after_stops(spark, small_corpus, scratch):
    want = sorted(rows(build_word_index(small_corpus)))
    root = f"{scratch}/batched"
    assert ingest_in_batches(small_corpus, root, batches=4, stop_after=1) is None
    assert ingest_in_batches(small_corpus, root, batches=4, stop_after=2) is None
    done = ingest_in_batches(small_corpus, root, batches=4)
    assert sorted(rows(done)) == want
    again = ingest_in_batches(small_corpus, root, batches=4)
    assert sorted(rows(again)) == want


def test_strict_index_read_rejects_other_schemas(spark, scratch):
    from folio.sources.tables import SchemaMismatch, read_word_counts

    good = f"{scratch}/good"
    spark.createDataFrame([("1", "fish", 2)], "book_id string, word string, count bigint").write.parquet(good)
    assert rows(read_word_counts(spark, good, strict=True)) == [("1", "fish", 2)]
    for name, schema in [
        ("int_count", "book_id string, word string, count int"),
        ("numeric_id", "book_id bigint, word string, count bigint"),
        ("renamed", "book string, word string, count bigint"),
    ]:
        path = f"{scratch}/{name}"
        spark.createDataFrame([(1 if "bigint, word" in schema else "1", "fish", 2)], schema).write.parquet(path)
        with pytest.raises(SchemaMismatch):
            read_word_counts(spark, path, strict=True)


# Letters, digits, marks, punctuation and spaces whose Unicode properties are
# the same in the Python and Java versions used here.
ALPHABET = (
    "abcXYZ019_ -'.,!\n\t"
    "\u00e9\u00c9\u00df\u00e7\u00d1\u0301\u00b2\u00bd"  # Latin letters, a combining mark, No
    "\u03a3\u03c3\u03c2\u039f\u0394\u03b1\u03b2"  # Greek, including both sigmas
    "\u4f60\u597d\u00a0\u200b"  # CJK, a no-break space and a zero-width space
)


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=6))
def test_tokens_equal_python_unicode_words(spark, texts):
    import re

    df = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], "book_id string, book_url string, content string")
    got = {}
    for b, w in rows(tokenize_corpus(df)):
        got.setdefault(b, []).append(w)
    for i, t in enumerate(texts):
        assert sorted(got.get(str(i), [])) == sorted(re.findall(r"\w+", t.lower()))
    sums = dict(rows(build_word_index(df).groupBy("book_id").agg(F.sum("count"))))
    assert sums == {b: len(ws) for b, ws in got.items()}


def test_strict_index_read_looks_at_every_file(spark, scratch):
    from folio.sources.tables import SchemaMismatch, read_word_counts

    good = "SELECT '1' AS book_id, 'fish' AS word, CAST(2 AS BIGINT) AS count"
    for i, other in enumerate([good.replace("BIGINT", "INT"), good + ", 1 AS extra"]):
        for query in (good, other, good):
            spark.sql(query).write.mode("append").parquet(f"{scratch}/mixed{i}")
        with pytest.raises(SchemaMismatch):
            read_word_counts(spark, f"{scratch}/mixed{i}", strict=True)
