"""Physical plans: pushdown, pruning, fused top-k and no Python where none is needed."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from folio.operators import search
from folio.operators.index import build_word_index, list_indexed_books
from folio.sources.tables import read_book_texts, read_word_counts, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_index_build_is_native_and_shuffles_once(spark, root):
    corpus = read_book_texts(spark, table_path(root, "book_texts"))
    text = plan(build_word_index(corpus))
    assert not any(node in text for node in PYTHON_NODES)
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert "hashpartitioning(book_id" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_word_search_pushes_filter_and_fuses_top_k(spark, root):
    index = read_word_counts(spark, table_path(root, "word_counts"))
    text = plan(search.search_word(index, "Lantern"))
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,lantern)]" in text
    assert "TakeOrderedAndProject" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_book_search_binds_string_id(spark, root):
    index = read_word_counts(spark, table_path(root, "word_counts"))
    text = plan(search.search_book(index, "1000"))
    assert "EqualTo(book_id,1000)" in text
    assert "TakeOrderedAndProject" in text


def test_distinct_books_reads_one_column(spark, root):
    index = read_word_counts(spark, table_path(root, "word_counts"))
    assert "ReadSchema: struct<book_id:string>" in plan(list_indexed_books(index))


def test_per_key_top_k_limits_before_the_shuffle(spark, root):
    index = read_word_counts(spark, table_path(root, "word_counts"))
    text = plan(search.top_words_per_book(index, 10))
    assert "WindowGroupLimit" in text
    assert "Partial" in text.split("WindowGroupLimit", 1)[1][:200] or text.count("WindowGroupLimit") >= 2


def test_batch_searches_rank_only_what_was_asked(spark, root):
    index = read_word_counts(spark, table_path(root, "word_counts"))
    asked = spark.createDataFrame([("the",), ("lantern",)], "word string")
    text = plan(search.top_books_per_word(index, asked, 10))
    tree = text.split("\n\n", 1)[0]
    assert tree.index("WindowGroupLimit") < tree.index("Join")  # what stands above runs later
    keys = re.search(r"Left keys \[2\]: \[word#\d+, _slice#\d+\]", text)
    assert keys, text
    sliced = search.rows_asked_for(index, "word", asked.limit(1)).select(F.pmod(F.xxhash64("book_id"), F.lit(search.SLICES)))
    assert sliced.distinct().count() > search.SLICES / 2
