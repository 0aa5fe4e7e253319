"""Set phrases, snippets and skipped postings, against plain Python passes."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import rows

from folio.operators import relevance, search
from folio.sources.tables import SCHEMAS, read_table, table_path

TOKEN = re.compile(r"[^\W]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


def table(spark, folder, name):
    return read_table(spark, table_path(folder, name), SCHEMAS[name]).collect()


def phrases_counted(texts):
    per_book, size = defaultdict(Counter), Counter()
    for book, text in texts:
        words = TOKEN.findall((text or "").lower())
        size[book] += len(words)
        for n in range(1, 6):
            for i in range(len(words) - n + 1):
                per_book[tuple(words[i : i + n])][book] += 1
    strong = {}
    for p, books in per_book.items():
        count = sum(books.values())
        if len(p) > 1 and len(books) >= 3 and count >= 25:
            chance = max(sum(c * per_book[p[k:]][b] / size[b] for b, c in per_book[p[:k]].items()) for k in range(1, len(p)))
            strength = round((count - chance) / math.sqrt(count), 6)
            if strength >= 5:
                strong[p] = (count, len(books), strength)
    inside = {(p[i : i + n], c) for p, (c, _, _) in strong.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)}
    return {" ".join(p): (len(p), *v) for p, v in strong.items() if (p, v[0]) not in inside}


def test_blocks_that_cannot_matter_are_skipped(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    index = read_table(spark, table_path(folder, "word_counts"), SCHEMAS["word_counts"])
    relevance.write_posting_blocks(index, scratch)
    asked = spark.createDataFrame([("the", "the"), ("lantern the", "the"), ("lantern the", "lantern")], "query string, word string")
    blocks = spark.read.parquet(f"{scratch}/blocks")
    used = {r["word"]: r["n"] for r in blocks.groupBy("word").sum("n").toDF("word", "n").collect()}
    needed = relevance.blocks_that_matter(asked, blocks, 10).join(blocks.select("word", "level", "n"), ["word", "level"])
    read = {r["query"]: r["n"] for r in needed.groupBy("query").sum("n").toDF("query", "n").collect()}
    assert 10 <= read["the"] < used["the"] / 2
    assert read["the"] < read["lantern the"] <= used["the"] + used["lantern"]


def test_the_search_function_takes_any_word_and_number(spark):
    index = spark.createDataFrame([("b", "it's", 2), ("a", "it's", 2), ("c", "sea", 1)], SCHEMAS["word_counts"])
    name = search.register_word_search(index)
    assert rows(spark.sql(f"SELECT * FROM {name}('IT''S', 5)")) == [(1, "a", 2), (2, "b", 2)]
    for call in ("NULL, 3", "'sea', NULL", "'sea', 0", "'sea', -1", "'sea ', 2"):
        assert rows(spark.sql(f"SELECT * FROM {name}({call})")) == []
    with pytest.raises(ValueError):
        search.register_word_search(index, "x; DROP")
