"""Quoted passages: planted ones are found, and every reported one is a quotation."""

from __future__ import annotations

import os
import re
from functools import reduce

import numpy as np
import pytest

from folio.operators.quotations import quoted_passages
from folio.sources.tables import SCHEMAS, read_table, table_path

TOKEN = re.compile(r"[^\W]+")


def changes(a: list[str], b: list[str]) -> int:
    """The fewest words to replace, leave out or put in, by the textbook table."""
    def row(last, x):
        out = [last[0] + 1]
        for j, y in enumerate(b):
            out.append(min(last[j + 1] + 1, out[-1] + 1, last[j] + (x != y)))
        return out
    return reduce(row, a, list(range(len(b) + 1)))[-1]


def check(found, quoting, books):
    for r in found:
        own = quoting[r["anthology_id"]][r["start"] : r["start"] + r["length"]]
        assert len(own) == r["length"] >= 40 and r["anthology_id"] != r["book_id"]
        parts = [t[r["book_start"] : r["book_start"] + r["book_length"]] for t in books[r["book_id"]]]
        assert r["distance"] * 10 <= r["length"] and r["distance"] in {changes(own, p) for p in parts if len(p) == r["book_length"]}
        assert not any(o is not r and o["anthology_id"] == r["anthology_id"] and o["book_id"] == r["book_id"] and o["start"] <= r["start"]
                       and o["start"] + o["length"] >= r["start"] + r["length"] for o in found)


def test_changed_passages_are_found_with_their_places(spark):
    # Made-up prose; passages with every kind of change, one changed too much, one too short.
    random = np.random.default_rng(6)
    prose = lambda n: [f"w{i}" for i in random.integers(0, 5000, n)]
    books = {"b1": [prose(600)], "b2": [prose(300), prose(300)], "b3": [prose(100)]}
    books["b3"].append(books["b3"][0])
    one = books["b1"][0][100:200]
    one[20] = "changed"
    del one[50:53]
    one[70:70] = ["put", "in"]
    every = books["b2"][1][50:90]
    for i in (8, 16, 24, 32):
        every[i] = "other"
    much = books["b1"][0][300:360]
    for i in range(0, 60, 6):
        much[i] = "x"
    parts = [prose(50), one, prose(45), every, prose(50), much, prose(60), books["b1"][0][400:434], prose(50), books["b3"][0]]
    planted, at = [], 0
    for i, part in enumerate(parts):
        if i in (1, 3, 9):
            planted.append((at, at + len(part), {1: "b1", 3: "b2", 9: "b3"}[i]))
        at += len(part)
    text = " ".join(w for p in parts for w in p).upper().replace(" ", ", ")
    kind = "book_id string, content string"
    corpus = spark.createDataFrame([(k, " ".join(t)) for k, own in books.items() for t in own] + [("a", text), ("x", None)], kind)
    found = quoted_passages(spark.createDataFrame([("a", text), ("e", ""), ("n", None)], kind), corpus).collect()
    check(found, {"a": TOKEN.findall(text.lower())}, books)
    assert len(found) == 3
    for begin, end, book in planted:
        (row,) = (r for r in found if r["book_id"] == book)
        assert min(end, row["start"] + row["length"]) - max(begin, row["start"]) >= 0.8 * (end - begin)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_reported_passage_is_a_quotation(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    folder = folder if os.path.isdir(folder) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    quoting, corpus = (read_table(spark, table_path(folder, t), SCHEMAS[t]) for t in ("anthologies", "book_texts"))
    words, books = {r["book_id"]: TOKEN.findall((r["content"] or "").lower()) for r in quoting.collect()}, {}
    for r in corpus.collect():
        books.setdefault(r["book_id"], []).append(TOKEN.findall((r["content"] or "").lower()))
    found = quoted_passages(quoting, corpus).collect()
    assert found
    check(found, words, books)
