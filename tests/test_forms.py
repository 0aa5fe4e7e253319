"""Word forms learnt from planted families, and counts of rows without an id."""

from __future__ import annotations

import numpy as np
from conftest import rows

from folio.operators import forms, quality, stats
from folio.sources.tables import BOOK_TEXTS_SCHEMA


def test_a_search_for_one_form_finds_the_others(spark):
    # Made-up words: 150 families of four forms among words that stand alone.
    random = np.random.default_rng(3)
    spell = lambda n: "".join(random.choice(list("bcdfgklmnprtvw"), n))
    families = [[stem + e for e in ("", "s", "ing", "ed")] for stem in {spell(6) for _ in range(150)}]
    alone = {spell(7) for _ in range(3000)}
    vocabulary = spark.createDataFrame([(w,) for w in [*sum(families, []), *alone, "x1s", "ab", None]], "word string")
    endings = forms.learn_endings(vocabulary)
    found = {}
    for r in forms.word_forms(vocabulary, endings).collect():
        found.setdefault(r["word"], set()).add(r["form"])
    complete = [w for own in families for w in own if found.get(w, set()) >= set(own) - {w}]
    assert len(complete) >= 0.95 * 4 * len(families)
    assert sum(bool(found.get(w)) for w in alone) <= 0.02 * len(alone)

    index = spark.createDataFrame([("1", families[0][1], 3), ("2", families[0][3], 5), ("3", min(alone), 9)], "book_id string, word string, count long")
    answer = forms.search_word_forms(index, families[0][0].upper(), forms.word_forms(vocabulary, endings))
    assert sorted(rows(answer, "book_id", "count")) == [("1", 3), ("2", 5)]


def test_an_empty_vocabulary_has_no_forms(spark):
    nothing = spark.createDataFrame([], "word string")
    assert forms.word_forms(nothing, forms.learn_endings(nothing)).count() == 0


def test_rows_without_an_id_are_counted_and_checked(spark):
    corpus = spark.createDataFrame([(None, None, "red sea"), (None, None, "red sea"), ("1", None, None), ("2", None, "...")], BOOK_TEXTS_SCHEMA)
    sizes = {r["book_id"]: (r["rows"], r["tokens"], r["distinct_words"]) for r in stats.book_token_stats(corpus).collect()}
    assert sizes == {None: (2, 4, 2), "1": (1, 0, 0), "2": (1, 0, 0)}
    assert sorted(map(str, rows(quality.validate_corpus(corpus), "book_id", "rule"))) == sorted(
        map(str, [(None, "repeated_row"), (None, "repeated_row"), ("1", "null_content"), ("2", "no_tokens")])
    )
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert dict(rows(stats.book_token_totals(corpus))) == {None: 4, "1": 0, "2": 0}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
