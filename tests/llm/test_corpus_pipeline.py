"""Each stage of the corpus pipeline on rows with shared, missing and clashing values."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, words string, surprise string, perplexity string,
rejected string, n_words string, removed string, others string, row_name string, component_id string, fingerprint string"""


def documents(spark, rows):
    """Rows of (id, text) with extra columns named like the operators' own."""
    extra = ("w", "s", "p", "r", "n", "m", "o", "x", "c", "f")
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), *extra) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def words():
    random = np.random.default_rng(9)
    vocabulary = ["".join(random.choice(list("aeinorst"), 5)) for _ in range(500)]
    return lambda n: " ".join(random.choice(vocabulary, n))


def outcome(stage, spark, docs, folder=""):
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all(r["words"] == "w" and r["removed"] == "m" and r["rejected"] == "r" and r["fingerprint"] == "f" for r in rows)
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in rows)


def expected(rows):
    return sorted((i is None, i or 0, t or "") for i, t in rows)


def test_one_of_each_group_stays_and_no_other_text(spark, words):
    a, b, c = words(80), words(80), words(80)
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, b), (7, None), (8, "")]
    assert outcome(pipeline.keep_one_of_similar, spark, documents(spark, rows)) == expected([(1, a), (1, b), (None, c), (7, None)])


def test_contaminated_documents_go_with_or_without_id(spark, words, scratch):
    item, clean = words(30), words(60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, item), (1, clean), (None, item), (None, clean), (2, None)]
    got = outcome(pipeline.drop_contaminated, spark, documents(spark, rows), scratch)
    assert got == expected([(1, clean), (None, clean), (2, None)])


def test_quality_stage_keeps_rows_and_columns(spark, scratch):
    random = np.random.default_rng(8)
    common = ["".join(random.choice(list("aeinorst"), 4)) for _ in range(60)]
    rows = [(i % 399 if i else None, " ".join(random.choice(common, 80))) for i in range(401)]
    rows += [(None, None), (400, " ".join(w + "%%" for w in random.choice(common, 80)))]
    labels = [(i, 1, 0) for i in range(3, 399, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept, good = outcome(pipeline.keep_good_quality, spark, documents(spark, rows), scratch), expected(rows[:-1])
    assert len(set(kept)) == len(kept) and set(kept) <= set(good) and (True, 0, "") in kept
    assert len(kept) >= 0.98 * len(good)  # the threshold lies in the tail of trusted texts


@pytest.mark.parametrize("kind", ["short", "unlike", "mixed"])
def test_texts_without_repeats_stay_as_they_are(spark, words, kind):
    shared = words(50)
    rows = {
        "short": [(1, "one"), (2, "two words"), (3, None), (None, "")],
        "unlike": [(i, words(50)) for i in range(20)],
        "mixed": [(i, words(60)) for i in range(400)] + [(500, shared), (None, shared), (501, f"{shared} tail")],
    }[kind]
    got = outcome(pipeline.remove_repeated_passages, spark, documents(spark, rows).repartition(7))
    assert got == expected([(i, t.replace(shared, "").strip() if t else t) for i, t in rows])
