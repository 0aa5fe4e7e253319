"""Document statistics against direct counts, and the learnt rules on made-up labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from folio.llm import rules

SCHEMA = "doc_id long, text string, score string, quality string, n_words string"


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(4)
    words = ["one", "Two", "#3", "vier", "fünf", "s|x", "漢字", "&&&"]
    texts = [" ".join(random.choice(words, n)) for n in (3, 30, 400)]
    texts += ["a b c d e f g h " * 3, "\n".join(["same line", "other", "same line", " ", " ", "same line "]), "x " * 5000]
    return [None, "", " \t\n", *texts, texts[1], texts[2].replace(" ", "\n")]


def test_counts_match_a_direct_count():
    texts = made_up_texts()
    counts, _ = rules.document_statistics([t and t.encode() for t in texts])
    for text, got in zip(texts, counts.tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        wanted = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]
        assert got == wanted


def test_scores_only_fall_where_they_must():
    random = np.random.default_rng(0)
    rows = random.random((3000, 3))
    good = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) + random.normal(0, 0.1, 3000) < 0.6) & (rows[:, 1] > 0.2)
    trees = rules.fit_trees(rows, good.astype(float), np.array([-1, 0, 0]))
    assert ((trees.score(rows) > 0) == good).mean() > 0.9
    steps = np.linspace(0, 1, 200)
    for other in random.random((20, 2)):
        scores = trees.score(np.column_stack([steps, np.full(200, other[0]), np.full(200, other[1])]))
        assert (np.diff(scores) <= 1e-12).all()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: plain prose is good, shouting is bad."""
    random = np.random.default_rng(1)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text = " ".join(random.choice(words, 60))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, None, None, "clashing"))
    labels = [(i, int(i % 4 != 0), 0) for i in range(500)] + [(None, 1, 0), (3, 1, 0)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_unseen_shouting_is_rejected_and_prose_kept(spark, labelled):
    documents, labels = labelled
    odd = spark.createDataFrame([(None, None, None, None, None), (900, "", None, None, None), (901, "y " * 90_000, None, None, None)], SCHEMA)
    judged = rules.judge_by_rules(documents.unionByName(odd), labels)
    got = judged.collect()
    assert len(got) == 603 and judged.columns == ["doc_id", *rules.COUNTS, "score", "keep"]
    assert all(r["keep"] == (r["doc_id"] % 4 != 0) for r in got if r["doc_id"] is not None and 500 <= r["doc_id"] < 600)


def test_without_labels_everything_is_kept(labelled):
    documents, labels = labelled
    assert {r["keep"] for r in rules.judge_by_rules(documents, labels.where("quality = 1")).collect()} == {True}
    assert rules.judge_by_rules(documents.limit(0), labels).count() == 0
