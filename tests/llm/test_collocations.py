"""Collocations against a direct count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from folio.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, at long"


def counted_directly(rows, least: int, first: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    random = np.random.default_rng(2)
    words = ["the", "Of", "new", "york", "CITY", "é", "it's", "(a)", "漢字", *(f"w{i}" for i in range(30))]
    marks = [" ", " ", " ", "\t", "  ", ", ", ".\n", " ; "]
    rows = []
    for i in range(300):
        text = "".join(w + m for w, m in zip(random.choice(words, 40), random.choice(marks, 40), strict=True))
        rows.append((i, text + "new york city hall", ["en", "fr", None][i % 3], "clashing", i))
    rows += [(1, rows[5][1], "en", None, None)] * 15
    return [*rows, (None, None, "en", None, 1), (7, "", None, None, 1), (8, " \n.,", "xx", None, 1), (9, "the the " * 4000, "fr", None, 1)]


def test_collocations_match_a_direct_count(spark):
    rows = made_up_rows()
    got = collocations.mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=10, first=60)
    found = sorted(tuple(r) for r in got.collect())
    assert found == counted_directly(rows, 10, 60)
    assert any(r[2] == "new york city" for r in found)


def test_nothing_to_count_gives_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, None, 1), (2, ". .", "en", None, 1)], SCHEMA)).count() == 0


def test_chunks_hold_every_phrase_once():
    texts = [r[1].encode() if r[1] else None for r in made_up_rows()]
    known = collocations.Hashes()
    for text, chunks in zip(texts, collocations.parse_chunks(texts, known), strict=True):
        words = (text or b"").translate(collocations._LINE).replace(b"\xff", b" \xff ").split()
        owned = [w for c in chunks for w in c.split(b" ")[:-2]]
        assert owned == words
