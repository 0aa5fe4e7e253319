"""The corpus operators against direct computations over small made-up rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from folio.llm import (
    context_tree,
    decontamination,
    html_text,
    licenses,
    neighbours,
    packing,
    quality,
    repeats,
    sequences,
    simhash,
    token_ids,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, found string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    random = np.random.default_rng(5)
    vocabulary = ["the", "of", "and", *("".join(random.choice(list("abdeilnorst"), 5)) for _ in range(400))]

    def prose(n: int) -> list[str]:
        return random.choice(vocabulary, n).tolist()

    shared = prose(50)
    rows: list[str | None] = [" ".join(prose(n)) for n in (40, 200, 3000, 90, 1, 12)]
    rows += [" ".join(prose(30) + shared + prose(30)), " ".join(shared + prose(60)), "\t\n".join(shared)]
    near = prose(400)
    rows += [" ".join(near), " ".join(near), " ".join([*near[:-1], "changed"]), " ".join(shared[:20] * 5)]
    return [*rows, None, "", "  \n ", "Ünïcode, über ALLES! 'tis 3.14", "x" * 50_000, "naïve—…, 漢字"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None, None, "clashing") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_passages_match_a_count_of_every_window(documents, nothing):
    rows = documents.collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in rows]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    wanted = []
    for row, own in zip(rows, words, strict=True):
        gone = {j for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        wanted.append((row["doc_id"], len(own), len(gone), [w for i, w in enumerate(own) if i not in gone]))
    got = repeats.remove_repeats(documents, 35)
    assert got.columns == [*documents.columns, "n_words", "n_removed", "removed"]
    found = [(r["doc_id"], r["n_words"], r["n_removed"], (r["text"] or "").split()) for r in got.collect()]
    assert sorted(found) == sorted(wanted)
    assert sum(w[2] for w in wanted) > 200
    assert repeats.remove_repeats(nothing, 35).count() == 0


def test_similar_documents_match_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
    assert len(rows) == documents.count() and len(set(component.values())) < len(component)
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_fingerprints_are_linked_like_sparse_ones(spark):
    random = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in random.choice(64, n, replace=False)) for n in random.integers(0, 4, 600)]
    values = sorted({(0x5A5A << 20) ^ f for f in flips})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()

    def groups(pairs) -> list[frozenset]:
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        found: dict[int, set] = {}
        for v in signed:
            found.setdefault(root(v), set()).add(v)
        return sorted(map(frozenset, found.values()), key=sorted)

    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups((e["src"], e["dst"]) for e in edges) == groups(close)


def test_fingerprint_bits_are_majorities():
    assert simhash.fingerprint([]) == 0
    one = simhash.fingerprint([b"a", b"b"])
    assert one == simhash.xxh64_intdigest(b"a b", 42)


def test_benchmark_matches_equal_a_plain_search(spark, documents, nothing, texts):
    words = decontamination.plain_words
    items = [(1, " ".join(texts[1].split()[20:50])), (2, texts[5].upper()), (3, "never seen anywhere"), (10, None), (None, "x"), (4, "--")]
    items.append((5, "über alles"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words((text or "").encode())
        for i in range(max(len(own) - 12, 1) if own and item is not None else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(item))
    wanted = []
    for row in documents.collect():
        own, hit, found = words((row["text"] or "").encode()), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        wanted.append((row["doc_id"], len(own), len(hit), sorted(found)))
    got = decontamination.benchmark_matches(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(wanted)
    assert all(sum(e - b for b, e in r["spans"]) == r["n_hit"] for r in got)
    assert sum(bool(w[2]) for w in wanted) >= 3
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == documents.count()


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen".split()
    rows = [(1, " ".join([*passage[:6], "extra", *passage[6:]])), (2, " ".join(reversed(passage)))]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    ).collect()
    assert {r["doc_id"]: (r["n_hit"], r["n_near"] > 0) for r in found} == {1: (0, True), 2: (0, False)}


def test_proximity_matches_count_for_their_own_document(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen".split()
    swapped = [passage[1], passage[0], *passage[2:]]
    rows = [(1, "a text before it"), (2, " ".join(swapped)), (3, ""), (4, " ".join([*passage[1:], "one"]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = decontamination.benchmark_matches(documents, benchmark).collect()
    assert {r["doc_id"]: r["n_near"] > 0 for r in found} == {1: False, 2: True, 3: False, 4: False}


@cache
def fits_from(pieces: tuple[int, ...], room: tuple[int, ...]) -> bool:
    if not pieces:
        return True
    places = [i for i, r in enumerate(room) if r >= pieces[0] and r not in room[:i]]
    return any(fits_from(pieces[1:], tuple(sorted((*room[:i], room[i] - pieces[0], *room[i + 1 :])))) for i in places)


def fits(pieces: list[int], room: tuple[int, ...]) -> bool:
    """Whether the pieces can share that room at all, by trying everything."""
    return fits_from(tuple(pieces), room)


def test_packing_keeps_every_token_without_gaps(documents, nothing, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    wanted = []
    for row in documents.collect():
        ids = np.array([*encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(row["doc_id"], p, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for p, s in enumerate(range(0, len(ids), 256))]
    rows = packing.pack_documents(documents, tokenizer, 256).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(wanted)
    filled: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256
    loose = sorted((r["length"] for r in rows if r["length"] < 256), reverse=True)
    needed = len(filled) - (len(rows) - len(loose))
    assert fits(loose, (256,) * needed) and not fits(loose, (256,) * (needed - 1))
    assert packing.pack_documents(nothing, tokenizer, 256).count() == 0


def test_bin_completion_improves_on_best_fit():
    counts = Counter(np.random.default_rng(1).integers(200, 900, 120).tolist())
    best = sum(n for n, _ in packing.best_fit_plan(counts, 2048))
    plan = packing.plan_sequences(counts, 2048)
    used: Counter = Counter()
    for times, filling in plan:
        assert sum(length * n for length, n in filling.items()) <= 2048
        used.update({length: times * n for length, n in filling.items()})
    assert used == counts and sum(n for n, _ in plan) < best


def test_bin_completion_finishes_plans_of_many_lengths():
    small = np.random.default_rng(1).integers(200, 900, 120) * 100
    alone = np.arange(190_000, 192_100)  # leaves no room for the small ones
    counts = Counter([*small.tolist(), *alone.tolist()])
    best = sum(n for n, _ in packing.best_fit_plan(counts, 204_800))
    assert sum(n for n, _ in packing.plan_sequences(counts, 204_800)) < best


def test_binary_sequences_give_the_texts_ids_back(documents, nothing, tokenizer):
    found: dict[tuple, np.ndarray] = {}
    for row in sequences.packed_sequences(documents, tokenizer, 512, end_id=0).collect():
        ids, ends = np.frombuffer(row["input_ids"], "<u4"), row["cumulative_lengths"]
        assert len(ids) == 512 and ends[-1] == row["n_tokens"] and row["position_resets"] == ends[:-1]
        for begin, end, doc, start in zip(ends, ends[1:], row["doc_ids"], row["doc_starts"], strict=False):
            found[doc, start] = ids[begin:end]
    encode = Tokenizer.from_file(tokenizer).encode
    for row in documents.collect():
        own = [found[k] for k in sorted(k for k in found if k[0] == row["doc_id"])]
        assert np.concatenate(own).tolist() == [*encode(row["text"] or "", add_special_tokens=False).ids, 0]
    assert sequences.packed_sequences(nothing, tokenizer).count() == 0


def test_added_tokens_in_texts_keep_their_ids(tokenizer):
    encode, encoder = Tokenizer.from_file(tokenizer).encode, token_ids.TextEncoder(tokenizer)
    # Made up for the test: the tokenizer's own markers, standing in texts.
    for text in ("One.<|endoftext|> Two, <|startoftext|>three", "ends <|endoftext|>", "Not one: <|ENDOFTEXT|>x <|ENDOFTEXT|>", "<|endof text|> é!"):
        assert encoder.encode(text.encode()).tolist() == encode(text, add_special_tokens=False).ids
    assert 49407 in encoder.encode(b"ends <|endoftext|>")


def test_text_model_beats_guessing(spark, documents, nothing):
    scores = context_tree.score_texts(documents, documents["doc_id"] != 1, depth=3).collect()
    assert len(scores) == documents.count()
    prose = next(r for r in scores if r["doc_id"] == 1)
    assert not prose["learnt"] and -prose["score"] / math.log10(2) / (prose["n_bytes"] + 1) < 5
    assert len({r["train_tokens"] for r in scores}) == 1
    assert context_tree.score_texts(nothing, nothing["doc_id"] != 1).count() == 0


def test_word_count_baseline_equals_plain_counts(spark, documents):
    rows = documents.collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), None] for r in rows]
    learnt = Counter(t for r, own in zip(rows, tokens, strict=True) for t in own if r["doc_id"] % 5 != 1)
    total = sum(learnt.values())
    wanted = []
    for row, own in zip(rows, tokens, strict=True):
        base = sum(math.log10((learnt[t] + 0.5) / (total + 0.5 * (len(learnt) + 1))) for t in own)
        wanted.append((row["doc_id"], len(own), sum(learnt[t] > 0 for t in own), total, pytest.approx(base)))
    scores = context_tree.score_texts(documents, documents["doc_id"] % 5 != 1, depth=3).collect()
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert sorted(tuple(r[c] for c in columns) for r in scores) == sorted(wanted, key=lambda w: w[:4])


def chance_by_context_trees(learnt: list[bytes], depth: int, context: bytes, byte: int) -> float:
    """Probability of ``byte`` after ``context``, from trees walked node by node."""
    seen = Counter()
    for text in learnt:
        line = bytes(depth) + text + b"\0"
        for i in range(depth, len(line)):
            for k in range(8):
                for level in range(depth + 1):
                    seen[line[i - level : i], (1 << k) | line[i] >> (8 - k), line[i] >> (7 - k) & 1] += 1

    def own(node: bytes, decision: int) -> float:
        zeros, ones = seen[node, decision, 0], seen[node, decision, 1]
        gamma = math.lgamma
        return gamma(zeros + 0.5) + gamma(ones + 0.5) - gamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(node: bytes, decision: int) -> float:
        if len(node) == depth:
            return own(node, decision)
        below = sum(weighted(bytes([b]) + node, decision) for b in range(256) if seen[bytes([b]) + node, decision, 0] + seen[bytes([b]) + node, decision, 1])
        return math.log(0.5) + np.logaddexp(own(node, decision), below)

    def mixed(level: int, decision: int, bit: int) -> float:
        node = context[len(context) - level :]
        total = seen[node, decision, 0] + seen[node, decision, 1]
        here = (seen[node, decision, bit] + 0.5) / (total + 1)
        if level == depth or not total:
            return here
        deeper = context[len(context) - level - 1 :]
        if not seen[deeper, decision, 0] + seen[deeper, decision, 1]:
            return here
        stop = math.exp(math.log(0.5) + own(node, decision) - weighted(node, decision))
        return stop * here + (1 - stop) * mixed(level + 1, decision, bit)

    return math.prod(mixed(0, (1 << k) | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8))


def test_text_model_equals_trees_walked_node_by_node(spark):
    learnt, asked = ["abcabcabd" * 3, "bad cab", ""], ["abd", "abz", "zz", ""]
    rows = [*((i, t) for i, t in enumerate(learnt)), *((10 + i, t) for i, t in enumerate(asked))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in context_tree.score_texts(table, table["doc_id"] < 10, depth=3).collect()}
    sources = [t.encode() for t in learnt]
    for i, text in rows:
        line = bytes(3) + text.encode() + b"\0"
        wanted = sum(math.log10(chance_by_context_trees(sources, 3, line[at - 3 : at], line[at])) for at in range(3, len(line)))
        assert scores[i] == pytest.approx(wanted, rel=1e-4)
    assert sum(chance_by_context_trees(sources, 3, b"cab", b) for b in range(256)) == pytest.approx(1)


def test_tree_weighting_of_one_node_is_the_known_estimate():
    zeros, ones = np.array([3.0, 0.0]), np.array([1.0, 0.0])
    # Sequential rule: 1/2 * 3/4 * 5/6 * 1/8 for three zeros and a one, in any order.
    assert np.allclose(np.exp(context_tree.log_estimate(zeros, ones)), [0.5 * 0.75 * 5 / 6 / 8, 1.0])


def test_neighbours_reach_the_wanted_recall(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((2000, 24))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(3000 + i, rows[0][1], "copy") for i in range(30)]
    odd = [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [float("nan")] * 24, ""), (5003, [None] * 24, ""), (None, rows[1][1], "")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0"), k=10, rows_per_shard=1000).collect()
    exact = {q: neighbours.brute_force_neighbours([r[:2] for r in rows], q, 10) for q in {r["query_id"] for r in found}}
    assert set(exact) == {*range(0, 2000, 100), 3000}
    assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [(3000 + i, 0.0) for i in range(10)]
    met = sum(any(r["vec_id"] == i for i, _ in exact[r["query_id"]]) for r in found)
    assert met / len(found) >= 0.9
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_among_repeated_rows_and_many_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 64)
    rows = [(0, [1.0, 0.0])] * 12 + [(1, [1.0, 0.0])] * 3 + [(2, [1.0, 0.5]), (3, [0.0, 1.0]), (4, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table, k=2, rows_per_shard=5).collect()
    got = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(5)}
    assert got == {0: [1, 2], 1: [0, 2], 2: [0, 1], 3: [2, 0], 4: []}


def test_quality_rejects_what_trusted_text_is_not(spark, nothing):
    random = np.random.default_rng(8)
    common = ["".join(random.choice(list("aeinorst"), 4)) for _ in range(60)]
    rows = [(i, " ".join(random.choice(common, 80)), "en") for i in range(400)]
    rows += [(i, " ".join(w + "%%" for w in random.choice(common, 80)), "en") for i in range(400, 420)]
    documents = spark.createDataFrame([*rows, (420, None, None), (421, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    judged = {r["doc_id"]: r["rejected"] for r in quality.judge_quality(documents, labels).collect()}
    assert all(judged[i] for i in range(400, 420)) and not any(judged[i] for i in [*range(400), 420, 421])
    assert quality.judge_quality(documents, labels.limit(0)).where("rejected").count() == 0
    assert quality.judge_quality(nothing, labels).count() == 0


def test_quality_rejects_what_lies_just_beyond_trusted_text(spark):
    random = np.random.default_rng(8)
    common = ["".join(random.choice(list("aeinorst"), 4)) for _ in range(60)]
    rows = [(i, " ".join(random.choice(common, 80)), "en") for i in range(400)]
    rows += [(i, " ".join(w + "%%" * (k < 10) for k, w in enumerate(random.choice(common, 80))), "en") for i in range(400, 420)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    rejected = {r["doc_id"] for r in quality.judge_quality(documents, labels).where("rejected").collect()}
    assert rejected == set(range(400, 420))


def test_quality_learns_from_every_trusted_document(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(["a", "b", "c", "d", "e", "f", "g"], 12)) for _ in range(60)] + [None, "", "a new b"]
    table = spark.createDataFrame([(i, i < 50, t) for i, t in enumerate(texts)], "row long, trusted boolean, text string")
    got = {r["row"]: r for r in quality.surprise(table, quality.count_pairs(table.where("trusted").select("text"))).collect()}

    def discounts(counts: Counter) -> list[float]:
        n = [sum(c == i for c in counts.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else None
        return [0, *(0.5 if y is None or not n[i] else min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3))]

    lines = [["", *(t or "").split()] for t in texts]
    pairs = Counter(p for line in lines[:50] for p in pairwise(line))
    kinds, total = Counter(b for _, b in pairs), Counter(a for line in lines[:50] for a in line[:-1])
    high, low = discounts(pairs), discounts(kinds)
    unknown = sum(low[min(k, 3)] for k in kinds.values()) / len(pairs) / (len(kinds) + 1)
    assert len(got) == len(texts)
    for i, line in enumerate(lines):
        own, expected = Counter(pairwise(line)) if i < 50 else Counter(), 0.0
        for a, b in pairwise(line):
            times = pairs[a, b] - own[a, b]
            left = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == a) / total[a] if total[a] else 1
            share = (kinds[b] - low[min(kinds[b], 3)]) / len(pairs) + unknown
            expected -= math.log((times - high[min(times, 3)]) / max(total[a], 1) + left * share)
        assert got[i]["words"] == len(line) - 1 and got[i]["surprise"] == pytest.approx(expected, rel=1e-4)


def test_licence_expressions():
    evaluate = licenses.evaluate_expression
    assert evaluate("Apache-2.0 OR GPL-3.0-only */") == ({"apache", "gpl"}, 0.9)
    assert evaluate("(MIT OR GPL-2.0) AND LGPL-2.1+") == ({"mit", "gpl", "lgpl"}, 0.6)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.5)
    assert evaluate("MIT AND (") == ({"mit"}, 0.9)
    assert evaluate(") MIT") is None


def test_licence_phrases_and_places(spark, nothing):
    phrases = {"cc by": "cc-by", "all rights reserved": "reserved"}
    rows = [(1, "Some words. All rights RESERVED all rights reserved; CC-BY"), (2, "// SPDX-License-Identifier: MIT OR GPL-2.0\ntext"), (3, None), (4, "ballrights")]
    found = {r["doc_id"]: r for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), phrases).collect()}
    assert found[1]["phrase_starts"] == [2, 5, 8] and found[1]["phrase_labels"] == ["cc-by", "reserved"] and found[1]["openness"] == 0
    assert found[2]["labels"] == ["gpl", "mit"] and found[2]["openness"] == 0.9 and found[2]["phrase_starts"] == []
    assert found[3]["n_words"] == 0 and found[4]["labels"] == []
    assert licenses.scan_licences(nothing, phrases).count() == 0


def test_longest_licence_phrase_decides(spark):
    phrases = {"general public license": "gpl", "cc by": "cc-by"}
    texts = ["Under the GNU Lesser General Public License.", "GNU General Public License", "Creative Commons Attribution 4.0",
             "creative commons Attribution-ShareAlike", "Lesser General Public License or the General Public License", "CC BY-NC"]
    rows = [(i, t, "clashing") for i, t in enumerate([*texts, texts[0]])]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, labels string")
    scanned = licenses.scan_licences(table, phrases).collect()
    found = {r["doc_id"]: (r["openness"], r["labels"]) for r in scanned}
    assert len(scanned) == len(rows) + 1
    assert found == {0: (0.6, ["gpl", "lgpl"]), 1: (0.4, ["gpl"]), 2: (0.9, ["cc-by"]), 3: (0.5, ["cc-by", "cc-by-sa"]),
                     4: (0.4, ["gpl", "lgpl"]), 5: (0.2, ["cc-by", "cc-by-nc"]), 6: (0.6, ["gpl", "lgpl"])}


def test_licence_phrases_of_long_texts_stand_where_a_plain_search_finds_them(spark):
    random = np.random.default_rng(4)
    words = random.choice(["all", "rights", "reserved", "cc", "by", "x"], 60_000).tolist()
    wanted = [i for i in range(len(words)) if words[i : i + 3] == ["all", "rights", "reserved"] or words[i : i + 2] == ["cc", "by"]]
    rows = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert licenses.scan_licences(rows, {"cc by": "cc-by", "all rights reserved": "reserved"}).first()["phrase_starts"] == wanted


def test_page_cells_that_span_rows():
    page = ("<table><tr><th rowspan=2>Fruit<th colspan=2>Price<tr><td>old<td>new"
            "<tr><td>apple<td>3<td>4<tr><td>fig<td rowspan=9>5<td>6<tr><td>pear<td>7</table>")
    wanted = "Fruit  Price\n       old  new\napple  3    4\nfig    5    6\npear        7"
    assert html_text.html_to_text(page) == wanted


def test_page_lists_that_start_elsewhere():
    assert html_text.html_to_text("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"
    assert html_text.html_to_text("<ol start=x><li>a</ol>") == "1. a"


def test_page_parts_that_are_closed_or_invisible():
    assert html_text.html_to_text("<details>no<summary>More</summary><p>no</details>after") == "More\nafter"
    assert html_text.html_to_text("<details open><summary>More</summary><p>text</details>") == "More\n\ntext"
    assert html_text.html_to_text("<p style='visibility:hidden'>no <b style='visibility: visible'>seen</b> no") == "seen"
    assert html_text.html_to_text("<p style='display:none'>no <b style='visibility:visible'>no</b></p>x") == "x"


def test_page_layout(spark):
    page = ("<title>no</title><h1>Head &amp; er</h1><p>one<br>two<p>three   four<ul><li>a<li>b<ol><li>c</ol></ul>"
            "<table><tr><th>Name<th>Qty<tr><td>apple<td>3</table><div style='display:none'>no</div><pre>  x\n y</pre><script>no</script>")
    wanted = "Head & er\n\none\ntwo\n\nthree four\n\n- a\n- b\n  1. c\n\nName   Qty\napple  3\n\n  x\n y"
    assert html_text.html_to_text(page) == wanted
    assert html_text.html_to_text("<b>" * 20_000 + "deep") == "deep"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()} == {1: wanted, 2: None, 3: ""}
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_page_text_without_head_end_tag():
    for start in ("<html><head><title>T</title>", "<head><meta charset=utf-8><basefont size=3><noscript><img></noscript>\n <style>b {}</style>"):
        assert html_text.html_to_text(start + "<p>Hello<p>you") == "Hello\n\nyou"
        assert html_text.html_to_text(start + "\n Hello <b>you</b></head>!") == "Hello you!"
    assert html_text.html_to_text("<head><title>T</title>\n</head>\n<body>Hello") == "Hello"


def test_page_text_of_formulas_and_drawings():
    formula = ("Let <math><semantics><mrow><mi>x</mi> <mo>=</mo> <mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
               "<annotation encoding='application/x-tex'>x=\\frac12</annotation></semantics></math>.")
    assert html_text.html_to_text(formula) == "Let x= 1 2."
    drawing = ("<p>See <svg><title>no</title><defs/><g><desc>no</desc><path d='M0 0'/>no<text x=1>Inlet <tspan>A</tspan></text>"
               "<text>Outlet</text><text display=none>no</text></g><foreignObject><p>Flow</p></foreignObject></svg> here")
    assert html_text.html_to_text(drawing) == "See Inlet A Outlet\n\nFlow\n\nhere"
    assert html_text.html_to_text("<svg><g><path><p>Not closed") == "Not closed"
    assert html_text.html_to_text("<defs>Shown</defs>") == "Shown"
