"""Quality rules learnt from document statistics.

Every document is reduced to counts: words, symbols, capitals, repeated lines and
passages.  Gradient-boosted trees, fitted on labelled documents, turn them into a
verdict.  Where more of something can only speak against a text (``WORSE``), the trees
are bound to agree: no document gains by more symbols or repetition.  The fitted trees
are a few flat arrays of nodes, so a task scores all documents of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import spaced_words, utf8_column

#: Labelled documents, about, that the trees are fitted on and their threshold is set by.
LABELLED = 20_000
#: Words of a passage that counts as repeated.
WINDOW = 8
#: Counts returned for every document.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees see, all but the first two as shares.
FEATURES = ["word_length", "words_a_line", "symbols", "dup_lines", "repeat_words", "same_as_before", "capitals", "marks", "digits"]
#: Those of which more never makes a text better.
WORSE = ["symbols", "dup_lines", "repeat_words", "same_as_before", "capitals"]
#: Words of an average text that shares are mixed with, so that short texts are judged mildly.
PRIOR_WORDS = 20

_SPACE = b" \t\n\x0b\x0c\r"
_FOLLOWING = bytes(range(128, 192))
_SYMBOLS, _MARKS, _DIGITS, _CAPITALS = b"#*$%&|<>", b".,;:!?", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _number_of(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repetition(texts: list[list[bytes]], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its words inside repeated windows, and its words equal to the one before."""
    sizes = np.array([len(t) for t in texts], np.int64)
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    same = np.bincount(text[1:], (ids[1:] == ids[:-1]) & (text[1:] == text[:-1]), len(texts)) if len(ids) else np.zeros(len(texts))
    if len(ids) < window:
        return np.zeros(len(texts), np.int64), same
    # Runs of words are numbered anew at each doubling; equal numbers mean equal runs of one text.
    runs, length = np.unique(text * len(known) + ids, return_inverse=True)[1], 1
    while length < window:
        step = min(length, window - length)
        runs, length = np.unique(runs[:-step] * len(ids) + runs[step:], return_inverse=True)[1], length + step
    inside = text[: len(runs)] == text[window - 1 :]
    starts = np.flatnonzero(inside & (np.bincount(runs, inside)[runs] > 1))
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.bincount(text, np.cumsum(edges[:-1]) > 0, len(texts)).astype(np.int64), same


def document_statistics(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text, one row each."""
    words = [spaced_words(t) for t in texts]
    repeated, same = repetition(words)
    counts, marks = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), 4))
    for i, (text, own) in enumerate(zip(texts, words, strict=True)):
        if own:
            lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
            counts[i] = (len(own), len(text.translate(None, _SPACE + _FOLLOWING)), _number_of(text, _SYMBOLS), len(lines) - len(set(lines)), repeated[i])
            marks[i] = len(lines), _number_of(text, _CAPITALS), _number_of(text, _MARKS), _number_of(text, _DIGITS)
    n, length = counts[:, 0] + PRIOR_WORDS, counts[:, 1] + 5 * PRIOR_WORDS
    features = [length / n, n / (marks[:, 0] + 1), counts[:, 2] / n, counts[:, 3] / (marks[:, 0] + 1), counts[:, 4] / n,
                same / n, marks[:, 1] / length, marks[:, 2] / n, marks[:, 3] / length]
    return counts, np.column_stack(features)


@dataclass
class Trees:
    """Boosted trees as arrays of nodes; ``roots`` names where each tree begins.

    At a node, rows with more than ``limit`` of ``feature`` go to ``more``, others to
    ``less``.  Leaves lead to themselves and add ``value`` to the score.
    """

    depth: int = 0
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    less: list[int] = field(default_factory=list)
    more: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self, value: float) -> int:
        at = len(self.value)
        for column, own in zip((self.feature, self.limit, self.less, self.more, self.value), (0, np.inf, at, at, value), strict=True):
            column.append(own)
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The log odds that each row is good."""
        at = np.tile(np.array(self.roots, np.int64), (len(rows), 1))
        feature, limit, less, more, value = map(np.array, (self.feature, self.limit, self.less, self.more, self.value))
        for _ in range(self.depth if self.roots else 0):
            at = np.where(np.take_along_axis(rows, feature[at], 1) > limit[at], more[at], less[at])
        return value[at].sum(axis=1) if self.roots else np.zeros(len(rows))


def fit_trees(rows: np.ndarray, good: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, least: float = 5.0) -> Trees:
    """Fit log odds of ``good`` by boosting on binned features.

    ``direction`` holds, for each feature, 1 if the score may only rise with it, -1 if
    it may only fall, else 0.  A split against it is not taken, and both sides keep to
    their half of the parent's range of values, so no later split can undo it.
    ``least`` is the weight that a leaf needs, and dampens its value.
    """
    model = Trees(depth)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.column_stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)])
    share = np.clip(good.mean(), 0.01, 0.99)
    model.roots.append(model.add(float(np.log(share / (1 - share)))))
    score = np.full(len(rows), model.value[0])

    def grow(own: np.ndarray, slope: np.ndarray, weight: np.ndarray, low: float, high: float, left: int) -> int:
        total, mass = slope[own].sum(), weight[own].sum()
        node = model.add(rate * float(np.clip(total / (mass + least), low, high)))
        score[own] += model.value[node] if not left else 0
        best = (1e-6, 0, 0, 0.0, 0.0)
        for f in range(rows.shape[1]) if left else ():
            s = np.cumsum(np.bincount(binned[own, f], slope[own], len(edges[f]) + 1))[:-1]
            w = np.cumsum(np.bincount(binned[own, f], weight[own], len(edges[f]) + 1))[:-1]
            a, b = np.clip(s / (w + least), low, high), np.clip((total - s) / (mass - w + least), low, high)
            gain = s * s / (w + least) + (total - s) ** 2 / (mass - w + least) - total * total / (mass + least)
            gain[(w < least / 4) | (mass - w < least / 4) | ((b - a) * direction[f] < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(a[k]), float(b[k]))
        if best[0] > 1e-6:
            _, f, k, a, b = best
            above, middle = binned[own, f] > k, (a + b) / 2
            lower, upper = ((low, middle), (middle, high)) if direction[f] > 0 else ((middle, high), (low, middle)) if direction[f] else ((low, high), (low, high))
            model.feature[node], model.limit[node] = f, float(edges[f][k])
            model.less[node] = grow(own[~above], slope, weight, *lower, left - 1)
            model.more[node] = grow(own[above], slope, weight, *upper, left - 1)
        elif left:
            score[own] += model.value[node]
        return node

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        model.roots.append(grow(np.arange(len(rows)), good - chance, chance * (1 - chance), -np.inf, np.inf, depth))
    return model


def fit_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              labelled: int = LABELLED) -> tuple[Trees, float]:
    """Trees fitted on about ``labelled`` documents, and the least score that is kept.

    ``labels`` gives ``quality`` 1 or 0 and ``toxic`` 1 or 0 by ``key``; toxic documents
    teach nothing about form and are left out.  Four fifths of the sample fit the trees.
    The threshold is even odds, or less if one good document in a thousand of the other
    fifth lies below that.  Without documents of both kinds everything is kept.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col("quality").isin(0, 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    share = min(1.0, labelled / max(usable.count(), 1))
    hashed = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    sample = usable.where(hashed < share * 1_000_000).groupBy(F.col(key).alias("key")).agg(F.min("quality").alias("quality"))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = texts.join(F.broadcast(sample), "key")  # about ``labelled`` keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = document_statistics(utf8_column(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column("quality"), batch.column("held")], names=["row", "quality", "held"]
            )

    held = (F.pmod(F.xxhash64("key", F.lit("held")), F.lit(5)) == 0).alias("held")
    kind = sample.schema["quality"].dataType.simpleString()
    found = known.select("text", "quality", held).mapInArrow(run, f"row array<double>, quality {kind}, held boolean").toPandas()
    found = found.iloc[np.lexsort(np.array(found["row"].tolist()).T)] if len(found) else found
    fits = found[~found["held"].astype(bool)]
    if fits["quality"].nunique() < 2:
        return Trees(), -np.inf
    direction = np.array([-1 if f in WORSE else 0 for f in FEATURES])
    trees = fit_trees(np.array(fits["row"].tolist()), fits["quality"].to_numpy(float), direction)
    unseen = found[found["held"].astype(bool) & (found["quality"] == 1)]
    return trees, min(0.0, float(np.quantile(trees.score(np.array(unseen["row"].tolist())), 0.001))) if len(unseen) else 0.0


def judge_by_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   labelled: int = LABELLED) -> DataFrame:
    """The statistics of every document, and whether the learnt rules keep it.

    Returns ``key``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words inside passages of ``WINDOW`` words that the text holds more than once),
    ``score`` (log odds of good quality) and ``keep``, one row for each row given.  NULL
    and empty texts have no words and are judged by that.
    """
    trees, least = fit_rules(documents, labels, key, text, labelled)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts, statistics = document_statistics(utf8_column(part, "text"))
                score = trees.score(statistics)
                columns = [part.column("key"), *map(pa.array, counts.T), pa.array(score), pa.array(score >= least)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, *COUNTS, "score", "keep"])

    return rows.mapInArrow(run, f"`{key}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, score double, keep boolean")
