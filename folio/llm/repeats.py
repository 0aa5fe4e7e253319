"""Passages that occur more than once in a corpus, found level by level.

A long window can only be repeated if every shorter window inside it is.  The
search starts with short windows over all documents; what is repeated at one
length is extended to about twice that length, and only those longer windows are
compared, until the wanted length is reached or nothing is left.

At the shorter lengths it is enough to compare one window out of each long one, as
long as equal long windows choose the same: they choose the one with the least hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.blocks import (
    REPLY,
    Keys,
    join_answers,
    pack_blocks,
    range_count,
    received,
    replies,
    send_keys,
    unpack,
)
from folio.llm.words import spaced_words

#: Length of the windows that the search starts with, at most.
SHORTEST = 9


def levels(window: int) -> list[int]:
    """Window lengths from the shortest to ``window``, each at most twice the one before."""
    found = [window]
    while found[0] > SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit number for each pair of numbers."""
    value = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + (a >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` numbers, built by doubling shorter runs."""
    if len(words) < length:
        return words[:0]
    runs, size = words, 1
    while size < length:
        step = min(size, length - size)
        runs, size = _mixed(runs[: len(runs) - step], runs[step:]), size + step
    return runs


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = best(values[: len(values) - step], values[step:]), size + step
    return values


class BlockWords:
    """The words of a block's documents as numbers, one after the other."""

    def __init__(self, rows: pa.Table, text: str, window: int) -> None:
        self.texts = [spaced_words(x) for x in rows.column(text).cast(pa.large_binary()).to_pylist()]
        self.sizes = np.array([len(x) for x in self.texts], np.int64)
        count, self.window = int(self.sizes.sum()), window
        self.hashes = np.fromiter((xxh3_64_intdigest(w) for own in self.texts for w in own), np.uint64, count)
        ends = np.cumsum(self.sizes)
        left = np.repeat(ends, self.sizes) - np.arange(count)
        #: For every start of a run of ``window`` words in the block, whether one document holds it.
        self.alive = left[: max(count - window + 1, 0)] >= window

    def chosen(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``length`` words that long windows choose.

        Returns the choice of each long window, and the hashes of the different
        places chosen by windows that are still alive.
        """
        runs = window_hashes(self.hashes, length)
        width = self.window - length + 1
        choice = sliding(np.minimum, runs, width)
        # A run is chosen if the largest minimum among the windows around it is its own hash.
        asked = np.where(self.alive, choice, np.uint64(0))
        around = np.concatenate([np.zeros(width - 1, np.uint64), asked, np.zeros(width - 1, np.uint64)])
        return choice, runs[(sliding(np.maximum, around, width) == runs) & (runs != 0)]

    def keep_repeated(self, length: int, repeated: np.ndarray) -> None:
        """Drop the windows whose chosen run occurs nowhere else."""
        choice, places = self.chosen(length)
        keys = np.unique(places)
        known = keys[repeated]
        at = np.minimum(np.searchsorted(known, choice), max(len(known) - 1, 0))
        self.alive &= (known[at] == choice) if len(known) else False

    def covered(self) -> np.ndarray:
        """Whether each word lies in a window that is still alive."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        starts = np.flatnonzero(self.alive)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.window, -1)
        return np.cumsum(change[:-1]) > 0


def _replay(rows: pa.Table, text: str, window: int, answers: list) -> BlockWords:
    """The block's words with the windows that all answers so far leave alive."""
    words = BlockWords(rows, text, window)
    if len(words.alive):
        for length, parts in zip(levels(window), answers, strict=False):
            words.keep_repeated(length, np.frombuffer(b"".join(parts), np.bool_))
    return words


def _chosen_windows(text: str, window: int, length: int) -> Callable[[pa.Table, list], Keys]:
    """What a block asks about at one length, given the answers for shorter ones."""

    def keys_of(rows: pa.Table, answers: list) -> Keys:
        words = _replay(rows, text, window, answers)
        if not words.alive.any():
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        return np.unique(words.chosen(length)[1], return_counts=True)

    return keys_of


def remove_repeats(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words occurring elsewhere.

    Words are separated by ASCII white space and compared as they stand.  All
    occurrences go, also those within one document; which windows repeat is judged
    on the texts as given.  Returns ``documents`` with ``text`` reduced to the words
    kept, joined by one space where something was removed, and the columns
    ``n_words``, ``n_removed`` and ``removed``, the ranges of words taken out.

    Untouched texts stay as they are, NULL stays NULL, and repeated rows count as
    occurrences of each other.  Windows are compared by 64-bit hashes: of a billion
    different ones, two are taken for equal with a chance of about 3 in 100.
    """
    added = ("n_words", "n_removed", "removed")
    source = documents.drop(*added)
    blocks = pack_blocks(source)
    ranges = range_count(blocks, bytes_per_key=6 * (window - SHORTEST))

    def compare(group: pa.Table) -> pa.Table:
        keys, times, sizes = received(group)
        _, first, blocks_with = np.unique(keys, return_inverse=True, return_counts=True)
        within = np.bincount(first, weights=times > 1) > 0
        return replies(group, sizes, (blocks_with > 1)[first] | within[first])

    asked: list[DataFrame] = []
    for length in levels(window):
        keys_of = _chosen_windows(text, window, length)
        sent = send_keys(join_answers(blocks, *asked), keys_of, ranges)
        asked.append(sent.groupBy("range").applyInArrow(compare, REPLY).checkpoint())

    schema = source.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                           F.array().cast("array<struct<begin:long,end:long>>").alias("removed")).schema

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for packed, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                rows = unpack(packed.as_py())
                words = _replay(rows, text, window, answers.as_py())
                gone = words.covered() if len(words.alive) else np.zeros(len(words.hashes), bool)
                texts, removed, ranges_out = rows.column(text).to_pylist(), [], []
                for i, (own, cut) in enumerate(zip(words.texts, np.split(gone, np.cumsum(words.sizes)[:-1]), strict=True)):
                    removed.append(int(cut.sum()))
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], cut, [False])).astype(np.int8))).tolist()
                    ranges_out.append([{"begin": b, "end": e} for b, e in zip(edges[::2], edges[1::2], strict=True)])
                    if removed[-1]:
                        texts[i] = b" ".join(w for w, x in zip(own, cut.tolist(), strict=True) if not x).decode()
                done = rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, rows.schema.field(text).type))
                done = done.append_column("n_words", pa.array(words.sizes)).append_column("n_removed", pa.array(removed, pa.int64()))
                yield from done.append_column("removed", pa.array(ranges_out, spans)).combine_chunks().to_batches()

    return join_answers(blocks, *asked).select("rows", "answers").mapInArrow(finish, schema)
