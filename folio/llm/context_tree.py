"""Probability of texts under a context-tree-weighting model of their bytes.

A byte is eight yes-or-no decisions.  For each of the 255 decisions that can arise,
the model keeps a tree over the bytes that came before: a node counts how often the
decision went either way after the last 0, 1, ... ``depth`` bytes, and estimates it
by Krichevsky and Trofimov's rule.  Weighting mixes the estimates of all depths by
how well each depth explains the corpus, so no single context length is chosen.

Everything follows from how often each run of ``depth + 1`` bytes occurs.  Blocks of
documents send their counts and get back the probability of every run they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.blocks import (
    REPLY,
    Keys,
    in_ranges,
    join_answers,
    pack_blocks,
    range_count,
    received,
    replies,
    send_keys,
    store_dealt,
    unpack,
    unpack_keys,
)
from folio.llm.words import spaced_words

#: Odd number that spreads runs of bytes evenly over the numbers of their size.
SPREAD = 0x9E3779B97F4A7C15
#: Bytes of text, about, counted together.
BLOCK_BYTES = 6 << 20
#: Bit ``k`` of a byte, from the highest, is decided knowing the ``k`` bits before it.
_SHIFT = np.arange(7, -1, -1, dtype=np.uint64)


def log_factorial(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of Gamma(x + 1) for x above -1 (Stirling's series)."""
    small = sum(np.log(x + i) for i in range(1, 9))
    z = x + 9.0
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - small


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's rule gives a node's decisions."""
    return log_factorial(zeros - 0.5) + log_factorial(ones - 0.5) - log_factorial(zeros + ones) - np.log(np.pi)


def run_keys(runs: np.ndarray, depth: int) -> np.ndarray:
    """Runs of ``depth + 1`` bytes as keys; different runs have different keys."""
    return runs * np.uint64(SPREAD) << np.uint64(56 - 8 * depth)


def keyed_runs(keys: np.ndarray, depth: int) -> np.ndarray:
    """The runs that ``run_keys`` turned into ``keys``."""
    inverse = np.uint64(pow(SPREAD, -1, 1 << 64))
    return (keys >> np.uint64(56 - 8 * depth)) * inverse & np.uint64((1 << 8 * depth + 8) - 1)


class ByteRuns:
    """All runs of ``depth + 1`` bytes that end at a byte of a text or at its end.

    A zero byte ends each text, and zero bytes stand before it as its context.
    """

    def __init__(self, texts: list[bytes], depth: int) -> None:
        gap = b"\0" * depth
        line = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
        self.sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        runs = np.zeros(len(line) - depth, np.uint64)
        for i in range(depth + 1):
            runs <<= np.uint64(8)
            runs |= line[i : len(line) - depth + i]
        between = self.starts + self.sizes + np.arange(len(texts)) * (depth - 1)
        inside = np.ones(len(runs), bool)
        inside[(between[:, None] + np.arange(depth - 1)).ravel()] = False
        self.codes, found = pd.factorize(run_keys(runs[inside], depth))
        self.order = np.argsort(found)
        self.keys = found[self.order]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of the values of its runs, given in the order of ``keys``."""
        each = np.empty(len(values))
        each[self.order] = values
        return np.add.reduceat(each[self.codes], self.starts)


def _texts(rows: pa.Table) -> list[bytes]:
    return [(x or b"").lower() for x in rows.column("text").cast(pa.large_binary()).to_pylist()]


def _run_counts(depth: int) -> Callable[[pa.Table, list], Keys]:
    """The runs of a block and how often texts to learn from hold them."""

    def keys_of(rows: pa.Table, answers: list) -> Keys:
        runs = ByteRuns(_texts(rows), depth)
        learn = np.repeat(rows.column("learn").to_numpy(), runs.sizes)
        return runs.keys, np.bincount(runs.codes, weights=learn, minlength=len(runs.keys))[runs.order]

    return keys_of


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of a block and for every end of a text; texts' sizes."""
    words = [[*spaced_words(t), b""] for t in _texts(rows)]
    sizes = np.array([len(w) for w in words], np.int64)
    return np.fromiter((xxh3_64_intdigest(w) for own in words for w in own), np.uint64, int(sizes.sum())), sizes


def _token_counts(rows: pa.Table, answers: list) -> Keys:
    """The tokens of a block and how often texts to learn from hold them."""
    tokens, sizes = _tokens(rows)
    keys, at = np.unique(tokens, return_inverse=True)
    return keys, np.bincount(at, weights=np.repeat(rows.column("learn").to_numpy(), sizes), minlength=len(keys))


def grow_trees(runs: np.ndarray, counts: np.ndarray, depth: int, top: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Trees of all decisions below one context of ``top`` bytes.

    ``runs`` share that context.  Returns the mixed estimate of each run's eight
    decisions, not a number where the context never occurred, and the context's own
    nodes: decision, counts and weighted log probability.

    A node that was never reached adds nothing, so mixing ends above it.
    """
    following = (runs & np.uint64(255))[:, None]
    bits = (following >> _SHIFT & np.uint64(1)).astype(np.int64).ravel()
    decision = ((following | np.uint64(256)) >> (_SHIFT + np.uint64(1))).ravel()
    times = np.repeat(counts, 8)
    mixed = np.full(len(bits), np.nan)
    below = parents = weighted = None
    for level in range(depth, top - 1, -1):
        context = (runs >> np.uint64(8)) & np.uint64((1 << 8 * level) - 1)
        nodes, first, at = np.unique(np.repeat(context, 8) << np.uint64(8) | decision, return_index=True, return_inverse=True)
        ones = np.bincount(at, weights=times * bits)
        total = np.bincount(at, weights=times)
        own = log_estimate(total - ones, ones)
        if below is None:
            joint, stop = own, np.ones(len(nodes))
        else:
            children = np.bincount(at[parents], weights=weighted, minlength=len(nodes))
            joint = np.logaddexp(own, children) - np.log(2)
            stop = np.exp(own - np.log(2) - joint)
        here = (np.where(bits, ones[at], (total - ones)[at]) + 0.5) / (total[at] + 1)
        deeper = np.where(np.isnan(mixed), here, mixed)
        mixed = np.where(total[at] > 0, stop[at] * here + (1 - stop[at]) * deeper, np.nan)
        below, parents, weighted = nodes, first, joint
    top_nodes = pd.DataFrame({"decision": (below & np.uint64(255)).astype(np.int64), "zeros": total - ones, "ones": ones, "weighted": weighted})
    return mixed.reshape(-1, 8), top_nodes


class Crown:
    """The nodes of all trees that look at no byte or at one: 255 decisions each."""

    def __init__(self, rows: pd.DataFrame) -> None:
        """``rows``: sums of the nodes just below, by last byte and decision."""
        zeros, ones, children = np.zeros((3, 256, 256))
        at = rows["last"].to_numpy(np.int64), rows["decision"].to_numpy(np.int64)
        zeros[at], ones[at], children[at] = rows["zeros"], rows["ones"], rows["weighted"]
        own = log_estimate(zeros, ones)
        joint = np.logaddexp(own, children) - np.log(2)
        self.stop, self.total = np.exp(own - np.log(2) - joint), zeros + ones
        self.share = (ones + 0.5) / (self.total + 1)
        all_own = log_estimate(zeros.sum(axis=0), ones.sum(axis=0))
        self.root_stop = np.exp(all_own - np.logaddexp(all_own, joint.sum(axis=0)))
        self.root_share = (ones.sum(axis=0) + 0.5) / (self.total.sum(axis=0) + 1)

    def log10(self, runs: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Log probability of each run's last byte after the others."""
        following = (runs & np.uint64(255))[:, None]
        bits = (following >> _SHIFT & np.uint64(1)).astype(bool)
        decision = ((following | np.uint64(256)) >> (_SHIFT + np.uint64(1))).astype(np.int64)
        last = (runs >> np.uint64(8) & np.uint64(255)).astype(np.int64)[:, None]
        one = np.where(bits, self.share[last, decision], 1 - self.share[last, decision])
        none = np.where(bits, self.root_share[decision], 1 - self.root_share[decision])
        stop = self.stop[last, decision]
        value = np.where(np.isnan(mixed), one, stop * one + (1 - stop) * mixed)
        value = np.where(self.total[last, decision] > 0, value, none)
        stop = self.root_stop[decision]
        return np.log10(stop * none + (1 - stop) * value).sum(axis=1)


def _sum_runs(depth: int) -> Callable[[pa.Table], pa.Table]:
    """Runs of one range with their counts over all blocks, and their last two context bytes."""

    def run(group: pa.Table) -> pa.Table:
        keys, counts, _ = received(group)
        found, at = np.unique(keys, return_inverse=True)
        runs = keyed_runs(found, depth)
        return pa.table({"shared": (runs >> np.uint64(8) & np.uint64(65535)).astype(np.int32),
                         "run": runs.view(np.int64), "n": np.bincount(at, weights=counts).astype(np.int64)})

    return run


def _trees_of(depth: int) -> Callable[[pa.Table], pa.Table]:
    """Trees below one context of two bytes: at most 256 ** (depth - 1) different runs."""

    def grow(group: pa.Table) -> pa.Table:
        runs = group.column("run").to_numpy().view(np.uint64)
        mixed, nodes = grow_trees(runs, group.column("n").to_numpy(), depth, 2)
        blobs = [runs, mixed.astype("<f4"), nodes["decision"], nodes["zeros"], nodes["ones"], nodes["weighted"]]
        names = ["runs", "mixed", "decision", "zeros", "ones", "weighted"]
        row = {name: pa.array([np.asarray(x).tobytes()], pa.binary()) for name, x in zip(names, blobs, strict=True)}
        return pa.table({"last": pa.array([group.column("shared")[0].as_py() & 255], pa.int32())} | row)

    return grow


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two-byte nodes of a batch of trees, summed by last byte and decision."""
    for batch in batches:
        rows = [pd.DataFrame({"last": r["last"], "decision": np.frombuffer(r["decision"], np.int64)}
                             | {c: np.frombuffer(r[c]) for c in ("zeros", "ones", "weighted")}) for r in batch.to_pylist()]
        if rows:
            sums = pd.concat(rows).groupby(["last", "decision"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(sums.astype({"last": "int64"}), preserve_index=False)


def _run_values(nodes: Broadcast, ranges: int, depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Log probabilities of the trees' runs, dealt to the ranges that will be asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crown = Crown(nodes.value)
        for batch in batches:
            runs = np.frombuffer(b"".join(batch.column("runs").to_pylist()), np.uint64)
            mixed = np.frombuffer(b"".join(batch.column("mixed").to_pylist()), "<f4").reshape(-1, 8)
            values = np.concatenate([crown.log10(runs[i : i + 65536], mixed[i : i + 65536]) for i in range(0, len(runs), 65536)] or [[]])
            keys = run_keys(runs, depth)
            order = np.argsort(keys)
            own = list(in_ranges(keys[order], ranges, values[order]))
            if own:
                at, sent, logs = zip(*own, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(sent, pa.binary()), pa.array(logs, pa.binary())],
                                                 names=["range", "keys", "logs"])

    return run


def _look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The log probability of every run that blocks asked one range for."""
    keys = np.concatenate([unpack_keys(x) for x in known.column("keys").to_pylist()])
    logs = np.frombuffer(b"".join(zstandard.decompress(x) for x in known.column("logs").to_pylist()))
    order = np.argsort(keys)
    wanted, _, sizes = received(asked)
    return replies(asked, sizes, logs[order][np.searchsorted(keys[order], wanted)].astype("<f4"))


def _sum_tokens(group: pa.Table) -> pa.Table:
    """Tokens' counts over all blocks; a row without a block holds the range's own sums."""
    keys, counts, sizes = received(group)
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, weights=counts).astype(np.int64)
    sums = pa.table({"block": pa.array([None], pa.int64()), "range": pa.array([0], pa.int32()),
                     "values": pa.array([np.array([total.sum(), (total > 0).sum()]).tobytes()], pa.binary())})
    return pa.concat_tables([replies(group, sizes, total[at]), sums])


def score_texts(documents: DataFrame, learn: Column, depth: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of all texts under a model learnt from those where ``learn`` holds.

    Texts are lower-cased (A-Z).  Returns one row per row of ``documents``:

    * ``key`` and ``learnt``, whether the text was learnt from (NULL counts as not);
    * ``n_bytes``, and ``score``, the log10 probability of the text and its end;
    * a word-count baseline: ``n_tokens`` (words and one end), ``n_known`` of them in
      the texts learnt from, whose tokens are ``train_tokens``, and ``base_score``.

    ``-score / log10(2) / (n_bytes + 1)`` is the code length in bits per byte.  NULL
    texts count as empty.  All texts to learn from are counted, repeated rows as often
    as they stand there.  Without any, every decision is even.
    """
    spark = documents.sparkSession
    source = documents.select(documents[key].alias("key"), documents[text].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    key_type = source.schema["key"].dataType.simpleString()
    blocks = pack_blocks(source, BLOCK_BYTES)
    ranges = range_count(blocks, bytes_per_key=40)

    tokens = send_keys(blocks, _token_counts, ranges).groupBy("range").applyInArrow(_sum_tokens, REPLY).checkpoint()
    sums = tokens.where(F.col("block").isNull()).select("values").toLocalIterator()
    train_tokens, distinct = (int(x) for x in sum((np.frombuffer(r["values"], np.int64) for r in sums), np.zeros(2, np.int64)))

    sent = store_dealt(send_keys(blocks, _run_counts(depth), ranges), "range")  # counted below, and answered later
    counted = sent.groupBy("range").applyInArrow(_sum_runs(depth), "shared int, run long, n long")
    blobs = "runs binary, mixed binary, decision binary, zeros binary, ones binary, weighted binary"
    trees = counted.groupBy("shared").applyInArrow(_trees_of(depth), f"last int, {blobs}").checkpoint()
    nodes = trees.drop("runs", "mixed").mapInArrow(_nodes, "last long, decision long, zeros double, ones double, weighted double")
    names = ("zeros", "ones", "weighted")
    sums = nodes.groupBy("last", "decision").agg(*[F.sum(c).alias(c) for c in names])
    crown = spark.sparkContext.broadcast(sums.toPandas())  # at most 256 x 255 rows
    values = trees.select("runs", "mixed").mapInArrow(_run_values(crown, ranges, depth), "range int, keys binary, logs binary")
    runs = sent.groupBy("range").cogroup(values.groupBy("range")).applyInArrow(_look_up, REPLY)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                rows = unpack(packed.as_py())
                counts, logs = (b"".join(a) for a in answers.as_py())
                words, sizes = _tokens(rows)
                count = np.frombuffer(counts, np.int64)[np.unique(words, return_inverse=True)[1]]
                starts = np.cumsum(sizes) - sizes
                base = np.log10((count + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
                own = ByteRuns(_texts(rows), depth)
                yield from pa.table({
                    key: rows.column("key"), "learnt": rows.column("learn"), "n_bytes": own.sizes - 1, "n_tokens": sizes,
                    "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                    "train_tokens": np.full(len(sizes), train_tokens), "base_score": np.add.reduceat(base, starts),
                    "score": own.totals(np.frombuffer(logs, "<f4").astype(float)),
                }).combine_chunks().to_batches()

    return join_answers(blocks, tokens.where(F.col("block").isNotNull()), runs).select("rows", "answers").mapInArrow(
        finish, f"`{key}` {key_type}, learnt boolean, n_bytes long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
