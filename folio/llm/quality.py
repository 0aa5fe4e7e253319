"""Documents whose wording is unlike trusted text of their language.

An interpolated, modified Kneser-Ney model of word pairs is learned from all documents
known to be good.  It gives every document a perplexity: how many words, on
average, it would have found equally likely at each place.  Text full of marks,
shouting or fragments surprises the model.  Thresholds follow quantiles over all
trusted documents of the same language, so each language is held to its own usage.

A trusted document is not judged by what it taught: its own pairs are taken off the
counts when it is scored, and words that occur nowhere else count as unknown.

The counts of pairs stay spread over the cluster by ranges.  Documents send their pairs
to the ranges and get back what these add to their score.  Only the counts of
single words go to every task; a hash gives each word one of ``PLACES`` places, so their
size does not depend on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.llm.words import spaced_words, utf8_column
from folio.sources.store import checkpoint_root

#: Quantiles of trusted documents' perplexities that set the threshold: as far above
#: the second as that is above the first.  Where high perplexities thin out evenly (an
#: exponential tail), one trusted document in a thousand lies beyond it.
QUANTILES = (0.9, 0.99)
#: Words of average perplexity added to each text, so that short ones are judged mildly.
PRIOR_WORDS = 10
#: Places for words; words that share one are counted together.
PLACES = 1 << 20
#: Ranges that the pairs are dealt to.
RANGES = 64
#: Bytes of text, about, whose pairs are sent together.
BLOCK_BYTES = 4 << 20

_WORD_BITS = PLACES.bit_length() - 1
_PAIR_BITS = 2 * _WORD_BITS
_RANGE_SHIFT = np.uint64(_PAIR_BITS - RANGES.bit_length() + 1)
_PAIR_MASK = np.uint64((1 << _PAIR_BITS) - 1)
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))
#: Low bits of a spread pair that documents do not send: of a hundred million pairs, an unknown
#: one is taken for one of them with a chance of about 1 in 700.
_UNSENT = np.uint64(4)
#: Marks, beside a document's place in its block, that it is a trusted one.
_OWN = 1 << 15
#: Words whose counts are added up together.
_CHUNK = 1 << 16


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first all lowest bytes, then the next ones."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


class TextPairs:
    """The word pairs of some texts; the first pair of each begins with its start."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = [spaced_words(x and x.lower()) for x in utf8_column(batch, "text")]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        count = int(self.sizes.sum()) + len(texts)
        places = np.fromiter((xxh64_intdigest(w, 42) >> 64 - _WORD_BITS for t in texts for w in (b"", *t)), np.uint64, count)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        at = np.arange(len(self.doc)) + self.doc + 1
        self.first, self.second = places[at - 1], places[at]
        self.keys = (self.first << np.uint64(_WORD_BITS) | self.second) * np.uint64(_SPREAD) & _PAIR_MASK


def _words_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second words of pairs."""
    pairs = keys * _GATHER & _PAIR_MASK
    return (pairs >> np.uint64(_WORD_BITS)).astype(np.int64), (pairs & np.uint64(PLACES - 1)).astype(np.int64)


def _by_range(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.searchsorted(keys >> _RANGE_SHIFT, np.arange(RANGES + 1, dtype=np.uint64))
    for r in np.flatnonzero(np.diff(edges)).tolist():
        yield r, slice(edges[r], edges[r + 1])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = min(max(1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, 1)), _OWN)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def count_pairs(trusted: DataFrame) -> DataFrame:
    """Sorted pairs of all texts and how often each occurs: ``(range, keys, counts)``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            keys, counts = np.unique(TextPairs(part).keys, return_counts=True)
            sent = [(r, _pack_keys(keys[own]), _pack(counts[own])) for r, own in _by_range(keys)]
            yield pa.RecordBatch.from_pylist([dict(zip(("range", "keys", "counts"), row, strict=True)) for row in sent], _COUNTED)

    def add(group: pa.Table) -> pa.Table:
        sent = np.concatenate([_unpack_keys(k) for k in group.column("keys").to_pylist()])
        times = np.concatenate([_unpack(c, np.int64) for c in group.column("counts").to_pylist()])
        order = np.argsort(sent, kind="stable")
        sent = sent[order]
        starts = np.flatnonzero(np.diff(sent, prepend=~sent[:1]))
        row = {"range": group.column("range")[0].as_py(), "keys": _pack_keys(sent[starts]), "counts": _pack(np.add.reduceat(times[order], starts))}
        return pa.Table.from_pylist([row], _COUNTED)

    schema = "range int, keys binary, counts binary"
    return trusted.mapInArrow(send, schema).groupBy("range").applyInArrow(add, schema).checkpoint()


_COUNTED = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more.

    ``seen[i]`` is how many counts are ``i``, up to 4.
    """
    n = seen.astype(float)
    if not (n[1] and n[2]):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0.0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.0), i) if n[i] else 0.5 for i in (1, 2, 3))])


class WordTables:
    """For each word: its occurrences as a first word, the weight that these leave to all
    words' shares, and its own share as a second word."""

    def __init__(self, pairs: DataFrame) -> None:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = PLACES
            found = np.zeros((7, size), np.int32)
            for batch in batches:
                for keys, packed in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                    (first, second), times = _words_of(_unpack_keys(keys)), _unpack(packed, np.int64)
                    found[0] += np.bincount(first, times, size).astype(np.int32)
                    found[1] += np.bincount(second, minlength=size).astype(np.int32)
                    for i in range(1, 6):
                        found[i + 1] += np.bincount(first[np.minimum(times, 5) == i], minlength=size).astype(np.int32)
            for chunk in range(size // _CHUNK):
                own = found[:, chunk * _CHUNK : (chunk + 1) * _CHUNK]
                if own.any():
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "found": [zstandard.compress(own.tobytes(), 1)]})

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(zstandard.decompress(f), np.int32).astype(np.int64) for f in group.column("found").to_pylist())
            return pa.table({"chunk": group.column("chunk")[:1], "found": [zstandard.compress(total.tobytes(), 1)]})

        schema = "chunk int, found binary"
        rows = pairs.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect()  # of a size fixed by ``PLACES``
        chunks = {r["chunk"]: r["found"] for r in rows}
        self.total, self.left = np.zeros(PLACES, np.float32), np.ones(PLACES, np.float32)
        self.share, self.unknown, self.discounts = np.ones(PLACES, np.float32), 1.0, np.zeros(4)
        if not chunks:
            return
        own = [
            np.frombuffer(zstandard.decompress(chunks[c]), np.int64).reshape(7, -1) if c in chunks else np.zeros((7, _CHUNK), np.int64)
            for c in range(PLACES // _CHUNK)
        ]
        total, kinds, *times = (np.concatenate([c[i] for c in own]) for i in range(7))
        high = self.discounts = _discounts(np.array([0, *(t.sum() for t in times[:4])]))
        low = _discounts(np.bincount(np.minimum(kinds, 5), minlength=6))
        taken = high[1] * times[0] + high[2] * times[1] + high[3] * (times[2] + times[3] + times[4])
        freed = low[np.minimum(kinds, 3)]
        self.unknown = freed.sum() / kinds.sum() / (np.count_nonzero(kinds) + 1)
        self.total[:] = total
        self.left[:] = np.where(total > 0, taken / np.maximum(total, 1), 1)
        self.share[:] = (kinds - freed) / kinds.sum() + self.unknown

    def alone(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Probability of each pair's second word if the pair itself never occurred."""
        return self.left[first].astype(float) * self.share[second]

    def alone_elsewhere(self, pairs: TextPairs, own: np.ndarray) -> np.ndarray:
        """``alone``, but for trusted documents (``own``) without words that only they use."""
        chance = self.alone(pairs.first, pairs.second)
        at = np.flatnonzero(own[pairs.doc])
        doc = pairs.doc[at].astype(np.uint64) << np.uint64(_WORD_BITS)
        used, times = np.unique(doc | pairs.first[at], return_counts=True)
        here = used[self.total[used & np.uint64(PLACES - 1)] <= times]
        left = np.where(np.isin(doc | pairs.first[at], here), 1.0, self.left[pairs.first[at]])
        chance[at] = left * np.where(np.isin(doc | pairs.second[at], here), self.unknown, self.share[pairs.second[at]])
        return chance

    def weights(self, keys: np.ndarray) -> np.ndarray:
        """How much one occurrence of each pair adds, as a multiple of ``alone``."""
        first, second = _words_of(keys)
        return 1 / (self.total[first] * self.alone(first, second))

    def gains(self, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What pairs that occurred ``times`` times add to the log probability."""
        return np.log1p((times - self.discounts[np.minimum(times, 3)]) * weights)


def _send_pairs(documents: DataFrame, tables: Broadcast) -> DataFrame:
    """Every block's pairs by range, and one row with its documents (``range`` -1).

    ``documents`` is ``(row, trusted, text)``.  Those rows hold the documents' numbers, word
    counts and surprise so far.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = tables.value, TaskContext.get().partitionId() << 32
        for part in _slices(batches):
            pairs, own = TextPairs(part), part.column("trusted").to_numpy(zero_copy_only=False)
            base = np.bincount(pairs.doc, -np.log(words.alone_elsewhere(pairs, own)), part.num_rows)
            both = np.sort(pairs.keys << np.uint64(16) | (pairs.doc + _OWN * own[pairs.doc]).astype(np.uint64))
            keys, docs = both >> np.uint64(16), both.astype(np.uint16)
            sent = [(r, block, _pack_keys(keys[own] >> _UNSENT), _pack(docs[own])) for r, own in _by_range(keys)]
            sent.append((-1, block, part.column("row").to_numpy().tobytes(), pairs.sizes.tobytes() + base.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sent, strict=True), _SENT, strict=True)], names=["range", "block", "keys", "counts"])
            block += 1

    return documents.mapInArrow(run, "range int, block long, keys binary, counts binary")


_SENT = (pa.int32(), pa.int64(), pa.binary(), pa.binary())


def surprise(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(row, words, surprise)`` of ``documents``, which are ``(row, trusted, text)``.

    ``surprise`` is the sum of the words' negative log probabilities.  The pairs of
    ``trusted`` documents must be among those counted.
    """
    sent = documents.sparkSession.sparkContext.broadcast(WordTables(pairs))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The counts of a range come before the blocks' pairs; without counts nothing is gained.
        words, at, known, times, weights = sent.value, -1, *[np.empty(0, np.uint64)] * 3
        for batch in batches:
            blocks, rows, values = [], [], []
            for r, block, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("range", "block", "keys", "counts")), strict=True):
                if r == -1:
                    blocks.append(block), rows.append(keys), values.append(counts)
                    continue
                if block is None:
                    at, known, times = r, _unpack_keys(keys), _unpack(counts, np.int64)
                    weights = words.weights(known)
                    known >>= _UNSENT
                elif r == at:
                    asked, docs = _unpack_keys(keys), _unpack(counts, np.uint16)
                    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    elsewhere = np.where(known[place] == asked, times[place], 0)
                    runs = np.flatnonzero((np.diff(asked, prepend=~asked[:1]) != 0) | (np.diff(docs, prepend=~docs[:1]) != 0))
                    lengths = np.diff(runs, append=len(asked))
                    here = np.repeat(lengths, lengths)
                    elsewhere = np.where(docs >= _OWN, np.maximum(elsewhere - here, 0), elsewhere)
                    gained = np.bincount(docs & (_OWN - 1), words.gains(elsewhere, weights[place]))
                    blocks.append(block), rows.append(None), values.append(_pack(gained.astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(rows, pa.binary()), pa.array(values, pa.binary())], names=["block", "rows", "sums"])

    def finish(group: pa.Table) -> pa.Table:
        rows = words = total = None
        gained = []
        for own, sums in zip(group.column("rows").to_pylist(), group.column("sums").to_pylist(), strict=True):
            if own is None:
                gained.append(_unpack(sums, np.float32))
            else:
                rows, words, total = np.frombuffer(own, np.int64), *np.frombuffer(sums, np.int64).reshape(2, -1)
        total = total.view(float).copy()
        for part in gained:
            total[: len(part)] -= part
        return pa.table({"row": rows, "words": words, "surprise": total})

    met = pairs.select("range", F.lit(None).cast("long").alias("block"), "keys", "counts").unionByName(_send_pairs(documents, sent))
    dealt = met.repartition(RANGES, F.when(F.col("range") < 0, F.col("block")).otherwise(F.col("range"))).sortWithinPartitions("range", F.asc_nulls_first("block"))
    sums = dealt.mapInArrow(meet, "block long, rows binary, sums binary")
    return sums.groupBy("block").applyInArrow(finish, "row long, words long, surprise double").checkpoint()


def perplexity(average: float) -> Column:
    """Perplexity of a text and ``PRIOR_WORDS`` words of ``average`` surprise; NULL without words."""
    mean = (F.col("surprise") + PRIOR_WORDS * average) / (F.col("words") + PRIOR_WORDS)
    return F.when(F.col("words") > 0, F.exp(mean))


def judge_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Add ``perplexity`` and ``rejected`` to every document.

    ``labels`` names documents (``key``) with ``quality`` 1 or 0 and ``toxic`` 1 or 0;
    those of quality 1 that are not toxic are trusted.  All of them teach the model and
    set the thresholds.  A language with fewer than 50 of these, or none, takes the
    thresholds of all languages.  Trusted documents themselves are kept.  Their keys are
    sent to every task.

    Texts without words have no perplexity and are not rejected, nor is anything when
    no document is trusted.  Columns named like the new ones, ``words`` or
    ``surprise`` are dropped.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("perplexity", "rejected", "words", "surprise")
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select(F.col(key).alias("__key")).distinct()
    documents = documents.join(F.broadcast(trusted), F.col(key) == F.col("__key"), "left")
    documents = documents.withColumn("__trusted", F.col("__key").isNotNull()).drop("__key")
    documents = documents.withColumn("__row", F.xxhash64(key, text))  # rows that are equal in both have the same score
    texts = documents.select(F.col("__row").alias("row"), F.col("__trusted").alias("trusted"), F.col(text).alias("text"))
    scores = surprise(texts, count_pairs(texts.where("trusted").select("text")))
    scored = documents.join(scores.dropDuplicates(["row"]).withColumnRenamed("row", "__row"), "__row", "left").drop("__row")

    known = scored.where("__trusted AND words > 0").select(F.col(lang).alias("lang"), "words", "surprise").checkpoint()
    average = known.agg(F.sum("surprise") / F.sum("words")).first()[0]
    judged = scored.withColumn("perplexity", perplexity(average or 0.0)).drop("words", "surprise")
    if average is None:
        return judged.drop("__trusted").withColumn("rejected", F.lit(False))
    near, far = (F.percentile_approx(perplexity(average), q, 10_000) for q in QUANTILES)
    most = (far + (far - near)).alias("most")
    by_lang = {r["lang"]: r["most"] for r in known.groupBy("lang").agg(most, F.count(F.lit(1)).alias("n")).where("n >= 50 AND lang IS NOT NULL").collect()}
    limit = F.lit(known.agg(most).first()[0])
    for name, own in by_lang.items():
        limit = F.when(F.col(lang) == name, F.lit(own)).otherwise(limit)
    verdict = F.coalesce((F.col("perplexity") > limit) & ~F.col("__trusted"), F.lit(False))
    return judged.withColumn("rejected", verdict).drop("__trusted")
