"""Phrases whose words stand together more often than each part would suggest.

Texts are parsed into chunks that end where a hash of two neighbouring words says so.
Equal passages thus fall into equal chunks wherever they stand, and each different
chunk is kept once with the number of times it occurs.  Neighbouring chunks share two
words, so every phrase of up to three words lies inside a chunk; it belongs to the one
in which it starts before those last two.  All counting is done on the different
chunks, weighted by their frequency.

Most word sequences are rare.  A first round adds up clipped counts by hash; only
phrases whose hash comes often enough are then counted by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.blocks import REPLY, join_answers, pack_blocks, range_count, received, replies, send_keys, unpack
from folio.llm.order import number_rows
from folio.llm.words import utf8_column
from folio.sources.store import checkpoint_root

#: Words, about, in one chunk.
CHUNK = 64
#: Bytes of different chunks that are counted together.
BLOCK_BYTES = 4 << 20
#: Different words whose hashes a task remembers.
REMEMBERED = 500_000
#: A word that stands for a break between phrases; no UTF-8 text contains it.
BREAK = b"\xff"
_BREAKS = set(b".,;:!?\n\x0b\x0c\r")
_LINE = bytes(255 if c in _BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class Hashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    value = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def parse_chunks(texts: list[bytes | None], known: Hashes) -> Iterator[list[bytes]]:
    """For each text, its chunks; the last ends in two breaks."""
    words: list[bytes] = []
    ends = []
    for text in texts:
        if text:
            words += text.translate(_LINE).replace(BREAK, b" \xff ").split()
        words += (BREAK, BREAK)
        ends.append(len(words))
    hashes = known.of(words)
    cut = _mixed(hashes[:-1], hashes[1:]) % np.uint64(CHUNK) == 0
    last = np.array(ends) - 2
    cut[last] = True
    cut[last[:-1] + 1] = False
    cuts = np.flatnonzero(cut)
    start = 0
    for end, own in zip(ends, np.split(cuts, np.searchsorted(cuts, ends[:-1])), strict=True):
        chunks = []
        for stop in own.tolist():
            if stop > start:
                chunks.append(b" ".join(words[start : stop + 2]))
                start = stop
        yield chunks
        start = end


def chunk_dictionary(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, chunk, times)``: every different chunk of a language's texts, and its frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Hashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                seen: Counter[tuple[str, bytes]] = Counter()
                for name, chunks in zip(part.column("lang").to_pylist(), parse_chunks(utf8_column(part, "text"), known), strict=True):
                    seen.update((name, c) for c in chunks)
                names, chunks = zip(*seen, strict=True) if seen else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(chunks, pa.binary()), pa.array(list(seen.values()), pa.int64())],
                    names=["lang", "chunk", "times"],
                )

    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    found = texts.mapInArrow(run, "lang string, chunk binary, times long")
    return found.groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


class BlockPhrases:
    """The words of a block's chunks as numbers, and where phrases of 1 to 3 words start."""

    def __init__(self, rows: pa.Table) -> None:
        chunks = rows.column("chunk").to_pylist()
        self.words = b" ".join(chunks).split(b" ")
        sizes = np.fromiter((c.count(b" ") + 1 for c in chunks), np.int64, len(chunks))
        ends = np.cumsum(sizes)
        owned = np.ones(len(self.words), bool)
        owned[ends - 1] = owned[ends - 2] = False
        self.hashes = Hashes().of(self.words)
        plain = self.hashes != np.uint64(xxh3_64_intdigest(BREAK))
        langs = rows.column("lang").combine_chunks().dictionary_encode()
        self.names = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), sizes)
        self.times = np.repeat(rows.column("times").to_numpy(), sizes)
        self.starts = []
        for length in (1, 2, 3):
            owned = owned[: len(self.words) - length + 1] & plain[length - 1 :]
            self.starts.append(np.flatnonzero(owned))

    def keys(self, spare: int) -> np.ndarray:
        """A number for each phrase: all of one word, then of two, then of three.

        The last ``spare`` bits are left out.
        """
        runs = _mixed(Hashes().of([n.encode() for n in self.names])[self.lang], self.hashes)
        found = [runs[self.starts[0]]]
        for length in (2, 3):
            runs = _mixed(runs[:-1], self.hashes[length - 1 :])
            found.append(runs[self.starts[length - 1]])
        return np.concatenate(found) >> np.uint64(spare) << np.uint64(spare)

    def counted(self, often: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``(lang, phrase, words, f)`` of the phrases marked in ``often``, which is as long as ``keys``."""
        number = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        ids, kinds = np.fromiter(map(number.__getitem__, self.words), np.int64, len(self.words)), len(number)
        for length, starts, chosen in zip((1, 2, 3), self.starts, np.split(often, np.cumsum([len(s) for s in self.starts])[:2]), strict=True):
            at = starts[chosen]
            if not len(at):
                continue
            codes = self.lang[at].astype(np.int64)
            for step in range(length):  # numbered anew each time, so that no product leaves 64 bits
                _, first, codes = np.unique(codes * kinds + ids[at + step], return_index=True, return_inverse=True)
            times = np.zeros(len(first), np.int64)
            np.add.at(times, codes, self.times[at])
            where = at[first].tolist()
            phrases = [b" ".join(self.words[i : i + length]).decode("utf-8", "replace") for i in where]
            langs = [self.names[i] for i in self.lang[at[first]].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array([length] * len(where), pa.int32()), pa.array(times)],
                names=["lang", "phrase", "words", "f"],
            )

    def totals(self) -> pa.RecordBatch:
        """All words of each language, as rows without a phrase."""
        n = np.zeros(len(self.names), np.int64)
        np.add.at(n, self.lang[self.starts[0]], self.times[self.starts[0]])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.names, pa.string()), pa.nulls(len(n), pa.string()), pa.array([0] * len(n), pa.int32()), pa.array(n)],
            names=["lang", "phrase", "words", "f"],
        )


def phrase_counts(documents: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, words, f)`` of all phrases of 1 to 3 words that occur ``least`` times.

    Rarer ones may be among them, with their right counts.  A row without a phrase
    gives the number of all words of its language.
    """
    checkpoint_root(documents.sparkSession)
    blocks = pack_blocks(chunk_dictionary(documents, text, lang), BLOCK_BYTES)
    ranges = range_count(blocks, bytes_per_key=4)
    # Eight bits more than it takes to number every byte: few rare phrases share a frequent one's number.
    spare = max(0, 56 - (blocks.agg(F.sum("bytes")).first()[0] or 0).bit_length())

    def keys_of(rows: pa.Table, _: list) -> tuple[np.ndarray, np.ndarray]:
        phrases = BlockPhrases(rows)
        keys, at = np.unique(phrases.keys(spare), return_inverse=True)
        times = np.concatenate([phrases.times[s] for s in phrases.starts])
        return keys, np.minimum(np.bincount(at, np.minimum(times, least), len(keys)), least)

    def compare(group: pa.Table) -> pa.Table:
        keys, times, sizes = received(group)
        _, at = np.unique(keys, return_inverse=True)
        return replies(group, sizes, (np.bincount(at, times) >= least)[at])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                phrases = BlockPhrases(unpack(packed.as_py()))
                often = np.frombuffer(b"".join(answers.as_py()[0]), np.bool_)
                yield phrases.totals()
                yield from phrases.counted(often[np.unique(phrases.keys(spare), return_inverse=True)[1]])

    asked = send_keys(blocks, keys_of, ranges).groupBy("range").applyInArrow(compare, REPLY)
    found = join_answers(blocks, asked).select("rows", "answers").mapInArrow(count, "lang string, phrase string, words int, f long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).checkpoint()


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts of up to 15 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_collocations(documents: DataFrame, least: int = 10, first: int = 2_000, share: int = 50,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of 2 and 3 words that most exceed the chance meeting of their parts.

    A phrase counts from ``least`` occurrences on.  Cut in two, it scores a million
    times the square of its count over the product of the parts' counts; its lowest
    cut decides.  A phrase is left out if a longer one holds it in at least ``share``
    percent of its occurrences.

    Returns, for each language, the ``first`` phrases by score, then count, then name:
    ``lang, rank, phrase, a, l, r, n, score``, where ``a``, ``l`` and ``r`` count the
    phrase and its parts and ``n`` all words.  NULL languages are ``und``; texts that
    are NULL or have no words add nothing; repeated rows count each time.
    """
    counts = phrase_counts(documents, least, text, lang)
    part = counts.where("words IN (1, 2)").select(F.col("lang"), F.col("phrase").alias("part"), F.col("f").alias("times"))
    often = counts.where((F.col("words") > 1) & (F.col("f") >= least)).withColumn("w", F.split("phrase", " "))

    def cut(k: int) -> DataFrame:
        halves = often.where(F.col("words") > k).select(
            "lang", "phrase", "words", "w", F.col("f").alias("a"), F.array_join(F.slice("w", 1, k), " ").alias("one"),
            F.array_join(F.expr(f"slice(w, {k + 1}, words)"), " ").alias("two"),
        )
        left = part.select("lang", F.col("part").alias("one"), F.col("times").alias("l"))
        right = part.select("lang", F.col("part").alias("two"), F.col("times").alias("r"))
        scored = halves.join(left, ["lang", "one"]).join(right, ["lang", "two"])
        return scored.select("lang", "phrase", "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"), F.lit(k).alias("k"))

    lowest = F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("c")
    scored = cut(1).unionByName(cut(2)).groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "c.*")
    held = often.where("words = 3").select(
        "lang", F.explode(F.array(F.expr("array_join(slice(w, 1, 2), ' ')"), F.expr("array_join(slice(w, 2, 2), ' ')"))).alias("phrase"), "f"
    ).groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
    kept = scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(F.col("inside") * 100 < F.col("a") * share, F.lit(True)))
    ranked = number_rows(kept.drop("inside"), "lang", F.desc("score"), F.desc("a"), F.col("phrase")).where(F.col("at") < first)
    n = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(n, "lang").select("lang", (F.col("at") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")
