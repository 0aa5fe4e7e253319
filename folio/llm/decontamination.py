"""Benchmark passages in training texts, found through a positional inverted index.

The index stores, for every block of documents and every word in it, the word's
positions.  A benchmark phrase is looked up from its rarest word on: each further
word's positions, moved back by its place in the phrase, must meet the starts that
are left.  Allowing positions to be a few words off gives proximity matches, which
survive inserted, dropped or swapped words; exact ones are those without such room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import plain_words, utf8_column
from folio.sources.store import work_root

#: Words indexed as one block, and bytes of benchmark text looked up at once.
BLOCK_WORDS = 1_000_000
QUERY_BYTES = 4 << 20


def build_index(documents: DataFrame, folder: str, gap: int, key: str = "doc_id", text: str = "text") -> None:
    """Store the words' positions under ``folder``, and each document's place.

    ``folder/postings``: ``block``, ``word``, ``positions`` (32-bit steps from one
    position to the next).  ``folder/places``: ``block``, ``place``, ``key``,
    ``begin`` (position of its first word) and ``n_words``.  At least ``gap`` unused
    positions lie between two documents, so that no match spans both.
    """
    source = documents.select(documents[key].alias(key), documents[text].alias("__text"))
    key_type = source.schema[key].dataType.simpleString()
    schema = (f"block long, word binary, positions binary, places array<struct<`{key}`:{key_type},begin:int,n_words:int>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        words: list[bytes] = []
        owners: list[tuple[object, int, int]] = []
        place_type = None

        def finish() -> Iterator[pa.RecordBatch]:
            codes = pa.array(words, pa.binary()).dictionary_encode()
            position = np.arange(len(words), dtype=np.int64)
            if owners:
                position += np.repeat(np.arange(len(owners)) * gap, [n for _, _, n in owners])
            code = codes.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            ends = np.cumsum(np.bincount(code, minlength=len(codes.dictionary)))
            steps = np.diff(position[order], prepend=0)
            first = np.concatenate(([0], ends[:-1]))[: len(ends)]
            steps[first] = position[order][first]
            data = pa.py_buffer(steps.astype("<u4").tobytes())
            offsets = pa.py_buffer((np.concatenate(([0], ends)) * 4).astype("<i4").tobytes())
            blobs = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])
            nothing = pa.nulls(len(ends), place_type)
            names = ["block", "word", "positions", "places"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([places], place_type)], names=names
            )
            for start in range(0, len(ends), 20_000):
                cut = slice(start, start + 20_000)
                n = len(ends[cut])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), codes.dictionary[cut], blobs[cut], nothing[cut]], names=names
                )

        places: list[dict] = []
        for batch in batches:
            place_type = pa.list_(pa.struct([(key, batch.schema.field(0).type), ("begin", pa.int32()), ("n_words", pa.int32())]))
            for owner, raw in zip(batch.column(0).to_pylist(), utf8_column(batch, "__text"), strict=True):
                own = plain_words(raw)
                places.append({key: owner, "begin": len(words) + gap * len(owners), "n_words": len(own)})
                owners.append((owner, 0, len(own)))
                words.extend(own)
                if len(words) >= BLOCK_WORDS or len(owners) >= BLOCK_WORDS // 20:
                    yield from finish()
                    block += 1
                    words, owners, places = [], [], []
        if owners:
            yield from finish()

    source.mapInArrow(run, schema).write.option("compression", "zstd").parquet(folder)


class BlockIndex:
    """The postings of one block, looked up word by word."""

    def __init__(self, words: list[bytes], steps: list[bytes]) -> None:
        self.steps = dict(zip(words, steps, strict=True))
        self.read: dict[bytes, np.ndarray] = {}

    def positions(self, word: bytes) -> np.ndarray:
        if word not in self.read:
            self.read[word] = np.cumsum(np.frombuffer(self.steps[word], "<u4"), dtype=np.int64)
        return self.read[word]

    def rarest_first(self, phrase: list[bytes]) -> list[int]:
        """Places in ``phrase``, from that of its rarest word on."""
        return sorted(range(len(phrase)), key=lambda i: len(self.steps[phrase[i]]))

    def starts(self, phrase: list[bytes], slack: int = 0) -> np.ndarray:
        """Positions where ``phrase`` starts, each word at most ``slack`` places off."""
        if any(word not in self.steps for word in phrase):
            return np.empty(0, np.int64)
        rarest = self.rarest_first(phrase)
        starts = self.positions(phrase[rarest[0]]) - rarest[0]
        for offset in rarest[1:]:
            if not len(starts):
                break
            there = self.positions(phrase[offset])
            at = np.searchsorted(there, starts + offset - slack)
            near = at < len(there)
            near[near] = there[at[near]] <= starts[near] + offset + slack
            starts = starts[near]
        return starts


def _windows(text: bytes | None, window: int) -> list[list[bytes]]:
    words = plain_words(text)
    return [words[i : i + window] for i in range(max(len(words) - window + 1, 1))] if words else []


def _block_search(sent: Broadcast, window: int, slack: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The search of one block for all windows of some benchmark items."""

    def search(group: tuple, postings: pd.DataFrame) -> pd.DataFrame:
        index = BlockIndex(postings["word"].tolist(), postings["positions"].tolist())
        found = []
        for item, text in sent.value:
            for phrase in _windows(text, window):
                near = index.starts(phrase, slack)
                if len(near):
                    exact = index.starts(phrase)
                    near = near + index.rarest_first(phrase)[0]  # where its rarest word stands, surely inside the document
                    found.append((item, len(phrase), exact.astype("<i8").tobytes(), near.astype("<i8").tobytes()))
        table = pd.DataFrame(found, columns=["item", "width", "exact", "near"])
        table.insert(0, "block", group[0])
        return table

    return search


def _document_hits(places: list, found: list, key: str) -> Iterator[dict]:
    """Per document of a block: words covered, items that occur, and proximity matches."""
    begin = np.array([p["begin"] for p in places], np.int64)
    covered: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set] = {}
    near: dict[int, int] = {}
    for match in found:
        starts = np.frombuffer(match["exact"], "<i8")
        for at, start in zip((np.searchsorted(begin, starts, "right") - 1).tolist(), starts.tolist(), strict=True):
            covered.setdefault(at, []).append((start, start + match["width"]))
            items.setdefault(at, set()).add(match["item"])
        for at in (np.searchsorted(begin, np.frombuffer(match["near"], "<i8"), "right") - 1).tolist():
            near[max(at, 0)] = near.get(max(at, 0), 0) + 1
    for at, place in enumerate(places):
        hit, reach = 0, -1
        spans: list[list[int]] = []
        for start, end in sorted(covered.get(at, ())):
            hit += max(0, end - max(start, reach))
            if spans and start <= reach:
                spans[-1][1] = max(spans[-1][1], end - place["begin"])
            else:
                spans.append([start - place["begin"], end - place["begin"]])
            reach = max(reach, end)
        yield {key: place[key], "n_words": place["n_words"], "n_hit": hit, "items": sorted(items.get(at, ()), key=str),
               "spans": spans, "n_near": near.get(at, 0)}


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 2,
                      key: str = "doc_id", text: str = "text", item: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """What each document repeats of the benchmark's texts.

    A window is ``window`` consecutive words of an item, or a shorter item whole.
    Returns one row per row of ``documents``: ``key``; ``n_words``; ``n_hit``, the
    words inside any occurrence of a window; ``items``, the items with occurring
    windows, in order of their ids as strings; ``spans``, the covered ranges of
    words; and ``n_near``, the window matches found with every word at most
    ``slack`` places off.

    NULL and empty texts, of documents or items, have no words and match nothing.
    Items are looked up in blocks of about ``QUERY_BYTES``, each sent to all tasks,
    so a benchmark of any size can be used.
    """
    spark = documents.sparkSession
    folder = work_root(spark, "postings")
    build_index(documents, folder, window + 2 * slack + 1, key, text)
    index = spark.read.parquet(folder)
    asked = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[item_text].alias("__text")).where(
        F.col("item").isNotNull() & F.col("__text").isNotNull()
    )
    size = asked.agg(F.sum(F.octet_length("__text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    matches = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "__text"), F.lit(blocks)) == block).collect()
        texts = [(r["item"], r["__text"].encode()) for r in rows]
        words = sorted({w for _, t in texts for w in plain_words(t)})
        if not words:
            continue
        terms = F.broadcast(spark.createDataFrame([(bytearray(w),) for w in words], "word binary"))
        search = _block_search(spark.sparkContext.broadcast(texts), window, slack)
        found = (
            index.where(F.col("word").isNotNull())
            .join(terms, "word", "left_semi")
            .select("block", "word", "positions")
            .groupBy("block")
            .applyInPandas(search, "block long, item string, width int, exact binary, near binary")
        )
        matches = found if matches is None else matches.unionByName(found)
    places = index.where(F.col("places").isNotNull()).select("block", "places")
    schema = places.schema["places"].dataType.elementType[key].dataType.simpleString()
    if matches is None:
        joined = places.withColumn("found", F.lit(None).cast("array<struct<item:string,width:int,exact:binary,near:binary>>"))
    else:
        per_block = matches.groupBy("block").agg(F.collect_list(F.struct("item", "width", "exact", "near")).alias("found"))
        joined = places.join(per_block, "block", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("places").type.value_type.field(key).type
            out = pa.schema([(key, kind), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                             ("spans", pa.list_(pa.list_(pa.int64()))), ("n_near", pa.int64())])
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                rows = list(_document_hits(one.column("places")[0].as_py(), one.column("found")[0].as_py() or [], key))
                yield pa.RecordBatch.from_pylist(rows, out)

    return joined.select("places", "found").mapInArrow(
        run, f"`{key}` {schema}, n_words long, n_hit long, items array<string>, spans array<array<long>>, n_near long"
    )


def is_contaminated() -> F.Column:
    """Whether a twentieth of a document's words or more comes from the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
