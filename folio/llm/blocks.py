"""Documents packed into blocks that ask questions about the whole corpus.

Some operators need a corpus-wide fact for very many places of every text: whether
a passage occurs elsewhere, or how often a run of bytes does.  Sending a row for
each place would move many times the corpus.  Here a block of documents sends each
different key once, as part of a sorted array; the arrays meet by ranges of keys,
and every block gets one answer for each key it sent.  A key that fills a third of
the corpus is thus sent once by each block, and no group grows with it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.store import checkpoint_root

#: Bytes of text, about, in one block.
BLOCK_BYTES = 4 << 20
#: Keys, about, that one range covers.
KEYS_PER_RANGE = 1_000_000
#: What a block knows: the keys of its rows, in order, and a number for each.
Keys = tuple[np.ndarray, np.ndarray]


def pack_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(block, bytes, rows)`` with all columns of ``documents`` compressed in ``rows``.

    Blocks are stored dealt by ``block``: they are joined with the answers to their
    questions without being moved again.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            sink = io.BytesIO()
            table = pa.Table.from_batches(held).combine_chunks()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([size]), pa.array([sink.getvalue()], pa.binary())], names=["block", "bytes", "rows"]
            )

        for batch in batches:
            step = max(1, batch.num_rows * block_bytes // max(8 * batch.nbytes, 1))
            for start in range(0, batch.num_rows, step):
                held.append(batch.slice(start, step))
                size += held[-1].nbytes
                if size >= block_bytes:
                    yield packed()
                    block, held, size = block + 1, [], 0
        if held:
            yield packed()

    return store_dealt(documents.mapInArrow(run, "block long, bytes long, rows binary"), "block")


def store_dealt(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` stored in the checkpoint folder, dealt by ``column`` for later grouping and joins.

    Spark remembers how a checkpoint is dealt only if its plan was fixed beforehand, so
    adaptive planning is off for this one step.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.repartition(parts, column).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def unpack(rows: bytes) -> pa.Table:
    """The documents of one block."""
    with pa.ipc.open_stream(rows) as reader:
        return reader.read_all()


def range_count(blocks: DataFrame, bytes_per_key: int) -> int:
    """Ranges that keep each one's share of all keys near ``KEYS_PER_RANGE``."""
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(size // bytes_per_key // KEYS_PER_RANGE, 4 * parts)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of the 64-bit numbers each key lies in."""
    return (keys // np.uint64((1 << 64) // ranges + 1)).astype(np.int32)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed steps from one to the next."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).tobytes(), 1)


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.uint64), dtype=np.uint64)


def in_ranges(keys: np.ndarray, ranges: int, column: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Sorted ``keys``, and the number that belongs to each, cut by range; nothing for no keys."""
    if not len(keys):
        return
    found, starts = np.unique(range_of(keys, ranges), return_index=True)
    ends = np.append(starts[1:], len(keys))
    for r, start, end in zip(found.tolist(), starts.tolist(), ends.tolist(), strict=True):
        yield r, pack_keys(keys[start:end]), zstandard.compress(column[start:end].tobytes(), 1)


def send_keys(blocks: DataFrame, keys_of: Callable[[pa.Table, list], Keys], ranges: int) -> DataFrame:
    """``(range, block, keys, numbers)`` of every block's different keys.

    ``keys_of(rows, answers)`` gives a block's keys in order, as 64-bit numbers that
    use the whole range evenly, and a whole number for each.
    """
    known = "answers" in blocks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                answers = (batch.column("answers")[i].as_py() if known else None) or []
                keys, numbers = keys_of(unpack(batch.column("rows")[i].as_py()), answers)
                own = list(in_ranges(keys, ranges, numbers.astype("<i4"))) or [(), (), ()]
                at, sent, counts = zip(*own, strict=True) if len(own[0]) else own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at, pa.int32()), pa.array([batch.column("block")[i].as_py()] * len(at), pa.int64()),
                     pa.array(sent, pa.binary()), pa.array(counts, pa.binary())],
                    names=["range", "block", "keys", "numbers"],
                )

    columns = ["block", "rows", "answers"] if known else ["block", "rows"]
    return blocks.select(*columns).mapInArrow(run, "range int, block long, keys binary, numbers binary")


def received(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys and numbers that blocks sent to one range, and how many each sent."""
    keys = [unpack_keys(x) for x in group.column("keys").to_pylist()]
    numbers = b"".join(zstandard.decompress(x) for x in group.column("numbers").to_pylist())
    return np.concatenate(keys), np.frombuffer(numbers, "<i4"), np.array([len(k) for k in keys])


def replies(group: pa.Table, sizes: np.ndarray, values: np.ndarray) -> pa.Table:
    """``values``, one for each key received, as rows for the blocks that asked."""
    cut = [v.tobytes() for v in np.split(values, np.cumsum(sizes)[:-1])]
    return pa.table({"block": group.column("block"), "range": group.column("range"), "values": pa.array(cut, pa.binary())})


REPLY = "block long, range int, values binary"


def join_answers(blocks: DataFrame, *questions: DataFrame) -> DataFrame:
    """Blocks with ``answers``: for each question, its replies in the order of the keys.

    Only answers move; the blocks stay where they are.
    """
    for at, question in enumerate(questions):
        parts = F.sort_array(F.collect_list(F.struct("range", "values")))
        whole = question.groupBy("block").agg(F.transform(parts, lambda p: p["values"]).alias(f"answer{at}"))
        blocks = blocks.join(whole, "block", "left")
    answers = [F.coalesce(f"answer{at}", F.array().cast("array<binary>")) for at in range(len(questions))]
    return blocks.select("block", "bytes", "rows", F.array(*answers).cast("array<array<binary>>").alias("answers"))
