"""Training sequences in binary form: packed token ids with their segments.

Documents are encoded and packed in the task that reads them, a bounded number of
tokens at a time.  Within such a load, pieces go from the longest to the shortest
into the fullest sequence that still has room, which a segment tree over the free
room finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from folio.llm.token_ids import text_encoder
from folio.llm.words import utf8_column

#: Tokens packed together; a load leaves at most a few sequences unfilled.
LOAD_TOKENS = 2_000_000


class RoomTree:
    """Segment tree over free room: finds the open sequence with the least that suffices."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)``, or None when nothing has room."""
        node = self.leaves + needed
        while not self.open[node]:
            while node & 1:  # a right child: what lies further right is above
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the pieces that share each sequence."""
    tree, packed = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = tree.take(length) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(piece)
        if room > length:
            tree.add(room - length, sequence)
    return packed


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fixed-length rows of token ids, ready to be stored and read as a matrix.

    Every document is its text's ids and then ``end_id``.  Longer ones are cut into
    pieces that together hold every token.  Returns one row per sequence:

    * ``sequence_id``, unique; ``n_tokens``, the tokens used;
    * ``input_ids``: ``capacity`` little-endian 32-bit ids, ``end_id`` after the last;
    * ``cumulative_lengths``: 0 and the end of each segment, as attention kernels take them;
    * ``position_resets``: where each segment starts, and so where positions restart at 0;
    * ``doc_ids`` and ``doc_starts``: each segment's document and first token there.

    NULL and empty texts are a segment that holds their end alone; NULL keys and
    repeated rows are kept; an empty table gives no sequences.  No text or id is
    shuffled, and a task holds at most ``LOAD_TOKENS`` and one document.
    """
    source = documents.select(documents[key].alias(key), documents[text].alias("__text"))
    key_type = source.schema[key].dataType.simpleString()
    schema = ("sequence_id long, n_tokens int, input_ids binary, cumulative_lengths array<int>, "
              f"position_resets array<int>, doc_ids array<{key_type}>, doc_starts array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId() << 40
        pieces: list[tuple[np.ndarray, object, int]] = []
        held = 0

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal number
            groups = best_fit_decreasing(np.array([len(p[0]) for p in pieces], np.int64), capacity)
            for start in range(0, len(groups), 256):
                rows = []
                for group in groups[start : start + 256]:
                    own = [pieces[i] for i in group]
                    ends = np.cumsum([len(p[0]) for p in own]).tolist()
                    ids = np.full(capacity, end_id, "<u4")
                    ids[: ends[-1]] = np.concatenate([p[0] for p in own])
                    rows.append((number, ends[-1], ids.tobytes(), [0, *ends], [0, *ends[:-1]],
                                 [p[1] for p in own], [p[2] for p in own]))
                    number += 1
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                         pa.list_(key_kind), pa.list_(pa.int64())]
                names = ["sequence_id", "n_tokens", "input_ids", "cumulative_lengths", "position_resets",
                         "doc_ids", "doc_starts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
                )

        key_kind = pa.int64()
        for batch in batches:
            key_kind = batch.schema.field(0).type
            for owner, raw in zip(batch.column(0).to_pylist(), utf8_column(batch, "__text"), strict=True):
                ids = np.append(encoder.encode(raw), np.uint32(end_id))
                pieces.extend((ids[s : s + capacity], owner, s) for s in range(0, len(ids), capacity))
                held += len(ids)
                if held >= LOAD_TOKENS:
                    yield from pack()
                    pieces, held = [], 0
        if pieces:
            yield from pack()

    return source.mapInArrow(run, schema)
