"""Packing of documents into as few fixed-length training sequences as possible.

Only the lengths decide how pieces fit together, and there are no more different
lengths than tokens in a sequence.  The planner therefore works on the number of
pieces of every length, which stays small however many documents there are.  It
fills sequences around the longest piece left (bin completion): it lists the
fillings that no other filling beats, tries the fullest first, repeats each while
pieces last, and gives up a branch once its wasted room rules out an improvement
on the best plan so far.  The first such plan is a best-fit one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.token_ids import text_encoder
from folio.llm.words import utf8_column
from folio.sources.store import work_root

#: A kind of sequence: how many there are, and how many pieces of each length one holds.
Plan = list[tuple[int, dict[int, int]]]

#: Plans the planner completes or gives up before it settles for the best one found.  One
#: plan takes about as many branches as there are lengths, so branches are not limited.
PLANS = 2_000
#: Fillings listed, and fillings tried, at a branch.
LISTED, TRIED = 200, 4


def best_fit_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: every piece goes where it leaves the least room."""
    room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fits = min((r for r in room if r >= length), default=None)
            if fits is None:
                each = capacity // length
                whole, rest = divmod(left, each)
                for n, held in ((whole, each), (1, rest)):
                    if n and held:
                        room.setdefault(capacity - held * length, []).append((n, {length: held}))
                break
            n, filling = room[fits].pop()
            used = min(n, left)
            if used < n:
                room[fits].append((n - used, filling))
            if not room[fits]:
                del room[fits]
            grown = filling | {length: filling.get(length, 0) + 1}
            room.setdefault(fits - length, []).append((used, grown))
            left -= used
    return [sequence for group in room.values() for sequence in group]


def undominated_fillings(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, dict[int, int]]]:
    """``(wasted room, filling)`` of the fillings worth trying, the fullest first.

    A filling is dominated when a piece left over would still fit, or would fit in
    place of a smaller one: using the larger piece then never needs more sequences.
    """
    found: list[tuple[int, dict[int, int]]] = []
    seen, perfect = 0, 0
    stack: list[tuple[int, int, dict[int, int]]] = [(0, room, {})]
    while stack and seen < LISTED and perfect < TRIED:
        at, left, filling = stack.pop()
        nexts = []
        for i in range(at, len(lengths)):
            length = lengths[i]
            if length <= left and filling.get(length, 0) < counts[length]:
                nexts.append((i, left - length, filling | {length: filling.get(length, 0) + 1}))
                if len(nexts) == TRIED:
                    break
        exact = left in counts and lengths[at:] and left <= lengths[at] and filling.get(left, 0) < counts[left]
        if exact:
            nexts = [(len(lengths), 0, filling | {left: filling.get(left, 0) + 1}), *nexts[:1]]
        if nexts:
            stack.extend(reversed(nexts))
            continue
        seen += 1
        larger = any(
            held < length <= held + left and filling.get(length, 0) < counts[length]
            for held in filling for length in lengths
        ) if left else False
        if not larger:
            found.append((left, filling))
            perfect += left == 0
    found.sort(key=lambda f: (f[0], sum(f[1].values())))
    return found or [(room, {})]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """The fullest set of sequences found for ``counts`` pieces of each length."""
    counts = {length: n for length, n in counts.items() if n and length}
    best = best_fit_plan(counts, capacity)
    fewest = sum(n for n, _ in best)
    bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    total_waste = fewest * capacity - sum(length * n for length, n in counts.items())
    work: list[tuple[int, dict[int, int], Plan]] = [(0, counts, [])]
    tried = 0
    while work and fewest > bound and tried < PLANS:
        waste, left, plan = work.pop()
        if waste > total_waste - capacity:
            tried += 1
            continue  # not one sequence fewer than the best plan
        if not left:
            tried += 1
            best, fewest = plan, sum(n for n, _ in plan)
            total_waste = waste
            continue
        lengths = sorted(left, reverse=True)
        longest = lengths[0]
        inside = left | {longest: left[longest] - 1}
        options = []
        for wasted, filling in undominated_fillings(inside, lengths, capacity - longest)[:TRIED]:
            whole = Counter(filling)
            whole[longest] += 1
            times = min(left[length] // held for length, held in whole.items())
            rest = {length: n - times * whole[length] for length, n in left.items() if n > times * whole[length]}
            options.append((waste + times * wasted, rest, [*plan, (times, dict(whole))]))
        work.extend(reversed(options))
    return best


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    A document is its text's ids and then ``end_id``; only longer ones are cut.
    Returns ``key``, ``piece``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), and
    ``part`` and ``place``: the piece was the ``place``-th of its length in that
    part of the table.  NULL and empty texts are one piece, their end.
    """
    source = documents.select(documents[key].alias(key), documents[text].alias("__text"))
    schema = (f"`{key}` {source.schema[key].dataType.simpleString()}, piece int, start long, length int, "
              "ids_crc32 long, part int, place long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        places = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for at, raw in enumerate(utf8_column(batch, "__text")):
                ids = np.append(encoder.encode(raw), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((at, piece, start, len(own), zlib.crc32(own.tobytes()), part, places[len(own)]))
                    places[len(own)] += 1
            at, *columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[key, "piece", "start", "length", "ids_crc32", "part", "place"],
            )

    return source.mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, plan: Plan) -> DataFrame:
    """Replace ``length`` and ``rank`` by a place: ``sequence_id`` and ``offset``.

    ``rank`` numbers the pieces of one length from 0.  The plan is an array of at
    most a few entries for each length; a piece finds its own by binary search.
    """
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter[int] = Counter()
    first = 0
    for times, filling in plan:
        offset = 0
        for length, held in sorted(filling.items(), reverse=True):
            runs.setdefault(length, []).append((taken[length], held, first, offset))
            taken[length] += times * held
            offset += held * length
        first += times
    flat = sorted((length, *run) for length, own in runs.items() for run in own)
    table = np.array(flat, np.int64).reshape(-1, 5)
    order = table[:, 0] << 48 | table[:, 1]
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            _, begin, held, sequence, offset = table[np.searchsorted(order, length << 48 | rank, "right") - 1].T
            nth, slot = np.divmod(rank - begin, held)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence + nth), pa.array(offset + slot * length)],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    return pieces.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, its place in the sequence;
    places follow each other without gaps from 0.  Repeated rows are packed as
    often as they stand in the table, a NULL key stays NULL, and an empty table
    gives no sequences.  ``tokenizer`` is a tokenizer file's path.

    Texts are encoded where they are read and never move.  The pieces are stored
    under the shared checkpoint folder, so that their numbering holds if a task is
    run again, and then numbered over the whole table from counts for each part.
    """
    spark = documents.sparkSession
    folder = work_root(spark, "pieces")
    tokenized_pieces(documents, tokenizer, capacity, end_id, key, text).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(earlier, ["length", "part"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank")
    )
    return place_pieces(ranked, plan_sequences(counts, capacity)).select(
        key, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )
