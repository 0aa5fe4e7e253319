"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives each vector a string of hash symbols; vectors that point in
similar directions share long prefixes.  A tree is the sorted array of these
strings, so the vectors that share a prefix stand side by side.  A search
descends to the longest prefix it shares with any vector in any tree, then
ascends in all trees together, one symbol at a time, until it has met enough
vectors, and ranks those by their exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.sources.store import work_root

#: Bytes of query vectors sent to the tasks at once.
QUERY_BLOCK_BYTES = 8 << 20
#: A stored forest: its vectors' length, and the bytes of its arrays.
FOREST = "size int, ids binary, vectors binary, ordered binary, strings binary"


def hash_strings(vectors: np.ndarray, trees: int, depth: int, seed: int) -> np.ndarray:
    """Hash strings, one row per tree, as integers whose order is the strings'.

    A symbol is the axis, and its side, nearest to a vector after a random
    rotation; it fits in 16 bits, and ``depth`` of them make a string.
    """
    size = vectors.shape[1]
    random = np.random.default_rng(seed)
    rotations = np.linalg.qr(random.standard_normal((trees, depth, size, size)))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = np.zeros((trees, len(vectors)), np.uint64)
    for tree, levels in enumerate(rotations):
        for rotation in levels:
            turned = unit @ rotation
            axis = np.abs(turned).argmax(axis=1)
            side = np.take_along_axis(turned, axis[:, None], axis=1)[:, 0] > 0
            codes[tree] = codes[tree] << np.uint64(16) | (axis * 2 + side).astype(np.uint64)
    return codes


class PrefixForest:
    """Sorted arrays of hash strings, one for each tree, and the rows they belong to."""

    def __init__(self, order: np.ndarray, strings: np.ndarray, depth: int) -> None:
        self.order, self.sorted, self.depth = order, strings, depth

    @classmethod
    def grow(cls, vectors: np.ndarray, trees: int, depth: int, seed: int) -> PrefixForest:
        codes = hash_strings(vectors, trees, depth, seed)
        order = np.argsort(codes, axis=1, kind="stable")
        return cls(order.astype(np.int32), np.take_along_axis(codes, order, axis=1), depth)

    def candidates(self, codes: np.ndarray, wanted: int) -> np.ndarray:
        """Rows met by one query's strings, ascending until ``wanted`` of them are met."""
        met = np.empty(0, np.int32)
        for level in range(self.depth, -1, -1):
            free = np.uint64(16 * (self.depth - level))
            ranges = []
            for tree, code in enumerate(codes):
                low = code >> free << free if level else np.uint64(0)
                high = low | np.uint64((1 << int(free)) - 1)
                start = np.searchsorted(self.sorted[tree], low, "left")
                ranges.append(self.order[tree, start : np.searchsorted(self.sorted[tree], high, "right")])
            met = np.unique(np.concatenate(ranges))
            if len(met) >= wanted:
                break
        return met


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector is finite, complete and not zero."""
    numbers = F.col("vector")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        table.select(table[key].cast("long").alias("vec_id"), table[vector].cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(~bad & F.exists(numbers, lambda x: x != 0))
    )


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding", trees: int = 48, depth: int = 3, wanted: int = 1000,
                    rows_per_shard: int = 50_000, seed: int = 17) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``.

    Returns ``(query_id, rank, vec_id, score)``: ``score`` is the exact Euclidean
    distance in double precision, ties go to the smaller ``vec_id``, and a row is
    never its own neighbour.  Both tables have the columns ``key`` and ``vector``.
    Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part,
    nor do queries of another length than a vector's.

    The table is dealt at random into shards.  Each shard's forest is grown once and
    stored under the shared checkpoint folder.  Queries visit every forest where it is
    read, in blocks of at most ``QUERY_BLOCK_BYTES``, and only a shard's best ``k`` rows
    leave it.  Repeated rows count once.  Of rows with equal vectors only the ``k + 1``
    smallest ids can be an answer, so the others are left out before indexing.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, key, vector).dropDuplicates(["vec_id", "vector"])
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    shards = max(1, -(-table.count() // rows_per_shard))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    folder = work_root(spark, "forests")
    forests = rows.select("shard", "vec_id", "vector").groupBy("shard").applyInPandas(_grow(trees, depth, seed), FOREST)
    forests.write.parquet(folder)
    forests = spark.read.parquet(folder)

    asked = usable_vectors(queries, key, vector).dropDuplicates(["vec_id"])
    size = asked.agg(F.sum(F.size("vector") * 8 + 8)).first()[0] or 0
    blocks = -(-size // QUERY_BLOCK_BYTES)
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(np.int64), part["vector"].tolist()))
        search = _search(sent, k, trees, depth, wanted, seed)
        found.append(forests.mapInPandas(search, "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _grow(trees: int, depth: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Forests of one shard, one for each length of vectors."""

    def grow(shard: pd.DataFrame) -> pd.DataFrame:
        grown = []
        for size, rows in shard.groupby(shard["vector"].map(len)):
            rows = rows.sort_values("vec_id")
            vectors = np.stack(rows["vector"].to_numpy())
            forest = PrefixForest.grow(vectors, trees, depth, seed)
            parts = (rows["vec_id"].to_numpy(np.int64), vectors, forest.order, forest.sorted)
            grown.append((size, *(x.tobytes() for x in parts)))
        return pd.DataFrame(grown, columns=["size", "ids", "vectors", "ordered", "strings"])

    return grow


def _search(sent: Broadcast, k: int, trees: int, depth: int, wanted: int,
            seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best ``k`` rows of each forest for every query of one block."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, query_vectors = sent.value
        lengths = np.array([len(x) for x in query_vectors])
        for stored in (row for batch in batches for row in batch.itertuples()):
            fitting = np.flatnonzero(lengths == stored.size)
            if not len(fitting):
                continue
            ids = np.frombuffer(stored.ids, np.int64)
            vectors = np.frombuffer(stored.vectors).reshape(len(ids), -1)
            forest = PrefixForest(np.frombuffer(stored.ordered, np.int32).reshape(trees, -1),
                                  np.frombuffer(stored.strings, np.uint64).reshape(trees, -1), depth)
            asked = np.stack([query_vectors[i] for i in fitting])
            codes = hash_strings(asked, trees, depth, seed)
            for at, i in enumerate(fitting):
                met = forest.candidates(codes[:, at], wanted)
                met = met[ids[met] != query_ids[i]]
                distance = np.sqrt(((vectors[met] - asked[at]) ** 2).sum(axis=1))
                best = np.lexsort((ids[met], distance))[:k]
                yield pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[met[best]], "score": distance[best]})

    return search


def brute_force_neighbours(table: list[tuple[int, list[float]]], query: int, k: int) -> list[tuple[int, float]]:
    """Exact answer for one row of a small table, to measure recall against."""
    at = dict(table)
    apart = ((np.linalg.norm(np.subtract(v, at[query])), i) for i, v in table if i != query)
    return [(i, float(d)) for d, i in sorted(apart)[:k]]
