"""Near duplicates by SimHash fingerprints within a small Hamming distance.

Two fingerprints that differ in at most ``d`` bits must be close in at least one
of several groups of bits.  Bits that vary together share a group, and every
group gets a threshold of its own, chosen by dynamic programming so that the
estimated number of candidates is least.  Fingerprints that come within their
group's threshold are candidates, and each is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.llm.words import spaced_words, utf8_column
from folio.operators.components import connected_components
from folio.sources.store import checkpoint_root

BITS = 64


def fingerprint(words: list[bytes], shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the runs of ``shingle`` words, repeats counted; 0 without words.

    A bit is set when it is set in more than half of the shingles' hashes.
    """
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else iter((b" ".join(words),))
    count = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), ">u8", count).view(np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, count, 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every row; words are lower-cased (A-Z).

    The fingerprint is a long whose 64 bits are the SimHash.  NULL and empty texts
    have fingerprint 0.
    """
    source = documents.select(documents[key].alias(key), documents[text].alias("__text"))
    schema = f"`{key}` {source.schema[key].dataType.simpleString()}, fingerprint long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(spaced_words(x and x.lower()), shingle) for x in utf8_column(batch, "__text")]
            signed = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=[key, "fingerprint"])

    return source.mapInArrow(run, schema)


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits, 0 being the lowest, as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for all pairs of bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS**2)), pa.array(both.ravel())], names=["at", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS**2)
    for row in sums.collect():  # one row for each pair of bits, however large the table
        both[row["at"]] = row["n"]
    return both.reshape(BITS, BITS)


def group_correlated_bits(both: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Groups of nearly equal size that hold bits which vary together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, made = list(range(BITS)), []
    for left in range(groups, 0, -1):
        group = [max(free, key=lambda b: alike[b, free].max())]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            group.append(max(free, key=lambda b: alike[b, group].sum()))
            free.remove(group[-1])
        made.append(sorted(group))
    return made


def allocate_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost that still miss no pair.

    ``costs[i][t]`` is the cost of threshold ``t`` in group ``i``; -1 leaves a
    group out for nothing.  Of two fingerprints within ``distance``, one group is
    within its threshold whenever the thresholds add up to at least
    ``distance - groups + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                price = spent + (cost[threshold] if threshold >= 0 else 0.0)
                if price < reached.get(total + threshold, (float("inf"),))[0]:
                    reached[total + threshold] = (price, [*chosen, threshold])
        best = reached
    return best[distance - len(costs) + 1]


def plan_groups(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, for fingerprints that are all different.

    Costs are counted in rows: the values looked up plus the pairs that meet.
    Pairs with equal values in a group are counted exactly over all fingerprints;
    how many more a wider threshold adds is estimated from the bits' shares.
    """
    total = prints.count()
    both = bit_statistics(prints)
    differ = 2 * np.diag(both) / max(total, 1) * (1 - np.diag(both) / max(total, 1))
    odds = differ / (1 - differ)
    options = [group_correlated_bits(both, total, n) for n in range(1, distance + 2)]
    parts = [(n, i, group) for n, groups in enumerate(options) for i, group in enumerate(groups)]
    keys = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), _masked(_mask(g)).alias("value")) for p, (_, _, g) in enumerate(parts)]))
    met = prints.select(keys.alias("k")).groupBy("k.part", "k.value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = {r["part"]: r["pairs"] for r in met.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect()}
    costs: list[list[list[float]]] = [[] for _ in options]
    for part, (n, _, group) in enumerate(parts):
        ways = np.zeros(distance + 1)
        ways[0] = 1.0  # sums over sets of bits of the product of their odds
        for b in group:
            ways[1:] += ways[:-1] * odds[b]
        probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)], dtype=float)
        near = (pairs.get(part, 0.0) + total**2 * np.prod(1 - differ[group])) * np.cumsum(ways)
        costs[n].append(list(total * probes + near))
    chosen = min((allocate_thresholds(c, distance), n) for n, c in enumerate(costs))
    return [(g, t) for g, t in zip(options[chosen[1]], chosen[0][1], strict=True) if t >= 0]


def _masked(mask: int) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(mask))


def _nearby(bits: list[int], radius: int) -> list[tuple[int, int]]:
    """``(mask, bits flipped)`` of every value within ``radius`` flips of ``bits``."""
    return [(_mask(c), r) for r in range(radius + 1) for c in combinations(bits, r)]


def similar_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``(src, dst)`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per different ``fingerprint``.  Chains of edges join
    exactly the fingerprints that chains of close pairs join; in crowded places
    not every close pair gets an edge of its own.

    A value of a group that more fingerprints share than one has neighbours at half
    the distance is crowded: comparing its members would cost more than naming
    those neighbours.  There every member names all points within half the
    distance, and members that name the same point are linked through it.  Rows
    thus grow in proportion to the fingerprints however alike they are.
    """
    checkpoint_root(prints.sparkSession)
    inner, outer = distance // 2, -(-distance // 2)
    around = _nearby(list(range(BITS)), outer)
    keys = F.array(*[
        F.struct(F.lit(part).alias("part"), _masked(_mask(group)).bitwiseXOR(F.lit(flip)).alias("value"), F.lit(flips == 0).alias("own"))
        for part, (group, threshold) in enumerate(plan_groups(prints, distance))
        for flip, flips in _nearby(group, threshold)
    ])
    probes = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    sizes = probes.groupBy("part", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = probes.join(sizes, ["part", "value"]).checkpoint()

    sparse = shared.where(F.col("members") <= len(around))
    one = sparse.where("own").select("part", "value", F.col("fingerprint").alias("a"))
    two = sparse.select("part", "value", F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    verified = (
        one.join(two, ["part", "value"])
        .where((F.col("a") != F.col("b")) & (apart <= distance))
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
    )
    crowded = shared.where(F.col("members") > len(around)).select("fingerprint").distinct()
    points = F.explode(F.array(*[
        F.struct(F.col("fingerprint").bitwiseXOR(F.lit(flip)).alias("point"), F.lit(flips).alias("flips")) for flip, flips in around
    ]))
    met = (
        crowded.select("fingerprint", points.alias("p"))
        .groupBy("p.point")
        .agg(F.min(F.when(F.col("p.flips") <= inner, F.col("fingerprint"))).alias("src"), F.collect_list("fingerprint").alias("dst"))
        .where(F.col("src").isNotNull() & (F.size("dst") > 1))
        .select("src", F.explode("dst").alias("dst"))
        .where("src != dst")
    )
    return verified.unionByName(met).distinct()


def near_duplicates(documents: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints chains of close pairs connect.

    Returns ``(key, fingerprint, component_id)`` for every row: ``component_id`` is
    the smallest key of the group, the row's own when nothing is near.  Texts
    without words share fingerprint 0 and so one group.  A NULL key is never a
    group's name unless the group has no other; repeated rows stay repeated.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, shingle, key, text).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(similar_fingerprints(prints.select("fingerprint"), distance))
    named = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(key, "fingerprint", "component_id")
