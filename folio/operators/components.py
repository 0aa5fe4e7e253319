"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.store import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(src, dst)`` edges.

    Returns ``(node, component)`` with the smallest node of the component, for
    every node that an edge names.  Each round links every node's neighbours to
    the smallest of them, first the larger neighbours and then the smaller ones,
    until only stars around each component's smallest node are left.  The number
    of rounds grows with the logarithm of the graph, and edges never multiply.

    A node with very many edges meets its minimum in a plain join, whose large
    side adaptive execution splits, so a giant component is no single task's work.
    Every round is checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = _digest(links)
    while True:
        links = _link_smaller(_link_larger(links)).checkpoint()
        before, state = state, _digest(links)
        if state == before:
            break
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("node")).unionByName(loops).distinct()
    alone = roots.join(stars, "node", "left_anti")
    return stars.unionByName(alone.select("node", F.col("node").alias("component")))


def _digest(links: DataFrame) -> tuple:
    """Count and order-independent sum that change whenever the edges do."""
    return tuple(
        links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to its smallest neighbour or itself."""
    least = (
        links.select(F.col("hi").alias("at"), F.col("lo").alias("least"))
        .unionByName(links.select(F.col("lo").alias("at"), F.col("lo").alias("least")))
        .groupBy("at")
        .agg(F.min("least").alias("least"))
    )
    return (
        links.join(least, links["lo"] == least["at"])
        .select("hi", F.col("least").alias("lo"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("least"))
    found = links.join(least, links["hi"] == least["at"])
    return (
        found.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )
