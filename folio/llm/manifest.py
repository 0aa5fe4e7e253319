"""A hash tree over a dataset's rows, and proofs that single rows belong to it.

Rows are hashed and ordered within groups.  Every ``FANOUT`` neighbouring hashes are
hashed together, level by level, until one is left for each group; the groups' hashes
are combined likewise into the root.  Whoever keeps only the root can check any row
by the hashes beside its path.

The built levels are stored as rows that name their parent.  A recursive query climbs
from every run of neighbouring rows to the root: it appends the siblings that the rows
of the run share, and folds the hash of each row as it is claimed to be now.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.order import number_rows
from folio.sources.store import work_root

#: Neighbouring hashes that are hashed together.
FANOUT = 8
#: Name of the tree above the groups; groups' own names are empty or start with "=".
TOP = "/"

CLIMB = """
WITH RECURSIVE climb(run, parent, place, siblings, folded, subroot, root) AS (
  SELECT s.run, n.parent, n.place, unhex(''), s.folded, IF(n.size = 1, n.hash, NULL), n.hash
  FROM {starts} s JOIN {nodes} n ON s.node = n.node
  UNION ALL
  SELECT c.run, p.parent, p.place,
    concat(c.siblings, unhex(concat(
      array_join(slice(p.children, 1, c.place), ''), array_join(slice(p.children, c.place + 2, size(p.children)), '')))),
    transform(c.folded, h -> sha2(concat(
      array_join(slice(p.children, 1, c.place), ''), h, array_join(slice(p.children, c.place + 2, size(p.children)), '')), 256)),
    coalesce(c.subroot, IF(p.size = 1, p.hash, NULL)), p.hash
  FROM climb c JOIN {nodes} p ON c.parent = p.node
)
SELECT run, siblings, folded, subroot, root FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """``leaves``: one row for each row of the dataset; ``nodes``: the levels above them."""

    leaves: DataFrame
    nodes: DataFrame


def record_hash(*values: str | Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or ``-`` for NULL."""
    written = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def _node(tree: str, level: int | Column, at: Column) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.concat_ws("/", level.cast("string"), at.cast("string"), tree)


def _levels(bottom: DataFrame, folder: str) -> DataFrame | None:
    """Store all levels above ``bottom`` (tree, at, size, hash); None if every tree has one row."""
    spark = bottom.sparkSession
    most, level, below = bottom.agg(F.max("size")).first()[0] or 0, 0, bottom
    while most > 1:
        level += 1
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: x["hash"])
        (
            below.where("size > 1")
            .groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.expr(f"at DIV {FANOUT}").alias("place"))
            .agg(children.alias("children"))
            .select(F.lit(level).alias("level"), "tree", F.col("place").alias("at"), "size",
                    F.sha2(F.array_join("children", ""), 256).alias("hash"), "children")
            .write.parquet(f"{folder}/level={level}")
        )
        below = spark.read.parquet(f"{folder}/level={level}")
        most = -(-most // FANOUT)
    return spark.read.parquet(*[f"{folder}/level={n}" for n in range(1, level + 1)]) if level else None


def build_manifest(rows: DataFrame, key: str, group: str, hashed: str) -> Manifest:
    """Build the tree over the hashes in column ``hashed`` of ``rows``.

    Leaves ascend by ``key`` within ``group``, NULL first; rows with one key by their
    hashes.  Groups ascend by name in byte order, NULL first.  Other columns of
    ``rows`` stay with the leaves.  An empty table has no leaves and no nodes.
    """
    spark = rows.sparkSession
    folder = work_root(spark, "manifest")
    named = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(hashed).alias("hash"), F.struct(*rows.columns).alias("row"),
    )
    number_rows(named, "tree", F.col("key"), F.col("hash")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    alone = leaves.where("size = 1").select(
        F.lit(0).alias("level"), "tree", "at", "size", "hash", F.lit(None).cast("array<string>").alias("children")
    )
    grown = _levels(leaves.select("tree", "at", "size", "hash"), f"{folder}/groups")
    nodes = alone if grown is None else grown.unionByName(alone)
    tops = number_rows(nodes.where("size = 1").select(F.lit(TOP).alias("top"), "tree", "hash"), "top", F.col("tree")).select(
        "tree", "at", "size", "hash"
    )
    above = _levels(tops.select(F.lit(TOP).alias("tree"), "at", "size", "hash"), f"{folder}/top")

    link = [_node("tree", F.col("level") + 1, F.expr(f"at DIV {FANOUT}")).alias("parent"), (F.col("at") % FANOUT).cast("int").alias("place")]
    own = ["level", "size", "hash", "children"]
    inner = nodes.where("size > 1").select(_node("tree", F.col("level"), F.col("at")).alias("node"), *link, *own)
    rank = tops.where("size > 1").select("tree", F.col("at").alias("rank"))
    crossing = nodes.where("size = 1").join(rank, "tree", "left").select(
        _node("tree", F.col("level"), F.col("at")).alias("node"),
        F.when(F.col("rank").isNotNull(), F.concat_ws("/", F.lit("1"), F.expr(f"rank DIV {FANOUT}").cast("string"), F.lit(TOP))).alias("parent"),
        (F.col("rank") % FANOUT).cast("int").alias("place"), *own,
    )
    linked = inner.unionByName(crossing)
    if above is not None:
        last = F.col("size") == 1
        linked = linked.unionByName(above.select(
            _node("tree", F.col("level"), F.col("at")).alias("node"), *[F.when(~last, c).alias(n) for c, n in zip(link, ("parent", "place"), strict=True)], *own
        ))
    linked.write.parquet(f"{folder}/nodes")
    return Manifest(leaves, spark.read.parquet(f"{folder}/nodes"))


def _beside(hashes: str, place: str) -> Column:
    """The hashes of a run without the one at ``place``, joined."""
    return F.expr(f"concat(array_join(slice({hashes}, 1, {place}), ''), array_join(slice({hashes}, {place} + 2, size({hashes})), ''))")


def verify_rows(manifest: Manifest, claimed: str) -> DataFrame:
    """Check the hash that column ``claimed`` gives for every row against the root.

    Returns the rows' own columns in ``row``, and ``leaf``, ``subroot`` (the group's
    hash), ``root``, ``siblings`` (the hashes beside the path from leaf to root,
    joined), ``folded_root`` (what the claimed hash gives with these siblings) and
    ``verified``.  A NULL claim is not verified.
    """
    spark = manifest.leaves.sparkSession
    folder = work_root(spark, "proofs")
    leaf = F.struct("at", "hash", F.col(f"row.`{claimed}`").alias("claim"), "row")
    runs = (
        manifest.leaves.groupBy("tree", "size", F.expr(f"at DIV {FANOUT}").alias("up"))
        .agg(F.array_sort(F.collect_list(leaf), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("own"))
        .withColumn("hashes", F.col("own.hash"))
        .withColumn("run", _node("tree", 1, F.col("up")))
    )
    joined = "concat(array_join(slice(hashes, 1, i), ''), x.claim, array_join(slice(hashes, i + 2, size(hashes)), ''))"
    starts = runs.select(
        "run",
        F.when(F.col("size") == 1, _node("tree", 0, F.col("up"))).otherwise(F.col("run")).alias("node"),
        F.expr(f"transform(own, (x, i) -> IF(size = 1, x.claim, sha2({joined}, 256)))").alias("folded"),
    )
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # a path for every row, however many there are
    try:
        spark.sql(CLIMB, starts=starts, nodes=manifest.nodes).write.parquet(folder)
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)
    shared = spark.read.parquet(folder)
    each = runs.join(shared, "run").select("hashes", "size", "siblings", "folded", "subroot", "root", F.posexplode("own").alias("i", "x"))
    return each.select(
        "x.row",
        F.col("x.hash").alias("leaf"),
        "subroot",
        "root",
        F.concat(_beside("hashes", "i"), F.lower(F.hex("siblings"))).alias("siblings"),
        F.col("folded")[F.col("i")].alias("folded_root"),
        F.coalesce(F.col("folded")[F.col("i")] == F.col("root"), F.lit(False)).alias("verified"),
    )
