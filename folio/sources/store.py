"""Stored tables that are replaced as a whole, atomically per run.

A stored table lives in one folder::

    <root>/data/version=<v>/part-*.parquet    one folder per written version
    <root>/_commits/part-*.parquet            one row per committed version

Writing puts a complete new version next to the old ones and then appends one
row naming it to ``_commits``; that append is a single Spark write job, so a
run that stops before it leaves the previous version current.  Readers take
the highest committed version.  Old versions are never deleted by the writer:
the folder came from the caller, and removing data is the caller's decision.
Each version folder is plain Parquet: ``published_folder`` names the current one, and
``superseded_folders`` those that may be removed.

The same layout works on any Hadoop file system (local, HDFS, object stores),
because it relies only on Spark's own job commit, not on renames.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


class NoCommittedVersion(FileNotFoundError):
    """A stored table folder has no committed version yet."""


def new_version() -> str:
    """A version name that sorts after every earlier one written by this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/_commits")


def current_version(spark: SparkSession, root: str) -> str:
    """Name of the latest committed version under ``root``."""
    try:
        row = _commits(spark, root).agg(F.max("version").alias("v")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise NoCommittedVersion(f"no committed version under {root}") from exc
        raise
    if row is None or row["v"] is None:
        raise NoCommittedVersion(f"no committed version under {root}")
    return row["v"]


def version_path(root: str, version: str) -> str:
    return f"{root}/data/version={version}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    Returns the version name.  The data is written first, in its own folder;
    the commit row is appended only after that write has succeeded.
    """
    spark = df.sparkSession
    version = new_version()
    df.write.mode("errorifexists").parquet(version_path(root, version))
    rows = spark.read.parquet(version_path(root, version)).count()
    spark.createDataFrame([(version, rows)], COMMITS_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/_commits")
    return version


def published_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds exactly the current rows of the table at ``root``."""
    return version_path(root, current_version(spark, root))


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed versions that a later one has replaced, oldest first."""
    current = current_version(spark, root)
    versions = _commits(spark, root).where(F.col("version") < current).select("version").distinct()
    return [version_path(root, r["version"]) for r in versions.orderBy("version").collect()]


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the latest committed version of the table at ``root``."""
    return spark.read.schema(schema).parquet(published_folder(spark, root))


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored outputs and progress records.

    It lies under the session's ``spark.checkpoint.dir``, the folder the cluster
    shares between driver and executors.  When that is unset and Spark runs in
    local mode (tests, a laptop), a new temporary folder is made and set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to executors.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/folio/{name}/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made locally only in local mode."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="folio-"))
        base = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base
