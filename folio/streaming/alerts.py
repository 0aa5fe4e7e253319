"""Alerts for archives that no attempt could download in time.

Every batch first adds its attempts, without their bodies, to a changelog.  The stream's
clock is the latest download time in that log; each url whose time is up by this clock and
that has no alert yet is then judged by its logged attempts, even if the url itself gets no
further row.  Open cases thus lie in the log, and a restart finds them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio.operators.archives import archive_readability
from folio.streaming.changelog import changelog_writer, read_changelog

# How long after its first attempt an archive must have arrived.
ALLOWED_MINUTES = 30

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("usable", T.BooleanType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("first_at", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("last_status", T.IntegerType()),
    ]
)


def overdue_archives(attempts: DataFrame) -> DataFrame:
    """One row for every url whose time is up without a usable attempt."""
    clock = attempts.agg(F.max("fetched_at").alias("clock"))
    first = F.min("fetched_at").over(Window.partitionBy("url"))
    due = F.col("first_at") + F.expr(f"INTERVAL {ALLOWED_MINUTES} MINUTES")
    return (
        attempts.withColumn("first_at", first)
        .withColumn("due_at", due)
        .where(F.col("fetched_at") <= F.col("due_at"))
        .groupBy("url", "first_at", "due_at")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("fetched_at", "fetch_id", "status")).getField("status").alias("last_status"),
            F.max("usable").alias("arrived"),
        )
        .where(~F.col("arrived"))
        .join(F.broadcast(clock), F.col("due_at") < F.col("clock"))
        .select(*ALERT_SCHEMA.names)
    )


def start_overdue_alerts(archives: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one row to the alerts at ``out`` for every url that is overdue.

    ``archives`` is a stream of download attempts in order of ``fetched_at``.  An archive
    is overdue if no attempt up to ``ALLOWED_MINUTES`` after its first one was usable.
    An alert stays when a usable copy comes later.
    """
    log = f"{out}/attempts"

    def new_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        raised = read_changelog(spark, out, ALERT_SCHEMA).select("url")
        overdue = overdue_archives(read_changelog(spark, log, ATTEMPT_SCHEMA).drop("batch_id"))
        return overdue.join(raised, overdue["url"].eqNullSafe(raised["url"]), "left_anti")

    log_attempts = changelog_writer(
        log, lambda batch, _: archive_readability(batch).select(*ATTEMPT_SCHEMA.names), keep=False
    )
    raise_alerts = changelog_writer(out, new_alerts, keep=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        log_attempts(batch, batch_id)
        raise_alerts(batch, batch_id)

    return (
        archives.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_overdue_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return read_changelog(spark, out, ALERT_SCHEMA).drop("batch_id")
