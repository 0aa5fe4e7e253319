"""Places of rows in ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.sources.store import work_root


def number_rows(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``at``, each row's place (from 0) in its group, and ``size``, the group's rows.

    ``order`` must leave no ties but between equal rows.  The rows are dealt out by
    ranges of group and order, so a group that holds most of them is spread over many
    tasks; only the number of rows that each task has of each group is added up.
    """
    spark = rows.sparkSession
    folder = work_root(spark, "ordered")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, F.col(group), *order).withColumn("part", F.spark_partition_id())
    dealt.write.parquet(folder)
    dealt = spark.read.parquet(folder)
    counts = dealt.groupBy(group, "part").agg(F.count(F.lit(1)).alias("own"))
    whole = Window.partitionBy(group)
    starts = counts.select(
        group, "part", (F.sum("own").over(whole.orderBy("part")) - F.col("own")).alias("start"), F.sum("own").over(whole).alias("size")
    )
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return dealt.join(starts, [group, "part"]).withColumn("at", F.col("start") + inside - 1).drop("part", "start")
