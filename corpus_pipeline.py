"""From raw documents to packed training sequences, one stored stage after another.

``STAGES`` lists the steps.  Each takes the session, the documents its predecessor
kept and the folder of tables, and returns what it keeps; all but the last return
the columns of ``documents``.  ``run`` applies them in turn, storing each result
under the shared checkpoint folder so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontamination, packing, quality, repeats, simhash
from folio.llm.queries import table, tokenizer_file
from folio.sources.store import work_root


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` in one, so that no operator mistakes them for its own."""
    return docs.select(*used, F.struct(F.lit(True).alias("kept"), *[c for c in docs.columns if c not in used]).alias("others"))


def put_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, from rows that ``set_aside`` made."""
    return rows.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def row_name() -> Column:
    """Tells rows apart that share an id, or have none, unless their texts are equal too."""
    return F.sha2(F.to_json(F.struct("doc_id", F.sha2("text", 256).alias("text"))), 256)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose wording is not unlike trusted text of their language."""
    used = ("doc_id", "text", "lang")
    judged = quality.judge_quality(set_aside(docs, *used), table(spark, sf_dir, "labels"))
    return put_back(judged.where(~F.col("rejected")), docs, *used)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document without an id stands for a group only if all others lack one too.  Of
    rows with the same id and text, one stays; other texts under that id are judged
    on their own.
    """
    name = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), row_name().alias("name"))
    groups = simhash.near_duplicates(docs.select(name.alias("doc"), "text"), distance=2, shingle=3, key="doc")
    kept = groups.where("doc.name = component_id.name").select(F.col("doc.name").alias("row_name"))
    named = set_aside(docs, "doc_id", "text").withColumn("row_name", row_name())
    return put_back(named.join(kept.distinct(), "row_name", "left_semi").dropDuplicates(["row_name"]), docs, "doc_id", "text")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without their passages of 35 words that occur elsewhere."""
    cleaned = put_back(repeats.remove_repeats(set_aside(docs, "text"), window=35), docs, "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the benchmark."""
    named = set_aside(docs, "doc_id", "text").withColumn("row_name", row_name())
    found = decontamination.benchmark_matches(named.select("row_name", "text"), table(spark, sf_dir, "benchmark"), key="row_name")
    tainted = found.where(decontamination.is_contaminated()).select("row_name").distinct()
    return put_back(named.join(tainted, "row_name", "left_anti"), docs, "doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in as few sequences of 2,048 as possible."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = work_root(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
