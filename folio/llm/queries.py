"""Every operator of this package as a job over a folder of tables.

Each function takes the session and a folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet, runs one operator over the
whole table, and reduces its results to comparable columns where texts or spans
would be unwieldy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (
    collocations,
    context_tree,
    decontamination,
    html_text,
    licenses,
    manifest,
    neighbours,
    packing,
    quality,
    repeats,
    rules,
    sequences,
    simhash,
)

#: Bytes of context of the text model.
DEPTH = 5
#: Phrases always reported, with their labels.
LICENCE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats windows of benchmark items, and whether that taints it."""
    found = decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "n_near",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as possible."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), capacity=2048)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 2 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), distance=2, shingle=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = context_tree.score_texts(table(spark, folder, "documents"), ~held_out, depth=DEPTH)
    return scores.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as binary rows of 2,048 token ids, with segments and position resets."""
    return sequences.packed_sequences(table(spark, folder, "documents"), tokenizer_file(), capacity=2048)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and identifier tags of every document, and what they allow."""
    found = licenses.scan_licences(table(spark, folder, "documents"), LICENCE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("openness").alias("score"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its passages of 35 words that occur elsewhere."""
    cleaned = repeats.remove_repeats(table(spark, folder, "documents"), window=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under trusted text, and whether it is rejected."""
    documents = table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality.judge_quality(documents, table(spark, folder, "labels"))
    return judged.select("doc_id", "lang", "perplexity", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page, laid out as a browser shows it."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, whether it is too short or repetitive, and whether it is kept."""
    judged = rules.judge_by_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *rules.COUNTS, failed.alias("base_failed"), (~failed & F.col("keep")).alias("kept"), "score")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A hash tree over all documents, grouped by language, and a check of every document.

    A third of the documents are checked as if their capitals had been lost, which the
    tree must notice; all others must lead back to the root.
    """
    documents = table(spark, folder, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    altered = manifest.record_hash("doc_id", "source", "lang", "n_chars", F.translate("text", upper, upper.lower()))
    leaves = documents.select("doc_id", "lang", manifest.record_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                              F.when(changed, altered).alias("altered"))
    leaves = leaves.withColumn("claimed", F.coalesce("altered", "leaf"))
    tree = manifest.build_manifest(leaves.drop("altered"), "doc_id", "lang", "leaf")
    return manifest.verify_rows(tree, "claimed").select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified"
    )


def set_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of 2 or 3 words that most exceed chance."""
    return collocations.mine_collocations(table(spark, folder, "documents"))
