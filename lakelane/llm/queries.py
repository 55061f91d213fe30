"""Queries that apply the training-data operators to a folder of tables.

Each takes (spark, folder) and reads whole tables of the folder: documents,
labels or embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelane.llm.fill_in_middle import fill_in_middle, restored_text
from lakelane.llm.language import fit_language_filter, identify_languages
from lakelane.llm.language_model import score_language_model
from lakelane.llm.lexical_search import rank_documents
from lakelane.llm.line_dedup import drop_repeated_lines
from lakelane.llm.metric_tree import top_inner_products
from lakelane.llm.mixing import plan_copies
from lakelane.llm.near_duplicates import near_duplicate_groups
from lakelane.llm.packing import pack_documents
from lakelane.llm.quality import score_quality
from lakelane.llm.repetition import repetition_rule
from lakelane.llm.text_maps import in_fold
from lakelane.llm.token_counts import count_tokens
from lakelane.llm.toxicity import score_toxicity
from lakelane.session import table_path


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", *columns)


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether to keep it."""
    return repetition_rule(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    scores = score_quality(_documents(spark, folder), labels, learn_from=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the nearest examples; a fifth of the labels is held out."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    scores = score_toxicity(_documents(spark, folder), labels, learn_from=~held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_language_filter(_documents(spark, folder, "lang"), learn_from=~held_out)
    languages = identify_languages(_documents(spark, folder), model)
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping repeated ones, with the hash of the rest."""
    return drop_repeated_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, and its source's target."""
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    planned = plan_copies(_documents(spark, folder, "source"))
    return planned.select("doc_id", "size", "source_size", "target", taken)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in their packed sequences, with a checksum of each piece's ids.

    The tokenizer is word_bpe_49k.json in tokenizer_dir, by default $TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_documents(spark, folder), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document."""
    return near_duplicate_groups(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of largest inner product with every hundredth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out of learning."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = score_language_model(_documents(spark, folder), learn_from=~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than the limit.

    The tokenizer is byte_bpe_50k.json in tokenizer_dir, by default $TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(_documents(spark, folder), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, by ranked search for its terms."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form and parts of every document rearranged for infilling, with hashes of the new and the restored text."""
    texts = fill_in_middle(_documents(spark, folder))
    restored = restored_text(F.col("output"), F.col("form"))
    return texts.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
