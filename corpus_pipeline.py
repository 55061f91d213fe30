"""Corpus preparation: from raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
a DataFrame; run() writes every result as Parquet and hands it to the next.
All but the last return documents with their original columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelane.llm.language import UNDETERMINED, fit_language_filter, identify_languages
from lakelane.llm.line_dedup import drop_repeated_lines
from lakelane.llm.mixing import mix_sources
from lakelane.llm.near_duplicates import near_duplicate_groups
from lakelane.llm.packing import pack_documents
from lakelane.session import materialize, table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Columns that stages read; all others only pass through.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def passing_others(stage: Stage) -> Stage:
    """Give columns that no stage reads other names while the stage runs, so that they can't clash with its own."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in READ else f"_other_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).toDF(*docs.columns)

    return renamed


@passing_others
def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language; all stay if the corpus names no language to learn from."""
    model = fit_language_filter(docs, learn_from=F.lit(True))
    if not model.languages:
        return docs
    tagged = identify_languages(docs.withColumn("_text", F.col("text")), model)
    kept = tagged.where(F.col("lang_pred") != UNDETERMINED)
    return kept.withColumnRenamed("_text", "text").select(*docs.columns)


@passing_others
def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents repeat; n_chars follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


@passing_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are numbered first, as ids may repeat.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(rows, key="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct("doc_id", "_row"))
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


@passing_others
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target shares."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack the mixed documents; the tokenizer is in $TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
