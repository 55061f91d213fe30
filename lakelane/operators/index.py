"""Index tables over typed movie documents.

- text postings ``(field, term, _id, tf, dl)`` for the text fields,
- keyword postings ``(field, value, _id)`` for whole values,
- numeric values ``(field, value, _id)`` of year and rating,
- field statistics ``(field, n_docs, n_tokens)`` and term statistics
  ``(field, term, df, cf)`` used by BM25.

Term frequencies are counted by a grouped aggregate whose partial (map-side)
step already sees all tokens of a document, so the shuffle carries one row
per posting, not per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.functions.text import tokens

TEXT_FIELDS = ("title", "director", "description")
KEYWORD_FIELDS = ("genre", "title.keyword", "director.keyword")
NUMERIC_FIELDS = ("year", "rating")
# BM25: how fast repeats of a term saturate, and how much long values are discounted.
K1 = 1.2
B = 0.75
# Shares of a term in a score are told apart in so many steps.
PART_STEPS = 16
# What searches filter by.
FILTER_FIELDS = ("genre", "year", "rating")


def _field_values(docs: DataFrame, fields=TEXT_FIELDS, key: str = "_id", carry: tuple[str, ...] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return docs.select(key, *carry, F.inline(pairs))


def field_tokens(docs: DataFrame, fields=TEXT_FIELDS, key: str = "_id") -> DataFrame:
    """``(key, field, tokens)`` for every non-NULL text value."""
    vals = _field_values(docs, fields, key).filter(F.col("value").isNotNull())
    return vals.select(key, "field", tokens(F.col("value")).alias("tokens"))


def text_postings(docs: DataFrame, fields=TEXT_FIELDS, key: str = "_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document, text field and distinct token, with tf and dl.

    ``carry`` names per-document columns kept alongside the key.
    """
    vals = _field_values(docs.select(key, *carry, *fields), fields, key, carry).filter(F.col("value").isNotNull())
    toks = vals.select(key, *carry, "field", tokens(F.col("value")).alias("tokens"))
    toks = toks.withColumn("dl", F.size("tokens").cast("bigint"))
    exploded = toks.select(key, *carry, "field", "dl", F.explode("tokens").alias("term"))
    return exploded.groupBy("field", "term", key, "dl", *carry).agg(F.count(F.lit(1)).alias("tf")).select(
        "field", "term", key, "tf", "dl", *carry
    )


def keyword_postings(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One row per document and distinct whole value of genre, title and director."""
    values = F.array(
        F.struct(F.lit("genre").alias("field"), F.array_distinct("genre").alias("values")),
        F.struct(F.lit("title.keyword").alias("field"), F.array("title").alias("values")),
        F.struct(F.lit("director.keyword").alias("field"), F.array("director").alias("values")),
    )
    per_field = docs.select(key, F.inline(values))
    return (
        per_field.select("field", F.explode("values").alias("value"), key)
        .filter(F.col("value").isNotNull())
        .select("field", "value", key)
    )


def numeric_values(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One row per document and numeric field with a value, as double.

    A rating is widened from the float it is stored as, without rounding.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in NUMERIC_FIELDS])
    return docs.select(key, F.inline(pairs)).filter(F.col("value").isNotNull()).select("field", "value", key)


def field_stats(docs: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Exactly one row per text field: documents with tokens and total tokens.

    A single global aggregate over the documents (partial per task), then the
    one-row result is turned into one row per field.
    """
    aggs = []
    for f in fields:
        n = F.coalesce(F.size(tokens(F.col(f))), F.lit(0))
        aggs += [F.count_if(n > 0).alias(f"{f}__docs"), F.sum(n).alias(f"{f}__tokens")]
    wide = docs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__docs").cast("bigint").alias("n_docs"),
                F.coalesce(F.col(f"{f}__tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
            )
            for f in fields
        ]
    )
    return wide.select(F.inline(rows))


def tf_part(tf: Column, dl: Column, avgdl: Column) -> Column:
    """The term-frequency factor of BM25, below K1 + 1; times idf, it is a term's share of a score."""
    t = tf.cast("double")
    return t * (K1 + 1.0) / (t + K1 * (1.0 - B + B * dl.cast("double") / avgdl))


def search_statistics(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Term statistics with bounds for searches.

    Besides df and cf: ``max_part``, the largest term-frequency factor, and
    ``holders``, the documents whose factor reaches 1, 2, ... PART_STEPS
    PART_STEPS-ths of its limit.
    """
    lengths = stats.select("field", F.try_divide("n_tokens", "n_docs").alias("_avgdl"))
    part = tf_part(F.col("tf"), F.col("dl"), F.col("_avgdl"))
    # One row per text field on the other side.
    weighed = postings.join(F.broadcast(lengths), "field").withColumn("_part", part)
    limits = [(K1 + 1.0) * step / PART_STEPS for step in range(1, PART_STEPS + 1)]
    return weighed.groupBy("field", "term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("cf"),
        F.max("_part").alias("max_part"),
        F.array(*[F.count_if(F.col("_part") >= limit) for limit in limits]).alias("holders"),
    )


def term_statistics(postings: DataFrame) -> DataFrame:
    """Per field and term: document frequency and total occurrences."""
    return postings.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )
