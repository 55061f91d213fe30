"""Removal of lines that many documents repeat, in DataFrame operations only.

Lines are compared by a key: blanks at both ends stripped, A-Z lower-cased.
Keys are hashed and their documents counted; a line found in too many
documents stays only in the one with the largest id. Hot lines only grow
partial counts, and texts are shuffled once at most, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line as it is compared."""
    stripped = F.btrim(line, F.lit(_BLANKS))
    # lower() also changes other letters than A-Z, so it only serves ASCII lines.
    is_ascii = F.octet_length(stripped) == F.length(stripped)
    return F.when(is_ascii, F.lower(stripped)).otherwise(F.translate(stripped, _UPPER, _UPPER.lower()))


def _key_hash(line: Column, min_length: int) -> Column:
    """128 hash bits of a line's key; null for keys that are too short to count."""
    long_enough = (F.octet_length(line) >= min_length) & (F.length(F.btrim(line, F.lit(_BLANKS))) >= min_length)
    key = line_key(line)
    hashed = F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
    return F.when(long_enough, hashed)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_KEY_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the lines whose key is found in min_documents documents or more.

    Returns every row with its columns, the text without the dropped lines,
    and n_lines (before) and n_dropped. A null or empty text is one empty line.
    Rows with the same id are one document; rows without an id are one too,
    and it keeps a repeated line only if no other document holds it.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    hashes = F.array_distinct(F.array_compact(F.transform(lines, lambda line: _key_hash(line, min_length))))
    found = (
        documents.select(F.col(key).alias("_id"), F.explode(hashes).alias("_line"))
        .select("_id", "_line.a", "_line.b")
        .distinct()
    )
    repeated = (
        found.groupBy("a", "b")
        .agg(F.count("*").alias("_documents"), F.max("_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents)
        .select("a", "b", "_keeper")
    )
    dropped = (
        found.join(repeated, ["a", "b"])
        .where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_id")
        .agg(F.collect_list(F.struct("a", "b")).alias("_dropped"))
    )
    joined = documents.join(dropped, F.col(key).eqNullSafe(F.col("_id")), "left")

    def stays(line: Column) -> Column:
        hashed = _key_hash(line, min_length)
        return hashed.isNull() | ~F.array_contains(F.col("_dropped"), hashed)

    kept = F.when(F.col("_dropped").isNotNull(), F.filter(lines, stays))
    others = [F.col(c) for c in documents.columns if c != text]
    return (
        joined.withColumn("_kept", kept)
        .withColumn("_before", F.size(lines).cast("long"))
        .select(
            *others,
            F.when(F.col("_kept").isNull(), F.coalesce(F.col(text), F.lit("")))
            .otherwise(F.array_join("_kept", "\n"))
            .alias(text),
            F.col("_before").alias("n_lines"),
            F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(F.col("_before") - F.size("_kept")).cast("long").alias("n_dropped"),
        )
    )
