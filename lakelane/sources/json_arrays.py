"""JSON array files: the movie loader's input format.

A file holds one JSON array. Writing cuts the documents, in order of id, where
the running total of their bytes passes a limit, so neither a file nor the task
that gathers it exceeds the limit by more than one document, however long
documents are. Block folders are zero-padded so file names sort in id order. Reading numbers elements across files in file-name order with a
distributed running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelane.operators import documents as D
from lakelane.operators.ordering import running_offsets

DEFAULT_FILE_BYTES = 64 << 20


def write_json_arrays(
    docs: DataFrame, path: str, id_col: str = "_id", json_col: str = "_source", file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Write ``json_col`` (JSON object text) as JSON arrays ordered by ``id_col``.

    Each file takes about ``file_bytes``, a comma per document included; ids are
    dropped from the output.
    """
    sized = docs.select(F.col(id_col).alias("i"), F.col(json_col).alias("j"), (F.octet_length(json_col) + 1).alias("_n"))
    block = F.floor(F.col("_before") / F.lit(file_bytes)).cast("bigint")
    placed = running_offsets(sized, ["i"], "_n", out="_before")
    grouped = placed.select(block.alias("_block"), F.struct("i", "j").alias("_d"))
    arrays = grouped.groupBy("_block").agg(F.sort_array(F.collect_list("_d")).alias("_docs"))
    text = arrays.select(
        F.lpad(F.col("_block").cast("string"), 10, "0").alias("block"),
        F.concat(F.lit("["), F.concat_ws(",", F.transform("_docs", lambda d: d["j"])), F.lit("]")).alias("value"),
    )
    text.repartition("block").write.mode("overwrite").partitionBy("block").text(path)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Elements of all JSON array files under ``path``: ``ordinal`` and ``document``.

    ``ordinal`` is the 1-based place of the element when files are read in
    file-name order and their arrays concatenated.
    """
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    files = files.select(F.input_file_name().alias("object_key"), F.col("value").alias("body"))
    elems = D.elements(files, keep=("object_key",))
    counts = files.select("object_key", D.element_count("body").alias("_n"))
    offsets = running_offsets(counts, ["object_key"], "_n", out="_offset")
    return elems.join(offsets.select("object_key", "_offset"), "object_key").select(
        (F.col("_offset") + F.col("position")).cast("bigint").alias("ordinal"),
        F.to_json("element").alias("document"),
    )
