"""Shared steps of the text operators: folds, and batch functions over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, text_blocks


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text, modulo folds, is fold (a null key counts as empty text)."""
    text = F.coalesce(key.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def map_text_blocks(
    rows: DataFrame,
    function: Callable[[TextBlock], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Add columns computed from whole texts, block by block.

    The function gets a TextBlock and returns one value per text for each
    column named in schema (a DDL string). The text column itself is dropped.
    """
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != text]
    added = [part.split()[0] for part in schema.split(",")]
    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                part = batch.slice(block.first_row, len(block))
                values = function(block)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *(pa.array(values[name]) for name in added)],
                    [*(f.name for f in kept), *added],
                )

    return rows.mapInArrow(run, ddl)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
