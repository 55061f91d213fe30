"""Scores of texts under a language model learned from the corpus.

Three passes over the texts: count the training texts' words, of which the most
frequent get a code of their own; count the bits that follow each hashed context;
score all texts. Counted bits are added up in parts and shared as one table,
so texts never travel. Counts of rarer words, which the base score needs, stay a
distributed table that the words of each text are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.context_mixing import BitTables, MixingModel, SymbolCode, predictions, read_symbols
from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, text_blocks
from lakelane.llm.text_maps import map_text_blocks, per_text
from lakelane.session import materialize

CODED_WORDS = 65_534
# Slots grow with the square root of the training tokens, as contexts that repeat do, up to what a task can hold.
MIN_SLOT_BITS, MAX_SLOT_BITS = 22, 24
# Words counted together before their counts are sent on.
COUNTED_WORDS = 1 << 20
# Counts of bits that are sent and added up together.
CHUNK = 1 << 18
# Training tokens counted in one table before it is sent, if that leaves work for all cores.
TABLE_TOKENS = 1 << 22
# What stands for the end of a text where letters are counted.
_END = 256


def slot_bits(tokens: int) -> int:
    """Size of the tables of contexts for this many training tokens."""
    return int(np.clip(np.ceil(np.log2(max(tokens, 1)) / 2 + 10), MIN_SLOT_BITS, MAX_SLOT_BITS))


def count_words(training: DataFrame) -> DataFrame:
    """Stored counts n of word hashes (letter is null), and of bytes and ends of texts (word is null)."""
    names = ["word", "letter", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, waiting = np.zeros(_END + 1, np.int64), []

        def send() -> pa.RecordBatch:
            words, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.nulls(len(words), pa.int32()), pa.array(times)], names)

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                waiting.append(block.word_hashes())
                letters[:_END] += np.bincount(block.data, minlength=_END)
                letters[_END] += len(block)
                if sum(map(len, waiting)) > COUNTED_WORDS:
                    yield send()
        if waiting:
            yield send()
        numbers = pa.array(np.arange(_END + 1, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.nulls(_END + 1, pa.int64()), numbers, pa.array(letters)], names)

    parts = training.select("text").mapInArrow(count, "word long, letter int, n long")
    return materialize(parts.groupBy("word", "letter").agg(F.sum("n").alias("n")), "word-counts")


def build_code(counted: DataFrame, tokens: int) -> SymbolCode:
    """A code for the most frequent words, and for letters."""
    top = counted.where("word IS NOT NULL").orderBy(F.desc("n"), "word").limit(CODED_WORDS).toPandas()
    letters = np.zeros(_END + 1, np.int64)
    for row in counted.where("letter IS NOT NULL").collect():
        letters[row.letter] = row.n
    letters[97:123] += letters[65:91]
    letters[65:91] = 0
    words, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    return SymbolCode(words, counts, tokens - int(counts.sum()) - int(letters[_END]), int(letters[_END]), letters[:_END])


def learn_tables(training: DataFrame, tables: BitTables, tokens: int) -> np.ndarray:
    """Predictions of every slot from all training texts."""
    spark = training.sparkSession
    shared, size = spark.sparkContext.broadcast(tables), 2 * tables.cells
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def row(chunk: int, values: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([values], pa.binary())], ["chunk", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts = shared.value, None
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                counts = np.zeros(size, np.uint32) if counts is None else counts
                tables.count(read_symbols(block, tables.code, block.word_hashes()), counts)
        for chunk, start in enumerate(range(0, size if counts is not None else 0, CHUNK)):
            # Most counts are small: with the bytes of each rank together, all but the first compress to nothing.
            ranks = counts[start : start + CHUNK].view(np.uint8).reshape(-1, 4).T
            yield row(chunk, pa.compress(ranks.tobytes(), "zstd", asbytes=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(batch.column("chunk").to_pylist(), batch.column("cells")):
                length = min(CHUNK, size - chunk * CHUNK)
                ranks = np.frombuffer(pa.decompress(cells.as_buffer(), 4 * length, "zstd"), np.uint8).reshape(4, -1)
                if chunk not in sums:
                    sums[chunk] = np.zeros(length, np.int64)
                sums[chunk] += np.ascontiguousarray(ranks.T).view(np.uint32).ravel()
        for chunk, counts in sums.items():
            yield row(chunk, predictions(counts).tobytes())

    schema = "chunk int, cells binary"
    tasks = max(3 * spark.sparkContext.defaultParallelism, tokens // TABLE_TOKENS)
    parts = training.select("text").coalesce(tasks).mapInArrow(count, schema)
    summed = parts.repartitionById(partitions, F.pmod("chunk", F.lit(partitions))).mapInArrow(add_up, schema)
    table = np.zeros(tables.cells, np.int8)
    for found in summed.collect():
        start = found.chunk * CHUNK // 2
        table[start : start + len(found.cells)] = np.frombuffer(found.cells, np.int8)
    return table


def _score_block(model: MixingModel, block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
    """Score texts; words without a code are returned, to be looked up in the corpus's counts."""
    code, hashes, bounds = model.code, block.word_hashes(), block.word_bounds
    stream = read_symbols(block, code, hashes)
    symbols = stream.words
    other = symbols == code.other
    texts = np.repeat(np.arange(len(block)), np.diff(bounds))[other]
    order = np.lexsort((hashes[other], texts))
    texts, words = texts[order], hashes[other][order]
    first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (words[1:] != words[:-1]))[: len(words)])
    lists = pa.array(np.searchsorted(texts[first], np.arange(len(block) + 1)), pa.int32())
    times = np.diff(np.append(first, len(words)))
    logs = np.append(np.log10(code.counts + 0.5), np.log10(0.5))
    return {
        "n_tokens": np.diff(bounds) + 1,
        "coded": per_text((~other).astype(np.int64), bounds),
        "base": per_text(logs[symbols], bounds),
        "score": model.scores(stream),
        "bytes": np.diff(block.bounds),
        "words": pa.ListArray.from_arrays(lists, pa.array(words[first].view(np.int64))),
        "times": pa.ListArray.from_arrays(lists, pa.array(times, pa.int64())),
    }


def score_language_model(documents: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text under a model of the rows that learn_from selects.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the
    training texts hold), train_tokens, base_score (the sum of log10 of each
    token's smoothed share of the training tokens), score (log10 of the
    model's probability of the text's words) and bits_per_byte (the same in bits
    for each byte of the text, null for empty texts). Null and empty texts have
    one token, the end. Other columns are not returned, whatever their names.
    The documents must come from stored tables, as they are read more than
    once; rows with the same id are scored each for itself. Rows for which
    learn_from is null are not learned from.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), learn_from.alias("learned"))
    training = documents.where("learned").select("text")
    counted = count_words(training)
    is_token = F.col("word").isNotNull() | (F.col("letter") == _END)
    total, types = counted.where(is_token & (F.col("n") > 0)).agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    code = build_code(counted, total)
    tables = BitTables(code, slot_bits(total))
    model = spark.sparkContext.broadcast(MixingModel(tables, learn_tables(training, tables, total)))
    scored = materialize(
        map_text_blocks(
            documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()),
            lambda block: _score_block(model.value, block),
            "n_tokens long, coded long, base double, score double, bytes long, words array<bigint>, times array<bigint>",
        ),
        "text-scores",
    )
    unseen, ends = float(np.log10(0.5)), code.texts
    found = (
        scored.select("row", F.inline(F.arrays_zip("words", "times")))
        .join(counted.where("word IS NOT NULL").select(F.col("word").alias("words"), "n"), "words")
        .groupBy("row")
        .agg(F.sum("times").alias("rare"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - unseen)).alias("more"))
    )
    share = float(np.log10(total + 0.5 * (types + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("coded") + F.coalesce("rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 0.5)) - F.col("n_tokens") * share).alias("base_score"),
        "score",
        F.when(F.col("bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
