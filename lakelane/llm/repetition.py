"""Quality rule on repetition: how much of a text lies in repeated passages.

Runs of several lengths of consecutive words are hashed; every character of a
run that occurs twice or more in its text is covered by repetition. Together
with repeated lines, the covered shares decide whether a text is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelane.llm.text_blocks import TextBlock, mix, windows
from lakelane.llm.text_maps import map_text_blocks, per_text

BASE_RUN = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest shares of a kept text, and the fewest words.

    run_chars: for each run length in words, the share of word characters that
    may lie in repeated runs. Shorter runs repeat by chance and may cover more.
    """

    min_words: int = 20
    repeat_word_percent: int = 30
    run_chars: dict[int, float] = field(default_factory=lambda: {4: 0.40, 6: 0.35, 12: 0.25})
    duplicate_line_chars: float = 0.30


def _text_of(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def repeated_run_words(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Marks the words inside runs of size words that occur twice or more in their text."""
    texts = _text_of(bounds)
    runs = windows(hashes, size)
    whole = np.flatnonzero(texts[: len(runs)] == texts[size - 1 :])
    keys = runs[whole] ^ mix(texts[whole].astype(np.uint64))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(hashes), bool)
    at = np.searchsorted(repeated, keys)
    starts = whole[repeated[np.minimum(at, len(repeated) - 1)] == keys]
    steps = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(starts + size, minlength=len(hashes) + 1)
    return np.cumsum(steps)[:-1] > 0


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - ((ends > starts) & (block.data[ends - 1] == 10))
    words = np.searchsorted(block.word_spans[0], [starts, ends])
    full = words[1] > words[0]
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(block.bounds, starts, side="right") - 1


def measure_repetition(block: TextBlock, run_lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts of one block's texts; see repetition_rule for their meaning."""
    starts, ends = block.word_spans
    bounds = block.word_bounds
    points = np.concatenate([[0], np.cumsum(((block.data & 0xC0) != 0x80) & ~_BLANK[block.data])])
    chars = points[ends] - points[starts]
    hashes = block.word_hashes(fold_case=False)

    line_starts, line_ends, line_texts = _lines(block)
    keys = block.span_hashes(line_starts, line_ends, fold_case=False) ^ mix(line_texts.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    counts = {
        "n_words": np.diff(bounds),
        "word_chars": per_text(chars, bounds),
        "n_symbols": per_text(_SYMBOL[block.data].astype(np.int8), block.bounds),
        "n_dup_lines": np.bincount(line_texts[again], minlength=len(block)),
        "n_repeat_words": per_text(repeated_run_words(hashes, bounds, BASE_RUN), bounds),
        "dup_line_chars": np.bincount(
            line_texts[again], (points[line_ends] - points[line_starts])[again], len(block)
        ).astype(np.int64),
    }
    for size in run_lengths:
        counts[f"run_{size}_chars"] = per_text(chars * repeated_run_words(hashes, bounds, size), bounds)
    return counts


def repetition_rule(
    documents: DataFrame, limits: RepetitionLimits | None = None, text: str = "text"
) -> DataFrame:
    """Measure repetition in every whole text and say which texts to keep.

    All columns but the text are passed on, followed by n_words, word_chars
    (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in 8-word runs found twice or
    more), dup_line_chars, run_<n>_chars, base_failed and kept. Null and empty
    texts have no words and fail the base rule. Repeated rows are judged alike.
    """
    limits = limits or RepetitionLimits()
    sizes = sorted(limits.run_chars)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
    names += [f"run_{size}_chars" for size in sizes]
    measured = map_text_blocks(
        documents,
        lambda block: measure_repetition(block, sizes),
        ", ".join(f"{name} long" for name in names),
        text,
    )
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_word_percent * F.col("n_words")
    )
    repetitive = F.col("dup_line_chars") > limits.duplicate_line_chars * F.col("word_chars")
    for size, share in limits.run_chars.items():
        repetitive |= F.col(f"run_{size}_chars") > share * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
