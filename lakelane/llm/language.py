"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language. Looking up an n-gram
takes the bits that all its slots share, which are the languages that hold
the n-gram, all at once. A text's n-grams are counted per language, the
number expected from false positives is taken off, and the largest count wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.text_blocks import TextBlock, mix
from lakelane.llm.text_maps import map_text_blocks

UNDETERMINED = "und"
# Learning uses about this many texts of each language (fewer if there are fewer).
TEXTS_PER_LANGUAGE = 1500
# A language holds the n-grams found in at least this share of its texts.
MIN_TEXT_SHARE = 0.02
SLOT_BITS, LOOKUPS = 18, 2

# A-Z are lower-cased; other ASCII characters than letters count as blanks.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def language_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes that hold a letter, and the text of each."""
    data = _LETTER[block.data].astype(np.uint32)
    grams = np.zeros(max(len(data) - 3, 0), np.uint32)
    for i in range(4):
        grams = (grams << np.uint32(8)) | data[i : i + len(grams)]
    texts = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    whole = (texts[: len(grams)] == texts[3:]) & (grams != 0x20202020)
    return grams[whole], texts[: len(grams)][whole]


def _distinct_grams(block: TextBlock) -> dict[str, pa.Array]:
    grams, texts = language_grams(block)
    keys = np.unique((texts.astype(np.int64) << 32) | grams)
    bounds = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.int64) << 32)
    return {"grams": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys & 0xFFFFFFFF))}


def _has_letter(block: TextBlock) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum((_LETTER[block.data] != 32) & (block.data < 128))])
    found = ascii_letters[block.bounds[1:]] > ascii_letters[block.bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(block.bounds) > 0)):
        raw = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes()
        found[i] = any(c.isalpha() for c in raw.decode("utf-8", "replace"))
    return found


@dataclass
class LanguageFilter:
    """slots[s] has bit i set if language i put an n-gram there (64 languages to a plane)."""

    languages: list[str]
    slots: list[np.ndarray]
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: pd.DataFrame) -> LanguageFilter:
        """From rows with columns lang and gram."""
        languages = sorted(grams["lang"].unique())
        slots = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(languages), 64)]
        rates = np.zeros(len(languages))
        for i, language in enumerate(languages):
            plane, bit = slots[i // 64], np.uint64(1 << (i % 64))
            for places in _places(grams.loc[grams["lang"] == language, "gram"].to_numpy(np.uint32)):
                plane[places] |= bit
            rates[i] = np.mean((plane & bit) != 0) ** LOOKUPS
        return cls(languages, slots, rates)

    def predict(self, block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
        known = _has_letter(block)
        if not self.languages:
            return {"lang_pred": pa.array([UNDETERMINED] * len(block)), "score": np.zeros(len(block))}
        grams, texts = language_grams(block)
        bounds = np.searchsorted(texts, np.arange(len(block) + 1))
        places = _places(grams)
        counts = np.zeros((len(block), len(self.languages)))
        for p, plane in enumerate(self.slots):
            held = plane[places[0]]
            for more in places[1:]:
                held &= plane[more]
            for i in range(p * 64, min(p * 64 + 64, len(self.languages))):
                bits = np.concatenate([[0], np.cumsum((held >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                counts[:, i] = bits[bounds[1:]] - bits[bounds[:-1]]
        expected = np.diff(bounds)[:, None] * self.false_positives
        true = np.maximum(counts - expected, 0) / (1 - self.false_positives)
        best = true.argmax(axis=1)
        score = true.max(axis=1) / np.maximum(true.sum(axis=1), 1e-9)
        names = np.array(self.languages, object)[best]
        names[~known] = UNDETERMINED
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(known, np.minimum(score, 1), 0.0)}


def _places(grams: np.ndarray) -> list[np.ndarray]:
    """LOOKUPS slots of every n-gram."""
    mixed = mix(grams.astype(np.uint64))
    return [((mixed >> np.uint64(32 * i)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(LOOKUPS)]


def fit_language_filter(
    documents: DataFrame, learn_from: Column, per_language: int = TEXTS_PER_LANGUAGE, lang: str = "lang"
) -> LanguageFilter:
    """Learn from about per_language texts of each language, drawn by a hash of their doc_id.

    Only the n-grams common in a language's texts reach the driver; since each
    is in MIN_TEXT_SHARE of the texts, their number is bounded.
    """
    wanted = documents.where(learn_from & F.col(lang).isNotNull())
    sizes = wanted.groupBy(F.col(lang).alias("_lang")).agg(F.count("*").alias("_texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = wanted.join(F.broadcast(sizes), F.col(lang) == F.col("_lang")).where(draw * F.col("_texts") < per_language)
    drawn = drawn.select("text", F.col("_lang").alias("lang"))
    grams = map_text_blocks(drawn, _distinct_grams, "grams array<bigint>")
    texts = drawn.groupBy("lang").agg(F.count("*").alias("texts"))
    common = (
        grams.select("lang", F.explode("grams").alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.count("*").alias("found"))
        .join(F.broadcast(texts), "lang")
        .where(F.col("found") >= F.greatest(F.lit(2), MIN_TEXT_SHARE * F.col("texts")))
    )
    return LanguageFilter.build(common.select("lang", "gram").toPandas())


def identify_languages(documents: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Replace the text column by lang_pred and score.

    The score is the winner's share of the n-grams that any language holds,
    each language's counted apart. Texts without a letter, null and empty ones
    among them, are "und" with score 0. Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_text_blocks(
        documents, lambda block: shared.value.predict(block), "lang_pred string, score double", text
    )
