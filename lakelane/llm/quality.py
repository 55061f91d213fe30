"""Quality classifier: a linear support vector machine on naive Bayes features.

Each text becomes a set of n-grams: its words, 4-grams of character shapes,
and 4-grams of back-references between words. Every n-gram's indicator is
scaled by the log ratio of its smoothed counts in good and bad texts, and a
hinge-loss model is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lakelane.llm.labelled import fit_logistic, labelled_sample, logistic
from lakelane.llm.text_blocks import TextBlock
from lakelane.llm.text_maps import map_text_blocks

SHAPE_BITS, WORD_BITS, ECHO_BITS = 20, 18, 12
FEATURES = (1 << SHAPE_BITS) + (1 << WORD_BITS) + (1 << ECHO_BITS)
# Learning uses at most this many labelled texts.
LABELLED_TEXTS = 8000

# Character shapes: 0 blank, 1 lower-case or non-ASCII, 2 upper-case, 3 digit,
# 4 line break, then one shape for each ASCII sign (signs beyond 31 wrap).
_SHAPE = np.ones(256, np.int32)
_SHAPE[:33] = 0
_SHAPE[10] = 4
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_SHAPE[_SIGNS] = 5 + np.arange(len(_SIGNS)) % 27


def text_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text: numbers of features and bounds per text."""
    shapes = _SHAPE[block.data]
    grams = np.zeros(max(len(shapes) - 3, 0), np.int32)
    for i in range(4):
        grams = (grams << 5) | shapes[i : i + len(grams)]
    hashes = block.word_hashes()
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32) + (1 << SHAPE_BITS)
    # How many words back the same word stood last, up to 7; 0 if further.
    back = np.zeros(len(hashes), np.int32)
    for distance in range(7, 0, -1):
        back[distance:][hashes[distance:] == hashes[:-distance]] = distance
    echoes = np.zeros(max(len(back) - 3, 0), np.int32)
    for i in range(4):
        echoes = (echoes << 3) | back[i : i + len(echoes)]
    echoes += (1 << SHAPE_BITS) + (1 << WORD_BITS)

    keys = []
    for values, bounds, size in (
        (grams, block.bounds, 4),
        (words, block.word_bounds, 1),
        (echoes, block.word_bounds, 4),
    ):
        texts = np.repeat(np.arange(len(block)), np.diff(bounds))
        whole = texts[: len(values)] == texts[size - 1 :][: len(values)]
        keys.append((texts[: len(values)][whole].astype(np.int64) << 32) | values[whole])
    distinct = np.sort(np.concatenate(keys))
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(distinct) else distinct
    bounds = np.searchsorted(distinct, np.arange(len(block) + 1, dtype=np.int64) << 32)
    return (distinct & 0xFFFFFFFF).astype(np.int32), bounds


@dataclass(frozen=True)
class QualityModel:
    """One weight per n-gram, and the logistic curve from margins to scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, block: TextBlock) -> np.ndarray:
        features, bounds = text_features(block)
        sums = np.concatenate([[0], np.cumsum(self.weights[features], dtype=np.float64)])
        lengths = np.sqrt(np.maximum(np.diff(bounds), 1))
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / lengths

    def scores(self, block: TextBlock) -> np.ndarray:
        return logistic(self.slope * self.margins(block) + self.offset)


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 15
) -> np.ndarray:
    """Weights of the hinge-loss model on scaled indicators, by dual coordinate descent."""
    sign = np.where(labels == 1, 1.0, -1.0)
    # Both classes weigh alike however many texts they have.
    limit = np.where(labels == 1, cost / max(labels.sum(), 1), cost / max((1 - labels).sum(), 1)) * len(labels) / 2
    values = [ratios[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = np.array([v @ v for v in values])
    weights, alpha = np.zeros(FEATURES), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(norms > 0)):
            gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    return weights * ratios


def fit_quality_model(features: pd.DataFrame) -> QualityModel:
    """Fit on rows with columns key, features (numbers) and label (0 or 1).

    The curve is fitted to margins of texts that the weights did not learn
    from (two halves, crosswise). Without rows of both classes every text
    scores the share of good rows, or one half without rows.
    """
    features = features.sort_values("key", kind="stable")
    labels = features["label"].to_numpy(np.int64)
    rows = [np.asarray(row, np.int64) for row in features["features"]]
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, float(np.log(share / (1 - share))))

    def weights(chosen: np.ndarray) -> np.ndarray:
        good, bad = np.ones(FEATURES), np.ones(FEATURES)
        for i in np.flatnonzero(chosen):
            (good if labels[i] else bad)[rows[i]] += 1
        ratios = np.log((good / good.sum()) / (bad / bad.sum()))
        # N-grams seen in one text only say nothing about others.
        ratios[good + bad < 4] = 0
        return fit_hinge([rows[i] for i in np.flatnonzero(chosen)], labels[chosen], ratios)

    half = np.arange(len(rows)) % 2 == 0
    margins = np.zeros(len(rows))
    for chosen in (half, ~half):
        fitted = weights(chosen)
        for i in np.flatnonzero(~chosen):
            margins[i] = fitted[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1))
    slope, offset = fit_logistic(margins, labels)
    return QualityModel(weights(np.ones(len(rows), bool)).astype(np.float32), slope, offset)


def _feature_lists(block: TextBlock) -> dict[str, pa.Array]:
    features, bounds = text_features(block)
    return {"features": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))}


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    label: str = "quality",
    sample_size: int = LABELLED_TEXTS,
    text: str = "text",
) -> DataFrame:
    """Replace the text column by score, from 0 (bad) to 1 (good).

    documents and labels share a doc_id column. The model learns from at most
    sample_size labelled texts among the label rows that learn_from selects; it is broadcast, with a fixed size. Null and empty
    texts have no n-grams and score what the curve gives for that.
    """
    sample = labelled_sample(documents, labels, label, learn_from, sample_size, text=text)
    model = fit_quality_model(map_text_blocks(sample, _feature_lists, "features array<int>").toPandas())
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_text_blocks(documents, lambda block: {"score": shared.value.scores(block)}, "score double", text)
