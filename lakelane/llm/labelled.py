"""Bounded samples of labelled texts, and calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    learn_from: Column,
    size: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Texts and labels (0 or 1) of at most size labelled rows, classes in their natural shares.

    Rows are drawn by a hash of their key, so the sample does not depend on
    order or partitions. Only keys are drawn first; being bounded, they are
    broadcast, and the texts are never shuffled. Null labels are left out.
    """
    drawn = (
        labels.where(learn_from & F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(size)
        .dropDuplicates()
    )
    return documents.join(F.broadcast(drawn), F.col(key) == F.col("_key")).select(
        F.col("_key").alias("key"), F.col(text).alias("text"), "label"
    )


def fit_logistic(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with smoothed targets.

    Newton's method on the log loss; a small ridge keeps separable data finite.
    """
    positive = int(labels.sum())
    negative = len(labels) - positive
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
