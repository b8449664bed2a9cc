"""Labelled rows to learn from, samples of bounded size, and logistic fits on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls into the fold that is kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def training_labels(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of all labelled rows outside the fold; repeated ones count once."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", folds, fold))
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, per_class: int
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_class`` rows of either class outside the fold.

    Rows are taken in the order of a hash of their id, so reruns agree. Rows without a
    label are passed over, and repeated ones count once.
    """
    known = training_labels(labels, label, folds, fold)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    taken = [known.where(F.col("label") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    return docs.join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, l2: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss of ``x @ w`` against targets from 0 to 1, by Newton's method."""
    w = np.zeros(x.shape[1])
    weight = np.ones(len(x)) if weight is None else weight
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + l2 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
