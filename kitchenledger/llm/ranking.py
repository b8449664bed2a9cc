"""Text quality by pairwise ranking.

A Bradley-Terry model learns one score for each document from preferences: the chance
that a good document beats a bad one is the logistic function of their scores'
difference, so the weights minimise the logistic loss on differences of features. The
cut between good and bad is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.labelled import held_out, sigmoid, training_labels
from kitchenledger.llm.text import (
    RangeHash, counts_within, identified, map_texts, mix64, owners, read_documents, repeated, texts_of, windows_within, words_of,
)
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.sources.tables import table_path

#: When preferences are weighed, scores are told apart in steps of this width.
STEP_WIDTH = 0.25
STEPS = 400
#: Strength of the penalty on large weights; rounds of a fit at most, and the change of a weight that ends it.
L2 = 1 / 2000
ROUNDS, TOLERANCE = 15, 0.01
#: Documents are predicted good from this score on; the learned cut is mapped to it.
CUT = 0.3
FOLDS, TEST_FOLD = 5, 0


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, dtype=np.uint8))


_KINDS = [
    _bytes(bytes(range(65, 91))),
    _bytes(bytes(range(48, 58))),
    _bytes(b"!?"),
    _bytes(b"#*$%&<>~^=+\\@_"),
    _bytes(b"|"),
    _bytes(b".,;:"),
    _bytes(b"()[]{}/\"'-`"),
]


def quality_features(column: pa.Array) -> np.ndarray:
    """One row of shares per text: kinds of characters, repetition, word lengths, size."""
    texts = texts_of(column)
    words, n_bytes = words_of(texts), np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    shares = [np.sqrt(counts_within(kind[texts.data], texts.offsets) / n_bytes) for kind in _KINDS]

    hashes, doc = RangeHash(texts.data)(words.starts, words.ends), owners(words.bounds)
    pairs = windows_within(words.bounds, 2)
    same = np.zeros(len(hashes), dtype=bool)
    same[pairs] = hashes[pairs] == hashes[pairs + 1]
    at = windows_within(words.bounds, 3)
    again, _ = repeated(mix64(doc[at].astype(np.uint64)) ^ RangeHash(hashes)(at, at + 3))
    triple = np.zeros(len(hashes), dtype=bool)
    triple[at[again]] = True
    last = texts.data[words.ends - 1]
    ends_odd = ~_bytes(b".,;:!?)\"'")[last] & (last < 128) & ~_bytes(bytes([*range(48, 58), *range(65, 91), *range(97, 123)]))[last]
    lengths = words.ends - words.starts
    shares += [np.sqrt(counts_within(flag, words.bounds) / n_words) for flag in (same, triple, ends_odd, lengths == 1, lengths > 20)]
    mean_length = (np.diff(texts.offsets) / n_words).clip(0, 40) / 10
    return np.column_stack([*shares, mean_length, np.log1p(np.diff(words.bounds)) / 10])


class Ranking(NamedTuple):
    """Centre, scale and weights of the features, and the score at which good documents begin."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; the learned cut comes to :data:`CUT`."""
        return sigmoid(self.raw(features) - self.cut + np.log(CUT / (1 - CUT)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _sums(rows: DataFrame, ranking: Ranking) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
    """For bad, then for good documents, per step of the score: their number, and the sums of
    their features and of the features' products."""
    size = len(ranking.weights)
    one, other = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * STEPS, 1 + size + len(one)))
        for batch in batches:
            features = _matrix(batch.column(1))
            step = np.floor(ranking.raw(features) / STEP_WIDTH + STEPS / 2).clip(0, STEPS - 1).astype(np.int64)
            key = np.asarray(batch.column(0)).astype(np.int64) * STEPS + step
            x = (features - ranking.centre) / ranking.scale
            order = np.argsort(key, kind="stable")
            keys, first = np.unique(key[order], return_index=True)
            if len(keys):
                total[keys] += np.add.reduceat(np.column_stack([np.ones(len(x)), x, x[:, one] * x[:, other]])[order], first)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["step", "sums"])

    def merge(part: pa.Table) -> pa.Table:
        parts = np.sort(_matrix(part.column("sums").combine_chunks()), axis=0)  # the same sum in whatever order parts arrive
        return pa.table({"step": part.column("step")[:1], "sums": pa.array([parts.sum(axis=0)], pa.list_(pa.float64()))})

    schema = "step long, sums array<double>"
    found = rows.select("label", "features").mapInArrow(add, schema).groupBy("step").applyInArrow(merge, schema).collect()
    found.sort()
    out = []
    for label in (0, 1):
        sums = np.array([r.sums for r in found if r.step // STEPS == label]).reshape(-1, 1 + size + len(one))
        products = np.zeros((len(sums), size, size))
        products[:, one, other] = products[:, other, one] = sums[:, 1 + size :]
        out.append((sums[:, 0], sums[:, 1 : 1 + size], products))
    return tuple(out)


def _newton_step(weights: np.ndarray, bad: tuple[np.ndarray, ...], good: tuple[np.ndarray, ...]) -> np.ndarray:
    """How far Newton's method moves the weights, over all pairs of a good and a bad document."""
    (n_bad, x_bad, xx_bad), (n_good, x_good, xx_good) = bad, good
    wrong = sigmoid((x_bad @ weights / n_bad)[None, :] - (x_good @ weights / n_good)[:, None])
    bend, pairs = wrong * (1 - wrong), n_bad.sum() * n_good.sum()
    slope = ((n_good @ wrong) @ x_bad - (wrong @ n_bad) @ x_good) / pairs + L2 * weights
    both = x_good.T @ bend @ x_bad
    curve = np.tensordot(bend @ n_bad, xx_good, 1) + np.tensordot(n_good @ bend, xx_bad, 1) - both - both.T
    return -np.linalg.solve(curve / pairs + L2 * np.eye(len(weights)), slope)


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learn from every pair of a good and a bad document in ``rows`` (``label`` 1 or 0, ``features``).

    A pair counts by the difference of two scores only, so per step of the score it is enough
    to know how many documents of either class there are and what their features add up to.
    Each round of Newton's method takes these sums over all rows. The cut is the score above
    which as many documents lie as are good.
    """
    size = quality_features(pa.array([""])).shape[1]
    start = Ranking(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    bad, good = _sums(rows, start)
    n_bad, n_good = bad[0].sum(), good[0].sum()
    if not n_bad or not n_good:
        return start._replace(cut=5.0 if n_bad else 0.0)
    centre, squares = ((bad[i].sum(axis=0) + good[i].sum(axis=0)) / (n_bad + n_good) for i in (1, 2))
    scale = np.sqrt(np.maximum(np.diag(squares) - centre**2, 0)) + 1e-3
    ranking = Ranking(centre, scale, np.zeros(size), 0.0)
    for _ in range(ROUNDS):
        step = _newton_step(ranking.weights, *_sums(rows, ranking))
        largest = np.abs(step).max()
        ranking = ranking._replace(weights=ranking.weights + step * min(1.0, 5.0 / max(largest, 1e-12)))
        if largest < TOLERANCE:
            break

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.round(ranking.raw(_matrix(batch.column(0))) * 1000).astype(np.int64))], ["at"])

    places = np.array(sorted(tuple(r) for r in rows.select("features").mapInArrow(place, "at long").groupBy("at").count().collect()))
    below = np.cumsum(places[:, 1])
    # Between the last document below the cut and the first above it.
    cut = [places[np.searchsorted(below, round(n_bad), side), 0] for side in ("left", "right")]
    return ranking._replace(cut=float(np.mean(cut)) / 1000)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A quality score for every whole text, learned from all labels outside the test fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are passed
    over). With labels of one class only, or none, all documents score alike. NULL and
    empty texts are scored by their features, all zero; repeated rows get a row each.
    Texts are read once: their features are kept for learning and scoring.
    """

    def measure(part: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": part.column(0), "features": pa.array(list(quality_features(part.column(1))), pa.list_(pa.float64()))}

    measured = map_texts(identified(docs, id_col, text_col), measure, "doc_id long, features array<double>")
    known = broadcast_if_small(training_labels(labels, "quality", FOLDS, TEST_FOLD), bound_by=labels)
    measured = measured.join(known, "doc_id", "left").select("doc_id", "label", "features").checkpoint()
    ranking = fit_ranking(measured.where("label IS NOT NULL"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = ranking.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = measured.select("doc_id", "features").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out("doc_id", FOLDS, TEST_FOLD).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones."""
    return quality_scores(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))
