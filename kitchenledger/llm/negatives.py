"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole-number vectors. Matrices are multiplied modulo
several primes in 32-bit floating point, where every partial sum stays below 2^24 and so is
exact, and the signed score is put together from its residues. Anchors meet all other
rows in blocks of bounded size; each pair of blocks hands on only its few best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.llm.vectors import finite_vectors, whole_numbers
from kitchenledger.session import checkpoint_root

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Every row whose id is divisible by this is an anchor.
ANCHOR_EVERY = 50
#: Positives of an anchor, and negatives of each positive.
POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50% to 95% of the positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95

#: Rows and anchors in a block, and the anchors multiplied at once.
BLOCK_ROWS = 1 << 15
BLOCK_ANCHORS = 1 << 12
_CHUNK = 64

#: Whole numbers up to this are exact in 32-bit floating point.
_EXACT = 1 << 24
_NONE = np.iinfo(np.int64).min


def residue_primes(components: int, bound: int) -> list[int]:
    """Primes by whose residues scores of up to ``bound`` can be told apart, largest first.

    Residues lie around 0, at most half a prime away from it, so the products of all
    components sum up to less than 2^24.
    """
    most = 2 * int((_EXACT / max(components, 1)) ** 0.5) + 1
    primes, product = [], 1
    for p in range(most, 2, -1):
        if product > 2 * bound:
            break
        if p % 2 and all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            primes.append(p)
            product *= p
    if product <= 2 * bound or product >= 1 << 62:
        raise ValueError("scores of these vectors do not fit 64 bits")
    return primes


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    return ((values + prime // 2) % prime - prime // 2).astype(np.float32)


class Scores:
    """Exact inner products with the rows of a matrix, through residues."""

    def __init__(self, rows: np.ndarray, longest: float):
        """``longest`` is the greatest length of any vector that will be multiplied with them."""
        norm = float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        self.primes = residue_primes(rows.shape[1], int(norm * longest * 1.001) + 1)
        self.rows = [np.ascontiguousarray(_residues(rows, p).T) for p in self.primes]

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        out, product = np.zeros((len(anchors), self.rows[0].shape[1]), dtype=np.int64), 1
        for prime, rows in zip(self.primes, self.rows):
            residue = (_residues(anchors, prime) @ rows).astype(np.int64)
            # The multiple of the primes so far that also gives the right rest for this one.
            out += product * ((residue - out) * pow(product, -1, prime) % prime)
            product *= prime
        return np.where(out > product // 2, out - product, out)


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best, second best, ... column of each row that has one, leftmost first among equals; uses ``scores`` up."""
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(axis=1)
        row = np.arange(len(scores))
        score = scores[row, column]
        found = score != _NONE
        yield row[found], column[found], score[found]
        scores[row, column] = _NONE


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    held = [np.frombuffer(x, dtype=np.int64) for x in column.to_pylist()]
    out = np.zeros((len(held), max(map(len, held), default=0)), dtype=np.int64)
    for row, own in zip(out, held):
        row[: len(own)] = own
    return out


#: From the scores of some anchors with the rows of a block, the anchors and the rows, to columns of results.
Finder = Callable[[np.ndarray, pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]


def _meet(anchors: DataFrame, rows: DataFrame, find: Finder, schema: str) -> DataFrame:
    """Let every anchor meet every row, a block of either at a time and each in order of id."""
    blocks = [max(1, -(-side.count() // size)) for side, size in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS))]
    own = [F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int") for n in blocks]
    each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    names = [part.split()[0] for part in schema.split(", ")]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.sort_by("vec_id"), right.sort_by("vec_id")
        results: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] for _ in names]
        if len(left) and len(right):
            a, b = _matrix(left.column("vector")), _matrix(right.column("vector"))
            size = max(a.shape[1], b.shape[1])
            a, b = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (a, b))
            scores = Scores(b, float(np.sqrt((a.astype(np.float64) ** 2).sum(axis=1).max())))
            for i in range(0, len(a), _CHUNK):
                for columns in find(scores(a[i : i + _CHUNK]), left.slice(i, _CHUNK), right):
                    for result, column in zip(results, columns):
                        result.append(column)
        return pa.table({n: np.concatenate(x) for n, x in zip(names, results)})

    # Both sides come from the same rows, so one of them gets new columns.
    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), own[0].alias("anchor_block"), each[1].alias("row_block"))
    right = rows.select("*", own[1].alias("row_block"), each[0].alias("anchor_block"))
    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def _labels(table: pa.Table) -> np.ndarray:
    return table.column("label").to_numpy()


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("vec_id").to_numpy()


def _positives(rows: DataFrame, anchor: Column, count: int) -> DataFrame:
    """Each anchor's best rows of its own label."""

    def find(scores: np.ndarray, left: pa.Table, right: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        other = (_labels(left)[:, None] != _labels(right)[None, :]) | (_ids(left)[:, None] == _ids(right)[None, :])
        scores[other] = _NONE
        for row, column, score in _best(scores, count):
            yield _ids(left)[row], _ids(right)[column], score

    met = _meet(rows.where(anchor), rows, find, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)


def hard_negatives(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` hard negatives.

    A negative has another label and scores from 50% to 95% of the positive; the highest come first,
    and among equals the smaller id. Scores are inner products of the vectors in whole
    numbers. A positive without such rows has none.

    Rows without an id, label or vector, or with a NULL, NaN or infinite component, take no
    part. A vector shorter than others counts as ending in zeros. Rows with the anchor's own
    id are not its positives, and repeated rows of an anchor are one anchor. An empty table gives an
    empty result.
    """
    checkpoint_root(vectors.sparkSession)
    named = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector_col, F.col(label_col).cast("long").alias("label"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, values = finite_vectors(batch.column(1))
            packed = pa.array([x.tobytes() for x in whole_numbers(values, SCALE, 1 << 31)], pa.binary())
            ids, labels = (batch.column(i).take(pa.array(held)) for i in (0, 2))
            yield pa.RecordBatch.from_arrays([ids, labels, packed], ["vec_id", "label", "vector"])

    rows = named.dropna(subset=["vec_id", "label"]).mapInArrow(scale, "vec_id long, label long, vector binary").checkpoint()
    anchor = F.col("vec_id") % anchor_every == 0
    found = _positives(rows, anchor, positives).checkpoint()

    def find(scores: np.ndarray, left: pa.Table, right: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        scores[_labels(left)[:, None] == _labels(right)[None, :]] = _NONE
        held = left.column("positives").to_pylist()
        for k in range(max(map(len, held), default=0)):
            own = np.array([i for i, x in enumerate(held) if len(x) > k])
            ids, known = (np.array([held[i][k][name] for i in own]) for name in ("positive_id", "positive_score"))
            low, high = -(-LOW_PERCENT * known // 100), HIGH_PERCENT * known // 100
            inside = (scores[own] >= low[:, None]) & (scores[own] <= high[:, None])
            for row, column, score in _best(np.where(inside, scores[own], _NONE), negatives):
                yield _ids(left)[own[row]], ids[row], _ids(right)[column], known[row], score

    chosen = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = rows.where(anchor).dropDuplicates(["vec_id"]).join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    met = _meet(anchors, rows, find, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
