"""Embedding vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kitchenledger.sources.tables import table_path


def read_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "embeddings"))


def finite_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector (of ``size`` components) without NULL, NaN and infinity, and those vectors.

    Without ``size``, shorter vectors count as ending in zeros.
    """
    lengths = np.asarray(pc.list_value_length(column).fill_null(-1), dtype=np.int64)
    rows = np.flatnonzero(lengths >= 0 if size is None else lengths == size)
    lengths = lengths[rows]
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), size if size is not None else int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    finite = np.isfinite(out).all(axis=1)
    return rows[finite], out[finite]


def whole_numbers(vectors: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; beyond ``limit`` exact results no longer fit 64 bits."""
    out = np.floor(vectors * scale)
    if np.abs(out).max(initial=0) >= limit:
        raise ValueError(f"components must stay below {limit / scale:g} for exact results")
    return out.astype(np.int64)
