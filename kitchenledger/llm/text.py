"""Texts as flat byte arrays, so that NumPy can scan a batch of documents at once.

Words are runs of bytes other than space and the controls 0x09-0x0D; those never occur
inside a multi-byte UTF-8 character, so words can be found without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.sources.tables import table_path

#: Words for Java's and RE2's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a task scans at once. A longer text is scanned alone; see :class:`RangeHash` for how it stays in memory.
SCAN_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_U64 = np.uint64


class Texts(NamedTuple):
    """Bytes of several texts end to end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words; text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def identified(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def texts_of(column: pa.Array) -> Texts:
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and len(offsets) else np.zeros(0, dtype=np.uint8)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    return Texts(flat[first:last], offsets - first if len(offsets) else np.zeros(1, dtype=np.int64))


def words_of(texts: Texts) -> Words:
    inside = ~_SPACE[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=_U64)


#: Any power below 2^32 of the factor, and of its inverse, is the product of a small and a large step.
_STEP = 1 << 16
_FORTH = _powers(_ODD, _STEP), _powers(pow(_ODD, _STEP, 1 << 64), _STEP)
_BACK = _powers(_INVERSE, _STEP), _powers(pow(_INVERSE, _STEP, 1 << 64), _STEP)


class RangeHash:
    """64-bit hashes of ranges of ``symbols``, in constant time each; equal ranges hash alike.

    Only one running sum is kept for each symbol. It is filled in steps, so that the working
    arrays don't grow with the text.
    """

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        shift = _U64((seed * 2 + 1) * _ODD % (1 << 64))
        of_byte = mix64(np.arange(256, dtype=_U64) + shift) if symbols.dtype == np.uint8 else None
        self._sums = np.zeros(len(symbols) + 1, dtype=_U64)
        for i, begin in enumerate(range(0, len(symbols), _STEP)):
            part = symbols[begin : begin + _STEP]
            values = mix64(part.astype(_U64) + shift) if of_byte is None else of_byte[part]
            values *= _FORTH[0][: len(part)] * _FORTH[1][i]
            values[:1] += self._sums[begin : begin + 1]
            np.cumsum(values, dtype=_U64, out=self._sums[begin + 1 : begin + 1 + len(part)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self._sums[ends] - self._sums[starts]
        sums *= _BACK[0][starts & (_STEP - 1)]
        sums *= _BACK[1][starts >> 16]
        sums += np.asarray(ends - starts).astype(_U64)
        return mix64(sums)


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """The hash of ``length`` symbols from each position on; windows past the end are left out."""
    starts = np.arange(max(0, len(symbols) - length + 1))
    return RangeHash(symbols, seed)(starts, starts + length)


def windows_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` symbols lie in one text."""
    total = int(bounds[-1])
    last = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(total) + length <= last)


def counts_within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of each text's positions are flagged."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them occurred earlier already."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, seen = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    seen[order[1:][same]] = True
    return again, seen


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word, or byte, belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def pieces(batch: pa.RecordBatch, text_at: int = 1, size: int = SCAN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text; a longer text is a part of its own."""
    lengths = np.asarray(pc.binary_length(batch.column(text_at)).fill_null(0), dtype=np.int64)
    begin, total = 0, 0
    for i, n in enumerate(lengths):
        if i > begin and total + n > size:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += n
    if begin < len(lengths):
        yield batch.slice(begin)


def map_texts(
    df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, object]], schema: str, text_at: int = 1
) -> DataFrame:
    """Apply ``fn`` to bounded parts of the rows; it returns the columns of ``schema``."""
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_at):
                out = fn(part)
                yield pa.RecordBatch.from_arrays([pa.array(out[n]) if isinstance(out[n], np.ndarray) else out[n] for n in names], names)

    return df.mapInArrow(run, schema)
