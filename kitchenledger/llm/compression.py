"""Quality rules on how well a text compresses.

Repeated or templated text compresses far better than prose, and encoded or random
text hardly at all. A text is kept while its zstandard ratio, as a whole and in each
fixed chunk, lies in the band for its length: short texts compress little whatever they
say, so the bands widen with length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from kitchenledger.llm.text import (
    RangeHash, counts_within, identified, map_texts, mix64, owners, read_documents, repeated, texts_of, windows_within, words_of,
)

#: From so many bytes on, the ratio of original to compressed size must lie between these two.
BANDS = ((0, 0.0, 2.5), (128, 0.9, 2.8), (256, 1.1, 3.0), (1024, 1.3, 3.3), (4096, 1.5, 3.6), (32768, 1.5, 4.0))
CHUNK_BYTES = 4096
LEVEL = 3

#: A text with fewer words, or with a larger share of words in repeated three-word windows, fails before its ratios count.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, worst_chunk_ratio double"
)


def in_band(n_bytes: int, ratio: float, bands: tuple = BANDS) -> bool:
    low, high = next((low, high) for least, low, high in reversed(bands) if n_bytes >= least)
    return low <= ratio <= high


def ratios(text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES) -> tuple[float, list[float]]:
    """The ratio of the whole text, and of each chunk of a text longer than one.

    The last chunk is the text's last ``chunk_bytes``, so it may overlap the one before.
    """
    whole = len(text) / len(compressor.compress(text))
    last = len(text) - chunk_bytes
    chunks = [text[i : i + chunk_bytes] for i in [*range(0, last, chunk_bytes), last]] if last > 0 else []
    return whole, [len(c) / len(compressor.compress(c)) for c in chunks]


def compression_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Per document its word and line statistics, its ratios, and whether it is kept.

    ``worst_chunk_ratio`` is the chunk ratio farthest from 2, NULL for a text no longer than a chunk.
    A NULL or empty text has no words and fails. Repeated rows each get their own row.
    Nothing is shuffled.
    """

    def measure(part: pa.RecordBatch) -> dict[str, object]:
        texts = texts_of(part.column(1))
        words, data, offsets = words_of(texts), texts.data, texts.offsets
        n_words, hashed = np.diff(words.bounds), RangeHash(data)

        breaks = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([breaks + 1, offsets[:-1]]))
        line_starts = line_starts[line_starts < len(data)]
        line_doc = np.searchsorted(offsets, line_starts, side="right") - 1
        line_ends = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
        line_ends = np.minimum(line_ends, offsets[line_doc + 1])
        has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
        line_starts, line_ends, line_doc = line_starts[has_word], line_ends[has_word], line_doc[has_word]
        _, dup_line = repeated(mix64(line_doc.astype(np.uint64)) ^ hashed(line_starts, line_ends))

        at = windows_within(words.bounds, 3)
        triples = RangeHash(hashed(words.starts, words.ends))(at, at + 3)
        again, _ = repeated(mix64(owners(words.bounds)[at].astype(np.uint64)) ^ triples)
        covered = np.zeros(len(words.starts), dtype=bool)
        for shift in range(3):
            covered[at[again] + shift] = True
        n_repeat = counts_within(covered, words.bounds)

        base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
        compressor, whole, worst, kept = zstandard.ZstdCompressor(level=LEVEL), [], [], []
        for i, failed in enumerate(base_failed):
            raw = data[offsets[i] : offsets[i + 1]].tobytes()
            ratio, chunks = ratios(raw, compressor, chunk_bytes)
            whole.append(ratio)
            worst.append(max(chunks, key=lambda r: abs(r - 2), default=None))
            kept.append(not failed and in_band(len(raw), ratio, bands) and all(in_band(chunk_bytes, r, bands) for r in chunks))

        in_word = np.zeros(len(data) + 1, dtype=np.int8)
        in_word[words.starts] += 1
        in_word[words.ends] -= 1
        first_byte = (data & 0xC0) != 0x80
        return {
            "doc_id": part.column(0),
            "n_words": n_words.astype(np.int64),
            "word_chars": counts_within((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & first_byte, offsets),
            "n_symbols": counts_within(_SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(line_doc[dup_line], minlength=len(n_words)).astype(np.int64),
            "n_repeat_words": n_repeat,
            "base_failed": base_failed,
            "kept": np.array(kept, dtype=bool),
            "ratio": np.array(whole, dtype=float),
            "worst_chunk_ratio": pa.array(worst, pa.float64()),
        }

    return map_texts(identified(docs, id_col, text_col), measure, _SCHEMA)


def compression_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep or reject every document by its compression bands."""
    return compression_rules(read_documents(spark, root))
