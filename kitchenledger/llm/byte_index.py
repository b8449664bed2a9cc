"""Removing byte strings that an earlier document has too.

Candidates come from :mod:`kitchenledger.llm.repeats`, a shard of stretches at a time.
Each shard is indexed by its Burrows-Wheeler transform, stored as runs: in repetitive
text, equal bytes stand next to each other there, so runs are few. For each run the index
keeps its byte, its first row and where that row leads one byte back; within a run the
rows lead on in order. For the matching statistics it keeps the rows at which a new
string of the full length begins and the smallest document that has this string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.repeats import keyed, original_id, repeated_spans, spans_of, with_spans
from kitchenledger.llm.text import map_texts, read_documents, texts_of

#: Bytes of a repeated string, and of the anchors by which such strings are found.
STRING_BYTES = 50
ANCHOR_BYTES = 20


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's place among the distinct ones."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(0, keys[order[1:]] != keys[order[:-1]]))
    return order, ranks


class RunIndex:
    """A run-compressed Burrows-Wheeler index of several byte strings, each owned by a document."""

    def __init__(self, strings: list[np.ndarray], ids: np.ndarray, length: int):
        sizes = np.array([len(s) for s in strings])
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, dtype=np.int64)  # each string ends in a 0
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        text[inside] = np.concatenate(strings).astype(np.int64) + 1
        owner = np.repeat(ids, sizes + 1)

        # Sort all suffixes by their first 7, 14, 28, ... symbols until no two are alike.
        size, keys = min(7, length), np.zeros(len(text), dtype=np.int64)
        for k in range(size):
            keys <<= 9
            keys[: len(text) - k] += text[k:]
        (order, rank), part = _ranks(keys), None
        while True:
            if size * 2 > length and part is None:
                part, part_size = rank, size
            if part is not None and rank[order[-1]] == len(text) - 1:
                break
            following = np.zeros(len(text), dtype=np.int64)
            following[: max(0, len(text) - size)] = rank[size:] + 1
            order, rank = _ranks(rank * (len(text) + 1) + following)
            size *= 2
        self.end_rows = rank[ends]

        before = text[order - 1]
        self.run_rows = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        leads = np.empty(len(text), dtype=np.int64)
        leads[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(len(text))
        self.run_leads = leads[self.run_rows]

        tail = np.minimum(order + length - part_size, len(text) - 1)
        new = (part[order[1:]] != part[order[:-1]]) | (part[tail[1:]] != part[tail[:-1]])
        self.string_rows = np.flatnonzero(np.append(True, new))
        self.string_owner = np.minimum.reduceat(owner[order], self.string_rows)
        self.sizes, self.ids, self.length = sizes, ids, length

    def back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one byte earlier."""
        run = np.searchsorted(self.run_rows, rows, side="right") - 1
        return self.run_leads[run] + rows - self.run_rows[run]

    def earlier(self) -> list[np.ndarray]:
        """For each string a flag for each position: do ``length`` bytes from there occur in a smaller document?

        All strings are streamed at once, from their ends to their beginnings.
        """
        flags = [np.zeros(max(0, s - self.length + 1), dtype=bool) for s in self.sizes]
        flat = np.concatenate(flags) if flags else np.zeros(0, dtype=bool)
        begin = np.cumsum([0, *map(len, flags)])
        active, rows = np.arange(len(self.sizes)), self.end_rows
        for read in range(1, int(self.sizes.max(initial=0)) + 1):
            going = self.sizes[active] >= read
            active, rows = active[going], self.back(rows[going])
            if read >= self.length:
                string = np.searchsorted(self.string_rows, rows, side="right") - 1
                flat[begin[active] + self.sizes[active] - read] = self.string_owner[string] < self.ids[active]
        return np.split(flat, begin[1:-1])


def match_bytes(anchors: np.ndarray, ids: np.ndarray, held: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Which strings of each stretch occur in a smaller document's, by an index of the whole shard."""
    return RunIndex(held, ids, length).earlier()


def byte_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_of(column)
    return texts.data, texts.offsets


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """Per document its UTF-8 bytes, those removed, in how many runs, and a digest of the rest.

    A byte goes if any ``length`` consecutive bytes that cover it also occur in a document
    with a smaller id; this is judged on the texts as they are. A NULL text is empty. Rows
    that share an id do not count as smaller than each other. ``kept`` holds the remaining
    bytes, which may begin or end within a character.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_spans(rows, byte_units, match_bytes, length, min(ANCHOR_BYTES, length))

    def cut(part: pa.RecordBatch) -> dict[str, object]:
        texts = texts_of(part.column(1))
        raw, removed, runs, kept = texts.data.tobytes(), [], [], []
        for i, j, packed in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), part.column(2).to_pylist()):
            own = spans_of(packed).tolist()
            at, pieces = i, []
            for start, end in own:
                pieces.append(raw[at : i + start])
                at = i + end
            kept.append(b"".join([*pieces, raw[at:j]]))
            removed.append(j - i - len(kept[-1]))
            runs.append(len(own))
        return {
            "doc_id": part.column(0), "n_bytes": np.diff(texts.offsets), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
        }

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_texts(with_spans(rows, spans), cut, schema).select(original_id(), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses as repeated byte strings, with a digest of what stays."""
    cut = remove_repeated_strings(read_documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
