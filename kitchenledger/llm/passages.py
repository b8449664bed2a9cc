"""Removing passages that an earlier document has too, word by word.

Candidates come from :mod:`kitchenledger.llm.repeats`: reference shards that hold, by
anchor, the stretches of text that may be repeated. A shard's suffix automaton takes in
the stretches document by document. Each document is first streamed through it for its
matching statistics, the length of the longest match that ends at each word, and every
match of the full length marks a passage that a smaller document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.repeats import keyed, original_id, repeated_spans, spans_of, with_spans
from kitchenledger.llm.text import RangeHash, Texts, Words, counts_within, map_texts, pieces, read_documents, texts_of, words_of
from kitchenledger.operators.sizing import broadcast_if_small

#: Words of a passage, and of the anchors by which passages are found.
PASSAGE_WORDS = 50
ANCHOR_WORDS = 20


class SuffixAutomaton:
    """All substrings of the sequences added so far, in a number of states linear in their length."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        """Take in one more sequence; no match runs from one sequence into another."""
        nxt, link, length, last = self.next, self.link, self.length, 0
        for symbol in sequence:
            known = nxt[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is None:
                state = len(nxt)
                nxt.append({})
                link.append(0)
                length.append(length[last] + 1)
                p = last
                while p >= 0 and symbol not in nxt[p]:
                    nxt[p][symbol] = state
                    p = link[p]
                last = state
                if p < 0:
                    continue
                target = nxt[p][symbol]
                if length[target] == length[p] + 1:
                    link[state] = target
                    continue
                link[state] = self._split(p, symbol, target)
            else:
                last = self._split(last, symbol, known)

    def _split(self, p: int, symbol: int, target: int) -> int:
        """Part the shorter strings of ``target`` from the longer ones."""
        nxt, link, length = self.next, self.link, self.length
        copy = len(nxt)
        nxt.append(dict(nxt[target]))
        link.append(link[target])
        length.append(length[p] + 1)
        link[target] = copy
        while p >= 0 and nxt[p].get(symbol) == target:
            nxt[p][symbol] = copy
            p = link[p]
        return copy

    def matches(self, sequence: list[int]) -> list[int]:
        """The length of the longest known string that ends at each position."""
        nxt, link, length, state, size, out = self.next, self.link, self.length, 0, 0, []
        for symbol in sequence:
            while state and symbol not in nxt[state]:
                state = link[state]
                size = length[state]
            if symbol in nxt[state]:
                state, size = nxt[state][symbol], size + 1
            out.append(size)
        return out


def match_words(anchors: np.ndarray, ids: np.ndarray, held: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Which strings of each stretch occur in a smaller document's; rows are sorted by anchor and id."""
    flags: list[np.ndarray] = []
    waiting: list[list[int]] = []
    automaton = SuffixAutomaton()
    for i, words in enumerate(held):
        if i and anchors[i] != anchors[i - 1]:
            automaton, waiting = SuffixAutomaton(), []
        elif i and ids[i] != ids[i - 1]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        sequence = words.tolist()
        flags.append(np.array(automaton.matches(sequence)[length - 1 :]) >= length)
        waiting.append(sequence)
    return flags


def word_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_of(column)
    words = words_of(texts)
    return RangeHash(texts.data)(words.starts, words.ends), words.bounds


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and the ``kept_text``, its other words joined by single spaces.

    A word goes if any ``length`` consecutive words that cover it also occur in a
    document with a smaller id; this is judged on the texts as they are. NULL texts have
    no words. Rows that share an id do not count as smaller than each other.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_spans(rows, word_units, match_words, length, min(ANCHOR_WORDS, length))

    def cut(part: pa.RecordBatch) -> dict[str, object]:
        texts = texts_of(part.column(1))
        words = words_of(texts)
        keep = _kept_words(words.bounds, part.column(2))
        return {
            "doc_id": part.column(0), "n_words": np.diff(words.bounds).astype(np.int64),
            "n_removed": counts_within(~keep, words.bounds), "kept_text": _joined(texts, words, keep),
        }

    cut_rows = map_texts(with_spans(rows, spans), cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return cut_rows.select(original_id(), "n_words", "n_removed", "kept_text")


def _joined(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    own = np.flatnonzero(keep)
    doc = np.searchsorted(words.bounds, own, side="right") - 1
    # All but a text's last word take one byte of the white space after them along.
    more = np.append(doc[1:] == doc[:-1], False)[: len(own)]
    data, edges = texts.data.copy(), np.zeros(len(texts.data) + 1, dtype=np.int8)
    data[words.ends[own[more]]] = 0x20
    edges[words.starts[own]] += 1
    edges[words.ends[own] + more] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(counts_within(taken, texts.offsets)))
    joined = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken]))
    return joined.cast(pa.string())


def _kept_words(bounds: np.ndarray, spans: pa.Array) -> np.ndarray:
    keep = np.ones(int(bounds[-1]), dtype=bool)
    for begin, packed in zip(bounds[:-1], spans.to_pylist()):
        for start, end in spans_of(packed).tolist():
            keep[begin + start : begin + end] = False
    return keep


def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in their spans; each of these takes the white space after it along."""
    parts = pieces(pa.record_batch([texts, spans], ["text", "spans"]), text_at=0)
    return pa.chunked_array([_cut_piece(*part.columns) for part in parts], pa.string()).combine_chunks()


def _cut_piece(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat = texts_of(texts)
    words = words_of(flat)
    keep, raw, out = _kept_words(words.bounds, spans), flat.data.tobytes(), []
    for k, (i, j) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        start, end = int(flat.offsets[k]), int(flat.offsets[k + 1])
        if keep[i:j].all():
            out.append(texts[k].as_py())
            continue
        starts, kept = np.append(words.starts[i:j], end), [raw[start : words.starts[i]]]
        kept += [raw[starts[w] : starts[w + 1]] for w in np.flatnonzero(keep[i:j])]
        out.append(b"".join(kept).decode())
    return pa.array(out, pa.string())


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The documents, all columns kept, with repeated passages cut from ``text``; the rest keeps its layout."""
    rows = keyed(docs, "doc_id", "text")
    spans = repeated_spans(rows, word_units, match_words, length, min(ANCHOR_WORDS, length))
    known = spans.select(original_id(), F.col("tie").alias("__tie"), F.col("spans").alias("__spans"))
    same = docs["doc_id"].eqNullSafe(known["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == known["__tie"])
    joined = docs.join(broadcast_if_small(known), same, "left").drop(known["doc_id"])
    cut = F.arrow_udf(cut_passages, "string")
    affected = F.when(F.col("__spans").isNotNull(), F.col("text"))
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut(affected, "__spans"))).select(docs.columns)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses as repeated passages, with a digest of what stays."""
    cut = remove_repeated_passages(read_documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
