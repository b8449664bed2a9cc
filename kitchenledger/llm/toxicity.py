"""Toxicity by weak supervision.

Many voters look at a text: word lists, each built around one word or word stem, and
patterns of writing. None is reliable alone. A generative label model estimates how
often each voter speaks up in toxic and in clean texts and how strongly voters merely
echo each other, and turns their votes into a probability for every sampled text. A
linear classifier is trained on those probabilities and then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.labelled import fit_logistic, held_out, sigmoid, training_sample
from kitchenledger.llm.text import (
    RangeHash, Texts, counts_within, identified, map_texts, read_documents, texts_of,
)
from kitchenledger.sources.tables import table_path

#: Labelled documents of either class that a fit uses at most.
PER_CLASS = 3000
#: Word lists built at most, and words or stems considered for them.
MAX_LISTS = 150
MAX_TERMS = 4000
#: Documents are predicted toxic from this score on.
CUT = 0.3
FOLDS, TEST_FOLD = 4, 2

_WORDS_AT_ONCE = 1 << 18
#: Lengths in bytes of the word stems; 0 stands for the whole word.
_STEMS = (0, 4, 5, 6, 7, 8)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_PATTERNS = 3


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words and stems of all texts with the text of each, some words at a time."""
    texts: Texts = texts_of(pc.utf8_lower(column.fill_null("").cast(pa.large_string())))
    inside = np.concatenate([[False], _LETTER[texts.data], [False]])
    edge = np.zeros(len(texts.data) + 1, dtype=bool)
    edge[texts.offsets] = True
    all_starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    all_ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashed = RangeHash(texts.data)
    for k in range(0, len(all_starts), _WORDS_AT_ONCE):
        starts, ends = all_starts[k : k + _WORDS_AT_ONCE], all_ends[k : k + _WORDS_AT_ONCE]
        doc = np.searchsorted(texts.offsets, starts, side="right") - 1
        for n in _STEMS:
            fits = np.flatnonzero(ends - starts > n)  # a word is no stem of itself
            stops = starts[fits] + n if n else ends
            yield hashed(starts[fits], stops) ^ np.uint64(n), doc[fits]


def _distinct(terms: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((terms, doc))
    terms, doc = terms[order], doc[order]
    first = np.ones(len(terms), dtype=bool)
    first[1:] = (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])
    return terms[first], doc[first]


def _distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text once, and its text."""
    seen = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)), *(_distinct(*found) for found in _terms(column))]
    return _distinct(np.concatenate([terms for terms, _ in seen]), np.concatenate([doc for _, doc in seen]))


def _patterns(column: pa.Array) -> np.ndarray:
    """Shouting, strings of exclamation marks, and drawn-out letters, each 0 or 1."""
    texts = texts_of(column)
    data, bounds = texts.data, texts.offsets
    size = np.maximum(np.diff(bounds), 1)
    capitals = counts_within((data >= 65) & (data <= 90), bounds) > 0.5 * size
    marks = np.zeros(len(data), dtype=bool)
    marks[:-1] = (data[:-1] == 33) & (data[1:] == 33)
    drawn = np.zeros(len(data), dtype=bool)
    drawn[:-2] = (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & _LETTER[data[:-2]]
    return np.column_stack([capitals, counts_within(marks, bounds) > 0, counts_within(drawn, bounds) > 0]).astype(float)


class Lexicon(NamedTuple):
    """Sorted term hashes and the word list that each belongs to."""

    terms: np.ndarray
    lists: np.ndarray
    size: int

    def hits(self, column: pa.Array) -> np.ndarray:
        """How often each text uses each word list, then its patterns of writing."""
        n = len(column)
        counts = np.zeros(n * self.size)
        likely = np.zeros(1 << 16, dtype=bool)
        likely[self.terms & np.uint64(0xFFFF)] = True
        for terms, doc in _terms(column) if len(self.terms) else ():
            near = np.flatnonzero(likely[terms & np.uint64(0xFFFF)])
            at = np.searchsorted(self.terms, terms[near]).clip(max=len(self.terms) - 1)
            same = self.terms[at] == terms[near]
            np.add.at(counts, doc[near[same]] * self.size + self.lists[at[same]], 1)
        return np.column_stack([counts.reshape(n, self.size), _patterns(column)])


def build_lexicon(terms: np.ndarray, present: np.ndarray, toxic: np.ndarray) -> Lexicon:
    """Group telling terms into word lists.

    ``present`` says which sampled text (row) uses which term (column). Each list
    starts from the term that explains most toxic texts not explained twice yet, and
    takes in the terms used in nearly the same texts.
    """
    toxic = toxic.astype(bool)
    explained, free, lists = np.zeros(len(toxic)), np.ones(len(terms), dtype=bool), []
    clean_cost = present[~toxic].sum(axis=0) * max(1.0, toxic.sum() / max(1, (~toxic).sum())) * 3
    while free.any() and len(lists) < MAX_LISTS:
        gain = np.where(free, present[toxic & (explained < 2)].sum(axis=0) - clean_cost, -np.inf)
        best = int(np.argmax(gain))
        if gain[best] < 2:
            break
        own = present[:, best]
        both = present[own].sum(axis=0)
        like = free & (both >= 0.9 * present.sum(axis=0)) & (both >= 0.9 * own.sum())
        like[best] = True
        lists.append(np.flatnonzero(like))
        free &= ~like
        explained += own
    chosen = np.concatenate(lists) if lists else np.zeros(0, dtype=np.int64)
    number = np.concatenate([np.full(len(x), i) for i, x in enumerate(lists)]) if lists else chosen
    order = np.argsort(terms[chosen])
    return Lexicon(terms[chosen][order], number[order].astype(np.int64), len(lists))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each text is toxic, from 0/1 votes and the known labels.

    Expectation maximisation estimates each voter's rates in toxic and clean texts. A
    voter counts for less the more it correlates with others within a class. The label
    itself takes part as one more voter that is right in 49 of 50 texts.
    """
    p = np.where(labels == 1, 0.98, 0.02)
    for _ in range(rounds):
        rates, echo = [], np.ones(votes.shape[1])
        for weight in (p, 1 - p):
            total = weight.sum() + 2
            rate = (weight @ votes + 1) / total
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            spread = np.sqrt((centred**2).sum(axis=0)) + 1e-3
            together = np.abs((centred.T @ centred) / np.outer(spread, spread))
            np.fill_diagonal(together, 0)
            echo += np.where(together > 0.2, together, 0).sum(axis=0) / 2
            rates.append(rate)
        yes, no = np.log(rates[0] / rates[1]) / echo, np.log((1 - rates[0]) / (1 - rates[1])) / echo
        prior = np.log((p.sum() + 1) / ((1 - p).sum() + 1))
        p = sigmoid(prior + votes @ yes + (1 - votes) @ no + np.where(labels == 1, 3.9, -3.9))
    return p


class Classifier(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        return sigmoid(_inputs(self.lexicon.hits(column)) @ self.weights)


def _inputs(hits: np.ndarray) -> np.ndarray:
    """Whether each word list is used, each pattern, how many lists are used at all, and a constant."""
    lists = hits[:, : hits.shape[1] - _PATTERNS]
    used = (lists > 0).sum(axis=1)
    return np.column_stack([np.minimum(hits, 1), used > 0, np.log1p(lists.sum(axis=1)), np.ones(len(hits))])


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Fit on the sample of labelled texts outside the test fold; ``None`` unless both kinds are there."""
    sample = training_sample(docs, labels, "toxic", FOLDS, TEST_FOLD, PER_CLASS).select("doc_id", "text", "label")

    def tally(part: pa.RecordBatch) -> dict[str, object]:
        terms, doc = _distinct_terms(part.column(1))
        toxic = np.asarray(part.column(2)).astype(np.int64)[doc]
        unique, at = np.unique(terms, return_inverse=True)
        n_toxic = np.bincount(at, weights=toxic, minlength=len(unique)).astype(np.int64)
        all_ = np.bincount(at, minlength=len(unique))
        return {"term": unique.view(np.int64), "n_toxic": n_toxic, "n_clean": (all_ - n_toxic).astype(np.int64)}

    counts = map_texts(sample, tally, "term long, n_toxic long, n_clean long").groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id", FOLDS, TEST_FOLD))
    n = dict(known.groupBy("toxic").count().collect())
    if not n.get(1) or not n.get(0):
        return None
    n_toxic, n_clean = min(n[1], PER_CLASS), min(n[0], PER_CLASS)
    lift = F.log((F.col("n_toxic") + 0.1) / n_toxic / ((F.col("n_clean") + 0.5) / n_clean))
    best = counts.where((F.col("n_toxic") >= 2) & (lift > 1)).orderBy((F.col("n_toxic") * lift).desc(), "term").limit(MAX_TERMS)
    terms = np.sort(np.array([r.term for r in best.collect()], dtype=np.int64).view(np.uint64))

    def spot(part: pa.RecordBatch) -> dict[str, object]:
        (used, doc), n = _distinct_terms(part.column(1)), len(part)
        at = np.searchsorted(terms, used).clip(max=max(0, len(terms) - 1))
        same = terms[at] == used if len(terms) else np.zeros(len(used), dtype=bool)
        pairs = np.unique(doc[same] * max(1, len(terms)) + at[same])
        used = np.split(pairs % max(1, len(terms)), np.searchsorted(pairs, np.arange(1, n) * max(1, len(terms))))
        patterns = list(_patterns(part.column(1)))
        return {"label": part.column(2), "used": pa.array(used, pa.list_(pa.int64())), "patterns": pa.array(patterns, pa.list_(pa.float64()))}

    rows = map_texts(sample, spot, "label int, used array<long>, patterns array<double>").collect()
    if not rows:
        return None
    toxic = np.array([r.label for r in rows])
    present = np.zeros((len(rows), len(terms)), dtype=bool)
    for i, r in enumerate(rows):
        present[i, r.used] = True
    lexicon = build_lexicon(terms, present, toxic)
    position = np.searchsorted(terms, lexicon.terms)
    hits = np.zeros((len(rows), lexicon.size + _PATTERNS))
    for column, number in zip(position, lexicon.lists):
        hits[:, number] += present[:, column]
    hits[:, lexicon.size :] = [r.patterns for r in rows]

    inputs = _inputs(hits)
    posterior = label_model(np.minimum(hits, 1), toxic)
    balance = np.where(toxic == 1, n[1] / n_toxic, n[0] / n_clean)
    return Classifier(lexicon, fit_logistic(inputs, posterior, balance / balance.mean(), l2=0.1))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic, learned from the labels outside the test fold.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are passed over).
    Without both kinds among the labels every text scores 0. NULL and empty texts use no
    word list and score low; repeated rows get a row each.
    """
    docs = identified(docs, id_col, text_col)
    classifier = train_classifier(docs, labels)

    def score(part: pa.RecordBatch) -> dict[str, object]:
        scores = classifier.score(part.column(1)) if classifier else np.zeros(len(part))
        return {"doc_id": part.column(0), "score": scores}

    return map_texts(docs, score, "doc_id long, score double").select(
        "doc_id", held_out("doc_id", FOLDS, TEST_FOLD).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity, learned from the labelled ones."""
    return toxicity_scores(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))
