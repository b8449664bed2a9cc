"""Texts of many megabytes: the same results as in one piece, in memory of a few times their size."""

import tracemalloc
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from kitchenledger.llm import toxicity
from kitchenledger.llm.byte_index import byte_units, remove_repeated_strings
from kitchenledger.llm.compression import compression_rules
from kitchenledger.llm.jaccard import shingle_sets
from kitchenledger.llm.passages import remove_repeated_passages, word_units
from kitchenledger.llm.ranking import quality_features
from kitchenledger.llm.repeats import contexts
from kitchenledger.llm.text import RangeHash, mix64
from tests.llm.corpus import texts


def numbered(letter: str, n: int, seed: int) -> list[str]:
    return [f"{letter}{k}" for k in np.random.default_rng(seed).integers(10**4, 10**6, n).tolist()]


LEXICON = toxicity.Lexicon(np.sort(mix64(np.arange(50, dtype=np.uint64))), np.arange(50), 50)


@pytest.mark.parametrize("dtype", [np.uint8, np.uint64])
def test_ranges_hash_alike_wherever_they_lie(dtype):
    symbols = np.random.default_rng(1).integers(0, 256, 300_000).astype(dtype)
    symbols[200_000:270_000] = symbols[10:70_010]
    symbols[131_000:131_100] = symbols[10:110]
    hashed = RangeHash(symbols)
    starts = np.array([10, 200_000, 10, 131_000, 11])
    got = hashed(starts, starts + np.array([70_000, 70_000, 100, 100, 100])).tolist()
    assert got[0] == got[1] and got[2] == got[3] and len(set(got)) == 3


@pytest.mark.parametrize("units", [byte_units, word_units])
@pytest.mark.parametrize("block", [1, 333, 5000])
def test_anchors_do_not_depend_on_blocks(units, block):
    column = pa.array([t for _, t in texts()] + [None, " ".join(numbered("w", 3000, 2))])
    whole, parts = contexts(*units(column), 50, 20), contexts(*units(column), 50, 20, block)
    assert len(whole) and np.array_equal(whole, parts)


def test_word_lists_are_counted_across_parts(monkeypatch):
    column = pa.array([t for _, t in texts()])
    terms = np.unique(toxicity._distinct_terms(column)[0])[::7]
    lexicon = toxicity.Lexicon(terms, np.arange(len(terms)) % 5, 5)
    whole, distinct = lexicon.hits(column), toxicity._distinct_terms(column)
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    assert whole.sum() > 0 and np.array_equal(lexicon.hits(column), whole)
    assert all(np.array_equal(a, b) for a, b in zip(toxicity._distinct_terms(column), distinct))


@pytest.mark.parametrize("scan", [
    quality_features, shingle_sets, LEXICON.hits, lambda c: contexts(*word_units(c), 50, 20), lambda c: contexts(*byte_units(c), 50, 20),
], ids=["quality", "shingles", "word lists", "word anchors", "byte anchors"])
def test_working_memory_stays_below_25_times_the_text(scan):
    column = pa.array([" ".join(numbered("w", 1_200_000, 3))])
    tracemalloc.start()
    scan(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * len(column[0].as_py())


def test_passages_are_found_anywhere_in_long_texts(spark):
    """A passage of 80 words is planted in the second text, also where its blocks meet."""
    first, second = numbered("w", 700_000, 4), numbered("v", 700_000, 5)
    passage, places = first[650_000:650_080], [0, 75_000, 524_250, 699_920]
    for at in places:
        second[at : at + 80] = passage
    docs = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "doc_id long, text string")

    rest = [w for w in second if w[0] == "v"]
    cut = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert (cut[1].n_removed, cut[2].n_removed) == (0, 320) and cut[2].kept_text == " ".join(rest)

    # Bytes next to the passage repeat too: the space on either side, and last digits that happen to agree.
    before = [commonprefix([" " + words[at - 1][::-1] for words, at in ((first, 650_000), (second, at))]) for at in places[1:]]
    around = len("".join(before)) + len(places[:-1])
    cut = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    assert (cut[1].n_removed, cut[2].n_removed, cut[2].n_spans) == (0, 4 * len(" ".join(passage)) + around, 4)

    rules = {r.doc_id: r for r in compression_rules(docs).collect()}
    assert rules[2].n_words == 700_000 and rules[2].word_chars == sum(map(len, second)) and rules[2].n_repeat_words == 320
