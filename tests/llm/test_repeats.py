"""Repeated passages, repeated byte strings and similar documents against brute force."""

import hashlib
import random

import numpy as np
import pytest

from kitchenledger.llm import components, jaccard, repeats
from kitchenledger.llm.byte_index import byte_units, match_bytes, remove_repeated_strings
from kitchenledger.llm.components import connected_components
from kitchenledger.llm.jaccard import similar_documents
from kitchenledger.llm.passages import SuffixAutomaton, match_words, remove_repeated_passages, without_repeated_passages, word_units
from kitchenledger.llm.repeats import keyed, repeated_spans, spans_of
from tests.llm.corpus import documents, sentence, texts, words

LAST = (1 << 63) - 1


def covered(rows, length):
    """For each row the flags of its units that a smaller id's string of this length covers."""
    least = {}
    for i, units in rows:
        for k in range(len(units) - length + 1):
            key = tuple(units[k : k + length])
            least[key] = min(least.get(key, LAST), LAST if i is None else i)
    out = []
    for i, units in rows:
        flags = [False] * len(units)
        for k in range(len(units) - length + 1):
            if least[tuple(units[k : k + length])] < (LAST if i is None else i):
                flags[k : k + length] = [True] * length
        out.append(flags)
    return out


@pytest.mark.parametrize("length", [50, 12])
def test_passages_match_brute_force(spark, length):
    rows = [(i, words(t)) for i, t in texts()]
    expected = [(i, len(u), sum(f), " ".join(w for w, x in zip(u, f) if not x)) for (i, u), f in zip(rows, covered(rows, length))]
    got = [tuple(r) for r in remove_repeated_passages(documents(spark), length=length).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_byte_strings_match_brute_force(spark):
    rows = [(i, (t or "").encode()) for i, t in texts() if len(t or "") < 10_000]
    expected = []
    for (i, u), flags in zip(rows, covered(rows, 50)):
        runs = sum(x and (k == 0 or not flags[k - 1]) for k, x in enumerate(flags))
        expected.append((i, len(u), sum(flags), runs, hashlib.sha256(bytes(b for b, x in zip(u, flags) if not x)).hexdigest()))
    out = remove_repeated_strings(documents(spark, [r for r in texts() if len(r[1] or "") < 10_000])).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in out]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("units,matcher", [(word_units, match_words), (byte_units, match_bytes)])
def test_crowded_anchors_are_divided(spark, monkeypatch, units, matcher):
    """Groups of more than three contexts are cut up; a third of all documents share a line, with other text around it."""
    monkeypatch.setattr(repeats, "MAX_STRETCHES", 3)
    rng = random.Random(12)
    lines = [" ".join(rng.choice("ab") for _ in range(n)) for n in (25, 27, 52, 60)]
    rows = [(i, "\n".join([sentence(rng, rng.randint(0, 9)), rng.choice(lines) if i % 3 else lines[0], sentence(rng, rng.randint(0, 9))])) for i in range(200)]
    rows += [(i, t) for i, t in texts() if i is not None and len(t or "") < 10_000]
    found = repeated_spans(keyed(documents(spark, rows), "doc_id", "text"), units, matcher, 50, 20).collect()
    split = words if units is word_units else str.encode
    expected = {}
    for (i, t), flags in zip(rows, covered([(i, split(t or "")) for i, t in rows], 50)):
        if any(flags):
            expected[(i, t)] = [k for k, x in enumerate(flags) if x]
    got = [(r.doc_id, [k for a, b in spans_of(r.spans).tolist() for k in range(a, b)]) for r in found]
    assert sorted(got) == sorted((i, flags) for (i, _), flags in expected.items())


@pytest.mark.parametrize("units,matcher,length", [(word_units, match_words, 50), (byte_units, match_bytes, 50)])
def test_matcher_is_spared_what_very_many_documents_share(spark, units, matcher, length):
    rng = random.Random(9)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 20)} {passage if i % 9 else passage[:200]} {sentence(rng, 20)}") for i in range(1500)]

    def bounded(anchors, ids, held, size):
        assert np.unique(anchors, return_counts=True)[1].max() <= 1000
        return matcher(anchors, ids, held, size)

    found = repeated_spans(keyed(documents(spark, rows), "doc_id", "text"), units, bounded, length, 20).collect()
    got = {r.doc_id: spans_of(r.spans).tolist() for r in found}
    split = words if units is word_units else str.encode
    for (i, _), flags in zip(rows, covered([(i, split(t)) for i, t in rows], length)):
        assert [k for k, x in enumerate(flags) if x] == [k for a, b in got.get(i, []) for k in range(a, b)]


def test_cut_texts_keep_their_layout_and_columns(spark):
    docs = documents(spark)
    out = without_repeated_passages(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    kept = {r.doc_id: r.text for r in out.collect()}
    assert kept[0] == texts()[0][1] and kept[30] is None and kept[32] == " \n\t " and kept[21] == ""


@pytest.mark.parametrize("matcher,kind", [(match_words, np.uint64), (match_bytes, np.uint8)])
def test_matchers_agree_with_brute_force(matcher, kind):
    rng = np.random.default_rng(3)
    held = [rng.integers(0, 3, rng.integers(6, 40)).astype(kind) for _ in range(60)]
    ids = np.sort(rng.integers(0, 25, 60))
    flags = matcher(np.zeros(60, dtype=np.int64), ids, held, 6)
    for i, own in enumerate(held):
        earlier = {h[k : k + 6].tobytes() for j, h in enumerate(held) if ids[j] < ids[i] for k in range(len(h) - 5)}
        assert flags[i].tolist() == [own[k : k + 6].tobytes() in earlier for k in range(len(own) - 5)]


def test_automaton_matching_statistics():
    automaton = SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2])
    automaton.add([2, 2, 4])
    assert automaton.matches([3, 1, 2, 2, 4, 1]) == [1, 2, 3, 2, 3, 1]


def test_similar_documents_match_brute_force(spark):
    rows, sets = texts(), []
    for _, t in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(t)]
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    number = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                number = [number[j] if n == number[i] else n for n in number]
    members = {n: [rows[k][0] for k, m in enumerate(number) if m == n and rows[k][0] is not None] for n in number}
    expected = [(i, len(s), min(members[n], default=None)) for (i, _), s, n in zip(rows, sets, number)]
    got = [tuple(r) for r in similar_documents(documents(spark)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block", [6, 1024])
def test_large_clusters_match_brute_force(spark, monkeypatch, block):
    """Boilerplate in most documents, and families of near copies whose ends are linked through others only."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    rng, rows = random.Random(21), []
    boiler = sentence(rng, 70)
    for i in range(60):
        rows.append((1000 - i, f"{boiler} {sentence(rng, 40)}"))
    for family in range(3):
        own = sentence(rng, 120).split()
        for i in range(25):
            own[rng.randrange(120)] = sentence(rng, 1)
            rows.append((rng.randrange(10**6) * 3 + family, " ".join(own)))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    number = [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and number[i] != number[j]:
                old, new = max(number[i], number[j]), min(number[i], number[j])
                number = [new if n == old else n for n in number]
    got = {r.doc_id: r.component_id for r in similar_documents(documents(spark, rows)).collect()}
    assert got == {i: n for (i, _), n in zip(rows, number)} and len(set(number)) < 80


@pytest.mark.parametrize("limit", [None, 10])
def test_components_of_a_long_path_and_a_star(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(components, "broadcast_limit", lambda df: limit)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("job", [remove_repeated_passages, remove_repeated_strings, similar_documents])
def test_empty_table(spark, job):
    assert job(documents(spark, [])).count() == 0
