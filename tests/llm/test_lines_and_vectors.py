"""Repeated lines, clusters and hard negatives against brute force."""

import hashlib
import math
import random

import numpy as np
import pytest

from kitchenledger.llm import negatives
from kitchenledger.llm.clusters import cluster_vectors, dot_products, from_planes, to_planes
from kitchenledger.llm.lines import remove_repeated_lines
from kitchenledger.llm.negatives import Scores, hard_negatives, residue_primes
from tests.llm.corpus import documents, sentence, texts

LAST = (1 << 63) - 1
UPPER = {c: c + 32 for c in range(65, 91)}
VECTORS = "vec_id long, embedding array<float>, label int, distance string, cluster string, vector string, planes int"


def line_rows(seed=2):
    """Documents that share lines in other cases and spacing, with short, blank and odd ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, n) for n in (3, 6, 9)] + ["ÉTÉ à la plage", "tiny", "", "   "]
    rows = []
    for i in range(60):
        lines = [sentence(rng, 6) for _ in range(rng.randint(0, 5))]
        lines += [rng.choice([str, str.upper, str.title])(rng.choice(shared)) + rng.choice(["", " ", "\t\r", "\x0b"]) for _ in range(rng.randint(0, 5))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return rows + [rows[7], (7, rows[9][1]), (None, rows[3][1]), (-5, rows[4][1]), (90, "\n\n"), *texts()]


def without_repeated_lines(rows, least=2):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    held = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(LAST if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(held[key(x)]) < least or min(held[key(x)]) == (LAST if i is None else i)]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit,least", [(None, 2), (5, 2), (None, 4)])
def test_lines_match_brute_force(spark, limit, least):
    """With a limit of 5 rows to broadcast, frequent lines are sent to all tasks and the others shuffled."""
    if limit:
        spark.conf.set("kitchenledger.broadcast.maxRows", limit)
    try:
        got = [tuple(r) for r in remove_repeated_lines(documents(spark, line_rows()), min_documents=least).collect()]
    finally:
        spark.conf.unset("kitchenledger.broadcast.maxRows")
    assert sorted(got, key=str) == without_repeated_lines(line_rows(), least)


def vector_rows(n=400, seed=3, size=64):
    """Vectors around a few centres, with ties, repeated and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, size))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.1, size)).astype(np.float32).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    rows += [(n + i, rows[0][1], 1 + i % 2) for i in range(30)]
    bad = [None, [], [0.5] * 3, [*rows[1][1][:-1], None], [*rows[1][1][:-1], math.nan], [math.inf] * size]
    return rows + [(n + 50 * (i + 2), v, 1) for i, v in enumerate(bad)] + [(n + 31, rows[2][1], None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z", 1) for r in rows], VECTORS)


def scaled(vector, scale):
    return [math.floor(scale * x) for x in vector]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(4)
    for spread in (1, 3, 40, 5000):
        a, b = rng.integers(-spread, spread, (7, 64)), rng.integers(-spread // 2, 2 * spread, (5, 64))
        assert (from_planes(to_planes(a)) == a).all()
        assert (dot_products(to_planes(a)[:, None, :], to_planes(b)[None, :, :]) == a @ b.T).all()


def test_clusters_match_brute_force(spark):
    rows = vector_rows() + vector_rows()[:3]
    held = [(i, scaled(v, 64)) for i, v, _ in rows if usable(v) and len(v) == 64]
    order = sorted(held, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:16]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for _, v in held:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    final = [(i, near(v)[1], near(v)[0]) for i, v in held]
    inertia = {k: sum(d for _, c, d in final if c == k) for k in range(16)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = [tuple(r) for r in cluster_vectors(frame(spark, rows)).collect()]
    assert sorted(got) == sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in final)


def test_few_and_no_vectors(spark):
    few = cluster_vectors(frame(spark, vector_rows()[:3])).collect()
    assert sorted((r.cluster, r.distance) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(frame(spark, [])).count() == 0 and hard_negatives(frame(spark, [])).count() == 0
    assert remove_repeated_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size,spread", [(1, 3), (64, 300), (64, 2_000_000), (1500, 40_000)])
def test_residues_give_exact_scores(size, spread):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-spread, spread, (9, size)), rng.integers(-spread, spread, (20, size))
    a[0], b[0] = spread, -spread
    assert (Scores(b, float(np.sqrt((a.astype(float) ** 2).sum(axis=1).max())))(a) == a @ b.T).all()
    assert all(size * (p // 2) ** 2 <= 1 << 24 for p in residue_primes(size, 10**9))


@pytest.mark.parametrize("blocks", [(1 << 15, 1 << 12), (60, 4)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks[1])
    rows = vector_rows()
    held = [(i, scaled(v, 256), label) for i, v, label in rows if usable(v) and label is not None]
    expected = []
    for anchor, a, own in held:
        if anchor % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, v, label in held if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            near = [s for s in scores if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            expected += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(near)]
    got = [tuple(r) for r in hard_negatives(frame(spark, rows)).collect()]
    assert len(got) > 50 and sorted(got) == sorted(expected)
