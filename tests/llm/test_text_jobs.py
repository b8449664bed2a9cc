"""Token counts, quality rules, models, mixing, benchmark leaks and archives on made-up rows."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kitchenledger.llm import mixing, warc
from kitchenledger.llm.compression import compression_rules
from kitchenledger.llm.decontamination import find_leaks
from kitchenledger.llm.labelled import fit_logistic
from kitchenledger.llm.mixing import mix_sources, source_targets
from kitchenledger.llm.ranking import L2, fit_ranking, quality_features, quality_scores
from kitchenledger.llm.tokens import VOCABULARY, token_counts
from kitchenledger.llm.toxicity import toxicity_scores
from tests.llm.corpus import documents, sentence, texts, words


def test_tokens_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts()]
    rows = token_counts(documents(spark), path, max_tokens=100).collect()
    assert sorted([tuple(r)[:3] for r in rows], key=str) == sorted(expected, key=str)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts(documents(spark, []), path).count() == 0


def test_compression_rules(spark):
    rng = random.Random(5)
    prose, noise = sentence(rng, 400), "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(9000))
    noisy = " ".join(noise[i : i + 60] for i in range(0, 9000, 60))
    lines = "a b\na b\n\n \nc | é\na b"
    rows = [(1, prose), (2, "again and again " * 200), (3, noisy), (4, lines), (5, None), (6, "")]
    got = {r.doc_id: r for r in compression_rules(documents(spark, rows)).collect()}
    assert [i for i in got if got[i].kept] == [1]
    assert got[2].base_failed and not got[3].base_failed
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_dup_lines, got[4].n_repeat_words) == (9, 9, 1, 2, 0)
    assert got[5].n_words == got[6].n_words == 0 and got[5].base_failed


def test_compression_rules_judge_the_end_of_a_text(spark):
    # The encoded part is made up for the test.
    rng = random.Random(5)
    prose = sentence(rng, 1200)[:4200]
    noise = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(60)) for _ in range(60))
    rows = [(1, f"{prose} {noise}"), (2, f"{noise} {prose}"), (3, f"{prose} {sentence(rng, 500)}")]
    assert {r.doc_id: r.kept for r in compression_rules(documents(spark, rows)).collect()} == {1: False, 2: False, 3: True}


def test_models_learn_held_out_labels(spark):
    # Made up for the test: bad texts are littered with symbols, toxic ones use invented insults.
    rng, rows, labels = random.Random(6), [], []
    for i in range(600):
        good, toxic, text = i % 4 != 0, i % 5 == 0, sentence(rng, 60).split()
        if toxic:
            text[rng.randrange(60)] = rng.choice(["zorgling", "Zorgs!", "blurf"])
        rows.append((i, ("" if good else "### ").join(w + " " for w in text)))
        labels.append((i, int(good), int(toxic)))
    docs, known = documents(spark, [*rows, (9001, None), (9002, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for job, column in ((quality_scores, 1), (toxicity_scores, 2)):
        out = {r.doc_id: r for r in job(docs, known).collect()}
        tested = [x for x in labels if out[x[0]].held_out]
        assert len(tested) > 80 and len(out) == 602
        assert sum(out[x[0]].predicted == x[column] for x in tested) >= 0.95 * len(tested)
        assert all(0 <= r.score <= 1 for r in out.values())
        assert job(docs, known.limit(0)).count() == 602 and job(docs.limit(0), known).count() == 0


def test_ranking_learns_from_every_pair(spark):
    # Features and labels are made up for the test; the classes overlap.
    rng = np.random.default_rng(3)
    label = (np.arange(300) % 3 > 0).astype(int)
    features = rng.normal(size=(300, quality_features(pa.array([""])).shape[1])) + label[:, None] * 0.3
    rows = [(int(i), [float(v) for v in x]) for i, x in zip(label, features)]
    ranking = fit_ranking(spark.createDataFrame(rows, "label int, features array<double>").repartition(5))
    x = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-3)
    differences = (x[label == 1][:, None] - x[label == 0][None]).reshape(-1, x.shape[1])
    weights = fit_logistic(differences, np.ones(len(differences)), l2=len(differences) * L2)
    assert ranking.weights == pytest.approx(weights, abs=0.01)
    assert abs(int((ranking.raw(features) > ranking.cut).sum()) - int(label.sum())) <= 1


def test_targets_stop_at_twice_the_size(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 1000), ("c", 50)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 3, 1, 2 and 3 share 1740 words; a, b and c reach their limits in turn.
    assert got == pytest.approx({"a": 20, "b": 200, "c": 100, None: 1420})


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = documents(spark)
    rows = [tuple(r) for r in mix_sources(docs).collect()]
    assert sorted(rows, key=str) == sorted([tuple(r) for r in mix_sources(docs).collect()], key=str)
    assert sorted(r[1] for r in rows) == sorted(len(words(t)) for _, t in texts())
    assert all(0 <= taken <= 2 * size for _, size, _, _, taken in rows)
    for total, target in {(r[2], r[3]) for r in rows}:
        assert sum(r[4] for r in rows if r[2:4] == (total, target)) == pytest.approx(target, abs=1)
    assert mix_sources(documents(spark, [])).count() == 0


@pytest.mark.parametrize("shard_blocks", [1024, 5])
def test_mix_holds_the_text_of_its_blocks(spark, tmp_path, monkeypatch, shard_blocks):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", shard_blocks)
    docs = [(i, "\n".join(sentence(random.Random(i), 7) for _ in range(1 + i * 9 % 250))) for i in range(40)]
    rows = mix_sources(documents(spark, docs), path=str(tmp_path / "mix")).collect()
    taken = {r.doc_id: r.taken for r in rows}
    parts, slots, held = spark.read.parquet(str(tmp_path / "mix")).collect(), {}, dict(docs)
    for p in parts:
        slots.setdefault((p.shard, p.slot, p.source), []).append(p)
        assert words(p.text) == words(held[p.doc_id])[p.first_word : p.first_word + p.n_words] and p.text in held[p.doc_id]
    assert {i: sum(p.n_words for p in parts if p.doc_id == i) for i in held} == taken
    sizes = [sum(p.n_words for p in own) for own in slots.values()]
    # In a shard, each source ends its rounds with at most one short block each.
    held = {(p.shard, p.source) for p in parts}
    assert max(sizes) == 512 and sum(n < 512 for n in sizes) <= 2 * len(held)
    shards = len({shard for shard, _ in held})
    assert shards == 1 if shard_blocks == 1024 else shards > 10
    for total, target in {(r.source_size, r.target) for r in rows}:
        assert sum(r.taken for r in rows if (r.source_size, r.target) == (total, target)) == pytest.approx(target, abs=1 + shards / 2)
    assert all(r.taken <= 2 * r.size for r in rows)
    for own in slots.values():
        own.sort(key=lambda p: p.doc_start)
        assert all(a.doc_start + a.first_word + a.n_words == b.doc_start + b.first_word for a, b in zip(own, own[1:]))


def test_leaks_match_brute_force(spark):
    rng, docs = random.Random(8), texts()
    items = [(1, " ".join(words(docs[25][1])[25:45])), (2, "Short one"), (3, None), (4, sentence(rng, 30)), (5, docs[3][1])]
    part = items[3][1].split()
    docs = [*docs, (50, "x " * 50 + " ".join(part[:25])), (51, " ".join(part[:15]))]
    shingles = lambda t: {tuple(w[k : k + 5]) for w in [words((t or "").lower())] for k in range(len(w) - 4)}
    expected = {(i, k) for i, t in docs for k, q in items if shingles(q) and 100 * len(shingles(t) & shingles(q)) >= 75 * len(shingles(q))}
    got = find_leaks(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and (50, 4) in expected


def test_leaks_of_items_of_all_sizes(spark):
    """Items of 5 to 500 words, of which documents hold just enough or just too little."""
    rng, items, docs = random.Random(18), [], []
    for k, n in enumerate([5, 6, 7, 8, 9, 11, 12, 13, 19, 20, 36, 68, 131, 132, 260, 500]):
        item = sentence(rng, n).split()
        items.append((k, " ".join(item)))
        needed = -(-(n - 4) * 75 // 100)
        for shared in (needed, needed - 1, n - 4):
            begin = rng.randint(0, n - 4 - shared)
            docs.append((len(docs), " ".join([sentence(rng, 70), *item[begin : begin + shared + 4 * (shared > 0)], sentence(rng, 70)])))
    found = find_leaks(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, d // 3) for d in range(len(docs)) if d % 3 != 1}
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert find_leaks(documents(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_leaks(documents(spark, docs), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>x"), (2, None, "<p>x"), (2, None, "<p>x"), (3, "u v", None), (4, "é", ""), (5, "y", "WARC/1.1\r\n\r\n\r\n日本"), (None, "z", "q")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), file_records=2)
    got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert all(r.gap_bytes is None for r in got)
    number = lambda x: int(x[10:-1]) if x and x[10:-1] else None
    assert sorted([(number(r.record_id), r.record_type, number(r.refers_to), r.payload_bytes) for r in got], key=str) == sorted(
        [(1, "revisit", 2, 4), (2, "response", None, 4), (2, "response", None, 4), (3, "revisit", 4, 0), (4, "response", None, 0),
         (5, "response", None, 20), (None, "response", None, 1)], key=str)


@pytest.mark.parametrize("limit", [None, 3])
def test_pages_shared_by_very_many_addresses(spark, tmp_path, limit):
    """With a limit of 3 rows to broadcast, frequent payloads are sent to all tasks and the others shuffled."""
    pages = [(k, f"http://{k}", "not found" if k % 3 else f"page {k // 6}") for k in range(120)] + [(500, "big", "x" * 5000)]
    if limit:
        spark.conf.set("kitchenledger.broadcast.maxRows", limit)
    try:
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "a"), file_bytes=20_000)
    finally:
        spark.conf.unset("kitchenledger.broadcast.maxRows")
    last = {html: k for k, _, html in pages}
    number = lambda x: int(x[10:-1]) if x else None
    got = {number(r.record_id): (r.record_type, number(r.refers_to), r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {k: ("response", None, len(h)) if last[h] == k else ("revisit", last[h], len(h)) for k, _, h in pages}
    assert len(list((tmp_path / "a").glob("part-*"))) >= 30


def _record(k: int) -> bytes:
    return (warc._page_record(k, "u", f"page {k}", "00" * 20, None) + "\r\n\r\n").encode()


@pytest.mark.parametrize("packed", [False, True])
def test_reader_salvages_damaged_archives(packed):
    # The damage is made up for the test.
    parts = [gzip.compress(_record(k)) if packed else _record(k) for k in range(5)]
    broken = bytearray(parts[2])
    broken[-12 if packed else len(broken) // 2] ^= 0xFF
    data = b"".join([parts[0], b"junk", parts[1], bytes(broken), parts[3], parts[4][:-9]])
    items = list(warc.read_archive(data))
    records, gaps = [x for x in items if isinstance(x, warc.Record)], [x for x in items if isinstance(x, warc.Gap)]
    assert [r.headers["warc-record-id"] for r in records] == ["<urn:page:0>", "<urn:page:1>", "<urn:page:3>"]
    start = len(parts[0])
    assert [(g.offset, g.length) for g in gaps] == [
        (start, 4), (start + 4 + len(parts[1]), len(parts[2])), (len(data) - len(parts[4]) + 9, len(parts[4]) - 9)]
    assert list(warc.read_archive(b"")) == []


def test_damage_to_a_written_archive_loses_one_record(spark, tmp_path):
    rng = random.Random(4)
    pages = spark.createDataFrame([(k, "u", sentence(rng, 50)) for k in range(20)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"))
    for file in (tmp_path / "a").glob("part-*"):
        data = bytearray(file.read_bytes())
        whole = list(warc.read_archive(bytes(data)))
        # The damage is made up for the test.
        data[whole[len(whole) // 2].offset + 100] ^= 0xFF
        left = [x for x in warc.read_archive(bytes(data)) if isinstance(x, warc.Record)]
        assert all(isinstance(x, warc.Record) for x in whole) and len(left) == len(whole) - 1


def test_reader_saves_records_before_the_damage_in_a_member():
    # The damage is made up for the test.
    rng = random.Random(4)
    packed = gzip.compress(b"".join((warc._page_record(k, "u", sentence(rng, 200), "00" * 20, None) + "\r\n\r\n").encode() for k in range(40)))
    items = list(warc.read_archive(packed[: len(packed) // 2]))
    saved = [x.headers["warc-record-id"] for x in items if isinstance(x, warc.Record)]
    assert len(saved) >= 18 and saved == [f"<urn:page:{k}>" for k in range(len(saved))]
    assert items[-1] == warc.Gap(0, len(packed) // 2, "damaged member")


@pytest.mark.parametrize("label,name", [("sha1", "sha1"), ("SHA-256", "sha256"), ("md5", "md5")])
def test_reader_knows_other_digests(label, name):
    block = b"some text"
    digest = hashlib.new(name, block).digest()
    record = lambda stated: f"WARC/1.0\r\nWARC-Block-Digest: {stated}\r\nContent-Length: 9\r\n\r\nsome text\r\n\r\n".encode()
    b32 = base64.b32encode(digest).decode()
    for value in (digest.hex(), digest.hex().upper(), b32, b32.lower(), base64.b64encode(digest).decode()):
        assert [x.block for x in warc.read_archive(record(f"{label}:{value}"))] == [block]
    assert isinstance(next(warc.read_archive(record(f"{label}:{digest[::-1].hex()}"))), warc.Gap)
    assert [x.block for x in warc.read_archive(record("blake9:abc"))] == [block]
