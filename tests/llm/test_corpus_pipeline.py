"""The chain of corpus stages: on the smallest tables, and on rows that each stage must catch."""

import random

from corpus_pipeline import STAGES
from kitchenledger.llm.text import read_documents
from tests.compare import data_dir
from tests.llm.corpus import sentence


def test_every_stage_hands_on_documents(spark):
    root = data_dir("sf0.001")
    docs = first = read_documents(spark, root)
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count()
        docs = kept
    mixed = STAGES[-1][1](spark, docs, root)
    assert mixed.count() == docs.count()


def test_each_stage_catches_what_is_planted(spark, tmp_path):
    # Made up for the test: toxic texts use invented insults.
    rng = random.Random(31)
    texts = {i: sentence(rng, 90) for i in range(400)}
    toxic = {i: " ".join([sentence(rng, 40), rng.choice(["zorgling", "Zorgs!", "blurf"]), sentence(rng, 40)]) for i in range(400, 520)}
    changed = lambda words: " ".join([*words[:44], "changed", *words[45:]])
    copies = {1000 + i: texts[i] if i % 2 else changed(texts[i].split()) for i in range(20)}
    passage, item = sentence(rng, 60), sentence(rng, 20)
    shared = {2000 + i: f"{sentence(rng, 60)}\n{passage}\n{sentence(rng, 60)}" for i in range(10)}
    leaked = {3000 + i: f"{sentence(rng, 50)} {item} {sentence(rng, 50)}" for i in range(10)}
    every = texts | toxic | copies | shared | leaked
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in every.items()]
    root = str(tmp_path)
    for name, table, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(i, 1, int(i in toxic)) for i in every], "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item), (2, sentence(rng, 30))], "item_id long, text string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{root}/{name}.parquet")

    docs, kept = read_documents(spark, root), [set(every)]
    held = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        held.append({r.doc_id: r.text for r in docs.collect()})
        kept.append(set(held[-1]))
    assert len(kept[1] & set(toxic)) <= 6 and len(kept[0] - kept[1] - set(toxic)) <= 6
    assert kept[1] - kept[2] == {i for i in kept[1] & set(copies) if i - 1000 in kept[1]}
    assert kept[3] == kept[2] and sum(passage in held[2][i] for i in kept[3] & set(shared)) == 1
    assert all(held[2][i] == every[i] for i in kept[3] - set(shared))
    assert kept[3] - kept[4] == kept[3] & set(leaked)
    mixed = STAGES[-1][1](spark, docs, root).collect()
    assert {r.doc_id for r in mixed} == kept[4] and sum(r.taken for r in mixed) > sum(r.size for r in mixed)
