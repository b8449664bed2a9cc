"""Preparing a corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, root)``: ``docs`` is what the stage before kept,
with the columns of ``documents``, and ``root`` the folder of tables that holds the labels
and the benchmark. All but the last return documents again; the last writes the mix
and returns what it takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.decontamination import find_leaks
from kitchenledger.llm.jaccard import similar_documents
from kitchenledger.llm.mixing import mix_sources
from kitchenledger.llm.passages import without_repeated_passages
from kitchenledger.llm.text import read_documents
from kitchenledger.llm.toxicity import toxicity_scores
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import scratch_path
from kitchenledger.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; a document without an id stays."""
    return docs.join(broadcast_if_small(rejected.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    scores = toxicity_scores(docs, spark.read.parquet(table_path(root, "labels")))
    return _without(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id, and one row of each id."""
    groups = similar_documents(docs)
    kept = _without(docs, groups.where("component_id != doc_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = kept.join(broadcast_if_small(repeated), "doc_id").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has too; ``n_chars`` follows the text."""
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(table_path(root, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the training mix to the shared folder; how much of each remaining document goes into it."""
    return mix_sources(docs, path=scratch_path(spark, "corpus", "mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
