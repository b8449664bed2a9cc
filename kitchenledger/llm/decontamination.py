"""Finding benchmark items inside documents.

An item counts as leaked into a document that holds at least three quarters of its
five-word shingles. A short item hardly changes the MinHash of a long document, so
similarity is of no use here; containment is searched from the item's side instead, by
items of about the same size. All items of a size class keep a MinHash sketch, their
smallest shingle hashes, of one length. It exceeds what any of them may lack by the number of hashes that a
document must then share, so looking these up finds every case and few others. The pairs
found are verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.text import read_documents
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 75


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` lower-cased words, in order; none for shorter texts."""
    split = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # The one-element array binds the words to a name, so that they are split once.
    bound = F.transform(
        F.array(F.transform(split, lambda w: F.xxhash64(w))),
        lambda w: F.when(
            F.size(w) >= words,
            F.transform(F.sequence(F.lit(0), F.size(w) - words), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)])),
        ),
    )
    return F.coalesce(F.get(bound, F.lit(0)), F.array().cast("array<bigint>"))


def item_sketches(items: DataFrame) -> DataFrame:
    """Per item its distinct shingles, how many of them a document needs, and its sketch, of which it needs ``least``.

    A size class reaches from a power of two to the next. Its largest size says how many
    shingles an item of the class may lack at most.
    """
    smallest = F.pow(F.lit(2), F.floor(F.log2("n_shingles"))).cast("int")
    largest = 2 * F.col("size_class") - 1
    return (
        items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text")))).alias("shingles"))
        .withColumn("n_shingles", F.size("shingles")).where("n_shingles > 0")
        .withColumn("needed", F.ceil(F.col("n_shingles") * MIN_PERCENT / 100).cast("int"))
        .withColumn("size_class", smallest)
        .withColumn("least", F.greatest(F.lit(1), F.floor(F.col("size_class") / 8).cast("int")))
        .withColumn("sketch", F.slice("shingles", F.lit(1), F.floor(largest * (100 - MIN_PERCENT) / 100).cast("int") + F.col("least")))
    )


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains, with the shingles shared.

    ``items`` has ``item_id`` and ``text``. Texts that are NULL or shorter than a shingle
    contain nothing and are contained nowhere. Repeated documents or items with one id
    count as one, by the better match. Documents without an id are left out. Empty tables give
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = item_sketches(items).checkpoint()
    lookup = sketches.select("item_id", "least", F.explode("sketch").alias("shingle"))
    found = (
        texts.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle"))
        .join(broadcast_if_small(lookup), "shingle").groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n"), F.min("least").alias("least"))
        .where("n >= least").select("doc_id", "item_id").checkpoint()
    )
    shared = F.size(F.array_intersect("shingles", "doc_shingles"))
    suspects = texts.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id").select("doc_id", shingle_hashes(F.col("text")).alias("doc_shingles"))
    return (
        suspects.join(found, "doc_id").join(broadcast_if_small(sketches), "item_id")
        .select("doc_id", "item_id", "n_shingles", "needed", shared.alias("n_shared")).where("n_shared >= needed")
        .groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.n_shingles", F.col("best.col1").alias("containment"))
    )


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_leaks(read_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
