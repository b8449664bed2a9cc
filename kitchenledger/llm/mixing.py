"""Mixing sources to target weights, in blocks of a fixed number of words.

Documents are dealt to output shards at random, so every shard draws its source counts
multinomially while the totals stay on target. Within a shard, each source's documents are
laid end to end and cut into blocks, and its share of the source's target says how many block slots
it fills. A pseudorandom permutation of the block numbers says which slot a block fills. A
source that is wanted more than once over is gone through again only after all its
blocks were used. The text is shuffled once, to the shard that it is written to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.llm.text import WORD, read_documents
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import scratch_path

#: Weights of the sources in the order of their names, repeating; NULL comes last.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source's words may be used.
MIX_SHARE = 1.5
MAX_REPEATS = 2

BLOCK_WORDS = 512
#: Blocks in an output shard, about.
SHARD_BLOCKS = 1024

#: A word with the white space before it.
_SPACED_WORD = r"[\x20\x09-\x0D]*+" + WORD
#: A prime larger than any number of blocks is coprime to it, so multiplying by it permutes them.
_PRIME = 2305843009213693951


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` in words to one row per source of ``source`` and ``source_size``.

    Sources share the mix by weight; one that would exceed ``max_repeats`` times its size
    stops there and the excess goes to the others by weight. So each gets its weight
    times a common level, or its limit: ordered by limit per weight, those before some
    point are at their limits, and the level follows from what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    upto, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * mix_share)
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(upto), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(by_limit))
        # The first source that the level does not fill is where the others stop being at their limits.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"])
    )
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def _permuted(number: Column, count: Column, shift: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``count``."""
    wide = number.cast("decimal(18,0)") * F.pmod(F.lit(_PRIME), count).cast("decimal(18,0)") + F.pmod(shift, count)
    return F.pmod(wide, count.cast("decimal(18,0)")).cast("long")


def _source_key(source: Column) -> Column:
    """The source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _slots(seed: int) -> Column:
    """The slots that a row's ``block`` fills, one for each time that it is used: a random number ``slot``, and the ``words`` taken of it."""
    blocks = F.ceil(F.col("held") / BLOCK_WORDS)
    # The last block may be short. It is used last, so that a round takes exactly what it should.
    full = F.greatest(F.lit(1).cast("long"), blocks - 1)

    def fill(turn: int) -> Column:
        # What a round takes: all that the shard holds of the source, or what the rounds before it left to take.
        wanted = F.least(F.col("held"), F.col("wanted") - turn * F.col("held"))
        key = [F.col("shard"), F.col("source_key"), F.lit(turn)]
        place = F.when(F.col("block") == blocks - 1, F.col("block")).otherwise(_permuted(F.col("block"), full, F.xxhash64(*key, F.lit(seed))))
        words = F.least(F.lit(BLOCK_WORDS).cast("long"), wanted - place * BLOCK_WORDS)
        words = F.when(wanted >= F.col("held"), F.lit(BLOCK_WORDS).cast("long")).otherwise(words)
        return F.struct(F.xxhash64(*key, place, F.lit(seed)).alias("slot"), words.alias("words"))

    return F.filter(F.array(*map(fill, range(MAX_REPEATS))), lambda slot: slot["words"] > 0)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The documents with their number of words."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_col).alias("tie"),
        F.col(text_col).cast("string").alias("text"),
    ).withColumn("source_key", _source_key(F.col("source")))


def _placed(sized: DataFrame, targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """The documents in their shards, with ``first``, the place of their first word among those of their source.

    ``held`` is how many words of the source the shard has, and ``wanted`` how many it takes.
    """
    known = targets.select(_source_key(F.col("source")).alias("source_key"), "source_size", "target")
    shard = F.pmod(F.xxhash64("doc_id", "tie", F.lit(seed)), F.lit(shards))
    dealt = sized.join(broadcast_if_small(known), "source_key").withColumn("shard", shard).repartition("shard")
    own = Window.partitionBy("shard", "source_key")
    before = F.sum("size").over(own.orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1))
    return (
        dealt.withColumn("first", F.coalesce(before, F.lit(0))).withColumn("held", F.sum("size").over(own))
        .withColumn("wanted", F.round(F.col("held") * F.col("target") / F.col("source_size")).cast("long"))
    )


def _blocks(placed: DataFrame, seed: int) -> DataFrame:
    """The mix, one row for each part of a document in a slot."""
    end = F.col("first") + F.col("size")
    numbers = F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))

    def part(block: Column, words: Column) -> Column:
        start = F.greatest(F.col("first"), block * BLOCK_WORDS) - F.col("first")
        stop = F.least(end, (block + 1) * BLOCK_WORDS) - F.col("first")
        text = F.array_join(F.transform(F.sequence(start, stop - 1), lambda i: F.get(words, i.cast("int"))), "")
        return F.struct(block.alias("block"), start.alias("first_word"), (stop - start).alias("part_words"), text.alias("part"))

    # The one-element array binds the words to a name, so that they are split once.
    split = F.array(F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0)))
    parts = F.get(F.transform(split, lambda words: F.transform(numbers, lambda block: part(block, words))), F.lit(0))
    source = ["shard", "source", "source_key", "held", "wanted", "doc_id", "first"]
    used = placed.where("size > 0").select(*source, F.inline(parts)).select("*", F.inline(_slots(seed)))
    # A slot may take only the beginning of its block.
    given = F.least(F.col("part_words"), F.col("words") - (F.col("first") + F.col("first_word") - F.col("block") * BLOCK_WORDS))
    cut = F.array_join(F.slice(F.regexp_extract_all("part", F.lit(_SPACED_WORD), F.lit(0)), F.lit(1), F.col("n_words").cast("int")), "")
    return used.withColumn("n_words", given).where("n_words > 0").select(
        "shard", "slot", "source", "doc_id", F.col("first").alias("doc_start"), "first_word", "n_words",
        F.when(F.col("n_words") < F.col("part_words"), cut).otherwise(F.col("part")).alias("text"),
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", path: str | None = None, seed: int = 11
) -> DataFrame:
    """Write the mix and return how many words of each document it takes, repeats counted.

    It goes to the new folder ``path``, by default one under ``kitchenledger/mix`` in the shared folder.

    The mix has a row for each part of a document in a slot: ``shard``, ``slot`` (a random
    number), ``source``, ``doc_id``, ``doc_start`` (the document's place in its source's part of the
    shard, in words), ``first_word`` and ``n_words`` of the part, and its ``text`` with the white
    space before each word. A shard lies in one file, in order of slot and place, so a slot's
    block is its rows' texts in order.

    NULL texts have size 0 and give nothing; repeated rows are separate documents. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "mix")
    texts = _sized(docs, id_col, text_col, source_col)
    sized = texts.drop("text").checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    words = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, math.ceil(words / (BLOCK_WORDS * SHARD_BLOCKS)))
    _blocks(_placed(texts, targets, shards, seed), seed).sortWithinPartitions("shard", "slot", "source", "doc_start").write.parquet(path)

    place = ["shard", "source_key", "first", "has_words"]
    taken = (
        spark.read.parquet(path).groupBy("shard", _source_key(F.col("source")).alias("source_key"), F.col("doc_start").alias("first"))
        .agg(F.sum("n_words").alias("taken")).withColumn("has_words", F.lit(True))
    )
    # A document without words begins where the next one does.
    return (
        _placed(sized, targets, shards, seed).withColumn("has_words", F.col("size") > 0).join(taken, place, "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to the default weights."""
    return mix_sources(read_documents(spark, root))
