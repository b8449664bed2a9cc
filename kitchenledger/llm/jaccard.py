"""Joining documents whose sets of word n-grams are similar.

Documents with the same set count as one from the start. MinHash bands then say which
sets may be similar at all; sets linked that way, directly or through others, form a
cluster. Within a cluster, the product of the sparse incidence matrix of documents by
n-grams with its transpose holds the number of n-grams that each two documents share. It
is computed block by block, and pairs below the bound that follows from the two sizes are
dropped at once; the rest are links.

Clusters of a single block, nearly all, end there. Two steps keep the work on larger ones in
proportion to their size. Documents that merely share boilerplate are parted first: similar
sets have at least one of their rarest n-grams in common. Then all blocks are compared with
themselves and with one document, the hub. Documents linked to it are in one group already,
so only the others still meet all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.components import connected_components
from kitchenledger.llm.text import (
    RangeHash, Texts, identified, map_texts, mix64, owners, read_documents, texts_of, windows_within, words_of,
)
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.operators.skew import join_unevenly
from kitchenledger.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: With these, two sets of similarity 0.75 miss each other in all bands once in 40 million times.
BANDS, BAND_ROWS = 32, 3

#: Documents, and n-grams of all of them together, in a block of the matrix.
BLOCK_DOCS = 1024
BLOCK_ENTRIES = 2_000_000
#: So many documents of large clusters, picked by hash, tell how common n-grams are. The order
#: of n-grams that follows decides how well documents are parted, never which are linked.
SAMPLE_DOCS = 20_000
#: The most common n-grams whose counts are kept; all others rank before them.
COMMON_GRAMS = 500_000

#: Columns that are multiplied at once.
_COLUMNS = 4096

_PLACES = "array<struct<part: int, block: int, side: int>>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(column: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``length`` words, A-Z lower-cased, and where each text's begin.

    A text of fewer words has one, of all its words; a text without words has none.
    """
    texts = texts_of(column)
    texts = Texts(_LOWER[texts.data], texts.offsets)
    words = words_of(texts)
    hashed = RangeHash(RangeHash(texts.data)(words.starts, words.ends))
    at, n_words = windows_within(words.bounds, length), np.diff(words.bounds)
    few = np.flatnonzero((n_words > 0) & (n_words < length))
    hashes = np.concatenate([hashed(at, at + length), hashed(words.bounds[few], words.bounds[few + 1])])
    doc = np.concatenate([owners(words.bounds)[at], few])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(column) + 1))


def _profile(part: pa.RecordBatch) -> dict[str, object]:
    """Size, digest and MinHash bands of each text's set."""
    hashes, bounds = shingle_sets(part.column(1))
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    starts = bounds[full]
    digests, bands = np.zeros((2, len(sizes)), dtype=np.uint64), np.zeros((BANDS, len(sizes)), dtype=np.uint64)
    if len(full):
        for k in range(2):
            digests[k, full] = np.add.reduceat(mix64(hashes + np.uint64(k + 1)), starts)
        odd = mix64(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(odd):
            least = np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor, starts)
            bands[k // BAND_ROWS, full] = mix64(bands[k // BAND_ROWS, full] + least)
    return {
        "doc_id": part.column(0),
        "n_shingles": sizes.astype(np.int64),
        "digest": digests[0].view(np.int64),
        "digest2": digests[1].view(np.int64),
        "bands": pa.array(list(bands.T.view(np.int64)), pa.list_(pa.int64())),
    }


def similar_pairs(a: tuple, b: tuple, same: bool, min_percent: int = MIN_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks whose sets are similar enough.

    A block is ``(hashes, doc, sizes)``: the entries of its rows in the incidence matrix
    and the size of each row. With ``same`` the blocks are one, and each pair comes once.
    """
    grams, column = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    in_a, in_b = column[: len(a[0])], column[len(a[0]) :]
    shared = np.bincount(in_a, minlength=len(grams)) * np.bincount(in_b, minlength=len(grams)) > (1 if same else 0)
    number = np.cumsum(shared) - 1
    product = np.zeros((len(a[2]), len(b[2])), dtype=np.float32)

    def entries(columns: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = shared[columns]
        order = np.argsort(number[columns[kept]], kind="stable")
        return number[columns[kept]][order], doc[kept][order]

    (col_a, doc_a), (col_b, doc_b) = entries(in_a, a[1]), entries(in_b, b[1])
    for first in range(0, int(shared.sum()), _COLUMNS):
        sides = []
        for col, doc, n in ((col_a, doc_a, len(a[2])), (col_b, doc_b, len(b[2]))):
            begin, end = np.searchsorted(col, [first, first + _COLUMNS])
            dense = np.zeros((n, _COLUMNS), dtype=np.float32)
            dense[doc[begin:end], col[begin:end] - first] = 1
            sides.append(dense)
        product += sides[0] @ sides[1].T
    # |a and b| / |a or b| >= p is the same as |a and b| * (1 + p) >= p * (|a| + |b|).
    enough = product * (100 + min_percent) >= min_percent * (a[2][:, None] + b[2][None, :]) - 0.01
    if same:
        enough = np.triu(enough, 1)
    return np.nonzero(enough)


def _stars(rows: np.ndarray, columns: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links between two blocks that keep together what the given ones join, each to the smallest id so joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(ids_a[rows].tolist(), ids_b[columns].tolist()):
        p, q = root(x), root(y)
        parent[max(p, q)] = min(p, q)
    linked = [x for x in parent if root(x) != x]
    return linked, [root(x) for x in linked]


def _links(rows: pa.Table) -> pa.Table:
    """Links within one block, or between the documents of side 0 and those of side 1."""
    of, sides = rows.column("side").to_numpy(), []
    for side in np.unique(of):
        own = rows.filter(pa.array(of == side))
        hashes = [np.frombuffer(x, dtype=np.uint64) for x in own.column("shingles").to_pylist()]
        sizes = np.array([len(h) for h in hashes])
        sides.append(((np.concatenate(hashes), np.repeat(np.arange(len(sizes)), sizes), sizes), own.column("rep").to_numpy()))
    (a, ids_a), (b, ids_b) = sides[0], sides[-1]
    x, y = _stars(*similar_pairs(a, b, same=len(sides) == 1), ids_a, ids_b)
    return pa.table({"a": pa.array(x, pa.int64()), "b": pa.array(y, pa.int64())})


def _linked(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The links among the documents ``rep`` that share a place: ``component``, ``part`` and ``block``, each on a ``side``."""

    def with_sets(part: pa.RecordBatch) -> dict[str, object]:
        hashes, bounds = shingle_sets(part.column(1))
        sets = [hashes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
        return {n: part.column(n) for n in ("rep", "component", "places")} | {"shingles": pa.array(sets, pa.large_binary()).cast(pa.binary())}

    texts = docs.withColumnRenamed("doc_id", "rep").join(broadcast_if_small(placed), "rep").select("rep", "text", "component", "places")
    sets = map_texts(texts, with_sets, "rep long, component long, places " + _PLACES + ", shingles binary")
    met = sets.select("rep", "component", "shingles", F.inline("places"))
    return met.groupBy("component", "part", "block").applyInArrow(_links, "a long, b long")


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """The members of clusters with their ``block`` and the number of ``blocks``."""
    sizes = clusters.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_ENTRIES)).cast("int").alias("blocks")
    )
    return clusters.join(broadcast_if_small(sizes), "component").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")).checkpoint()


def _parted(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The ``members`` of clusters in smaller ones that still keep all similar sets together.

    If two sets overlap enough, then in any order of the n-grams they share one among the
    first quarter, and one more, of either. In order of rarity, boilerplate comes last.
    """
    texts = docs.withColumnRenamed("doc_id", "rep").join(broadcast_if_small(members.select("rep", "component")), "rep").select("rep", "text", "component")
    picked = texts.join(F.broadcast(members.orderBy(F.xxhash64("rep")).limit(SAMPLE_DOCS).select("rep")), "rep").select("rep", "text")

    def grams(part: pa.RecordBatch) -> dict[str, object]:
        return {"gram": shingle_sets(part.column(1))[0].view(np.int64)}

    counts = map_texts(picked, grams, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = np.array([tuple(r) for r in counts.orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).collect()], dtype=np.int64).reshape(-1, 2)
    common = common[np.argsort(common[:, 0])]

    def rarest(part: pa.RecordBatch) -> dict[str, object]:
        hashes, bounds = shingle_sets(part.column(1))
        sizes, doc, gram = np.diff(bounds), owners(bounds), hashes.view(np.int64)
        at = np.minimum(np.searchsorted(common[:, 0], gram), max(len(common) - 1, 0))
        known = common[at, 0] == gram if len(common) else np.zeros(len(gram), dtype=bool)
        order = np.lexsort((gram, np.where(known, common[at, 1], 0) if len(common) else gram * 0, doc))
        place = np.arange(len(gram)) - bounds[doc]
        first = order[place < (sizes + (-sizes * MIN_PERCENT // 100) + 1)[doc]]
        taken = pa.array(doc[first])
        return {"rep": part.column(0).take(taken), "component": part.column(2).take(taken), "gram": gram[first]}

    rare = map_texts(texts, rarest, "rep long, component long, gram long").checkpoint()
    hubs = rare.groupBy("component", "gram").agg(F.min("rep").alias("hub"), F.max("rep").alias("last"), F.count(F.lit(1)).alias("n")).where("hub < last")
    near = join_unevenly(rare, hubs.drop("last").checkpoint(), ["component", "gram"], "n", rare.count())
    joined = connected_components(near.where("rep != hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    return joined.withColumnRenamed("id", "rep").join(broadcast_if_small(members.select("rep", "n_shingles")), "rep")


def _links_in_clusters(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links between members of the clusters that join all that similar pairs join."""
    place = lambda part, block, side: F.struct(part.cast("int").alias("part"), block.cast("int").alias("block"), F.lit(side).alias("side"))
    zero, numbers = F.lit(0), lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    members = _in_blocks(clusters)
    small, large = members.where("blocks = 1"), members.where("blocks > 1")
    links = _linked(docs, small.select("rep", "component", F.array(place(zero, zero, 0)).alias("places")))
    if large.isEmpty():
        return links

    parted = _in_blocks(_parted(docs, large).select("rep", "component", "n_shingles"))
    # The cluster's smallest id is its hub, and is in every block.
    everywhere = F.transform(numbers("blocks"), lambda block: place(zero, block, 0))
    placed = parted.select("rep", "component", F.when(F.col("rep") == F.col("component"), everywhere).otherwise(F.array(place(zero, F.col("block"), 0))).alias("places"))
    near = _linked(docs, placed).checkpoint()
    reached = near.select(F.col("a").alias("rep"), F.col("b").alias("component"), F.lit(True).alias("reached"))
    state = parted.where("blocks > 1").join(broadcast_if_small(reached), ["rep", "component"], "left")
    state = state.withColumn("apart", F.col("reached").isNull() & (F.col("rep") != F.col("component")))
    left = state.groupBy("component").agg(F.ceil(F.count_if("apart") / BLOCK_DOCS).cast("int").alias("parts")).where("parts > 0").checkpoint()
    part = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("parts"))
    asking = F.when(F.col("apart"), F.transform(numbers("blocks"), lambda block: place(part, block, 0))).otherwise(F.array().cast(_PLACES))
    answering = F.transform(numbers("parts"), lambda part: place(part, F.col("block"), 1))
    rest = state.join(broadcast_if_small(left), "component").select("rep", "component", F.concat(asking, answering).alias("places"))
    return links.unionByName(near).unionByName(_linked(docs, rest.checkpoint()))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The size of each document's shingle set, and the smallest id reachable through links.

    NULL texts and texts without words link with nothing. Repeated rows each get their
    row; rows that share an id count as linked.
    """
    checkpoint_root(docs.sparkSession)
    docs = identified(docs, id_col, text_col)
    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"
    profiles = map_texts(docs, _profile, schema).checkpoint()
    key = ["digest", "digest2", "n_shingles"]
    distinct = profiles.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"), F.min("bands").alias("bands"))
    distinct = distinct.checkpoint()

    banded = distinct.select("rep", "n_shingles", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(hubs, ["band", "value"]).where("rep != hub").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near).withColumnRenamed("id", "rep").join(distinct.select("rep", "n_shingles"), "rep")
    joined = connected_components(_links_in_clusters(docs, clusters))

    rep = profiles.join(distinct.select(*key, "rep"), key, "left")
    return rep.join(joined.withColumnRenamed("id", "rep"), "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id")
    )


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by similarity of their word shingles."""
    return similar_documents(read_documents(spark, root))
