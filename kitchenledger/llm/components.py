"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.operators.sizing import broadcast_limit
from kitchenledger.operators.skew import join_unevenly
from kitchenledger.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every end of the edges ``a``, ``b``.

    Each round links all neighbours of a vertex to the smallest one, first the larger
    neighbours and then the smaller, until every vertex points at its component's
    smallest id. The rounds grow with the logarithm of the longest path. Minima are
    combined before the shuffle and vertices with very many edges are looked up without
    one, so they burden no single task; each round is saved in the shared folder. Edges with
    a NULL end are passed over.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    limit = broadcast_limit(edges)
    while True:
        ends = edges.select("a", F.lit(1).alias("out"), F.lit(False).alias("into")).unionByName(
            edges.select(F.col("b").alias("a"), F.lit(0).alias("out"), F.lit(True).alias("into"))
        )
        ends = ends.groupBy("a").agg(F.sum("out").alias("out"), F.bool_or("into").alias("into"))
        # Done when every vertex points at one other at most, and that one at none.
        count, unfinished = ends.agg(F.sum("out"), F.count_if(F.expr("out > 1 OR (out > 0 AND into)"))).first()
        if not unfinished:
            break

        def with_least(rows: DataFrame, least: DataFrame, total: int) -> DataFrame:
            # A graph has at most twice as many vertices as edges.
            return rows.join(F.broadcast(least), "a") if 2 * count <= limit else join_unevenly(rows, least, "a", "n", total)

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count(F.lit(1)).alias("n"))
        large = with_least(both.where("b > a"), least, 2 * count).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = large.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        small = with_least(edges, least, count).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
