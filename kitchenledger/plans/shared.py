"""Steps shared by the delivery analytics.

Order lines have no identity and an order's lines and dispatch records meet only
through ``order_id``. Line-to-trip questions reduce both sides to per-order
summaries first; Spark aggregates each map task's rows before the shuffle, so even
an order holding a large share of all lines reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import id_list


#: Column of :func:`summarised_lines` that says how many lines a row stands for.
LINES = "_n_lines"

#: Column of summarised lines with the number of delivered dispatch records of their order.
DELIVERIES = "_n_deliveries"


def with_deliveries(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """``lines`` with :data:`DELIVERIES`, so that answers on delivered lines need no join of their own."""
    counted = lines.join(delivered_records(trips), "order_id", "left")
    return counted.withColumn(DELIVERIES, F.coalesce("_k", F.lit(0))).drop("_k")


def lines_by_content(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Order lines counted per product, change lists and deliveries, for questions that do not ask for orders."""
    per_order = lines.groupBy("order_id", "pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias(LINES))
    return with_deliveries(per_order, trips).groupBy("pizza_id", "exclusions", "extras", DELIVERIES).agg(F.sum(LINES).alias(LINES))


def delivered_pairs(lines: DataFrame, trips: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Per ``key``, the pairs of a line and a delivered record of its order, counted under each condition."""
    if DELIVERIES in lines.columns:
        pairs = lines.where(F.col(DELIVERIES) > 0).withColumn("_k", F.col(DELIVERIES))
        counts = {name: F.when(c, F.col(LINES)).otherwise(0) for name, c in conditions.items()}
    else:
        per_order = lines.groupBy("order_id", key).agg(*[count_lines(lines, c).alias(name) for name, c in conditions.items()])
        pairs = per_order.join(delivered_records(trips), "order_id")
        counts = {name: F.col(name) for name in conditions}
    return pairs.groupBy(key).agg(*[F.sum(c * F.col("_k")).cast("bigint").alias(name) for name, c in counts.items()])


def summarised_lines(lines: DataFrame) -> DataFrame:
    """Order lines reduced to a few rows per order, for questions that do not ask for products.

    Of the change lists only whether there was one is kept. Many answers can read this table
    instead of all lines; they count lines by :func:`count_lines`.
    """
    given = [F.when(F.col(c).isNotNull(), F.lit("given")).alias(c) for c in ("exclusions", "extras")]
    return lines.groupBy("order_id", "customer_id", "order_time", *given).agg(F.count(F.lit(1)).alias(LINES))


def count_lines(lines: DataFrame, condition: Column | None = None) -> Column:
    """The number of lines (that meet a condition) in a group, summarised or not."""
    if LINES not in lines.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return F.coalesce(F.sum(F.col(LINES) if condition is None else F.when(condition, F.col(LINES))), F.lit(0))


def delivered_records(trips: DataFrame) -> DataFrame:
    """Per order, the number of dispatch records with distance above zero (``_k``)."""
    return (
        trips.where(F.col("distance") > 0).groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    )


def order_times(customer_orders: DataFrame) -> DataFrame:
    """Per order with lines, its earliest ``order_time`` (``_ot``) and line count (``_lines``)."""
    return customer_orders.groupBy("order_id").agg(
        F.min("order_time").alias("_ot"), count_lines(customer_orders).alias("_lines")
    )


def recipe_ids(pizza_recipes: DataFrame) -> DataFrame:
    """Per product, the distinct topping ids of its recipe (``_rids``)."""
    return pizza_recipes.select("pizza_id", F.array_distinct(id_list("toppings")).alias("_rids"))


def empty_ids():
    return F.array().cast("array<bigint>")
