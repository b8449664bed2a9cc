"""Frequent product sets and association rules over orders, and dishes bought one after another.

Each order is one transaction whose items are its distinct known products. The
sets are mined with Spark ML's parallel FP-growth, which grows conditional trees
per item across the cluster instead of generating candidates level by level. A
set is frequent when at least ``ceil(min_support x N)`` orders contain it, computed
exactly in integers; rules are derived from the frequent sets with joins.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.tables import RawTables

MIN_SUPPORT_PERCENT = 1
MIN_CONFIDENCE = 0.3

#: Part of all restaurant customers that must have a sequence of dishes.
SEQUENCE_PERCENT = 10


def order_baskets(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One row per order: ``items``, its distinct products found in the product table.

    An order with no known product keeps an empty basket, so it still counts in N.
    Each basket is bounded by the size of the product table.
    """
    known = broadcast_if_small(pizza_names.select("pizza_id", F.lit(True).alias("_known")), bound_by=pizza_names)
    flagged = customer_orders.select("order_id", "pizza_id").join(known, "pizza_id", "left")
    return flagged.groupBy("order_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("_known"), F.col("pizza_id")))).alias("items")
    )


def _min_count(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def _mine(customer_orders: DataFrame, pizza_names: DataFrame, min_support_percent: int) -> tuple[DataFrame, int]:
    """Frequent sets with their order counts, and N, the number of orders."""
    checkpoint_root(customer_orders.sparkSession)
    baskets = order_baskets(customer_orders, pizza_names).checkpoint()
    n = baskets.count()
    if n == 0:
        empty = customer_orders.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
        return empty, 0
    min_count = _min_count(n, min_support_percent)
    model = FPGrowth(itemsCol="items", minSupport=max(min_count - 0.5, 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") >= min_count).select(
        F.array_sort("items").cast("array<bigint>").alias("items"), F.col("freq").alias("orders")
    ).checkpoint()
    return sets, n


def frequent_product_sets(
    customer_orders: DataFrame, pizza_names: DataFrame, min_support_percent: int = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Every product set found in at least ``min_support_percent`` percent of orders."""
    sets, n = _mine(customer_orders, pizza_names, min_support_percent)
    return sets.withColumn("support", F.col("orders") / F.lit(max(n, 1)))


def product_association_rules(
    customer_orders: DataFrame,
    pizza_names: DataFrame,
    min_support_percent: int = MIN_SUPPORT_PERCENT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules 'antecedent -> consequent' from the frequent sets with enough confidence.

    Every subset of a frequent set is frequent, so each rule's antecedent and
    consequent counts are found by joining the frequent sets to themselves on the
    item array.
    """
    sets, n = _mine(customer_orders, pizza_names, min_support_percent)
    larger = (
        sets.where(F.size("items") >= 2)
        .select("items", "orders", F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_a"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("_y"))
    rules = larger.join(antecedents, "antecedent").join(singles, "consequent")
    lift = F.col("confidence") / (F.col("_y") / F.lit(max(n, 1)))
    return (
        rules.withColumn("confidence", F.col("orders") / F.col("_a"))
        .where(F.col("confidence") >= min_confidence)
        .select("antecedent", "consequent", "orders", "confidence", lift.alias("lift"))
    )


def dish_sequences(purchases: DataFrame, menu: DataFrame, min_support_percent: int = SEQUENCE_PERCENT) -> DataFrame:
    """Every sequence of dishes that enough customers bought, each on a later day than the one before.

    A customer is reduced to the distinct dishes of each day, at most the menu times the
    calendar even for anonymous sales. Spark ML's PrefixSpan grows the frequent sequences
    without listing candidates; of what it finds, those with one dish per step are kept.
    """
    checkpoint_root(purchases.sparkSession)
    known = purchases.join(broadcast_if_small(menu.select("product_id"), bound_by=menu), "product_id")
    days = known.groupBy("customer_id", "order_date").agg(F.collect_set("product_id").alias("dishes"))
    visits = F.array_sort(F.collect_list(F.struct("order_date", "dishes"))).alias("_days")
    histories = days.groupBy("customer_id").agg(visits).select(F.col("_days.dishes").alias("sequence")).checkpoint()
    n = histories.count()
    if n == 0:
        return purchases.sparkSession.createDataFrame([], "dishes array<bigint>, customers bigint, share double")
    least = (_min_count(n, min_support_percent) - 0.5) / n
    found = PrefixSpan(minSupport=least, maxPatternLength=(1 << 31) - 1).findFrequentSequentialPatterns(histories)
    single = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1))
    return single.select(F.flatten("sequence").alias("dishes"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(n)).alias("share"))


def dish_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return dish_sequences(t.diner_purchases, t.menu)


def frequent_product_sets_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return frequent_product_sets(t.customer_orders, t.pizza_names)


def product_association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_association_rules(t.customer_orders, t.pizza_names)


# Specification SQL (DuckDB dialect): level-wise search, extending each frequent set by
# a larger frequent product and keeping the extensions contained in enough orders.

_BASKETS_SQL = """baskets AS (
  SELECT c.order_id, list_sort(coalesce(list(DISTINCT c.pizza_id) FILTER (WHERE n.pizza_id IS NOT NULL), []))
           AS items
  FROM customer_orders c LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id GROUP BY c.order_id),
total AS (SELECT count(*) AS n, (count(*) + 99) // 100 AS m FROM baskets),
singles AS (SELECT item, count(*) AS orders FROM (SELECT unnest(items) AS item FROM baskets)
            GROUP BY item HAVING count(*) >= (SELECT m FROM total)),
sets(items, orders) AS (
  SELECT [item], orders FROM singles
  UNION ALL
  SELECT c.cand, count(*) FROM (
      SELECT DISTINCT list_append(s.items, f.item) AS cand FROM sets s JOIN singles f ON f.item > s.items[-1]) c
    JOIN baskets b ON list_has_all(b.items, c.cand)
  GROUP BY c.cand HAVING count(*) >= (SELECT m FROM total))"""

FREQUENT_PRODUCT_SETS_SQL = f"""WITH RECURSIVE {_BASKETS_SQL}
SELECT CAST(items AS BIGINT[]) AS items, orders, orders / (SELECT n FROM total) AS support FROM sets"""

PRODUCT_ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {_BASKETS_SQL},
r AS (SELECT s.items, s.orders, y.consequent, list_filter(s.items, lambda i: i <> y.consequent) AS antecedent
      FROM sets s, (SELECT unnest(items) AS consequent, items FROM sets WHERE len(items) >= 2) y
      WHERE s.items = y.items)
SELECT CAST(r.antecedent AS BIGINT[]) AS antecedent, r.consequent, r.orders,
       r.orders / a.orders AS confidence,
       (r.orders / a.orders) / (sy.orders / (SELECT n FROM total)) AS lift
FROM r JOIN sets a ON a.items = r.antecedent JOIN singles sy ON sy.item = r.consequent
WHERE r.orders / a.orders >= 0.3"""
