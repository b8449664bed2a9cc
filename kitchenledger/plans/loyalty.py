"""Restaurant loyalty analytics over purchases, the menu and member enrolments.

Customer ids compare exactly (case and spaces matter) and identical purchase rows
are separate dishes. One till account ('WALK-IN') holds a large share of all
purchases, so queries that join purchases to members first collapse purchases to
one row per customer, day and dish with a count: partial aggregation on the map
side shrinks any hot customer to at most days x dishes rows before a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.functions.timeparts import month_start
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.sources.tables import RawTables

#: Points per dollar, the bonus multiplier and the bonus dishes of the programme.
POINTS_PER_DOLLAR = 10
BONUS_MULTIPLIER = 2
BONUS_PRODUCTS = (1,)
#: The promotion: double points on everything for a week from joining, until the cutoff.
PROMOTION_DAYS = 7
PROMOTION_CUTOFF = "2021-01-31"


def _priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases paired with their menu row; NULL or unknown products drop."""
    return purchases.join(broadcast_if_small(menu), "product_id")


def _bought(purchases: DataFrame) -> DataFrame:
    """One row per customer, day and product with ``_n``, the number of purchase rows."""
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))


def keep_first_days(df: DataFrame, day: str, latest: bool = False, key: str = "customer_id") -> DataFrame:
    """Rows on each ``key``'s earliest (or latest) ``day``, ties kept.

    ``df`` must already be reduced to one row per key, day and item, so a window
    partition holds at most days x items rows however many purchases a key has. The
    rank-one filter lets Spark keep only each partition's first day before the shuffle.
    """
    order = F.col(day).desc() if latest else F.col(day).asc()
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dish_points(
    rate: int = POINTS_PER_DOLLAR, multiplier: int = BONUS_MULTIPLIER, bonus_ids: Sequence[int] = BONUS_PRODUCTS
) -> Column:
    """Points one purchase of a menu dish earns (NULL for a NULL price)."""
    bonus = F.col("product_id").isin(list(bonus_ids)) if bonus_ids else F.lit(False)
    return F.col("price") * F.when(bonus, F.lit(rate * multiplier)).otherwise(F.lit(rate))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases (NULL prices add nothing)."""
    return _priced(purchases, menu).groupBy("customer_id").agg(F.sum("price").cast("bigint").alias("total_spent"))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, most first; the id parts the many customers with equal counts."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("number_of_visit"))
        .orderBy(F.desc("number_of_visit"), "customer_id")
    )


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct dish names each customer bought on their first day with a known dish."""
    named = _priced(purchases, menu).select("customer_id", "order_date", "product_name").distinct()
    return keep_first_days(named, "order_date").select(
        "customer_id", F.col("product_name").alias("first_item_purchased")
    )


def best_selling_item(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought dish names; ties go to the smaller name (binary order)."""
    counts = _priced(purchases, menu).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchased_item"))
    return counts.orderBy(F.desc("purchased_item"), F.asc_nulls_last("product_name")).limit(k)


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought dish names, all ties kept.

    The window runs over per-customer counts, one row per dish name, so a partition
    never holds more rows than the menu has names.
    """
    counts = (
        _priced(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchased_count"))
    )
    top = F.max("purchased_count").over(Window.partitionBy("customer_id"))
    return counts.withColumn("_top", top).where(F.col("purchased_count") == F.col("_top")).drop("_top")


def _member_day_items(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, before: bool, latest: bool
) -> DataFrame:
    """Purchases on one chosen day per member, one output row per purchase and members row.

    Every purchase pairs with every members row of its customer that satisfies the
    date condition (``order_date < join_date`` when ``before``, else ``>=``). Per
    customer the earliest (or, with ``latest``, the last) paired day is kept, and the
    product is named afterwards, so unknown products drop only after the choice.
    Pairs are built from purchases collapsed per customer, day and product, so the
    ranking window is bounded per customer.
    """
    bought = _bought(purchases).alias("b")
    enrolled = broadcast_if_small(members.where(F.col("join_date").isNotNull()), bound_by=members).alias("m")
    on_date = (
        F.col("b.order_date") < F.col("m.join_date") if before else F.col("b.order_date") >= F.col("m.join_date")
    )
    pairs = bought.join(enrolled, (F.col("b.customer_id") == F.col("m.customer_id")) & on_date).select(
        "b.customer_id", "b.order_date", "b.product_id", "b._n"
    )
    kept = keep_first_days(pairs, "order_date", latest=latest)
    named = kept.join(broadcast_if_small(menu), "product_id")
    return named.select(
        "customer_id", "product_name", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r")
    ).drop("_r")


def first_items_as_member(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes bought on each member's first purchase day on or after joining."""
    return _member_day_items(purchases, members, menu, before=False, latest=False)


def first_items_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes bought on the earliest purchase day strictly before joining."""
    return _member_day_items(purchases, members, menu, before=True, latest=False)


def last_items_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes bought on the last purchase day strictly before joining."""
    return _member_day_items(purchases, members, menu, before=True, latest=True)


def spend_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes and spend per member before joining, once per qualifying members row."""
    bought = _bought(purchases).alias("b")
    enrolled = broadcast_if_small(members.where(F.col("join_date").isNotNull()), bound_by=members).alias("m")
    pairs = bought.join(
        enrolled,
        (F.col("b.customer_id") == F.col("m.customer_id")) & (F.col("b.order_date") < F.col("m.join_date")),
    ).select("b.customer_id", "b.product_id", "b._n")
    return (
        pairs.join(broadcast_if_small(menu), "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum("_n").cast("bigint").alias("total_items"),
            F.sum(F.col("price") * F.col("_n")).cast("bigint").alias("total_spent"),
        )
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_ids: Sequence[int] = BONUS_PRODUCTS,
) -> DataFrame:
    """Points per customer, members or not: ``rate`` per dollar, times ``multiplier`` on bonus dishes.

    Points are computed on the menu side of the join, once per dish.
    """
    points_menu = menu.select("product_id", dish_points(rate, multiplier, bonus_ids).alias("_points"))
    return (
        purchases.join(broadcast_if_small(points_menu, bound_by=menu), "product_id")
        .groupBy("customer_id")
        .agg(F.sum("_points").cast("bigint").alias("total_points"))
    )


def promotion_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: str | dt.date = PROMOTION_CUTOFF,
    promo_days: int = PROMOTION_DAYS,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_ids: Sequence[int] = BONUS_PRODUCTS,
) -> DataFrame:
    """Members' points up to ``cutoff``, everything doubled for ``promo_days`` from joining.

    Purchases outside the promotion, including those before joining, earn ordinary
    points; bonuses do not stack. A NULL join date still pairs and earns ordinary
    points, and each members row of a customer counts the purchase once.
    """
    cutoff_date = F.lit(cutoff).cast("date")
    bought = _bought(purchases.where(F.col("order_date") <= cutoff_date))
    paired = bought.join(broadcast_if_small(members.select("customer_id", "join_date"), bound_by=members), "customer_id")
    priced = paired.join(broadcast_if_small(menu.select("product_id", "price"), bound_by=menu), "product_id")
    in_promotion = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    points = F.when(in_promotion, F.col("price") * (rate * multiplier)).otherwise(
        dish_points(rate, multiplier, bonus_ids)
    )
    return priced.groupBy("customer_id").agg(F.sum(points * F.col("_n")).cast("bigint").alias("points_cummulated"))


def customer_loyalty_summary(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_ids: Sequence[int] = BONUS_PRODUCTS,
) -> DataFrame:
    """One profile per customer seen in purchases or members.

    Purchases and members are each reduced to one row per customer before the
    full outer join, so the join sees no hot key.
    """
    points_menu = menu.select("product_id", "price", dish_points(rate, multiplier, bonus_ids).alias("_points"))
    spend = (
        _bought(purchases)
        .join(broadcast_if_small(points_menu, bound_by=menu), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("price") * F.col("_n")).cast("bigint").alias("total_spent"),
            F.count_distinct("order_date").alias("visit_days"),
            F.sum(F.col("_points") * F.col("_n")).cast("bigint").alias("total_points"),
        )
    )
    enrolled = members.groupBy("customer_id").agg(
        F.min("join_date").alias("first_join_date"), F.lit(True).alias("is_member")
    )
    joined = spend.join(enrolled, "customer_id", "full")
    return joined.select(
        "customer_id",
        "total_spent",
        F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
        "total_points",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        "first_join_date",
    )


def spend_before_after_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Dishes and spend before and on or after each member's first join date."""
    first_join = (
        members.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("first_join_date"))
    )
    priced = _bought(purchases).join(broadcast_if_small(menu.select("product_id", "price"), bound_by=menu), "product_id")
    joined = first_join.join(priced, "customer_id", "left")
    before = F.col("order_date") < F.col("first_join_date")
    after = F.col("order_date") >= F.col("first_join_date")
    spent = F.coalesce(F.col("price"), F.lit(0)) * F.col("_n")

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    return joined.groupBy("customer_id", "first_join_date").agg(
        total(before, F.col("_n")).alias("items_before"),
        total(before, spent).alias("spent_before"),
        total(after, F.col("_n")).alias("items_after"),
        total(after, spent).alias("spent_after"),
    )


def monthly_points_statement(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_ids: Sequence[int] = BONUS_PRODUCTS,
) -> DataFrame:
    """Points per customer and month with the running balance.

    The running sum is a window over one customer's months, so its partitions are
    bounded by the number of months, not by purchases.
    """
    points_menu = menu.select("product_id", F.coalesce(dish_points(rate, multiplier, bonus_ids), F.lit(0)).alias("_p"))
    monthly = (
        purchases.join(broadcast_if_small(points_menu, bound_by=menu), "product_id")
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("_p").cast("bigint").alias("points"))
    )
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("points").over(running).cast("bigint"))


def top_product_per_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought dish names of each calendar month, ties kept."""
    counts = (
        _priced(purchases, menu)
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    top = F.max("purchases").over(Window.partitionBy("month"))
    return counts.withColumn("_top", top).where(F.col("purchases") == F.col("_top")).drop("_top")


# Jobs over the raw tables under a root folder.


def customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_spend(t.diner_purchases, t.menu)


def customer_visit_days_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_visit_days(RawTables(spark, root).diner_purchases)


def first_items_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_items(t.diner_purchases, t.menu)


def best_selling_item_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return best_selling_item(t.diner_purchases, t.menu)


def favourite_items_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return favourite_items(t.diner_purchases, t.menu)


def first_items_as_member_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_items_as_member(t.diner_purchases, t.members, t.menu)


def first_items_before_joining_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_items_before_joining(t.diner_purchases, t.members, t.menu)


def last_items_before_joining_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return last_items_before_joining(t.diner_purchases, t.members, t.menu)


def spend_before_joining_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return spend_before_joining(t.diner_purchases, t.members, t.menu)


def loyalty_points_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return loyalty_points(t.diner_purchases, t.menu)


def promotion_points_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return promotion_points(t.diner_purchases, t.members, t.menu)


def customer_loyalty_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_loyalty_summary(t.diner_purchases, t.menu, t.members)


def spend_before_after_joining_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return spend_before_after_joining(t.diner_purchases, t.menu, t.members)


def monthly_points_statement_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return monthly_points_statement(t.diner_purchases, t.menu)


def top_product_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return top_product_per_month(t.diner_purchases, t.menu)


# Specification SQL (DuckDB dialect) stating what each query returns.

_POINTS_SQL = "m.price * CASE WHEN m.product_id = 1 THEN 20 ELSE 10 END"

CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id"""

CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS number_of_visit
FROM diner_purchases GROUP BY customer_id ORDER BY number_of_visit DESC"""

FIRST_ITEMS_SQL = """
WITH named AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id),
firsts AS (SELECT customer_id, min(order_date) AS order_date FROM named GROUP BY customer_id)
SELECT DISTINCT n.customer_id, n.product_name AS first_item_purchased
FROM named n JOIN firsts f ON n.customer_id = f.customer_id AND n.order_date = f.order_date"""

BEST_SELLING_ITEM_SQL = """
SELECT m.product_name, count(*) AS purchased_item
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name ORDER BY purchased_item DESC, m.product_name ASC NULLS LAST LIMIT 1"""

FAVOURITE_ITEMS_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, count(*) AS purchased_count
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, purchased_count FROM counts
QUALIFY purchased_count = max(purchased_count) OVER (PARTITION BY customer_id)"""


def _member_day_sql(condition: str, pick: str) -> str:
    return f"""
WITH pairs AS (
  SELECT p.customer_id, p.order_date, p.product_id
  FROM diner_purchases p JOIN members mb
    ON p.customer_id = mb.customer_id AND p.order_date {condition} mb.join_date),
chosen AS (SELECT customer_id, {pick}(order_date) AS order_date FROM pairs GROUP BY customer_id)
SELECT pairs.customer_id, m.product_name
FROM pairs JOIN chosen ON pairs.customer_id = chosen.customer_id AND pairs.order_date = chosen.order_date
JOIN menu m ON pairs.product_id = m.product_id"""


FIRST_ITEMS_AS_MEMBER_SQL = _member_day_sql(">=", "min")
FIRST_ITEMS_BEFORE_JOINING_SQL = _member_day_sql("<", "min")
LAST_ITEMS_BEFORE_JOINING_SQL = _member_day_sql("<", "max")

SPEND_BEFORE_JOINING_SQL = """
SELECT p.customer_id, count(*) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_purchases p
JOIN members mb ON p.customer_id = mb.customer_id AND p.order_date < mb.join_date
JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id"""

LOYALTY_POINTS_SQL = f"""
SELECT p.customer_id, CAST(sum({_POINTS_SQL}) AS BIGINT) AS total_points
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id"""

PROMOTION_POINTS_SQL = f"""
SELECT p.customer_id,
       CAST(sum(CASE WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + 6 THEN m.price * 20
                     ELSE {_POINTS_SQL} END) AS BIGINT) AS points_cummulated
FROM diner_purchases p
JOIN members mb ON p.customer_id = mb.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id"""

CUSTOMER_LOYALTY_SUMMARY_SQL = f"""
WITH spend AS (
  SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent,
         count(DISTINCT p.order_date) AS visit_days, CAST(sum({_POINTS_SQL}) AS BIGINT) AS total_points
  FROM diner_purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id),
enrolled AS (SELECT customer_id, min(join_date) AS first_join_date FROM members GROUP BY customer_id)
SELECT coalesce(s.customer_id, e.customer_id) AS customer_id, s.total_spent,
       CAST(coalesce(s.visit_days, 0) AS BIGINT) AS visit_days, s.total_points,
       e.customer_id IS NOT NULL AS is_member, e.first_join_date
FROM spend s FULL OUTER JOIN enrolled e ON s.customer_id = e.customer_id"""

SPEND_BEFORE_AFTER_JOINING_SQL = """
WITH first_join AS (
  SELECT customer_id, min(join_date) AS first_join_date FROM members
  WHERE join_date IS NOT NULL GROUP BY customer_id),
priced AS (
  SELECT p.customer_id, p.order_date, coalesce(m.price, 0) AS price
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT f.customer_id, f.first_join_date,
       CAST(count(*) FILTER (WHERE pr.order_date < f.first_join_date) AS BIGINT) AS items_before,
       CAST(coalesce(sum(pr.price) FILTER (WHERE pr.order_date < f.first_join_date), 0) AS BIGINT) AS spent_before,
       CAST(count(*) FILTER (WHERE pr.order_date >= f.first_join_date) AS BIGINT) AS items_after,
       CAST(coalesce(sum(pr.price) FILTER (WHERE pr.order_date >= f.first_join_date), 0) AS BIGINT) AS spent_after
FROM first_join f LEFT JOIN priced pr ON f.customer_id = pr.customer_id
GROUP BY f.customer_id, f.first_join_date"""

MONTHLY_POINTS_STATEMENT_SQL = f"""
WITH monthly AS (
  SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
         CAST(sum(coalesce({_POINTS_SQL}, 0)) AS BIGINT) AS points
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY 1, 2)
SELECT customer_id, month, points,
       CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS balance
FROM monthly"""

TOP_PRODUCT_PER_MONTH_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_name, count(*) AS purchases
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY 1, 2)
SELECT month, product_name, purchases FROM counts
QUALIFY purchases = max(purchases) OVER (PARTITION BY month)"""
