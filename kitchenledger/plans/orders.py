"""Order volume and delivery metrics over order lines and dispatch records.

"Delivered" means a dispatch record with distance above zero. A line pairs with
every delivered record of its order, so a repeated record counts its lines twice;
lines are reduced to one row per order (and the needed keys) and trips to one
count per order before the pairing, so the join is order-to-order and a large
order reaches it as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import cancelled_flag, normalised_reason
from kitchenledger.functions.timeparts import weekday_sunday0
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.plans.cleaning import LINES_CTE, TRIPS_CTE, clean_order_lines, clean_trips
from kitchenledger.plans.shared import count_lines, delivered_pairs, delivered_records
from kitchenledger.sources.tables import RawTables


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Number of order lines, cancelled orders and unknown products included."""
    return customer_orders.agg(count_lines(customer_orders).alias("pizzas_ordered"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders with at least one line."""
    return customer_orders.agg(F.count_distinct("order_id").alias("unique_orders"))


def deliveries_per_runner(trips: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier."""
    return (
        trips.where(F.col("distance") > 0)
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("order_delivered"))
    )


def delivered_per_product(customer_orders: DataFrame, trips: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered lines per product name, each line once per delivered record of its order."""
    per_product = delivered_pairs(customer_orders, trips, "pizza_id", _n=F.lit(True))
    return (
        per_product.join(broadcast_if_small(pizza_names), "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("_n").cast("bigint").alias("pizza_delivered"))
    )


def ordered_per_customer_product(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines per customer and product name, sorted by customer."""
    return (
        customer_orders.join(broadcast_if_small(pizza_names), "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def largest_delivered_order(customer_orders: DataFrame, trips: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` orders with the most delivered lines; ties go to the smaller order id."""
    lines = customer_orders.groupBy("order_id").agg(count_lines(customer_orders).alias("_c"))
    pairs = lines.join(delivered_records(trips), "order_id").select(
        "order_id", (F.col("_c") * F.col("_k")).alias("pizza_delivered")
    )
    return pairs.orderBy(F.desc("pizza_delivered"), F.asc("order_id")).limit(k)


def _delivered_changes(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer, delivered line pairs split by kind of change."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_pairs(lines, trips, "customer_id", atleast_1_change=changed, no_change=~changed, _both=both)


def changed_vs_unchanged(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer, delivered lines with at least one change and with none."""
    return (
        _delivered_changes(lines, trips)
        .drop("_both")
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def delivered_with_both_changes(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer, delivered lines with both exclusions and extras; no zero rows."""
    return (
        _delivered_changes(lines, trips)
        .where(F.col("_both") > 0)
        .select("customer_id", F.col("_both").alias("pizzas_delivered_with_both_changed"))
    )


def volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Lines per hour of day (0-23), sorted by hour."""
    return (
        customer_orders.groupBy(F.hour("order_time").cast("int").alias("hour_of_day"))
        .agg(count_lines(customer_orders).alias("total_volume"))
        .select("total_volume", "hour_of_day")
        .orderBy("hour_of_day")
    )


def volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Lines per weekday (Sunday = 0), sorted by day."""
    return (
        customer_orders.groupBy(weekday_sunday0(F.col("order_time")).alias("day"))
        .agg(count_lines(customer_orders).alias("total_volume"))
        .select("total_volume", "day")
        .orderBy("day")
    )


def weekday_hour_volume(customer_orders: DataFrame) -> DataFrame:
    """Lines per weekday and hour: the weekly demand grid."""
    return customer_orders.groupBy(
        weekday_sunday0(F.col("order_time")).alias("day"), F.hour("order_time").cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("total_volume"))


def reconcile_orders_trips(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders whose lines and dispatch records do not match one to one."""
    lines = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    records = runner_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("trip_records"))
    joined = lines.join(records, "order_id", "full").select(
        "order_id",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("trip_records", F.lit(0)).alias("trip_records"),
    )
    issue = (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(F.col("trip_records") == 0, "no_trip")
        .when(F.col("trip_records") > 1, "several_records")
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())


def cancellation_reasons(trips: DataFrame) -> DataFrame:
    """Records and orders per cancellation reason, spellings merged."""
    return (
        trips.where(F.col("cancellation").isNotNull())
        .groupBy(normalised_reason("cancellation").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders"))
    )


def customer_cancellation_share(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer: orders, cancelled orders, their share, and whether all were cancelled."""
    cancelled = trips.groupBy("order_id").agg(F.bool_or(cancelled_flag("cancellation")).alias("_cancelled"))
    orders = (
        customer_orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
    )
    per_customer = (
        orders.join(cancelled, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_cancelled")).alias("cancelled_orders"))
    )
    return per_customer.select(
        "customer_id",
        "orders",
        "cancelled_orders",
        (F.col("cancelled_orders") / F.col("orders")).alias("share"),
        (F.col("cancelled_orders") == F.col("orders")).alias("all_cancelled"),
    )


def product_pair_counts(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Orders containing each pair of different products.

    Each order is first reduced to its sorted set of distinct known products, which
    is bounded by the size of the product table; the pairs of that set are counted
    with map-side partial aggregation, so the shuffle carries at most one row per
    pair and task.
    """
    known = customer_orders.join(broadcast_if_small(pizza_names.select("pizza_id"), bound_by=pizza_names), "pizza_id")
    baskets = known.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_id")).alias("_items"))
    pairs = F.flatten(
        F.transform(
            "_items",
            lambda a, i: F.transform(F.slice("_items", i + 2, F.size("_items")), lambda b: F.struct(a.alias("pizza_a"), b.alias("pizza_b"))),
        )
    )
    return (
        baskets.select(F.explode(pairs).alias("_p"))
        .groupBy(F.col("_p.pizza_a").alias("pizza_a"), F.col("_p.pizza_b").alias("pizza_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def customer_order_cadence(customer_orders: DataFrame) -> DataFrame:
    """Per delivery customer: orders, first and last order time, and mean days between orders.

    The mean gap is (last - first) / (orders - 1), so it needs no window over a
    customer's orders and a customer with a large share of all orders costs one
    partial aggregate like any other. Orders are counted once each, at their
    earliest line.
    """
    per_order = (
        customer_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_time").alias("_t"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("_t").alias("first_order"), F.max("_t").alias("last_order")
    )
    gap = F.timestamp_diff("SECOND", F.col("first_order"), F.col("last_order")) / ((F.col("orders") - 1) * 86400)
    return per_customer.withColumn("mean_days_between_orders", F.when(F.col("orders") > 1, gap))


# Jobs over the raw tables under a root folder.


def items_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    return items_ordered(RawTables(spark, root).customer_orders)


def unique_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders(RawTables(spark, root).customer_orders)


def deliveries_per_runner_job(spark: SparkSession, root: str) -> DataFrame:
    return deliveries_per_runner(clean_trips(RawTables(spark, root).runner_orders))


def delivered_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return delivered_per_product(t.customer_orders, clean_trips(t.runner_orders), t.pizza_names)


def ordered_per_customer_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ordered_per_customer_product(t.customer_orders, t.pizza_names)


def largest_delivered_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return largest_delivered_order(t.customer_orders, clean_trips(t.runner_orders))


def changed_vs_unchanged_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return changed_vs_unchanged(clean_order_lines(t.customer_orders), clean_trips(t.runner_orders))


def delivered_with_both_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return delivered_with_both_changes(clean_order_lines(t.customer_orders), clean_trips(t.runner_orders))


def volume_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_hour(RawTables(spark, root).customer_orders)


def volume_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_weekday(RawTables(spark, root).customer_orders)


def weekday_hour_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_volume(RawTables(spark, root).customer_orders)


def reconcile_orders_trips_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reconcile_orders_trips(t.customer_orders, t.runner_orders)


def cancellation_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_reasons(clean_trips(RawTables(spark, root).runner_orders))


def customer_cancellation_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_cancellation_share(t.customer_orders, clean_trips(t.runner_orders))


def customer_order_cadence_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_cadence(RawTables(spark, root).customer_orders)


def product_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_pair_counts(t.customer_orders, t.pizza_names)


# Specification SQL (DuckDB dialect) stating what each query returns.

_DELIVERED_PAIRS = f"""WITH {TRIPS_CTE}, {LINES_CTE},
pairs AS (SELECT l.* FROM lines l JOIN trips t ON l.order_id = t.order_id WHERE t.distance > 0)"""

ITEMS_ORDERED_SQL = "SELECT count(*) AS pizzas_ordered FROM customer_orders"

UNIQUE_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS unique_orders FROM customer_orders"

DELIVERIES_PER_RUNNER_SQL = f"""WITH {TRIPS_CTE}
SELECT runner_id, count(DISTINCT order_id) AS order_delivered FROM trips WHERE distance > 0 GROUP BY runner_id"""

DELIVERED_PER_PRODUCT_SQL = f"""{_DELIVERED_PAIRS}
SELECT n.pizza_name, count(*) AS pizza_delivered
FROM pairs p JOIN pizza_names n ON p.pizza_id = n.pizza_id GROUP BY n.pizza_name"""

ORDERED_PER_CUSTOMER_PRODUCT_SQL = """
SELECT c.customer_id, n.pizza_name, count(*) AS pizza_ordered
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name ORDER BY c.customer_id NULLS LAST"""

LARGEST_DELIVERED_ORDER_SQL = f"""{_DELIVERED_PAIRS}
SELECT order_id, count(*) AS pizza_delivered FROM pairs GROUP BY order_id
ORDER BY pizza_delivered DESC, order_id LIMIT 1"""

CHANGED_VS_UNCHANGED_SQL = f"""{_DELIVERED_PAIRS}
SELECT customer_id,
       count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS atleast_1_change,
       count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS no_change
FROM pairs GROUP BY customer_id ORDER BY customer_id NULLS LAST"""

DELIVERED_WITH_BOTH_CHANGES_SQL = f"""{_DELIVERED_PAIRS}
SELECT customer_id, count(*) AS pizzas_delivered_with_both_changed
FROM pairs WHERE exclusions IS NOT NULL AND extras IS NOT NULL GROUP BY customer_id"""

VOLUME_BY_HOUR_SQL = """
SELECT count(*) AS total_volume, CAST(hour(order_time) AS INTEGER) AS hour_of_day
FROM customer_orders GROUP BY 2 ORDER BY 2"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT count(*) AS total_volume, CAST(dayofweek(order_time) AS INTEGER) AS day
FROM customer_orders GROUP BY 2 ORDER BY 2"""

WEEKDAY_HOUR_VOLUME_SQL = """
SELECT CAST(dayofweek(order_time) AS INTEGER) AS day, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       count(*) AS total_volume
FROM customer_orders GROUP BY 1, 2"""

RECONCILE_ORDERS_TRIPS_SQL = """
WITH l AS (SELECT order_id, count(*) AS line_count FROM customer_orders GROUP BY order_id),
r AS (SELECT order_id, count(*) AS trip_records FROM runner_orders GROUP BY order_id),
j AS (SELECT coalesce(l.order_id, r.order_id) AS order_id, coalesce(line_count, 0) AS line_count,
             coalesce(trip_records, 0) AS trip_records
      FROM l FULL OUTER JOIN r ON l.order_id = r.order_id)
SELECT order_id, line_count, trip_records,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN trip_records = 0 THEN 'no_trip'
            WHEN trip_records > 1 THEN 'several_records' END AS issue
FROM j WHERE line_count = 0 OR trip_records <> 1"""

CANCELLATION_REASONS_SQL = rf"""WITH {TRIPS_CTE}
SELECT lower(trim(regexp_replace(cancellation, '\s+', ' ', 'g'))) AS reason,
       count(*) AS records, count(DISTINCT order_id) AS orders
FROM trips WHERE cancellation IS NOT NULL GROUP BY 1"""

CUSTOMER_CANCELLATION_SHARE_SQL = f"""WITH {TRIPS_CTE},
cancelled AS (SELECT order_id, bool_or(coalesce(contains(lower(cancellation), 'cancel'), false)) AS c
              FROM trips GROUP BY order_id),
orders AS (SELECT DISTINCT order_id, customer_id FROM customer_orders WHERE customer_id IS NOT NULL),
per AS (SELECT o.customer_id, count(*) AS orders, count(*) FILTER (WHERE c) AS cancelled_orders
        FROM orders o LEFT JOIN cancelled x ON o.order_id = x.order_id GROUP BY o.customer_id)
SELECT customer_id, orders, cancelled_orders, cancelled_orders / orders AS share,
       cancelled_orders = orders AS all_cancelled
FROM per"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH items AS (SELECT DISTINCT c.order_id, c.pizza_id FROM customer_orders c
               JOIN pizza_names n ON c.pizza_id = n.pizza_id)
SELECT a.pizza_id AS pizza_a, b.pizza_id AS pizza_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id
GROUP BY 1, 2"""

CUSTOMER_ORDER_CADENCE_SQL = """
WITH o AS (SELECT customer_id, order_id, min(order_time) AS t FROM customer_orders
           WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, count(*) AS orders, min(t) AS first_order, max(t) AS last_order FROM o GROUP BY 1)
SELECT customer_id, orders, first_order, last_order,
       CASE WHEN orders > 1 THEN date_diff('second', first_order, last_order) / ((orders - 1) * 86400) END
         AS mean_days_between_orders
FROM c"""
