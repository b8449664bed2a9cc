"""Courier performance: sign-ups, pickup waits, distances, speeds and success rates.

Waits are whole seconds from order to pickup. Means that are rounded, or compared
exactly, are computed from integer or decimal sums divided once, so the result
does not depend on the order Spark adds rows in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import cancelled_flag
from kitchenledger.functions.numeric import (
    DISTANCE_DECIMAL,
    mean_minutes,
    minutes_2dp_half_away,
    whole_mean_half_even,
)
from kitchenledger.functions.timeparts import iso_week, seconds_between, week_monday
from kitchenledger.plans.cleaning import TRIPS_CTE, clean_trips
from kitchenledger.plans.shared import count_lines, order_times
from kitchenledger.sources.tables import RawTables


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Couriers registered per ISO week, with the Monday starting it."""
    d = F.col("registration_date")
    return (
        runners.groupBy(iso_week(d).alias("each_week"), week_monday(d).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("registered_runner"))
        .select("registered_runner", "each_week", "week_start")
    )


def _pickup_line_pairs(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Every picked-up trip record with every line of its order, lines grouped by order time.

    ``_c`` is the number of lines sharing that order time and ``_s`` the wait in seconds.
    """
    lines = customer_orders.groupBy("order_id", "order_time").agg(count_lines(customer_orders).alias("_c"))
    picked = trips.where(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    return picked.join(lines, "order_id").withColumn("_s", seconds_between(F.col("order_time"), F.col("pickup_time")))


def pickup_wait(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean pickup wait per courier over line pairs (orders with more lines weigh more).

    Rounded to 2 decimals with halves away from zero, exactly, and sorted ascending.
    """
    pairs = _pickup_line_pairs(customer_orders, trips)
    per_runner = pairs.groupBy("runner_id").agg(
        F.sum(F.col("_s") * F.col("_c")).alias("_total"), F.sum("_c").alias("_n")
    )
    return per_runner.select(
        "runner_id", minutes_2dp_half_away(F.col("_total"), F.col("_n")).alias("delivery_minutes")
    ).orderBy("delivery_minutes")


def _order_waits(customer_orders: DataFrame, trips: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct picked-up trips (by ``keys``) of orders with lines, with the wait ``_s``."""
    picked = trips.where(F.col("pickup_time").isNotNull()).select(*keys).distinct()
    return picked.join(order_times(customer_orders), "order_id").withColumn(
        "_s", seconds_between(F.col("_ot"), F.col("pickup_time"))
    )


def pickup_wait_per_order(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean pickup wait per courier with each dispatched order counted once."""
    waits = _order_waits(customer_orders, trips, ["runner_id", "order_id", "pickup_time"])
    per_runner = waits.groupBy("runner_id").agg(F.sum("_s").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return per_runner.select(
        "runner_id", minutes_2dp_half_away(F.col("_total"), F.col("_n")).alias("delivery_minutes")
    ).orderBy("delivery_minutes")


def prep_time_by_order_size(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Unrounded mean wait per number of pizzas (line pairs) in an order and wait group."""
    pairs = _pickup_line_pairs(customer_orders, trips)
    groups = pairs.groupBy("order_id", "_s").agg(F.sum("_c").alias("number_of_pizza"))
    return (
        groups.groupBy("number_of_pizza")
        .agg(mean_minutes(F.sum("_s"), F.count(F.lit(1))).alias("average_preparation_time"))
        .orderBy("number_of_pizza")
    )


def customer_distance(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean distance per customer over line-trip pairs, to a whole number (halves to even)."""
    lines = customer_orders.groupBy("order_id", "customer_id").agg(count_lines(customer_orders).alias("_c"))
    per_order = trips.groupBy("order_id").agg(
        F.sum(F.col("distance").cast(DISTANCE_DECIMAL)).alias("_d"), F.count("distance").alias("_nd")
    )
    per_customer = (
        lines.join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("_d") * F.col("_c")).alias("_total"), F.sum(F.col("_nd") * F.col("_c")).alias("_n"))
    )
    return per_customer.select("customer_id", whole_mean_half_even(F.col("_total"), F.col("_n")).alias("avg_distance"))


def customer_distance_per_order(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean distance per customer with each distinct trip distance of an order counted once."""
    orders = customer_orders.select("order_id", "customer_id").distinct()
    distances = trips.select("order_id", "distance").distinct()
    per_customer = (
        orders.join(distances, "order_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("distance").cast(DISTANCE_DECIMAL)).alias("_total"), F.count("distance").alias("_n"))
    )
    return per_customer.select("customer_id", whole_mean_half_even(F.col("_total"), F.col("_n")).alias("avg_distance"))


def duration_spread(trips: DataFrame) -> DataFrame:
    """Longest minus shortest delivery duration, in minutes."""
    return trips.agg((F.max("duration") - F.min("duration")).alias("diff_delivery_time"))


def trip_speed() -> F.Column:
    """km/h of one trip; NULL for a zero duration or a missing measure."""
    return F.when(F.col("duration") != 0, F.col("distance") / (F.col("duration") / 60))


def delivery_speed(trips: DataFrame) -> DataFrame:
    """Mean speed per courier, order and distance over trips with a duration."""
    return (
        trips.where(F.col("duration").isNotNull())
        .groupBy("runner_id", "order_id", "distance")
        .agg(F.avg(trip_speed()).alias("avg_speed"))
        .orderBy(F.asc_nulls_last("distance"), "order_id", "runner_id")
    )


def runner_success_rate(trips: DataFrame) -> DataFrame:
    """Percentage of each courier's dispatch records with a pickup time, highest first."""
    per_runner = trips.groupBy("runner_id").agg(
        F.count("pickup_time").alias("succesful_delivery"), F.count(F.lit(1)).alias("total_order")
    )
    return per_runner.withColumn(
        "pct_succesful_delivery", F.col("succesful_delivery") * 100 / F.col("total_order")
    ).orderBy(F.desc("pct_succesful_delivery"))


def runner_scorecard(runners: DataFrame, trips: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """One row per registered courier: records, deliveries, success rate, mean wait and speed.

    Dispatch records are read once and reduced to a row per courier and order. It keeps the
    distinct pickups and rides, mostly one of each, so repeated records count once.
    """
    ride = F.struct("distance", "duration")
    per_order = trips.where("runner_id IS NOT NULL").groupBy("runner_id", "order_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count("pickup_time").alias("_picked"),
        F.coalesce(F.bool_or(F.col("distance") > 0), F.lit(False)).alias("_delivered"),
        F.collect_set("pickup_time").alias("_pickups"),
        F.collect_set(F.when(F.col("distance").isNotNull() & (F.col("duration") > 0), ride)).alias("_rides"),
    )
    waited = F.aggregate("_pickups", F.lit(0).cast("bigint"), lambda total, p: total + seconds_between(F.col("_ot"), p))
    speeds = F.aggregate("_rides", F.lit(0.0), lambda total, r: total + r["distance"] / (r["duration"] / 60))
    per_runner = per_order.join(order_times(customer_orders), "order_id", "left").groupBy("runner_id").agg(
        F.sum("_records").alias("records"),
        F.count_if("_delivered").alias("delivered_orders"),
        F.sum("_picked").alias("_picked"),
        mean_minutes(F.sum(waited), F.sum(F.when(F.col("_ot").isNotNull(), F.size("_pickups")))).alias("mean_wait_minutes"),
        F.try_divide(F.sum(speeds), F.sum(F.size("_rides"))).alias("mean_speed_kmh"),
    )
    return runners.select("runner_id").join(per_runner, "runner_id", "left").select(
        "runner_id",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        (F.col("_picked") * 100 / F.col("records")).alias("success_pct"),
        "mean_wait_minutes",
        "mean_speed_kmh",
    )


def runner_weekly_trips(trips: DataFrame) -> DataFrame:
    """Delivered orders and kilometres per courier and pickup week (Monday start)."""
    delivered = trips.where((F.col("distance") > 0) & F.col("pickup_time").isNotNull()).select(
        "runner_id", week_monday(F.col("pickup_time")).alias("week_start"), "order_id", "distance"
    )
    return (
        delivered.distinct()
        .groupBy("runner_id", "week_start")
        .agg(
            F.count_distinct("order_id").alias("delivered_orders"),
            F.sum(F.col("distance").cast(DISTANCE_DECIMAL)).cast("double").alias("total_km"),
        )
    )


def courier_daily_workload(trips: DataFrame) -> DataFrame:
    """Per courier and pickup day: records picked up, delivered orders, kilometres and minutes on the road.

    Kilometres and minutes are summed exactly over distinct delivered
    (order, distance, duration) trips, so repeated records count once.
    """
    picked = trips.where(F.col("pickup_time").isNotNull()).withColumn("pickup_day", F.to_date("pickup_time"))
    distinct_trips = picked.groupBy("runner_id", "pickup_day", "order_id", "distance", "duration").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    delivered = F.col("distance") > 0
    return distinct_trips.groupBy("runner_id", "pickup_day").agg(
        F.sum("_copies").alias("records"),
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("distance").cast(DISTANCE_DECIMAL))).cast("double"), F.lit(0.0)).alias("km"),
        F.coalesce(
            F.sum(F.when(delivered, F.col("duration").cast(DISTANCE_DECIMAL))).cast("double"), F.lit(0.0)
        ).alias("minutes_on_road"),
    )


def daily_delivery_kpis(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Per order day: lines, orders, delivered and cancelled orders, and mean pickup wait.

    Lines collapse to one row per order and day, trips to one row per order; the
    two meet in a single order-keyed join.
    """
    days = customer_orders.groupBy("order_id", F.to_date("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("order_time").alias("_ot")
    )
    flags = trips.groupBy("order_id").agg(
        F.bool_or(F.col("distance") > 0).alias("_delivered"),
        F.bool_or(cancelled_flag("cancellation")).alias("_cancelled"),
        F.min("pickup_time").alias("_pickup"),
    )
    joined = days.join(flags, "order_id", "left").withColumn("_s", seconds_between(F.col("_ot"), F.col("_pickup")))
    return joined.groupBy("order_day").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("_delivered"), F.lit(False))).alias("delivered_orders"),
        F.count_if(F.coalesce(F.col("_cancelled"), F.lit(False))).alias("cancelled_orders"),
        mean_minutes(F.sum("_s"), F.count("_s")).alias("mean_wait_minutes"),
    )


# Jobs over the raw tables under a root folder.


def weekly_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_signups(RawTables(spark, root).runners)


def pickup_wait_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return pickup_wait(t.customer_orders, clean_trips(t.runner_orders))


def pickup_wait_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return pickup_wait_per_order(t.customer_orders, clean_trips(t.runner_orders))


def prep_time_by_order_size_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return prep_time_by_order_size(t.customer_orders, clean_trips(t.runner_orders))


def customer_distance_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_distance(t.customer_orders, clean_trips(t.runner_orders))


def customer_distance_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_distance_per_order(t.customer_orders, clean_trips(t.runner_orders))


def duration_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_spread(clean_trips(RawTables(spark, root).runner_orders))


def delivery_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speed(clean_trips(RawTables(spark, root).runner_orders))


def runner_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_success_rate(clean_trips(RawTables(spark, root).runner_orders))


def runner_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return runner_scorecard(t.runners, clean_trips(t.runner_orders), t.customer_orders)


def runner_weekly_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_weekly_trips(clean_trips(RawTables(spark, root).runner_orders))


def courier_daily_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return courier_daily_workload(clean_trips(RawTables(spark, root).runner_orders))


def daily_delivery_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return daily_delivery_kpis(t.customer_orders, clean_trips(t.runner_orders))


# Specification SQL (DuckDB dialect) stating what each query returns.

_ROUND_MINUTES = "sign(total) * ((10 * abs(total) + 3 * n) // (6 * n)) / 100"

_ORDER_TIMES = "order_times AS (SELECT order_id, min(order_time) AS ot FROM customer_orders GROUP BY order_id)"

WEEKLY_SIGNUPS_SQL = """
SELECT count(*) AS registered_runner, CAST(weekofyear(registration_date) AS INTEGER) AS each_week,
       CAST(date_trunc('week', registration_date) AS DATE) AS week_start
FROM runners GROUP BY 2, 3"""

PICKUP_WAIT_SQL = f"""WITH {TRIPS_CTE},
agg AS (SELECT t.runner_id, CAST(sum(date_diff('second', c.order_time, t.pickup_time)) AS BIGINT) AS total,
               count(*) AS n
        FROM trips t JOIN customer_orders c ON t.order_id = c.order_id
        WHERE t.pickup_time IS NOT NULL GROUP BY t.runner_id)
SELECT runner_id, {_ROUND_MINUTES} AS delivery_minutes FROM agg ORDER BY delivery_minutes"""

PICKUP_WAIT_PER_ORDER_SQL = f"""WITH {TRIPS_CTE}, {_ORDER_TIMES},
obs AS (SELECT DISTINCT runner_id, order_id, pickup_time FROM trips WHERE pickup_time IS NOT NULL),
agg AS (SELECT o.runner_id, CAST(sum(date_diff('second', ot.ot, o.pickup_time)) AS BIGINT) AS total,
               count(*) AS n
        FROM obs o JOIN order_times ot ON o.order_id = ot.order_id GROUP BY o.runner_id)
SELECT runner_id, {_ROUND_MINUTES} AS delivery_minutes FROM agg ORDER BY delivery_minutes"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""WITH {TRIPS_CTE},
pairs AS (SELECT t.order_id, date_diff('second', c.order_time, t.pickup_time) AS s
          FROM trips t JOIN customer_orders c ON t.order_id = c.order_id WHERE t.pickup_time IS NOT NULL),
groups AS (SELECT order_id, s, count(*) AS number_of_pizza FROM pairs GROUP BY order_id, s)
SELECT number_of_pizza, CAST(sum(s) AS BIGINT) / (count(*) * 60) AS average_preparation_time
FROM groups GROUP BY number_of_pizza ORDER BY number_of_pizza"""

CUSTOMER_DISTANCE_SQL = f"""WITH {TRIPS_CTE}
SELECT c.customer_id,
       CASE WHEN count(t.distance) > 0 THEN
         round_even(CAST(sum(CAST(t.distance AS DECIMAL(18, 6))) AS DOUBLE) / count(t.distance), 0) END
         AS avg_distance
FROM customer_orders c JOIN trips t ON c.order_id = t.order_id GROUP BY c.customer_id"""

CUSTOMER_DISTANCE_PER_ORDER_SQL = f"""WITH {TRIPS_CTE},
orders AS (SELECT DISTINCT order_id, customer_id FROM customer_orders),
dists AS (SELECT DISTINCT order_id, distance FROM trips)
SELECT o.customer_id,
       CASE WHEN count(d.distance) > 0 THEN
         round_even(CAST(sum(CAST(d.distance AS DECIMAL(18, 6))) AS DOUBLE) / count(d.distance), 0) END
         AS avg_distance
FROM orders o JOIN dists d ON o.order_id = d.order_id GROUP BY o.customer_id"""

DURATION_SPREAD_SQL = f"""WITH {TRIPS_CTE}
SELECT max(duration) - min(duration) AS diff_delivery_time FROM trips"""

_SPEED = "CASE WHEN duration <> 0 THEN distance / (duration / 60) END"

DELIVERY_SPEED_SQL = f"""WITH {TRIPS_CTE}
SELECT runner_id, order_id, distance, avg({_SPEED}) AS avg_speed
FROM trips WHERE duration IS NOT NULL GROUP BY 1, 2, 3 ORDER BY distance NULLS LAST"""

RUNNER_SUCCESS_RATE_SQL = f"""WITH {TRIPS_CTE}
SELECT runner_id, count(pickup_time) AS succesful_delivery, count(*) AS total_order,
       100 * count(pickup_time) / count(*) AS pct_succesful_delivery
FROM trips GROUP BY runner_id ORDER BY pct_succesful_delivery DESC"""

RUNNER_SCORECARD_SQL = f"""WITH {TRIPS_CTE}, {_ORDER_TIMES},
rec AS (SELECT runner_id, count(*) AS records, count(DISTINCT order_id) FILTER (WHERE distance > 0) AS delivered,
               count(pickup_time) AS picked FROM trips GROUP BY runner_id),
obs AS (SELECT DISTINCT runner_id, order_id, pickup_time FROM trips WHERE pickup_time IS NOT NULL),
waits AS (SELECT o.runner_id, CAST(sum(date_diff('second', ot.ot, o.pickup_time)) AS BIGINT) / (count(*) * 60) AS w
          FROM obs o JOIN order_times ot ON o.order_id = ot.order_id GROUP BY o.runner_id),
speeds AS (SELECT runner_id, avg(distance / (duration / 60)) AS v
           FROM (SELECT DISTINCT runner_id, order_id, distance, duration FROM trips
                 WHERE distance IS NOT NULL AND duration > 0) GROUP BY runner_id)
SELECT r.runner_id, coalesce(rec.records, 0) AS records, coalesce(rec.delivered, 0) AS delivered_orders,
       CASE WHEN coalesce(rec.records, 0) > 0 THEN 100 * rec.picked / rec.records END AS success_pct,
       waits.w AS mean_wait_minutes, speeds.v AS mean_speed_kmh
FROM runners r LEFT JOIN rec ON r.runner_id = rec.runner_id
LEFT JOIN waits ON r.runner_id = waits.runner_id LEFT JOIN speeds ON r.runner_id = speeds.runner_id"""

RUNNER_WEEKLY_TRIPS_SQL = f"""WITH {TRIPS_CTE},
d AS (SELECT DISTINCT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start, order_id, distance
      FROM trips WHERE distance > 0 AND pickup_time IS NOT NULL)
SELECT runner_id, week_start, count(DISTINCT order_id) AS delivered_orders,
       CAST(sum(CAST(distance AS DECIMAL(18, 6))) AS DOUBLE) AS total_km
FROM d GROUP BY 1, 2"""

DAILY_DELIVERY_KPIS_SQL = f"""WITH {TRIPS_CTE},
days AS (SELECT order_id, CAST(order_time AS DATE) AS order_day, count(*) AS lines, min(order_time) AS ot
         FROM customer_orders GROUP BY 1, 2),
flags AS (SELECT order_id, bool_or(distance > 0) AS delivered,
                 bool_or(coalesce(contains(lower(cancellation), 'cancel'), false)) AS cancelled,
                 min(pickup_time) AS pickup
          FROM trips GROUP BY order_id)
SELECT d.order_day, CAST(sum(d.lines) AS BIGINT) AS lines, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(f.delivered, false)) AS delivered_orders,
       count(*) FILTER (WHERE coalesce(f.cancelled, false)) AS cancelled_orders,
       CASE WHEN count(f.pickup) > 0 THEN
         CAST(sum(date_diff('second', d.ot, f.pickup)) AS BIGINT) / (count(f.pickup) * 60) END AS mean_wait_minutes
FROM days d LEFT JOIN flags f ON d.order_id = f.order_id GROUP BY d.order_day"""

COURIER_DAILY_WORKLOAD_SQL = f"""WITH {TRIPS_CTE},
p AS (SELECT *, CAST(pickup_time AS DATE) AS pickup_day FROM trips WHERE pickup_time IS NOT NULL),
r AS (SELECT runner_id, pickup_day, count(*) AS records FROM p GROUP BY 1, 2),
d AS (SELECT runner_id, pickup_day, count(DISTINCT order_id) AS delivered_orders,
             CAST(sum(CAST(distance AS DECIMAL(18, 6))) AS DOUBLE) AS km,
             CAST(sum(CAST(duration AS DECIMAL(18, 6))) AS DOUBLE) AS minutes_on_road
      FROM (SELECT DISTINCT runner_id, pickup_day, order_id, distance, duration FROM p WHERE distance > 0)
      GROUP BY 1, 2)
SELECT r.runner_id, r.pickup_day, r.records, coalesce(d.delivered_orders, 0) AS delivered_orders,
       coalesce(d.km, 0.0) AS km, coalesce(d.minutes_on_road, 0.0) AS minutes_on_road
FROM r LEFT JOIN d ON r.runner_id IS NOT DISTINCT FROM d.runner_id AND r.pickup_day = d.pickup_day"""
