"""Delivery service levels: each order's way to the door, the kitchen's load, and couriers' time on shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import cancelled_flag
from kitchenledger.functions.timeparts import hour_start
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.plans.cleaning import TRIPS_CTE, clean_trips
from kitchenledger.plans.shared import order_times
from kitchenledger.session import checkpoint_root, dataset_path
from kitchenledger.sources.sinks import publish_tables, read_published
from kitchenledger.sources.tables import RawTables

HOUR = 3_600_000_000
MINUTE = 60_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(moment: str | Column) -> Column:
    """Microseconds since 1970 of a time without zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(moment) if isinstance(moment, str) else moment)


def _minutes(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / MINUTE


def order_journeys(customer_orders: DataFrame, trips: DataFrame, quotes: DataFrame, dropoffs: DataFrame) -> DataFrame:
    """One row per order from checkout to the door; what an order lacks is NULL.

    Each table is reduced to one row per order before the joins, so repeated lines,
    dispatch records and drop-offs neither multiply rows nor crowd one task.
    """
    orders = customer_orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizzas")
    )
    # The earliest pickup, and of its couriers the smallest; one without a courier comes last.
    pickup = F.struct("pickup_time", F.col("runner_id").isNull(), "runner_id")
    dispatched = trips.groupBy("order_id").agg(
        F.min(F.when(F.col("pickup_time").isNotNull(), pickup)).alias("_first"),
        F.bool_or(cancelled_flag("cancellation")).alias("_cancelled"),
    )
    quoted = quotes.groupBy("order_id").agg(F.min("quoted_minutes").alias("quoted_minutes"))
    delivered = dropoffs.groupBy("order_id").agg(F.min("delivered_at").alias("delivered_at"))
    joined = orders.join(dispatched, "order_id", "left").join(quoted, "order_id", "left").join(delivered, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_time", "pizzas", "_first.runner_id", "_first.pickup_time", "delivered_at",
        "quoted_minutes", F.coalesce("_cancelled", F.lit(False)).alias("cancelled"),
        _minutes("order_time", "_first.pickup_time").alias("wait_minutes"),
        _minutes("order_time", "delivered_at").alias("door_to_door_minutes"),
    ).withColumn("late", F.col("door_to_door_minutes") > F.col("quoted_minutes"))


def quote_outcomes(journeys: DataFrame) -> DataFrame:
    """Per quoted time, how many orders were cancelled or late, and the mean time they took."""
    return journeys.where("quoted_minutes IS NOT NULL").groupBy("quoted_minutes").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("cancelled").alias("cancelled_orders"),
        (F.count_if("cancelled") / F.count(F.lit(1))).alias("cancelled_share"),
        F.count("door_to_door_minutes").alias("timed_orders"),
        F.count_if("late").alias("late_orders"),
        F.avg("door_to_door_minutes").alias("mean_minutes"),
    )


def late_deliveries(times: DataFrame, quotes: DataFrame) -> DataFrame:
    """Orders that took longer from ``order_time`` to ``delivered_at`` than quoted, and by how many minutes."""
    quoted = quotes.groupBy("order_id").agg(F.min("quoted_minutes").alias("quoted_minutes"))
    late = _minutes("order_time", "delivered_at") - F.col("quoted_minutes")
    return times.join(quoted, "order_id").withColumn("minutes_late", late).where("minutes_late > 0").select(
        "order_id", "order_time", "delivered_at", "quoted_minutes", "minutes_late"
    )


def overdue_orders(states: DataFrame, quotes: DataFrame) -> DataFrame:
    """Orders past their quoted time, as of the latest order, that are neither delivered nor cancelled.

    ``states`` has a row for each order seen anywhere: its first and last ``order_time``, and
    whether it was ``picked_up``, ``delivered`` and ``cancelled``.
    """
    now = states.agg(F.max("last_time")).scalar()
    quoted = quotes.where("quoted_minutes IS NOT NULL").groupBy("order_id").agg(F.min("quoted_minutes").alias("_quoted"))
    due = F.col("order_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_quoted"))
    waiting = states.where("order_time IS NOT NULL AND NOT delivered AND NOT cancelled")
    return waiting.join(quoted, "order_id").withColumn("due_at", due).where(F.col("due_at") < now).select(
        "order_id", "order_time", "due_at", "picked_up"
    )


def kitchen_peak_load(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day the most pizzas in the kitchen at once, and the first moment with so many.

    An order's pizzas are there from its order time until its first pickup. Arrivals and
    departures are summed per moment. Running totals are taken over the clock hours, of which
    a calendar has few, and then within each hour, so no task holds the whole history.
    """
    checkpoint_root(customer_orders.sparkSession)
    left = trips.groupBy("order_id").agg(F.min("pickup_time").alias("_left"))
    change = lambda moment, pizzas: F.struct(F.col(moment).alias("moment"), pizzas.alias("change"))
    stays = order_times(customer_orders).join(left, "order_id").where(F.col("_left") > F.col("_ot"))
    changes = (
        stays.select(F.inline(F.array(change("_ot", F.col("_lines")), change("_left", -F.col("_lines")))))
        .groupBy("moment").agg(F.sum("change").alias("change")).checkpoint()
    )
    # Pizzas that wait over midnight are a load of the new day from its first moment on.
    days = changes.agg(F.min(F.to_date("moment")).alias("_first"), F.max(F.to_date("moment")).alias("_last")).where("_first IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("_first", "_last")).alias("_day")).select(
        F.col("_day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change")
    )
    moments = changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change")).withColumn("_hour", hour_start(F.col("moment")))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("_hour").agg(F.sum("change").alias("_change"))
    carried = hours.select("_hour", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("_carried"))
    load = F.col("_carried") + F.sum("change").over(Window.partitionBy("_hour").orderBy("moment"))
    loads = moments.join(broadcast_if_small(carried), "_hour").withColumn("_load", load).where("_load > 0")
    return (
        loads.groupBy(F.to_date("moment").alias("kitchen_day")).agg(F.min(F.struct(-F.col("_load"), "moment")).alias("_peak"))
        .select("kitchen_day", (-F.col("_peak.col1")).alias("peak_pizzas"), F.col("_peak.moment").alias("peak_at"))
    )


def trips_by_shift(shifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Each trip with the latest of its courier's shifts that was running at the pickup, or NULLs.

    Shifts meet trips by courier and clock hour. A shift is laid out over the hours between the
    courier's first and last trip only, so one that was never closed properly stays small.
    """
    hour = F.floor(_micros("pickup_time") / HOUR)
    started = (
        trips.where("runner_id IS NOT NULL AND pickup_time IS NOT NULL")
        .select("order_id", "runner_id", "pickup_time").distinct().withColumn("_hour", hour)
    )
    active = started.groupBy("runner_id").agg(F.min("_hour").alias("_first"), F.max("_hour").alias("_last"))
    first = F.greatest("_first", F.floor(_micros("login_time") / HOUR))
    last = F.least("_last", F.floor((_micros("logout_time") - 1) / HOUR))
    running = (
        shifts.where("logout_time > login_time").select("runner_id", "login_time", "logout_time").distinct()
        .join(broadcast_if_small(active), "runner_id").where(first <= last)
        .select(F.col("runner_id").alias("_runner"), "login_time", "logout_time", F.explode(F.sequence(first, last)).alias("_at"))
    )
    same = (
        (F.col("runner_id") == F.col("_runner")) & (F.col("_hour") == F.col("_at"))
        & (F.col("login_time") <= F.col("pickup_time")) & (F.col("pickup_time") < F.col("logout_time"))
    )
    shift = F.max(F.when(F.col("login_time").isNotNull(), F.struct("login_time", "logout_time"))).alias("_shift")
    return started.join(running, same, "left").groupBy("order_id", "runner_id", "pickup_time").agg(shift).select(
        "order_id", "runner_id", "pickup_time", "_shift.login_time", "_shift.logout_time"
    )


def _shift_spans(shifts: DataFrame) -> DataFrame:
    return shifts.select("runner_id", _micros("login_time").alias("_from"), _micros("logout_time").alias("_to"))


def _covered(spans: DataFrame, *kind: str) -> DataFrame:
    """Microseconds covered by the spans (``_from``, ``_to``) in each clock hour, overlaps once.

    Spans are cut at the hours, so the window that finds overlaps holds one courier's
    hour and never all their history.
    """
    keys = ["runner_id", *kind, "_hour"]
    last = F.floor((F.col("_to") - 1) / HOUR)
    pieces = spans.where("_to > _from").select(
        "*", F.explode(F.sequence(F.floor(F.col("_from") / HOUR), last)).alias("_hour")
    ).select(
        *keys,
        F.greatest("_from", F.col("_hour") * HOUR).alias("_from"), F.least("_to", (F.col("_hour") + 1) * HOUR).alias("_to"),
    ).distinct()
    earlier = Window.partitionBy(*keys).orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("_to") - F.greatest("_from", F.max("_to").over(earlier))
    return pieces.withColumn("_fresh", F.greatest(fresh, F.lit(0))).groupBy(*keys).agg(F.sum("_fresh").alias("_covered"))


def courier_shift_utilisation(shifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Share of each courier's logged-in time spent on trips.

    The time both logged in and on a trip is the time of either, taken from the sum of both.
    Trips are cut to the time from the courier's first login to their last logout, so an
    absurdly long one costs no more than that.
    """
    logged_in = _shift_spans(shifts)
    known = logged_in.where("_to > _from").groupBy("runner_id").agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"))
    pickup = _micros("pickup_time")
    left = (F.col("_last") - pickup).cast("double")
    on_trip = trips.where("pickup_time IS NOT NULL AND duration > 0").join(broadcast_if_small(known), "runner_id").select(
        "runner_id", F.greatest("_first", pickup).alias("_from"),
        (pickup + F.round(F.least(F.col("duration") * MINUTE, left)).cast("bigint")).alias("_to"),
    )
    spans = logged_in.withColumn("_kind", F.lit("shift")).unionByName(on_trip.withColumn("_kind", F.lit("trip")))
    either = spans.withColumn("_kind", F.explode(F.array("_kind", F.lit("either"))))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("_kind") == kind, F.col("_covered"))), F.lit(0))
    times = _covered(either, "_kind").groupBy("runner_id").agg(
        total("shift").alias("_in"), (total("shift") + total("trip") - total("either")).alias("_busy")
    )
    return times.where("_in > 0").select(
        "runner_id", (F.col("_in") / MINUTE).alias("logged_in_minutes"), (F.col("_busy") / MINUTE).alias("busy_minutes"),
        (F.col("_busy") / F.col("_in")).alias("utilisation"),
    )


def staffing_by_hour(shifts: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Couriers logged in, their minutes, and orders placed, per clock hour with any of them."""
    staffed = _covered(_shift_spans(shifts)).groupBy("_hour").agg(
        F.count("runner_id").alias("couriers"), (F.sum("_covered") / MINUTE).alias("courier_minutes")
    )
    placed = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("_placed"))
    orders = placed.groupBy(F.floor(_micros("_placed") / HOUR).alias("_hour")).agg(F.count(F.lit(1)).alias("orders"))
    start = _epoch() + F.make_dt_interval(F.lit(0), F.col("_hour").cast("int"))
    return staffed.join(orders, "_hour", "full").select(
        start.alias("hour_start"), F.coalesce("couriers", F.lit(0)).alias("couriers"),
        F.coalesce("courier_minutes", F.lit(0.0)).alias("courier_minutes"), F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def _journeys(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_journeys(t.customer_orders, clean_trips(t.runner_orders), t.order_quotes, t.order_dropoffs)


def order_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the journeys in place of those of the last run, and return them as written."""
    target = dataset_path(spark, "order-journeys", root)
    run_id = publish_tables(spark, target, {"journeys": _journeys(spark, root)})
    return read_published(spark, target, "journeys", run_id)


def quote_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return quote_outcomes(_journeys(spark, root))


def courier_shift_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return courier_shift_utilisation(t.runner_shifts, clean_trips(t.runner_orders))


def kitchen_peak_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return kitchen_peak_load(t.customer_orders, clean_trips(t.runner_orders))


def trips_by_shift_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return trips_by_shift(t.runner_shifts, clean_trips(t.runner_orders))


def staffing_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return staffing_by_hour(t.runner_shifts, t.customer_orders)


# Specification SQL (DuckDB dialect) stating what the journey queries return.

ORDER_JOURNEYS_SQL = f"""WITH {TRIPS_CTE},
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas FROM customer_orders GROUP BY 1),
p AS (SELECT order_id, min(pickup_time) AS pickup_time, coalesce(bool_or(lower(cancellation) LIKE '%cancel%'), false) AS cancelled
      FROM trips GROUP BY 1),
r AS (SELECT order_id, pickup_time, min(runner_id) AS runner_id FROM trips GROUP BY 1, 2),
d AS (SELECT order_id, min(delivered_at) AS delivered_at FROM order_dropoffs GROUP BY 1),
q AS (SELECT order_id, min(quoted_minutes) AS quoted_minutes FROM order_quotes GROUP BY 1)
SELECT o.order_id, customer_id, order_time, pizzas, runner_id, p.pickup_time, delivered_at, quoted_minutes,
       coalesce(cancelled, false) AS cancelled,
       date_diff('microsecond', order_time, p.pickup_time) / 6e7 AS wait_minutes,
       date_diff('microsecond', order_time, delivered_at) / 6e7 AS door_to_door_minutes,
       date_diff('microsecond', order_time, delivered_at) / 6e7 > quoted_minutes AS late
FROM o LEFT JOIN p USING (order_id) LEFT JOIN r ON r.order_id = o.order_id AND r.pickup_time = p.pickup_time
LEFT JOIN d ON d.order_id = o.order_id LEFT JOIN q ON q.order_id = o.order_id"""

QUOTE_OUTCOMES_SQL = f"""
SELECT quoted_minutes, count(*) AS orders, count_if(cancelled) AS cancelled_orders, count_if(cancelled) / count(*) AS cancelled_share,
       count(door_to_door_minutes) AS timed_orders, count(*) FILTER (WHERE late) AS late_orders, avg(door_to_door_minutes) AS mean_minutes
FROM ({ORDER_JOURNEYS_SQL}) WHERE quoted_minutes IS NOT NULL GROUP BY 1"""

KITCHEN_PEAK_LOAD_SQL = f"""WITH {TRIPS_CTE},
o AS (SELECT order_id, min(order_time) AS placed, count(*) AS n FROM customer_orders GROUP BY 1),
p AS (SELECT order_id, min(pickup_time) AS gone FROM trips GROUP BY 1),
d AS (SELECT placed, gone, n, unnest(generate_series(date_trunc('day', placed), gone - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM o JOIN p USING (order_id) WHERE gone > placed),
c AS (SELECT day, greatest(placed, day) AS moment, n FROM d
      UNION ALL SELECT day, least(gone, day + INTERVAL 1 DAY), -n FROM d),
m AS (SELECT day, moment, sum(sum(n)) OVER (PARTITION BY day ORDER BY moment) AS load FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY load DESC, moment) AS place FROM m)
SELECT CAST(day AS DATE) AS kitchen_day, load AS peak_pizzas, moment AS peak_at FROM r WHERE place = 1"""

TRIPS_BY_SHIFT_SQL = f"""WITH {TRIPS_CTE},
t AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM trips WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL),
s AS (SELECT * FROM runner_shifts WHERE logout_time > login_time),
r AS (SELECT t.*, login_time, logout_time,
             row_number() OVER (PARTITION BY order_id, t.runner_id, pickup_time ORDER BY login_time DESC, logout_time DESC) AS place
      FROM t LEFT JOIN s ON s.runner_id = t.runner_id AND login_time <= pickup_time AND pickup_time < logout_time)
SELECT order_id, runner_id, pickup_time, login_time, logout_time FROM r WHERE place = 1"""

OVERDUE_ORDERS_SQL = f"""WITH {TRIPS_CTE},
o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY 1),
t AS (SELECT order_id, count(pickup_time) > 0 AS picked_up, count(*) FILTER (WHERE lower(cancellation) LIKE '%cancel%') > 0 AS cancelled
      FROM trips GROUP BY 1)
SELECT o.order_id, order_time, order_time + to_minutes(quoted_minutes) AS due_at, coalesce(picked_up, false) AS picked_up
FROM o JOIN order_quotes q ON q.order_id = o.order_id LEFT JOIN t ON t.order_id = o.order_id
WHERE order_time + to_minutes(quoted_minutes) < (SELECT max(order_time) FROM customer_orders)
  AND NOT coalesce(cancelled, false) AND o.order_id NOT IN (SELECT order_id FROM order_dropoffs WHERE order_id IS NOT NULL)"""
