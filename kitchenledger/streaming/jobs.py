"""Streaming jobs: cleaning dispatch records, de-duplicating them, and running totals.

Each job has a ``start_*`` function returning the running queries (continuous
with a processing-time trigger, or draining what has arrived with
``available_now``), and a function that drains the stream and returns its result
as a batch DataFrame. Restarting with the same ``out_root`` resumes from the
checkpoints under it without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitchenledger.functions.cleaning import cancelled_flag, id_list
from kitchenledger.functions.timeparts import hour_start
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.plans import cleaning, ingredients, loyalty, service
from kitchenledger.plans.cleaning import TRIP_COLUMNS, clean_order_lines, clean_trips, quarantined_trips
from kitchenledger.schemas import CUSTOMER_ORDERS, DINER_PURCHASES, ORDER_DROPOFFS, RUNNER_ORDERS, TRIPS
from kitchenledger.session import dataset_path
from kitchenledger.sources.tables import read_table, table_path
from kitchenledger.streaming.sinks import append_to_files, latest_values, run_to_end, stream_source, upsert_changes


def _paths(out_root: str, name: str) -> tuple[str, str]:
    root = out_root.rstrip("/")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def start_clean_trips(
    spark: SparkSession,
    source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append cleaned records to ``trips`` and unparseable raw records to ``trips_quarantine``."""
    raw = stream_source(spark, source, RUNNER_ORDERS, max_files_per_trigger)
    trips, trips_ck = _paths(out_root, "trips")
    bad, bad_ck = _paths(out_root, "trips_quarantine")
    return [
        append_to_files(clean_trips(raw), trips, trips_ck, available_now, interval),
        append_to_files(quarantined_trips(raw), bad, bad_ck, available_now, interval),
    ]


def stream_clean_trips(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Cleaned dispatch records appended as they arrive, with unparseable ones quarantined; the trips sink once drained."""
    run_to_end(*start_clean_trips(spark, source, out_root))
    return _read_or_empty(spark, _paths(out_root, "trips")[0], TRIPS).select(*TRIP_COLUMNS)


def start_dispatch_dedup(
    spark: SparkSession,
    source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Pass each distinct raw record once; the state remembers every record seen."""
    raw = stream_source(spark, source, RUNNER_ORDERS, max_files_per_trigger)
    path, ck = _paths(out_root, "dispatch_records")
    return [append_to_files(raw.dropDuplicates(raw.columns), path, ck, available_now, interval)]


def stream_dispatch_dedup(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Each distinct raw dispatch record once, however far apart its copies arrive."""
    run_to_end(*start_dispatch_dedup(spark, source, out_root))
    return _read_or_empty(spark, _paths(out_root, "dispatch_records")[0], RUNNER_ORDERS)


def start_hourly_line_volume(
    spark: SparkSession,
    source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running line count per clock hour; late lines update their own hour."""
    lines = stream_source(spark, source, CUSTOMER_ORDERS, max_files_per_trigger)
    counts = lines.groupBy(hour_start(F.col("order_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_volume")
    )
    path, ck = _paths(out_root, "hourly_line_volume")
    return [upsert_changes(counts, ["hour_start"], path, ck, available_now, interval)]


def stream_hourly_line_volume(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Running line count per clock hour, late lines counted in their own hour."""
    run_to_end(*start_hourly_line_volume(spark, source, out_root))
    return _latest(spark, out_root, "hourly_line_volume", ["hour_start"], ["total_volume"],
                   "hour_start timestamp_ntz, total_volume bigint")


def start_runner_success(
    spark: SparkSession,
    source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running count of records and of records with a pickup, per courier."""
    trips = clean_trips(stream_source(spark, source, RUNNER_ORDERS, max_files_per_trigger))
    counts = trips.groupBy("runner_id").agg(
        F.count("pickup_time").alias("succesful_delivery"), F.count(F.lit(1)).alias("total_order")
    )
    path, ck = _paths(out_root, "runner_success")
    return [upsert_changes(counts, ["runner_id"], path, ck, available_now, interval)]


def stream_runner_success(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Courier success rates kept current as dispatch records arrive."""
    run_to_end(*start_runner_success(spark, source, out_root))
    current = _latest(spark, out_root, "runner_success", ["runner_id"], ["succesful_delivery", "total_order"],
                      "runner_id bigint, succesful_delivery bigint, total_order bigint")
    return current.withColumn("pct_succesful_delivery", F.col("succesful_delivery") * 100 / F.col("total_order"))


def start_customer_spend(
    spark: SparkSession,
    source: str,
    menu: DataFrame, out_root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running spend per customer, each purchase priced by a join to the fixed menu."""
    purchases = stream_source(spark, source, DINER_PURCHASES, max_files_per_trigger)
    spend = purchases.join(broadcast_if_small(menu.select("product_id", "price"), bound_by=menu), "product_id").groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total_spent")
    )
    path, ck = _paths(out_root, "customer_spend")
    return [upsert_changes(spend, ["customer_id"], path, ck, available_now, interval)]


def stream_customer_spend(spark: SparkSession, source: str, menu: DataFrame, out_root: str) -> DataFrame:
    """Customer spend kept current as purchases arrive, priced from the fixed menu."""
    run_to_end(*start_customer_spend(spark, source, menu, out_root))
    return _latest(spark, out_root, "customer_spend", ["customer_id"], ["total_spent"],
                   "customer_id string, total_spent bigint")


def start_points_balance(
    spark: SparkSession,
    source: str,
    menu: DataFrame, out_root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running loyalty points per customer, points computed once per dish on the menu."""
    purchases = stream_source(spark, source, DINER_PURCHASES, max_files_per_trigger)
    points_menu = menu.select("product_id", loyalty.dish_points().alias("_points"))
    balance = purchases.join(broadcast_if_small(points_menu, bound_by=menu), "product_id").groupBy("customer_id").agg(
        F.sum("_points").cast("bigint").alias("total_points")
    )
    path, ck = _paths(out_root, "points_balance")
    return [upsert_changes(balance, ["customer_id"], path, ck, available_now, interval)]


def stream_points_balance(spark: SparkSession, source: str, menu: DataFrame, out_root: str) -> DataFrame:
    """Loyalty point balances kept current as purchases arrive."""
    run_to_end(*start_points_balance(spark, source, menu, out_root))
    return _latest(spark, out_root, "points_balance", ["customer_id"], ["total_points"],
                   "customer_id string, total_points bigint")


def start_extra_counts(
    spark: SparkSession,
    source: str,
    pizza_toppings: DataFrame, out_root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running count of each known topping added as an extra."""
    lines = clean_order_lines(stream_source(spark, source, CUSTOMER_ORDERS, max_files_per_trigger))
    extras = lines.select(F.explode(id_list("extras")).alias("topping_id"))
    counts = extras.join(broadcast_if_small(pizza_toppings), "topping_id").groupBy("topping_name").agg(
        F.count(F.lit(1)).alias("added_extra")
    )
    path, ck = _paths(out_root, "extra_counts")
    return [upsert_changes(counts, ["topping_name"], path, ck, available_now, interval)]


def stream_extra_counts(spark: SparkSession, source: str, pizza_toppings: DataFrame, out_root: str) -> DataFrame:
    """Counts of known toppings added as extras, kept current as order lines arrive."""
    run_to_end(*start_extra_counts(spark, source, pizza_toppings, out_root))
    return _latest(spark, out_root, "extra_counts", ["topping_name"], ["added_extra"],
                   "topping_name string, added_extra bigint")


def start_order_times(
    spark: SparkSession,
    orders_source: str,
    dropoffs_source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Each order's earliest order and drop-off time so far.

    Both streams feed one aggregate instead of being joined, so an order's rows may
    arrive in any order and any time apart, and its state stays a single row.
    """
    lines = stream_source(spark, orders_source, CUSTOMER_ORDERS, max_files_per_trigger).select("order_id", "order_time")
    dropoffs = stream_source(spark, dropoffs_source, ORDER_DROPOFFS, max_files_per_trigger).select("order_id", "delivered_at")
    times = lines.unionByName(dropoffs, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.min("delivered_at").alias("delivered_at")
    )
    path, ck = _paths(out_root, "order_times")
    return [upsert_changes(times, ["order_id"], path, ck, available_now, interval)]


def stream_late_deliveries(
    spark: SparkSession, orders_source: str, dropoffs_source: str, order_quotes: DataFrame, out_root: str
) -> DataFrame:
    """Orders delivered later than quoted, corrected as earlier times arrive."""
    run_to_end(*start_order_times(spark, orders_source, dropoffs_source, out_root))
    times = _latest(spark, out_root, "order_times", ["order_id"], ["order_time", "delivered_at"],
                    "order_id bigint, order_time timestamp_ntz, delivered_at timestamp_ntz")
    return service.late_deliveries(times, order_quotes)


def start_order_states(
    spark: SparkSession,
    orders_source: str,
    dispatch_source: str,
    dropoffs_source: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """What is known of each order so far: when it was placed, and whether it was picked up, delivered or cancelled.

    All three streams feed one aggregate, so it makes no difference which of an order's rows
    comes first or how late the others are; repeated rows change nothing.
    """
    source = lambda path, schema: stream_source(spark, path, schema, max_files_per_trigger)
    lines = source(orders_source, CUSTOMER_ORDERS).select("order_id", "order_time")
    records = clean_trips(source(dispatch_source, RUNNER_ORDERS)).select(
        "order_id", F.col("pickup_time").isNotNull().alias("picked_up"), cancelled_flag("cancellation").alias("cancelled")
    )
    dropoffs = source(dropoffs_source, ORDER_DROPOFFS).select("order_id", F.lit(True).alias("delivered"))
    events = lines.unionByName(records, allowMissingColumns=True).unionByName(dropoffs, allowMissingColumns=True)
    ever = [F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in ("picked_up", "delivered", "cancelled")]
    states = events.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.max("order_time").alias("last_time"), *ever)
    path, ck = _paths(out_root, "order_states")
    return [upsert_changes(states, ["order_id"], path, ck, available_now, interval)]


def stream_overdue_orders(
    spark: SparkSession, orders_source: str, dispatch_source: str, dropoffs_source: str, order_quotes: DataFrame, out_root: str
) -> DataFrame:
    """Orders that should have arrived by now but are neither delivered nor cancelled; now is the latest order's time."""
    run_to_end(*start_order_states(spark, orders_source, dispatch_source, dropoffs_source, out_root))
    values = {"order_time": "timestamp_ntz", "last_time": "timestamp_ntz", "picked_up": "boolean", "delivered": "boolean", "cancelled": "boolean"}
    schema = ", ".join(["order_id bigint", *(f"{name} {kind}" for name, kind in values.items())])
    return service.overdue_orders(_latest(spark, out_root, "order_states", ["order_id"], list(values), schema), order_quotes)


def _latest(spark: SparkSession, out_root: str, name: str, keys, values, schema: str) -> DataFrame:
    path = _paths(out_root, name)[0]
    try:
        return latest_values(spark, path, keys, values)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Jobs streaming the raw tables under a root folder; each resumes from its own output folder.


def stream_clean_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_clean_trips(spark, table_path(root, "runner_orders"), dataset_path(spark, "stream-clean-trips", root))


def stream_dispatch_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_dispatch_dedup(spark, table_path(root, "runner_orders"), dataset_path(spark, "stream-dedup", root))


def stream_hourly_line_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_hourly_line_volume(spark, table_path(root, "customer_orders"), dataset_path(spark, "stream-hourly", root))


def stream_runner_success_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_runner_success(spark, table_path(root, "runner_orders"), dataset_path(spark, "stream-success", root))


def stream_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_customer_spend(
        spark, table_path(root, "diner_purchases"), read_table(spark, root, "menu"), dataset_path(spark, "stream-spend", root)
    )


def stream_points_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_points_balance(
        spark, table_path(root, "diner_purchases"), read_table(spark, root, "menu"), dataset_path(spark, "stream-points", root)
    )


def stream_extra_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_extra_counts(
        spark,
        table_path(root, "customer_orders"),
        read_table(spark, root, "pizza_toppings"),
        dataset_path(spark, "stream-extras", root),
    )


def stream_late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_late_deliveries(
        spark,
        table_path(root, "customer_orders"),
        table_path(root, "order_dropoffs"),
        read_table(spark, root, "order_quotes"),
        dataset_path(spark, "stream-late", root),
    )


def stream_overdue_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_overdue_orders(
        spark,
        *(table_path(root, name) for name in ("customer_orders", "runner_orders", "order_dropoffs")),
        read_table(spark, root, "order_quotes"),
        dataset_path(spark, "stream-overdue", root),
    )


# Specification SQL (DuckDB dialect): once the whole table has streamed, each result
# equals the batch answer.

STREAM_CLEAN_TRIPS_SQL = cleaning.CLEAN_TRIPS_SQL
STREAM_DISPATCH_DEDUP_SQL = "SELECT DISTINCT * FROM runner_orders"
STREAM_HOURLY_LINE_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS total_volume FROM customer_orders GROUP BY 1"""
STREAM_RUNNER_SUCCESS_SQL = f"""WITH {cleaning.TRIPS_CTE}
SELECT runner_id, count(pickup_time) AS succesful_delivery, count(*) AS total_order,
       100 * count(pickup_time) / count(*) AS pct_succesful_delivery
FROM trips GROUP BY runner_id"""
STREAM_CUSTOMER_SPEND_SQL = loyalty.CUSTOMER_SPEND_SQL
STREAM_POINTS_BALANCE_SQL = loyalty.LOYALTY_POINTS_SQL
STREAM_EXTRA_COUNTS_SQL = ingredients.EXTRA_COUNTS_SQL
STREAM_LATE_DELIVERIES_SQL = f"""
SELECT order_id, order_time, delivered_at, quoted_minutes, door_to_door_minutes - quoted_minutes AS minutes_late
FROM ({service.ORDER_JOURNEYS_SQL}) WHERE late"""
STREAM_OVERDUE_ORDERS_SQL = service.OVERDUE_ORDERS_SQL
