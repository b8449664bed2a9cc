"""Cleaning the raw delivery tables into order lines and trips.

Both transforms are per-row projections: no shuffle, no row added or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import missing_to_null, parse_measure, parse_pickup, unparseable
from kitchenledger.session import dataset_path
from kitchenledger.sources.sinks import publish_tables, published_counts, read_published
from kitchenledger.sources.tables import RawTables

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
TRIP_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with '' and 'null' change lists turned into NULL; every row kept."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        missing_to_null("exclusions").alias("exclusions"),
        missing_to_null("extras").alias("extras"),
        "order_time",
    )


def clean_trips(runner_orders: DataFrame) -> DataFrame:
    """Dispatch records with the pickup read as a timestamp and measures as numbers."""
    return runner_orders.select(
        "order_id",
        "runner_id",
        parse_pickup("pickup_time").alias("pickup_time"),
        parse_measure("distance").alias("distance"),
        parse_measure("duration").alias("duration"),
        missing_to_null("cancellation").alias("cancellation"),
    )


def bad_columns() -> Column:
    """Names of a raw dispatch record's columns that are present but do not parse."""
    checks = [
        F.when(unparseable(c, parse(c)), F.lit(c))
        for c, parse in (("pickup_time", parse_pickup), ("distance", parse_measure), ("duration", parse_measure))
    ]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


def quarantined_trips(runner_orders: DataFrame) -> DataFrame:
    """Raw dispatch records whose pickup, distance or duration is present but unparseable.

    ``bad_columns`` names the failing columns; repeats of a bad row each appear.
    """
    flagged = runner_orders.withColumn("bad_columns", bad_columns())
    return flagged.where(F.size("bad_columns") > 0)


def clean_delivery_tables(
    spark: SparkSession, customer_orders: DataFrame, runner_orders: DataFrame, dataset_root: str
) -> DataFrame:
    """Write lines, trips and the trip quarantine as one commit; report their sizes."""
    tables = {
        "lines": clean_order_lines(customer_orders),
        "trips": clean_trips(runner_orders),
        "trips_quarantine": quarantined_trips(runner_orders),
    }
    run_id = publish_tables(spark, dataset_root, tables)
    return published_counts(spark, dataset_root, run_id, tables)


def clean_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned lines, replacing those of the last run, and return them as written."""
    target = dataset_path(spark, "order-lines", root)
    run_id = publish_tables(spark, target, {"lines": clean_order_lines(RawTables(spark, root).customer_orders)})
    return read_published(spark, target, "lines", run_id)


def clean_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the trips and their quarantine together, replacing those of the last run; the trips as written."""
    target, records = dataset_path(spark, "trips", root), RawTables(spark, root).runner_orders
    run_id = publish_tables(spark, target, {"trips": clean_trips(records), "trips_quarantine": quarantined_trips(records)})
    return read_published(spark, target, "trips", run_id)


def clean_delivery_tables_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return clean_delivery_tables(spark, t.customer_orders, t.runner_orders, dataset_path(spark, "delivery-clean", root))


# Specification SQL (DuckDB dialect) for the cleaned tables, used as CTEs by the other
# delivery queries' specification SQL. DuckDB's regexp_replace without the 'g' flag
# replaces only the first match, which is the unit rule.
LINES_CTE = """lines AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time
  FROM customer_orders)"""

TRIPS_CTE = r"""trips AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_text AS TIMESTAMP) END AS pickup_time,
         CASE WHEN regexp_full_match(distance_text, '[0-9]+\.?[0-9]*|\.[0-9]+')
              THEN TRY_CAST(distance_text AS DOUBLE) END AS distance,
         CASE WHEN regexp_full_match(duration_text, '[0-9]+\.?[0-9]*|\.[0-9]+')
              THEN TRY_CAST(duration_text AS DOUBLE) END AS duration,
         cancellation
  FROM (SELECT order_id, runner_id,
               CASE WHEN pickup_time IN ('', 'null') THEN NULL ELSE pickup_time END AS pickup_text,
               trim(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END, '[a-z]+', ''))
                 AS distance_text,
               trim(regexp_replace(CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END, '[a-z]+', ''))
                 AS duration_text,
               CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
        FROM runner_orders) AS raw_trips)"""

#: DuckDB list of a change list's ids, mirroring ``id_list``.
ID_LIST_SQL = (
    "coalesce(list_filter(list_transform(string_split({col}, ','), lambda t: TRY_CAST(trim(t) AS BIGINT)),"
    " lambda x: x IS NOT NULL), []::BIGINT[])"
)

CLEAN_ORDER_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"
CLEAN_TRIPS_SQL = f"WITH {TRIPS_CTE} SELECT * FROM trips"

#: DuckDB predicate selecting raw dispatch records that go to the quarantine.
QUARANTINE_WHERE = r"""
   (pickup_time NOT IN ('', 'null') AND NOT coalesce(regexp_full_match(pickup_time,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(pickup_time AS TIMESTAMP) IS NOT NULL, false))
OR (distance NOT IN ('', 'null')
    AND NOT coalesce(regexp_full_match(trim(regexp_replace(distance, '[a-z]+', '')), '[0-9]+\.?[0-9]*|\.[0-9]+'), false))
OR (duration NOT IN ('', 'null')
    AND NOT coalesce(regexp_full_match(trim(regexp_replace(duration, '[a-z]+', '')), '[0-9]+\.?[0-9]*|\.[0-9]+'), false))"""

CLEAN_DELIVERY_TABLES_SQL = f"""
SELECT 'lines' AS table_name, count(*) AS row_count FROM customer_orders
UNION ALL SELECT 'trips', count(*) FROM runner_orders
UNION ALL SELECT 'trips_quarantine', count(*) FROM runner_orders WHERE {QUARANTINE_WHERE}"""
