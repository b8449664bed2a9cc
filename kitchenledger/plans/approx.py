"""Approximate answers from mergeable sketches.

Each estimate is a built-in Spark aggregate whose partial state is a bounded
sketch (HyperLogLog, Greenwald-Khanna quantiles, frequent items), merged across
partitions: the cost stays one pass with a small shuffle however large the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import id_list
from kitchenledger.functions.timeparts import seconds_between
from kitchenledger.plans.cleaning import clean_order_lines, clean_trips
from kitchenledger.plans.shared import order_times
from kitchenledger.sources.tables import RawTables

#: HyperLogLog size (log2 of buckets): about 0.8% standard error once large, while
#: small counts stay in the sketch's exact list mode, so a 5% bound holds on every group.
DISTINCT_LG_K = 14
#: Quantile sketch accuracy: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
DISTANCE_QUANTILES = (0.1, 0.5, 0.9, 0.99)
#: Frequent-items sketch: items tracked, and the share of all extras that must be reported.
TRACKED_ITEMS = 4_096
POPULAR_SHARE = 0.02
#: Estimates are kept from this share of the total, between the must-report and must-not-report
#: shares; the sketch error (about 3.5 / tracked items of the total) is far below the margin.
POPULAR_CUTOFF = 0.0175


def approx_daily_distinct_customers(customer_orders: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL customers per order day."""
    sketches = customer_orders.groupBy(F.to_date("order_time").alias("order_day")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_hll")
    )
    return sketches.select("order_day", F.hll_sketch_estimate("_hll").alias("customers"))


def approx_wait_quantiles(
    customer_orders: DataFrame, trips: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per courier, the exact count of pickup waits and their approximate median and 90th percentile."""
    picked = trips.where(F.col("pickup_time").isNotNull()).select("runner_id", "order_id", "pickup_time").distinct()
    waits = picked.join(order_times(customer_orders), "order_id").withColumn(
        "_m", seconds_between(F.col("_ot"), F.col("pickup_time")) / 60
    )
    q = F.percentile_approx("_m", [0.5, 0.9], accuracy)
    return waits.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "runner_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distance_quantiles(
    trips: DataFrame, quantiles: tuple[float, ...] = DISTANCE_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of delivered distance, one row per requested quantile."""
    levels = F.array(*[F.lit(q) for q in quantiles])
    sketch = trips.where(F.col("distance") > 0).agg(F.percentile_approx("distance", list(quantiles), accuracy).alias("_v"))
    pairs = sketch.select(F.arrays_zip(levels.alias("quantile"), F.col("_v").alias("distance_km")).alias("_z"))
    return pairs.select(F.explode("_z").alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col("_p.distance_km").alias("distance_km")
    )


def approx_popular_extras(
    lines: DataFrame, tracked_items: int = TRACKED_ITEMS, cutoff: float = POPULAR_CUTOFF
) -> DataFrame:
    """Extra toppings whose estimated share of all extras reaches the cutoff, with estimates."""
    # No more toppings than 1 / cutoff can reach it; twice as many leave room for the sketch's error.
    reported = math.ceil(2 / cutoff)
    occurrences = lines.select(F.explode(id_list("extras")).alias("topping_id"))
    sketch = occurrences.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(topping_id, {reported}, {max(int(tracked_items), 4 * reported)})").alias("_top"),
    )
    items = sketch.select("_total", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.col("_total") * cutoff).select(
        F.col("_t.item").cast("bigint").alias("topping_id"), F.col("_t.count").cast("bigint").alias("occurrences")
    )


def approx_daily_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_customers(RawTables(spark, root).customer_orders)


def approx_wait_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return approx_wait_quantiles(t.customer_orders, clean_trips(t.runner_orders))


def approx_distance_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distance_quantiles(clean_trips(RawTables(spark, root).runner_orders))


def approx_popular_extras_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_popular_extras(clean_order_lines(RawTables(spark, root).customer_orders))
