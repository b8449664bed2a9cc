"""Models over the order and purchase history.

Least-squares lines use Spark's ``regr_*`` aggregates, which keep running moments
per group and merge them across partitions, so a fit is one aggregation. The
classifier, the clustering and the forecast are Spark ML estimators or plain
aggregations over features built with joins and windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import cancelled_flag
from kitchenledger.functions.timeparts import hour_start, seconds_between, weekday_sunday0
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.plans.cleaning import TRIPS_CTE, clean_order_lines, clean_trips
from kitchenledger.plans.couriers import trip_speed
from kitchenledger.plans.shared import order_times
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.tables import RawTables

#: Origin of the time axis of speed trends.
TREND_ORIGIN = "2020-01-01 00:00:00"
MIN_TREND_POINTS = 10


def line_fit(df: DataFrame, y: Column, x: Column, *keys: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` (per ``keys``): slope, intercept, r2, n."""
    return df.groupBy(*keys).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.regr_count(y, x).alias("n"),
    )


def prep_time_model(customer_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Minutes from order to first pickup against the order's number of lines."""
    first_pickup = trips.where(F.col("pickup_time").isNotNull()).groupBy("order_id").agg(
        F.min("pickup_time").alias("_p")
    )
    obs = order_times(customer_orders).join(first_pickup, "order_id").select(
        F.col("_lines").cast("double").alias("x"), (seconds_between(F.col("_ot"), F.col("_p")) / 60).alias("y")
    )
    return line_fit(obs, F.col("y"), F.col("x"))


def duration_distance_model(trips: DataFrame) -> DataFrame:
    """Delivery minutes against kilometres over distinct trips with both measures above zero."""
    obs = (
        trips.where((F.col("distance") > 0) & (F.col("duration") > 0))
        .select("order_id", "distance", "duration")
        .distinct()
    )
    return line_fit(obs, F.col("duration"), F.col("distance"))


def runner_speed_trend(trips: DataFrame, origin: str = TREND_ORIGIN, min_points: int = MIN_TREND_POINTS) -> DataFrame:
    """Per courier with enough trips, the trend of km/h over days since ``origin``."""
    obs = (
        trips.where(
            F.col("runner_id").isNotNull()
            & F.col("pickup_time").isNotNull()
            & (F.col("distance") > 0)
            & (F.col("duration") > 0)
        )
        .select("runner_id", "order_id", "pickup_time", "distance", "duration")
        .distinct()
        .select(
            "runner_id",
            (seconds_between(F.lit(origin).cast("timestamp_ntz"), F.col("pickup_time")) / 86400).alias("x"),
            trip_speed().alias("y"),
        )
    )
    fits = line_fit(obs, F.col("y"), F.col("x"), "runner_id")
    return fits.where(F.col("n") >= min_points).select("runner_id", "slope", "intercept", "n")


def order_features(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per order: time, size, changes, the customer's earlier history and the outcome, NULL before dispatch.

    History is counted per customer and day and accumulated with a window over
    days, so one busy account spreads over at most one row per day; an order sees
    only days before its own.
    """
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    per_order = lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(changed).alias("changed_lines"),
    )
    outcome = trips.groupBy("order_id").agg(F.bool_or(cancelled_flag("cancellation")).alias("cancelled"))
    orders = per_order.join(outcome, "order_id", "left").withColumn("order_day", F.to_date("order_time"))
    daily = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_day").agg(
        F.count(F.lit(1)).alias("_o"), F.count_if("cancelled").alias("_c")
    )
    before = Window.partitionBy("customer_id").orderBy("order_day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "customer_id",
        "order_day",
        F.coalesce(F.sum("_o").over(before), F.lit(0)).alias("prior_orders"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("prior_cancelled"),
    )
    feats = orders.join(history, ["customer_id", "order_day"], "left")
    return feats.select(
        "order_id",
        "order_time",
        F.hour("order_time").alias("hour"),
        weekday_sunday0(F.col("order_time")).alias("weekday"),
        F.col("lines").cast("double").alias("lines"),
        (F.col("changed_lines") / F.col("lines")).alias("changed_share"),
        F.log1p(F.coalesce("prior_orders", F.lit(0))).alias("log_prior_orders"),
        F.coalesce(F.try_divide("prior_cancelled", "prior_orders"), F.lit(0.0)).alias("prior_cancel_rate"),
        F.col("cancelled").cast("double").alias("label"),
    )


def cancellation_risk_model(
    lines: DataFrame, trips: DataFrame, holdout_share: float = 0.2, reg_param: float = 0.01
) -> DataFrame:
    """Logistic model of cancellation trained on earlier orders, scoring the latest ones.

    Orders are split by time: the last ``holdout_share`` of the period is scored
    as new orders, and so is any order not yet dispatched. Returns those orders with
    the predicted chance and the outcome, NULL if there is none yet.
    """
    checkpoint_root(lines.sparkSession)
    feats = order_features(lines, trips).checkpoint()
    span = feats.agg(F.min("order_time").alias("a"), F.max("order_time").alias("b"))
    cutoff = span.select(
        F.timestamp_seconds(
            F.unix_timestamp(F.col("a").cast("timestamp"))
            + (F.unix_timestamp(F.col("b").cast("timestamp")) - F.unix_timestamp(F.col("a").cast("timestamp")))
            * (1 - holdout_share)
        ).cast("timestamp_ntz")
    ).scalar()
    train = feats.where((F.col("order_time") < cutoff) & F.col("label").isNotNull())
    score = feats.where((F.col("order_time") >= cutoff) | F.col("label").isNull())
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["hour_vec", "weekday_vec", "lines", "changed_share", "log_prior_orders", "prior_cancel_rate"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=reg_param, labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "order_id",
        "order_time",
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("label") > 0).alias("cancelled"),
    )


def hourly_demand_forecast(customer_orders: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Pizzas per hour for the week after the data (or after ``as_of``).

    The forecast is the weekly total projected by a least-squares trend over past
    weekly totals, spread over the 168 weekday-hour slots by each slot's share of
    past demand.
    """
    history = customer_orders.select("order_time")
    if as_of is not None:
        history = history.where(F.col("order_time") < F.lit(as_of).cast("timestamp_ntz"))
    checkpoint_root(customer_orders.sparkSession)
    # One row per clock hour; materialised once so the trend, the slot shares and
    # the forecast grid read it instead of re-aggregating the lines.
    hourly = history.groupBy(hour_start(F.col("order_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pizzas")
    ).checkpoint()
    bounds = hourly.agg(F.min("hour_start"), F.max("hour_start"), F.sum("pizzas")).first()
    origin, last, total = bounds[0], bounds[1], bounds[2]
    if origin is None:
        return customer_orders.sparkSession.createDataFrame([], "hour_start timestamp_ntz, forecast_pizzas double")
    # As text, since a literal date and time would be read in the time zone of this process.
    zoneless = lambda moment: F.lit(str(moment)).cast("timestamp_ntz")
    start = zoneless(as_of) if as_of is not None else zoneless(last) + F.expr("INTERVAL 1 HOUR")
    # The newest week is the 168 hours before the start; only whole weeks count.
    weeks_back = F.floor((seconds_between(F.col("hour_start"), start) - 1) / 604800)
    weekly = (
        hourly.withColumn("_w", -weeks_back - 1)
        .groupBy("_w")
        .agg(F.sum("pizzas").alias("_total"))
        .where(F.col("_w") >= -F.floor(seconds_between(zoneless(origin), start) / 604800))
    )
    # Without two whole weeks there is no trend, and the mean week so far stands in for it.
    weeks = ((last - origin).total_seconds() + 3600) / 604800
    projected = F.coalesce(weekly.agg(F.regr_intercept("_total", "_w")).scalar(), F.lit(total / max(1.0, weeks)))
    slots = hourly.groupBy(
        weekday_sunday0(F.col("hour_start")).alias("_d"), F.hour("hour_start").alias("_h")
    ).agg((F.sum("pizzas") / F.lit(total)).alias("_share"))
    future = (
        hourly.agg(F.sequence(start, start + F.expr("INTERVAL 167 HOURS"), F.expr("INTERVAL 1 HOUR")).alias("_hours"))
        .select(F.explode("_hours").alias("hour_start"))
        .withColumn("_d", weekday_sunday0(F.col("hour_start")))
        .withColumn("_h", F.hour("hour_start"))
    )
    return future.join(slots, ["_d", "_h"], "left").select(
        "hour_start", (F.coalesce("_share", F.lit(0.0)) * F.greatest(projected, F.lit(0.0))).alias("forecast_pizzas")
    )


def time_to_next_order(customer_orders: DataFrame) -> DataFrame:
    """Share of delivery customers who reordered within so many days of their first order.

    The Kaplan-Meier estimate: customers with a single order count as long as they
    could have reordered. Orders are counted per customer and day first, so the window holds
    at most a row a day of any customer.
    """
    orders = customer_orders.groupBy("order_id").agg(F.to_date(F.min("order_time")).alias("_day"), F.min("customer_id").alias("customer_id"))
    days = orders.where("customer_id IS NOT NULL").groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_orders"))
    history = Window.partitionBy("customer_id").orderBy("_day")
    first = days.select(
        "_day", F.when(F.col("_orders") > 1, F.col("_day")).otherwise(F.lead("_day").over(history)).alias("_next"),
        F.row_number().over(history).alias("_place"),
    ).where("_place = 1")
    end = days.agg(F.max("_day")).scalar()
    waits = first.groupBy(F.datediff(F.coalesce("_next", end), "_day").alias("days")).agg(
        F.count(F.lit(1)).alias("_customers"), F.count("_next").alias("reordered")
    )
    # From here on there is at most one row for each day of the calendar.
    at_risk = F.sum("_customers").over(Window.orderBy(F.desc("days")))
    still = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return waits.withColumn("at_risk", at_risk).where("reordered > 0").select("days", "at_risk", "reordered", (1 - still).alias("reordered_share"))


def customer_features(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Recency (days before the last purchase date seen), visit days and spend per customer."""
    priced = purchases.join(broadcast_if_small(menu.select("product_id", "price"), bound_by=menu), "product_id", "left")
    per_customer = priced.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_spent"),
    )
    latest = purchases.agg(F.max("order_date")).scalar()
    enrolled = members.select("customer_id").distinct().withColumn("is_member", F.lit(True))
    return per_customer.join(enrolled, "customer_id", "left").select(
        "customer_id",
        F.datediff(latest, F.col("_last")).alias("recency_days"),
        "visit_days",
        "total_spent",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
    )


def customer_segments(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """k-means segments of customers on log recency, frequency and spend.

    Lloyd iterations refine the centres from a k-means|| start; features are
    standardised so no single scale dominates.
    """
    checkpoint_root(purchases.sparkSession)
    feats = customer_features(purchases, menu, members).select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("visit_days").alias("_f"),
        F.log1p("total_spent").alias("_m"),
    ).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=50, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "visit_days", "total_spent", "is_member", "segment"
    )


def prep_time_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return prep_time_model(t.customer_orders, clean_trips(t.runner_orders))


def duration_distance_model_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_distance_model(clean_trips(RawTables(spark, root).runner_orders))


def runner_speed_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_speed_trend(clean_trips(RawTables(spark, root).runner_orders))


def cancellation_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return cancellation_risk_model(clean_order_lines(t.customer_orders), clean_trips(t.runner_orders))


def hourly_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_demand_forecast(RawTables(spark, root).customer_orders)


def time_to_next_order_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_next_order(RawTables(spark, root).customer_orders)


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_segments(t.diner_purchases, t.menu, t.members)


# Specification SQL (DuckDB dialect) for the least-squares fits and reorder shares.

PREP_TIME_MODEL_SQL = f"""WITH {TRIPS_CTE},
ot AS (SELECT order_id, min(order_time) AS ot, count(*) AS x FROM customer_orders GROUP BY order_id),
fp AS (SELECT order_id, min(pickup_time) AS p FROM trips WHERE pickup_time IS NOT NULL GROUP BY order_id),
obs AS (SELECT CAST(x AS DOUBLE) AS x, date_diff('second', ot, p) / 60 AS y FROM ot JOIN fp USING (order_id))
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, regr_count(y, x) AS n
FROM obs"""

DURATION_DISTANCE_MODEL_SQL = f"""WITH {TRIPS_CTE},
obs AS (SELECT DISTINCT order_id, distance, duration FROM trips WHERE distance > 0 AND duration > 0)
SELECT regr_slope(duration, distance) AS slope, regr_intercept(duration, distance) AS intercept,
       regr_r2(duration, distance) AS r2, regr_count(duration, distance) AS n
FROM obs"""

RUNNER_SPEED_TREND_SQL = f"""WITH {TRIPS_CTE},
obs AS (SELECT runner_id, date_diff('second', TIMESTAMP '{TREND_ORIGIN}', pickup_time) / 86400 AS x,
               distance / (duration / 60) AS y
        FROM (SELECT DISTINCT runner_id, order_id, pickup_time, distance, duration FROM trips
              WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL AND distance > 0 AND duration > 0))
SELECT runner_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_count(y, x) AS n
FROM obs GROUP BY runner_id HAVING regr_count(y, x) >= {MIN_TREND_POINTS}"""

TIME_TO_NEXT_ORDER_SQL = """
WITH o AS (SELECT order_id, CAST(min(order_time) AS DATE) AS day, min(customer_id) AS customer_id FROM customer_orders GROUP BY 1),
k AS (SELECT * FROM o WHERE customer_id IS NOT NULL),
v AS (SELECT day, lead(day) OVER w AS again, row_number() OVER w AS place FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
c AS (SELECT coalesce(again, (SELECT max(day) FROM k)) - day AS days, again IS NOT NULL AS came FROM v WHERE place = 1),
r AS (SELECT days, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk, count_if(came) AS reordered FROM c GROUP BY 1)
SELECT CAST(days AS INTEGER) AS days, at_risk, reordered, 1 - product(1 - reordered / at_risk) OVER (ORDER BY days) AS reordered_share
FROM r WHERE reordered > 0"""
