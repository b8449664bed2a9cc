"""Approximate answers and models checked against exact brute-force computations."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kitchenledger.plans import approx, mining, models
from kitchenledger.plans.cleaning import ID_LIST_SQL, LINES_CTE, TRIPS_CTE, clean_order_lines, clean_trips
from kitchenledger.sources.tables import RawTables
from tests.compare import data_dir, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = sum(1 for x in sorted_vals if x < value) + 1
    hi = sum(1 for x in sorted_vals if x <= value)
    return lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_daily_distinct_customers_within_five_percent(spark, scale):
    root = data_dir(scale)
    est = dict((r[0], r[1]) for r in approx.approx_daily_distinct_customers_job(spark, root).collect())
    _, exact = duckdb_rows(root, "SELECT CAST(order_time AS DATE), count(DISTINCT customer_id) FROM customer_orders GROUP BY 1")
    assert set(est) == {d for d, _ in exact}
    assert all(abs(est[d] - v) <= 0.05 * v for d, v in exact)


def test_wait_quantiles_by_rank(spark, scale):
    root = data_dir(scale)
    got = approx.approx_wait_quantiles_job(spark, root).collect()
    _, waits = duckdb_rows(
        root,
        f"""WITH {TRIPS_CTE}, ot AS (SELECT order_id, min(order_time) AS ot FROM customer_orders GROUP BY 1),
        o AS (SELECT DISTINCT runner_id, order_id, pickup_time FROM trips WHERE pickup_time IS NOT NULL)
        SELECT o.runner_id, list(date_diff('second', ot.ot, o.pickup_time) / 60) FROM o JOIN ot USING (order_id)
        GROUP BY 1""",
    )
    waits = {k: sorted(v) for k, v in waits}
    assert {r.runner_id for r in got} == set(waits)
    for r in got:
        vals = waits[r.runner_id]
        assert r.n == len(vals) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_distance_quantiles_by_rank(spark, scale):
    root = data_dir(scale)
    got = approx.approx_distance_quantiles_job(spark, root).collect()
    _, dist = duckdb_rows(root, f"WITH {TRIPS_CTE} SELECT distance FROM trips WHERE distance > 0")
    dist = sorted(d[0] for d in dist)
    assert [r.quantile for r in got] == list(approx.DISTANCE_QUANTILES)
    assert all(_rank_ok(dist, r.distance_km, r.quantile) for r in got)
    assert [r.distance_km for r in got] == sorted(r.distance_km for r in got)


def test_popular_extras_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.topping_id: r.occurrences for r in approx.approx_popular_extras_job(spark, root).collect()}
    _, exact = duckdb_rows(
        root,
        f"WITH {LINES_CTE} SELECT topping_id, count(*) FROM "
        f"(SELECT unnest({ID_LIST_SQL.format(col='extras')}) AS topping_id FROM lines) GROUP BY 1",
    )
    exact = dict(exact)
    total = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.02 * total} <= set(got)
    assert not {k for k, c in exact.items() if c < 0.015 * total} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * total for k in got)


def test_frequent_sets_against_brute_force(spark):
    root = data_dir("odd")
    t = RawTables(spark, root)
    got = {tuple(r.items): r.orders for r in mining.frequent_product_sets(t.customer_orders, t.pizza_names).collect()}
    baskets = [set(r.items) for r in mining.order_baskets(t.customer_orders, t.pizza_names).collect()]
    need = math.ceil(len(baskets) / 100)
    items = sorted({i for b in baskets for i in b})
    expected, level = {}, [(i,) for i in items]
    while level:
        counted = {s: sum(1 for b in baskets if set(s) <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c >= need}
        expected.update(kept)
        level = sorted({s + (i,) for s in kept for i in items if i > s[-1]})
    assert got == expected


def _ols(x, y):
    slope, intercept = np.polyfit(np.asarray(x, float), np.asarray(y, float), 1)
    r = np.corrcoef(x, y)[0, 1]
    return slope, intercept, r * r


def test_prep_time_model_matches_numpy(spark, scale):
    root = data_dir(scale)
    fit = models.prep_time_model_job(spark, root).first()
    _, obs = duckdb_rows(
        root,
        f"""WITH {TRIPS_CTE}, ot AS (SELECT order_id, min(order_time) AS ot, count(*) AS x FROM customer_orders GROUP BY 1),
        fp AS (SELECT order_id, min(pickup_time) AS p FROM trips WHERE pickup_time IS NOT NULL GROUP BY 1)
        SELECT x, date_diff('second', ot, p) / 60 FROM ot JOIN fp USING (order_id)""",
    )
    slope, intercept, r2 = _ols([o[0] for o in obs], [o[1] for o in obs])
    assert fit.n == len(obs)
    assert fit.slope == pytest.approx(slope, rel=1e-9) and fit.intercept == pytest.approx(intercept, rel=1e-9)
    assert fit.r2 == pytest.approx(r2, rel=1e-9)


def test_speed_trend_requires_ten_points(spark):
    fits = models.runner_speed_trend_job(spark, data_dir("odd")).collect()
    assert fits and all(r.n >= 10 and r.runner_id is not None for r in fits)


def test_cancellation_model_is_calibrated_on_held_out_orders(spark):
    t = RawTables(spark, data_dir("sf0.01"))
    scored = models.cancellation_risk_model(clean_order_lines(t.customer_orders), clean_trips(t.runner_orders))
    stats = scored.agg(F.avg("cancel_probability"), F.avg(F.col("cancelled").cast("double")), F.count("*")).first()
    assert stats[2] > 1000
    assert abs(stats[0] - stats[1]) < 0.03
    undispatched = t.customer_orders.select("order_id").distinct().join(t.runner_orders, "order_id", "left_anti")
    waiting = scored.where("cancelled IS NULL AND cancel_probability BETWEEN 0 AND 1").select("order_id")
    assert undispatched.count() > 0
    assert waiting.exceptAll(undispatched).count() == 0 and undispatched.exceptAll(waiting).count() == 0


def test_cancellation_model_learns_a_pattern(spark):
    # Made-up orders: those placed at 23:00 are cancelled, but for one in ten, and no others.
    orders = spark.range(3000).select(
        F.col("id").alias("order_id"), F.col("id").alias("customer_id"), F.lit(1).cast("long").alias("pizza_id"),
        F.lit(None).cast("string").alias("exclusions"), F.lit(None).cast("string").alias("extras"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 20:00:00' + make_dt_interval(CAST(id DIV 4 AS INT), CAST(id % 4 AS INT))").alias("order_time"),
    )
    trips = orders.select(
        "order_id", F.when((F.col("order_id") % 4 == 3) & (F.col("order_id") % 10 != 1), "Customer Cancellation").alias("cancellation")
    )
    scored = models.cancellation_risk_model(orders, trips).withColumn("label", F.col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_demand_forecast_on_a_held_out_week(spark):
    t = RawTables(spark, data_dir("sf0.01"))
    as_of = "2021-12-13 00:00:00"
    forecast = models.hourly_demand_forecast(t.customer_orders, as_of=as_of)
    got = forecast.agg(F.count("*"), F.sum("forecast_pizzas")).first()
    actual = t.customer_orders.where(
        (F.col("order_time") >= F.lit(as_of).cast("timestamp_ntz"))
        & (F.col("order_time") < F.lit("2021-12-20 00:00:00").cast("timestamp_ntz"))
    ).count()
    assert got[0] == 168
    assert abs(got[1] - actual) <= 0.2 * actual


def test_segments_cover_every_customer(spark):
    t = RawTables(spark, data_dir("sf0.01"))
    seg = models.customer_segments(t.diner_purchases, t.menu, t.members)
    assert seg.count() == t.diner_purchases.select("customer_id").distinct().count()
    assert seg.select("segment").distinct().count() == 4
