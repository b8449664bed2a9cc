"""Size checks of rewritten tables, forecasts from little history, and small cutoffs."""

import datetime as dt

import pytest

from kitchenledger.operators.sizing import fits
from kitchenledger.plans.approx import approx_popular_extras
from kitchenledger.plans.models import hourly_demand_forecast

LINES = "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz"


def test_a_table_rewritten_in_place_is_counted_again(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    assert fits(spark.read.parquet(path), 10)
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not fits(spark.read.parquet(path), 10)


def test_forecast_from_twelve_days_in_another_time_zone(spark):
    begin = dt.datetime(2021, 3, 1, 18)
    rows = [(d, 1, 1, None, None, begin + dt.timedelta(days=d)) for d in range(12) for _ in range(7)]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = hourly_demand_forecast(spark.createDataFrame(rows, LINES))
            assert dict(out.dtypes)["hour_start"] == "timestamp_ntz"
            results.append(sorted(map(tuple, out.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] and results[0][0][0] == dt.datetime(2021, 3, 12, 19)
    assert 45 < sum(r[1] for r in results[0]) < 60
    assert {r[0].hour for r in results[0] if r[1] > 0} == {18}


def test_a_small_cutoff_reports_every_topping(spark):
    rows = [(k, 1, 1, None, str(k % 250), dt.datetime(2021, 1, 1)) for k in range(2500)]
    assert approx_popular_extras(spark.createDataFrame(rows, LINES), cutoff=0.003).count() == 250


@pytest.mark.parametrize("weeks", [2, 3, 4, 8])
def test_constant_demand_is_forecast_exactly(spark, weeks):
    begin = dt.datetime(2021, 3, 1, 18)
    rows = [(h, 1, 1, None, None, begin + dt.timedelta(hours=h)) for h in range(168 * weeks) for _ in range(2)]
    got = [r.forecast_pizzas for r in hourly_demand_forecast(spark.createDataFrame(rows, LINES)).collect()]
    assert got == pytest.approx([2.0] * 168)
