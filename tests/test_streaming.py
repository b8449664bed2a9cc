"""Streaming jobs fed file by file, stopped and restarted, end equal to the batch answers."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kitchenledger.plans import ingredients, loyalty, orders
from kitchenledger.plans.cleaning import clean_order_lines, clean_trips
from kitchenledger.schemas import CUSTOMER_ORDERS, ORDER_DROPOFFS, RUNNER_ORDERS
from kitchenledger.sources.tables import RawTables
from kitchenledger.streaming import jobs, sinks
from tests.compare import data_dir, normalised


def _arrivals(df, folder, parts=4):
    """Write ``df`` as part files, returned in arrival order (late rows come last in the source)."""
    df.repartition(parts).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def _same(a, b):
    assert normalised([tuple(r) for r in a.collect()]) == normalised([tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("odd"))


def _run_in_two_phases(tmp_path, table, run):
    files = _arrivals(table, str(tmp_path / "staged"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(files[:1], landing)
    run(landing, out)
    _land(files[1:], landing)
    return run(landing, out)


def test_clean_trips_stream_restarts_without_loss(spark, raw, tmp_path):
    result = _run_in_two_phases(tmp_path, raw.runner_orders, lambda src, out: jobs.stream_clean_trips(spark, src, out))
    _same(result, clean_trips(raw.runner_orders))
    again = jobs.stream_clean_trips(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert again.count() == raw.runner_orders.count()


def test_dispatch_dedup_keeps_one_copy(spark, raw, tmp_path):
    result = _run_in_two_phases(tmp_path, raw.runner_orders, lambda src, out: jobs.stream_dispatch_dedup(spark, src, out))
    _same(result, raw.runner_orders.distinct())


def test_hourly_volume_counts_late_lines(spark, raw, tmp_path):
    result = _run_in_two_phases(
        tmp_path, raw.customer_orders, lambda src, out: jobs.stream_hourly_line_volume(spark, src, out)
    )
    assert result.agg({"total_volume": "sum"}).first()[0] == orders.items_ordered(raw.customer_orders).first()[0]
    from kitchenledger.functions.timeparts import hour_start

    expected = raw.customer_orders.groupBy(hour_start(F.col("order_time")).alias("hour_start")).count()
    _same(result, expected)


def test_running_totals(spark, raw, tmp_path):
    success = _run_in_two_phases(tmp_path / "s", raw.runner_orders, lambda src, out: jobs.stream_runner_success(spark, src, out))
    _same(success, orders_success(raw))
    spend = _run_in_two_phases(
        tmp_path / "p", raw.diner_purchases, lambda src, out: jobs.stream_customer_spend(spark, src, raw.menu, out)
    )
    _same(spend, loyalty.customer_spend(raw.diner_purchases, raw.menu))
    points = _run_in_two_phases(
        tmp_path / "q", raw.diner_purchases, lambda src, out: jobs.stream_points_balance(spark, src, raw.menu, out)
    )
    _same(points, loyalty.loyalty_points(raw.diner_purchases, raw.menu))
    extras = _run_in_two_phases(
        tmp_path / "e", raw.customer_orders, lambda src, out: jobs.stream_extra_counts(spark, src, raw.pizza_toppings, out)
    )
    _same(extras, ingredients.extra_counts(clean_order_lines(raw.customer_orders), raw.pizza_toppings))


def orders_success(raw):
    from kitchenledger.plans.couriers import runner_success_rate

    return runner_success_rate(clean_trips(raw.runner_orders))


def test_late_deliveries_are_corrected_as_rows_arrive(spark, tmp_path):
    # Made-up orders: 1 looks late until an earlier drop-off arrives, 2 is dropped off before its
    # order arrives, 3 turns late with an earlier order time, 4 has no quote.
    orders_in, dropoffs_in, out = (str(tmp_path / n) for n in ("orders", "dropoffs", "out"))
    quotes = spark.createDataFrame([(1, 30), (2, 30), (3, 30), (4, None)], "order_id long, quoted_minutes int")

    def arrive(orders, dropoffs):
        moment = lambda rows: [(i, dt.datetime(2024, 5, 1, 12, m)) for i, m in rows]
        lines = spark.createDataFrame(moment(orders), "order_id long, order_time timestamp_ntz")
        for name, field in (("customer_id", "long"), ("pizza_id", "long"), ("exclusions", "string"), ("extras", "string")):
            lines = lines.withColumn(name, F.lit(None).cast(field))
        lines.write.mode("append").parquet(orders_in)
        spark.createDataFrame(moment(dropoffs), "order_id long, delivered_at timestamp_ntz").write.mode("append").parquet(dropoffs_in)
        late = jobs.stream_late_deliveries(spark, orders_in, dropoffs_in, quotes, out)
        return sorted((r.order_id, r.minutes_late) for r in late.collect())

    assert arrive([(1, 0), (3, 20), (4, 0)], [(1, 40), (2, 50), (3, 45), (4, 59)]) == [(1, 10.0)]
    assert arrive([(2, 5), (2, 9), (3, 10)], [(1, 30), (1, 40)]) == [(2, 15.0), (3, 5.0)]


def test_overdue_orders_come_and_go_as_rows_arrive(spark, tmp_path):
    # Made-up orders: 1 becomes overdue and is then delivered, 2 is cancelled before it arrives, 3 stays
    # overdue and is picked up later, 4 has no quote, 5 to 7 only move the clock on.
    folders = [str(tmp_path / n) for n in ("orders", "dispatch", "dropoffs")]
    quotes = spark.createDataFrame([(1, 30), (2, 30), (3, 30), (4, None), (5, 90), (6, 90), (7, 90)], "order_id long, quoted_minutes int")
    schemas = CUSTOMER_ORDERS, RUNNER_ORDERS, ORDER_DROPOFFS

    def arrive(orders, dispatches, dropoffs):
        placed = [(i, 1, 1, None, None, dt.datetime(2024, 5, 1, 12, m)) for i, m in orders]
        records = [(i, 1, pickup, None, None, reason) for i, pickup, reason in dispatches]
        for folder, rows, schema in zip(folders, (placed, records, [(i, None) for i in dropoffs]), schemas):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        late = jobs.stream_overdue_orders(spark, *folders, quotes, str(tmp_path / "out"))
        return sorted((r.order_id, r.due_at.minute, r.picked_up) for r in late.collect())

    assert arrive([(1, 0), (3, 10), (4, 0), (5, 30)], [(2, "null", "Customer Cancellation")], []) == []
    assert arrive([(2, 0), (6, 45), (1, 0)], [(3, None, "Reassigned")], []) == [(1, 30, False), (3, 40, False)]
    assert arrive([(7, 50)], [(3, "2024-05-01 12:49:00", "")], [1, 1]) == [(3, 40, True)]
    assert arrive([], [], []) == [(3, 40, True)]


def test_changelog_ignores_replays_and_uncommitted_attempts(spark, tmp_path):
    from kitchenledger.streaming.sinks import latest_values

    root = str(tmp_path / "changes")
    # Made-up change rows: batch 0 sets k=1 to 5, batch 1 sets it to 7 (written twice, as
    # a replay would), and an attempt of batch 2 that never committed sets it to 99.
    def attempt(batch_id, name, value, commit=True):
        spark.createDataFrame([(1, value)], "k int, v bigint").write.parquet(f"{root}/batch_id={batch_id}/attempt={name}")
        if commit:
            spark.createDataFrame([(batch_id, name)], "batch_id bigint, attempt string").write.json(
                f"{root}/_commits/{batch_id}-{name}"
            )

    attempt(0, "a1", 5)
    attempt(1, "a2", 7)
    attempt(1, "a3", 7)
    attempt(2, "a4", 99, commit=False)
    assert [tuple(r) for r in latest_values(spark, root, ["k"], ["v"]).collect()] == [(1, 7)]


def test_readers_start_from_the_last_snapshot(spark, raw, tmp_path, monkeypatch):
    """Five micro-batches with the values written out after every second one; a restart goes on from there."""
    monkeypatch.setattr(sinks, "SNAPSHOT_BATCHES", 2)
    files = _arrivals(raw.customer_orders, str(tmp_path / "staged"), parts=5)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (files[:3], files[3:]):
        _land(part, landing)
        sinks.run_to_end(*jobs.start_extra_counts(spark, landing, raw.pizza_toppings, out, max_files_per_trigger=1))
    result = sinks.latest_values(spark, f"{out}/extra_counts", ["topping_name"], ["added_extra"])
    _same(result, ingredients.extra_counts(clean_order_lines(raw.customer_orders), raw.pizza_toppings))
    assert len(os.listdir(f"{out}/extra_counts/_snapshots")) == 2
    # Changes before the last snapshot are not read again.
    for old in glob.glob(f"{out}/extra_counts/batch_id=[0-3]/*/*.parquet"):
        assert os.path.exists(old)
    read = [f for f in result.inputFiles() if "batch_id=" in f]
    assert read and "PartitionFilters: [isnotnull(batch_id" in result._jdf.queryExecution().toString()


def test_continuous_mode_stopped_mid_stream_and_restarted(spark, raw, tmp_path):
    """A processing-time stream, one file per micro-batch, stopped after part of the input."""
    files = _arrivals(raw.customer_orders, str(tmp_path / "staged"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(files[:2], landing)
    first = jobs.start_extra_counts(
        spark, landing, raw.pizza_toppings, out, available_now=False, max_files_per_trigger=1, interval="1 second"
    )
    for q in first:
        q.processAllAvailable()
        q.stop()
    _land(files[2:], landing)
    second = jobs.start_extra_counts(
        spark, landing, raw.pizza_toppings, out, available_now=False, max_files_per_trigger=1, interval="1 second"
    )
    for q in second:
        q.processAllAvailable()
        q.stop()
    from kitchenledger.streaming.sinks import latest_values

    result = latest_values(spark, f"{out}/extra_counts", ["topping_name"], ["added_extra"])
    _same(result, ingredients.extra_counts(clean_order_lines(raw.customer_orders), raw.pizza_toppings))
