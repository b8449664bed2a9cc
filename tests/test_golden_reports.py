"""Delivery reports, fits, rules and jobs on the classic example rows, worked out by hand."""

import datetime as dt

import pytest

from kitchenledger.plans import couriers, mining, models, orders
from kitchenledger.plans.cleaning import clean_delivery_tables, clean_trips
from kitchenledger.plans.datasets import load_delivery_tables
from kitchenledger.plans.runs import delivery_answers_run
from kitchenledger.schemas import DELIVERY_TABLES, TRIPS
from kitchenledger.sources.tables import RawTables
from tests.seed import Seed, frame, rows

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    seed = Seed(spark)
    seed.trips = clean_trips(seed.runner_orders)
    return seed


@pytest.fixture(scope="module")
def raw_root(t, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name in DELIVERY_TABLES:
        getattr(t, name).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def by_key(df, n=1):
    return {r[:n] if n > 1 else r[0]: r[n:] for r in map(tuple, df.collect())}


def test_orders_without_one_record_each(t):
    records = t.runner_orders.where("order_id != 3").unionByName(t.runner_orders.where("order_id = 2"))
    got = rows(orders.reconcile_orders_trips(t.customer_orders.where("order_id != 1"), records))
    assert got == [(1, 0, 1, "no_lines"), (2, 1, 2, "several_records"), (3, 2, 0, "no_trip")]


def test_cancellations(t):
    assert rows(orders.cancellation_reasons(t.trips)) == [("customer cancellation", 1, 1), ("restaurant cancellation", 1, 1)]
    assert by_key(orders.customer_cancellation_share(t.customer_orders, t.trips)) == {
        101: (3, 1, pytest.approx(1 / 3), False), 102: (2, 0, 0, False), 103: (2, 1, 0.5, False),
        104: (2, 0, 0, False), 105: (1, 0, 0, False),
    }


def test_products_ordered_together(t):
    assert rows(orders.product_pair_counts(t.customer_orders, t.pizza_names)) == [(1, 2, 2)]
    # Both products are in 2 of 10 orders, the second in 4 and the first in 8: only 2 -> 1 is confident enough.
    assert rows(mining.product_association_rules(t.customer_orders, t.pizza_names)) == [([2], 1, 2, 0.5, pytest.approx(0.625))]


def test_order_cadence(t):
    got = by_key(orders.customer_order_cadence(t.customer_orders))
    # Three orders within 7 days, 2 hours, 58 minutes and 11 seconds.
    assert got[101] == (3, dt.datetime(2020, 1, 1, 18, 5, 2), dt.datetime(2020, 1, 8, 21, 3, 13), pytest.approx(615_491 / 86_400 / 2))
    assert got[105][0] == 1 and got[105][3] is None


def test_scorecard(t):
    approx = lambda x: pytest.approx(x, abs=1e-4)
    assert by_key(couriers.runner_scorecard(t.runners, t.trips, t.customer_orders)) == {
        1: (4, 4, 100, approx(14.3292), approx(45.5361)), 2: (4, 3, 75, approx(20.0111), approx(62.9)),
        3: (2, 1, 50, approx(10.4667), approx(40)), 4: (0, 0, None, None, None),
    }


def test_trips_per_week_and_day(t):
    assert by_key(couriers.runner_weekly_trips(t.trips), 2) == {
        (1, D(2019, 12, 30)): (3, 53.4), (1, D(2020, 1, 6)): (1, 10.0), (2, D(2019, 12, 30)): (1, 23.4),
        (2, D(2020, 1, 6)): (2, 48.4), (3, D(2020, 1, 6)): (1, 10.0),
    }
    assert by_key(couriers.courier_daily_workload(t.trips), 2) == {
        (1, D(2020, 1, 1)): (2, 2, 40.0, 59.0), (1, D(2020, 1, 3)): (1, 1, 13.4, 20.0), (1, D(2020, 1, 11)): (1, 1, 10.0, 10.0),
        (2, D(2020, 1, 4)): (1, 1, 23.4, 40.0), (2, D(2020, 1, 8)): (1, 1, 25.0, 25.0), (2, D(2020, 1, 10)): (1, 1, 23.4, 15.0),
        (3, D(2020, 1, 8)): (1, 1, 10.0, 15.0),
    }


def test_daily_kpis(t):
    wait = lambda seconds: pytest.approx(seconds / 60)
    assert by_key(couriers.daily_delivery_kpis(t.customer_orders, t.trips)) == {
        D(2020, 1, 1): (2, 2, 2, 0, wait(617)), D(2020, 1, 2): (2, 1, 1, 0, wait(1274)), D(2020, 1, 4): (3, 1, 1, 0, wait(1757)),
        D(2020, 1, 8): (3, 3, 2, 1, wait(622)), D(2020, 1, 9): (1, 1, 1, 0, wait(1229)), D(2020, 1, 10): (1, 1, 0, 1, None),
        D(2020, 1, 11): (2, 1, 1, 0, wait(931)),
    }


def test_duration_grows_with_distance(spark):
    # Made-up trips of 3 minutes and 2 more per kilometre; a repeated one and one without a duration change nothing.
    trips = [(1, 1, None, 1.0, 5.0, None), (2, 1, None, 2.0, 7.0, None), (3, 1, None, 4.0, 11.0, None)]
    trips += [trips[0], (4, 1, None, 9.0, None, None)]
    assert rows(models.duration_distance_model(frame(spark, trips, TRIPS))) == [tuple(pytest.approx(x) for x in (2, 3, 1, 3))]


def test_jobs_report_what_they_wrote(spark, raw_root, tmp_path):
    raw = RawTables(spark, raw_root)
    assert by_key(load_delivery_tables(spark, raw_root, str(tmp_path / "load"))) == {
        "runners": (4,), "customer_orders": (14,), "runner_orders": (10,), "pizza_names": (2,), "pizza_recipes": (2,), "pizza_toppings": (12,)
    }
    assert by_key(clean_delivery_tables(spark, raw.customer_orders, raw.runner_orders, str(tmp_path / "clean"))) == {
        "lines": (14,), "trips": (10,), "trips_quarantine": (0,)
    }
    answers = by_key(delivery_answers_run(spark, raw, str(tmp_path / "answers")))
    assert len(answers) == 30 and answers["volume_by_hour"] == (6,) and answers["line_labels"] == (14,) and answers["weekly_signups"] == (3,)
