"""Shift time against counting single minutes, and worked examples of the customer reports."""

import datetime as dt
import random

from kitchenledger.plans import customers, mining, models, service
from kitchenledger.schemas import CUSTOMER_ORDERS, DINER_PURCHASES, DINER_REFUNDS, MEMBERS, MENU, RUNNER_SHIFTS, TRIPS
from kitchenledger.sources.sinks import read_published

START = dt.datetime(2024, 3, 30, 20)


def _at(minute):
    return START + dt.timedelta(minutes=minute)


def _made_up(seed):
    """Made-up overlapping shifts and trips of two couriers, with repeats, empty and reversed spans."""
    rng = random.Random(seed)
    shifts = [(r, a, a + rng.randint(-30, 400)) for r in (1, 2) for a in rng.choices(range(2000), k=12)]
    trips = [(r, a, rng.randint(0, 90)) for r in (1, 2, 3) for a in rng.choices(range(2000), k=30)]
    return shifts + shifts[:3], trips + trips[:3]


def test_shift_time_against_single_minutes(spark):
    shifts, trips = _made_up(1)
    s = spark.createDataFrame([(r, _at(a), _at(b)) for r, a, b in shifts] + [(1, START, None)], RUNNER_SHIFTS)
    t = spark.createDataFrame([(i, r, _at(a), 1.0, float(d), None) for i, (r, a, d) in enumerate(trips)], TRIPS)
    logged = {r: {m for q, a, b in shifts if q == r for m in range(a, b)} for r in (1, 2)}
    riding = {r: {m for q, a, d in trips if q == r for m in range(a, a + d)} for r in (1, 2)}
    got = {r.runner_id: (r.logged_in_minutes, r.busy_minutes) for r in service.courier_shift_utilisation(s, t).collect()}
    assert got == {r: (len(logged[r]), len(logged[r] & riding[r])) for r in (1, 2)}

    orders = [(1, 5), (1, 3), (2, 70), (3, 5000)]
    o = spark.createDataFrame([(i, 1, 1, None, None, _at(m)) for i, m in orders], CUSTOMER_ORDERS)
    hours = {}
    for r in (1, 2):
        for m in logged[r]:
            hours.setdefault(m // 60, [set(), 0, 0])[0].add(r)
            hours[m // 60][1] += 1
    for m in (3, 70, 5000):
        hours.setdefault(m // 60, [set(), 0, 0])[2] += 1
    got = {tuple(r) for r in service.staffing_by_hour(s, o).collect()}
    assert got == {(_at(h * 60), len(c), float(n), k) for h, (c, n, k) in hours.items()}


def test_sales_without_a_sale_and_suggestions(spark):
    menu = spark.createDataFrame([(1, "soup", 5), (2, "rice", None), (3, "tea", 2)], MENU)
    day = dt.date(2024, 1, 31)
    bought = spark.createDataFrame(
        [("a", day, 1), ("a", day, 1), ("a", day, 2), ("b", day, 1), ("c", day, 3), ("d", day, 9)],
        "customer_id string, order_date date, product_id bigint",
    )
    none = customers.restaurant_sales_rollup(bought.limit(0), menu).collect()
    assert [tuple(r) for r in none] == [("all", None, None, 0, 0)]
    assert [tuple(r) for r in customers.dish_recommendations(bought, menu).collect()] == [("b", 1, 2, 1)]


def test_endless_trips_count_until_the_last_logout(spark):
    # Made-up trips of 1e12 minutes, as a broken clock might report them.
    s = spark.createDataFrame([(1, _at(0), _at(60)), (1, _at(120), _at(150))], RUNNER_SHIFTS)
    t = spark.createDataFrame([(1, 1, _at(30), 1.0, 1e12, None), (2, 1, _at(-9), 1.0, 12.0, None), (3, 1, _at(500), 1.0, 1e12, None)], TRIPS)
    got = service.courier_shift_utilisation(s, t).collect()
    assert [(r.logged_in_minutes, r.busy_minutes) for r in got] == [(90.0, 63.0)]


def test_trips_go_to_the_latest_running_shift(spark):
    shifts, trips = _made_up(2)
    shifts += [(1, 50, 50_000_000), (1, 50, 60), (2, -900, 5)]
    s = spark.createDataFrame([(r, _at(a), _at(b)) for r, a, b in shifts] + [(1, START, None)], RUNNER_SHIFTS)
    rows = [(i % 40, r, _at(a), 1.0, float(d), None) for i, (r, a, d) in enumerate(trips)]
    t = spark.createDataFrame([*rows, *rows[:9], (1, None, START, None, None, None), (1, 1, None, None, None, None)], TRIPS)
    expected = set()
    for i, r, at, *_ in rows:
        running = [(_at(a), _at(b)) for q, a, b in shifts if q == r and a < b and _at(a) <= at < _at(b)]
        expected.add((i, r, at, *max(running, default=(None, None))))
    got = [tuple(r) for r in service.trips_by_shift(s, t).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_kitchen_load_against_single_minutes(spark):
    rng = random.Random(4)
    stays = [(i, a, a + rng.choice([-5, 0, 10, 45, 300, 3000]), rng.randint(1, 4)) for i, a in enumerate(rng.choices(range(9000), k=60))]
    o = spark.createDataFrame([(i, 1, 1, None, None, _at(a)) for i, a, _, n in stays for _ in range(n)], CUSTOMER_ORDERS)
    trips = [(i, 1, _at(b + late), 1.0, 1.0, None) for i, _, b, _ in stays for late in (7, 0, 0)] + [(999, 1, _at(5), 1.0, 1.0, None)]
    peaks = {}
    for m in range(-5, 13_000):
        load = sum(n for _, a, b, n in stays if a <= m < b)
        if load > peaks.get(_at(m).date(), (0,))[0]:
            peaks[_at(m).date()] = (load, _at(m))
    got = service.kitchen_peak_load(o, spark.createDataFrame(trips, TRIPS))
    assert {r.kitchen_day: (r.peak_pizzas, r.peak_at) for r in got.collect()} == peaks
    assert service.kitchen_peak_load(o.limit(0), spark.createDataFrame(trips, TRIPS)).count() == 0


def test_overdue_orders_by_hand(spark):
    # Made-up orders: 1 is late, 2 delivered, 3 cancelled, 4 not due yet, 5 without a quote, 6 due just now, 7 known by its trip only.
    quotes = spark.createDataFrame([(1, 30), (2, 30), (3, 30), (4, 90), (5, None), (6, 60), (7, 15)], "order_id long, quoted_minutes int")
    rows = [(i, _at(0), _at(60 if i == 1 else 0), i == 1, i == 2, i == 3) for i in range(1, 7)] + [(7, None, None, True, False, False)]
    schema = "order_id long, order_time timestamp_ntz, last_time timestamp_ntz, picked_up boolean, delivered boolean, cancelled boolean"
    assert [tuple(r) for r in service.overdue_orders(spark.createDataFrame(rows, schema), quotes).collect()] == [(1, _at(0), _at(30), True)]


def test_reorders_allow_for_recent_customers(spark):
    # Made-up customers: a and b reorder after 2 days, c on the same day, d after 5; e waits since 2 days, f since 4.
    days = {1: [0, 2, 3], 2: [1, 3], 3: [4, 4], 4: [1, 6], 5: [4], 6: [2]}
    orders = [(k * 10 + i, k, day) for k, own in days.items() for i, day in enumerate(own)]
    lines = [(o, c, 1, None, None, _at(day * 1440 + o)) for o, k, day in orders for c in (k, None, k + 100)]
    got = models.time_to_next_order(spark.createDataFrame([*lines, (999, None, 1, None, None, _at(90_000))], CUSTOMER_ORDERS)).collect()
    assert [tuple(r)[:3] for r in sorted(got)] == [(0, 6, 1), (2, 5, 2), (5, 1, 1)]
    shares = [r.reordered_share for r in sorted(got)]
    assert [round(x, 9) for x in shares] == [round(1 - 5 / 6, 9), round(1 - 5 / 6 * 3 / 5, 9), 1.0]


def test_dish_sequences_match_brute_force(spark):
    rng, day = random.Random(8), dt.date(2024, 1, 1)
    menu = spark.createDataFrame([(i, f"dish {i}", 5) for i in range(1, 6)], MENU)
    bought = [(f"c{c}", day + dt.timedelta(rng.randint(0, 9)), rng.choice([1, 1, 2, 3, 4, 5, 9])) for c in range(30) for _ in range(rng.randint(1, 9))]
    bought += bought[:20] + [("only unknown", day, 9)]
    visits = {}
    for c, date, dish in bought:
        if dish != 9:
            visits.setdefault(c, {}).setdefault(date, set()).add(dish)

    def has(own, sequence):
        rest = list(sequence)
        for date in sorted(own):
            if rest and rest[0] in own[date]:
                rest.pop(0)
        return not rest

    expected, level = {}, [(i,) for i in range(1, 6)]
    while level:
        counted = {s: sum(has(own, s) for own in visits.values()) for s in level}
        frequent = {s: n for s, n in counted.items() if 10 * n >= len(visits)}
        expected |= {s: n for s, n in frequent.items() if len(s) > 1}
        level = [(*s, i) for s in frequent for i in range(1, 6)]
    got = mining.dish_sequences(spark.createDataFrame(bought, DINER_PURCHASES), menu).collect()
    assert {tuple(r.dishes): r.customers for r in got} == expected and len(got) == len(expected) > 20
    assert all(r.share == r.customers / len(visits) for r in got)
    assert mining.dish_sequences(spark.createDataFrame([], DINER_PURCHASES), menu).count() == 0


def test_refunds_and_their_purchases(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, 10) + dt.timedelta(n)
    menu = spark.createDataFrame([(1, "soup", 5), (2, "rice", 6), (3, "tea", 3), (4, "staff", None)], MENU)
    bought = [("a", day(0), 1), ("a", day(0), 1), ("a", day(-7), 3), ("a", day(-8), 2), ("A", day(0), 2), ("b", day(1), 2), ("b", day(0), 4)]
    # Made-up refunds: two soups or a tea; half a rice; the same refund again; other codes, too late, and without an amount.
    sent = [(1, "a", day(0), 3), (2, "A", day(0), 3), (2, "A", day(0), 3), (3, "a", day(0), 6), (4, "b", day(0), 6), (5, "b", day(8), 6), (6, None, day(0), 5), (7, "b", day(0), None)]
    args = [spark.createDataFrame(r, s) for r, s in ((sent, DINER_REFUNDS), (bought, DINER_PURCHASES))]
    got = {r.refund_id: (r.purchases, r.product_id) for r in customers.trace_refunds(spark, *args, menu, str(tmp_path)).collect()}
    assert got == {1: (3, None), 2: (1, 2), 3: (0, None), 4: (0, None), 5: (1, 2), 6: (0, None), 7: (0, None)}
    assert sorted(r.refund_id for r in read_published(spark, str(tmp_path), "unexplained_refunds").collect()) == [3, 4, 6, 7]


def test_forgotten_customers_keep_their_sales(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, 10) - dt.timedelta(n)
    # Made-up customers: X is dormant under two spellings, Y was refunded and Z enrolled just in time, W sold nothing but old anonymous dishes.
    bought = [("X", day(181), 1), (" x", day(300), 2), ("Y", day(400), 1), ("Z", day(400), 1), ("walk-in", day(500), 1), ("new", day(0), 3)]
    refunds = [(1, "x\t", day(200), 5), (2, "y", day(180), 5), (3, None, day(900), 5)]
    members = [("X", day(700)), ("z ", day(10)), ("V", None), ("U", day(181))]
    args = [spark.createDataFrame(r, s) for r, s in ((bought, DINER_PURCHASES), (refunds, DINER_REFUNDS), (members, MEMBERS))]
    kept = customers.forget_dormant_customers(spark, *args, str(tmp_path))
    assert sorted(tuple(r) for r in kept.collect()) == sorted(("WALK-IN" if c in ("X", " x") else c, d, p) for c, d, p in bought)
    table = lambda name: sorted([tuple(r) for r in read_published(spark, str(tmp_path), name).collect()], key=str)
    assert table("diner_refunds") == sorted([(1, "WALK-IN", *refunds[0][2:]), *refunds[1:]], key=str)
    assert table("members") == sorted([members[1], members[2]], key=str)


def test_dishes_are_scored_in_more_parts_when_there_are_more_purchases(spark, monkeypatch):
    monkeypatch.setattr(customers, "PURCHASES_PER_PART", 10)
    menu = spark.createDataFrame([(p, f"dish {p}", 5) for p in range(6)], "product_id long, product_name string, price long")
    rows = [(f"c{i % 80}", i * 7 % 6) for i in range(400)]
    bought = spark.createDataFrame(rows, "customer_id string, product_id long")
    found = customers.dish_recommendations(bought, menu)
    assert found.rdd.getNumPartitions() == 40
    tried = {c: {p for d, p in rows if d == c} for c, _ in rows}
    assert all(r.product_id not in tried[r.customer_id] for r in found.collect())
