"""Delivery answers on the classic example rows, worked out by hand."""

import datetime as dt

import pytest

from kitchenledger.plans import couriers, ingredients, orders
from kitchenledger.plans.cleaning import clean_order_lines, clean_trips
from tests.seed import Seed, rows


@pytest.fixture(scope="module")
def t(spark):
    seed = Seed(spark)
    seed.lines = clean_order_lines(seed.customer_orders)
    seed.trips = clean_trips(seed.runner_orders)
    return seed


def test_cleaning(t):
    lines = t.lines.collect()
    assert len(lines) == 14
    assert sum(r.exclusions is not None for r in lines) == 5 and sum(r.extras is not None for r in lines) == 4
    trips = {r.order_id: r for r in t.trips.collect()}
    assert len(trips) == 10
    assert trips[3].distance == 13.4 and trips[3].duration == 20.0 and trips[3].cancellation is None
    assert trips[6].pickup_time is None and trips[6].cancellation == "Restaurant Cancellation"
    assert trips[3].pickup_time == dt.datetime(2020, 1, 3, 0, 12, 37)


def test_order_counts(t):
    assert rows(orders.items_ordered(t.customer_orders)) == [(14,)]
    assert rows(orders.unique_orders(t.customer_orders)) == [(10,)]
    assert rows(orders.deliveries_per_runner(t.trips)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(orders.delivered_per_product(t.customer_orders, t.trips, t.pizza_names)) == [
        ("Meatlovers", 9), ("Vegetarian", 3)
    ]
    assert rows(orders.largest_delivered_order(t.customer_orders, t.trips)) == [(4, 3)]


def test_ordered_per_customer_product(t):
    got = [tuple(r) for r in orders.ordered_per_customer_product(t.customer_orders, t.pizza_names).collect()]
    assert sorted(got) == [
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1),
    ]
    assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_changes(t):
    got = [tuple(r) for r in orders.changed_vs_unchanged(t.lines, t.trips).collect()]
    assert got == [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert rows(orders.delivered_with_both_changes(t.lines, t.trips)) == [(104, 1)]


def test_volumes(t):
    by_hour = [tuple(r) for r in orders.volume_by_hour(t.customer_orders).collect()]
    assert by_hour == [(1, 11), (3, 13), (3, 18), (1, 19), (3, 21), (3, 23)]
    by_day = [tuple(r) for r in orders.volume_by_weekday(t.customer_orders).collect()]
    assert by_day == [(5, 3), (3, 4), (1, 5), (5, 6)]


def test_weekly_signups_iso_week_53(t):
    got = rows(couriers.weekly_signups(t.runners))
    assert got == sorted(
        [(2, 53, dt.date(2020, 12, 28)), (1, 1, dt.date(2021, 1, 4)), (1, 2, dt.date(2021, 1, 11))], key=repr
    )


def test_pickup_waits(t):
    assert [tuple(r) for r in couriers.pickup_wait(t.customer_orders, t.trips).collect()] == [
        (3, 10.47), (1, 15.68), (2, 23.72)
    ]
    assert [tuple(r) for r in couriers.pickup_wait_per_order(t.customer_orders, t.trips).collect()] == [
        (3, 10.47), (1, 14.33), (2, 20.01)
    ]
    prep = [tuple(r) for r in couriers.prep_time_by_order_size(t.customer_orders, t.trips).collect()]
    assert [p[0] for p in prep] == [1, 2, 3]
    assert prep[1][1] == 18.375
    assert abs(prep[0][1] - 12.3567) < 1e-4 and abs(prep[2][1] - 29.2833) < 1e-4


def test_distances_and_durations(t):
    assert rows(couriers.customer_distance(t.customer_orders, t.trips)) == [
        (101, 20.0), (102, 17.0), (103, 23.0), (104, 10.0), (105, 25.0)
    ]
    assert rows(couriers.customer_distance_per_order(t.customer_orders, t.trips)) == [
        (101, 20.0), (102, 18.0), (103, 23.0), (104, 10.0), (105, 25.0)
    ]
    assert rows(couriers.duration_spread(t.trips)) == [(30.0,)]
    speeds = couriers.delivery_speed(t.trips).collect()
    assert len(speeds) == 8
    by_order = {r.order_id: r.avg_speed for r in speeds}
    assert by_order[1] == 37.5 and abs(by_order[2] - 44.4444) < 1e-4 and by_order[8] == 93.6
    assert [r.distance for r in speeds] == sorted(r.distance for r in speeds)


def test_success_rate(t):
    got = [tuple(r) for r in couriers.runner_success_rate(t.trips).collect()]
    assert got == [(1, 4, 4, 100.0), (2, 3, 4, 75.0), (3, 1, 2, 50.0)]


def test_ingredient_counts(t):
    assert len(ingredients.standard_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings).collect()) == 14
    assert rows(ingredients.extra_counts(t.lines, t.pizza_toppings)) == [("Bacon", 4), ("Cheese", 1), ("Chicken", 1)]
    assert rows(ingredients.exclusion_counts(t.lines, t.pizza_toppings)) == [
        ("BBQ Sauce", 1), ("Cheese", 4), ("Mushrooms", 1)
    ]
    assert rows(ingredients.top_extras(t.lines, t.pizza_toppings)) == [("Bacon", 4)]
    assert rows(ingredients.top_exclusions(t.lines, t.pizza_toppings)) == [("Cheese", 4)]
    tally = dict(rows(ingredients.ingredient_tally(t.lines, t.pizza_recipes, t.pizza_toppings)))
    assert tally["Bacon"] == 5 and tally["Cheese"] == 3 and tally["Chicken"] == 2 and tally["Mushrooms"] == 2
    assert len(tally) == 12 and sum(v == 1 for v in tally.values()) == 8


def test_order_change_labels(t):
    got = {(r.order_id, r.pizza_name): r.order_description
           for r in ingredients.order_change_labels(t.lines, t.pizza_names, t.pizza_toppings).collect()}
    assert len(got) == 12
    assert got[(1, "Meatlovers")] == ""
    assert got[(4, "Vegetarian")] == " -Exclude Cheese,Cheese,Cheese"
    assert got[(9, "Meatlovers")] == " -Exclude Cheese -Extra Bacon,Chicken"
    assert got[(10, "Meatlovers")] == " -Exclude BBQ Sauce,Mushrooms -Extra Bacon,Cheese"


def test_order_ingredient_lists(t):
    got = ingredients.order_ingredient_lists(t.lines, t.pizza_recipes, t.pizza_names, t.pizza_toppings).collect()
    assert len(got) == 12
    text = {r.order_id: [] for r in got}
    for r in got:
        text[r.order_id].append(r.order_description)
    assert text[5] == ["Meatlovers: 2xBacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"]
    assert text[10] == [
        "Meatlovers: 2xBacon, 2xCheese, BBQ Sauce, Bacon, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"
    ]
    assert [r.order_id for r in got] == sorted(r.order_id for r in got)


def test_line_labels(t):
    got = [r.order_description for r in ingredients.line_labels(t.lines, t.pizza_names, t.pizza_toppings).collect()]
    assert len(got) == 14
    assert got.count("Meatlovers - Exclude Cheese") == 2
    assert "Meatlovers - Exclude Cheese - Extra Bacon, Chicken" in got
    assert "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese" in got
    assert got.count("Meatlovers") + got.count("Vegetarian") == 7


def test_line_ingredient_lists(t):
    got = [
        r.order_description
        for r in ingredients.line_ingredient_lists(t.lines, t.pizza_recipes, t.pizza_names, t.pizza_toppings).collect()
    ]
    assert len(got) == 14
    assert "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami" in got
    assert "Meatlovers: BBQ Sauce, 2xBacon, Beef, 2xChicken, Mushrooms, Pepperoni, Salami" in got
    assert "Meatlovers: BBQ Sauce, 2xBacon, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami" in got
    assert got.count("Meatlovers: BBQ Sauce, Bacon, Beef, Chicken, Mushrooms, Pepperoni, Salami") == 2
    assert "Vegetarian: Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes" in got
    assert "Vegetarian: Bacon, Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes" in got


def test_ingredient_usage(t):
    got = dict(rows(ingredients.ingredient_usage(t.lines, t.trips, t.pizza_recipes, t.pizza_toppings)))
    assert got == {
        "Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9, "Salami": 9,
        "BBQ Sauce": 8, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3,
    }
