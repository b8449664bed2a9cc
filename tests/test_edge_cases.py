"""Hand-built odd rows the example data lacks: NULL keys, unknown ids, ties, bounds."""

from pyspark.sql import functions as F

from kitchenledger import schemas
from kitchenledger.functions.cleaning import id_list
from kitchenledger.plans import couriers, ingredients, loyalty, orders, quality
from kitchenledger.plans.cleaning import clean_order_lines, clean_trips, quarantined_trips
from tests.seed import frame, rows

# All rows below are made up for the tests.


def test_measure_parsing_and_quarantine(spark):
    raw = frame(
        spark,
        [
            (1, 1, "2021-01-01 10:00:00", "12.5km", "18mins", "null"),
            (2, 1, "", "7 km", "30", ""),
            (3, 1, "2021-01-01 10:00:00", "12,5km", "1h 5m", None),
            (4, 1, "2021-02-30 10:00:00", "4kms", "twenty", "Restaurant Cancellation "),
            (5, None, None, "9km ", "12.5 min", "customer cancellation"),
            (6, 1, "null", "N/A", "--", "Reassigned"),
            (7, 1, "2021-01-01 10:00:00", "0", "0", None),
        ],
        schemas.RUNNER_ORDERS,
    )
    trips = {r.order_id: r for r in clean_trips(raw).collect()}
    assert trips[1].distance == 12.5 and trips[1].duration == 18.0 and trips[1].cancellation is None
    assert trips[2].pickup_time is None and trips[2].distance == 7.0 and trips[2].duration == 30.0
    assert trips[3].distance is None and trips[3].duration is None
    assert trips[4].pickup_time is None and trips[4].distance == 4.0 and trips[4].duration is None
    assert trips[4].cancellation == "Restaurant Cancellation "
    assert trips[5].distance == 9.0 and trips[5].duration == 12.5
    bad = {r.order_id: sorted(r.bad_columns) for r in quarantined_trips(raw).collect()}
    assert bad == {3: ["distance", "duration"], 4: ["duration", "pickup_time"], 6: ["distance", "duration"]}
    speeds = {r.order_id: r.avg_speed for r in couriers.delivery_speed(clean_trips(raw)).collect()}
    assert speeds[7] is None and speeds[1] == 12.5 / (18 / 60)


def test_id_lists(spark):
    df = spark.createDataFrame([(" 4, 16,16",), ("",), ("null",), (None,), ("3,x, 5",)], "s string")
    got = [r[0] for r in df.select(id_list("s")).collect()]
    assert got == [[4, 16, 16], [], [], [], [3, 5]]


def test_rounding_halves_away_from_zero(spark):
    # Waits of 90 s and -90 s are 1.5 and -1.5 minutes; 61 s over 2 lines tests the 2nd decimal.
    lines = frame(
        spark,
        [(1, 1, 1, None, None, "2021-01-01 10:00:00"), (2, 2, 1, None, None, "2021-01-01 10:00:00"),
         (3, 3, 1, None, None, "2021-01-01 10:00:00"), (3, 3, 1, None, None, "2021-01-01 10:00:00")],
        schemas.CUSTOMER_ORDERS,
    )
    raw = frame(
        spark,
        [(1, 1, "2021-01-01 10:01:30", "1", "1", None), (2, 2, "2021-01-01 09:58:30", "1", "1", None),
         (3, 3, "2021-01-01 10:00:03", "1", "1", None)],
        schemas.RUNNER_ORDERS,
    )
    got = dict(rows(couriers.pickup_wait(lines, clean_trips(raw))))
    assert got == {1: 1.5, 2: -1.5, 3: 0.05}


def test_member_edges(spark):
    purchases = frame(
        spark,
        [("M1", "2021-01-10", 1), ("M1", "2021-01-10", 1), ("M1", "2021-01-16", 2), ("M1", "2021-01-17", 2),
         ("M2", "2021-01-05", 99), ("M2", "2021-01-06", 1), ("m1", "2021-01-10", 1), ("W", "2021-01-01", None)],
        schemas.DINER_PURCHASES,
    )
    menu = frame(spark, [(1, "dish", 10), (2, "other", None)], schemas.MENU)
    members = frame(
        spark, [("M1", "2021-01-10"), ("M1", "2021-01-10"), ("M2", "2021-01-05"), ("M3", None)], schemas.MEMBERS
    )
    # The repeated members row doubles M1's pairs; M2's first day holds an unknown dish only.
    assert rows(loyalty.first_items_as_member(purchases, members, menu)) == [("M1", "dish")] * 4
    promo = dict(rows(loyalty.promotion_points(purchases, members, menu)))
    assert promo == {"M1": 800, "M2": 200}
    spend = dict(rows(loyalty.customer_spend(purchases, menu)))
    assert spend == {"M1": 20, "M2": 10, "m1": 10}
    summary = {r.customer_id: r for r in loyalty.customer_loyalty_summary(purchases, menu, members).collect()}
    assert summary["M3"].visit_days == 0 and summary["M3"].is_member and summary["M3"].first_join_date is None
    assert summary["W"].total_spent is None and summary["W"].visit_days == 1
    report = dict((r.rule, r.violations) for r in quality.validate_diner_inputs(menu, purchases, members).collect())
    assert report == {
        "purchase_unknown_product": 2, "purchase_odd_customer": 1, "menu_missing_price": 1, "member_repeated": 1,
        "member_many_dates": 0, "member_missing_date": 1, "member_without_purchase": 1,
    }


def test_best_selling_tie_goes_to_smaller_name(spark):
    purchases = frame(spark, [("A", "2021-01-01", 1), ("B", "2021-01-01", 2)], schemas.DINER_PURCHASES)
    menu = frame(spark, [(1, "zeta", 1), (2, "alpha", 1)], schemas.MENU)
    assert rows(loyalty.best_selling_item(purchases, menu)) == [("alpha", 1)]


def test_repeated_records_and_changes(spark):
    lines = clean_order_lines(
        frame(
            spark,
            [(1, 7, 1, "2", "3, 3", "2021-01-03 12:00:00"), (1, 7, 1, None, "", "2021-01-03 12:00:00"),
             (2, None, 5, "", "99", "2021-01-04 12:00:00")],
            schemas.CUSTOMER_ORDERS,
        )
    )
    raw = frame(
        spark,
        [(1, 1, "2021-01-03 12:10:00", "5km", "10", None), (1, 1, "2021-01-03 12:10:00", "5km", "10", None),
         (2, 2, "2021-01-04 12:10:00", "0", "10", None)],
        schemas.RUNNER_ORDERS,
    )
    trips = clean_trips(raw)
    assert rows(orders.changed_vs_unchanged(lines, trips)) == [(7, 2, 2)]
    assert rows(orders.largest_delivered_order(lines, trips)) == [(1, 4)]
    recipes = frame(spark, [(1, "2, 4, 4")], schemas.PIZZA_RECIPES)
    toppings = frame(spark, [(2, "Basil"), (3, "Feta"), (4, "Olive")], schemas.PIZZA_TOPPINGS)
    names = frame(spark, [(1, "Margherita")], schemas.PIZZA_NAMES)
    labels = sorted(r.order_description for r in ingredients.line_labels(lines, names, toppings).collect())
    assert labels == ["Margherita", "Margherita - Exclude Basil - Extra Feta, Feta"]
    lists = sorted(r.order_description for r in ingredients.line_ingredient_lists(lines, recipes, names, toppings).collect())
    assert lists == ["Margherita: 2xFeta, Olive", "Margherita: Basil, Olive"]
    usage = dict(rows(ingredients.ingredient_usage(lines, trips, recipes, toppings)))
    assert usage == {"Feta": 2, "Olive": 2, "Basil": 1}
    report = dict(
        (r.rule, r.violations)
        for r in quality.validate_delivery_inputs(lines, raw, names, recipes, toppings).collect()
    )
    assert report["line_unknown_product"] == 1 and report["line_unknown_topping"] == 1
    assert report["trip_repeated"] == 1 and report["line_missing_customer"] == 1


def test_invariants_on_data(spark):
    from tests.compare import data_dir
    from kitchenledger.sources.tables import RawTables

    t = RawTables(spark, data_dir("odd"))
    total = orders.items_ordered(t.customer_orders).first()[0]
    assert sum(r.total_volume for r in orders.volume_by_hour(t.customer_orders).collect()) == total
    assert sum(r.total_volume for r in orders.volume_by_weekday(t.customer_orders).collect()) == total
    grid = orders.weekday_hour_volume(t.customer_orders)
    assert grid.agg({"total_volume": "sum"}).first()[0] == total
    lines = clean_order_lines(t.customer_orders)
    trips = clean_trips(t.runner_orders)
    delivered = orders.delivered_per_product(t.customer_orders, trips, t.pizza_names).agg({"pizza_delivered": "sum"}).first()[0]
    # Every delivered pair is changed or unchanged; pairs of unknown products are not named.
    split = orders.changed_vs_unchanged(lines, trips).agg({"atleast_1_change": "sum", "no_change": "sum"}).first()
    assert split[0] + split[1] >= delivered
    assert ingredients.line_labels(lines, t.pizza_names, t.pizza_toppings).count() == lines.join(
        t.pizza_names, "pizza_id"
    ).count()
    by_day = ingredients.ingredient_demand_by_day(lines, trips, t.pizza_recipes, t.pizza_toppings)
    per_topping = {r[0]: r[1] for r in by_day.groupBy("topping_name").sum("units").collect()}
    usage = {r.topping_name: r.total_count for r in ingredients.ingredient_usage(lines, trips, t.pizza_recipes, t.pizza_toppings).collect()}
    assert per_topping == usage


def test_results_survive_repartitioning(spark):
    from tests.compare import data_dir
    from kitchenledger.sources.tables import RawTables

    t = RawTables(spark, data_dir("sf0.01"))
    lines = clean_order_lines(t.customer_orders)
    base = rows(ingredients.order_change_labels(lines, t.pizza_names, t.pizza_toppings))
    shuffled = rows(ingredients.order_change_labels(lines.repartition(13), t.pizza_names, t.pizza_toppings))
    assert base == shuffled


def test_distinct_customers_zero_when_all_missing(spark):
    from kitchenledger.plans import approx

    lines = frame(
        spark,
        [(1, None, 1, None, None, "2021-01-01 10:00:00"), (2, 5, 1, None, None, "2021-01-02 10:00:00"),
         (3, 5, 1, None, None, "2021-01-02 11:00:00"), (4, 6, 1, None, None, "2021-01-02 12:00:00")],
        schemas.CUSTOMER_ORDERS,
    )
    got = {r.order_day.isoformat(): r.customers for r in approx.approx_daily_distinct_customers(lines).collect()}
    assert got == {"2021-01-01": 0, "2021-01-02": 2}


def test_summaries_answer_like_all_lines(spark):
    from kitchenledger.plans.shared import lines_by_content, summarised_lines, with_deliveries

    # Made-up lines and trips: order 1 has two delivered records, order 2 a failed one, order 3 none.
    lines = spark.createDataFrame(
        [(1, 7, 1, "2", None), (1, 7, 1, "2", None), (1, 8, 2, "2", "3,3"), (2, 7, 1, None, "3"), (3, 9, 2, None, None)],
        "order_id long, customer_id long, pizza_id long, exclusions string, extras string",
    ).withColumn("order_time", F.lit("2021-01-01 10:00:00").cast("timestamp_ntz"))
    trips = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, None)], "order_id long, distance double")
    names = spark.createDataFrame([(1, "Plain"), (2, "Rich")], "pizza_id long, pizza_name string")
    recipes = spark.createDataFrame([(1, "2,4"), (2, "3")], "pizza_id long, toppings string")
    toppings = spark.createDataFrame([(2, "Basil"), (3, "Corn"), (4, "Dill")], "topping_id long, topping_name string")
    placed, contents = with_deliveries(summarised_lines(lines), trips), lines_by_content(lines, trips)
    changes = [(7, 4, 0), (8, 2, 0)]
    assert rows(orders.changed_vs_unchanged(lines, trips)) == rows(orders.changed_vs_unchanged(placed, trips)) == changes
    for source in (lines, contents):
        assert sorted(rows(orders.delivered_per_product(source, trips, names))) == [("Plain", 4), ("Rich", 2)]
        assert dict(rows(ingredients.ingredient_usage(source, trips, recipes, toppings))) == {"Corn": 3, "Dill": 2}
        assert dict(rows(ingredients.extra_counts(source, toppings))) == {"Corn": 3}
