"""Answering every question of a domain in one run.

Inputs are first copied to Parquet files in the shared folder, so all answers see the
same rows even if the sources change while the run is going, and each still reads only
the columns it needs. Every answer is then
written as a table and committed together: a rerun replaces all of them, a stopped
run leaves nothing visible. Sorted answers keep their order when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.plans import couriers, ingredients, loyalty, orders
from kitchenledger.plans.cleaning import clean_delivery_tables
from kitchenledger.plans.shared import lines_by_content, summarised_lines, with_deliveries
from kitchenledger.session import dataset_path, scratch_path
from kitchenledger.sources.sinks import latest_run, publish_tables, published_counts, read_published
from kitchenledger.sources.tables import RawTables

LOYALTY_SORTED = ("customer_visit_days",)
DELIVERY_SORTED = (
    "ordered_per_customer_product",
    "changed_vs_unchanged",
    "volume_by_hour",
    "volume_by_weekday",
    "pickup_wait",
    "prep_time_by_order_size",
    "delivery_speed",
    "runner_success_rate",
    "order_ingredient_lists",
    "ingredient_tally",
    "pickup_wait_per_order",
    "ingredient_usage",
)


def _snapshot(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "snapshots")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loyalty_answers(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """The ten loyalty answers and the latest-before-joining variant."""
    return {
        "customer_spend": loyalty.customer_spend(purchases, menu),
        "customer_visit_days": loyalty.customer_visit_days(purchases),
        "first_items": loyalty.first_items(purchases, menu),
        "best_selling_item": loyalty.best_selling_item(purchases, menu),
        "favourite_items": loyalty.favourite_items(purchases, menu),
        "first_items_as_member": loyalty.first_items_as_member(purchases, members, menu),
        "first_items_before_joining": loyalty.first_items_before_joining(purchases, members, menu),
        "spend_before_joining": loyalty.spend_before_joining(purchases, members, menu),
        "loyalty_points": loyalty.loyalty_points(purchases, menu),
        "promotion_points": loyalty.promotion_points(purchases, members, menu),
        "last_items_before_joining": loyalty.last_items_before_joining(purchases, members, menu),
    }


def loyalty_answers_run(
    spark: SparkSession, purchases: DataFrame, menu: DataFrame, members: DataFrame, dataset_root: str
) -> DataFrame:
    """Write every loyalty answer from one snapshot; rows per answer as written."""
    answers = loyalty_answers(_snapshot(purchases), _snapshot(menu), _snapshot(members))
    run_id = publish_tables(spark, dataset_root, answers, ordered=LOYALTY_SORTED, parallel_writes=8)
    return published_counts(spark, dataset_root, run_id, answers, label="answer")


def delivery_answers(
    lines: DataFrame,
    trips: DataFrame,
    placed: DataFrame,
    contents: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> dict[str, DataFrame]:
    """The delivery answers and their as-asked variants.

    ``placed`` are the lines summarised per order, which all answers read that do not ask for
    products; ``contents`` are the lines counted by content, for those that do not ask for orders.
    """
    return {
        "items_ordered": orders.items_ordered(placed),
        "unique_orders": orders.unique_orders(placed),
        "deliveries_per_runner": orders.deliveries_per_runner(trips),
        "delivered_per_product": orders.delivered_per_product(contents, trips, pizza_names),
        "ordered_per_customer_product": orders.ordered_per_customer_product(lines, pizza_names),
        "largest_delivered_order": orders.largest_delivered_order(placed, trips),
        "changed_vs_unchanged": orders.changed_vs_unchanged(placed, trips),
        "delivered_with_both_changes": orders.delivered_with_both_changes(placed, trips),
        "volume_by_hour": orders.volume_by_hour(placed),
        "volume_by_weekday": orders.volume_by_weekday(placed),
        "weekly_signups": couriers.weekly_signups(runners),
        "pickup_wait": couriers.pickup_wait(placed, trips),
        "prep_time_by_order_size": couriers.prep_time_by_order_size(placed, trips),
        "customer_distance": couriers.customer_distance(placed, trips),
        "duration_spread": couriers.duration_spread(trips),
        "delivery_speed": couriers.delivery_speed(trips),
        "runner_success_rate": couriers.runner_success_rate(trips),
        "standard_ingredients": ingredients.standard_ingredients(pizza_recipes, pizza_names, pizza_toppings),
        "extra_counts": ingredients.extra_counts(contents, pizza_toppings),
        "exclusion_counts": ingredients.exclusion_counts(contents, pizza_toppings),
        "order_change_labels": ingredients.order_change_labels(lines, pizza_names, pizza_toppings),
        "order_ingredient_lists": ingredients.order_ingredient_lists(lines, pizza_recipes, pizza_names, pizza_toppings),
        "ingredient_tally": ingredients.ingredient_tally(contents, pizza_recipes, pizza_toppings),
        "pickup_wait_per_order": couriers.pickup_wait_per_order(placed, trips),
        "customer_distance_per_order": couriers.customer_distance_per_order(placed, trips),
        "top_extras": ingredients.top_extras(contents, pizza_toppings),
        "top_exclusions": ingredients.top_exclusions(contents, pizza_toppings),
        "line_labels": ingredients.line_labels(lines, pizza_names, pizza_toppings),
        "line_ingredient_lists": ingredients.line_ingredient_lists(lines, pizza_recipes, pizza_names, pizza_toppings),
        "ingredient_usage": ingredients.ingredient_usage(contents, trips, pizza_recipes, pizza_toppings),
    }


def delivery_answers_run(spark: SparkSession, raw: RawTables, dataset_root: str) -> DataFrame:
    """Clean the delivery tables, then write every delivery answer; rows per answer.

    The cleaned lines and trips are read back from their commit, which is the
    snapshot every answer uses. Lines keep the raw columns except the cleaned change
    lists, so answers defined on raw order lines read them too. A summary per order and one
    by content are saved once, with the deliveries, for the answers that need no more.
    """
    clean_root = f"{dataset_root.rstrip('/')}/clean"
    clean_delivery_tables(spark, raw.customer_orders, raw.runner_orders, clean_root).collect()
    run = latest_run(spark, clean_root)
    lines = read_published(spark, clean_root, "lines", run)
    trips = read_published(spark, clean_root, "trips", run)
    answers = delivery_answers(
        lines,
        trips,
        _snapshot(with_deliveries(summarised_lines(lines), trips)),
        _snapshot(lines_by_content(lines, trips)),
        _snapshot(raw.runners),
        _snapshot(raw.pizza_names),
        _snapshot(raw.pizza_recipes),
        _snapshot(raw.pizza_toppings),
    )
    answer_root = f"{dataset_root.rstrip('/')}/answers"
    run_id = publish_tables(spark, answer_root, answers, ordered=DELIVERY_SORTED, parallel_writes=8)
    return published_counts(spark, answer_root, run_id, answers, label="answer")


def loyalty_answers_run_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return loyalty_answers_run(spark, t.diner_purchases, t.menu, t.members, dataset_path(spark, "loyalty-answers", root))


def delivery_answers_run_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_answers_run(spark, RawTables(spark, root), dataset_path(spark, "delivery-answers", root))


def _answer_counts_sql(names: list[str], module_sql: dict[str, str]) -> str:
    parts = [f"SELECT '{n}' AS answer, count(*) AS row_count FROM ({module_sql[n]})" for n in names]
    return "\nUNION ALL ".join(parts)


def _sql_of(*modules) -> dict[str, str]:
    out = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_SQL"):
                out[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return out


_LOYALTY_NAMES = [
    "customer_spend", "customer_visit_days", "first_items", "best_selling_item", "favourite_items",
    "first_items_as_member", "first_items_before_joining", "spend_before_joining", "loyalty_points",
    "promotion_points", "last_items_before_joining",
]
_DELIVERY_NAMES = [
    "items_ordered", "unique_orders", "deliveries_per_runner", "delivered_per_product",
    "ordered_per_customer_product", "largest_delivered_order", "changed_vs_unchanged",
    "delivered_with_both_changes", "volume_by_hour", "volume_by_weekday", "weekly_signups", "pickup_wait",
    "prep_time_by_order_size", "customer_distance", "duration_spread", "delivery_speed", "runner_success_rate",
    "standard_ingredients", "extra_counts", "exclusion_counts", "order_change_labels", "order_ingredient_lists",
    "ingredient_tally", "pickup_wait_per_order", "customer_distance_per_order", "top_extras", "top_exclusions",
    "line_labels", "line_ingredient_lists", "ingredient_usage",
]

LOYALTY_ANSWERS_RUN_SQL = _answer_counts_sql(_LOYALTY_NAMES, _sql_of(loyalty))
DELIVERY_ANSWERS_RUN_SQL = _answer_counts_sql(_DELIVERY_NAMES, _sql_of(orders, couriers, ingredients))
