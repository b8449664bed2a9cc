"""Data-quality reports on the raw tables: one row per named rule with its count.

A report never fails the job; it counts. Rules that need a lookup check distinct
values rather than rows where they can (distinct change lists, distinct customer
ids), then weight the offending values by how often they occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import id_list, parse_pickup
from kitchenledger.functions.timeparts import seconds_between
from kitchenledger.operators.sizing import broadcast_if_small, dictionary_limit, fits
from kitchenledger.plans.cleaning import (
    ID_LIST_SQL,
    LINES_CTE,
    QUARANTINE_WHERE,
    TRIPS_CTE,
    bad_columns,
    clean_order_lines,
)
from kitchenledger.session import checkpoint_root, dataset_path
from kitchenledger.sources.sinks import publish_tables, read_published
from kitchenledger.sources.tables import RawTables


def _rules(table: str, totals: DataFrame) -> DataFrame:
    """Report rows from a one-row frame whose columns are rule counts for ``table``."""
    long = totals.unpivot([], totals.columns, "rule", "v")
    return long.select(
        "rule", F.lit(table).alias("table_name"), F.coalesce("v", F.lit(0)).cast("bigint").alias("violations")
    )


def _report(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rows_with_unknown_ids(
    df: DataFrame, list_columns: list[str], known: DataFrame, key: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of ``df`` where some id in one of ``list_columns`` is absent from ``known[key]``.

    Rows are collapsed to distinct values of ``keys`` and the lists with a count
    first, so only distinct values are expanded and checked.
    """
    group = [*keys, *list_columns]
    values = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    ids = F.flatten(F.array(*[id_list(c) for c in list_columns]))
    exploded = values.select(*group, "_rows", F.explode(ids).alias(key))
    unknown = exploded.join(broadcast_if_small(known.select(key), bound_by=known), key, "left_anti")
    return unknown.select(*group, "_rows").distinct()


def _known_ids_check(df: DataFrame, list_columns: list[str], known: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``df`` with what is needed to flag rows naming an id absent from ``known[key]``.

    A ``known`` table that passes the dictionary size check becomes one array value
    shared by every row; the flag is then computed in place. Otherwise the flag comes from a
    join of the distinct list values (see :func:`rows_with_unknown_ids`).
    """
    ids = F.flatten(F.array(*[id_list(c) for c in list_columns]))
    if fits(known, dictionary_limit(known)):
        known_ids = known.agg(F.collect_set(key)).scalar()
        flagged = df.withColumn("_known_ids", known_ids)
        return flagged, F.exists(ids, lambda x: ~F.array_contains(F.col("_known_ids"), x))
    bad_values = rows_with_unknown_ids(df, list_columns, known, key).select(
        *[F.col(c).alias(f"_bad_{c}") for c in list_columns], F.lit(True).alias("_bad")
    )
    cond = None
    for c in list_columns:
        part = df[c].eqNullSafe(bad_values[f"_bad_{c}"])
        cond = part if cond is None else cond & part
    joined = df.join(broadcast_if_small(bad_values), cond, "left")
    return joined, F.coalesce(F.col("_bad"), F.lit(False))


def validate_delivery_inputs(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Counts of delivery rows breaking each of nine rules.

    Each fact table is read once: lines collapse to one summary row per order
    (with its rule counts and earliest order time) and dispatch records to one row
    per distinct record with its number of copies; the rules are sums over those.
    """
    checkpoint_root(customer_orders.sparkSession)
    lines = clean_order_lines(customer_orders)
    known_products = broadcast_if_small(
        pizza_names.select("pizza_id", F.lit(True).alias("_known_product")), bound_by=pizza_names
    )
    checked, unknown_topping = _known_ids_check(
        lines.join(known_products, "pizza_id", "left"), ["exclusions", "extras"], pizza_toppings, "topping_id"
    )
    per_order = checked.groupBy("order_id").agg(
        F.min("order_time").alias("_ot"),
        F.count_if(F.col("_known_product").isNull()).alias("_bad_product"),
        F.count_if(F.col("customer_id").isNull()).alias("_no_customer"),
        F.count_if(unknown_topping).alias("_bad_topping"),
    ).checkpoint()
    records = runner_orders.groupBy(*runner_orders.columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    parsed = records.withColumn("_pickup", parse_pickup("pickup_time")).withColumn(
        "_unparseable", F.size(bad_columns()) > 0
    )
    with_orders = parsed.join(per_order.select("order_id", "_ot"), "order_id", "left")
    trip_totals = with_orders.agg(
        F.sum(F.when(F.col("_unparseable"), F.col("_copies"))).alias("trip_unparseable"),
        F.sum(F.col("_copies") - 1).alias("trip_repeated"),
        F.sum(F.when(F.col("_ot").isNull(), F.col("_copies"))).alias("trip_without_lines"),
        F.sum(F.when(seconds_between(F.col("_ot"), F.col("_pickup")) < 0, F.col("_copies"))).alias("pickup_before_order"),
    )
    line_totals = per_order.agg(
        F.sum("_bad_product").alias("line_unknown_product"),
        F.sum("_no_customer").alias("line_missing_customer"),
        F.sum("_bad_topping").alias("line_unknown_topping"),
    )
    without_trip = per_order.join(records.select("order_id"), "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("order_without_trip")
    )
    recipe_totals = rows_with_unknown_ids(
        pizza_recipes, ["toppings"], pizza_toppings, "topping_id", keys=("pizza_id",)
    ).agg(F.sum("_rows").alias("recipe_unknown_topping"))
    return _report(
        [
            _rules("customer_orders", line_totals),
            _rules("pizza_recipes", recipe_totals),
            _rules("runner_orders", trip_totals),
            _rules("customer_orders", without_trip),
        ]
    )


def validate_diner_inputs(menu: DataFrame, diner_purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Counts of restaurant rows breaking each of seven rules.

    Purchases are read once and reduced to one row per customer id (their rule
    counts), which also gives the distinct buyers; members reduce to one row per
    distinct row with its copies.
    """
    checkpoint_root(diner_purchases.sparkSession)
    odd_customer = F.col("customer_id").rlike(r"^\s|\s$") | (F.col("customer_id") != F.upper("customer_id"))
    known = broadcast_if_small(menu.select("product_id", F.lit(True).alias("_known")), bound_by=menu)
    buyers = (
        diner_purchases.join(known, "product_id", "left")
        .groupBy("customer_id")
        .agg(F.count_if(F.col("_known").isNull()).alias("_unknown"), F.count_if(odd_customer).alias("_odd"))
    ).checkpoint()
    purchase_totals = buyers.agg(
        F.sum("_unknown").alias("purchase_unknown_product"), F.sum("_odd").alias("purchase_odd_customer")
    )
    member_rows = members.groupBy("customer_id", "join_date").agg(F.count(F.lit(1)).alias("_copies"))
    per_member = member_rows.groupBy("customer_id").agg(
        F.count("join_date").alias("_dates"),
        F.sum(F.when(F.col("join_date").isNull(), F.col("_copies"))).alias("_missing"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
    )
    member_totals = per_member.agg(
        F.sum("_repeats").alias("member_repeated"),
        F.count_if(F.col("_dates") >= 2).alias("member_many_dates"),
        F.sum("_missing").alias("member_missing_date"),
    )
    without_purchase = per_member.join(buyers.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("member_without_purchase")
    )
    prices = menu.agg(F.count_if(F.col("price").isNull()).alias("menu_missing_price"))
    return _report(
        [
            _rules("diner_purchases", purchase_totals),
            _rules("menu", prices),
            _rules("members", member_totals),
            _rules("members", without_purchase),
        ]
    )


def _published_report(spark: SparkSession, target: str, report: DataFrame) -> DataFrame:
    """Write the report in place of the last one; the report as written."""
    run_id = publish_tables(spark, target, {"report": report})
    return read_published(spark, target, "report", run_id)


def validate_delivery_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    report = validate_delivery_inputs(t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_recipes, t.pizza_toppings)
    return _published_report(spark, dataset_path(spark, "delivery-report", root), report)


def validate_diner_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    report = validate_diner_inputs(t.menu, t.diner_purchases, t.members)
    return _published_report(spark, dataset_path(spark, "diner-report", root), report)


# Specification SQL (DuckDB dialect) stating what each report returns.

_EXC = ID_LIST_SQL.format(col="exclusions")
_EXT = ID_LIST_SQL.format(col="extras")
_REC = ID_LIST_SQL.format(col="toppings")

VALIDATE_DELIVERY_INPUTS_SQL = f"""WITH {LINES_CTE}, {TRIPS_CTE},
known AS (SELECT topping_id FROM pizza_toppings),
ot AS (SELECT order_id, min(order_time) AS ot FROM customer_orders GROUP BY order_id),
quarantine AS (SELECT count(*) AS v FROM runner_orders WHERE {QUARANTINE_WHERE})
SELECT 'line_unknown_product' AS rule, 'customer_orders' AS table_name,
       (SELECT count(*) FROM customer_orders c WHERE c.pizza_id IS NULL
          OR c.pizza_id NOT IN (SELECT pizza_id FROM pizza_names WHERE pizza_id IS NOT NULL)) AS violations
UNION ALL SELECT 'line_missing_customer', 'customer_orders',
       (SELECT count(*) FROM customer_orders WHERE customer_id IS NULL)
UNION ALL SELECT 'line_unknown_topping', 'customer_orders',
       (SELECT count(DISTINCT rn) FROM (SELECT rn, unnest(ids) AS x FROM
          (SELECT row_number() OVER () AS rn, list_concat({_EXC}, {_EXT}) AS ids FROM lines))
        WHERE x NOT IN (SELECT topping_id FROM known))
UNION ALL SELECT 'recipe_unknown_topping', 'pizza_recipes',
       (SELECT count(DISTINCT rn) FROM (SELECT rn, unnest(ids) AS x FROM
          (SELECT row_number() OVER () AS rn, {_REC} AS ids FROM pizza_recipes))
        WHERE x NOT IN (SELECT topping_id FROM known))
UNION ALL SELECT 'trip_unparseable', 'runner_orders', (SELECT v FROM quarantine)
UNION ALL SELECT 'trip_repeated', 'runner_orders',
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM runner_orders GROUP BY ALL_COLUMNS))
UNION ALL SELECT 'trip_without_lines', 'runner_orders',
       (SELECT count(*) FROM runner_orders WHERE order_id NOT IN (SELECT order_id FROM customer_orders))
UNION ALL SELECT 'pickup_before_order', 'runner_orders',
       (SELECT count(*) FROM trips t JOIN ot ON t.order_id = ot.order_id WHERE t.pickup_time < ot.ot)
UNION ALL SELECT 'order_without_trip', 'customer_orders',
       (SELECT count(DISTINCT order_id) FROM customer_orders
        WHERE order_id NOT IN (SELECT order_id FROM runner_orders))""".replace(
    "GROUP BY ALL_COLUMNS", "GROUP BY order_id, runner_id, pickup_time, distance, duration, cancellation"
)

VALIDATE_DINER_INPUTS_SQL = r"""
SELECT 'purchase_unknown_product' AS rule, 'diner_purchases' AS table_name,
       (SELECT count(*) FROM diner_purchases p WHERE p.product_id IS NULL
          OR p.product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)) AS violations
UNION ALL SELECT 'purchase_odd_customer', 'diner_purchases',
       (SELECT count(*) FROM diner_purchases
        WHERE regexp_matches(customer_id, '^\s|\s$') OR customer_id <> upper(customer_id))
UNION ALL SELECT 'menu_missing_price', 'menu', (SELECT count(*) FROM menu WHERE price IS NULL)
UNION ALL SELECT 'member_repeated', 'members',
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM members GROUP BY customer_id, join_date))
UNION ALL SELECT 'member_many_dates', 'members',
       (SELECT count(*) FROM (SELECT customer_id FROM members WHERE join_date IS NOT NULL
                              GROUP BY customer_id HAVING count(DISTINCT join_date) >= 2))
UNION ALL SELECT 'member_missing_date', 'members', (SELECT count(*) FROM members WHERE join_date IS NULL)
UNION ALL SELECT 'member_without_purchase', 'members',
       (SELECT count(DISTINCT customer_id) FROM members
        WHERE customer_id NOT IN (SELECT customer_id FROM diner_purchases))"""
