"""Ingredient analytics: recipes, extras and exclusions, labels and usage.

Change lists and recipes are comma-separated topping ids. Reading a list and naming
its toppings costs far more than reading a line, so most texts are made once per distinct
product and change list and then looked up by the lines (:func:`look_up`). Counting
answers explode ids and aggregate with map-side partial aggregation; names are
joined only after the counts are reduced to one row per topping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import id_list
from kitchenledger.operators.lookup import names_of, small_dictionary
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.plans.cleaning import ID_LIST_SQL, LINES_CTE, TRIPS_CTE, clean_order_lines, clean_trips
from kitchenledger.plans.shared import DELIVERIES, count_lines, empty_ids, recipe_ids
from kitchenledger.sources.tables import RawTables, spread

_LINE_KEYS = ["pizza_id", "exclusions", "extras"]


def attach_names(df: DataFrame, pizza_toppings: DataFrame, ids: Column, keys: list[str] = _LINE_KEYS) -> DataFrame:
    """Add ``_names``, a map from topping id to name covering the ids in ``ids``.

    A topping table that passes the size check becomes one map shared by every row.
    Otherwise each distinct combination of ``keys`` (the values ``ids`` depends on)
    gets a map of just the ids it uses, built by a join and attached by another.
    """
    mapping = small_dictionary(pizza_toppings, "topping_id", "topping_name")
    if mapping is not None:
        return df.withColumn("_names", mapping)
    combos = df.select(*keys, F.explode(F.array_distinct(ids)).alias("topping_id")).distinct()
    per_combo = (
        combos.join(pizza_toppings, "topping_id")
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name"))).alias("_names"))
    )
    renamed = per_combo.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_names")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def look_up(lines: DataFrame, texts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``lines`` with the other columns of ``texts``, found by ``keys``, of which a NULL equals a NULL.

    ``texts`` is made from the distinct ``keys`` of the lines. It is sent to every task if it
    passes the size check; otherwise both sides are shuffled by ``keys``.
    """
    renamed = broadcast_if_small(texts.withColumnsRenamed({k: f"_k_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return lines.join(renamed, same, how).drop(*[f"_k_{k}" for k in keys])


def line_units(recipe: Column, exclusions: Column, extras: Column) -> Column:
    """Topping ids used by one line, one element per unit.

    The recipe counts once per topping however often it is listed, minus the
    line's exclusions; every occurrence of an extra adds one unit.
    """
    return F.concat(F.array_except(F.coalesce(recipe, empty_ids()), id_list(exclusions)), id_list(extras))


def standard_ingredients(pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per product and recipe topping, both known."""
    listed = recipe_ids(pizza_recipes).select("pizza_id", F.explode("_rids").alias("topping_id"))
    return (
        listed.join(broadcast_if_small(pizza_names), "pizza_id")
        .join(broadcast_if_small(pizza_toppings), "topping_id")
        .select("pizza_id", "pizza_name", "topping_id", "topping_name")
        .distinct()
    )


def _by_list(lines: DataFrame, column: str) -> DataFrame:
    """The number of lines (``_n``) with each distinct change list, so that a list is read once."""
    return lines.where(F.col(column).isNotNull()).groupBy(column).agg(count_lines(lines).alias("_n"))


def _occurrences(lines: DataFrame, column: str, pizza_toppings: DataFrame, out: str) -> DataFrame:
    counts = (
        _by_list(lines, column).select(F.explode(id_list(column)).alias("topping_id"), "_n")
        .groupBy("topping_id")
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        counts.join(broadcast_if_small(pizza_toppings), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("_n").cast("bigint").alias(out))
    )


def extra_counts(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Times each known topping was added as an extra, every occurrence counting."""
    return _occurrences(lines, "extras", pizza_toppings, "added_extra")


def exclusion_counts(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Times each known topping was excluded, every occurrence counting."""
    return _occurrences(lines, "exclusions", pizza_toppings, "exclusions_added")


def _keep_max(counts: DataFrame, column: str) -> DataFrame:
    top = counts.agg(F.max(column)).scalar()
    return counts.where(F.col(column) == top)


def top_extras(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most added extra toppings, ties kept."""
    return _keep_max(extra_counts(lines, pizza_toppings), "added_extra")


def top_exclusions(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most excluded toppings, ties kept."""
    return _keep_max(exclusion_counts(lines, pizza_toppings), "exclusions_added")


def _list_names(lines: DataFrame, column: str, pizza_toppings: DataFrame) -> DataFrame:
    """Per distinct change list in ``column``, the names of its toppings, repeats kept (``_column``)."""
    return (
        lines.select(column).distinct()
        .select(column, F.explode(id_list(column)).alias("topping_id"))
        .join(broadcast_if_small(pizza_toppings), "topping_id")
        .groupBy(column)
        .agg(F.collect_list("topping_name").alias(f"_{column}"))
    )


def _pooled_changes(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per order with changes, the names in all its lines' exclusions and in all their extras, each sorted and joined by ','."""
    changed = lines.where("exclusions IS NOT NULL OR extras IS NOT NULL").select("order_id", "exclusions", "extras")
    for column in ("exclusions", "extras"):
        changed = look_up(changed, _list_names(lines, column, pizza_toppings), [column], "left")
    pooled = changed.groupBy("order_id").agg(
        *[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in ("_exclusions", "_extras")]
    )
    return pooled.select("order_id", *[F.when(F.size(c) > 0, F.array_join(c, ",")).alias(c) for c in ("_exclusions", "_extras")])


def order_change_labels(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per order and product, the order's pooled changes as ' -Exclude a,b -Extra c'."""
    products = lines.join(broadcast_if_small(pizza_names), "pizza_id").select("customer_id", "order_id", "pizza_name").distinct()
    joined = products.join(_pooled_changes(lines, pizza_toppings), "order_id", "left")
    description = F.concat(
        F.when(F.col("_exclusions").isNotNull(), F.concat(F.lit(" -Exclude "), "_exclusions")).otherwise(F.lit("")),
        F.when(F.col("_extras").isNotNull(), F.concat(F.lit(" -Extra "), "_extras")).otherwise(F.lit("")),
    )
    return joined.select("customer_id", "order_id", "pizza_name", description.alias("order_description"))


def _recipe_labels(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per distinct product and extras, the recipe's topping names, with '2x' before those also added (``_labels``)."""
    with_recipe = lines.select("pizza_id", "extras").distinct().join(
        broadcast_if_small(recipe_ids(pizza_recipes), bound_by=pizza_recipes), "pizza_id"
    )
    label = F.when(F.array_contains("_ext", F.col("topping_id")), F.concat(F.lit("2x"), "topping_name")).otherwise(F.col("topping_name"))
    return (
        with_recipe.select("pizza_id", "extras", F.explode("_rids").alias("topping_id"), id_list("extras").alias("_ext"))
        .join(broadcast_if_small(pizza_toppings), "topping_id")
        .groupBy("pizza_id", "extras")
        .agg(F.sort_array(F.collect_set(label)).alias("_labels"))
    )


def order_ingredient_lists(
    lines: DataFrame, pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Per order and product, recipe toppings sorted after prefixing '2x' to those a line added."""
    # Dealt in ranges of orders before the texts are made, rows need no further shuffle to be grouped and sorted.
    dealt = lines.select("order_id", "pizza_id", "extras").distinct().repartitionByRange("order_id")
    labelled = look_up(dealt, _recipe_labels(lines, pizza_recipes, pizza_toppings), ["pizza_id", "extras"])
    per_product = labelled.groupBy("order_id", "pizza_id").agg(F.collect_list("_labels").alias("_labels"))
    merged = F.sort_array(F.array_distinct(F.flatten("_labels")))
    text = F.array_join(F.when(F.size("_labels") == 1, F.col("_labels")[0]).otherwise(merged), ", ")
    return (
        per_product.join(broadcast_if_small(pizza_names), "pizza_id")
        .select("order_id", F.concat(F.coalesce("pizza_name", F.lit("")), F.lit(": "), text).alias("order_description"))
        .orderBy("order_id")
    )


def ingredient_tally(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Recipes listing each topping plus its occurrences as an extra, highest first."""
    in_recipes = (
        recipe_ids(pizza_recipes).select(F.explode("_rids").alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    as_extra = (
        _by_list(lines, "extras").select(F.explode(id_list("extras")).alias("topping_id"), "_n")
        .groupBy("topping_id")
        .agg(F.sum("_n").alias("_x"))
    )
    total = F.coalesce("_r", F.lit(0)) + F.coalesce("_x", F.lit(0))
    return (
        in_recipes.join(as_extra, "topping_id", "full")
        .join(broadcast_if_small(pizza_toppings), "topping_id")
        .select("topping_name", total.cast("bigint").alias("total_count"))
        .where(F.col("total_count") > 0)
        .orderBy(F.desc("total_count"))
    )


def line_labels(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One label per line: 'Name - Exclude a, b - Extra c', names in list order.

    A map-only job: the product name comes from a broadcast join and the topping
    names from the dictionary, so lines are never shuffled by key.
    """
    named = (
        spread(lines).join(broadcast_if_small(pizza_names), "pizza_id")
        .withColumn("_exc", id_list("exclusions"))
        .withColumn("_ext", id_list("extras"))
    )
    named = attach_names(named, pizza_toppings, F.concat("_exc", "_ext"))
    for column in ("_exc", "_ext"):
        named = named.withColumn(column, names_of(F.col(column), F.col("_names")))
    exc, ext = F.col("_exc"), F.col("_ext")
    description = F.concat(
        F.col("pizza_name"),
        F.when(F.size(exc) > 0, F.concat(F.lit(" - Exclude "), F.array_join(exc, ", "))).otherwise(F.lit("")),
        F.when(F.size(ext) > 0, F.concat(F.lit(" - Extra "), F.array_join(ext, ", "))).otherwise(F.lit("")),
    )
    return named.select("order_id", "pizza_id", description.alias("order_description"))


def line_ingredient_lists(
    lines: DataFrame, pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """One list per line: recipe minus exclusions plus extras, by name, 'Nx' above one.

    The text is made once per distinct product and change lists.
    """
    named = (
        lines.select(*_LINE_KEYS).distinct().join(broadcast_if_small(pizza_names), "pizza_id")
        .join(broadcast_if_small(recipe_ids(pizza_recipes), bound_by=pizza_recipes), "pizza_id", "left")
        .withColumn("_units", line_units(F.col("_rids"), F.col("exclusions"), F.col("extras")))
    )
    named = attach_names(named, pizza_toppings, F.col("_units"))
    items = F.transform(
        F.array_distinct("_units"),
        lambda i: F.struct(
            F.try_element_at(F.col("_names"), i).alias("name"),
            F.size(F.filter("_units", lambda u: u == i)).alias("qty"),
        ),
    )
    ordered = F.array_sort(F.filter(items, lambda s: s["name"].isNotNull()))
    text = F.array_join(
        F.transform(
            ordered,
            lambda s: F.when(s["qty"] > 1, F.concat(s["qty"].cast("string"), F.lit("x"), s["name"])).otherwise(s["name"]),
        ),
        ", ",
    )
    lists = named.select(*_LINE_KEYS, F.concat("pizza_name", F.lit(": "), text).alias("order_description"))
    return look_up(spread(lines), lists, _LINE_KEYS).select("order_id", "pizza_id", "order_description")


def _delivered_lines(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Lines whose order has a record with distance above zero, each line once."""
    if DELIVERIES in lines.columns:
        return lines.where(F.col(DELIVERIES) > 0)
    return lines.join(trips.where(F.col("distance") > 0).select("order_id"), "order_id", "left_semi")


def _units_used(lines: DataFrame, pizza_recipes: DataFrame, keys: list[str]) -> DataFrame:
    """Units per topping id and ``keys``, from lines collapsed to distinct change combinations."""
    combos = lines.groupBy(*keys, *_LINE_KEYS).agg(count_lines(lines).alias("_n"))
    with_recipe = combos.join(broadcast_if_small(recipe_ids(pizza_recipes), bound_by=pizza_recipes), "pizza_id", "left")
    exploded = with_recipe.select(
        *keys, F.explode(line_units(F.col("_rids"), F.col("exclusions"), F.col("extras"))).alias("topping_id"), "_n"
    )
    return exploded.groupBy(*keys, "topping_id").agg(F.sum("_n").cast("bigint").alias("_units"))


def ingredient_usage(
    lines: DataFrame, trips: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Units of each topping used on delivered lines, highest first."""
    used = _units_used(_delivered_lines(lines, trips), pizza_recipes, [])
    return (
        used.join(broadcast_if_small(pizza_toppings), "topping_id")
        .select("topping_name", F.col("_units").alias("total_count"))
        .orderBy(F.desc("total_count"))
    )


def ingredient_demand_by_day(
    lines: DataFrame, trips: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Units of each topping used on delivered lines per order day."""
    dated = _delivered_lines(lines, trips).withColumn("order_day", F.to_date("order_time"))
    used = _units_used(dated, pizza_recipes, ["order_day"])
    return used.join(broadcast_if_small(pizza_toppings), "topping_id").select(
        "order_day", "topping_id", "topping_name", F.col("_units").alias("units")
    )


# Jobs over the raw tables under a root folder.


def standard_ingredients_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return standard_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def extra_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return extra_counts(clean_order_lines(t.customer_orders), t.pizza_toppings)


def exclusion_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return exclusion_counts(clean_order_lines(t.customer_orders), t.pizza_toppings)


def top_extras_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return top_extras(clean_order_lines(t.customer_orders), t.pizza_toppings)


def top_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return top_exclusions(clean_order_lines(t.customer_orders), t.pizza_toppings)


def order_change_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_change_labels(clean_order_lines(t.customer_orders), t.pizza_names, t.pizza_toppings)


def order_ingredient_lists_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_ingredient_lists(clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def ingredient_tally_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ingredient_tally(clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_toppings)


def line_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return line_labels(clean_order_lines(t.customer_orders), t.pizza_names, t.pizza_toppings)


def line_ingredient_lists_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return line_ingredient_lists(clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def ingredient_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ingredient_usage(
        clean_order_lines(t.customer_orders), clean_trips(t.runner_orders), t.pizza_recipes, t.pizza_toppings
    )


def ingredient_demand_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ingredient_demand_by_day(
        clean_order_lines(t.customer_orders), clean_trips(t.runner_orders), t.pizza_recipes, t.pizza_toppings
    )


# Specification SQL (DuckDB dialect) stating what each query returns.


def _ids(col: str) -> str:
    return ID_LIST_SQL.format(col=col)


STANDARD_INGREDIENTS_SQL = f"""
WITH listed AS (SELECT pizza_id, unnest(list_distinct({_ids('toppings')})) AS topping_id FROM pizza_recipes)
SELECT DISTINCT l.pizza_id, n.pizza_name, l.topping_id, t.topping_name
FROM listed l JOIN pizza_names n ON l.pizza_id = n.pizza_id JOIN pizza_toppings t ON l.topping_id = t.topping_id"""


def _occurrence_sql(column: str, out: str) -> str:
    return f"""WITH {LINES_CTE},
occ AS (SELECT unnest({_ids(column)}) AS topping_id FROM lines)
SELECT t.topping_name, count(*) AS {out} FROM occ JOIN pizza_toppings t ON occ.topping_id = t.topping_id
GROUP BY t.topping_name"""


EXTRA_COUNTS_SQL = _occurrence_sql("extras", "added_extra")
EXCLUSION_COUNTS_SQL = _occurrence_sql("exclusions", "exclusions_added")
TOP_EXTRAS_SQL = f"SELECT * FROM ({EXTRA_COUNTS_SQL}) QUALIFY added_extra = max(added_extra) OVER ()"
TOP_EXCLUSIONS_SQL = f"SELECT * FROM ({EXCLUSION_COUNTS_SQL}) QUALIFY exclusions_added = max(exclusions_added) OVER ()"


def _pooled_sql(column: str) -> str:
    return f"""pooled_{column} AS (
  SELECT x.order_id, string_agg(t.topping_name, ',' ORDER BY t.topping_name) AS txt
  FROM (SELECT order_id, unnest({_ids(column)}) AS topping_id FROM lines) x
  JOIN pizza_toppings t ON x.topping_id = t.topping_id GROUP BY x.order_id)"""


ORDER_CHANGE_LABELS_SQL = f"""WITH {LINES_CTE}, {_pooled_sql('exclusions')}, {_pooled_sql('extras')}
SELECT DISTINCT l.customer_id, l.order_id, n.pizza_name,
       coalesce(' -Exclude ' || e.txt, '') || coalesce(' -Extra ' || x.txt, '') AS order_description
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN pooled_exclusions e ON l.order_id = e.order_id LEFT JOIN pooled_extras x ON l.order_id = x.order_id"""

ORDER_INGREDIENT_LISTS_SQL = f"""WITH {LINES_CTE},
d AS (SELECT DISTINCT order_id, pizza_id, extras FROM lines),
rec AS (SELECT pizza_id, unnest(list_distinct({_ids('toppings')})) AS topping_id FROM pizza_recipes),
lab AS (SELECT DISTINCT d.order_id, d.pizza_id,
               CASE WHEN list_contains({_ids('d.extras')}, t.topping_id) THEN '2x' || t.topping_name
                    ELSE t.topping_name END AS label
        FROM d JOIN rec ON d.pizza_id = rec.pizza_id JOIN pizza_toppings t ON rec.topping_id = t.topping_id),
agg AS (SELECT order_id, pizza_id, string_agg(label, ', ' ORDER BY label) AS txt FROM lab GROUP BY 1, 2)
SELECT a.order_id, coalesce(n.pizza_name, '') || ': ' || a.txt AS order_description
FROM agg a JOIN pizza_names n ON a.pizza_id = n.pizza_id ORDER BY a.order_id"""

INGREDIENT_TALLY_SQL = f"""WITH {LINES_CTE},
r AS (SELECT topping_id, count(*) AS rc FROM
        (SELECT unnest(list_distinct({_ids('toppings')})) AS topping_id FROM pizza_recipes) GROUP BY 1),
x AS (SELECT topping_id, count(*) AS xc FROM (SELECT unnest({_ids('extras')}) AS topping_id FROM lines) GROUP BY 1),
j AS (SELECT coalesce(r.topping_id, x.topping_id) AS topping_id, coalesce(rc, 0) + coalesce(xc, 0) AS total_count
      FROM r FULL OUTER JOIN x ON r.topping_id = x.topping_id)
SELECT t.topping_name, CAST(j.total_count AS BIGINT) AS total_count
FROM j JOIN pizza_toppings t ON j.topping_id = t.topping_id WHERE j.total_count > 0 ORDER BY total_count DESC"""


def _positional_names(column: str) -> str:
    return f"""names_{column} AS (
  SELECT x.line_no, string_agg(t.topping_name, ', ' ORDER BY x.pos) AS txt
  FROM (SELECT line_no, unnest(ids_{column}) AS topping_id, generate_subscripts(ids_{column}, 1) AS pos FROM l) x
  JOIN pizza_toppings t ON x.topping_id = t.topping_id GROUP BY x.line_no)"""


LINE_LABELS_SQL = f"""WITH {LINES_CTE},
l AS (SELECT row_number() OVER () AS line_no, c.order_id, c.pizza_id, n.pizza_name,
             {_ids('c.exclusions')} AS ids_exclusions, {_ids('c.extras')} AS ids_extras
      FROM lines c JOIN pizza_names n ON c.pizza_id = n.pizza_id),
{_positional_names('exclusions')}, {_positional_names('extras')}
SELECT l.order_id, l.pizza_id,
       l.pizza_name || coalesce(' - Exclude ' || e.txt, '') || coalesce(' - Extra ' || x.txt, '') AS order_description
FROM l LEFT JOIN names_exclusions e ON l.line_no = e.line_no LEFT JOIN names_extras x ON l.line_no = x.line_no"""

_UNITS_SQL = (
    f"list_concat(list_filter(list_distinct(coalesce({_ids('r.toppings')}, [])), "
    f"lambda x: NOT list_contains({_ids('c.exclusions')}, x)), {_ids('c.extras')})"
)

LINE_INGREDIENT_LISTS_SQL = f"""WITH {LINES_CTE},
l AS (SELECT row_number() OVER () AS line_no, c.order_id, c.pizza_id, n.pizza_name, {_UNITS_SQL} AS units
      FROM lines c JOIN pizza_names n ON c.pizza_id = n.pizza_id LEFT JOIN pizza_recipes r ON c.pizza_id = r.pizza_id),
u AS (SELECT line_no, unnest(units) AS topping_id FROM l),
q AS (SELECT u.line_no, t.topping_name, count(*) AS qty FROM u JOIN pizza_toppings t ON u.topping_id = t.topping_id
      GROUP BY u.line_no, t.topping_id, t.topping_name),
txt AS (SELECT line_no, string_agg(CASE WHEN qty > 1 THEN qty || 'x' || topping_name ELSE topping_name END, ', '
                                   ORDER BY topping_name, qty) AS txt
        FROM q GROUP BY line_no)
SELECT l.order_id, l.pizza_id, l.pizza_name || ': ' || coalesce(txt.txt, '') AS order_description
FROM l LEFT JOIN txt ON l.line_no = txt.line_no"""

_DELIVERED_UNITS = f"""WITH {LINES_CTE}, {TRIPS_CTE},
l AS (SELECT CAST(c.order_time AS DATE) AS order_day, {_UNITS_SQL} AS units
      FROM lines c LEFT JOIN pizza_recipes r ON c.pizza_id = r.pizza_id
      WHERE c.order_id IN (SELECT order_id FROM trips WHERE distance > 0)),
u AS (SELECT order_day, unnest(units) AS topping_id FROM l)"""

INGREDIENT_USAGE_SQL = f"""{_DELIVERED_UNITS}
SELECT t.topping_name, count(*) AS total_count FROM u JOIN pizza_toppings t ON u.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name ORDER BY total_count DESC"""

INGREDIENT_DEMAND_BY_DAY_SQL = f"""{_DELIVERED_UNITS}
SELECT u.order_day, t.topping_id, t.topping_name, count(*) AS units
FROM u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2, 3"""
