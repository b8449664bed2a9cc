"""Plan shape: no Python UDFs or Cartesian products, pruned scans, no shuffle of lines for labels."""

import importlib

import pytest

from kitchenledger.operators.sizing import BROADCAST_MAX_ROWS_CONF
from kitchenledger.plans import ingredients, loyalty
from kitchenledger.plans.cleaning import clean_order_lines
from kitchenledger.sources.tables import RawTables
from tests.compare import data_dir, normalised

BATCH_MODULES = ["loyalty", "orders", "couriers", "ingredients", "quality", "approx"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    for m in BATCH_MODULES:
        module = importlib.import_module(f"kitchenledger.plans.{m}")
        for attr in sorted(dir(module)):
            if attr.endswith("_job"):
                yield pytest.param(module, attr, id=attr[:-4])


@pytest.mark.parametrize("module,attr", list(_batch_jobs()))
def test_no_python_or_cartesian(spark, module, attr):
    plan = _plan(getattr(module, attr)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(loyalty.customer_spend_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in plan or (
        "struct<customer_id:string,product_id:bigint>" in plan
    )


def test_line_labels_do_not_shuffle_lines_by_key(spark):
    df = ingredients.line_labels_job(spark, data_dir("sf0.001"))
    assert "hashpartitioning" not in _plan(df)


def test_ingredient_lists_are_made_before_lines_are_joined(spark):
    plan = _plan(ingredients.line_ingredient_lists_job(spark, data_dir("sf0.001")))
    assert "lambda" in plan and "lambda" not in plan[: plan.index("BroadcastHashJoin")]


def test_order_ingredient_lists_are_sorted_without_a_second_shuffle(spark):
    plan = _plan(ingredients.order_ingredient_lists_job(spark, data_dir("sf0.001")))
    assert plan.count("rangepartitioning") == 1 and plan.index("ObjectHashAggregate") < plan.index("rangepartitioning")


@pytest.mark.parametrize("name", ["line_labels", "line_ingredient_lists", "order_change_labels", "standard_ingredients"])
def test_join_fallback_gives_same_rows(spark, name):
    root = data_dir("odd")
    job = getattr(ingredients, name + "_job")
    expected = normalised([tuple(r) for r in job(spark, root).collect()])
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "1")
    try:
        got = normalised([tuple(r) for r in job(spark, root).collect()])
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
    assert got == expected


def test_fallback_is_a_shuffle_join(spark):
    t = RawTables(spark, data_dir("sf0.001"))
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = ingredients.line_labels(clean_order_lines(t.customer_orders), t.pizza_names, t.pizza_toppings)
        plan = _plan(df)
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "name", ["delivered_per_product", "changed_vs_unchanged", "largest_delivered_order", "customer_cancellation_share"]
)
def test_lines_are_reduced_before_their_first_shuffle(spark, name):
    from kitchenledger.plans import orders

    plan = _plan(getattr(orders, name + "_job")(spark, data_dir("sf0.001")))
    lines = [line for line in plan.split("\n")]
    scan = next(i for i, line in enumerate(lines) if "customer_orders.parquet" in line)
    above = [line for line in lines[:scan] if "Exchange" in line or "HashAggregate" in line]
    # The operator directly above the scan's projection chain is a (partial) aggregate, not a shuffle.
    assert above and "HashAggregate" in above[-1]


@pytest.mark.parametrize(
    "module_name,name",
    [("ingredients", "line_labels"), ("ingredients", "line_ingredient_lists"), ("quality", "validate_delivery_inputs")],
)
def test_dictionary_fallback_gives_same_rows(spark, module_name, name):
    from kitchenledger.operators.sizing import DICTIONARY_MAX_ROWS_CONF

    job = getattr(importlib.import_module(f"kitchenledger.plans.{module_name}"), name + "_job")
    root = data_dir("odd")
    expected = normalised([tuple(r) for r in job(spark, root).collect()])
    spark.conf.set(DICTIONARY_MAX_ROWS_CONF, "1")
    try:
        got = normalised([tuple(r) for r in job(spark, root).collect()])
    finally:
        spark.conf.unset(DICTIONARY_MAX_ROWS_CONF)
    assert got == expected


def test_promotion_cutoff_reaches_the_scan(spark):
    plan = _plan(loyalty.promotion_points_job(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.split("\n") if "diner_purchases.parquet" in line)
    assert "LessThanOrEqual(order_date,2021-01-31)" in scan
