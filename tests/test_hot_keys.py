"""Answers stay exact when one order and one customer hold a third of all rows.

The test builds a skewed copy of the odd-rows tables: lines placed in the first
third of the period are moved into one delivered order of one customer (a catering
account), and purchases of the first third of the period into one member's
account. The rows are made up from the test tables for this purpose.
"""

import importlib
import os

import pytest
from pyspark.sql import functions as F

from kitchenledger.schemas import RAW_TABLES
from kitchenledger.sources.tables import read_table
from tests.compare import assert_same_rows, data_dir

QUERIES = [
    ("loyalty", "customer_spend"),
    ("loyalty", "first_items"),
    ("loyalty", "first_items_as_member"),
    ("loyalty", "last_items_before_joining"),
    ("loyalty", "spend_before_joining"),
    ("loyalty", "promotion_points"),
    ("loyalty", "customer_loyalty_summary"),
    ("loyalty", "spend_before_after_joining"),
    ("loyalty", "monthly_points_statement"),
    ("orders", "delivered_per_product"),
    ("orders", "changed_vs_unchanged"),
    ("orders", "largest_delivered_order"),
    ("orders", "customer_cancellation_share"),
    ("orders", "product_pair_counts"),
    ("orders", "customer_order_cadence"),
    ("couriers", "courier_daily_workload"),
    ("couriers", "pickup_wait"),
    ("couriers", "prep_time_by_order_size"),
    ("couriers", "customer_distance"),
    ("couriers", "daily_delivery_kpis"),
    ("ingredients", "order_change_labels"),
    ("ingredients", "order_ingredient_lists"),
    ("ingredients", "ingredient_usage"),
    ("quality", "validate_delivery_inputs"),
]


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    src = data_dir("odd")
    root = str(tmp_path_factory.mktemp("hot"))
    tables = {name: read_table(spark, src, name) for name in RAW_TABLES}
    lines = tables["customer_orders"]
    cut = lines.agg(F.percentile_approx(F.unix_timestamp(F.col("order_time").cast("timestamp")), 0.34)).first()[0]
    delivered = (
        tables["runner_orders"]
        .where(F.col("distance").rlike("^[1-9]"))
        .select("order_id")
        .join(lines.select("order_id"), "order_id", "left_semi")
        .agg(F.min("order_id"))
        .first()[0]
    )
    early = F.unix_timestamp(F.col("order_time").cast("timestamp")) < F.lit(cut)
    account = lines.where(F.col("order_id") == delivered).agg(F.min("customer_id")).first()[0]
    tables["customer_orders"] = lines.withColumn(
        "order_id", F.when(early, F.lit(delivered)).otherwise(F.col("order_id"))
    ).withColumn("customer_id", F.when(early, F.lit(account)).otherwise(F.col("customer_id")))
    purchases = tables["diner_purchases"]
    first_day = purchases.agg(F.percentile_approx(F.datediff("order_date", F.lit("2000-01-01")), 0.34)).first()[0]
    member = tables["members"].where(F.col("join_date").isNotNull()).agg(F.min("customer_id")).first()[0]
    hot_customer = F.datediff("order_date", F.lit("2000-01-01")) < F.lit(first_day)
    tables["diner_purchases"] = purchases.withColumn(
        "customer_id", F.when(hot_customer, F.lit(member)).otherwise(F.col("customer_id"))
    )
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_one_order_and_one_member_are_hot(spark, skewed_root):
    lines = read_table(spark, skewed_root, "customer_orders")
    top = lines.groupBy("order_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= lines.count() * 0.9
    purchases = read_table(spark, skewed_root, "diner_purchases")
    top = purchases.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= purchases.count() * 0.9


@pytest.mark.parametrize("module_name,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_exact_under_hot_keys(spark, skewed_root, module_name, name):
    module = importlib.import_module(f"kitchenledger.plans.{module_name}")
    df = getattr(module, name + "_job")(spark, skewed_root)
    assert_same_rows(df, skewed_root, getattr(module, name.upper() + "_SQL"))
