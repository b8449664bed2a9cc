"""Loading the raw tables into a dataset root, unchanged, as one commit.

The scans use the declared schemas, so a file whose columns cannot be read with
those types fails the job; nothing is cleaned, trimmed or deduplicated, because
identical rows are separate items. A rerun commits a new run that replaces all
tables of the dataset together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.schemas import DELIVERY_TABLES, DINER_TABLES
from kitchenledger.session import dataset_path
from kitchenledger.sources.sinks import publish_tables, published_counts
from kitchenledger.sources.tables import read_table


def load_tables(spark: SparkSession, source_root: str, dataset_root: str, names: list[str]) -> DataFrame:
    """Copy the named raw tables under ``dataset_root``; rows read per table."""
    tables = {name: read_table(spark, source_root, name) for name in names}
    run_id = publish_tables(spark, dataset_root, tables)
    return published_counts(spark, dataset_root, run_id, names)


def load_diner_tables(spark: SparkSession, source_root: str, dataset_root: str) -> DataFrame:
    """The loyalty dataset: menu, diner_purchases and members."""
    return load_tables(spark, source_root, dataset_root, list(DINER_TABLES))


def load_delivery_tables(spark: SparkSession, source_root: str, dataset_root: str) -> DataFrame:
    """The delivery dataset: runners, order lines, dispatch records and the product tables."""
    return load_tables(spark, source_root, dataset_root, list(DELIVERY_TABLES))


def load_diner_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_diner_tables(spark, root, dataset_path(spark, "diner-dataset", root))


def load_delivery_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_delivery_tables(spark, root, dataset_path(spark, "delivery-dataset", root))


def _count_sql(names: list[str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)


LOAD_DINER_TABLES_SQL = _count_sql(list(DINER_TABLES))
LOAD_DELIVERY_TABLES_SQL = _count_sql(list(DELIVERY_TABLES))
