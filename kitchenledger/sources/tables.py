"""Typed scans of the raw tables.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of part
files). Reads always use the declared schema, so nothing is inferred, column
pruning and filter pushdown reach the Parquet scan, and a file whose columns
cannot be read with the declared types fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Inputs of more splits than this (8 GB at Spark's default split size) are never shuffled to spread them.
SPREAD_MAX_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of a small input over all cores when it has fewer splits than cores.

    A table stored as one small file is read by one task, which would then do all
    the per-row work of a map-only job alone. An input of many splits is returned
    unchanged however many cores there are, so at scale this adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(cores) if splits < min(cores, SPREAD_MAX_SPLITS) else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


@dataclass
class RawTables:
    """Lazily scanned raw tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
