"""Publishing result tables so that a rerun replaces them all at once.

A dataset root holds numbered runs. Each run writes its tables under
``{root}/_runs/{run_id}/{table}`` and only then records a commit at
``{root}/_commits/{run_id}``; the commit is itself a tiny Spark write, which is
visible only once complete. Readers take the newest committed run, so a job stopped
half way leaves nothing visible and a rerun replaces every table together, never
doubling one. Superseded runs stay on disk, since a query may still be reading them,
until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column that numbers the rows of a sorted answer on disk; reading sorts by it and drops it.
ROW_ORDER = "_row_order"

_COMMIT_SCHEMA = "run_id string, tables array<string>, committed_at timestamp"


def _run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/_runs/{run_id}"


def new_run_id() -> str:
    """Run ids sort by start time, so the newest commit has the largest id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    ordered: Iterable[str] = (),
    run_id: str | None = None,
    parallel_writes: int = 4,
) -> str:
    """Write every table of one run, then commit the run; returns its id.

    Tables named in ``ordered`` are sorted answers: each task writes one range of the
    order, and the rows are numbered so that reading them back restores it. Up to ``parallel_writes`` tables
    are written at once as concurrent Spark jobs, so small answers share the cluster
    instead of queueing behind each other.
    """
    run_id = run_id or new_run_id()
    ordered = set(ordered)

    def write(name: str) -> None:
        df = tables[name]
        out = df.withColumn(ROW_ORDER, F.monotonically_increasing_id()) if name in ordered else df
        out.write.mode("errorifexists").parquet(f"{_run_dir(root, run_id)}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    commit = spark.createDataFrame(
        [(run_id, list(tables))], "run_id string, tables array<string>"
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/{run_id}")
    return run_id


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed run under ``root``, or ``None``."""
    try:
        commits = (
            spark.read.schema(_COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(f"{root.rstrip('/')}/_commits")
        )
        row = commits.agg(F.max("run_id")).first()
    except Exception as exc:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """One table of a committed run (the newest by default), sorted if it was published so."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    table = spark.read.parquet(f"{_run_dir(root, run_id)}/{name}")
    return table.orderBy(ROW_ORDER).drop(ROW_ORDER) if ROW_ORDER in table.columns else table


def published_counts(
    spark: SparkSession, root: str, run_id: str, names: Iterable[str], label: str = "table_name"
) -> DataFrame:
    """Rows per table of a committed run, counted from what was written."""
    frames = [
        read_published(spark, root, name, run_id).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias(label), "row_count")
        for name in names
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
