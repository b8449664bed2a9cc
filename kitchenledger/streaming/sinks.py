"""Streaming sources and exactly-once sinks.

Appended rows go to Spark's file sink, whose commit log makes every micro-batch
visible exactly once across restarts. Running aggregates run in update mode and
write each micro-batch's changed rows through ``foreachBatch``: every attempt at a
batch writes a new folder and then a commit record naming it, and readers use
committed attempts only. A batch replayed after a failure computes the same rows
from the same offsets and state, so any committed attempt of it is correct and
nothing written earlier is ever deleted. The current value of a key is its row
from the highest batch id. From time to time the current values of all keys are written out
whole, so readers need only those and the batches after them. The checkpoint keeps source offsets and aggregation
state, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kitchenledger.session import DEFAULT_CONF

#: After each so many micro-batches the current values are written out whole.
SNAPSHOT_BATCHES = 50

#: A record with a ``snapshot`` names the folder that holds the values up to its batch.
_COMMIT_SCHEMA = "batch_id bigint, attempt string, snapshot string"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``path``.

    ``path`` may be a landing folder or a single table file; the last character is
    written as a one-letter glob class so that a single file is accepted too (a
    plain file path is rejected as a partition base path).
    """
    # State such as the records seen outgrows memory, so it is kept on disk in any session.
    spark.conf.set(STATE_STORE_CONF, DEFAULT_CONF[STATE_STORE_CONF])
    pattern = path.rstrip("/")
    pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_to_files(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` with exactly-once commits."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def upsert_changes(
    df: DataFrame, keys: Sequence[str], path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Write the rows each micro-batch updates under ``path``, one committed attempt per batch."""
    root, every = path.rstrip("/"), SNAPSHOT_BATCHES
    values = [c for c in df.columns if c not in keys]

    def commit(spark: SparkSession, batch_id: int, attempt: str, snapshot: str | None = None) -> None:
        record = spark.createDataFrame([(batch_id, attempt, snapshot)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{batch_id}-{attempt}{'-snapshot' if snapshot else ''}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, "a" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
        commit(spark, batch_id, attempt)
        if (batch_id + 1) % every == 0:
            snapshot = f"{root}/_snapshots/{batch_id}-{attempt}"
            latest_values(spark, root, keys, values).write.mode("errorifexists").parquet(snapshot)
            commit(spark, batch_id, attempt, snapshot)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def latest_values(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current row per key of a change folder written by :func:`upsert_changes`."""
    root = path.rstrip("/")
    commits = spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/_commits")
    snapshot = commits.where("snapshot IS NOT NULL").orderBy(F.desc("batch_id")).first()
    committed = commits.where("snapshot IS NULL").groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    changes = spark.read.parquet(root).join(committed, ["batch_id", "attempt"], "left_semi").select("batch_id", *keys, *values)
    if snapshot:
        held = spark.read.parquet(snapshot["snapshot"]).withColumn("batch_id", F.lit(snapshot["batch_id"]))
        changes = changes.where(F.col("batch_id") > snapshot["batch_id"]).unionByName(held)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
