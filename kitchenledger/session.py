"""Spark session defaults and the shared folder that jobs write through."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

#: Settings the analytics are tuned for: adaptive execution re-plans joins and
#: partition counts at run time and splits skewed shuffle partitions; streaming state
#: (de-duplication keys, running totals) lives in RocksDB on local disk rather than on
#: the JVM heap, so it can grow past executor memory; checkpoint files written by an
#: application are removed by Spark once nothing references them.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "kitchenledger",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB); adaptive
    execution coalesces small partitions afterwards.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh temporary
    folder is made and registered; on a cluster the setting is required, since
    a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kitchenledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Session setting naming the shared folder under which jobs keep their tables.
DATASET_ROOT_CONF = "kitchenledger.dataset.root"


def dataset_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job keeps the tables it makes from the raw tables under ``source``.

    It is the same in every run, so a rerun replaces what the run before it wrote and a
    stream resumes. Without the setting ``kitchenledger.dataset.root`` it lies under the
    shared checkpoint folder.
    """
    base = spark.conf.get(DATASET_ROOT_CONF, None) or f"{checkpoint_root(spark)}/kitchenledger/datasets"
    return f"{base.rstrip('/')}/{name}/{zlib.crc32(source.rstrip('/').encode()):08x}"


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return "/".join([checkpoint_root(spark), "kitchenledger", *parts, uuid.uuid4().hex])

