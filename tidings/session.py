"""Session construction and the shared state folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidings",
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect: UTC time and adaptive execution.

    ``master=None`` leaves the master to ``spark-submit`` (a cluster run).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store). Only a local-mode session
    without the setting gets a fresh private folder, so a cluster never writes state to a node's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="tidings-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/tidings/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def exchanges_removed(spark: SparkSession) -> Iterator[None]:
    """Remove what a query in this block has shuffled to disk as soon as the query ends.

    Spark otherwise keeps those files until the driver happens to collect its garbage, so the steps of an
    iterative job would pile up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StepStore:
    """Written tables for the steps of an iterative job, alternating between two slots.

    Each ``save`` writes a DataFrame under the state root and returns a fresh scan of it, which cuts
    the plan and lineage of the step; the slot written two steps earlier is overwritten and shuffle files
    go with the step that made them, so storage stays at two steps' worth.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = new_state_dir(spark, job)
        self.steps: dict[str, int] = {}

    def save(self, df, name: str = "step"):
        step = self.steps.get(name, 0)
        self.steps[name] = step + 1
        path = f"{self.base}/{name}-{step % 2}"
        with exchanges_removed(df.sparkSession):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
