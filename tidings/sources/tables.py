"""A folder of Parquet tables, one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidings.sources.schemas import ENVELOPE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Batch read of one table of the folder; ``spread`` see :func:`spread_input`."""
    df = spark.read.parquet(table_path(root, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer tasks than the session has cores.

    A table stored as a few large row groups is read by a few tasks, and the text work that follows
    (JSON parsing, regular expressions) would run on those alone. Then the rows are dealt round-robin
    over ``min_tasks`` partitions (default: the default parallelism). A scan of many files already
    has enough tasks and is left alone, so on a large input this adds no shuffle.
    """
    target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType = ENVELOPE,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, file by file as files land in it.

    A table kept as a folder is watched as a folder; a table kept as a single file is watched
    through its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, schema: StructType = ENVELOPE,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file that lands in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
