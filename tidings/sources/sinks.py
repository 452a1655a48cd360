"""Writers: CSV exports, bulk-load files for a search index, topic folders and per-batch tables.

Every writer is idempotent for a rerun of the same input: exports overwrite their folder, index
documents carry a stable ``_id``, topic publishing skips keys already published and per-batch tables
overwrite the partition of their batch id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep empty strings, nulls, quotes, back-slashes, padding and newlines intact.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing the folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def bulk_index_lines(df: DataFrame, index_col: str, id_col: Column, doc_cols: list[str]) -> DataFrame:
    """Bulk-load records: an action line with ``_index`` and ``_id``, then the document with explicit nulls."""
    action = F.to_json(F.struct(F.struct(F.col(index_col).alias("_index"), id_col.cast("string").alias("_id"))
                                .alias("index")))
    doc = F.to_json(F.struct(*doc_cols), {"ignoreNullFields": "false"})
    return df.select(index_col, F.concat_ws("\n", action, doc).alias("value"))


def write_bulk_index(df: DataFrame, path: str, index_col: str, id_col: Column, doc_cols: list[str]) -> None:
    """Bulk-load files partitioned by index name. Re-loading them upserts by ``_id``, adding nothing."""
    (bulk_index_lines(df, index_col, id_col, doc_cols)
     .write.mode("overwrite").partitionBy(index_col).text(path))


def write_bulk_deletes(df: DataFrame, path: str, index_col: str, id_col: Column) -> None:
    """Bulk-load files that delete documents, partitioned by index name. Loading them again changes nothing."""
    action = F.to_json(F.struct(F.struct(F.col(index_col).alias("_index"), id_col.cast("string").alias("_id"))
                                .alias("delete")))
    df.select(index_col, action.alias("value")).write.mode("overwrite").partitionBy(index_col).text(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                          within: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` (inside partitions by ``within``), replacing only those."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(within or []), "batch_id").format(fmt).save(path))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def held_keys(published: DataFrame, buckets: list[int], key_cols: list[str]) -> DataFrame:
    """The keys in some buckets of a topic folder; the files of other buckets are not opened."""
    return published.where(F.col("bucket").isin(buckets)).select(*key_cols)


def publish_once(df: DataFrame, path: str, key_cols: list[str], buckets: int = 256) -> int:
    """Append messages to a topic folder, skipping keys it already holds; returns rows appended.

    The folder keeps the key columns next to ``topic`` and ``value``, so a rerun over the same input publishes
    nothing new. Messages lie in ``buckets`` by a hash of their key, and a run reads the keys of its own buckets
    only: publishing a few posts does not read all that the topic ever held. A folder keeps its first number
    of buckets.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    keyed = df.dropDuplicates(key_cols).withColumn("bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int"))
    fresh = keyed.persist()
    if existing is not None:
        touched = [row["bucket"] for row in fresh.select("bucket").distinct().collect()]  # at most ``buckets``
        fresh = fresh.join(held_keys(existing, touched, key_cols), key_cols, "left_anti")
    n = fresh.count()
    if n:
        fresh.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(path)
    elif existing is None:  # a topic without messages still has its folder and columns
        fresh.drop("bucket").write.mode("append").parquet(f"{path}/bucket=0")
    keyed.unpersist()
    return n


def write_kafka(df: DataFrame, bootstrap_servers: str, key: Column | None = None) -> None:
    """Publish ``topic`` and ``value`` columns to Kafka (needs the Spark Kafka connector on the classpath)."""
    cols = [F.col("topic"), F.col("value")] + ([key.alias("key")] if key is not None else [])
    (df.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.enable.idempotence", "true")
     .save())


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Subscribe to topics (comma-separated) with the Kafka source; ``starting='earliest'`` replays."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting)
            .load())


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a deterministic head for a look at a table."""
    return df.orderBy(key).limit(n)


def console_preview(stream: DataFrame, checkpoint: str, mode: str = "update", rows: int = 20):
    """Print each micro-batch's result to the console (drains the input and stops)."""
    from tidings.streaming.runner import run

    return run(stream.writeStream.outputMode(mode).format("console").option("numRows", str(rows))
               .option("truncate", "false"), checkpoint)
