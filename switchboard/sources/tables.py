"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("topic_partition", "msg_offset", "msg_key", "msg_ts", "line")
LINES_SCHEMA = "topic_partition int, msg_offset bigint, msg_key string, msg_ts timestamp, line string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder; a missing or unreadable table fails the job."""
    return spark.read.parquet(table_path(folder, name))


def spread_to_cores(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy narrow stage at least one task per core.

    A scan of few large row groups yields fewer tasks than cores; then the
    rows are dealt round-robin across the cluster's default parallelism.  A
    scan with enough splits (any large table) is returned unchanged, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw switch messages: ``topic_partition, msg_offset, msg_key, msg_ts, line``."""
    return spread_to_cores(read_table(spark, folder, "cdr_lines").select(*LINE_COLUMNS))
