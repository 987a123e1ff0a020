"""The switch-record topic as a streaming source.

Production reads Kafka from the earliest offset with a cap on messages per
micro-batch.  A folder of Parquet files with the decoded message columns can
stand in for the topic (tests, replays), behind the same column contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import dataset_dir
from switchboard.sources.tables import LINES_SCHEMA


def kafka_options(servers: str, topic: str, group: str | None = None,
                  max_offsets_per_trigger: int | None = 1_000_000,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Reader options: subscribe from the earliest offset; fail on lost data.

    ``min_partitions`` splits large offset ranges so a micro-batch has at
    least that many tasks even when the topic has few partitions.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group:
        opts["kafka.group.id"] = group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def decode_messages(raw: DataFrame) -> DataFrame:
    """Kafka records to ``topic_partition, msg_offset, msg_key, msg_ts, line`` (UTF-8 text)."""
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("line"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, group: str | None = None,
               max_offsets_per_trigger: int | None = 1_000_000) -> DataFrame:
    """Streaming messages from Kafka (needs the spark-sql-kafka package on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(
        servers, topic, group, max_offsets_per_trigger)).load()
    return decode_messages(raw)


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int = 16 << 30, schema: str = LINES_SCHEMA) -> DataFrame:
    """Streaming messages from Parquet files already holding the decoded columns, those of ``schema``.

    ``path`` is a folder or a file glob; each file is picked up once, in
    order of modification time.  A micro-batch takes new files up to
    ``max_bytes_per_trigger``, or ``max_files_per_trigger`` of them if that is set.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if any(ch in path for ch in "*?[{"):
        parts = path.split("/")
        fixed = next(i for i, part in enumerate(parts) if any(ch in part for ch in "*?[{"))
        reader = reader.option("basePath", "/".join(parts[:fixed]) or "/")
    return reader.parquet(path)


def table_as_topic(spark: SparkSession, folder: str, table: str = "cdr_lines",
                   max_files_per_trigger: int | None = None, schema: str = LINES_SCHEMA) -> DataFrame:
    """A folder's message table, and no other, read as a stream, standing in for the topic."""
    return read_message_files(spark, f"{folder.rstrip('/')}/{{{table}}}.parquet", max_files_per_trigger, schema=schema)


def topic_dir(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    """The folder of a job's stores and checkpoint for one topic (``cdr_lines``) or several, the same on every run.

    A run thus resumes where the last one ended.  A topic is known by its first
    file: later files continue it, while a table written anew is another topic.
    """
    def first_file(table: str) -> str:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                 .load(f"{folder.rstrip('/')}/{table}.parquet"))
        first = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
        return str(tuple(first)) if first else ""

    return dataset_dir(spark, job, " ".join([folder.rstrip("/"), *map(first_file, tables or ("cdr_lines",))]))
