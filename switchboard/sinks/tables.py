"""Partitioned warehouse tables and the raw archive on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchboard.functions.timing import utc_date


def write_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched.

    Rows are brought together by partition first, large ones over several files, so
    that not every task writes a small file to every partition.
    """
    (df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).format(fmt).save(path))


def read_partitioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


ARCHIVE_LINE_SEP = "\n"
_ESCAPE = "\x1e"  # stands before "n" for a line feed inside a message, and before "e" for itself


def read_written(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """What jobs wrote to ``path``; no rows if none has written yet.  Other errors are raised."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def archive_lines(lines: DataFrame, path: str) -> None:
    """Write raw message lines as text, partitioned by UTC arrival date.

    A message is one record: line feeds inside it are escaped, all else is written
    as it is, a trailing carriage return included.
    """
    escaped = F.replace(F.replace("line", F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), F.lit("\n"), F.lit(_ESCAPE + "n"))
    out = lines.select(utc_date("msg_ts").alias("ingest_date"), escaped.alias("line"))
    (out.hint("rebalance", F.col("ingest_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("lineSep", ARCHIVE_LINE_SEP).partitionBy("ingest_date").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    stored = read_written(spark, path, "line string, ingest_date date", "text", lineSep=ARCHIVE_LINE_SEP)
    plain = F.replace(F.replace("line", F.lit(_ESCAPE + "n"), F.lit("\n")), F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))
    return stored.select("ingest_date", plain.alias("line"))
