"""Switch files: one raw record per text line, read as a batch or a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_switch_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``line``, plus the file it came from."""
    lines = (spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(path))
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))


def stream_switch_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as they arrive; each file is read once."""
    reader = spark.readStream.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
