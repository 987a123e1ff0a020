"""Tables that follow from all batches so far, kept current while batches arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchboard.sinks.tables import read_written, write_partitions


class CurrentTable:
    """A table partitioned by day, whose days each follow from the rows given for them.

    Each batch first stores its own rows in a partition of its own.  Then the days it
    touched are derived anew, by ``derive`` from all their rows, and replace their
    partition of the current table; other days are not read or written.  A batch that is
    repeated replaces its rows, so nothing is added twice, and a write cut short is made
    good by the next one.
    """

    def __init__(self, spark: SparkSession, path: str, given: str, current: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.given = given
        self.current = current
        self.derive = derive

    def merge(self, rows: DataFrame, day: Column, batch_id: int) -> None:
        """Take in the rows of one batch, each for its ``day``."""
        parts = f"{self.path}/parts"
        own = rows.select(*StructType.fromDDL(self.given).names, day.alias("day"), F.lit(batch_id).alias("batch"))
        (own.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(parts))
        stored = read_written(self.spark, parts, f"{self.given}, day date, batch int")
        days = [row["day"] for row in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if days:
            write_partitions(self.derive(stored.where(F.col("day").isin(days))), f"{self.path}/current", "day")

    def read(self) -> DataFrame:
        """The current table; ``day`` is its last column."""
        return read_written(self.spark, f"{self.path}/current", f"{self.current}, day date")


class CurrentCounts(CurrentTable):
    """Counts with one row per key, summed up over all batches; a batch gives one row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: str, counts: str):
        key_names, count_names = StructType.fromDDL(keys).names, StructType.fromDDL(counts).names
        super().__init__(spark, path, f"{keys}, {counts}", f"{keys}, {counts}",
                         lambda rows: rows.groupBy("day", *key_names).agg(*(F.sum(name).alias(name) for name in count_names)))

    def read(self) -> DataFrame:
        return super().read().drop("day")
