"""Quarantine: rejected lines with their reason, and which of them have been replayed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.sinks.tables import read_written

KEYS = ["topic_partition", "msg_offset"]
REJECT_SCHEMA = "topic_partition int, msg_offset bigint, line string, reason string"
REPLAYED_SCHEMA = "topic_partition int, msg_offset bigint, replay int"


class Quarantine:
    """Lines stay open until a replay has taken them out.

    Both writes replace what the same load or replay wrote before, so either can be
    repeated after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def put(self, rejects: DataFrame, load: str) -> None:
        rejects.write.mode("overwrite").parquet(f"{self.path}/rejects/load={load}")

    def rejects(self) -> DataFrame:
        """Every line ever rejected."""
        return read_written(self.spark, f"{self.path}/rejects", REJECT_SCHEMA).select(*KEYS, "line", "reason")

    def _replayed(self) -> DataFrame:
        return read_written(self.spark, f"{self.path}/replayed", REPLAYED_SCHEMA)

    def open_lines(self) -> DataFrame:
        """Lines that no finished replay has taken out."""
        return self.rejects().join(self._replayed(), KEYS, "left_anti")

    def next_replay(self) -> int:
        """Number of the next replay; one that did not finish keeps its number."""
        last = self._replayed().agg(F.max("replay")).first()[0]
        return 0 if last is None else last + 1

    def close(self, messages: DataFrame, replay: int) -> None:
        """Take messages out: the last step of a replay, after its rows are stored."""
        messages.select(*KEYS).write.mode("overwrite").parquet(f"{self.path}/replayed/replay={replay}")
