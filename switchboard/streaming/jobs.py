"""Streaming jobs over the message stream.

Stateless jobs use ``foreachBatch`` and write each micro-batch into its own
``batch=<id>`` partition with a dynamic overwrite: a retried batch (same id
after a restart from the checkpoint) replaces exactly what it wrote, so every
row lands once.  Windowed aggregates use a watermark on the event clock and
``update`` output into an upsert log keyed by the aggregate key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from switchboard.operators.parse import parse_rejects
from switchboard.plans.core import MESSAGE_KEYS, attempt_rows, fact_projection
from switchboard.sinks.fact_store import FactStore
from switchboard.sinks.tables import read_written
from switchboard.sources.dimensions import Dimensions

DEFAULT_TRIGGER_SECONDS = 60
DEFAULT_LATENESS = "30 minutes"


@dataclass
class Trigger:
    """``processing_seconds`` for a running job, or ``available_now`` to drain and stop."""
    available_now: bool = False
    processing_seconds: int = DEFAULT_TRIGGER_SECONDS

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.processing_seconds} seconds")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish and release it from the session."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch gave in its own partition, replacing what the same batch wrote before."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def start_batches(lines: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Hand every micro-batch and its id to ``process``; after a failure it gets the same batch again."""
    return trigger.apply(lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)).start()


def start_fact_stream(lines: DataFrame, dims: Dimensions, facts_path: str, rejects_path: str,
                      checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Run the line-to-fact job on a message stream, exactly once per row.

    A micro-batch covers a fixed offset range, so facts and rejects read the
    same messages; the batch is kept in memory for the second write and, if
    an executor is lost, recomputed from that same range.  Each write goes to
    the batch's own partition, and a write error fails the batch and the query.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(fact_projection(attempt_rows(batch, dims)), facts_path, batch_id)
            write_batch(parse_rejects(batch), rejects_path, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_fact_load(lines: DataFrame, dims: Dimensions, store: FactStore, checkpoint: str,
                    trigger: Trigger = Trigger()) -> StreamingQuery:
    """Load each micro-batch into the fact store with its own dense id range.

    The load key is the micro-batch id, so a batch replayed after a restart
    finds its ledger entry and reuses its ids.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = attempt_rows(batch, dims).select(*MESSAGE_KEYS, "file_seq", "cdr_seq", "call_ts", "geo_id",
                                                "cust_id", "vend_id", "cust_rel_id", "vend_rel_id", "route",
                                                "connect", "early_event", "call_duration_cust", "i_pdd", "e_pdd")
        store.load(rows, key=f"batch-{batch_id:012d}")

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_upsert_log(aggregates: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append each micro-batch's changed aggregate rows to a log partitioned by batch id."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    writer = (aggregates.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def read_upsert_log(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """Current table of an upsert log: the latest written row of every key; ``schema`` is that of the aggregate."""
    log = read_written(spark, path, StructType([*schema.fields, StructField("batch", IntegerType())]))
    value_cols = [c for c in log.columns if c not in (*key, "batch")]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"))
    return latest.select(*key, "_v.*")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_written(spark, path, f"{schema}, batch int").drop("batch")
