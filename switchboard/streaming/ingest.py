"""One message stream into every store: archive, quarantine, enriched table and current answer ratios."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from switchboard.functions.timing import utc_date
from switchboard.operators.metrics import asr_ratios, windowed_asr
from switchboard.operators.parse import compact_parsed, parse_lines, rejects_of
from switchboard.plans.core import MESSAGE_KEYS, attempts_from_calls, enrich_calls, kept_calls_of
from switchboard.plans.loads import ENRICHED_EXTRA, FACT_SCHEMA, enriched_rows
from switchboard.sinks.current import CurrentCounts
from switchboard.sinks.quarantine import REJECT_SCHEMA
from switchboard.sinks.tables import archive_lines, read_archive, read_written, write_partitions
from switchboard.sources.dimensions import Dimensions
from switchboard.streaming.jobs import Trigger, start_batches

ENRICHED_SCHEMA = f"{FACT_SCHEMA}, {ENRICHED_EXTRA}, ingest_date date"
ASR_COLUMNS = ("window_start", "window_end", "vend_id", "seizures", "answered", "excluded", "asr", "adjusted_asr")


def asr_table(spark: SparkSession, path: str) -> CurrentCounts:
    """Current answer counts per 15-minute window and vendor."""
    return CurrentCounts(spark, path, "window_start timestamp, window_end timestamp, vend_id int",
                         "seizures bigint, answered bigint, excluded bigint")


def merge_asr(table: CurrentCounts, attempts: DataFrame, batch_id: int) -> None:
    """Add a batch of attempt rows to the current answer counts."""
    table.merge(windowed_asr(attempts, "vend_id", "e_rel_cause"), utc_date("window_start"), batch_id)


def read_asr(table: CurrentCounts) -> DataFrame:
    return table.read().withColumns(asr_ratios()).select(*ASR_COLUMNS)


class Stores:
    """The stores of one stream under one folder.

    What a micro-batch writes lies in its own ``batch=<id>`` folder of each store.  If
    the batch fails halfway and is repeated after a restart, it replaces just that, in
    whichever stores it had reached.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.asr = asr_table(spark, f"{self.path}/asr")

    def write(self, messages: DataFrame, batch_id: int, dims: Dimensions) -> None:
        """Store one batch of messages everywhere; the lines are parsed once."""
        def own(store: str) -> str:
            return f"{self.path}/{store}/batch={batch_id}"

        archive_lines(messages, own("archive"))
        parsed = compact_parsed(parse_lines(messages)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrived = utc_date("msg_ts").alias("ingest_date")
            rejects_of(parsed, (*MESSAGE_KEYS, "msg_ts")).select(*MESSAGE_KEYS, "line", "reason", arrived).write.mode(
                "overwrite").parquet(own("quarantine"))
            attempts = attempts_from_calls(enrich_calls(kept_calls_of(parsed), dims), dims)
            write_partitions(enriched_rows(attempts, arrived), own("enriched"), "call_date")
        finally:
            parsed.unpersist()
        merge_asr(self.asr, read_written(self.spark, own("enriched"), ENRICHED_SCHEMA), batch_id)

    def archive(self) -> DataFrame:
        return read_archive(self.spark, f"{self.path}/archive")

    def quarantine(self) -> DataFrame:
        return read_written(self.spark, f"{self.path}/quarantine", f"{REJECT_SCHEMA}, ingest_date date").drop("batch")

    def enriched(self) -> DataFrame:
        return read_written(self.spark, f"{self.path}/enriched", ENRICHED_SCHEMA).select(*StructType.fromDDL(ENRICHED_SCHEMA).names)

    def control_totals(self) -> DataFrame:
        """What the stores hold per arrival date: messages, rejects, calls, attempts and connects."""
        counted = [
            self.archive().groupBy("ingest_date").agg(F.count("*").alias("archived")),
            self.quarantine().groupBy("ingest_date").agg(F.count("*").alias("quarantined")),
            self.enriched().groupBy("ingest_date").agg(F.count_if(~F.col("early_event")).alias("calls"),
                                                       F.count("*").alias("attempts"), F.count_if("connect").alias("connects")),
        ]
        rows = counted[0]
        for other in counted[1:]:
            rows = rows.unionByName(other, allowMissingColumns=True)
        totals = ("archived", "quarantined", "calls", "attempts", "connects")
        return rows.groupBy("ingest_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals))


def start_ingest(lines: DataFrame, dims: Dimensions, stores: Stores, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Take a message stream into all stores; an error in any of them fails the batch, which is then repeated."""
    return start_batches(lines, lambda batch, batch_id: stores.write(batch, batch_id, dims), checkpoint, trigger)
