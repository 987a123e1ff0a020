"""Streaming queries over the message table read as a stream.

Each function starts its query with an ``availableNow`` trigger (drain what
is there, then stop), waits, and returns what the sink holds.  The next run over
the same topic resumes from its checkpoint and adds only new messages.  In a running
deployment the same ``start_*`` calls take a 60-second processing trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.timing import utc_date
from switchboard.operators.lookups import lookup, reduce_map
from switchboard.operators.metrics import windowed_asr
from switchboard.plans.core import attempt_rows
from switchboard.plans.loads import FACT_SCHEMA
from switchboard.session import ensure_checkpoint_dir
from switchboard.sinks.fact_store import FactStore
from switchboard.sinks.tables import read_written
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import LINES_SCHEMA, read_table
from switchboard.sources.topic import table_as_topic, topic_dir
from switchboard.streaming.ingest import Stores, asr_table, merge_asr, read_asr, start_ingest
from switchboard.streaming.invoices import invoice_table, read_invoices, start_invoices
from switchboard.streaming.jobs import (DEFAULT_LATENESS, Trigger, read_batches, read_upsert_log, run_to_end, start_batches,
                                        start_fact_load, start_fact_stream, start_upsert_log, write_batch)
from switchboard.streaming.setups import MATCH_SCHEMA, SETUP_SCHEMA, match_setups

DRAIN = Trigger(available_now=True)


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Messages decoded from the stream, committed with checkpointed offsets."""
    base = topic_dir(spark, "stream_source", folder)
    query = (table_as_topic(spark, folder).writeStream.format("parquet")
             .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/messages")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_written(spark, f"{base}/messages", LINES_SCHEMA)


def cdr_fact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The line-to-fact job on the stream; rows written exactly once per message."""
    ensure_checkpoint_dir(spark)
    base = topic_dir(spark, "cdr_fact_stream", folder)
    dims = load_dimensions(spark, folder)
    run_to_end(start_fact_stream(table_as_topic(spark, folder), dims, f"{base}/facts", f"{base}/rejects",
                           f"{base}/checkpoint", DRAIN))
    return read_batches(spark, f"{base}/facts", FACT_SCHEMA)


def micro_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Facts streamed into the fact table per micro-batch with per-batch id ranges."""
    ensure_checkpoint_dir(spark)
    base = topic_dir(spark, "micro_batch_load", folder)
    dims = load_dimensions(spark, folder)
    store = FactStore(spark, f"{base}/cdr_fact", base=read_table(spark, folder, "cdr_fact"))
    run_to_end(start_fact_load(table_as_topic(spark, folder), dims, store, f"{base}/checkpoint", DRAIN))
    return store.read()


def _stream_attempts(spark: SparkSession, folder: str) -> DataFrame:
    dims = load_dimensions(spark, folder)
    return attempt_rows(table_as_topic(spark, folder), dims)


def _asr_stream(rows: DataFrame, party: str | list[str], cause: str, width: str = "15 minutes", slide: str | None = None,
                lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return windowed_asr(rows.withWatermark("call_ts", lateness), party, cause, width, slide)


def asr_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table of vendor ASR: one row per 15-minute window and vendor after every batch.

    Late records correct their window however late they are.
    """
    base = topic_dir(spark, "asr_feed", folder)
    dims, table = load_dimensions(spark, folder), asr_table(spark, f"{base}/asr")
    run_to_end(start_batches(table_as_topic(spark, folder), lambda batch, batch_id: merge_asr(table, attempt_rows(batch, dims), batch_id),
                             f"{base}/checkpoint", DRAIN))
    return read_asr(table)


def live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All messages into archive, quarantine, enriched table and current ASR; control totals per arrival date."""
    base = topic_dir(spark, "live_ingest", folder)
    stores = Stores(spark, f"{base}/stores")
    run_to_end(start_ingest(table_as_topic(spark, folder), load_dimensions(spark, folder), stores, f"{base}/checkpoint", DRAIN))
    return stores.control_totals()


def live_customer_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """What to charge each customer for the calls whose records arrived on a day, late ones included."""
    base = topic_dir(spark, "live_customer_invoices", folder)
    table = invoice_table(spark, f"{base}/invoices", read_table(spark, folder, "rate_dim"))
    run_to_end(start_invoices(table_as_topic(spark, folder), load_dimensions(spark, folder), table, f"{base}/checkpoint", DRAIN))
    return read_invoices(table)


def live_setup_match(spark: SparkSession, folder: str) -> DataFrame:
    """How far into a call each vendor was tried, and how the call ended, as setups and records arrive."""
    base = topic_dir(spark, "live_setup_match", folder, "cdr_lines", "setup_trace")
    matches = match_setups(table_as_topic(spark, folder), table_as_topic(spark, folder, "setup_trace", schema=SETUP_SCHEMA))
    run_to_end(start_batches(matches, lambda batch, batch_id: write_batch(batch, f"{base}/matches", batch_id), f"{base}/checkpoint", DRAIN))
    vendors = reduce_map(read_table(spark, folder, "vendor_dim"), "vendor_trunk_id", "vend_id")
    return lookup(read_batches(spark, f"{base}/matches", MATCH_SCHEMA), "vendor_trunk_id", vendors, "vend_id").select(
        "file_seq", "cdr_seq", "attempt_no", "call_status", "i_iam_t", "vendor_trunk_id", "vend_id", "setup_ts", "wait_ms")


def both_sides(attempts: DataFrame) -> DataFrame:
    """Each attempt as a vendor-side row, and each call's final attempt also as a customer-side row.

    Columns ``side, party_id, call_ts, connect, rel_cause``: one generator, so
    both sides come from a single read of the rows and feed one aggregation.
    """
    vendor = F.struct(F.lit("vendor").alias("side"), F.col("vend_id").cast("int").alias("party_id"),
                      F.col("e_rel_cause").alias("rel_cause"))
    customer = F.struct(F.lit("customer").alias("side"), F.col("cust_id").cast("int").alias("party_id"),
                        F.col("i_rel_cause").alias("rel_cause"))
    sides = F.when(F.col("early_event"), F.array(vendor)).otherwise(F.array(vendor, customer))
    return attempts.select("call_ts", "connect", F.explode(sides).alias("_s")).select(
        "_s.side", "_s.party_id", "call_ts", "connect", "_s.rel_cause")


def streaming_asr(spark: SparkSession, folder: str) -> DataFrame:
    """Customer- and vendor-side ASR over 15-minute windows, live from the stream.

    One streaming query: each attempt is emitted once per side it counts on
    and a single windowed aggregation keyed by side and party keeps both.
    """
    base = topic_dir(spark, "streaming_asr", folder)
    agg = _asr_stream(both_sides(_stream_attempts(spark, folder)), ["side", "party_id"], "rel_cause")
    run_to_end(start_upsert_log(agg, f"{base}/log", f"{base}/checkpoint", DRAIN))
    table = read_upsert_log(spark, f"{base}/log", ["side", "window_start", "party_id"], agg.schema)
    return table.select("side", "window_start", "window_end", "party_id", "seizures", "answered", "excluded",
                        "asr", "adjusted_asr")


def sliding_asr(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ASR over one-hour windows advancing every 15 minutes, from the stream."""
    base = topic_dir(spark, "sliding_asr", folder)
    agg = _asr_stream(_stream_attempts(spark, folder), "vend_id", "e_rel_cause", "1 hour", "15 minutes")
    run_to_end(start_upsert_log(agg, f"{base}/log", f"{base}/checkpoint", DRAIN))
    return read_upsert_log(spark, f"{base}/log", ["window_start", "vend_id"], agg.schema).select(
        "window_start", "vend_id", "seizures", "answered", "asr")


def streaming_vendor_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Running answered minutes and attempts per vendor and day, from the stream."""
    base = topic_dir(spark, "streaming_vendor_minutes", folder)
    rows = _stream_attempts(spark, folder).where(F.col("call_ts").isNotNull())
    answered = F.col("connect")
    agg = rows.groupBy(utc_date("call_ts").alias("call_date"), "vend_id").agg(
        F.count("*").alias("attempts"), F.count_if(answered).alias("answered"),
        (F.coalesce(F.sum(F.when(answered, F.col("call_duration_cust").cast("double"))), F.lit(0.0))
         / 60.0).alias("minutes"))
    run_to_end(start_upsert_log(agg, f"{base}/log", f"{base}/checkpoint", DRAIN))
    return read_upsert_log(spark, f"{base}/log", ["call_date", "vend_id"], agg.schema).select(
        "call_date", "vend_id", "attempts", "answered", "minutes")
