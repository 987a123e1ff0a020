"""Daily customer invoices from the message stream: every call on one invoice, at its own day's price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.functions.timing import utc_date
from switchboard.operators.as_of import as_of_join
from switchboard.plans.core import enrich_calls, kept_calls
from switchboard.sinks.current import CurrentTable
from switchboard.sources.dimensions import Dimensions
from switchboard.streaming.jobs import Trigger, start_batches

CALL = "line_digest"  # redelivered copies of a record have equal lines, and so do no two calls


def billable_calls(messages: DataFrame, dims: Dimensions) -> DataFrame:
    """Answered calls with a known end, one row per message."""
    calls = enrich_calls(kept_calls(messages.withColumn(CALL, F.md5("line")), keys=(CALL,)), dims)
    return calls.where("call_status = 'S' AND call_ts IS NOT NULL").withColumn("seconds", F.col("call_duration_cust").cast("double"))


def invoice_rows(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Invoice rows of some call dates (``day``) from all messages about calls of these dates.

    A call is invoiced on the date its first message arrived, whichever copy is read
    first.  Copies have the same call date, so they always meet here, however many
    batches or days lie between them.
    """
    first = calls.groupBy("day", CALL).agg(F.min(F.struct("msg_ts", "cust_id", "geo_id", "seconds")).alias("call")).select("day", "call.*")
    daily = (first.groupBy("day", utc_date("msg_ts").alias("invoice_date"), "cust_id", "geo_id")
             .agg(F.count("*").alias("calls"), (F.sum("seconds") / 60).alias("minutes")))
    priced = as_of_join(daily, rates, "geo_id", "day", "valid_from", "rate_id", ["cust_rate"])
    return priced.groupBy("day", "invoice_date", "cust_id").agg(
        F.sum("calls").alias("calls"), F.sum(F.when(F.col("cust_rate").isNull(), F.col("calls")).otherwise(0)).alias("unrated_calls"),
        F.sum("minutes").alias("minutes"), F.sum(F.col("minutes") * F.col("cust_rate")).alias("amount"))


def invoice_table(spark: SparkSession, path: str, rates: DataFrame) -> CurrentTable:
    return CurrentTable(spark, path, f"{CALL} string, msg_ts timestamp, cust_id int, geo_id int, seconds double",
                        "invoice_date date, cust_id int, calls bigint, unrated_calls bigint, minutes double, amount double",
                        lambda calls: invoice_rows(calls, rates))


def start_invoices(lines: DataFrame, dims: Dimensions, table: CurrentTable, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the invoices current while messages arrive."""
    return start_batches(lines, lambda batch, batch_id: table.merge(billable_calls(batch, dims), utc_date("call_ts"), batch_id), checkpoint, trigger)


def read_invoices(table: CurrentTable) -> DataFrame:
    return table.read().select("invoice_date", "cust_id", F.col("day").alias("call_date"), "calls", "unrated_calls", "minutes", "amount")
