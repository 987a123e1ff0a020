"""Weekly customer figures from small stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.timing import utc_date
from switchboard.operators.lookups import lookup, reduce_map
from switchboard.plans.core import add_delays_and_clock, folder_calls
from switchboard.sinks.tables import read_written, write_partitions
from switchboard.sources.tables import read_table
from switchboard.sources.topic import topic_dir

SUMMARY_SCHEMA = "cust_id int, calls bigint, callers binary, delays binary, call_date date"
CALLER_BITS = 14   # at most 16 KB a day and customer; standard error of a count 0.8 %
DELAY_SIZE = 800   # a few KB; the rank of a quantile is off by less than 0.5 %


def daily_summaries(calls: DataFrame) -> DataFrame:
    """One row per UTC date and customer: calls, and mergeable sketches of their callers and post-dial delays."""
    return calls.where("call_ts IS NOT NULL").groupBy(utc_date("call_ts").alias("call_date"), "cust_id").agg(
        F.count("*").alias("calls"), F.hll_sketch_agg("orig_number", CALLER_BITS).alias("callers"),
        F.kll_sketch_agg_bigint("i_pdd", DELAY_SIZE).alias("delays"))


def weekly_figures(summaries: DataFrame) -> DataFrame:
    """Calls, distinct callers, and median and 95th percentile of the delay, per week and customer.

    A caller seen on several days counts once, as sketches are merged, not counts.
    """
    weeks = summaries.groupBy(F.trunc("call_date", "week").alias("week_start"), "cust_id").agg(
        F.sum("calls").alias("calls"), F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("callers"),
        F.kll_merge_agg_bigint("delays").alias("delays"))
    return weeks.select("week_start", "cust_id", "calls", "callers", *(
        F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).alias(name) for name, share in (("pdd_p50", 0.5), ("pdd_p95", 0.95))))


def weekly_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each day's calls per customer, store that, and compute the weeks from what is stored.

    Running a day again replaces its summaries.
    """
    path = topic_dir(spark, "weekly_customer_summary", folder)
    customers = reduce_map(read_table(spark, folder, "customer_dim"), "customer_trunk_id", "cust_id")
    calls = lookup(add_delays_and_clock(folder_calls(spark, folder)), "i_tg_id", customers, "cust_id")
    write_partitions(daily_summaries(calls), path, "call_date")
    return weekly_figures(read_written(spark, path, SUMMARY_SCHEMA))
