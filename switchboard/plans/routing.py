"""Queries for those who buy, sell and watch routes: margins, failovers, trunk capacity, missing and damaged records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.timing import MICROS_PER_DAY, utc_date
from switchboard.operators.as_of import as_of_join
from switchboard.operators.gaps import number_gaps
from switchboard.operators.lookups import lookup, reduce_map
from switchboard.operators.metrics import peak_concurrency, ratio
from switchboard.operators.parse import INTEGER_TEXT, parse_lines, records_of, rejects_of
from switchboard.operators.repair import repaired_line
from switchboard.plans.core import attempt_rows, attempts_from_calls, enrich_calls, fact_projection, final_rows, folder_calls
from switchboard.plans.core import kept_calls, kept_calls_of
from switchboard.plans.loads import FACT_SCHEMA
from switchboard.sinks.quarantine import Quarantine
from switchboard.sinks.tables import read_written
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import read_lines, read_table
from switchboard.sources.topic import topic_dir

CALL = "line_digest"  # redelivered copies of a record have equal lines, and so do no two calls


def _distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a digest of their line, by which copies are dropped once only a few columns are left."""
    return read_lines(spark, folder).withColumn(CALL, F.md5("line"))


def route_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, cost and margin per destination and vendor, at the prices valid on the day of each call.

    Prices depend on destination and day alone, so minutes are summed up before the
    prices are joined.
    """
    rows = final_rows(attempt_rows(_distinct_lines(spark, folder), load_dimensions(spark, folder), keys=(CALL,)))
    calls = (rows.where(F.col("connect") & F.col("call_ts").isNotNull())
             .select(CALL, utc_date("call_ts").alias("call_date"), "geo_id", "vend_id", F.col("call_duration_cust").cast("double").alias("seconds"))
             .dropDuplicates([CALL]))
    daily = calls.groupBy("call_date", "geo_id", "vend_id").agg(F.count("*").alias("calls"), (F.sum("seconds") / 60).alias("minutes"))
    priced = as_of_join(daily, read_table(spark, folder, "rate_dim"), "geo_id", "call_date", "valid_from", "rate_id", ["cust_rate", "vend_rate"])
    rated = F.col("cust_rate").isNotNull() & F.col("vend_rate").isNotNull()
    return priced.select(
        "call_date", "geo_id", "vend_id", "calls", F.when(rated, F.lit(0)).otherwise(F.col("calls")).cast("bigint").alias("unrated_calls"), "minutes",
        F.when(rated, F.col("minutes") * F.col("cust_rate")).alias("revenue"), F.when(rated, F.col("minutes") * F.col("vend_rate")).alias("cost"),
        F.when(rated, F.col("minutes") * F.col("cust_rate") - F.col("minutes") * F.col("vend_rate")).alias("margin"))


def vendor_failover_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The delay that each failover from one vendor to the next added to completed calls."""
    completed = folder_calls(spark, folder).where("call_status = 'S'").select("file_seq", "cdr_seq")
    setups = (read_table(spark, folder, "setup_trace").join(completed, ["file_seq", "cdr_seq"], "left_semi")
              .dropDuplicates(["file_seq", "cdr_seq", "attempt_no"]))
    in_order = Window.partitionBy("file_seq", "cdr_seq").orderBy("attempt_no")
    following = F.lead(F.struct("attempt_no", "vendor_trunk_id", "setup_ts")).over(in_order)
    pairs = setups.withColumn("next", following).where("next.attempt_no = attempt_no + 1")
    vendors = reduce_map(read_table(spark, folder, "vendor_dim"), "vendor_trunk_id", "vend_id").persist()
    known = vendors.count()
    named = lookup(lookup(pairs, "vendor_trunk_id", vendors, "from_vend_id", known), "next.vendor_trunk_id", vendors, "to_vend_id", known)
    added = (F.unix_micros("next.setup_ts") - F.unix_micros("setup_ts")) / 1000
    return (named.groupBy("from_vend_id", "to_vend_id")
            .agg(F.count("*").alias("failovers"), F.count(added).alias("timed"), F.sum(added).alias("added_ms"))
            .withColumn("mean_added_ms", ratio(F.col("added_ms"), F.col("timed"))))


def trunk_capacity_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Peak concurrent calls of every trunk group against its provisioned circuits."""
    def held(side: str, trunk: str, start: str, end: str) -> Column:
        return F.struct(F.struct(F.lit(side).alias("side"), F.col(trunk).cast("bigint").alias("trunk_group_id")).alias("trunk"),
                        F.unix_micros(start).alias("_start_us"), F.unix_micros(end).alias("_end_us"))

    calls = (kept_calls(_distinct_lines(spark, folder), keys=(CALL,))
             .select(CALL, "i_tg_id", "i_iam_t", "i_rel_t", "e_tg_id", "e_setup_t", "e_rel_t").dropDuplicates([CALL]))
    sides = F.array(held("customer", "i_tg_id", "i_iam_t", "i_rel_t"), held("vendor", "e_tg_id", "e_setup_t", "e_rel_t"))
    intervals = (calls.select(F.explode(sides).alias("held")).select("held.*")
                 .where(f"trunk.trunk_group_id IS NOT NULL AND _end_us > _start_us AND _end_us - _start_us <= {MICROS_PER_DAY}"))
    peaks = peak_concurrency(intervals, "trunk").select("trunk.*", "peak_calls", "peak_at")
    circuits = (read_table(spark, folder, "trunk_capacity_dim").where("trunk_group_id IS NOT NULL")
                .groupBy("side", "trunk_group_id").agg(F.max("circuits").alias("circuits")))
    return (peaks.join(circuits, ["side", "trunk_group_id"], "full")
            .select("side", "trunk_group_id", F.coalesce("peak_calls", F.lit(0)).cast("bigint").alias("peak_calls"), "peak_at", "circuits",
                    ratio(F.coalesce("peak_calls", F.lit(0)), F.col("circuits")).alias("utilisation")))


def missing_switch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per switch file, the records that it numbered but never delivered."""
    tokens = F.split("line", ";", 4)  # the two numbers count only if a third separator follows
    numbered = (read_lines(spark, folder).select(F.get(tokens, F.lit(1)).alias("cdr"), F.get(tokens, F.lit(2)).alias("file"), F.size(tokens).alias("parts"))
                .where((F.col("parts") == 4) & F.col("cdr").rlike(INTEGER_TEXT) & F.col("file").rlike(INTEGER_TEXT))
                .selectExpr("try_cast(file AS bigint) AS file_seq", "try_cast(cdr AS bigint) AS cdr_seq"))
    return number_gaps(numbered.where("cdr_seq >= 1 AND file_seq IS NOT NULL"), "file_seq", "cdr_seq")


def replay_repaired_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of quarantined lines that could be repaired.

    Repaired lines that parse leave quarantine; the others stay open for later
    repairs.  Facts are written before the lines are taken out, so a run that fails in
    between is made good by the next, and a further run finds nothing to replay.
    """
    base = topic_dir(spark, "replay_repaired_lines", folder)
    quarantine = Quarantine(spark, f"{base}/quarantine")
    quarantine.put(rejects_of(parse_lines(read_lines(spark, folder))), "all")
    replay_open_lines(quarantine, f"{base}/facts", load_dimensions(spark, folder))
    return read_written(spark, f"{base}/facts", FACT_SCHEMA).drop("replay")


def replay_open_lines(quarantine: Quarantine, facts_path: str, dims) -> None:
    """Repair the open lines, store the facts of those that now parse, and take these out."""
    replay = quarantine.next_replay()
    parsed = parse_lines(quarantine.open_lines().withColumn("line", repaired_line("line")))
    facts = fact_projection(attempts_from_calls(enrich_calls(kept_calls_of(parsed), dims), dims))
    facts.write.mode("overwrite").parquet(f"{facts_path}/replay={replay}")
    quarantine.close(records_of(parsed), replay)
