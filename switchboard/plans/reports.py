"""Traffic, quality and history reports over the attempt rows and stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.timing import local_date, time_bucket, utc_date, utc_hour
from switchboard.operators.lookups import date_key_map, date_lookup, lookup, reduce_map
from switchboard.operators.metrics import binomial_tail, hourly_asr_baseline, peak_concurrency, ratio, windowed_asr
from switchboard.operators.ordinals import with_total
from switchboard.operators.parse import REJECT_REASON, parse_lines
from switchboard.operators.attempts import add_pairs
from switchboard.plans.core import final_rows, folder_attempts, folder_calls, add_delays_and_clock
from switchboard.plans.enrichment import with_geo_attributes
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import read_lines, read_table

LOCAL_TZ = "America/Chicago"


def _timed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("call_ts").isNotNull())


def asr_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor-side ASR per 15-minute window over all routing attempts."""
    rows = windowed_asr(folder_attempts(spark, folder), "vend_id", "e_rel_cause")
    return rows.select("window_start", "window_end", "seizures", "answered", "excluded", "asr",
                       "adjusted_asr", "vend_id")


def asr_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-side ASR per 15-minute window over final attempts."""
    rows = windowed_asr(final_rows(folder_attempts(spark, folder)), "cust_id", "i_rel_cause")
    return rows.select("window_start", "window_end", "seizures", "answered", "excluded", "asr",
                       "adjusted_asr", "cust_id")


def asr_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-side ASR per UTC hour and destination."""
    rows = windowed_asr(final_rows(folder_attempts(spark, folder)), "geo_id", "i_rel_cause", width="1 hour")
    return rows.select("window_start", "geo_id", "seizures", "answered", "excluded", "asr", "adjusted_asr")


def drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Subtotals at each level of date > customer > vendor, and the grand total."""
    rows = folder_attempts(spark, folder).withColumn("call_date", utc_date("call_ts"))
    final = ~F.col("early_event")
    cube = rows.rollup("call_date", "cust_id", "vend_id").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count_if(final).alias("calls"),
        F.count("*").alias("attempts"),
        F.sum(F.col("call_duration_cust").cast("double")).alias("duration_s"),
        F.avg(F.when(final, F.col("i_pdd"))).alias("mean_i_pdd"))
    return cube.select("grouping_level", "call_date", "cust_id", "vend_id", "calls", "attempts",
                       "duration_s", "mean_i_pdd")


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Daily routing quality per vendor."""
    rows = _timed(folder_attempts(spark, folder))
    answered = F.col("connect")
    dur = F.col("call_duration_cust").cast("double")
    out = rows.groupBy(utc_date("call_ts").alias("call_date"), "vend_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(answered).alias("answered"),
        (F.sum(F.when(answered, dur)) / 60.0).alias("_minutes"),
        F.avg(F.when(answered, dur)).alias("acd_s"),
        F.avg(F.when(~F.col("early_event"), F.col("e_pdd"))).alias("mean_e_pdd"))
    return out.select("call_date", "vend_id", "attempts", "answered",
                      ratio(F.col("answered"), F.col("attempts")).alias("asr"),
                      F.coalesce(F.col("_minutes"), F.lit(0.0)).alias("minutes"), "acd_s", "mean_e_pdd")


def customer_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Calls offered, answered and answered seconds per customer and day."""
    rows = _timed(final_rows(folder_attempts(spark, folder)))
    answered = F.col("connect")
    return rows.groupBy(utc_date("call_ts").alias("call_date"), "cust_id").agg(
        F.count("*").alias("calls"), F.count_if(answered).alias("answered"),
        F.coalesce(F.sum(F.when(answered, F.col("call_duration_cust").cast("double"))),
                   F.lit(0.0)).alias("seconds"))


def release_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How each vendor's attempts ended, by egress release cause."""
    counts = folder_attempts(spark, folder).groupBy("vend_id", "e_rel_cause").agg(F.count("*").alias("attempts"))
    per_vendor = Window.partitionBy("vend_id")
    return counts.withColumn("share", F.col("attempts") / F.sum("attempts").over(per_vendor))


def busy_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's busiest UTC hour of each day, earliest on ties."""
    rows = _timed(final_rows(folder_attempts(spark, folder)))
    hourly = rows.groupBy("cust_id", utc_date("call_ts").alias("call_date"),
                          utc_hour("call_ts").alias("hour")).agg(F.count("*").alias("calls"))
    day = Window.partitionBy("cust_id", "call_date")
    ranked = hourly.withColumns({
        "_rank": F.row_number().over(day.orderBy(F.col("calls").desc(), F.col("hour").asc())),
        "day_calls": F.sum("calls").over(day)})
    return ranked.where(F.col("_rank") == 1).select(
        "cust_id", "call_date", F.col("hour").alias("busy_hour"), F.col("calls").alias("busy_calls"),
        "day_calls")


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Peak simultaneous answered calls per customer, and when first reached."""
    rows = final_rows(folder_attempts(spark, folder)).where(
        F.col("connect") & F.col("i_iam_t").isNotNull() & (F.col("call_ts") > F.col("i_iam_t")))
    intervals = rows.select("cust_id", F.unix_micros("i_iam_t").alias("_start_us"),
                            F.unix_micros("call_ts").alias("_end_us"))
    return peak_concurrency(intervals, "cust_id")


def quarter_hour_traffic(spark: SparkSession, folder: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Traffic per local date key and quarter-hour label."""
    rows = _timed(folder_attempts(spark, folder)).withColumns({
        "_local": local_date("call_ts", tz), "time_id": time_bucket("call_ts", tz)})
    dated = date_lookup(rows, "_local", date_key_map(read_table(spark, folder, "date_dim")))
    return dated.groupBy("date_id", "time_id").agg(
        F.count_if(~F.col("early_event")).alias("calls"), F.count("*").alias("attempts"),
        F.count_if("connect").alias("answered"))


def top_destinations_by_customer(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Each customer's ten destinations by answered minutes."""
    rows = final_rows(folder_attempts(spark, folder)).where(F.col("connect"))
    per_dest = rows.groupBy("cust_id", "geo_id").agg(
        (F.sum(F.col("call_duration_cust").cast("double")) / 60.0).alias("minutes"), F.count("*").alias("calls"))
    order = Window.partitionBy("cust_id").orderBy(F.col("minutes").desc(), F.col("geo_id").asc())
    ranked = per_dest.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= top)
    return ranked.select("cust_id", F.col("rank_no").cast("int"), "geo_id", "minutes", "calls")


def international_minutes_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Daily answered international calls and minutes per dial code."""
    rows = _timed(final_rows(folder_attempts(spark, folder))).where(
        F.col("connect") & ~F.col("addr_nature").eqNullSafe("3"))
    attrs = with_geo_attributes(rows, read_table(spark, folder, "geography_dim"))
    return attrs.groupBy(utc_date("call_ts").alias("call_date"), "dial_code").agg(
        F.count("*").alias("calls"), (F.sum(F.col("call_duration_cust").cast("double")) / 60.0).alias("minutes"))


def domestic_calls_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic calls, answers and mean coordinates per area code."""
    rows = final_rows(folder_attempts(spark, folder)).where(F.col("addr_nature").eqNullSafe("3"))
    attrs = with_geo_attributes(rows, read_table(spark, folder, "geography_dim"))
    located = F.col("geo_id") != 0
    area = F.when(F.col("npanxx") == "0", F.lit("0")).otherwise(F.substring("npanxx", 1, 3))
    return attrs.groupBy(area.alias("area")).agg(
        F.count("*").alias("calls"), F.count_if("connect").alias("answered"),
        F.count_if(located).alias("located"),
        F.avg(F.when(located, F.col("lat"))).alias("lat"), F.avg(F.when(located, F.col("lon"))).alias("lon"))


def pdd_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Final attempts per vendor and one-second ingress delay bucket."""
    rows = final_rows(folder_attempts(spark, folder))
    return rows.groupBy("vend_id", F.floor(F.col("i_pdd") / 1000).cast("bigint").alias("bucket_s")).agg(
        F.count("*").alias("row_count"))


def pdd_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of ingress delay per vendor (rank error under 1/accuracy)."""
    rows = final_rows(folder_attempts(spark, folder))
    q = rows.groupBy("vend_id").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("i_pdd", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("vend_id", "row_count", *[F.col("_q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_callers_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct originating numbers per customer and day (HyperLogLog++)."""
    calls = add_delays_and_clock(folder_calls(spark, folder)).where(F.col("call_ts").isNotNull())
    cmap = reduce_map(read_table(spark, folder, "customer_dim"), "customer_trunk_id", "cust_id")
    calls = lookup(calls, "i_tg_id", cmap, "cust_id")
    return calls.groupBy(utc_date("call_ts").alias("call_date"), "cust_id").agg(
        F.count("*").alias("calls"), F.approx_count_distinct("orig_number", rsd).alias("callers"))


def retry_chain_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Calls by number of routing attempts; the final row's route is that number."""
    rows = final_rows(folder_attempts(spark, folder))
    return rows.groupBy(F.col("route").alias("attempts")).agg(
        F.count("*").alias("calls"), F.count_if("connect").alias("connected"))


def failover_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor-to-vendor moves between consecutive attempts of a call.

    Transitions are built from each call's attempt list before expansion, so
    consecutive attempts never have to be brought together by a shuffle.
    """
    dims = load_dimensions(spark, folder)
    calls = add_pairs(folder_calls(spark, folder))
    trunks = F.concat(F.transform("pairs", lambda p: p["trunk"]), F.array(F.col("e_tg_id")))
    n = F.size(trunks)
    steps = F.when(n > 1, F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.struct(
        F.get(trunks, i).alias("from_trunk"), F.get(trunks, i + 1).alias("to_trunk"),
        ((i + 2 == n) & (F.col("call_status") == "S")).alias("completed")))).otherwise(
        F.array().cast("array<struct<from_trunk:int,to_trunk:int,completed:boolean>>"))
    moves = calls.select(F.explode(steps).alias("_m")).select("_m.*")
    moves = lookup(moves, "from_trunk", dims.vendor, "from_vend_id", dims.rows["vendor"])
    moves = lookup(moves, "to_trunk", dims.vendor, "to_vend_id", dims.rows["vendor"])
    return moves.groupBy("from_vend_id", "to_vend_id").agg(
        F.count("*").alias("transitions"), F.count_if("completed").alias("completed"))


def failover_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: calls, calls rerouted at least once, and rerouted calls still answered."""
    rows = final_rows(folder_attempts(spark, folder))
    retried = F.col("route") > 1
    return rows.groupBy("cust_id").agg(
        F.count("*").alias("calls"), F.count_if(retried).alias("retried"),
        F.count_if(retried & F.col("connect")).alias("recovered")).withColumn(
        "recovery_ratio", ratio(F.col("recovered"), F.col("retried")))


def switch_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals per switch file, in one pass over the messages.

    Attempt rows per call are ``1 + valid earlier attempts`` and lookups never
    change row counts, so no expansion or join is needed for the totals.
    """
    parsed = add_pairs(parse_lines(read_lines(spark, folder)))
    ok = F.col(REJECT_REASON).isNull()
    kept = ok & F.col("call_status").isin("S", "U")
    return parsed.groupBy("msg_key").agg(
        F.count("*").alias("messages"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(kept).alias("kept_calls"),
        F.coalesce(F.sum(F.when(kept, F.size("pairs") + 1)), F.lit(0)).cast("bigint").alias("attempts"),
        F.count_if(kept & (F.col("call_status") == "S")).alias("connects"))


def fact_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals of the stored fact table."""
    facts = read_table(spark, folder, "cdr_fact")
    return facts.groupBy(utc_date("call_ts").alias("call_date")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("early_event") == 0).alias("calls"),
        F.count_if(F.col("connect") == 1).alias("answered"),
        F.sum(F.col("call_duration_cust").cast("double")).alias("seconds"),
        F.count_distinct(F.when(F.col("cust_id") != 0, F.col("cust_id"))).alias("customers"))


def fact_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, distinct ids and gap runs of the stored fact ids.

    A gap run starts right below every present id whose predecessor is
    missing (the lowest id excepted): an anti-join, not an ordered scan.
    """
    ids = read_table(spark, folder, "cdr_fact").select("id")
    stats = ids.agg(F.count("*").alias("row_count"), F.min("id").alias("min_id"),
                    F.max("id").alias("max_id"), F.count_distinct("id").alias("distinct_ids"))
    distinct = ids.where(F.col("id").isNotNull()).distinct()
    low = distinct.agg(F.min("id").alias("_low"))
    above_low = with_total(distinct, low, "_low").where(F.col("id") > F.col("_low"))
    starts = above_low.select((F.col("id") - 1).alias("id")).join(distinct, "id", "left_anti")
    gaps = starts.agg(F.count("*").alias("gaps"))
    return with_total(stats, gaps, "gaps").select("row_count", "min_id", "max_id", "distinct_ids", "gaps")


def _vendor_counts(rows: DataFrame, answered, prefix: str) -> DataFrame:
    return rows.groupBy(F.col("vend_id").cast("int").alias("vend_id")).agg(
        F.count("*").alias(f"{prefix}_attempts"), F.count_if(answered).alias(f"{prefix}_answered"))


def vendor_asr_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's ASR in the new records against the stored history."""
    new = _vendor_counts(folder_attempts(spark, folder), F.col("connect"), "new")
    old = _vendor_counts(read_table(spark, folder, "cdr_fact"), F.col("connect") == 1, "old")
    both = new.join(old, "vend_id", "full_outer").fillna(0, subset=[
        "new_attempts", "new_answered", "old_attempts", "old_answered"])
    both = both.withColumns({
        "new_asr": ratio(F.col("new_answered"), F.col("new_attempts")),
        "old_asr": ratio(F.col("old_answered"), F.col("old_attempts"))})
    return both.withColumn("delta", F.col("new_asr") - F.col("old_asr")).select(
        "vend_id", "new_attempts", "new_answered", "old_attempts", "old_answered", "new_asr", "old_asr", "delta")


def asr_anomaly_flags(spark: SparkSession, folder: str, tail_limit: float = 0.00135,
                      prior_weight: float = 50.0) -> DataFrame:
    """Vendor windows whose ASR departs from the vendor's learned normal pattern.

    The pattern is learned from the stored facts: each vendor's ASR for the
    window's UTC hour of day, shrunk toward its all-day ratio and that toward
    the fleet's (:func:`hourly_asr_baseline`); a vendor without history gets
    the fleet ratio.  A window of any size is flagged when so many answers, or so few,
    have a binomial probability of at most ``tail_limit`` (that of three standard
    deviations) at the expected ratio.
    """
    windows = windowed_asr(folder_attempts(spark, folder), "vend_id", "e_rel_cause")
    history = read_table(spark, folder, "cdr_fact").withColumn("vend_id", F.col("vend_id").cast("int"))
    baseline = hourly_asr_baseline(history, "vend_id", F.col("connect") == 1, prior_weight=prior_weight)
    fleet = history.agg(ratio(F.count_if(F.col("connect") == 1), F.count("*")).alias("_fleet_p"))
    hours = windows.withColumn("hour", utc_hour("window_start"))
    scored = with_total(hours.join(baseline, ["vend_id", "hour"], "left"), fleet, "_fleet_p")
    p = F.coalesce(F.col("baseline_asr"), F.col("_fleet_p"))
    spread = F.sqrt(F.col("seizures") * p * (F.lit(1.0) - p))
    z = F.try_divide(F.col("answered") - F.col("seizures") * p, spread)
    return scored.select(
        "window_start", "window_end", "vend_id", "seizures", "answered", "asr",
        p.alias("baseline_asr"), z.alias("z_score"),
        F.coalesce(binomial_tail(F.col("answered"), F.col("seizures"), p) <= tail_limit, F.lit(False)).alias("flagged"))
