"""Record-level queries: parsing, status filter, numbers, delays and attempts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.early_events import early_event_pairs
from switchboard.functions.numbers import area_of_number, npanxx
from switchboard.functions import timing
from switchboard.functions.timing import MICROS_PER_HOUR, local_date
from switchboard.layout import CDR_FIELDS, FIELD_DEFAULTS, KEEP_FIELDS
from switchboard.operators import parse
from switchboard.operators.attempts import add_pairs, expand_attempts as expand
from switchboard.operators.calls import destination
from switchboard.operators.lookups import sized_broadcast
from switchboard.operators.ordinals import with_ordinal, with_total
from switchboard.plans.core import MESSAGE_KEYS, add_delays_and_clock, folder_calls, kept_calls
from switchboard.sinks.quarantine import Quarantine
from switchboard.sources.tables import read_lines
from switchboard.sources.topic import topic_dir

RECORD_COLUMNS = (
    "topic_partition", "msg_offset", "cdr_seq", "file_seq", "call_status", "cpn", "cn", "dn",
    "addr_nature", "i_tg_id", "i_iam_t", "i_acm_t", "r_lrn", "i_rel_t", "i_rel_cause", "e_tg_id",
    "e_setup_t", "e_acm_t", "e_rel_t", "e_rel_cause", "i_jip", "early_events", "call_duration_cust",
)


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed kept fields of every line that parses."""
    return parse.parse_records(read_lines(spark, folder)).select(*RECORD_COLUMNS)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the layout cannot parse, unchanged, with the first reason: written to quarantine and read back."""
    quarantine = Quarantine(spark, topic_dir(spark, "parse_rejects", folder))
    quarantine.put(parse.parse_rejects(read_lines(spark, folder)), "all")
    return quarantine.rejects()


def select_input_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse with the layout and keep-list passed as parameters."""
    return parse.select_input_fields(read_lines(spark, folder), CDR_FIELDS, KEEP_FIELDS,
                                     FIELD_DEFAULTS).select(*RECORD_COLUMNS)


def filter_call_status(spark: SparkSession, folder: str) -> DataFrame:
    """Calls with status S or U, with originating and terminating numbers."""
    return folder_calls(spark, folder).select(*RECORD_COLUMNS, "orig_number", "term_number")


def split_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic or international branch of every kept call."""
    return folder_calls(spark, folder).select(*MESSAGE_KEYS, "addr_nature", destination().alias("destination"))


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records per exact call-status text, and whether the filter keeps it."""
    records = parse.parse_records(read_lines(spark, folder))
    return (records.groupBy("call_status").agg(F.count("*").alias("records"))
            .withColumn("kept", F.col("call_status").isin("S", "U")))


def call_end_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event clock of each kept call: start plus whole seconds of duration."""
    calls = folder_calls(spark, folder)
    return calls.select(*MESSAGE_KEYS, "i_iam_t", timing.call_end_time().alias("call_end"))


def processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept call stamped with the run's wall clock (one instant per run)."""
    return folder_calls(spark, folder).select(*MESSAGE_KEYS, timing.processing_time().alias("call_ts"))


def time_bucket(spark: SparkSession, folder: str, tz: str = "America/Chicago") -> DataFrame:
    """Local quarter-hour label (0..95) and local date of each call's event time."""
    calls = folder_calls(spark, folder).withColumn("call_ts", timing.call_end_time())
    return calls.select(*MESSAGE_KEYS, "call_ts", local_date("call_ts", tz).alias("local_date"),
                        timing.time_bucket("call_ts", tz).alias("time_id"))


def post_dial_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingress and egress post-dial delay of each kept call, in milliseconds."""
    return add_delays_and_clock(folder_calls(spark, folder)).select(*MESSAGE_KEYS, "i_pdd", "e_pdd")


def npanxx_query(spark: SparkSession, folder: str) -> DataFrame:
    """NPA-NXX of domestic terminating numbers, intended and as originally coded."""
    calls = folder_calls(spark, folder).where(F.col("addr_nature").eqNullSafe("3"))
    return calls.select(*MESSAGE_KEYS, "term_number", npanxx("term_number").alias("npanxx"),
                        npanxx("term_number", as_coded=True).alias("npanxx_as_coded"))


def parse_early_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered (trunk, cause) pairs of each call's earlier routing attempts."""
    return folder_calls(spark, folder).select(*MESSAGE_KEYS, early_event_pairs("early_events").alias("pairs"))


def expand_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per routing attempt of every kept call."""
    rows = expand(add_pairs(add_delays_and_clock(folder_calls(spark, folder))))
    return rows.select(*MESSAGE_KEYS, "route", "early_event", "connect", "e_tg_id", "e_rel_cause",
                       "i_pdd", "e_pdd", "call_duration_cust")


def hot_trunk_share(spark: SparkSession, folder: str) -> DataFrame:
    """Ingress trunk groups ranked by their share of kept calls."""
    calls = folder_calls(spark, folder)
    per_trunk = calls.groupBy("i_tg_id").agg(F.count("*").alias("calls"))
    total = per_trunk.agg(F.sum("calls").alias("n"))
    shared = with_total(per_trunk, total, "_all").withColumn("share", F.col("calls") / F.col("_all"))
    ranked = with_ordinal(shared, [F.col("calls").desc(), F.col("i_tg_id").asc()], "rank_no")
    return ranked.select("i_tg_id", "calls", "share", F.col("rank_no").cast("int"))


def ported_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of domestic calls whose routing number replaced the dialed number, per area."""
    calls = folder_calls(spark, folder).where(F.col("addr_nature").eqNullSafe("3"))
    return (calls.groupBy(area_of_number("term_number").alias("area"))
            .agg(F.count("*").alias("calls"), F.count_if(F.col("r_lrn") != F.lit("")).alias("ported"))
            .withColumn("share", F.col("ported") / F.col("calls")))


def negative_pdd_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Per switch file, calls with a negative post-dial delay and the worst values."""
    calls = add_delays_and_clock(folder_calls(spark, folder))
    neg = calls.where((F.col("i_pdd") < 0) | (F.col("e_pdd") < 0))
    return neg.groupBy("msg_key").agg(F.count("*").alias("calls"), F.min("i_pdd").alias("min_i_pdd"),
                                      F.min("e_pdd").alias("min_e_pdd"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept calls by whole hours between call end and message arrival."""
    calls = folder_calls(spark, folder).where(F.col("i_iam_t").isNotNull())
    lag = F.unix_micros("msg_ts") - F.unix_micros(timing.call_end_time())
    return (calls.groupBy(F.floor(lag / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("lag_hours"))
            .agg(F.count("*").alias("calls")))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered in two or more messages.

    Only two hashes per line are shuffled to find candidates, and the texts
    are then grouped exactly, so a hash collision can add a candidate but
    never a wrong row.  The repeated-hash set is persisted and counted: under
    the broadcast row limit the candidate filter is a broadcast semi-join and
    no text leaves its task except for candidate lines; above it the
    semi-join shuffles (each text moves once, as a plain group-by would).
    """
    lines = read_lines(spark, folder).where(F.col("line") != F.lit(""))
    hashed = lines.withColumns({"_h1": F.xxhash64("line"), "_h2": F.hash("line"), "_len": F.length("line")})
    repeated = (hashed.groupBy("_h1", "_h2", "_len").agg(F.count("*").alias("_n"))
                .where(F.col("_n") >= 2).drop("_n").persist(StorageLevel.MEMORY_AND_DISK))
    candidates = hashed.join(sized_broadcast(repeated), ["_h1", "_h2", "_len"], "left_semi")
    return (candidates.groupBy("line")
            .agg(F.count("*").alias("copies"), F.min("msg_ts").alias("first_msg_ts"),
                 F.max("msg_ts").alias("last_msg_ts"))
            .where(F.col("copies") >= 2))


def top_called_numbers_approx(spark: SparkSession, folder: str, min_share: float = 0.0005) -> DataFrame:
    """Terminating numbers holding at least ``min_share`` of kept calls.

    Counts are exact (a partial-aggregated group-by); the threshold sits
    between the must-report and must-not-report shares.
    """
    calls = folder_calls(spark, folder)
    per_number = calls.groupBy("term_number").agg(F.count("*").alias("calls"))
    total = per_number.agg(F.sum("calls").alias("n"))
    return (with_total(per_number, total, "_n").where(F.col("calls") >= F.col("_n") * F.lit(min_share))
            .select("term_number", "calls"))


REDIAL_GAP_MICROS = 5 * 60 * 1_000_000


def redial_sessions(spark: SparkSession, folder: str, gap_micros: int = REDIAL_GAP_MICROS) -> DataFrame:
    """Sessions of repeated calls between the same two numbers, split by gaps over 5 minutes."""
    return sessionize_calls(folder_calls(spark, folder), gap_micros)


def sessionize_calls(calls: DataFrame, gap_micros: int = REDIAL_GAP_MICROS) -> DataFrame:
    """One row per redial session of kept calls with a seizure time.

    Skew-safe sessionization: calls are bucketed into gap-wide time buckets
    per number pair and reduced there (partial aggregation, so a hot pair is
    combined before the shuffle).  Only the earliest call of a bucket can
    open a session (any other has a predecessor less than one gap before
    it), and it does exactly when the bucket before it ended more than a gap
    earlier.  Session totals are sums of bucket totals, so the calls are
    never joined back; the per-bucket table is bounded by time span, not
    call volume.  Number pairs match null-safely.
    """
    pair = ["orig_number", "term_number"]
    answered = F.col("call_status") == "S"
    last_key = F.struct(F.col("_t"), F.col("file_seq"), F.col("cdr_seq"))
    timed = (calls.where(F.col("i_iam_t").isNotNull())
             .withColumn("_t", F.unix_micros("i_iam_t"))
             .withColumn("_b", F.floor(F.col("_t") / F.lit(gap_micros)).cast("bigint")))
    buckets = timed.groupBy(*pair, "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count("*").alias("_calls"),
        F.count_if(answered).alias("_answered"), F.max(last_key).alias("_last_key"),
        F.max_by(answered, last_key).alias("_last_answered"))
    by_time = Window.partitionBy(*pair).orderBy("_b")
    gap = F.col("_first") - F.lag("_last").over(by_time)
    flagged = buckets.withColumn("_start", F.when(gap.isNull() | (gap > gap_micros), F.col("_first")))
    in_order = by_time.rowsBetween(Window.unboundedPreceding, 0)
    sessions = flagged.withColumn("_session", F.last("_start", ignorenulls=True).over(in_order))
    return (sessions.groupBy(*pair, "_session")
            .agg(F.sum("_calls").alias("calls"), F.sum("_answered").alias("answered"),
                 F.max_by(F.col("_last_answered"), F.col("_last_key")).alias("last_answered"))
            .select(*pair, F.timestamp_micros("_session").alias("session_start"), "calls", "answered",
                    "last_answered"))
