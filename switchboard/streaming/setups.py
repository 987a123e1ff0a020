"""Vendor setups joined with the records of their calls while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.plans.core import kept_calls

SETUP_SCHEMA = "file_seq bigint, cdr_seq bigint, attempt_no int, vendor_trunk_id bigint, setup_ts timestamp"
MATCH_SCHEMA = ("file_seq bigint, cdr_seq bigint, attempt_no int, call_status string, i_iam_t timestamp, "
                "vendor_trunk_id bigint, setup_ts timestamp, wait_ms double")
LATENESS = "49 hours"  # records come up to 48 hours late


def match_setups(lines: DataFrame, setups: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each setup with the call it belongs to: the same record numbers, and at most an hour apart.

    Both sides may be streams; whichever arrives first waits for the other.  A row is
    forgotten, and one that comes later ignored, once it is ``lateness`` older than the
    newest of the side that lags behind.  Repeated records and setups count once: copies
    have the same time, so a copy that comes after the first was forgotten is ignored,
    too.  Rows without a time match nothing.
    """
    calls = (kept_calls(lines).select("file_seq", "cdr_seq", "call_status", "i_iam_t").where("i_iam_t IS NOT NULL")
             .withWatermark("i_iam_t", lateness).dropDuplicates())
    tried = (setups.where("setup_ts IS NOT NULL").withWatermark("setup_ts", lateness)
             .dropDuplicates(["file_seq", "cdr_seq", "attempt_no", "setup_ts"]))
    same_call = F.expr("c.file_seq = s.file_seq AND c.cdr_seq = s.cdr_seq AND s.setup_ts >= c.i_iam_t - INTERVAL 1 HOUR "
                       "AND s.setup_ts <= c.i_iam_t + INTERVAL 1 HOUR")
    return calls.alias("c").join(tried.alias("s"), same_call).select(
        "c.file_seq", "c.cdr_seq", "attempt_no", "call_status", "i_iam_t", "vendor_trunk_id", "setup_ts",
        ((F.unix_micros("setup_ts") - F.unix_micros("i_iam_t")) / 1000).alias("wait_ms"))
