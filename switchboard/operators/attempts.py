"""Expansion of a call into its ordered routing attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.early_events import early_event_pairs


def add_pairs(calls: DataFrame) -> DataFrame:
    """Add ``pairs``: the valid (trunk, cause) pairs of earlier attempts."""
    return calls.withColumn("pairs", early_event_pairs("early_events"))


def expand_attempts(calls: DataFrame) -> DataFrame:
    """One row per earlier attempt in order, then the final attempt.

    Needs ``pairs``, ``i_pdd`` and ``e_pdd`` on the calls.  Early rows take
    ``e_tg_id`` and ``e_rel_cause`` from their pair and carry no delay or
    duration; the final row keeps the record's values and is connected
    exactly when the call status is ``S``.  ``route`` numbers rows 1..n with no
    gap.  A generator, not a window: no shuffle.
    """
    early = F.transform(F.col("pairs"), lambda p: F.struct(
        p["trunk"].alias("trunk"), p["cause"].alias("cause"), F.lit(True).alias("early")))
    final = F.array(F.struct(F.col("e_tg_id").alias("trunk"), F.col("e_rel_cause").alias("cause"),
                             F.lit(False).alias("early")))
    others = [c for c in calls.columns if c not in ("pairs", "e_tg_id", "e_rel_cause")]
    exploded = calls.select(*others, F.posexplode(F.concat(early, final)).alias("_pos", "_att"))
    is_early = F.col("_att.early")
    return (exploded.withColumns({
        "route": (F.col("_pos") + 1).cast("int"),
        "early_event": is_early,
        "connect": ~is_early & (F.col("call_status") == F.lit("S")),
        "e_tg_id": F.col("_att.trunk"),
        "e_rel_cause": F.col("_att.cause"),
        "i_pdd": F.when(is_early, F.lit(0).cast("bigint")).otherwise(F.col("i_pdd")),
        "e_pdd": F.when(is_early, F.lit(0).cast("bigint")).otherwise(F.col("e_pdd")),
        "call_duration_cust": F.when(is_early, F.lit(0.0).cast("float")).otherwise(F.col("call_duration_cust")),
    }).drop("_pos", "_att"))
