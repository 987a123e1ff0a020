"""The line-to-fact chain, as composable DataFrame transformations.

::

    lines -> parse -> status S/U -> numbers -> destination + geography
          -> delays, event clock -> customer and ingress release keys
          -> one row per routing attempt -> vendor and egress release keys

Everything up to the attempt rows is a narrow transformation of the message
partition plus broadcast lookups of the measured dimension maps, so the
whole chain runs as one stage per input split.  The same functions serve
batch tables, file backfills and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.timing import call_end_time, egress_pdd, ingress_pdd, processing_time
from switchboard.layout import DEFAULT_LAYOUT, Layout
from switchboard.operators.attempts import add_pairs, expand_attempts
from switchboard.operators.calls import filter_call_status
from switchboard.operators.geography import locate_calls
from switchboard.operators.lookups import lookup
from switchboard.operators.parse import parse_records, records_of
from switchboard.sources.dimensions import Dimensions, load_dimensions
from switchboard.sources.tables import read_lines

MESSAGE_KEYS = ("topic_partition", "msg_offset")
FACT_COLUMNS = (
    "call_ts", "geo_id", "cust_id", "vend_id", "cust_rel_id", "vend_rel_id", "route", "connect",
    "early_event", "call_duration_cust", "i_pdd", "e_pdd", "orig_number", "term_number",
)
EVENT_CLOCK, PROCESSING_CLOCK = "event", "processing"


def kept_calls(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
               keys: tuple[str, ...] = MESSAGE_KEYS, carry: tuple[str, ...] = ("msg_key", "msg_ts")) -> DataFrame:
    """Parsed calls with status ``S`` or ``U`` and their originating/terminating numbers."""
    carry = tuple(c for c in carry if c in lines.columns)
    return filter_call_status(parse_records(lines, layout, keys=keys, carry=carry))


def kept_calls_of(parsed: DataFrame, layout: Layout = DEFAULT_LAYOUT, keys: tuple[str, ...] = MESSAGE_KEYS,
                  carry: tuple[str, ...] = ("msg_key", "msg_ts")) -> DataFrame:
    """As :func:`kept_calls`, from lines already run through ``parse_lines``."""
    carry = tuple(c for c in carry if c in parsed.columns)
    return filter_call_status(records_of(parsed, layout, keys, carry))


def add_delays_and_clock(calls: DataFrame, clock: str = EVENT_CLOCK, now=None) -> DataFrame:
    """Add ``i_pdd``, ``e_pdd`` and ``call_ts``.

    ``clock='event'`` sets ``call_ts`` to call start plus whole seconds of
    duration; ``clock='processing'`` to the wall clock of the run.
    """
    if clock == EVENT_CLOCK:
        ts = call_end_time("i_iam_t", "call_duration_cust")
    elif clock == PROCESSING_CLOCK:
        ts = processing_time(now)
    else:
        raise ValueError(f"unknown clock {clock!r}")
    return calls.withColumns({"i_pdd": ingress_pdd(), "e_pdd": egress_pdd(), "call_ts": ts})


def enrich_calls(calls: DataFrame, dims: Dimensions, *, clock: str = EVENT_CLOCK, now=None,
                 as_coded: bool = False) -> DataFrame:
    """Per-call enrichment, done before expansion so it runs once per call."""
    located = locate_calls(calls, dims.geo_keys, dims.geo_lengths, as_coded)
    timed = add_delays_and_clock(located, clock, now)
    with_cust = lookup(timed, "i_tg_id", dims.customer, "cust_id", dims.rows.get("customer"))
    with_rel = lookup(with_cust, "i_rel_cause", dims.release_code, "cust_rel_id", dims.rows.get("release_code"))
    return add_pairs(with_rel)


def attempts_from_calls(enriched: DataFrame, dims: Dimensions) -> DataFrame:
    """Expand enriched calls into attempt rows and resolve the per-attempt keys."""
    rows = expand_attempts(enriched)
    rows = lookup(rows, "e_tg_id", dims.vendor, "vend_id", dims.rows.get("vendor"))
    return lookup(rows, "e_rel_cause", dims.release_code, "vend_rel_id", dims.rows.get("release_code"))


def attempt_rows(lines: DataFrame, dims: Dimensions, *, layout: Layout = DEFAULT_LAYOUT,
                 keys: tuple[str, ...] = MESSAGE_KEYS, clock: str = EVENT_CLOCK, now=None,
                 as_coded: bool = False) -> DataFrame:
    """Lines to fully enriched attempt rows (every call column kept)."""
    calls = kept_calls(lines, layout, keys)
    return attempts_from_calls(enrich_calls(calls, dims, clock=clock, now=now, as_coded=as_coded), dims)


def fact_projection(attempts: DataFrame, keys: tuple[str, ...] = MESSAGE_KEYS) -> DataFrame:
    """The 14 fact columns in order, after the message keys."""
    return attempts.select(*keys, *FACT_COLUMNS)


# ---------------------------------------------------------------- folder inputs

def folder_calls(spark: SparkSession, folder: str) -> DataFrame:
    return kept_calls(read_lines(spark, folder))


def folder_attempts(spark: SparkSession, folder: str, dims: Dimensions | None = None) -> DataFrame:
    """All enriched attempt rows of a folder's messages."""
    dims = dims or load_dimensions(spark, folder)
    return attempt_rows(read_lines(spark, folder), dims)


def folder_facts(spark: SparkSession, folder: str, dims: Dimensions | None = None) -> DataFrame:
    return fact_projection(folder_attempts(spark, folder, dims))


def final_rows(attempts: DataFrame) -> DataFrame:
    """The last attempt of every call: one row per kept call."""
    return attempts.where(~F.col("early_event"))
