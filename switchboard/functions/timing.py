"""Signalling-time expressions: post-dial delay, event clock and calendar labels.

Calendar arithmetic is done on epoch microseconds so results do not depend on
the session time zone.  Local labels shift an instant into a named zone with
``from_utc_timestamp`` first; that shift is also session-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
DEFAULT_LOCAL_TZ = "America/Chicago"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delay_ms(start: str | Column, *ends: str | Column) -> Column:
    """First non-NULL of ``ends`` minus ``start`` in whole milliseconds; 0 when undefined.

    Negative delays are kept: they expose clock skew between signalling cards.
    """
    end = F.coalesce(*[_col(e) for e in ends]) if len(ends) > 1 else _col(ends[0])
    return F.coalesce(F.unix_millis(end) - F.unix_millis(_col(start)), F.lit(0).cast("bigint"))


def ingress_pdd(i_iam_t="i_iam_t", i_acm_t="i_acm_t", e_setup_t="e_setup_t", i_rel_t="i_rel_t") -> Column:
    """Ingress post-dial delay: ringing (or egress setup, or release) after call start."""
    return delay_ms(i_iam_t, i_acm_t, e_setup_t, i_rel_t)


def egress_pdd(e_setup_t="e_setup_t", e_acm_t="e_acm_t", e_rel_t="e_rel_t") -> Column:
    """Egress post-dial delay: egress ringing (or release) after egress setup."""
    return delay_ms(e_setup_t, e_acm_t, e_rel_t)


def call_end_time(start: str | Column = "i_iam_t", duration_s: str | Column = "call_duration_cust") -> Column:
    """Call start plus its duration truncated toward zero to whole seconds."""
    seconds = F.coalesce(_col(duration_s), F.lit(0.0)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, _col(start))


def processing_time(now=None) -> Column:
    """The wall clock of the run; one instant per query or micro-batch."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _epoch_day(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_epoch_day(F.unix_micros(_col(ts))))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def local_wall_micros(ts: str | Column, tz: str = DEFAULT_LOCAL_TZ) -> Column:
    """Epoch microseconds of the local wall-clock reading of ``ts`` in ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: str | Column, tz: str = DEFAULT_LOCAL_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.date_from_unix_date(_epoch_day(local_wall_micros(ts, tz)))


def time_bucket(ts: str | Column, tz: str = DEFAULT_LOCAL_TZ, base: int = 0) -> Column:
    """Quarter-hour of the local day: ``hour * 4 + minute // 15 + base``.

    The repeated hour at the end of daylight saving maps two instants to one
    label, so aggregate on UTC windows and use this only as a label.
    """
    of_day = F.pmod(local_wall_micros(ts, tz), F.lit(MICROS_PER_DAY))
    return (F.floor(of_day / F.lit(15 * MICROS_PER_MINUTE)) + F.lit(base)).cast("int")
