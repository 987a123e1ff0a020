"""Earlier routing attempts from the ``Early_events`` text.

The text holds one ``<G N="HC" ...>`` chunk per failed attempt.  Extraction is
substring scanning, not XML parsing: a chunk runs to the next marker and may
contain other tags; the first ``TG="`` (``OTG="`` included) and the first
``Cause="`` of the chunk give the trunk and cause.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.operators.parse import INTEGER_TEXT, sql_text

MARKER = '<G N="HC"'
TRUNK_PATTERN = 'TG="([^"]*)"'
CAUSE_PATTERN = 'Cause="([^"]*)"'

PAIR_TYPE = "array<struct<trunk:int,cause:int>>"


def _int32_sql(text: str) -> str:
    """Optionally signed ASCII digits within 32-bit range, else NULL."""
    return f"CASE WHEN {text} RLIKE {sql_text(INTEGER_TEXT)} THEN try_cast({text} AS INT) END"


def early_event_pairs(early_events: str = "early_events") -> Column:
    """``array<struct<trunk:int, cause:int>>`` of valid attempts, in text order.

    A chunk is skipped when a value is missing, unterminated or not a 32-bit
    integer; skipped chunks leave no gap.  Written zeros are kept.  NULL or
    empty text gives an empty array.
    """
    trunk = f"regexp_extract(c, {sql_text(TRUNK_PATTERN)}, 1)"
    cause = f"regexp_extract(c, {sql_text(CAUSE_PATTERN)}, 1)"
    chunks = f"filter(split(coalesce(`{early_events}`, ''), {sql_text(MARKER)}, -1), (x, i) -> i > 0)"
    pairs = (f"transform({chunks}, c -> named_struct('trunk', {_int32_sql(trunk)}, "
             f"'cause', {_int32_sql(cause)}))")
    return F.expr(f"filter({pairs}, p -> p.trunk IS NOT NULL AND p.cause IS NOT NULL)")
