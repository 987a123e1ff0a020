"""Builders for small switch-record lines used in the tests (all values made up)."""

from __future__ import annotations

from switchboard.layout import CDR_FIELDS

POSITIONS = {name.lower(): i for i, (name, _) in enumerate(CDR_FIELDS)}

BASE = {
    "cdr_seq": "1", "file_seq": "7", "call_status": "S", "cpn": "3125550000", "cn": "",
    "dn": "2145551234", "addr_nature": "3", "i_tg_id": "1001", "i_iam_t": "2025-11-01+10:00:00.0",
    "i_acm_t": "2025-11-01+10:00:02.5", "r_lrn": "", "i_rel_t": "2025-11-01+10:01:40.0",
    "i_rel_cause": "16", "e_tg_id": "2001", "e_setup_t": "2025-11-01+10:00:00.1",
    "e_acm_t": "2025-11-01+10:00:02.4", "e_rel_t": "2025-11-01+10:01:39.9", "e_rel_cause": "16",
    "i_jip": "", "early_events": "", "call_duration_cust": "97.5",
}


def line(n_fields: int = 162, **fields) -> str:
    """A ';'-separated record with ``fields`` (lower-case names) at their positions."""
    tokens = [""] * n_fields
    for name, value in {**BASE, **fields}.items():
        pos = POSITIONS[name]
        if pos < n_fields:
            tokens[pos] = value
    return ";".join(tokens)


def messages(spark, texts: list[str], key: str | None = "sw01/F1.cdr"):
    """A message table with one row per text, offsets 0..n-1 in partition 0."""
    import datetime as dt
    rows = [(0, i, key, dt.datetime(2025, 11, 1, 12, 0, 0), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_key string, "
                                       "msg_ts timestamp, line string")
