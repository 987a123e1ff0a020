"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one complete statement over the input tables registered as
views under their names.  It is written independently of the Spark plans:
lines are split with ``string_split`` and typed with ``TRY_CAST``, prefixes
are matched with ``starts_with`` and the longest kept with ``arg_max``, and
attempts are built with ``unnest`` and ``row_number``.  Tests run both and
compare results.  Times are naive UTC timestamps.
"""

from __future__ import annotations

_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2}\\+[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,3})?'"


def _ok_num(x: str, sql_type: str, pattern: str) -> str:
    return f"({x} = '' OR (regexp_full_match({x}, {pattern}) AND TRY_CAST({x} AS {sql_type}) IS NOT NULL))"


def _ok_ts(x: str) -> str:
    return f"({x} = '' OR (regexp_full_match({x}, {_TS}) AND TRY_CAST(replace({x}, '+', ' ') AS TIMESTAMP) IS NOT NULL))"


def _num(x: str, sql_type: str, default: str) -> str:
    return f"CAST(CASE WHEN {x} = '' THEN {default} ELSE TRY_CAST({x} AS {sql_type}) END AS {sql_type})"


def _ts(x: str) -> str:
    return f"CASE WHEN {x} = '' THEN NULL ELSE TRY_CAST(replace({x}, '+', ' ') AS TIMESTAMP) END"


# Field positions (1-based list index = 0-based field position + 1).
_POS = {
    "cdr_seq": 2, "file_seq": 3, "call_status": 7, "cpn": 9, "cn": 10, "dn": 11, "addr_nature": 12,
    "i_tg_id": 20, "i_iam_t": 21, "i_acm_t": 29, "r_lrn": 32, "i_rel_t": 34, "i_rel_cause": 36,
    "e_tg_id": 40, "e_setup_t": 41, "e_acm_t": 49, "e_rel_t": 51, "e_rel_cause": 53, "i_jip": 72,
    "early_events": 132, "call_duration_cust": 137,
}
_LONGS = ("cdr_seq", "file_seq")
_INTS = ("i_tg_id", "i_rel_cause", "e_tg_id", "e_rel_cause")
_TIMES = ("i_iam_t", "i_acm_t", "i_rel_t", "e_setup_t", "e_acm_t", "e_rel_t")


def _record_select() -> tuple[str, str]:
    cols, checks = [], []
    for name, pos in _POS.items():
        tok = f"t[{pos}]"
        if name in _LONGS:
            cols.append(f"{_num(tok, 'BIGINT', 'NULL')} AS {name}")
            checks.append(_ok_num(tok, "BIGINT", _INT))
        elif name in _INTS:
            cols.append(f"{_num(tok, 'INTEGER', '0')} AS {name}")
            checks.append(_ok_num(tok, "INTEGER", _INT))
        elif name in _TIMES:
            cols.append(f"{_ts(tok)} AS {name}")
            checks.append(_ok_ts(tok))
        elif name == "call_duration_cust":
            cols.append(f"{_num(tok, 'FLOAT', '0.0')} AS {name}")
            checks.append(_ok_num(tok, "FLOAT", _DEC))
        elif name in ("cpn", "dn"):
            cols.append(f"CASE WHEN {tok} = '' THEN '0' ELSE {tok} END AS {name}")
        else:
            cols.append(f"{tok} AS {name}")
    return ",\n    ".join(cols), " AND ".join(checks)


_COLS, _CHECKS = _record_select()

RECORD_COLUMNS = ("topic_partition, msg_offset, cdr_seq, file_seq, call_status, cpn, cn, dn, addr_nature, "
                  "i_tg_id, i_iam_t, i_acm_t, r_lrn, i_rel_t, i_rel_cause, e_tg_id, e_setup_t, e_acm_t, "
                  "e_rel_t, e_rel_cause, i_jip, early_events, call_duration_cust")

# Parsed records, kept calls with numbers, delays, event clock and geography.
CALLS_CTE = f"""
tok AS (
  SELECT topic_partition, msg_offset, msg_key, timezone('UTC', msg_ts) AS msg_ts, line,
         string_split(line, ';') AS t
  FROM cdr_lines
),
parsed AS (
  SELECT *, len(t) >= 137 AND {_CHECKS} AS ok FROM tok
),
rec AS (
  SELECT topic_partition, msg_offset, msg_key, msg_ts,
    {_COLS}
  FROM parsed WHERE ok
),
kept AS (
  SELECT *, CASE WHEN cn = '' THEN cpn ELSE cn END AS orig_number,
            CASE WHEN r_lrn = '' THEN dn ELSE r_lrn END AS term_number
  FROM rec WHERE call_status IN ('S', 'U')
),
calls0 AS (
  SELECT *,
    addr_nature = '3' AS is_dom,
    CASE WHEN length(term_number) = 11 AND left(term_number, 1) = '1' THEN substr(term_number, 2, 6)
         WHEN length(term_number) = 10 AND left(term_number, 1) <> '1' THEN substr(term_number, 1, 6)
         ELSE '0' END AS npanxx,
    CASE WHEN length(term_number) = 10 THEN substr(term_number, 1, 6) ELSE '0' END AS npanxx_as_coded,
    COALESCE(epoch_ms(COALESCE(i_acm_t, e_setup_t, i_rel_t)) - epoch_ms(i_iam_t), 0) AS i_pdd,
    COALESCE(epoch_ms(COALESCE(e_acm_t, e_rel_t)) - epoch_ms(e_setup_t), 0) AS e_pdd,
    i_iam_t + to_seconds(CAST(trunc(call_duration_cust) AS BIGINT)) AS call_ts
  FROM kept
),
dom_keys AS (
  SELECT npanxx AS k, min(geo_id) AS v FROM geography_dim
  WHERE dial_code = '1' AND npanxx IS NOT NULL AND trim(npanxx) <> '' GROUP BY npanxx
),
int_keys AS (
  SELECT dial_code AS k, min(geo_id) AS v FROM geography_dim
  WHERE dial_code > '1' AND trim(dial_code) <> '' GROUP BY dial_code
),
geo_hit AS (
  SELECT c.topic_partition, c.msg_offset, arg_max(k.v, length(k.k)) AS geo_id
  FROM calls0 c JOIN dom_keys k ON c.is_dom AND length(c.npanxx) >= 2 AND starts_with(c.npanxx, k.k)
  GROUP BY c.topic_partition, c.msg_offset
  UNION ALL
  SELECT c.topic_partition, c.msg_offset, arg_max(k.v, length(k.k)) AS geo_id
  FROM calls0 c JOIN int_keys k ON NOT c.is_dom AND length(c.term_number) >= 2 AND starts_with(c.term_number, k.k)
  GROUP BY c.topic_partition, c.msg_offset
),
calls AS (
  SELECT c.*, COALESCE(g.geo_id, 0) AS geo_id,
         CASE WHEN c.is_dom THEN 'domestic' ELSE 'international' END AS destination
  FROM calls0 c LEFT JOIN geo_hit g USING (topic_partition, msg_offset)
)"""

# Earlier attempts, attempt rows and dimension keys.
FACTS_CTE = CALLS_CTE + """,
chunks AS (
  SELECT topic_partition, msg_offset, UNNEST(ch) AS chunk, generate_subscripts(ch, 1) AS idx
  FROM (SELECT topic_partition, msg_offset,
               list_slice(string_split(early_events, '<G N="HC"'), 2, 1000000) AS ch FROM calls)
),
pair_text AS (
  SELECT *, regexp_extract(chunk, 'TG="([^"]*)"', 1) AS tt, regexp_extract(chunk, 'Cause="([^"]*)"', 1) AS cc
  FROM chunks
),
pairs AS (
  SELECT topic_partition, msg_offset, idx, TRY_CAST(tt AS INTEGER) AS trunk, TRY_CAST(cc AS INTEGER) AS cause,
         row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY idx) AS route
  FROM pair_text
  WHERE regexp_full_match(tt, '[+-]?[0-9]+') AND regexp_full_match(cc, '[+-]?[0-9]+')
    AND TRY_CAST(tt AS INTEGER) IS NOT NULL AND TRY_CAST(cc AS INTEGER) IS NOT NULL
),
pair_count AS (SELECT topic_partition, msg_offset, count(*) AS k FROM pairs GROUP BY ALL),
att AS (
  SELECT c.*, CAST(p.route AS INTEGER) AS route, true AS early_event, false AS connect,
         p.trunk AS a_tg, p.cause AS a_cause, CAST(0 AS BIGINT) AS a_i_pdd, CAST(0 AS BIGINT) AS a_e_pdd,
         CAST(0.0 AS FLOAT) AS a_dur
  FROM calls c JOIN pairs p USING (topic_partition, msg_offset)
  UNION ALL
  SELECT c.*, CAST(COALESCE(n.k, 0) + 1 AS INTEGER), false, c.call_status = 'S',
         c.e_tg_id, c.e_rel_cause, c.i_pdd, c.e_pdd, c.call_duration_cust
  FROM calls c LEFT JOIN pair_count n USING (topic_partition, msg_offset)
),
cust_map AS (SELECT customer_trunk_id AS k, max(COALESCE(cust_id, 0)) AS id FROM customer_dim
             WHERE customer_trunk_id IS NOT NULL GROUP BY 1),
vend_map AS (SELECT vendor_trunk_id AS k, max(COALESCE(vend_id, 0)) AS id FROM vendor_dim
             WHERE vendor_trunk_id IS NOT NULL GROUP BY 1),
rel_map AS (SELECT release_code_number AS k, max(COALESCE(rel_code_id, 0)) AS id FROM release_code_dim
            WHERE release_code_number IS NOT NULL GROUP BY 1),
facts AS (
  SELECT a.topic_partition, a.msg_offset, a.call_ts, a.geo_id,
         COALESCE(cm.id, 0) AS cust_id, COALESCE(vm.id, 0) AS vend_id,
         COALESCE(r1.id, 0) AS cust_rel_id, COALESCE(r2.id, 0) AS vend_rel_id,
         a.route, a.connect, a.early_event, a.a_dur AS call_duration_cust, a.a_i_pdd AS i_pdd,
         a.a_e_pdd AS e_pdd, a.orig_number, a.term_number,
         a.file_seq, a.cdr_seq, a.call_status, a.i_tg_id, a.a_tg AS e_tg_id, a.i_rel_cause,
         a.a_cause AS e_rel_cause, a.destination, a.addr_nature, a.npanxx, a.i_iam_t, a.msg_key
  FROM att a
  LEFT JOIN cust_map cm ON cm.k = a.i_tg_id
  LEFT JOIN vend_map vm ON vm.k = a.a_tg
  LEFT JOIN rel_map r1 ON r1.k = a.i_rel_cause
  LEFT JOIN rel_map r2 ON r2.k = a.a_cause
)"""

FACT_COLUMNS = ("topic_partition, msg_offset, call_ts, geo_id, cust_id, vend_id, cust_rel_id, vend_rel_id, "
                "route, connect, early_event, call_duration_cust, i_pdd, e_pdd, orig_number, term_number")

_SUBSCRIBER = "(1, 17, 18, 19, 21, 28)"

PARSE_RECORDS_SQL = f"WITH {CALLS_CTE} SELECT {RECORD_COLUMNS} FROM rec"

FILTER_CALL_STATUS_SQL = f"WITH {CALLS_CTE} SELECT {RECORD_COLUMNS}, orig_number, term_number FROM kept"

SPLIT_BY_DESTINATION_SQL = f"""WITH {CALLS_CTE}
SELECT topic_partition, msg_offset, addr_nature, destination FROM calls"""

STATUS_MIX_SQL = f"""WITH {CALLS_CTE}
SELECT call_status, count(*) AS records, call_status IN ('S', 'U') AS kept FROM rec GROUP BY call_status"""

CALL_END_TIME_SQL = f"""WITH {CALLS_CTE}
SELECT topic_partition, msg_offset, i_iam_t, call_ts AS call_end FROM calls"""

POST_DIAL_DELAY_SQL = f"WITH {CALLS_CTE} SELECT topic_partition, msg_offset, i_pdd, e_pdd FROM calls"

NPANXX_SQL = f"""WITH {CALLS_CTE}
SELECT topic_partition, msg_offset, term_number, npanxx, npanxx_as_coded FROM calls WHERE is_dom"""

EXPAND_ATTEMPTS_SQL = f"""WITH {FACTS_CTE}
SELECT topic_partition, msg_offset, route, early_event, connect, e_tg_id, e_rel_cause, i_pdd, e_pdd,
       call_duration_cust
FROM facts"""

CDR_FACT_BATCH_SQL = f"WITH {FACTS_CTE} SELECT {FACT_COLUMNS} FROM facts"

LONGEST_PREFIX_JOIN_SQL = f"""WITH {CALLS_CTE},
all_keys AS (SELECT dial_code AS k, min(geo_id) AS v FROM geography_dim
             WHERE dial_code IS NOT NULL AND trim(dial_code) <> '' GROUP BY dial_code),
hit AS (
  SELECT c.topic_partition, c.msg_offset, arg_max(k.k, length(k.k)) AS matched_key,
         arg_max(k.v, length(k.k)) AS mapped_id
  FROM calls c JOIN all_keys k ON length(c.term_number) >= 2 AND starts_with(c.term_number, k.k)
  GROUP BY c.topic_partition, c.msg_offset
)
SELECT c.topic_partition, c.msg_offset, c.term_number AS probe, h.matched_key, COALESCE(h.mapped_id, 0) AS mapped_id
FROM calls c LEFT JOIN hit h USING (topic_partition, msg_offset)"""

GEO_DOMESTIC_SQL = f"""WITH {CALLS_CTE},
coded AS (
  SELECT c.topic_partition, c.msg_offset, arg_max(k.v, length(k.k)) AS geo_id
  FROM calls c JOIN dom_keys k ON c.is_dom AND length(c.npanxx_as_coded) >= 2
       AND starts_with(c.npanxx_as_coded, k.k)
  GROUP BY c.topic_partition, c.msg_offset
)
SELECT c.topic_partition, c.msg_offset, c.npanxx, c.geo_id, COALESCE(d.geo_id, 0) AS geo_id_as_coded
FROM calls c LEFT JOIN coded d USING (topic_partition, msg_offset) WHERE c.is_dom"""

GEO_INTERNATIONAL_SQL = f"""WITH {CALLS_CTE}
SELECT topic_partition, msg_offset, term_number, geo_id FROM calls WHERE NOT is_dom"""

MERGE_DESTINATIONS_SQL = f"""WITH {CALLS_CTE}
SELECT topic_partition, msg_offset, destination, geo_id FROM calls"""

CUSTOMER_LOOKUP_SQL = f"""WITH {FACTS_CTE}
SELECT topic_partition, msg_offset, i_tg_id, cust_id FROM facts WHERE NOT early_event"""

VENDOR_LOOKUP_SQL = f"""WITH {FACTS_CTE}
SELECT topic_partition, msg_offset, route, e_tg_id, vend_id FROM facts"""

RELEASE_CODE_LOOKUP_SQL = f"""WITH {FACTS_CTE}
SELECT topic_partition, msg_offset, route, i_rel_cause, e_rel_cause, cust_rel_id, vend_rel_id FROM facts"""

ASR_VENDOR_SQL = f"""WITH {FACTS_CTE},
g AS (
  SELECT time_bucket(INTERVAL '15 minutes', call_ts) AS window_start, vend_id, count(*) AS seizures,
         count(*) FILTER (WHERE connect) AS answered,
         count(*) FILTER (WHERE NOT connect AND e_rel_cause IN {_SUBSCRIBER}) AS excluded
  FROM facts WHERE call_ts IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL '15 minutes' AS window_end, seizures, answered, excluded,
       answered / seizures AS asr,
       CASE WHEN seizures - excluded = 0 THEN NULL ELSE answered / (seizures - excluded) END AS adjusted_asr,
       vend_id
FROM g"""

ASR_CUSTOMER_SQL = f"""WITH {FACTS_CTE},
g AS (
  SELECT time_bucket(INTERVAL '15 minutes', call_ts) AS window_start, cust_id, count(*) AS seizures,
         count(*) FILTER (WHERE connect) AS answered,
         count(*) FILTER (WHERE NOT connect AND i_rel_cause IN {_SUBSCRIBER}) AS excluded
  FROM facts WHERE call_ts IS NOT NULL AND NOT early_event GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL '15 minutes' AS window_end, seizures, answered, excluded,
       answered / seizures AS asr,
       CASE WHEN seizures - excluded = 0 THEN NULL ELSE answered / (seizures - excluded) END AS adjusted_asr,
       cust_id
FROM g"""

ASR_DESTINATION_SQL = f"""WITH {FACTS_CTE},
g AS (
  SELECT time_bucket(INTERVAL '1 hour', call_ts) AS window_start, geo_id, count(*) AS seizures,
         count(*) FILTER (WHERE connect) AS answered,
         count(*) FILTER (WHERE NOT connect AND i_rel_cause IN {_SUBSCRIBER}) AS excluded
  FROM facts WHERE call_ts IS NOT NULL AND NOT early_event GROUP BY ALL
)
SELECT window_start, geo_id, seizures, answered, excluded, answered / seizures AS asr,
       CASE WHEN seizures - excluded = 0 THEN NULL ELSE answered / (seizures - excluded) END AS adjusted_asr
FROM g"""

DRILL_DOWN_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT *, CAST(call_ts AS DATE) AS call_date FROM facts)
SELECT CAST(GROUPING(call_date, cust_id, vend_id) AS INTEGER) AS grouping_level, call_date, cust_id, vend_id,
       count(*) FILTER (WHERE NOT early_event) AS calls, count(*) AS attempts,
       sum(CAST(call_duration_cust AS DOUBLE)) AS duration_s,
       avg(i_pdd) FILTER (WHERE NOT early_event) AS mean_i_pdd
FROM d GROUP BY ROLLUP (call_date, cust_id, vend_id)"""

VENDOR_SCORECARD_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(call_ts AS DATE) AS call_date, vend_id, count(*) AS attempts,
       count(*) FILTER (WHERE connect) AS answered,
       count(*) FILTER (WHERE connect) / count(*) AS asr,
       COALESCE(sum(CAST(call_duration_cust AS DOUBLE)) FILTER (WHERE connect), 0) / 60.0 AS minutes,
       avg(CAST(call_duration_cust AS DOUBLE)) FILTER (WHERE connect) AS acd_s,
       avg(e_pdd) FILTER (WHERE NOT early_event) AS mean_e_pdd
FROM facts WHERE call_ts IS NOT NULL GROUP BY ALL"""

CUSTOMER_DAILY_USAGE_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(call_ts AS DATE) AS call_date, cust_id, count(*) AS calls,
       count(*) FILTER (WHERE connect) AS answered,
       COALESCE(sum(CAST(call_duration_cust AS DOUBLE)) FILTER (WHERE connect), 0) AS seconds
FROM facts WHERE call_ts IS NOT NULL AND NOT early_event GROUP BY ALL"""

RELEASE_CAUSE_BREAKDOWN_SQL = f"""WITH {FACTS_CTE},
g AS (SELECT vend_id, e_rel_cause, count(*) AS attempts FROM facts GROUP BY ALL)
SELECT vend_id, e_rel_cause, attempts, attempts / sum(attempts) OVER (PARTITION BY vend_id) AS share FROM g"""

RETRY_CHAIN_LENGTHS_SQL = f"""WITH {FACTS_CTE},
per_call AS (SELECT topic_partition, msg_offset, max(route) AS attempts,
                    bool_or(connect AND NOT early_event) AS connected FROM facts GROUP BY ALL)
SELECT attempts, count(*) AS calls, count(*) FILTER (WHERE connected) AS connected FROM per_call GROUP BY ALL"""

FAILOVER_RECOVERY_SQL = f"""WITH {FACTS_CTE}
SELECT cust_id, count(*) AS calls, count(*) FILTER (WHERE route > 1) AS retried,
       count(*) FILTER (WHERE route > 1 AND connect) AS recovered,
       CASE WHEN count(*) FILTER (WHERE route > 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE route > 1 AND connect) / count(*) FILTER (WHERE route > 1) END
         AS recovery_ratio
FROM facts WHERE NOT early_event GROUP BY ALL"""

FAILOVER_TRANSITIONS_SQL = f"""WITH {FACTS_CTE}
SELECT a.vend_id AS from_vend_id, b.vend_id AS to_vend_id, count(*) AS transitions,
       count(*) FILTER (WHERE b.connect) AS completed
FROM facts a JOIN facts b ON a.topic_partition = b.topic_partition AND a.msg_offset = b.msg_offset
     AND b.route = a.route + 1
GROUP BY ALL"""

PDD_HISTOGRAM_SQL = f"""WITH {FACTS_CTE}
SELECT vend_id, CAST(floor(i_pdd / 1000) AS BIGINT) AS bucket_s, count(*) AS row_count
FROM facts WHERE NOT early_event GROUP BY ALL"""

TOP_DESTINATIONS_BY_CUSTOMER_SQL = f"""WITH {FACTS_CTE},
g AS (SELECT cust_id, geo_id, sum(CAST(call_duration_cust AS DOUBLE)) / 60.0 AS minutes, count(*) AS calls
      FROM facts WHERE connect AND NOT early_event GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY minutes DESC, geo_id) AS rank_no FROM g)
SELECT cust_id, CAST(rank_no AS INTEGER) AS rank_no, geo_id, minutes, calls FROM r WHERE rank_no <= 10"""

BUSY_HOUR_SQL = f"""WITH {FACTS_CTE},
h AS (SELECT cust_id, CAST(call_ts AS DATE) AS call_date, CAST(hour(call_ts) AS INTEGER) AS hr, count(*) AS n
      FROM facts WHERE NOT early_event AND call_ts IS NOT NULL GROUP BY ALL)
SELECT cust_id, call_date, arg_max(hr, n * 100 - hr) AS busy_hour, max(n) AS busy_calls, sum(n) AS day_calls
FROM h GROUP BY ALL"""

SWITCH_FILE_SUMMARY_SQL = f"""WITH {FACTS_CTE},
per_msg AS (
  SELECT p.msg_key, NOT p.ok AS rejected,
         p.ok AND r.call_status IN ('S', 'U') AS kept,
         COALESCE(f.n, 0) AS attempts, COALESCE(f.c, 0) AS connects
  FROM parsed p
  LEFT JOIN rec r USING (topic_partition, msg_offset)
  LEFT JOIN (SELECT topic_partition, msg_offset, count(*) AS n, count(*) FILTER (WHERE connect) AS c
             FROM facts GROUP BY ALL) f USING (topic_partition, msg_offset)
)
SELECT msg_key, count(*) AS messages, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE kept) AS kept_calls, sum(attempts) AS attempts, sum(connects) AS connects
FROM per_msg GROUP BY msg_key"""

HOT_TRUNK_SHARE_SQL = f"""WITH {CALLS_CTE},
g AS (SELECT i_tg_id, count(*) AS calls FROM kept GROUP BY ALL)
SELECT i_tg_id, calls, calls / sum(calls) OVER () AS share,
       CAST(row_number() OVER (ORDER BY calls DESC, i_tg_id) AS INTEGER) AS rank_no
FROM g"""

PORTED_SHARE_SQL = f"""WITH {CALLS_CTE},
a AS (SELECT CASE WHEN length(term_number) = 11 AND left(term_number, 1) = '1' THEN substr(term_number, 2, 3)
                  ELSE substr(term_number, 1, 3) END AS area, r_lrn <> '' AS ported
      FROM calls WHERE is_dom)
SELECT area, count(*) AS calls, count(*) FILTER (WHERE ported) AS ported,
       count(*) FILTER (WHERE ported) / count(*) AS share
FROM a GROUP BY area"""

NEGATIVE_PDD_CALLS_SQL = f"""WITH {CALLS_CTE}
SELECT msg_key, count(*) AS calls, min(i_pdd) AS min_i_pdd, min(e_pdd) AS min_e_pdd
FROM calls WHERE i_pdd < 0 OR e_pdd < 0 GROUP BY msg_key"""

LATE_ARRIVALS_SQL = f"""WITH {CALLS_CTE}
SELECT CAST(floor((epoch_us(msg_ts) - epoch_us(call_ts)) / 3600000000) AS BIGINT) AS lag_hours,
       count(*) AS calls
FROM calls WHERE i_iam_t IS NOT NULL GROUP BY ALL"""

REDELIVERED_LINES_SQL = """
SELECT line, count(*) AS copies, min(timezone('UTC', msg_ts)) AS first_msg_ts,
       max(timezone('UTC', msg_ts)) AS last_msg_ts
FROM cdr_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2"""

UNMAPPED_CUSTOMER_TRUNKS_SQL = f"""WITH {CALLS_CTE}
SELECT i_tg_id, count(*) AS calls, min(i_iam_t) AS first_seen, max(i_iam_t) AS last_seen
FROM kept WHERE i_tg_id NOT IN (SELECT customer_trunk_id FROM customer_dim WHERE customer_trunk_id IS NOT NULL)
GROUP BY i_tg_id"""

UNMAPPED_VENDOR_TRUNKS_SQL = f"""WITH {FACTS_CTE}
SELECT e_tg_id, count(*) AS attempts, count(*) FILTER (WHERE early_event) AS early_attempts
FROM facts WHERE e_tg_id NOT IN (SELECT vendor_trunk_id FROM vendor_dim WHERE vendor_trunk_id IS NOT NULL)
GROUP BY e_tg_id"""

UNKNOWN_RELEASE_CAUSES_SQL = f"""WITH {FACTS_CTE},
s AS (SELECT 'ingress' AS side, i_rel_cause AS cause FROM facts WHERE NOT early_event
      UNION ALL SELECT 'egress', e_rel_cause FROM facts)
SELECT side, cause, count(*) AS row_count FROM s
WHERE cause NOT IN (SELECT release_code_number FROM release_code_dim WHERE release_code_number IS NOT NULL)
GROUP BY ALL"""

UNMAPPED_DESTINATIONS_SQL = f"""WITH {CALLS_CTE}
SELECT destination, substr(term_number, 1, 4) AS head, count(*) AS calls FROM calls WHERE geo_id = 0 GROUP BY ALL"""

FACT_HISTORY_DAILY_SQL = """
SELECT CAST(timezone('UTC', call_ts) AS DATE) AS call_date, count(*) AS attempts,
       count(*) FILTER (WHERE early_event = 0) AS calls, count(*) FILTER (WHERE connect = 1) AS answered,
       sum(call_duration_cust) AS seconds, count(DISTINCT cust_id) FILTER (WHERE cust_id <> 0) AS customers
FROM cdr_fact GROUP BY ALL"""

FACT_ID_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM cdr_fact WHERE id IS NOT NULL),
ordered AS (SELECT id, lead(id) OVER (ORDER BY id) AS nxt FROM ids)
SELECT (SELECT count(*) FROM cdr_fact) AS row_count, (SELECT min(id) FROM cdr_fact) AS min_id,
       (SELECT max(id) FROM cdr_fact) AS max_id, (SELECT count(*) FROM ids) AS distinct_ids,
       (SELECT count(*) FROM ordered WHERE nxt IS NOT NULL AND nxt - id > 1) AS gaps"""

VENDOR_ASR_SHIFT_SQL = f"""WITH {FACTS_CTE},
n AS (SELECT vend_id, count(*) AS a, count(*) FILTER (WHERE connect) AS c FROM facts GROUP BY ALL),
o AS (SELECT CAST(vend_id AS INTEGER) AS vend_id, count(*) AS a, count(*) FILTER (WHERE connect = 1) AS c
      FROM cdr_fact GROUP BY ALL),
j AS (SELECT COALESCE(n.vend_id, o.vend_id) AS vend_id, COALESCE(n.a, 0) AS new_attempts,
             COALESCE(n.c, 0) AS new_answered, COALESCE(o.a, 0) AS old_attempts, COALESCE(o.c, 0) AS old_answered
      FROM n FULL OUTER JOIN o ON n.vend_id = o.vend_id)
SELECT vend_id, new_attempts, new_answered, old_attempts, old_answered,
       CASE WHEN new_attempts = 0 THEN NULL ELSE new_answered / new_attempts END AS new_asr,
       CASE WHEN old_attempts = 0 THEN NULL ELSE old_answered / old_attempts END AS old_asr,
       CASE WHEN new_attempts = 0 OR old_attempts = 0 THEN NULL
            ELSE new_answered / new_attempts - old_answered / old_attempts END AS delta
FROM j"""


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "parse_records": PARSE_RECORDS_SQL,
        "select_input_fields": PARSE_RECORDS_SQL,
        "filter_call_status": FILTER_CALL_STATUS_SQL,
        "split_by_destination": SPLIT_BY_DESTINATION_SQL,
        "status_mix": STATUS_MIX_SQL,
        "call_end_time": CALL_END_TIME_SQL,
        "post_dial_delay": POST_DIAL_DELAY_SQL,
        "npanxx": NPANXX_SQL,
        "expand_attempts": EXPAND_ATTEMPTS_SQL,
        "cdr_fact_batch": CDR_FACT_BATCH_SQL,
        "longest_prefix_join": LONGEST_PREFIX_JOIN_SQL,
        "geo_domestic": GEO_DOMESTIC_SQL,
        "geo_international": GEO_INTERNATIONAL_SQL,
        "merge_destinations": MERGE_DESTINATIONS_SQL,
        "customer_lookup": CUSTOMER_LOOKUP_SQL,
        "vendor_lookup": VENDOR_LOOKUP_SQL,
        "release_code_lookup": RELEASE_CODE_LOOKUP_SQL,
        "asr_vendor": ASR_VENDOR_SQL,
        "asr_customer": ASR_CUSTOMER_SQL,
        "asr_destination": ASR_DESTINATION_SQL,
        "drill_down": DRILL_DOWN_SQL,
        "vendor_scorecard": VENDOR_SCORECARD_SQL,
        "customer_daily_usage": CUSTOMER_DAILY_USAGE_SQL,
        "release_cause_breakdown": RELEASE_CAUSE_BREAKDOWN_SQL,
        "retry_chain_lengths": RETRY_CHAIN_LENGTHS_SQL,
        "failover_recovery": FAILOVER_RECOVERY_SQL,
        "failover_transitions": FAILOVER_TRANSITIONS_SQL,
        "pdd_histogram": PDD_HISTOGRAM_SQL,
        "top_destinations_by_customer": TOP_DESTINATIONS_BY_CUSTOMER_SQL,
        "busy_hour": BUSY_HOUR_SQL,
        "switch_file_summary": SWITCH_FILE_SUMMARY_SQL,
        "hot_trunk_share": HOT_TRUNK_SHARE_SQL,
        "ported_share": PORTED_SHARE_SQL,
        "negative_pdd_calls": NEGATIVE_PDD_CALLS_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "redelivered_lines": REDELIVERED_LINES_SQL,
        "unmapped_customer_trunks": UNMAPPED_CUSTOMER_TRUNKS_SQL,
        "unmapped_vendor_trunks": UNMAPPED_VENDOR_TRUNKS_SQL,
        "unknown_release_causes": UNKNOWN_RELEASE_CAUSES_SQL,
        "unmapped_destinations": UNMAPPED_DESTINATIONS_SQL,
        "fact_history_daily": FACT_HISTORY_DAILY_SQL,
        "fact_id_audit": FACT_ID_AUDIT_SQL,
        "vendor_asr_shift": VENDOR_ASR_SHIFT_SQL,
        "cdr_fact_stream": CDR_FACT_BATCH_SQL,
    }
