"""Edge cases of the column functions and operators, on small hand-built inputs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchboard.functions.early_events import early_event_pairs
from switchboard.functions.numbers import npanxx, orig_number
from switchboard.functions.timing import egress_pdd, ingress_pdd, local_date, time_bucket
from switchboard.operators.calls import filter_call_status
from switchboard.operators.facts import MAX_ID, assign_ids, fact_storage_types, first_new_id
from switchboard.operators.geography import geography_keys, locate_calls
from switchboard.operators.parse import parse_lines, parse_records
from switchboard.operators.prefix import clean_prefix_keys, prefix_match
from tests.conftest import data
from tests.lines import line, messages

EARLY_EVENTS = [
    ("", []),
    (None, []),
    ('<G N="HC" TG="7" Cause="34"/>', [(7, 34)]),
    ('<G N="HC" Cause="41" TG="8"/><G N="HC" TG="8" Cause="41"/>', [(8, 41), (8, 41)]),
    ('<G N="HC" TG="x" Cause="34"/><G N="HC" TG="9" Cause="3"/>', [(9, 3)]),
    ('<G N="HC" TG="7"/>', []),
    ('<G N="HC" TG="0" Cause="0"/>', [(0, 0)]),
    ('<G N="HC" TG="7" Cause="34', []),
    ('<G N="HC" TG=" 7" Cause="34"/>', []),
    ('<G N="HC" TG="+07" Cause="-1"/>', [(7, -1)]),
    ('<G N="HC" TG="2147483648" Cause="34"/>', []),
    ('<G N="HC" OTG="5" TG="7" Cause="34"/>', [(5, 34)]),
    ('<G N="XX" TG="7" Cause="34"/>', []),
    ('<G N="HC" TG="7"/><G N="XX" Cause="34"/>', [(7, 34)]),
    ('<EE V="2"><G N="HC" TG="5400" Cause="44" Seq="1"/><G N="HC" TG="5.0" Cause="1"/></EE>', [(5400, 44)]),
]


def test_early_event_pairs(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EARLY_EVENTS)], "i int, early_events string")
    got = {r["i"]: [(p["trunk"], p["cause"]) for p in r["pairs"]]
           for r in df.select("i", early_event_pairs("early_events").alias("pairs")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(EARLY_EVENTS)}


# Geography rows made up for the test: exchanges, one area code, and dial codes
# including a repeated key (49), a code that sorts before '1' (011) and one
# that sorts after it (1242).
GEOGRAPHY = [
    (1000, "1", "200500"), (2000, "1", "200"), (9, "1", "100500"),
    (1, "44", None), (2, "447", None), (3, "4479", None), (4, "1242", None), (5, "7", None),
    (6, "49", None), (7, "49", None), (8, "011", None), (10, None, None), (11, " ", None), (12, "+44", None),
]

LOCATE_CASES = [
    ("3", "2005001234", 1000, 1000),
    ("3", "2009991234", 2000, 2000),
    ("3", "12005001234", 1000, 0),
    ("3", "1005001234", 0, 9),
    ("3", "5551234", 0, 0),
    ("4", "44795551234", 3, 3),
    ("4", "4425551234", 1, 1),
    ("4", "44", 1, 1),
    ("4", "7", 0, 0),
    ("4", "75551234", 5, 5),
    ("4", "495551234", 6, 6),
    ("4", "12425551234", 4, 4),
    ("4", "011445551234", 0, 0),
    ("03", "2005001234", 0, 0),
    ("", "+445551234", 0, 0),
]


@pytest.mark.parametrize("as_coded", [False, True])
def test_locate_calls(spark, as_coded):
    geo = spark.createDataFrame(GEOGRAPHY, "geo_id int, dial_code string, npanxx string")
    calls = spark.createDataFrame([(i, a, t) for i, (a, t, _, _) in enumerate(LOCATE_CASES)],
                                  "i int, addr_nature string, term_number string")
    keys = geography_keys(geo)
    got = {r["i"]: r["geo_id"] for r in locate_calls(calls, keys, as_coded=as_coded).collect()}
    want = {i: (c if as_coded else d) for i, (_, _, d, c) in enumerate(LOCATE_CASES)}
    assert got == want


def test_npanxx_forms(spark):
    df = spark.createDataFrame([("2145551234",), ("12145551234",), ("1005001234",), ("214-555-12",),
                                ("5551234",), ("2145551234 ",)], "n string")
    got = [(r[0], r[1]) for r in df.select(npanxx("n"), npanxx("n", as_coded=True)).collect()]
    assert got == [("214555", "214555"), ("214555", "0"), ("0", "100500"), ("214-55", "214-55"),
                   ("0", "0"), ("0", "0")]


def _ms(v):
    return None if v is None else dt.datetime(2025, 11, 1) + dt.timedelta(milliseconds=v)


PDD_CASES = [
    (0, 2500, 100, 9000, 2400, 8900, 2500, 2300),
    (0, None, 100, 9000, None, 8900, 100, 8800),
    (0, None, None, 9000, 2400, 8900, 9000, 0),
    (None, 2500, 100, 9000, None, None, 0, 0),
    (500, 200, 300, 9000, 100, 8900, -300, -200),
]


def test_post_dial_delay(spark):
    rows = [tuple(_ms(v) for v in case[:6]) for case in PDD_CASES]
    df = spark.createDataFrame(rows, "i_iam_t timestamp, i_acm_t timestamp, e_setup_t timestamp, "
                                     "i_rel_t timestamp, e_acm_t timestamp, e_rel_t timestamp")
    got = [(r[0], r[1]) for r in df.select(ingress_pdd(), egress_pdd()).collect()]
    assert got == [(c[6], c[7]) for c in PDD_CASES]


def test_status_filter_and_numbers(spark):
    texts = [line(call_status=s, cdr_seq=str(i)) for i, s in enumerate(["S", "U", "s", "I", ""])]
    texts.append(line(call_status="S", cn=" ", cdr_seq="9"))
    texts.append(line(call_status="U", r_lrn="2015031234", cdr_seq="10"))
    kept = filter_call_status(parse_records(messages(spark, texts), carry=()))
    got = {r["cdr_seq"]: (r["orig_number"], r["term_number"]) for r in kept.collect()}
    assert got == {0: ("3125550000", "2145551234"), 1: ("3125550000", "2145551234"),
                   9: (" ", "2145551234"), 10: ("3125550000", "2015031234")}


def test_parse_rejects_and_defaults(spark):
    texts = [
        line(),                                          # parses
        line(n_fields=137),                              # just long enough
        line(n_fields=136),                              # too short
        "",                                              # empty line
        line(i_tg_id="T2210"),                           # non-numeric trunk
        line(i_iam_t="2025-11-01 10:00:00.0"),           # space instead of '+'
        line(i_rel_cause="2147483648"),                  # beyond 32 bits
        line(i_iam_t="2025-11-01+10:00:00.123"),         # three fraction digits
        line(call_duration_cust="", cpn="", dn="", e_tg_id="", i_rel_cause=""),  # defaults
        line() + ";extra;fields\r",                      # trailing fields ignored
        line(col141="not-a-number-but-unused"),          # unkept fields are never typed
    ]
    parsed = {r["msg_offset"]: r for r in parse_lines(messages(spark, texts)).collect()}
    rejected = {k for k, r in parsed.items() if r["reject_reason"] is not None}
    assert rejected == {2, 3, 4, 5, 6}
    assert "too few" in parsed[2]["reject_reason"]
    assert "I_tg_id" in parsed[4]["reject_reason"]
    assert parsed[7]["i_iam_t"] == dt.datetime(2025, 11, 1, 10, 0, 0, 123000)
    assert parsed[0]["i_iam_t"] == dt.datetime(2025, 11, 1, 10, 0, 0)
    d = parsed[8]
    assert (d["call_duration_cust"], d["cpn"], d["dn"], d["e_tg_id"], d["i_rel_cause"]) == (0.0, "0", "0", 0, 0)
    assert d["cn"] == "" and d["i_acm_t"] is not None


def test_time_bucket_labels(spark):
    # Local (America/Chicago, CDT = UTC-5 on 2025-10-30) 00:14:59, 00:15:00 and 23:59:59.
    utc = [dt.datetime(2025, 10, 30, 5, 14, 59), dt.datetime(2025, 10, 30, 5, 15, 0),
           dt.datetime(2025, 10, 31, 4, 59, 59)]
    df = spark.createDataFrame([(t,) for t in utc], "ts timestamp")
    got = [(r[0], r[1]) for r in df.select(time_bucket("ts"), local_date("ts")).collect()]
    assert got == [(0, dt.date(2025, 10, 30)), (1, dt.date(2025, 10, 30)), (95, dt.date(2025, 10, 30))]


def test_repeated_dst_hour_shares_a_label(spark):
    # 2025-11-02 01:30 local happens twice in Chicago: 06:30 and 07:30 UTC.
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 6, 30),), (dt.datetime(2025, 11, 2, 7, 30),)],
                               "ts timestamp")
    assert {r[0] for r in df.select(time_bucket("ts")).collect()} == {6}


def _fact(spark, cust=1, route=1):
    return spark.createDataFrame(
        [(dt.datetime(2025, 11, 1), 1, cust, 2, 3, 4, route, True, False, 12.3, 5, 6, "a", "b")],
        "call_ts timestamp, geo_id int, cust_id int, vend_id int, cust_rel_id int, vend_rel_id int, route int, "
        "connect boolean, early_event boolean, call_duration_cust float, i_pdd bigint, e_pdd bigint, "
        "orig_number string, term_number string")


def test_storage_types(spark):
    row = fact_storage_types(_fact(spark)).first()
    assert row["call_duration_cust"] == 12.300000190734863
    assert (row["connect"], row["early_event"]) == (1, 0)
    assert "orig_number" not in row.asDict()
    wrapped = fact_storage_types(_fact(spark, cust=40000, route=130), as_coded=True).first()
    assert (wrapped["cust_id"], wrapped["route"]) == (-25536, -126)
    with pytest.raises(Exception, match="out of smallint range"):
        fact_storage_types(_fact(spark, cust=40000)).collect()


def test_first_ids(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert first_new_id(empty).first()[0] == MAX_ID
    assert first_new_id(spark.createDataFrame([(100,), (200,)], "id bigint")).first()[0] == 99


def test_assign_ids_dense_and_ordered(spark):
    rows = [(f, c, r) for f in (None, 2, 1) for c in (5, 3) for r in (2, 1)]
    df = spark.createDataFrame(rows * 3, "file_seq bigint, cdr_seq bigint, route int")
    got = assign_ids(df, 1000).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(1000 - len(rows) * 3 + 1, 1001))
    order = sorted(got, key=lambda r: -r["id"])
    keys = [(r["file_seq"] is not None, r["file_seq"] or 0, r["cdr_seq"], r["route"]) for r in order]
    assert keys == sorted(keys)


def test_prefix_match_probe_rules(spark):
    keys = clean_prefix_keys(spark.createDataFrame(
        [("7", 1), ("44", 2), ("44", 3), (None, 4), ("  ", 5), ("4 ", 6)], "k string, v int"), "k", "v")
    probes = spark.createDataFrame([("7",), ("75",), ("44",), ("441",), (None,), ("4 1",), ("x",)], "p string")
    got = {r["p"]: (r["matched_key"], r["mapped_id"])
           for r in prefix_match(probes, F.col("p"), keys).collect()}
    assert got == {"7": (None, 0), "75": ("7", 1), "44": ("44", 2), "441": ("44", 2), None: (None, 0),
                   "4 1": ("4 ", 6), "x": (None, 0)}


def test_prefix_match_keeps_persisted_inputs_cached(spark):
    keys = clean_prefix_keys(spark.createDataFrame([("7", 1), ("44", 2)], "k string, v int"), "k", "v").persist()
    probes = spark.createDataFrame([("75",), ("441",)], "p string").persist()
    keys.count(), probes.count()
    first = prefix_match(probes, F.col("p"), keys).collect()
    assert keys.storageLevel.useMemory and probes.storageLevel.useMemory
    assert prefix_match(probes, F.col("p"), keys).collect() == first
    keys.unpersist(), probes.unpersist()


def test_hourly_asr_baseline_matches_brute_force(spark):
    from switchboard.operators.metrics import hourly_asr_baseline
    base = dt.datetime(2024, 3, 1)
    rows = ([(1, base + dt.timedelta(hours=3, minutes=i % 60), 1 if i < 90 else 0) for i in range(100)]
            + [(2, base + dt.timedelta(hours=3, seconds=i), 0) for i in range(10)]
            + [(2, base + dt.timedelta(days=1, hours=23), 1), (2, None, 1), (None, base, 1)])
    history = spark.createDataFrame(rows, "vend_id int, call_ts timestamp, connect int")
    k = 50.0
    timed = [r for r in rows if r[1] is not None]
    fleet = sum(r[2] for r in timed) / len(timed)
    want = {}
    for v in {r[0] for r in timed}:
        mine = [r for r in timed if r[0] == v]
        party_p = (sum(r[2] for r in mine) + k * fleet) / (len(mine) + k)
        for h in range(24):
            cell = [r for r in mine if r[1].hour == h]
            want[(v, h)] = (sum(r[2] for r in cell) + k * party_p) / (len(cell) + k)
    got = {(r[0], r[1]): r[2] for r in hourly_asr_baseline(history, "vend_id", F.col("connect") == 1).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) < 1e-12 for key in want)


def test_redial_sessions_match_brute_force(spark):
    from switchboard.plans.records import REDIAL_GAP_MICROS, sessionize_calls
    t0 = dt.datetime(2024, 5, 1, 10, 0)
    gap = dt.timedelta(microseconds=REDIAL_GAP_MICROS)
    us = dt.timedelta(microseconds=1)
    rows = [
        ("a", "b", t0, "S", 1, 1), ("a", "b", t0 + gap, "U", 1, 2),            # exactly one gap: same session
        ("a", "b", t0 + 2 * gap + us, "U", 1, 3),                               # over the gap: new session
        ("a", "b", t0 + 2 * gap + us, "S", 2, 1),                               # tie on time, larger file_seq last
        ("a", "b", t0 + 2 * gap + us, "S", 2, 1),                               # an exact copy counts
        ("a", "c", t0, "U", None, 5), ("a", "c", t0, "S", 1, 4),                # NULL file_seq sorts first
        (None, "b", t0, "S", 1, 6), (None, "b", t0 + gap, "U", 1, 7),           # NULL number is one pair
        ("a", "b", None, "S", 1, 8),                                            # no seizure time: left out
    ] + [("x", "y", t0 + i * dt.timedelta(minutes=4), "U" if i % 3 else "S", 3, i) for i in range(40)]
    calls = spark.createDataFrame(
        rows, "orig_number string, term_number string, i_iam_t timestamp, call_status string, "
              "file_seq bigint, cdr_seq bigint")
    want = {}
    timed = sorted((r for r in rows if r[2] is not None),
                   key=lambda r: (r[2], -1 if r[4] is None else r[4], r[5]))
    by_pair = {}
    for r in timed:
        by_pair.setdefault((r[0], r[1]), []).append(r)
    for pair, calls_of in by_pair.items():
        session = []
        for r in calls_of + [None]:
            if session and (r is None or r[2] - session[-1][2] > gap):
                want[(*pair, session[0][2])] = (len(session), sum(c[3] == "S" for c in session),
                                                session[-1][3] == "S")
                session = []
            if r is not None:
                session.append(r)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in sessionize_calls(calls).collect()}
    assert got == want


def test_peak_concurrency_matches_brute_force(spark):
    from switchboard.operators.metrics import peak_concurrency
    hour = 3_600_000_000
    rows = [
        (1, 0, 10), (1, 5, 15), (1, 10, 20),              # [0,10) and [10,20) touch: peak 2 at 5
        (2, hour - 5, hour + 5), (2, hour - 1, 3 * hour), (2, hour + 2, hour + 3),   # across bucket edges
        (2, 2 * hour, 2 * hour + 1), (2, 2 * hour, 2 * hour + 1),                    # copies count
        (3, 7, 8),
    ]
    intervals = spark.createDataFrame(rows, "cust_id int, _start_us bigint, _end_us bigint")
    want = {}
    for party in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == party]
        instants = sorted({r[1] for r in mine} | {r[2] for r in mine})
        best = max(((sum(s <= t < e for _, s, e in mine), -t) for t in instants))
        want[party] = (best[0], -best[1])
    got = {r[0]: (r[1], r[2]) for r in peak_concurrency(intervals, "cust_id")
           .select("cust_id", "peak_calls", F.unix_micros("peak_at")).collect()}
    assert got == want


def test_top_called_numbers_hold_their_share(spark):
    from switchboard.plans.core import folder_calls
    from switchboard.plans.records import top_called_numbers_approx

    folder = data("sf0.001")
    calls = Counter(row.term_number for row in folder_calls(spark, folder).select("term_number").collect())
    want = {number: n for number, n in calls.items() if n >= 0.004 * calls.total()}
    got = top_called_numbers_approx(spark, folder, min_share=0.004).collect()
    assert 0 < len(want) < len(calls)
    assert {row.term_number: row.calls for row in got} == want and len(got) == len(want)
