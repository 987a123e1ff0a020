"""Margins, failovers, trunk capacity, key conflicts, missing and repaired records against brute force on small tables.

All records, prices and trunks here are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

from switchboard.operators.as_of import as_of_join
from switchboard.operators.gaps import number_gaps
from switchboard.plans import routing
from switchboard.plans.enrichment import dimension_key_conflicts
from switchboard.plans.loads import cdr_fact_batch
from tests.compare import rows_of
from tests.lines import line

DAY = dt.date(2025, 11, 1)


def test_as_of_join_takes_the_latest_valid_row(spark):
    rng = random.Random(1)
    day = lambda n: DAY + dt.timedelta(n)
    rates = [(i, rng.choice([1, 2, 3, None]), rng.choice([None, *map(day, range(0, 20, 3))]), rng.choice([None, float(i)])) for i in range(60)]
    rows = [(key, day(n)) for key in (1, 2, 3, 4, None) for n in range(-2, 22)] + [(1, None)]
    def rate(key, date):
        valid = [(since, i, price) for i, k, since, price in rates if None not in (k, since, date, key) and k == key and since <= date]
        return max(valid, key=lambda r: r[:2])[2] if valid else None
    found = as_of_join(spark.createDataFrame(rows, "geo int, on date"), spark.createDataFrame(rates, "id int, geo int, since date, price double"),
                       "geo", "on", "since", "id", ["price"])
    assert rows_of(found.collect()) == rows_of([(key, date, rate(key, date)) for key, date in rows])


def test_route_margin_counts_copies_once(spark, save):
    texts = [line(), line(), line(cdr_seq="2"), line(cdr_seq="3", call_status="U"), line(cdr_seq="4", e_tg_id="9"), line(cdr_seq="5", dn="9725551234"),
             line(cdr_seq="6", i_iam_t="2025-11-03+10:00:00.0"), line(cdr_seq="7", i_iam_t="")]
    rates = [(1, 5, DAY, 0.5, 0.25), (2, 5, DAY, 0.6, 0.7), (3, 5, DAY + dt.timedelta(2), None, 0.1), (4, None, DAY, 9.0, 9.0), (5, 0, None, 9.0, 9.0)]
    folder = save(texts, rate_dim=(rates, "rate_id long, geo_id long, valid_from date, cust_rate double, vend_rate double"))
    one = 97.5 / 60
    later = DAY + dt.timedelta(2)
    assert rows_of(routing.route_margin(spark, folder).collect()) == rows_of([
        (DAY, 5, 21, 2, 0, 2 * one, 2 * one * 0.6, 2 * one * 0.7, 2 * one * 0.6 - 2 * one * 0.7),
        (DAY, 5, 0, 1, 0, one, one * 0.6, one * 0.7, one * 0.6 - one * 0.7),
        (DAY, 0, 21, 1, 1, one, None, None, None), (later, 5, 21, 1, 1, one, None, None, None)])


def test_gaps_are_found_across_buckets(spark):
    rng = random.Random(2)
    rows = [(group, n) for group, top in ((1, 400), (2, 3), (3, 90), (4, 1)) for n in range(1, top + 1) if rng.random() < .7] + [(5, 1000), (5, 1000), (4, 1)]
    want = {}
    for group, n in rows:
        want.setdefault(group, set()).add(n)
    def gaps(seen):
        out = []
        for n in range(1, max(seen) + 1):
            if n not in seen:
                out[-1:] = [(out[-1][0], n)] if out and out[-1][1] == n - 1 else [*out[-1:], (n, n)]
        return out
    found = number_gaps(spark.createDataFrame(rows, "f long, n long"), "f", "n", bucket=16).collect()
    assert {r.f: (r.delivered, r.last_seq, r.missing, [tuple(g) for g in r.gaps]) for r in found} == {
        group: (len(seen), max(seen), max(seen) - len(seen), gaps(seen)) for group, seen in want.items()}


def test_missing_records_need_two_whole_numbers(spark, save):
    texts = ["CDR;4;7;x", "CDR;+2;7;", "CDR;2;7", "CDR;0;7;x", "CDR;1;8;x", "CDR; 1;7;x", "", "CDR;1;99999999999999999999;x", "CDR;-5;9;x"]
    found = routing.missing_switch_records(spark, save(texts)).collect()
    assert rows_of(found) == rows_of([(7, 2, 4, 2, [(1, 1), (3, 3)]), (8, 1, 1, 0, [])])


def test_failovers_pair_neighbouring_attempts(spark, save):
    at = lambda ms: dt.datetime(2025, 11, 1, 10) + dt.timedelta(milliseconds=ms)
    setups = [(7, 1, 1, 2001, at(0)), (7, 1, 2, 2002, at(250.5)), (7, 1, 2, 2002, at(250.5)), (7, 1, 4, 2001, at(900)), (7, 1, 5, None, at(800)),
              (7, 2, 1, 2001, at(0)), (7, 2, 2, 2002, at(5)), (7, 3, 1, 2001, at(0)), (7, 3, 2, 2002, None), (8, 1, 1, 2001, at(0)), (8, 1, 2, 77, at(1))]
    texts = [line(), line(), line(cdr_seq="2", call_status="U"), line(cdr_seq="3")]
    folder = save(texts, setup_trace=(setups, "file_seq long, cdr_seq long, attempt_no int, vendor_trunk_id long, setup_ts timestamp"))
    assert rows_of(routing.vendor_failover_cost(spark, folder).collect()) == rows_of([(21, 22, 2, 1, 250.5, 250.5), (21, 0, 1, 1, -100.0, -100.0)])


def test_trunk_capacity_covers_idle_and_unlisted_trunks(spark, save):
    rng = random.Random(4)
    time = lambda s: (dt.datetime(2025, 11, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d+%H:%M:%S.0")
    texts, held = [], defaultdict(list)
    for i in range(60):
        start, length, trunk = rng.randrange(8000), rng.choice([-5, 0, 40, 900, 4000, 90000]), rng.choice([1001, 0, 3])
        texts += [line(cdr_seq=str(i), i_tg_id=str(trunk), i_iam_t=time(start), i_rel_t=time(start + length), e_setup_t="")] * rng.choice([1, 2])
        if 0 < length <= 86400:
            held["customer", trunk].append((start, start + length))
    listed = [("customer", 1001, 4), ("customer", 1001, 2), ("customer", 1001, None), ("vendor", 1001, 0), ("vendor", None, 5), ("customer", 3, None)]
    circuits = {("customer", 1001): 4, ("vendor", 1001): 0, ("customer", 3): None}
    want = []
    for key in {*held, *circuits}:
        busy = [(sum(a <= t < b for a, b in held[key]), -t) for t, _ in held[key]]
        peak, at = max(busy, default=(0, None))
        n = circuits.get(key)
        want.append((*key, peak, dt.datetime(2025, 11, 1) + dt.timedelta(seconds=-at) if peak else None, n, peak / n if n else None))
    folder = save(texts, trunk_capacity_dim=(listed, "side string, trunk_group_id long, circuits int"))
    assert rows_of(routing.trunk_capacity_utilisation(spark, folder).collect()) == rows_of(want)


def test_repaired_lines_are_replayed_once(spark, save):
    bad_time = line(cdr_seq="2", i_iam_t="2025-11-01 10:00:00.0", i_tg_id="T1001", e_setup_t="2025-11-01 10:00:00.1")
    texts = [line(), bad_time, bad_time, line(cdr_seq="3", e_tg_id="Tx"), "cut;short", line(cdr_seq="4", i_tg_id="T1001", call_status="I"), line(cdr_seq="5", i_iam_t="2025-11-01  10:00:00")]
    folder = save(texts)
    whole = save([line(), *[line(cdr_seq="2", i_iam_t="2025-11-01+10:00:00.0")] * 2])
    want = rows_of(cdr_fact_batch(spark, whole).where("msg_offset > 0").collect())
    for _ in range(2):
        assert rows_of(routing.replay_repaired_lines(spark, folder).collect()) == want
    quarantine = routing.Quarantine(spark, f"{routing.topic_dir(spark, 'replay_repaired_lines', folder)}/quarantine")
    assert sorted(r.msg_offset for r in quarantine.open_lines().collect()) == [3, 4, 6]
    assert quarantine.rejects().count() == 6


def test_key_conflicts_leave_out_white_space(spark, save):
    places = [(i, code, None, None, None, "x") for i, code in enumerate(["\t", "\t", " ", " ", "49", "49", "44", None, None])]
    places += [(i, "1", "\t", 1.0, 2.0, "x") for i in (20, 21)]
    folder = save([line()], geography_dim=(places, "geo_id int, dial_code string, npanxx string, lat double, lon double, geo_name string"))
    assert [tuple(r) for r in dimension_key_conflicts(spark, folder).collect()] == [("geo_international", "49", 2, 4)]
