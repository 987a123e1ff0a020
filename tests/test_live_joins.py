"""Invoices, setup matches and weekly summaries against brute force.

All records, setups and prices here are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from switchboard.functions.timing import utc_date
from switchboard.plans.loads import cdr_fact_batch
from switchboard.plans.streams import live_customer_invoices, live_setup_match
from switchboard.plans.summaries import weekly_customer_summary
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.topic import read_message_files
from switchboard.streaming import invoices
from switchboard.streaming.jobs import Trigger, run_to_end, start_batches
from switchboard.streaming.setups import SETUP_SCHEMA, match_setups
from tests.compare import rows_of
from tests.conftest import data
from tests.lines import line

START = dt.datetime(2025, 11, 1, 10)
DRAIN = Trigger(available_now=True)
LINES = "topic_partition int, msg_offset bigint, msg_key string, msg_ts timestamp, line string"
RATES = "rate_id long, geo_id long, valid_from date, cust_rate double, vend_rate double"


def _wire(time):
    return time.strftime("%Y-%m-%d+%H:%M:%S.") + str(time.microsecond // 100000)


def _write_batches(spark, rows, schema, path, batches):
    """One file per batch of a stream."""
    for i in range(batches):
        spark.createDataFrame(rows[i::batches], schema).coalesce(1).write.mode("append").parquet(path)


def test_calls_are_invoiced_once_whatever_the_order(spark, save, tmp_path, monkeypatch):
    rng = random.Random(5)
    rates = [(1, 5, dt.date(2025, 11, 1), 0.5, 0.1), (2, 5, dt.date(2025, 11, 2), None, 0.1), (3, 5, dt.date(2025, 11, 3), 0.7, 0.1)]
    price = {dt.date(2025, 11, 1): 0.5, dt.date(2025, 11, 3): 0.7}
    arrivals, calls = [], {}
    for i in range(60):
        begin = START + dt.timedelta(days=rng.randrange(3))
        customer, located, status = rng.choice(["1001", "9"]), rng.random() < .8, rng.choice("SSSU")
        text = line(cdr_seq=str(i), i_iam_t=_wire(begin), i_tg_id=customer, dn="2145551234" if located else "9725551234", call_status=status)
        seen = [begin + dt.timedelta(hours=rng.randrange(60)) for _ in range(rng.choice([1, 1, 2, 3]))]
        arrivals += [(at, text) for at in seen]
        if status == "S":
            calls[text] = min(seen).date(), {"1001": 11, "9": 0}[customer], begin.date(), price.get(begin.date()) if located else None
    want = defaultdict(lambda: [0, 0, 0.0, None])
    for *key, rate in calls.values():
        row = want[tuple(key)]
        row[0], row[1], row[2] = row[0] + 1, row[1] + (rate is None), row[2] + 97.5 / 60
        if rate is not None:
            row[3] = (row[3] or 0) + 97.5 / 60 * rate
    want = rows_of([(*key, *row) for key, row in want.items()])

    rng.shuffle(arrivals)
    rows = [(0, i, None, at, text) for i, (at, text) in enumerate(arrivals)]
    folder = save(spark.createDataFrame(rows, LINES), rate_dim=(rates, RATES))
    for _ in range(2):
        assert rows_of(live_customer_invoices(spark, folder).collect()) == want

    _write_batches(spark, rows, LINES, str(tmp_path / "topic"), 3)
    table = invoices.invoice_table(spark, str(tmp_path / "invoices"), spark.createDataFrame(rates, RATES))
    dims, merge, merged = load_dimensions(spark, folder), table.merge, []

    def fails_once(*args):
        merge(*args)
        merged.append(args[2])
        if len(merged) == 2:  # the second batch is stored when it fails
            raise OSError("storage is gone")

    monkeypatch.setattr(table, "merge", fails_once)
    def run():
        run_to_end(invoices.start_invoices(read_message_files(spark, str(tmp_path / "topic"), 1), dims, table, str(tmp_path / "checkpoint"), DRAIN))
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert merged == [0, 1, 1, 2]
    assert rows_of(invoices.read_invoices(table).collect()) == want


def test_setups_find_their_calls_in_any_order(spark, save, tmp_path):
    rng = random.Random(6)
    calls = [(n, rng.choice("SSUI"), None if n % 9 == 0 else START + dt.timedelta(minutes=rng.randrange(600))) for n in range(40)]
    calls += [(n, "U", at) for n, _, at in calls[:5]] + [(50, "S", START), (50, "S", START + dt.timedelta(minutes=30))]
    setups = [(7, n, attempt, rng.choice([2001, 2002, None, 5]), at and at + dt.timedelta(milliseconds=rng.choice([-3600000, 3600000, 3600100, 0, 1500, -20])))
              for n, _, at in calls[:40] + calls[-2:-1] for attempt in (1, 2)] + [(7, 1, 3, 2001, None), (8, 1, 1, 2001, START)]
    vendors = {2001: 21, 2002: 22}
    want = rows_of({(7, n, attempt, status, at, trunk, vendors.get(trunk, 0), tried, (tried - at) / dt.timedelta(milliseconds=1))
                    for n, status, at in calls for _, m, attempt, trunk, tried in setups
                    if n == m and status in "SU" and at and tried and abs(tried - at) <= dt.timedelta(hours=1)})
    rows = [(0, i, None, START, line(cdr_seq=str(n), call_status=status, i_iam_t=at and _wire(at) or "")) for i, (n, status, at) in enumerate(calls * 2)]
    folder = save(spark.createDataFrame(rows, LINES), setup_trace=(setups + setups[:9], SETUP_SCHEMA))
    for _ in range(2):
        assert rows_of(live_setup_match(spark, folder).collect()) == want

    # copies and partners in different batches, and a stop between them
    topic, trace, found = str(tmp_path / "topic"), str(tmp_path / "trace"), []
    def run():
        streams = read_message_files(spark, topic, 1), read_message_files(spark, trace, 1, schema=SETUP_SCHEMA)
        run_to_end(start_batches(match_setups(*streams), lambda batch, _: found.extend(batch.collect()), str(tmp_path / "checkpoint"), DRAIN))
    _write_batches(spark, rows[:30], LINES, topic, 2)
    _write_batches(spark, setups[40:], SETUP_SCHEMA, trace, 1)
    run()
    _write_batches(spark, rows[30:], LINES, topic, 2)
    _write_batches(spark, setups[:45], SETUP_SCHEMA, trace, 2)
    run()
    assert rows_of(found) == rows_of([row[:6] + row[7:] for row in want])


def test_weeks_follow_from_daily_summaries(spark):
    facts = cdr_fact_batch(spark, data("sf0.001")).where("NOT early_event AND call_ts IS NOT NULL")
    exact = {(r.week, r.cust_id): r for r in facts.groupBy(F.trunc(utc_date("call_ts"), "week").alias("week"), "cust_id").agg(
        F.count("*").alias("calls"), F.countDistinct("orig_number").alias("callers"), F.sort_array(F.collect_list("i_pdd")).alias("delays")).collect()}
    found = weekly_customer_summary(spark, data("sf0.001")).collect()
    assert {(r.week_start, r.cust_id) for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        want = exact[r.week_start, r.cust_id]
        assert r.calls == want.calls and abs(r.callers - want.callers) <= max(1, .05 * want.callers)
        for share, value in ((.5, r.pdd_p50), (.95, r.pdd_p95)):
            ranks = [i for i, delay in enumerate(want.delays, 1) if delay == value]
            rank, allowed = math.ceil(share * want.calls), max(1, .02 * want.calls)
            assert ranks and ranks[0] - allowed <= rank <= ranks[-1] + allowed
    assert rows_of(weekly_customer_summary(spark, data("sf0.001")).collect()) == rows_of(found)
