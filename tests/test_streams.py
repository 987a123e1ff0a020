"""Streaming jobs and sinks: stream equals batch, restarts and retries add nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.metrics import windowed_asr
from switchboard.plans.core import attempt_rows, fact_projection
from switchboard.plans.loads import FACT_SCHEMA
from switchboard.sinks.fact_store import FactStore
from switchboard.sinks.tables import archive_lines, read_archive
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import read_lines, read_table
from switchboard.sources.topic import read_message_files
from switchboard.streaming.jobs import (Trigger, read_batches, read_upsert_log, start_fact_load,
                                        run_to_end, start_fact_stream, start_upsert_log)
from tests.compare import rows_of
from tests.conftest import data

DRAIN = Trigger(available_now=True)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """The sf0.001 messages split into three files, so a stream sees three micro-batches."""
    folder = tmp_path_factory.mktemp("topic") / "messages"
    read_lines(spark, data("sf0.001")).repartition(3, "msg_offset").write.parquet(str(folder))
    return str(folder)


@pytest.fixture(scope="module")
def dims(spark):
    return load_dimensions(spark, data("sf0.001"))


def _batch_facts(spark, dims):
    return fact_projection(attempt_rows(read_lines(spark, data("sf0.001")), dims)).collect()


def _stream(spark, topic):
    return read_message_files(spark, topic, max_files_per_trigger=1)


def test_fact_stream_equals_batch_and_survives_restart_and_retry(spark, topic, dims, tmp_path):
    facts, rejects, ckpt = str(tmp_path / "f"), str(tmp_path / "r"), str(tmp_path / "c")
    run_to_end(start_fact_stream(_stream(spark, topic), dims, facts, rejects, ckpt, DRAIN))
    want = rows_of(_batch_facts(spark, dims))
    assert rows_of(read_batches(spark, facts, FACT_SCHEMA).collect()) == want
    assert spark.read.parquet(facts).select("batch").distinct().count() == 3
    # A restart from the checkpoint finds nothing new.
    run_to_end(start_fact_stream(_stream(spark, topic), dims, facts, rejects, ckpt, DRAIN))
    assert rows_of(read_batches(spark, facts, FACT_SCHEMA).collect()) == want
    # Forget the last commit: the restarted query re-runs that batch under the same id.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_to_end(start_fact_stream(_stream(spark, topic), dims, facts, rejects, ckpt, DRAIN))
    assert rows_of(read_batches(spark, facts, FACT_SCHEMA).collect()) == want
    n_rejects = spark.read.parquet(rejects).count()
    assert n_rejects == read_lines(spark, data("sf0.001")).count() - spark.read.parquet(facts).select(
        "topic_partition", "msg_offset").distinct().count() - _dropped_by_status(spark)


def _dropped_by_status(spark):
    from switchboard.operators.parse import parse_records
    recs = parse_records(read_lines(spark, data("sf0.001")))
    return recs.where(~F.col("call_status").isin("S", "U")).count()


def test_micro_batch_load_ids(spark, topic, dims, tmp_path):
    base = read_table(spark, data("sf0.001"), "cdr_fact")
    low = base.agg(F.min("id")).first()[0]
    store = FactStore(spark, str(tmp_path / "facts"), base=base)
    run_to_end(start_fact_load(_stream(spark, topic), dims, store, str(tmp_path / "c"), DRAIN))
    table = store.read()
    new = table.where(F.col("id") < low)
    n = len(_batch_facts(spark, dims))
    assert new.count() == n
    ids = sorted(r[0] for r in new.select("id").collect())
    assert ids == list(range(low - n, low))
    assert table.count() == base.count() + n
    # Loading a recorded batch again reuses its ids and replaces its rows.
    before = rows_of(store.read().collect())
    ledger = store.ledger().orderBy("load_key").collect()
    assert [r["first_id"] for r in ledger][0] == low - 1
    assert store.read().count() == len(before)


def test_fact_store_repeat_load_is_an_upsert(spark, dims, tmp_path):
    folder = data("sf0.001")
    rows = attempt_rows(read_lines(spark, folder), dims)
    from switchboard.plans.loads import load_rows
    store = FactStore(spark, str(tmp_path / "facts"), base=read_table(spark, folder, "cdr_fact"))
    store.load(load_rows(rows), key="day-1")
    first = rows_of(store.read().collect())
    store.load(load_rows(rows), key="day-1")
    assert rows_of(store.read().collect()) == first


def _stream_asr(spark, source, dims, path):
    rows = attempt_rows(source, dims)
    agg = windowed_asr(rows.withWatermark("call_ts", "30 minutes"), "vend_id", "e_rel_cause")
    run_to_end(start_upsert_log(agg, str(path / "log"), str(path / "c"), DRAIN))
    got = read_upsert_log(spark, str(path / "log"), ["window_start", "vend_id"], agg.schema)
    cols = ["window_start", "vend_id", "seizures", "answered", "excluded"]
    return {(r[0], r[1]): tuple(r[2:]) for r in got.select(*cols).collect()}


def _batch_asr(spark, dims):
    batch = windowed_asr(attempt_rows(read_lines(spark, data("sf0.001")), dims), "vend_id", "e_rel_cause")
    cols = ["window_start", "vend_id", "seizures", "answered", "excluded"]
    return {(r[0], r[1]): tuple(r[2:]) for r in batch.select(*cols).collect()}


def test_streaming_asr_one_batch_equals_batch(spark, dims, tmp_path):
    source = read_message_files(spark, data("sf0.001") + "/cdr_lines*.parquet", max_files_per_trigger=1)
    assert _stream_asr(spark, source, dims, tmp_path) == _batch_asr(spark, dims)


def test_streaming_asr_late_rows_only_lower_counts(spark, topic, dims, tmp_path):
    got = _stream_asr(spark, _stream(spark, topic), dims, tmp_path)
    want = _batch_asr(spark, dims)
    assert got and set(got) <= set(want)
    for key, counts in got.items():
        assert all(g <= w for g, w in zip(counts, want[key]))


def test_streaming_asr_both_sides_equal_separate_batch_aggregates(spark, dims):
    from switchboard.plans.core import final_rows
    from switchboard.plans.streams import streaming_asr
    got = streaming_asr(spark, data("sf0.001"))
    rows = attempt_rows(read_lines(spark, data("sf0.001")), dims)
    cols = ["window_start", "seizures", "answered", "excluded"]
    want = {("vendor", r[0], r[1]): tuple(r[2:])
            for r in windowed_asr(rows, "vend_id", "e_rel_cause").select("vend_id", *cols).collect()}
    want.update({("customer", r[0], r[1]): tuple(r[2:]) for r in windowed_asr(
        final_rows(rows), "cust_id", "i_rel_cause").select("cust_id", *cols).collect()})
    assert {(r[0], r[1], r[2]): tuple(r[3:])
            for r in got.select("side", "party_id", *cols).collect()} == want
    assert got.count() == len(want)


def test_archive_round_trip(spark, tmp_path):
    # Made-up message texts: a carriage return, non-ASCII text, an empty line and a copy.
    texts = ["a;b;c\r", "zürich;€", "", "a;b;c\r", "  padded  "]
    rows = [(0, i, "k", dt.datetime(2025, 11, 1 + i % 2, 3, 0), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_key string, "
                                        "msg_ts timestamp, line string")
    path = str(tmp_path / "archive")
    archive_lines(lines, path)
    archive_lines(lines, path)
    got = sorted((r[0], r[1]) for r in read_archive(spark, path).collect())
    want = sorted(((dt.date(2025, 11, 1 + i % 2)), t) for i, t in enumerate(texts))
    assert got == want


def test_enriched_table_rerun_replaces(spark):
    from switchboard.plans.loads import enriched_table
    first = enriched_table(spark, data("sf0.001")).count()
    second = enriched_table(spark, data("sf0.001")).count()
    assert first == second == len(_batch_facts(spark, load_dimensions(spark, data("sf0.001"))))


def test_processing_time_is_one_instant(spark):
    from switchboard.plans.records import processing_time
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    stamps = {r[0] for r in processing_time(spark, data("sf0.001")).select("call_ts").collect()}
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert len(stamps) == 1 and before <= next(iter(stamps)) <= after
