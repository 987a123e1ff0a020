"""One stream into all stores: a failed batch, a restart and a second run change no store."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from switchboard.functions.timing import utc_date
from switchboard.operators.metrics import windowed_asr
from switchboard.operators.parse import parse_rejects
from switchboard.plans.core import attempt_rows
from switchboard.plans.loads import enriched_rows
from switchboard.plans.streams import asr_feed, live_ingest
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import read_lines
from switchboard.sources.topic import read_message_files
from switchboard.streaming import ingest
from switchboard.streaming.jobs import Trigger, run_to_end
from tests.compare import rows_of
from tests.conftest import data

ASR = ["window_start", "window_end", "vend_id", "seizures", "answered", "excluded", "asr", "adjusted_asr"]


@pytest.fixture(scope="module")
def lines(spark):
    return read_lines(spark, data("sf0.001")).persist()


@pytest.fixture(scope="module")
def dims(spark):
    return load_dimensions(spark, data("sf0.001"))


def _contents(stores):
    return [rows_of(df.collect()) for df in (stores.archive(), stores.quarantine(), stores.enriched(), ingest.read_asr(stores.asr), stores.control_totals())]


def test_stores_hold_every_message_once(spark, lines, dims, tmp_path, monkeypatch):
    lines.repartition(3, "msg_offset").write.parquet(str(tmp_path / "topic"))
    stores = ingest.Stores(spark, str(tmp_path / "stores"))

    def run():
        source = read_message_files(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
        run_to_end(ingest.start_ingest(source, dims, stores, str(tmp_path / "checkpoint"), Trigger(available_now=True)))

    merge, calls = ingest.merge_asr, []

    def fails_once(*args):
        merge(*args)
        calls.append(args[2])
        if len(calls) == 2:  # the second batch is in every store when it fails
            raise OSError("storage is gone")

    monkeypatch.setattr(ingest, "merge_asr", fails_once)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert calls == [0, 1, 1, 2]
    attempts = attempt_rows(lines, dims)
    arrived = utc_date("msg_ts").alias("ingest_date")
    want = [lines.select(arrived, "line"), parse_rejects(lines, keys=("topic_partition", "msg_offset", "msg_ts"))
            .select("topic_partition", "msg_offset", "line", "reason", arrived),
            enriched_rows(attempts, arrived), windowed_asr(attempts, "vend_id", "e_rel_cause").select(*ASR)]
    got = _contents(stores)
    assert got[:4] == [rows_of(df.collect()) for df in want]
    totals = stores.control_totals().agg(*(F.sum(c) for c in ("archived", "quarantined", "calls", "attempts", "connects"))).first()
    assert tuple(totals) == (lines.count(), want[1].count(), attempts.where("NOT early_event").count(), attempts.count(), attempts.where("connect").count())
    run()
    assert _contents(stores) == got


def test_queries_resume_and_find_nothing_new(spark, lines, dims):
    want = rows_of(windowed_asr(attempt_rows(lines, dims), "vend_id", "e_rel_cause").select(*ASR).collect())
    assert rows_of(asr_feed(spark, data("sf0.001")).collect()) == rows_of(asr_feed(spark, data("sf0.001")).collect()) == want
    first = rows_of(live_ingest(spark, data("sf0.001")).collect())
    assert first == rows_of(live_ingest(spark, data("sf0.001")).collect())
    assert sum(row[1] for row in first) == lines.count()
