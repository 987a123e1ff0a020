"""Runs that follow a change of their input, or find none."""

import datetime as dt
import shutil
from math import comb

import pytest
from pyspark.sql import functions as F

from switchboard.operators.facts import assign_ids
from switchboard.operators.metrics import binomial_tail
from switchboard.operators.parse import DECIMAL_TEXT, INTEGER_TEXT
from switchboard.operators.prefix import clean_prefix_keys
from switchboard.plans import streams
from switchboard.plans.enrichment import customer_lookup
from switchboard.sinks.tables import archive_lines, read_archive
from switchboard.sources.tables import LINES_SCHEMA
from tests.conftest import data


@pytest.fixture()
def folder(tmp_path):
    """A copy of the smallest tables that a test may change."""
    shutil.copytree(data("sf0.001"), tmp_path / "tables")
    for path in (tmp_path / "tables").iterdir():
        path.chmod(0o644)
    (tmp_path / "tables").chmod(0o755)
    return str(tmp_path / "tables")


def test_dimensions_are_read_again_by_the_next_run(spark, folder):
    assert customer_lookup(spark, folder).where("cust_id <> 0").count() > 0
    empty = spark.read.parquet(f"{folder}/customer_dim.parquet").limit(0).toPandas()
    empty.astype({"customer_trunk_id": "int32", "cust_id": "int32", "trunk_name": "str"}).to_parquet(f"{folder}/customer_dim.parquet")
    assert customer_lookup(spark, folder).where("cust_id <> 0").count() == 0


def test_the_stream_reads_its_own_table_only(spark, folder):
    shutil.copy(f"{folder}/cdr_lines.parquet", f"{folder}/cdr_lines_backup.parquet")
    want = spark.read.parquet(f"{folder}/cdr_lines.parquet").count()
    assert streams.stream_source(spark, folder).count() == want


def test_streams_over_an_empty_table_give_no_rows(spark, folder):
    spark.createDataFrame([], LINES_SCHEMA).toPandas().astype(
        {"topic_partition": "int32", "msg_offset": "int64", "msg_key": "str", "line": "str"}).to_parquet(f"{folder}/cdr_lines.parquet")
    for stream in (streams.cdr_fact_stream, streams.asr_feed, streams.streaming_asr):
        assert stream(spark, folder).count() == 0


def test_numbers_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("97.5\r",), ("97.5",)], "t string")
    found = rows.select(F.col("t").rlike(INTEGER_TEXT), F.col("t").rlike(DECIMAL_TEXT)).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (False, False), (False, True)]


def test_keys_of_white_space_are_ignored(spark):
    keys = spark.createDataFrame([("\t\t", 1), (" ", 2), (" 1", 3), (None, 4)], "k string, v int")
    assert [r.key for r in clean_prefix_keys(keys, "k", "v").collect()] == [" 1"]


def test_archive_keeps_line_feeds_inside_messages(spark, tmp_path):
    texts = ["a\nb", "\x1en", "\x1e\n", "plain\r", ""]
    lines = spark.createDataFrame([(dt.datetime(2025, 11, 1), t) for t in texts], "msg_ts timestamp, line string")
    archive_lines(lines, str(tmp_path / "a"))
    assert sorted(r.line for r in read_archive(spark, str(tmp_path / "a")).collect()) == sorted(texts)
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_tied_records_get_ids_in_message_order(spark):
    rows = spark.range(50).selectExpr("0 AS topic_partition", "49 - id AS msg_offset", "CAST(NULL AS long) AS file_seq",
                                      "CAST(NULL AS long) AS cdr_seq", "1 AS route")
    got = {r.msg_offset: r.id for r in assign_ids(rows, 100).collect()}
    assert got == {i: 100 - i for i in range(50)}


@pytest.mark.parametrize("k, n, p", [(0, 5, 0.9), (5, 5, 0.5), (1, 40, 0.3), (400, 900, 0.5), (3, 3, 0.1)])
def test_binomial_tail_is_exact(spark, k, n, p):
    far = range(k, n + 1) if k >= n * p else range(k + 1)
    want = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in far)
    got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), F.lit(p))).first()[0]
    assert got == pytest.approx(want, rel=1e-6)
