"""Batch jobs that write: facts, the fact-table load, the enriched table and the raw archive.

Outputs go under the session's shared storage root (``spark.checkpoint.dir``)
at a location derived from the input folder, so a re-run over the same input
replaces what it wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.timing import utc_date
from switchboard.operators.calls import destination
from switchboard.operators.facts import STORED_COLUMNS, assign_ids, fact_storage_types as storage_types
from switchboard.operators.facts import first_new_id
from pyspark import StorageLevel

from switchboard.operators.parse import compact_parsed, parse_lines, rejects_of
from switchboard.plans.core import FACT_COLUMNS, MESSAGE_KEYS, attempt_rows, attempts_from_calls, enrich_calls
from switchboard.plans.core import fact_projection, folder_attempts, kept_calls_of
from switchboard.session import dataset_dir, ensure_checkpoint_dir, run_dir
from switchboard.sinks.fact_store import FactStore
from switchboard.sinks.tables import archive_lines, read_archive, read_partitioned, write_partitions
from switchboard.sources.dimensions import load_dimensions
from switchboard.sources.tables import read_lines, read_table
from switchboard.sources.topic import topic_dir

FACT_SCHEMA = ("topic_partition int, msg_offset bigint, call_ts timestamp, geo_id int, cust_id int, "
               "vend_id int, cust_rel_id int, vend_rel_id int, route int, connect boolean, early_event boolean, "
               "call_duration_cust float, i_pdd bigint, e_pdd bigint, orig_number string, term_number string")
ENRICHED_EXTRA = ("file_seq bigint, cdr_seq bigint, call_status string, i_tg_id int, e_tg_id int, "
                  "i_rel_cause int, e_rel_cause int, destination string, call_date date")


def write_fact_batch(spark: SparkSession, folder: str, out: str) -> None:
    """Run the line-to-fact job over a folder: facts to ``out/facts``, rejects to ``out/rejects``.

    Lines are scanned and parsed once.  The parsed rows -- typed kept fields,
    with raw text only on rejected lines -- are persisted (memory, spilling to
    disk; recomputed from the source if an executor is lost) and feed both
    outputs.
    """
    dims = load_dimensions(spark, folder)
    parsed = compact_parsed(parse_lines(read_lines(spark, folder))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        calls = kept_calls_of(parsed)
        facts = attempts_from_calls(enrich_calls(calls, dims), dims)
        fact_projection(facts).write.mode("overwrite").parquet(f"{out}/facts")
        rejects_of(parsed).write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        parsed.unpersist()


def cdr_fact_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All messages to routing-attempt facts, written to a table and read back."""
    out = dataset_dir(spark, "cdr_fact_batch", folder)
    write_fact_batch(spark, folder, out)
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/facts")


def fact_storage_types(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows in the stored table's narrow types (overflow fails the job)."""
    typed = storage_types(fact_projection(folder_attempts(spark, folder)))
    return typed.select(*MESSAGE_KEYS, *[c for c in STORED_COLUMNS if c != "id"])


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense descending ids for new fact rows, continuing below the stored minimum."""
    ensure_checkpoint_dir(spark)
    rows = folder_attempts(spark, folder).select(*MESSAGE_KEYS, "file_seq", "cdr_seq", "route")
    first = first_new_id(read_table(spark, folder, "cdr_fact"))
    return assign_ids(rows, first).select(*MESSAGE_KEYS, "route", "id")


def load_rows(attempts: DataFrame) -> DataFrame:
    """Attempt columns a fact load needs: ordering keys plus the stored values."""
    return attempts.select(*MESSAGE_KEYS, "file_seq", "cdr_seq", *[c for c in FACT_COLUMNS
                                                                     if c not in ("orig_number", "term_number")])


def fact_load_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after loading every message's facts with fresh dense ids."""
    ensure_checkpoint_dir(spark)
    store = FactStore(spark, run_dir(spark, "fact_load_upsert"), base=read_table(spark, folder, "cdr_fact"))
    store.load(load_rows(folder_attempts(spark, folder)), key="batch")
    return store.read()


def enriched_rows(attempts: DataFrame, *more: Column) -> DataFrame:
    return attempts.select(*MESSAGE_KEYS, *FACT_COLUMNS, "file_seq", "cdr_seq", "call_status", "i_tg_id",
                           "e_tg_id", "i_rel_cause", "e_rel_cause", destination().alias("destination"),
                           utc_date("call_ts").alias("call_date"), *more)


def enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched attempt rows in a table partitioned by call date, rewritten idempotently."""
    path = topic_dir(spark, "enriched_table", folder) + "/table"
    write_partitions(enriched_rows(folder_attempts(spark, folder)), path, "call_date")
    return read_partitioned(spark, path, FACT_SCHEMA + ", " + ENRICHED_EXTRA)


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line, unchanged, in text files partitioned by arrival date; read back."""
    path = topic_dir(spark, "raw_archive", folder) + "/archive"
    archive_lines(read_lines(spark, folder), path)
    return read_archive(spark, path)


def backfill_facts(lines: DataFrame, dims) -> DataFrame:
    """Facts from file lines: no message identity, the 14 fact columns only."""
    keyed = lines.withColumns({"topic_partition": F.lit(None).cast("int"),
                               "msg_offset": F.lit(None).cast("bigint")})
    return fact_projection(attempt_rows(keyed, dims), keys=())
