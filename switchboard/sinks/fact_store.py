"""The fact table as an upsert-by-id store on shared storage.

Rows are written per load (a batch run or a micro-batch) under
``load=<key>/``.  Before a load writes, its first id and row count go to a
ledger entry; a repeated or retried load finds the entry and reuses the same
ids, and its partition overwrite replaces exactly the rows it wrote before.
That is an upsert by id with one commit per load.  The next free id comes
from the ledger and the base table's minimum, not from a scan of all loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.facts import MAX_ID, STORED_COLUMNS, fact_storage_types, ids_from_ordinal, rank_for_ids
from switchboard.sinks.tables import read_written

LEDGER_SCHEMA = "load_key string, first_id bigint, row_count bigint"
STORED_SCHEMA = ("id bigint, call_ts timestamp, geo_id int, cust_id smallint, vend_id smallint, "
                 "cust_rel_id smallint, vend_rel_id smallint, route tinyint, connect tinyint, "
                 "early_event tinyint, call_duration_cust double, i_pdd bigint, e_pdd bigint")


class FactStore:
    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/_ledger"

    @property
    def _loads_path(self) -> str:
        return f"{self.path}/loads"

    def ledger(self) -> DataFrame:
        return read_written(self.spark, self._ledger_path, LEDGER_SCHEMA, "json")

    def _entry(self, key: str):
        rows = self.ledger().where(F.col("load_key") == key).collect()
        return rows[0] if rows else None

    def _next_first_id(self) -> int:
        """One below the lowest id in the base table and every recorded load."""
        lows = []
        if self.base is not None:
            low = self.base.agg(F.min("id")).first()[0]
            if low is not None:
                lows.append(low)
        ledger_low = self.ledger().agg(F.min(F.col("first_id") - F.col("row_count") + 1)).first()[0]
        if ledger_low is not None:
            lows.append(ledger_low)
        return min(lows) - 1 if lows else MAX_ID

    def load(self, facts: DataFrame, key: str, as_coded: bool = False) -> int:
        """Upsert one load of fact rows (with ``file_seq``, ``cdr_seq``, ``route``); returns rows."""
        entry = self._entry(key)
        # The rows are frozen and numbered once; the count reads that
        # checkpoint instead of computing the facts a second time.
        ranked = rank_for_ids(facts)
        count = ranked.count()
        if entry is None:
            first = self._next_first_id()
            self.spark.createDataFrame([(key, first, count)], LEDGER_SCHEMA).coalesce(1).write.mode(
                "append").json(self._ledger_path)
        else:
            first = entry["first_id"]
            if entry["row_count"] != count:
                raise RuntimeError(f"load {key} was recorded with {entry['row_count']} rows, now has {count}")
        stored = fact_storage_types(ids_from_ordinal(ranked, first), as_coded).select(*STORED_COLUMNS)
        (stored.withColumn("load", F.lit(key)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(self._loads_path))
        return count

    def read(self) -> DataFrame:
        """Base rows plus every load, in the stored schema."""
        loads = read_written(self.spark, self._loads_path, STORED_SCHEMA + ", load string").drop("load")
        if self.base is None:
            return loads
        return self.base.select(*STORED_COLUMNS).unionByName(loads)
