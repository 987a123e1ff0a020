"""Dimension snapshot: the five lookup maps, read once per run and anew for the next.

Each map is reduced to one row per key, persisted and counted.  The counts
are the proven size bound that decides whether a lookup may broadcast it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.geography import geography_keys
from switchboard.operators.lookups import reduce_map
from switchboard.operators.prefix import key_lengths
from switchboard.sources.tables import read_table

DIMENSION_TABLES = ("geography_dim", "customer_dim", "vendor_dim", "release_code_dim")


@dataclass
class Dimensions:
    geography: DataFrame        # geography_dim as stored, for attributes
    geo_keys: DataFrame         # destination, key, value, key_len
    customer: DataFrame         # key, id
    vendor: DataFrame           # key, id
    release_code: DataFrame     # key, id
    geo_lengths: dict[int, int] = field(default_factory=dict)  # rows per key length
    rows: dict[str, int] = field(default_factory=dict)

    def release(self) -> None:
        for df in (self.geo_keys, self.customer, self.vendor, self.release_code):
            df.unpersist()


def snapshot_from_tables(geography: DataFrame, customer_dim: DataFrame, vendor_dim: DataFrame,
                         release_code_dim: DataFrame) -> Dimensions:
    """Reduce, persist and measure the lookup maps."""
    geo_keys = geography_keys(geography).persist()
    customer = reduce_map(customer_dim, "customer_trunk_id", "cust_id").persist()
    vendor = reduce_map(vendor_dim, "vendor_trunk_id", "vend_id").persist()
    release = reduce_map(release_code_dim, "release_code_number", "rel_code_id").persist()
    rows = {
        "geo_keys": geo_keys.count(),
        "customer": customer.count(),
        "vendor": vendor.count(),
        "release_code": release.count(),
    }
    return Dimensions(geography=geography, geo_keys=geo_keys, customer=customer, vendor=vendor,
                      release_code=release, geo_lengths=key_lengths(geo_keys), rows=rows)


_SNAPSHOTS: dict[tuple[str, str], Dimensions] = {}


def load_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Read the four dimension tables of a folder and build the snapshot of one run.

    The folder's previous snapshot is released first.  Spark would otherwise
    answer the new read from it, even where the files have changed since.  Results
    that still refer to it read the tables again.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    if key in _SNAPSHOTS:
        _SNAPSHOTS.pop(key).release()
    tables = {name: read_table(spark, folder, name) for name in DIMENSION_TABLES}
    dims = snapshot_from_tables(tables["geography_dim"], tables["customer_dim"],
                                tables["vendor_dim"], tables["release_code_dim"])
    _SNAPSHOTS[key] = dims
    return dims


def snapshot_rows(dims: Dimensions) -> DataFrame:
    """The maps as one table ``dim, key_text, mapped_id`` for inspection."""
    def as_rows(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("dim"), F.col("key").cast("string").alias("key_text"),
                         F.col("id").cast("int").alias("mapped_id"))
    geo = dims.geo_keys.select(
        F.when(F.col("destination") == "domestic", F.lit("geo_domestic"))
        .otherwise(F.lit("geo_international")).alias("dim"),
        F.col("key").alias("key_text"), F.col("value").cast("int").alias("mapped_id"))
    return (as_rows("customer", dims.customer).unionByName(as_rows("vendor", dims.vendor))
            .unionByName(as_rows("release_code", dims.release_code)).unionByName(geo))
