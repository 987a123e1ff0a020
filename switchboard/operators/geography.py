"""Destination geography: domestic exchanges and international dial codes.

Both branches are located by one family of prefix joins keyed on
``(destination, prefix)``, so a call visits exactly one branch and the call
records are scanned once (no filter-and-union of two scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.numbers import npanxx
from switchboard.operators.calls import DOMESTIC, INTERNATIONAL, destination
from switchboard.operators.lookups import sized_broadcast
from switchboard.operators.prefix import clean_prefix_keys, key_lengths, prefix_match


def domestic_rows(geography: DataFrame) -> DataFrame:
    """Rows of the domestic numbering plan: dial code exactly ``'1'``."""
    return geography.where(F.col("dial_code") == F.lit("1"))


def international_rows(geography: DataFrame) -> DataFrame:
    """Rows whose dial code sorts after ``'1'`` by code point (``'1242'``, ``'20'``, ``'7'``)."""
    return geography.where(F.col("dial_code") > F.lit("1"))


def geography_keys(geography: DataFrame) -> DataFrame:
    """Prefix keys of both branches: ``destination, key, value, key_len``."""
    dom = clean_prefix_keys(domestic_rows(geography).withColumn("destination", F.lit(DOMESTIC)),
                            "npanxx", "geo_id", extra=("destination",))
    intl = clean_prefix_keys(international_rows(geography).withColumn("destination", F.lit(INTERNATIONAL)),
                             "dial_code", "geo_id", extra=("destination",))
    return dom.unionByName(intl)


def locate_calls(calls: DataFrame, geo_keys: DataFrame, lengths: dict[int, int] | None = None, as_coded: bool = False) -> DataFrame:
    """Add ``destination``, ``npanxx`` and ``geo_id`` (0 when unlocated) to kept calls.

    Domestic calls probe with their six-character NPA-NXX, so a three-digit
    area-code key is the fallback; international calls probe with the whole
    terminating number, with no ``+`` or ``011`` removed.
    """
    with_dest = calls.withColumns({
        "destination": destination(),
        "npanxx": F.when(destination() == F.lit(DOMESTIC), npanxx("term_number", as_coded=as_coded)),
    })
    probe = F.when(F.col("destination") == F.lit(DOMESTIC), F.col("npanxx")).otherwise(F.col("term_number"))
    if lengths is None:
        lengths = key_lengths(geo_keys)
    return prefix_match(with_dest, probe, geo_keys, lengths=lengths, on=("destination",),
                        key_out=None, value_out="geo_id", default=0)


def geo_attributes(located: DataFrame, geography: DataFrame) -> DataFrame:
    """Attach ``dial_code``, ``lat`` and ``lon`` of the call's ``geo_id``; NULL on 0 or a miss."""
    attrs = (geography.groupBy("geo_id")
             .agg(F.first("dial_code").alias("dial_code"), F.first("lat").alias("lat"),
                  F.first("lon").alias("lon"))
             .withColumnRenamed("geo_id", "_geo_id"))
    joined = located.join(sized_broadcast(attrs), located["geo_id"] == attrs["_geo_id"], "left")
    return joined.drop("_geo_id")
