"""Call-level filters and derived numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.numbers import orig_number, term_number

KEPT_STATUSES = ("S", "U")
DOMESTIC = "domestic"
INTERNATIONAL = "international"


def filter_call_status(records: DataFrame) -> DataFrame:
    """Keep status exactly ``S`` or ``U`` (case-sensitive, untrimmed) and add both numbers."""
    return (records.where(F.col("call_status").isin(*KEPT_STATUSES))
            .withColumns({"orig_number": orig_number(), "term_number": term_number()}))


def destination(addr_nature: str = "addr_nature"):
    """``'domestic'`` for address nature exactly ``'3'``, else ``'international'`` (NULL included)."""
    return F.when(F.col(addr_nature).eqNullSafe("3"), F.lit(DOMESTIC)).otherwise(F.lit(INTERNATIONAL))


def split_by_destination(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The domestic and international branches; together they hold every call once."""
    domestic = F.col("addr_nature").eqNullSafe("3")
    return calls.where(domestic), calls.where(~domestic)


def merge_destinations(domestic: DataFrame, international: DataFrame) -> DataFrame:
    """Union of both enriched branches, duplicates kept."""
    return domestic.unionByName(international)
