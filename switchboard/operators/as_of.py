"""As-of join: the latest dimension row that is valid on a row's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(dim: DataFrame, key: str, valid_from: str, version: str) -> DataFrame:
    """Dimension rows with the first date on which they no longer hold (``valid_to``; NULL for the latest).

    Of rows with equal key and date the one with the largest ``version`` stays.
    Rows with a NULL key or date never hold.
    """
    newest = (dim.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
              .groupBy(key, valid_from).agg(F.max_by(F.struct(*dim.columns), F.col(version)).alias("_row")).select("_row.*"))
    by_date = Window.partitionBy(key).orderBy(valid_from)
    return newest.withColumn("valid_to", F.lead(valid_from).over(by_date))


def as_of_join(rows: DataFrame, dim: DataFrame, key: str, date: str, valid_from: str, version: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the dimension row valid on their ``date``; NULL where there is none.

    Periods of a key do not overlap, so an equi-join on the key with a range check on
    the date finds at most one row and keeps every row of ``rows`` once.
    """
    periods = validity_periods(dim, key, valid_from, version).select(
        F.col(key).alias("_key"), F.col(valid_from).alias("_from"), F.col("valid_to").alias("_to"), *values)
    valid = (F.col(date) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(date) < F.col("_to")))
    return rows.join(periods, (F.col(key) == F.col("_key")) & valid, "left").drop("_key", "_from", "_to")
