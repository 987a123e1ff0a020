"""Many-to-one key lookups against small dimension maps.

Every lookup is a left join on a map reduced to one row per key, so it
never drops or multiplies rows; a miss gives 0.  Maps are broadcast when
their measured row count is under the limit, otherwise the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.prefix import BROADCAST_ROW_LIMIT


def sized_broadcast(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count (measured if not given) is within ``limit``.

    Above the limit the join is left to the planner, which shuffles both sides.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def reduce_map(dim: DataFrame, key: str, value: str) -> DataFrame:
    """``key, id``: one row per non-NULL key, the largest value with NULL read as 0."""
    return (dim.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(F.max(F.coalesce(F.col(value), F.lit(0))).alias("id")))


def lookup(df: DataFrame, key: str | Column, dim_map: DataFrame, out: str,
           rows: int | None = None, default: int = 0) -> DataFrame:
    """Add ``out`` = the map's id for ``key``, ``default`` on a miss."""
    key_col = F.col(key) if isinstance(key, str) else key
    k, v = f"_{out}_key", f"_{out}_id"
    side = sized_broadcast(dim_map.select(F.col("key").alias(k), F.col("id").alias(v)), rows)
    joined = df.join(side, key_col == F.col(k), "left")
    return joined.withColumn(out, F.coalesce(F.col(v), F.lit(default))).drop(k, v)


def date_key_map(date_dim: DataFrame) -> DataFrame:
    """``year_val, day_of_year -> date_id``, one row per calendar day."""
    return (date_dim.where(F.col("year_val").isNotNull() & F.col("day_of_year").isNotNull())
            .groupBy("year_val", "day_of_year").agg(F.max("date_id").alias("date_id")))


def date_lookup(df: DataFrame, local_day: str | Column, date_map: DataFrame, out: str = "date_id") -> DataFrame:
    """Add the calendar key of a local date column; 0 when NULL or missing."""
    day = F.col(local_day) if isinstance(local_day, str) else local_day
    side = sized_broadcast(date_map.select(F.col("year_val").alias("_y"), F.col("day_of_year").alias("_d"),
                                           F.col("date_id").alias("_date_id")))
    joined = df.join(side, (F.year(day) == F.col("_y")) & (F.dayofyear(day) == F.col("_d")), "left")
    return joined.withColumn(out, F.coalesce(F.col("_date_id"), F.lit(0))).drop("_y", "_d", "_date_id")
