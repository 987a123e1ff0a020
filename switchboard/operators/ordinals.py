"""Dense positions in a global order without a single-partition window.

A window with no ``PARTITION BY`` sends every row to one task.  Instead the
rows are written once, as range partitioning samples its input before it deals
it out, then range-partitioned on the order keys, sorted within each partition
and frozen with a reliable checkpoint so the partitioning cannot change between
evaluations.  Rows with equal order keys share a partition: end the keys with an
identity where many rows can tie.  Per-partition row counts -- one row per partition -- give each
partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def with_ordinal(df: DataFrame, order: list[Column], out: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1..N following ``order`` (ties in arbitrary but fixed order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = (df.checkpoint().repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    placed = frozen.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    # One row per partition: bounded by the partition count, not the data.
    offsets = (placed.groupBy("_pid").agg(F.count("*").alias("_n"))
               .withColumn("_start", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_start"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_start") + F.col("_pos") + F.lit(1))
            .drop("_mid", "_pid", "_pos", "_start"))


def with_total(df: DataFrame, total_of: DataFrame, out: str = "total") -> DataFrame:
    """Attach a one-row aggregate (``total_of`` has one column) to every row.

    The aggregate is joined on a constant key, a broadcast hash join with a
    single-row build side.
    """
    single = total_of.select(F.lit(1).alias("_one"), F.col(total_of.columns[0]).alias(out))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(single), "_one").drop("_one")
