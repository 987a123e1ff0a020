"""Gaps in numbered records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_NUMBERS = 1 << 18  # numbers that one task looks at together


def number_gaps(rows: DataFrame, group: str, number: str, bucket: int = BUCKET_NUMBERS) -> DataFrame:
    """What is missing from numbers that count from 1 within each group.

    Returns ``(group, delivered, last_seq, missing, gaps)``: distinct numbers, the
    largest, and the runs without a number up to it, in order.  Numbers are compared
    within buckets, whose edges are then compared with each other, so a group that
    holds most rows is spread over many tasks.  Repeated rows change nothing.
    """
    numbers = rows.select(F.col(group), F.col(number).alias("_n"), F.floor(F.col(number) / F.lit(bucket)).alias("_b")).distinct()

    def runs(before: str, first: str) -> Column:
        """The numbers between two delivered ones, as a list of no or one run."""
        run = F.struct((F.col(before) + 1).alias("first_seq"), (F.col(first) - 1).alias("last_seq"))
        return F.when(F.col(first) > F.col(before) + 1, F.array(run)).otherwise(F.array().cast("array<struct<first_seq:bigint,last_seq:bigint>>"))

    inside = numbers.withColumn("_before", F.lag("_n").over(Window.partitionBy(group, "_b").orderBy("_n")))
    buckets = (inside.groupBy(group, "_b").agg(
        F.count("*").alias("_count"), F.min("_n").alias("_first"), F.max("_n").alias("_last"),
        F.flatten(F.collect_list(F.when(F.col("_before").isNotNull(), runs("_before", "_n")))).alias("_runs")))
    edges = buckets.withColumn("_before", F.coalesce(F.lag("_last").over(Window.partitionBy(group).orderBy("_b")), F.lit(0)))
    return (edges.groupBy(group).agg(
        F.sum("_count").alias("delivered"), F.max("_last").alias("last_seq"),
        F.array_sort(F.flatten(F.collect_list(F.concat(runs("_before", "_first"), "_runs")))).alias("gaps"))
        .select(group, "delivered", "last_seq", (F.col("last_seq") - F.col("delivered")).alias("missing"), "gaps"))
