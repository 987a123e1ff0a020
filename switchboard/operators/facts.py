"""Stored fact shape: narrow key types and dense descending surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.ordinals import with_ordinal, with_total

STORED_COLUMNS = ("id", "call_ts", "geo_id", "cust_id", "vend_id", "cust_rel_id", "vend_rel_id", "route",
                  "connect", "early_event", "call_duration_cust", "i_pdd", "e_pdd")
MAX_ID = 2 ** 63 - 1
ID_ORDER = ("file_seq", "cdr_seq", "route")

_NARROW = {"smallint": 16, "tinyint": 8}


def narrow(col: str, to: str, as_coded: bool = False) -> Column:
    """Cast to ``smallint``/``tinyint``; out-of-range values fail the job.

    With ``as_coded`` values wrap around instead, as a two's-complement store would.
    """
    bits = _NARROW[to]
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    c = F.col(col)
    if as_coded:
        return (F.pmod(c.cast("bigint") - F.lit(lo), F.lit(2 ** bits)) + F.lit(lo)).cast(to)
    return F.when(c.isNull() | c.between(lo, hi), c.cast(to)).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} out of {to} range: "), c.cast("string"))))


def fact_storage_types(facts: DataFrame, as_coded: bool = False) -> DataFrame:
    """Keys to smallint, route to tinyint, flags to 0/1, duration widened exactly to double.

    Phone numbers are dropped; every other column passes unchanged.
    """
    typed = facts.withColumns({
        **{c: narrow(c, "smallint", as_coded) for c in ("cust_id", "vend_id", "cust_rel_id", "vend_rel_id")},
        "route": narrow("route", "tinyint", as_coded),
        "connect": F.col("connect").cast("tinyint"),
        "early_event": F.col("early_event").cast("tinyint"),
        "call_duration_cust": F.col("call_duration_cust").cast("double"),
    })
    return typed.drop("orig_number", "term_number")


def first_new_id(existing_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """One row ``first_id``: one below the lowest existing id, or the largest long when empty."""
    return existing_ids.agg((F.min(id_col) - F.lit(1)).alias("_low")).select(
        F.coalesce(F.col("_low"), F.lit(MAX_ID).cast("bigint")).alias("first_id"))


def rank_for_ids(rows: DataFrame, order: tuple[str, ...] = ID_ORDER) -> DataFrame:
    """``rows`` frozen by a reliable checkpoint with ``_ordinal`` 1..N in ``order`` (NULLs first), ties by message.

    Counting the result reads the checkpoint, not the rows' lineage.
    """
    identity = [c for c in ("topic_partition", "msg_offset") if c in rows.columns]
    return with_ordinal(rows, [F.col(c).asc_nulls_first() for c in (*order, *identity)], "_ordinal")


def ids_from_ordinal(ranked: DataFrame, first_id: DataFrame | int, out: str = "id") -> DataFrame:
    """Dense descending ids from :func:`rank_for_ids` output: ordinal 1 gets ``first_id``."""
    if isinstance(first_id, int):
        return ranked.withColumn(out, F.lit(first_id).cast("bigint") - (F.col("_ordinal") - 1)).drop("_ordinal")
    placed = with_total(ranked, first_id.select("first_id"), "_first")
    return placed.withColumn(out, F.col("_first") - (F.col("_ordinal") - 1)).drop("_ordinal", "_first")


def assign_ids(rows: DataFrame, first_id: DataFrame | int, order: tuple[str, ...] = ID_ORDER,
               out: str = "id") -> DataFrame:
    """Dense descending ids: the first row in ``order`` (NULLs first) gets ``first_id``."""
    return ids_from_ordinal(rank_for_ids(rows, order), first_id, out)
