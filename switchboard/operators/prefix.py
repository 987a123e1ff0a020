"""Longest-prefix match of a probe string against a small key table.

Spark has no prefix index, and a ``startswith`` join plans as a nested loop.
The match is therefore spelled out as one equi-join per distinct key length
on ``substring(probe, 1, n)``, longest first.  Each join is a left lookup on
a table reduced to one row per key, so it never drops or multiplies rows, and
with a broadcast key table the whole match stays in the probe's stage: no
shuffle of the probe side at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.session import ensure_checkpoint_dir

# Broadcast a key table only when it is at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def clean_prefix_keys(keys: DataFrame, key: str, value: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable key: NULL and blank keys dropped, ties to the smallest value.

    Keys are kept untrimmed and case-sensitive.  ``extra`` columns partition
    the key space (for example a destination branch) and are kept.
    """
    usable = keys.where(F.col(key).rlike(r"\S"))
    return (usable.groupBy(*extra, F.col(key).alias("key"))
            .agg(F.min(value).alias("value"))
            .withColumn("key_len", F.length("key")))


def key_lengths(clean_keys: DataFrame) -> dict[int, int]:
    """Rows per key length: a handful of integers, whatever the table size."""
    return {row.key_len: row["count"] for row in clean_keys.groupBy("key_len").count().collect()}


def prefix_match(df: DataFrame, probe: Column, clean_keys: DataFrame, *, lengths: dict[int, int] | None = None,
                 on: tuple[str, ...] = (), key_out: str | None = "matched_key", value_out: str = "mapped_id",
                 default: int | None = 0, min_probe_len: int = 2) -> DataFrame:
    """Add the longest matching key and its value to every row of ``df``.

    ``clean_keys`` comes from :func:`clean_prefix_keys`.  ``on`` names columns
    that must also be equal between row and key (e.g. the destination branch).
    A NULL probe, or one shorter than ``min_probe_len``, matches nothing.
    ``lengths`` gives the keys per length.  Each length is broadcast within the row
    limit and shuffled beyond it; short keys are too few ever to pass it.

    All per-length joins are stated in one SQL statement over temporary
    views, so the plan is analysed once rather than once per join.
    """
    spark = df.sparkSession
    if lengths is None:
        lengths = key_lengths(clean_keys)
    rows = lengths
    lengths = sorted(rows, reverse=True)
    tag = uuid.uuid4().hex[:10]
    rows_view, keys_view = f"_prefix_rows_{tag}", f"_prefix_keys_{tag}"
    # Global temporary views: the rows may belong to another session of the
    # application (a streaming micro-batch) than the persisted key table.
    df.withColumn("_probe", F.when(F.length(probe) >= min_probe_len, probe)).createOrReplaceGlobalTempView(rows_view)
    clean_keys.createOrReplaceGlobalTempView(keys_view)
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    sides, joins = [], []
    for n in lengths:
        cols = ", ".join([f"`{c}` AS `_{c}{n}`" for c in on] + [f"key AS _key{n}", f"value AS _val{n}"])
        sides.append(f"_k{n} AS (SELECT {cols} FROM {db}.{keys_view} WHERE key_len = {n})")
        cond = " AND ".join([f"substring(r._probe, 1, {n}) = _k{n}._key{n}"]
                            + [f"r.`{c}` = _k{n}.`_{c}{n}`" for c in on])
        joins.append(f"LEFT JOIN _k{n} ON {cond}")
    keys = ", ".join(f"_key{n}" for n in lengths) or "CAST(NULL AS STRING)"
    values = ", ".join(f"_val{n}" for n in lengths) or "CAST(NULL AS INT)"
    value = f"coalesce({values}, {default})" if default is not None else f"coalesce({values})"
    outputs = [f"{value} AS `{value_out}`"]
    if key_out:
        outputs.insert(0, f"coalesce({keys}) AS `{key_out}`")
    hints = ", ".join(f"{'BROADCAST' if rows[n] <= BROADCAST_ROW_LIMIT else 'SHUFFLE_HASH'}(_k{n})" for n in lengths)
    select_cols = ", ".join(f"r.`{c}`" for c in df.columns)
    query = (f"WITH {', '.join(sides)} " if sides else "") + (
        f"SELECT /*+ {hints} */ {select_cols}, {', '.join(outputs)} FROM {db}.{rows_view} r {' '.join(joins)}"
        if sides else f"SELECT {select_cols}, {', '.join(outputs)} FROM {db}.{rows_view} r")
    out = spark.sql(query)
    # DROP VIEW, not catalog.dropGlobalTempView: the latter also uncaches every
    # cached plan under the view, which would evict a persisted key table or
    # probe side that later queries of the session still read.
    spark.sql(f"DROP VIEW IF EXISTS {db}.{rows_view}")
    spark.sql(f"DROP VIEW IF EXISTS {db}.{keys_view}")
    return out


def longest_prefix_join(df: DataFrame, probe: str | Column, dim: DataFrame, prefix: str, value: str,
                        default: int = 0, key_out: str | None = "matched_key",
                        value_out: str = "mapped_id") -> DataFrame:
    """Generic longest-prefix lookup of ``probe`` against ``dim[prefix] -> dim[value]``."""
    probe_col = F.col(probe) if isinstance(probe, str) else probe
    ensure_checkpoint_dir(df.sparkSession)
    keys = clean_prefix_keys(dim, prefix, value).checkpoint()
    return prefix_match(df, probe_col, keys, key_out=key_out, value_out=value_out, default=default)
