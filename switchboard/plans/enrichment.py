"""Geography, dimension lookups and dimension-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.numbers import npanxx
from switchboard.functions.timing import local_date
from switchboard.operators.attempts import add_pairs, expand_attempts
from switchboard.operators.calls import destination, merge_destinations as union_branches
from switchboard.operators.calls import split_by_destination as branches
from switchboard.operators.geography import domestic_rows, geo_attributes as attach_attributes
from switchboard.operators.geography import international_rows, locate_calls
from switchboard.operators.lookups import date_key_map, date_lookup as attach_date_key, lookup, reduce_map
from switchboard.operators.lookups import sized_broadcast
from switchboard.operators.prefix import clean_prefix_keys, key_lengths, prefix_match
from switchboard.plans.core import MESSAGE_KEYS, add_delays_and_clock, folder_calls
from switchboard.session import ensure_checkpoint_dir
from switchboard.sources.dimensions import load_dimensions, snapshot_rows
from switchboard.sources.tables import read_table

LOCAL_TZ = "America/Chicago"


def _prefix_keys(rows: DataFrame, key: str):
    ensure_checkpoint_dir(rows.sparkSession)
    keys = clean_prefix_keys(rows, key, "geo_id").checkpoint()
    return keys, key_lengths(keys)


def longest_prefix_join(spark: SparkSession, folder: str) -> DataFrame:
    """Longest geography dial code prefixing each kept call's terminating number."""
    calls = folder_calls(spark, folder)
    keys, lengths = _prefix_keys(read_table(spark, folder, "geography_dim"), "dial_code")
    matched = prefix_match(calls, F.col("term_number"), keys, lengths=lengths)
    return matched.select(*MESSAGE_KEYS, F.col("term_number").alias("probe"), "matched_key", "mapped_id")


def geo_domestic(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic calls located by NPA-NXX, intended and as originally coded."""
    calls = folder_calls(spark, folder).where(F.col("addr_nature").eqNullSafe("3"))
    keys, lengths = _prefix_keys(domestic_rows(read_table(spark, folder, "geography_dim")), "npanxx")
    probed = calls.withColumns({"npanxx": npanxx("term_number"),
                                "_as_coded": npanxx("term_number", as_coded=True)})
    located = prefix_match(probed, F.col("npanxx"), keys, lengths=lengths,
                           key_out=None, value_out="geo_id")
    located = prefix_match(located, F.col("_as_coded"), keys, lengths=lengths,
                           key_out=None, value_out="geo_id_as_coded")
    return located.select(*MESSAGE_KEYS, "npanxx", "geo_id", "geo_id_as_coded")


def geo_international(spark: SparkSession, folder: str) -> DataFrame:
    """International calls located by the longest dial code of the whole number."""
    calls = folder_calls(spark, folder).where(~F.col("addr_nature").eqNullSafe("3"))
    keys, lengths = _prefix_keys(international_rows(read_table(spark, folder, "geography_dim")),
                                       "dial_code")
    located = prefix_match(calls, F.col("term_number"), keys, lengths=lengths,
                           key_out=None, value_out="geo_id")
    return located.select(*MESSAGE_KEYS, "term_number", "geo_id")


def located_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Kept calls with destination and ``geo_id`` as the fact job computes them."""
    dims = load_dimensions(spark, folder)
    return locate_calls(folder_calls(spark, folder), dims.geo_keys, dims.geo_lengths)


def with_geo_attributes(located: DataFrame, geography: DataFrame) -> DataFrame:
    attrs = attach_attributes(located, geography)
    unknown = F.col("geo_id") == F.lit(0)
    return attrs.withColumns({c: F.when(~unknown, F.col(c)) for c in ("dial_code", "lat", "lon")})


def geo_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates or dial code of each located call's destination."""
    located = located_calls(spark, folder)
    attrs = with_geo_attributes(located, read_table(spark, folder, "geography_dim"))
    return attrs.select(*MESSAGE_KEYS, "geo_id", "dial_code", "lat", "lon")


def merge_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Both enriched branches as one call stream, duplicates kept."""
    calls = folder_calls(spark, folder)
    geography = read_table(spark, folder, "geography_dim")
    dom, intl = branches(calls)
    dkeys, dlen = _prefix_keys(domestic_rows(geography), "npanxx")
    ikeys, ilen = _prefix_keys(international_rows(geography), "dial_code")
    dom = prefix_match(dom, npanxx("term_number"), dkeys, lengths=dlen,
                       key_out=None, value_out="geo_id")
    intl = prefix_match(intl, F.col("term_number"), ikeys, lengths=ilen,
                        key_out=None, value_out="geo_id")
    cols = [*MESSAGE_KEYS, destination().alias("destination"), "geo_id"]
    return union_branches(dom.select(*cols), intl.select(*cols))


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Customer key of each kept call's ingress trunk group."""
    cmap = reduce_map(read_table(spark, folder, "customer_dim"), "customer_trunk_id", "cust_id")
    return lookup(folder_calls(spark, folder), "i_tg_id", cmap, "cust_id").select(
        *MESSAGE_KEYS, "i_tg_id", "cust_id")


def _raw_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return expand_attempts(add_pairs(add_delays_and_clock(folder_calls(spark, folder))))


def vendor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor key of each routing attempt's egress trunk group."""
    vmap = reduce_map(read_table(spark, folder, "vendor_dim"), "vendor_trunk_id", "vend_id")
    return lookup(_raw_attempts(spark, folder), "e_tg_id", vmap, "vend_id").select(
        *MESSAGE_KEYS, "route", "e_tg_id", "vend_id")


def release_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Release-code keys of both sides of each attempt, from one dimension in two roles."""
    rmap = reduce_map(read_table(spark, folder, "release_code_dim"), "release_code_number", "rel_code_id")
    rows = lookup(_raw_attempts(spark, folder), "i_rel_cause", rmap, "cust_rel_id")
    rows = lookup(rows, "e_rel_cause", rmap, "vend_rel_id")
    return rows.select(*MESSAGE_KEYS, "route", "i_rel_cause", "e_rel_cause", "cust_rel_id", "vend_rel_id")


def date_lookup(spark: SparkSession, folder: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Calendar key of each call's local date; 0 when missing."""
    calls = add_delays_and_clock(folder_calls(spark, folder))
    dated = attach_date_key(calls.withColumn("_local", local_date("call_ts", tz)), "_local",
                            date_key_map(read_table(spark, folder, "date_dim")))
    return dated.select(*MESSAGE_KEYS, "call_ts", "date_id")


def dimension_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The five lookup maps as loaded, one value per key."""
    return snapshot_rows(load_dimensions(spark, folder))


def _map_conflicts(dim: DataFrame, name: str, key: str, value: str) -> DataFrame:
    return (dim.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_text"))
            .agg(F.count_distinct(F.coalesce(F.col(value), F.lit(0))).alias("distinct_values"))
            .withColumn("dim", F.lit(name)))


def _geo_conflicts(rows: DataFrame, name: str, key: str) -> DataFrame:
    usable = rows.where(F.col(key).rlike(r"\S"))
    return (usable.groupBy(F.col(key).alias("key_text"))
            .agg(F.count_distinct("geo_id").alias("distinct_values")).withColumn("dim", F.lit(name)))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with more than one value in the source rows, and the value lookups use."""
    geography = read_table(spark, folder, "geography_dim")
    counts = (_map_conflicts(read_table(spark, folder, "customer_dim"), "customer", "customer_trunk_id", "cust_id")
              .unionByName(_map_conflicts(read_table(spark, folder, "vendor_dim"), "vendor",
                                          "vendor_trunk_id", "vend_id"))
              .unionByName(_map_conflicts(read_table(spark, folder, "release_code_dim"), "release_code",
                                          "release_code_number", "rel_code_id"))
              .unionByName(_geo_conflicts(domestic_rows(geography), "geo_domestic", "npanxx"))
              .unionByName(_geo_conflicts(international_rows(geography), "geo_international", "dial_code")))
    conflicts = counts.where(F.col("distinct_values") >= 2)
    chosen = dimension_snapshot(spark, folder).withColumnRenamed("mapped_id", "chosen")
    return conflicts.join(chosen, ["dim", "key_text"], "left").select(
        "dim", "key_text", "distinct_values", "chosen")


def unmapped_customer_trunks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingress trunk groups with no customer row, with their traffic."""
    known = read_table(spark, folder, "customer_dim").where(F.col("customer_trunk_id").isNotNull()).select(
        F.col("customer_trunk_id").alias("i_tg_id")).distinct()
    missing = folder_calls(spark, folder).join(sized_broadcast(known), "i_tg_id", "left_anti")
    return missing.groupBy("i_tg_id").agg(F.count("*").alias("calls"), F.min("i_iam_t").alias("first_seen"),
                                          F.max("i_iam_t").alias("last_seen"))


def unmapped_vendor_trunks(spark: SparkSession, folder: str) -> DataFrame:
    """Egress trunk groups used by attempts that have no vendor row."""
    known = read_table(spark, folder, "vendor_dim").where(F.col("vendor_trunk_id").isNotNull()).select(
        F.col("vendor_trunk_id").alias("e_tg_id")).distinct()
    missing = _raw_attempts(spark, folder).join(sized_broadcast(known), "e_tg_id", "left_anti")
    return missing.groupBy("e_tg_id").agg(F.count("*").alias("attempts"),
                                          F.count_if("early_event").alias("early_attempts"))


def unknown_release_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Release causes on either side with no release-code row."""
    known = read_table(spark, folder, "release_code_dim").where(
        F.col("release_code_number").isNotNull()).select(F.col("release_code_number").alias("cause")).distinct()
    rows = _raw_attempts(spark, folder)
    sides = (rows.where(~F.col("early_event")).select(F.lit("ingress").alias("side"),
                                                      F.col("i_rel_cause").alias("cause"))
             .unionByName(rows.select(F.lit("egress").alias("side"), F.col("e_rel_cause").alias("cause"))))
    return (sides.join(sized_broadcast(known), "cause", "left_anti")
            .groupBy("side", "cause").agg(F.count("*").alias("row_count")))


def missing_date_keys(spark: SparkSession, folder: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Local call dates the date dimension lacks, with the calls affected."""
    calls = add_delays_and_clock(folder_calls(spark, folder)).where(F.col("call_ts").isNotNull())
    dated = calls.withColumn("local_date", local_date("call_ts", tz)).withColumns({
        "year_val": F.year("local_date"), "day_of_year": F.dayofyear("local_date")})
    days = date_key_map(read_table(spark, folder, "date_dim")).select("year_val", "day_of_year")
    return (dated.join(sized_broadcast(days), ["year_val", "day_of_year"], "left_anti")
            .groupBy("local_date").agg(F.count("*").alias("calls")))


def unmapped_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Terminating-number heads that no geography row locates."""
    located = located_calls(spark, folder).where(F.col("geo_id") == 0)
    return (located.groupBy("destination", F.substring("term_number", 1, 4).alias("head"))
            .agg(F.count("*").alias("calls")))
