"""Properties: prefix matching against brute force, and the attempt-row laws."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from switchboard.operators.prefix import clean_prefix_keys, prefix_match
from switchboard.plans.core import folder_attempts, folder_calls
from tests.conftest import data

digits = st.text(alphabet="0123 ", min_size=0, max_size=5)


def brute_force(probe, keys):
    if probe is None or len(probe) < 2:
        return None, 0
    usable = {}
    for k, v in keys:
        if k is not None and k.strip() != "":
            usable[k] = min(v, usable.get(k, v))
    hits = [k for k in usable if probe.startswith(k)]
    if not hits:
        return None, 0
    best = max(hits, key=len)
    return best, usable[best]


@settings(max_examples=15, deadline=None)
@given(keys=st.lists(st.tuples(st.one_of(st.none(), digits), st.integers(1, 50)), min_size=1, max_size=12),
       probes=st.lists(st.one_of(st.none(), digits), min_size=1, max_size=12))
def test_prefix_match_equals_brute_force(spark, keys, probes):
    kdf = clean_prefix_keys(spark.createDataFrame(keys, "k string, v int"), "k", "v")
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(probes)], "i int, p string")
    got = {r["i"]: (r["matched_key"], r["mapped_id"]) for r in prefix_match(pdf, F.col("p"), kdf).collect()}
    assert got == {i: brute_force(p, keys) for i, p in enumerate(probes)}


def test_attempt_laws(spark):
    folder = data("sf0.001")
    calls = folder_calls(spark, folder)
    rows = folder_attempts(spark, folder)
    n_calls = calls.count()
    final = rows.where(~F.col("early_event"))
    assert final.count() == n_calls
    per_call = rows.groupBy("topic_partition", "msg_offset").agg(
        F.count("*").alias("n"), F.max("route").alias("hi"), F.min("route").alias("lo"),
        F.count_distinct("route").alias("d"))
    assert per_call.where((F.col("n") != F.col("hi")) | (F.col("lo") != 1) | (F.col("d") != F.col("n"))).count() == 0
    # Final attempts are last and carry the whole call's duration and delays.
    last = rows.groupBy("topic_partition", "msg_offset").agg(F.max_by("early_event", "route").alias("e"))
    assert last.where(F.col("e")).count() == 0
    sums = rows.agg(F.sum("call_duration_cust"), F.sum("i_pdd"), F.sum("e_pdd")).first()
    from switchboard.plans.core import add_delays_and_clock
    want = add_delays_and_clock(calls).agg(F.sum("call_duration_cust"), F.sum("i_pdd"), F.sum("e_pdd")).first()
    assert abs(sums[0] - want[0]) < 1e-6 and sums[1] == want[1] and sums[2] == want[2]
