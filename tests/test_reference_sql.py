"""Each query with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from switchboard.plans import enrichment, loads, records, reports
from switchboard.plans.reference_sql import oracle_queries
from tests.compare import diff, duck
from tests.conftest import data

PLANS = {
    "parse_records": records.parse_records,
    "select_input_fields": records.select_input_fields,
    "filter_call_status": records.filter_call_status,
    "split_by_destination": records.split_by_destination,
    "status_mix": records.status_mix,
    "call_end_time": records.call_end_time,
    "post_dial_delay": records.post_dial_delay,
    "npanxx": records.npanxx_query,
    "expand_attempts": records.expand_attempts,
    "hot_trunk_share": records.hot_trunk_share,
    "ported_share": records.ported_share,
    "negative_pdd_calls": records.negative_pdd_calls,
    "late_arrivals": records.late_arrivals,
    "redelivered_lines": records.redelivered_lines,
    "cdr_fact_batch": loads.cdr_fact_batch,
    "longest_prefix_join": enrichment.longest_prefix_join,
    "geo_domestic": enrichment.geo_domestic,
    "geo_international": enrichment.geo_international,
    "merge_destinations": enrichment.merge_destinations,
    "customer_lookup": enrichment.customer_lookup,
    "vendor_lookup": enrichment.vendor_lookup,
    "release_code_lookup": enrichment.release_code_lookup,
    "unmapped_customer_trunks": enrichment.unmapped_customer_trunks,
    "unmapped_vendor_trunks": enrichment.unmapped_vendor_trunks,
    "unknown_release_causes": enrichment.unknown_release_causes,
    "unmapped_destinations": enrichment.unmapped_destinations,
    "asr_vendor": reports.asr_vendor,
    "asr_customer": reports.asr_customer,
    "asr_destination": reports.asr_destination,
    "drill_down": reports.drill_down,
    "vendor_scorecard": reports.vendor_scorecard,
    "customer_daily_usage": reports.customer_daily_usage,
    "release_cause_breakdown": reports.release_cause_breakdown,
    "retry_chain_lengths": reports.retry_chain_lengths,
    "failover_recovery": reports.failover_recovery,
    "failover_transitions": reports.failover_transitions,
    "pdd_histogram": reports.pdd_histogram,
    "top_destinations_by_customer": reports.top_destinations_by_customer,
    "busy_hour": reports.busy_hour,
    "switch_file_summary": reports.switch_file_summary,
    "fact_history_daily": reports.fact_history_daily,
    "fact_id_audit": reports.fact_id_audit,
    "vendor_asr_shift": reports.vendor_asr_shift,
}

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if n in PLANS)


def test_every_reference_query_has_a_plan():
    assert set(SQL) - set(PLANS) <= {"cdr_fact_stream"}


# The odd copy (nulls, repeated rows and keys) runs through the core chain.
ODD = ("parse_records", "filter_call_status", "expand_attempts", "cdr_fact_batch", "longest_prefix_join",
       "geo_domestic", "geo_international", "release_code_lookup", "switch_file_summary", "redelivered_lines",
       "asr_vendor", "drill_down", "failover_transitions")
CASES = [(n, "sf0.001") for n in NAMES] + [(n, "odd") for n in ODD]


@pytest.mark.parametrize("name,scale", CASES)
def test_matches_reference_sql(spark, name, scale):
    folder = data(scale)
    got = PLANS[name](spark, folder).collect()
    want = duck(folder).execute(SQL[name]).fetchall()
    problem = diff(got, want)
    assert not problem, problem
