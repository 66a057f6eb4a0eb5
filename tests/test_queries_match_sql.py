"""Check that each deterministic named query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_duckdb_query
from wireloom.plans import (
    directory,
    directory_sql,
    hosts,
    hosts_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    training,
    training_sql,
    vectors,
    vectors_sql,
)

REFERENCE_SQL = {
    records.traffic_records: records_sql.TRAFFIC_RECORDS,
    records.threat_records: records_sql.THREAT_RECORDS,
    records.traffic_minute_sums: records_sql.TRAFFIC_MINUTE_SUMS,
    records.threat_minute_sums: records_sql.THREAT_MINUTE_SUMS,
    records.record_messages: records_sql.RECORD_MESSAGES,
    records.syslog_validation: records_sql.SYSLOG_VALIDATION,
    records.plain_split_differences: records_sql.PLAIN_SPLIT_DIFFERENCES,
    records.flow_file_export: records_sql.EXPORTED_FLOWS,
    records.flow_records: records_sql.FLOW_RECORDS,
    records.network_minute_totals: records_sql.NETWORK_MINUTE_TOTALS,
    records.earliest_network_minutes: records_sql.EARLIEST_NETWORK_MINUTES,
    live.traffic_live_ingest: records_sql.TRAFFIC_MINUTE_SUMS,
    live.threat_live_ingest: records_sql.THREAT_MINUTE_SUMS,
    live.stream_late_minute_sums: live_sql.MINUTE_SUMS_WITHOUT_LATE_RECORDS,
    live.stream_clock_guard: live_sql.MINUTE_SUMS_WITH_CLOCK_SKEW_GUARD,
    live.stream_resend_removal: live_sql.DEDUPLICATED_MINUTE_SUMS,
    live.stream_threat_session_match: live_sql.THREAT_SESSION_MATCHES,
    live.message_landing: live_sql.LANDED_MESSAGES,
    live.delimited_transcode: live_sql.TRANSCODED_MESSAGES,
    live.sliding_host_counts: live_sql.SLIDING_HOST_COUNTS,
    live.trailing_host_counts: live_sql.TRAILING_HOST_COUNTS,
    live.running_host_counts: live_sql.RUNNING_HOST_COUNTS,
    live.stream_activity_periods: live_sql.ACTIVITY_PERIODS,
    vectors.traffic_rolling_vectors: vectors_sql.TRAFFIC_ROLLING_VECTORS,
    vectors.threat_rolling_vectors: vectors_sql.THREAT_ROLLING_VECTORS,
    vectors.severity_vectors: vectors_sql.SEVERITY_VECTORS,
    vectors.severity_vector_lookup: vectors_sql.SINGLE_HOST_SEVERITY_VECTORS,
    vectors.vector_backfill: vectors_sql.BACKFILLED_VECTORS,
    vectors.scheduled_vector_refresh: vectors_sql.REFRESHED_VECTORS,
    vectors.syslog_to_vectors: vectors_sql.VECTORS_FROM_SYSLOG,
    vectors.site_clock_refresh: vectors_sql.VECTORS_IN_LOCAL_TIME,
    vectors.vector_feed: vectors_sql.PUBLISHED_VECTORS,
    vectors.stream_severity_snapshots: vectors_sql.SEVERITY_SNAPSHOTS,
    vectors.recent_activity_series: vectors_sql.RECENT_ACTIVITY_SERIES,
    vectors.gap_filled_series: vectors_sql.GAP_FILLED_SERIES,
    vectors.changelog_compaction: vectors_sql.COMPACTED_CHANGELOGS,
    vectors.store_retention: vectors_sql.RETAINED_AND_ARCHIVED_TOTALS,
    vectors.changelog_upsert: vectors_sql.CURRENT_TOTALS,
    training.cohort_training_set: training_sql.COHORT_TRAINING_SET,
    training.cohort_day_coverage: training_sql.COHORT_DAY_COVERAGE,
    training.training_set_update: training_sql.UPDATED_COHORT_SET,
    training.discovered_training_set: training_sql.DISCOVERED_TRAINING_SET,
    training.training_set_counts: training_sql.TRAINING_SET_COUNTS,
    training.dated_file_inventory: training_sql.DATED_FILE_INVENTORY,
    training.entity_minute_sums: training_sql.ENTITY_MINUTE_SUMS,
    training.local_entity_dictionary: training_sql.LOCAL_ENTITY_DICTIONARY,
    training.external_peer_dictionary: training_sql.EXTERNAL_PEER_DICTIONARY,
    training.capped_entity_dictionary: training_sql.CAPPED_ENTITY_DICTIONARY,
    training.entity_dictionary_update: training_sql.UPDATED_ENTITY_DICTIONARY,
    training.feature_view: training_sql.FEATURE_VIEW,
    training.sample_vector_audit: training_sql.SAMPLE_VECTOR_AUDIT,
    training.sample_completeness_audit: training_sql.SAMPLE_COMPLETENESS_AUDIT,
    directory.ldap_events: directory_sql.LDAP_EVENTS,
    directory.ldap_daily_sessions: directory_sql.DAILY_SESSIONS,
    directory.stream_ldap_sessions: directory_sql.SESSIONS_WITH_DURATION,
    directory.ldap_unmatched_events: directory_sql.UNMATCHED_EVENTS,
    directory.ldap_unit_usage: directory_sql.UNIT_USAGE,
    directory.ldap_peak_concurrency: directory_sql.PEAK_CONCURRENCY,
    directory.ldap_login_failures: directory_sql.LOGIN_FAILURES,
    directory.threat_account_attribution: directory_sql.THREAT_ACCOUNTS,
    reports.host_daily_profile: reports_sql.HOST_DAILY_PROFILE,
    reports.subnet_traffic_rollup: reports_sql.SUBNET_TRAFFIC_ROLLUP,
    reports.application_mix: reports_sql.APPLICATION_MIX,
    reports.hourly_top_talkers: reports_sql.HOURLY_TOP_TALKERS,
    reports.ingest_lag_profile: reports_sql.INGEST_LAG_PROFILE,
    reports.scan_detection: reports_sql.SCANS,
    reports.threat_signature_ranking: reports_sql.THREAT_SIGNATURE_RANKING,
    reports.threat_traffic_context: reports_sql.THREAT_TRAFFIC_CONTEXT,
    reports.threat_spread: reports_sql.THREAT_SPREAD,
    hosts.beacon_detection: hosts_sql.BEACONS,
    hosts.watched_host_silences: hosts_sql.WATCHED_HOST_INACTIVITY_GAPS,
    hosts.new_peer_counts: hosts_sql.NEW_PEER_COUNTS,
    hosts.hourly_volume_spikes: hosts_sql.HOURLY_VOLUME_SPIKES,
    hosts.daily_rhythm_drift: hosts_sql.HOURLY_PROFILE_DRIFT,
    hosts.host_components: hosts_sql.HOST_COMPONENTS,
    hosts.endpoint_rank: hosts_sql.ENDPOINT_PAGERANK,
    hosts.shared_peer_pairs: hosts_sql.SHARED_PEER_PAIRS,
    hosts.approx_heavy_peers: hosts_sql.HEAVY_HITTER_PEERS,
    learning.cohort_rhythm_comparison: learning_sql.COHORT_PROFILE_COMPARISON,
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"site": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""

    def run_query(query, tables):
        result_df = query(spark, folders[tables])
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["site", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, folders, query, tables):
    expected_columns, expected_rows = run_duckdb_query(
        folders[tables], REFERENCE_SQL[query]
    )
    actual_columns, actual_rows = results[query, tables].result()
    assert expected_rows, "an empty result would prove nothing"
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
