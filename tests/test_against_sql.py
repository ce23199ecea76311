"""Compare every query that has an exact result with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapledger.queries import (
    changes,
    changes_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    history,
    history_sql,
    loading,
    loading_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import to_multiset, connect_duckdb

SQL_BY_QUERY = {
    loading.ingest_pending_snapshots: loading_sql.INGEST_AUDIT,
    loading.ingest_with_quarantine: loading_sql.QUARANTINE_AUDIT,
    loading.ingest_from_empty_store: loading_sql.CURRENT_FROM_EMPTY_STORE,
    loading.ingest_rerun: loading_sql.QUALITY_AFTER_RERUN,
    loading.ingest_restart_after_stop: loading_sql.HISTORY_AFTER_RESTART,
    loading.daily_close_report: loading_sql.CLOSING_REPORT,
    loading.load_monitoring_report: loading_sql.MONITORING_REPORT,
    loading.merge_snapshot_into_history: loading_sql.MERGED_HISTORY,
    loading.upsert_current_table: loading_sql.UPSERTED_CURRENT,
    loading.rebuild_history: loading_sql.REBUILT_HISTORY,
    loading.ingest_run_log: loading_sql.RUN_LOG,
    loading.recover_load_records: loading_sql.RECOVERED_RECORDS,
    loading.roll_back_loads: loading_sql.HISTORY_AFTER_ROLLBACK,
    loading.migrate_stored_history: loading_sql.MIGRATED_HISTORY,
    deliveries.snapshot_dates: deliveries_sql.SNAPSHOT_DATES,
    deliveries.pending_snapshots: deliveries_sql.PENDING_SNAPSHOTS,
    deliveries.declared_snapshot_dates: deliveries_sql.DECLARED_DATES,
    deliveries.required_columns_check: deliveries_sql.REQUIRED_COLUMNS_CHECK,
    cleaning.normalize_movements: cleaning_sql.NORMALIZED_MOVEMENTS,
    cleaning.movement_row_hashes: cleaning_sql.ROW_HASHES,
    cleaning.stage_manual_extract: cleaning_sql.STAGED_MANUAL_EXTRACT,
    cleaning.stage_legacy_extract: cleaning_sql.STAGED_LEGACY_EXTRACT,
    cleaning.spelling_map: cleaning_sql.SPELLING_MAP,
    quality.quality_rule_results: quality_sql.QUALITY_RESULTS,
    quality.snapshot_gate: quality_sql.GATE_VERDICTS,
    quality.quarantine_rows: quality_sql.QUARANTINED_ROWS,
    quality.quality_drift_alerts: quality_sql.QUALITY_DRIFT,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.history_integrity_check: quality_sql.HISTORY_INTEGRITY,
    quality.reconcile_files_with_store: quality_sql.FILE_RECONCILIATION,
    changes.snapshot_diff: changes_sql.SNAPSHOT_DIFF,
    changes.correction_pairs: changes_sql.CORRECTION_PAIRS,
    changes.snapshot_change_counts: changes_sql.CHANGE_COUNTS,
    changes.business_key_sensitivity: changes_sql.KEY_SENSITIVITY,
    history.store_ad_hoc_sql: history_sql.LOAD_FOOTPRINTS,
    history.validity_from_change_log: history_sql.VALIDITY_PERIODS,
    history.current_from_history: history_sql.CURRENT_ROWS,
    history.state_as_of: history_sql.STATES_AS_OF,
    history.state_changes_between: history_sql.STATE_CHANGES,
    history.reappeared_movements: history_sql.REAPPEARANCES,
    history.correction_lineage: history_sql.CORRECTION_CHAINS,
    history.missing_amount_fill_delay: history_sql.AMOUNT_FILL_DELAYS,
    history.key_edit_candidates: history_sql.KEY_EDITS,
    profiles.profile_report: profiles_sql.PROFILE_REPORT,
    profiles.profile_row_summary: profiles_sql.ROW_SUMMARY,
    profiles.profile_candidate_keys: profiles_sql.CANDIDATE_KEYS,
    profiles.profile_value_counts: profiles_sql.VALUE_COUNTS,
    profiles.profile_date_patterns: profiles_sql.DATE_PATTERNS,
    profiles.profile_date_coverage: profiles_sql.DATE_COVERAGE,
    profiles.profile_null_counts: profiles_sql.NULL_COUNTS,
    profiles.profile_entity_null_rate: profiles_sql.ENTITY_NULL_RATE,
    profiles.profile_amount_signs: profiles_sql.AMOUNT_SIGNS,
    profiles.profile_description_by_type: profiles_sql.DESCRIPTION_BY_TYPE,
    profiles.date_order_evidence: profiles_sql.DATE_ORDER_EVIDENCE,
    profiles.cardinality_before_after: profiles_sql.CARDINALITIES,
    profiles.entity_dependency_profile: profiles_sql.ENTITY_DEPENDENCY,
    profiles.minimal_key_search: profiles_sql.MINIMAL_KEYS,
    reports.insights_report: reports_sql.INSIGHTS_REPORT,
    reports.current_overview: reports_sql.CURRENT_OVERVIEW,
    reports.flow_by_product: reports_sql.FLOW_BY_PRODUCT,
    reports.flow_by_fund: reports_sql.FLOW_BY_FUND,
    reports.volume_by_entity: reports_sql.VOLUME_BY_ENTITY,
    reports.client_net_positions: reports_sql.NET_POSITIONS,
    reports.daily_flow: reports_sql.DAILY_FLOW,
    reports.quality_impact: reports_sql.QUALITY_IMPACT,
    reports.amount_histogram: reports_sql.AMOUNT_HISTOGRAM,
    reports.negative_amount_reversals: reports_sql.REVERSALS,
    reports.changes_by_movement_date: reports_sql.CHANGES_BY_DATE,
    reports.late_arrivals: reports_sql.LATE_ARRIVALS,
    reports.change_rates_by_product: reports_sql.CHANGE_RATES_BY_PRODUCT,
    reports.change_rates_by_age: reports_sql.CHANGE_RATES_BY_AGE,
    reports.load_churn_trend: reports_sql.CHURN_TREND,
    reports.repeated_key_outcomes: reports_sql.REPEATED_KEY_OUTCOMES,
    reports.correction_sizes: reports_sql.CORRECTION_SIZES,
    reports.corrected_fields: reports_sql.CORRECTED_FIELDS,
    reports.snapshot_totals: reports_sql.SNAPSHOT_TOTALS,
    reports.restatement_by_date: reports_sql.RESTATEMENT_BY_DATE,
    reports.restatement_totals: reports_sql.RESTATEMENT_TOTALS,
    reports.net_flow_bridge: reports_sql.NET_FLOW_BRIDGE,
    reports.monthly_report_vintages: reports_sql.MONTHLY_VINTAGES,
    reports.client_balance_volatility: reports_sql.CLIENT_VOLATILITY,
    streams.stream_ingest_snapshots: streams_sql.STREAMED_CURRENT,
    streams.stream_clean_and_route: streams_sql.ROUTED_ROWS,
    streams.stream_quality_counters: streams_sql.QUALITY_COUNTERS,
    streams.stream_current_upsert: streams_sql.REPLICATED_CURRENT,
    streams.stream_daily_flow: streams_sql.REPLICATED_DAILY_FLOW,
    streams.stream_change_windows: streams_sql.CHANGE_WINDOWS,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because on small tables they mostly wait on Spark."""

    def run_query(query):
        df = query(spark, data_dir)
        return df.columns, to_multiset(df)

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(run_query, query)
        for query in SQL_BY_QUERY
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, data_dir, results):
    columns, rows = results[query].result()
    expected = connect_duckdb(data_dir).execute(SQL_BY_QUERY[query])
    assert columns == [column[0] for column in expected.description]
    assert rows == to_multiset(expected.fetchall())
