"""Map each query to the reference SQL statement used to validate its output."""

from calltide.plans import (
    capacity,
    capacity_sql,
    data_quality,
    data_quality_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    live_calls,
    live_calls_sql,
    live_counts,
    live_counts_sql,
)

STATEMENTS = {
    ingest.load_call_files: ingest_sql.CALLS_IN_FILES,
    ingest.load_code_files: ingest_sql.ENTRIES_IN_CODE_FILES,
    ingest.merge_code_amendments: ingest_sql.AMENDED_CODES,
    ingest.parse_call_messages: ingest_sql.PARSED_MESSAGES,
    ingest.stream_message_triage: ingest_sql.MESSAGE_STATUSES,
    ingest.stream_labelled_calls: ingest_sql.LABELLED_CALLS,
    ingest.stream_validated_call_table: ingest_sql.MESSAGE_VALIDATION_RESULTS,
    ingest.recover_quarantined_calls: ingest_sql.REPAIRED_MESSAGES,
    live_counts.stream_crime_type_counts: live_counts_sql.RUNNING_COUNTS,
    live_counts.triggered_counts: live_counts_sql.RUNNING_COUNTS,
    live_counts.stream_labelled_counts: live_counts_sql.CLOSED_WINDOW_COUNTS,
    live_counts.correct_closed_counts: live_counts_sql.CORRECTED_COUNTS,
    live_counts.export_saved_stream_state: live_counts_sql.OPEN_WINDOW_COUNTS,
    live_counts.run_both_count_streams: live_counts_sql.RUNNING_AND_CLOSED_COUNTS,
    live_counts.files_to_labelled_counts: live_counts_sql.LABELLED_COUNTS_FROM_FILES,
    live_counts.resume_counts_after_stop: live_counts_sql.COUNTS_AT_STOP_AND_END,
    live_counts.watermark_losses: live_counts_sql.LATE_MESSAGES,
    live_counts.backfill_then_stream_counts: live_counts_sql.BACKFILLED_COUNTS,
    live_counts.merge_new_files_into_counts: live_counts_sql.COUNTS_CHANGED_BY_FILES,
    live_counts.stream_deduplicated_counts: live_counts_sql.DISTINCT_CALL_COUNTS,
    live_counts.stream_upsert_counts: live_counts_sql.UPSERTED_COUNTS,
    live_counts.stream_hourly_peaks: live_counts_sql.HOURLY_PEAKS,
    live_counts.stream_surge_alerts: live_counts_sql.SURGE_ALERTS,
    live_calls.upsert_calls_from_topic: live_calls_sql.UPSERTED_CALLS,
    live_calls.stream_address_sessions: live_calls_sql.CLOSED_SESSIONS,
    live_calls.stream_repeat_call_matches: live_calls_sql.REPEAT_MATCHES,
    live_calls.stream_disposition_changes: live_calls_sql.DISPOSITION_CHANGES,
    live_calls.stream_agency_silences: live_calls_sql.AGENCY_INACTIVITY_GAPS,
    history.assign_sliding_windows: history_sql.CALLS_IN_WINDOWS,
    history.history_window_counts: history_sql.WINDOW_COUNTS,
    history.history_labelled_counts: history_sql.LABELLED_COUNTS,
    history.top_crime_types_per_window: history_sql.TOP_TYPES_PER_WINDOW,
    history.peak_window_per_crime_type: history_sql.DAILY_PEAK_WINDOWS,
    history.call_count_subtotals: history_sql.SUBTOTALS,
    history.weekday_hour_profile: history_sql.WEEKLY_PROFILE,
    history.zero_filled_hourly_counts: history_sql.GAP_FILLED_HOURLY_COUNTS,
    history.daily_crime_trend: history_sql.DAILY_TREND,
    history.call_surge_windows: history_sql.SURGE_WINDOWS,
    history.outcome_shares_by_crime_type: history_sql.OUTCOME_SHARES,
    history.outcomes_as_of_call_time: history_sql.OUTCOMES_WITH_AS_OF_DESCRIPTIONS,
    history.reporting_delay_by_crime_type: history_sql.REPORTING_DELAYS,
    history.address_hotspots: history_sql.HOTSPOTS,
    history.repeat_call_rates: history_sql.REPEAT_RATES,
    history.follow_up_crime_types: history_sql.FOLLOW_UPS,
    history.link_calls_into_incidents: history_sql.INCIDENTS,
    data_quality.latest_call_versions: data_quality_sql.CURRENT_VERSIONS,
    data_quality.consolidate_call_sources: data_quality_sql.CONSOLIDATED_DAILY_COUNTS,
    data_quality.repair_call_times: data_quality_sql.REPAIRED_TIMES,
    data_quality.call_field_profile: data_quality_sql.FIELD_PROFILE,
    data_quality.call_consistency_audit: data_quality_sql.INCONSISTENCIES_BY_AGENCY,
    data_quality.disposition_code_coverage: data_quality_sql.CODE_COVERAGE,
    data_quality.crime_type_spellings: data_quality_sql.CANONICAL_SPELLINGS,
    data_quality.group_misspelled_crime_types: data_quality_sql.MISSPELLING_GROUPS,
    data_quality.reconcile_history_with_topic: data_quality_sql.RECONCILIATION,
    data_quality.payload_schema_drift: data_quality_sql.PAYLOAD_FIELD_PROFILE,
    data_quality.topic_offset_audit: data_quality_sql.OFFSET_GAPS,
    data_quality.resent_message_report: data_quality_sql.DUPLICATE_PAYLOADS,
    data_quality.sender_clock_skew: data_quality_sql.EARLY_SENDERS,
    capacity.progress_report: capacity_sql.BATCH_REPORT,
    capacity.compare_tuning_settings: capacity_sql.SETTINGS_COMPARISON,
    capacity.falling_behind_streaks: capacity_sql.OVERRUN_STREAKS,
    capacity.state_growth_by_run: capacity_sql.STATE_GROWTH,
    capacity.fit_batch_cost: capacity_sql.BATCH_COST,
    capacity.recommend_batch_limits: capacity_sql.MAX_BATCH_SIZES,
    capacity.progress_log_audit: capacity_sql.LOG_HEALTH,
    capacity.watermark_delay_choices: capacity_sql.LATENESS_BY_DELAY,
    capacity.backlog_under_rate_limit: capacity_sql.BACKLOG_BY_LIMIT,
    capacity.partition_load_by_hour: capacity_sql.PARTITION_LOAD,
    capacity.restart_offsets_by_hour: capacity_sql.RESTART_OFFSETS,
}
