"""The named batch jobs, for the command line."""

from __future__ import annotations

from lathe.plans import accounts, batches, defects, generated, lookups, outputs, products, stations

BATCH_JOBS = {
    "defect_topic_dedup": defects.defect_topic_dedup,
    "topic_offset_ranges": defects.topic_offset_ranges,
    "defect_topic_typed": defects.defect_topic_typed,
    "cdc_defect_inserts": defects.cdc_defect_inserts,
    "defect_table_current": defects.defect_table_current,
    "cdc_rejected_records": defects.cdc_rejected_records,
    "defect_id_filter": defects.defect_id_filter,
    "topic_relay": defects.topic_relay,
    "validated_defect_relay": defects.validated_defect_relay,
    "latest_by_key": defects.latest_by_key_job,
    "defect_code_scan": defects.defect_code_scan,
    "defect_inserts_enriched": defects.defect_inserts_enriched,
    "daily_defects_by_level": defects.daily_defects_by_level,
    "lot_hourly_defects": defects.lot_hourly_defects,
    "defect_history": defects.defect_history,
    "unusable_defect_changes": defects.unusable_defect_changes,
    "defect_tree_totals": defects.defect_tree_totals,
    "defect_pareto": defects.defect_pareto,
    "defect_control_chart": defects.defect_control_chart,
    "late_cdc_records": defects.late_cdc_records,
    "topic_quality_hourly": defects.topic_quality_hourly,
    "account_json_validation": accounts.account_json_validation,
    "account_dead_letter": accounts.account_dead_letter,
    "account_message_dedup": accounts.account_message_dedup,
    "drop_null_records": accounts.drop_null_records_job,
    "document_upsert": accounts.document_upsert,
    "account_index_state": accounts.account_index_state,
    "account_index_rebuild": accounts.account_index_rebuild,
    "workbook_rows": accounts.workbook_rows,
    "workbook_account_index": accounts.workbook_account_index,
    "lookup_left": lookups.lookup_left,
    "lookup_composite": lookups.lookup_composite,
    "lookup_any_key": lookups.lookup_any_key,
    "lookup_chunked": lookups.lookup_chunked,
    "lookup_windowed": lookups.lookup_windowed,
    "lookup_inner_dedup": lookups.lookup_inner_dedup,
    "distinct_lookup_keys": lookups.distinct_lookup_keys,
    "distinct_composite_keys": lookups.distinct_composite_keys,
    "count_or_timeout_batches": batches.count_or_timeout_batches,
    "count_or_timeout_stream": batches.streamed_batches,
    "keyed_batch_rows": batches.keyed_batch_rows,
    "dedup_batches": batches.dedup_batches,
    "cogroup_names_prices": products.cogroup_names_prices,
    "cogroup_pairs_flat": products.cogroup_pairs_flat,
    "keyed_window_labels": stations.keyed_window_labels,
    "keyed_window_label_rows": stations.keyed_window_label_rows,
    "window_running_count": stations.window_running_count,
    "global_window_release": stations.global_window_release,
    "sliding_window_counts": stations.sliding_window_counts,
    "processing_time_windows": stations.processing_time_windows,
    "late_rows": stations.late_rows,
    "window_counts_on_time": stations.window_counts_on_time,
    "stream_late_drop_counts": stations.late_drop_counts,
    "interval_join": stations.interval_join,
    "windowed_interval_join": stations.windowed_interval_join,
    "broadcast_config_enrich": stations.broadcast_config_enrich,
    "config_current": stations.config_current,
    "station_runs": stations.station_runs,
    "stream_view_sql": stations.stream_view_sql,
    "batched_output": outputs.batched_output,
    "batched_stream_sink": outputs.batched_stream_sink,
    "row_sink": outputs.row_sink,
    "log_sink": outputs.log_sink,
    "console_sink": outputs.console_sink,
    "stream_fan_out": outputs.stream_fan_out,
    "bulk_index_requests": outputs.bulk_index_requests,
    "periodic_config_snapshot": outputs.periodic_config_snapshot,
}

#: Jobs that generate their rows and read settings instead of a data folder.
GENERATED_JOBS = {
    "parallel_generator": generated.instance_strings,
    "sequence_batched_output": generated.sequence_flushes,
}

#: Streams of generated rows; ``--input`` replays files with the same columns instead.
GENERATED_STREAMS = {
    "datagen_insert_select": generated.named_events,
    "datagen_cost_stream": generated.user_costs,
}
