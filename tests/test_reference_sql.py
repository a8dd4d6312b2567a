"""Every job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import os

import pytest

from lathe.plans import accounts, defects, lookups, products, stations
from lathe.plans import reference_sql as ref
from tests.conftest import data_root, duck, rows_of_spark, rows_of_sql

CASES = {
    "defect_topic_dedup": (defects.defect_topic_dedup, ref.DISTINCT_TOPIC_RECORDS_SQL),
    "topic_offset_ranges": (defects.topic_offset_ranges, ref.LANDED_OFFSETS_SQL),
    "defect_topic_typed": (defects.defect_topic_typed, ref.TYPED_ENVELOPES_SQL),
    "cdc_defect_inserts": (defects.cdc_defect_inserts, ref.INSERT_RECORDS_SQL),
    "defect_table_current": (defects.defect_table_current, ref.CURRENT_DEFECT_ROWS_SQL),
    "stream_late_drop_counts": (stations.late_drop_counts, ref.LATE_PER_DELIVERY_SQL),
    "defect_id_filter": (defects.defect_id_filter, ref.DEFECT_ID_ONE_SQL),
    "topic_relay": (defects.topic_relay, ref.RELAYED_RECORDS_SQL),
    "validated_defect_relay": (defects.validated_defect_relay, ref.ROUTED_RECORDS_SQL),
    "latest_by_key": (defects.latest_by_key_job, ref.LATEST_DEFECT_CODES_SQL),
    "defect_code_scan": (defects.defect_code_scan, ref.DEFECT_ID_SCAN_SQL),
    "defect_inserts_enriched": (defects.defect_inserts_enriched, ref.ENRICHED_INSERTS_SQL),
    "daily_defects_by_level": (defects.daily_defects_by_level, ref.DAILY_DEFECTS_BY_LEVEL_SQL),
    "lot_hourly_defects": (defects.lot_hourly_defects, ref.LOT_HOURLY_DEFECTS_SQL),
    "defect_history": (defects.defect_history, ref.DEFECT_PERIODS_SQL),
    "defect_tree_totals": (defects.defect_tree_totals, ref.CODE_TREE_TOTALS_SQL),
    "defect_pareto": (defects.defect_pareto, ref.RANKED_DEFECT_CODES_SQL),
    "defect_control_chart": (defects.defect_control_chart, ref.HOURLY_DEFECT_CHART_SQL),
    "late_cdc_records": (defects.late_cdc_records, ref.LATE_INSERTS_SQL),
    "topic_quality_hourly": (defects.topic_quality_hourly, ref.TOPIC_QUALITY_HOURLY_SQL),
    "account_message_dedup": (accounts.account_message_dedup, ref.DISTINCT_MESSAGES_SQL),
    "drop_null_records": (accounts.drop_null_records_job, ref.NON_NULL_MESSAGES_SQL),
    "lookup_left": (lookups.lookup_left, ref.LEFT_LOOKUP_SQL),
    "lookup_chunked": (lookups.lookup_chunked, ref.LEFT_LOOKUP_SQL),
    "lookup_windowed": (lookups.lookup_windowed, ref.WINDOWED_LOOKUP_SQL),
    "lookup_composite": (lookups.lookup_composite, ref.COMPOSITE_LOOKUP_SQL),
    "lookup_any_key": (lookups.lookup_any_key, ref.ANY_KEY_LOOKUP_SQL),
    "distinct_lookup_keys": (lookups.distinct_lookup_keys, ref.DISTINCT_NUMBERS_SQL),
    "distinct_composite_keys": (lookups.distinct_composite_keys, ref.DISTINCT_NUMBER_CODES_SQL),
    "cogroup_names_prices": (products.cogroup_names_prices, ref.COGROUP_LISTS_SQL),
    "cogroup_pairs_flat": (products.cogroup_pairs_flat, ref.COGROUP_PAIRS_SQL),
    "keyed_window_labels": (stations.keyed_window_labels, ref.WINDOW_LABELS_SQL),
    "keyed_window_label_rows": (stations.keyed_window_label_rows, ref.WINDOW_LABEL_ROWS_SQL),
    "window_running_count": (stations.window_running_count, ref.RUNNING_WINDOW_COUNTS_SQL),
    "global_window_release": (stations.global_window_release, ref.RELEASED_WINDOWS_SQL),
    "sliding_window_counts": (stations.sliding_window_counts, ref.SLIDING_WINDOW_COUNTS_SQL),
    "processing_time_windows": (stations.processing_time_windows, ref.ARRIVAL_WINDOW_SIZES_SQL),
    "late_rows": (stations.late_rows, ref.LATE_READINGS_SQL),
    "window_counts_on_time": (stations.window_counts_on_time, ref.ON_TIME_WINDOW_COUNTS_SQL),
    "interval_join": (stations.interval_join, ref.INTERVAL_PAIRS_SQL),
    "windowed_interval_join": (stations.windowed_interval_join, ref.WINDOWED_INTERVAL_PAIRS_SQL),
    "broadcast_config_enrich": (stations.broadcast_config_enrich, ref.CONFIG_AS_OF_SQL),
    "config_current": (stations.config_current, ref.CURRENT_CONFIG_SQL),
    "station_runs": (stations.station_runs, ref.UNBROKEN_RUNS_SQL),
    "stream_view_sql": (stations.stream_view_sql, ref.TWO_FIELD_VIEW_SQL),
}

# The dead-letter job also carries an error text whose wording is open; compare
# the identifying columns.
PARTIAL = {
    "cdc_rejected_records": (defects.cdc_rejected_records, ref.REJECTED_RECORDS_SQL, 3),
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_partial_matches_reference_sql(spark, name, scale):
    job, sql, width = PARTIAL[name]
    data_dir = os.path.join(data_root(), scale)
    got = sorted((r[:width] for r in rows_of_spark(job(spark, data_dir))), key=repr)
    want = rows_of_sql(duck(data_dir), sql)
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_account_validation_against_strict_parser(spark, scale):
    """Where Python's strict JSON parser reads a message, the job accepts it
    exactly when it is an object, and binds the same field values."""
    import json

    data_dir = os.path.join(data_root(), scale)
    lines = {r.line_id: r.value for r in
             spark.read.parquet(os.path.join(data_dir, "account_lines.parquet")).collect()}
    valid = {r.line_id: (r.uid, r.name, r.tags)
             for r in accounts.account_json_validation(spark, data_dir).collect()}
    checked = 0
    for line_id, value in lines.items():
        if value is None:
            assert line_id not in valid
            continue
        try:
            parsed = json.loads(value)
        except ValueError:
            continue
        checked += 1
        assert (line_id in valid) == isinstance(parsed, dict), value
        if isinstance(parsed, dict):
            want = tuple(None if parsed.get(f) is None else
                         parsed[f] if isinstance(parsed[f], str) else
                         json.dumps(parsed[f], separators=(",", ":"))
                         for f in ("uid", "name", "tags"))
            assert valid[line_id] == want, value
    assert checked > len(lines) // 2
