"""Physical-plan checks that guard the jobs' scaling properties."""

from __future__ import annotations

import os
import re

import pytest

from lathe.plans.catalog import BATCH_JOBS
from tests.conftest import data_root

# Jobs whose watermark is global (not per key): their top running-max level is
# one row per hour of the time span, or per delivery, in a single partition.
GLOBAL_WATERMARK = {"late_rows", "window_counts_on_time", "late_cdc_records", "topic_quality_hourly",
                    "stream_late_drop_counts"}

# The one step of a job that may meet in a single partition: what feeds it is already
# one value per task, bounded by the hours that the rows span.
BOUNDED_STEP = {"defect_control_chart": "partial_collect_set(window_start"}


def _plan(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = BATCH_JOBS[name](spark, os.path.join(data_root(), "sf0.001"))
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_all_pairs_joins_or_stray_single_partitions(spark, name):
    plan = _plan(spark, name)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in GLOBAL_WATERMARK:
        lines = plan.splitlines()
        single = [lines[i + 1] for i, line in enumerate(lines) if "SinglePartition" in line]
        assert all(name in BOUNDED_STEP and BOUNDED_STEP[name] in fed_by for fed_by in single)


@pytest.mark.parametrize("name,needed,unread", [
    ("defect_code_scan", {"defect_id"}, {"defect_code", "update_time"}),
    ("daily_defects_by_level", {"kafka_partition", "kafka_offset", "value", "defect_level"},
     {"msg_key", "kafka_ts", "defect_desc", "defect_desc2"}),
    ("lookup_left", {"fact_id", "number", "detail", "defect_desc", "update_time"},
     {"defect_desc2", "enabled", "defect_type"}),
    ("interval_join", {"station_key", "tag", "ts", "source_id"}, {"arrival_ts"}),
])
def test_scans_read_only_needed_columns(spark, name, needed, unread):
    plan = _plan(spark, name)
    schemas = re.findall(r"ReadSchema: struct<(.*?)>(?:,|\s|$)", plan)
    read = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert needed <= read
    assert not (unread & read)
