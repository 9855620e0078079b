"""Physical plans: filters reach the scan, columns are pruned, one scan serves all monitors,
no Python runs in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lakewatch.plans import monitoring, quality, runs, service, trends
from tests.compare import spark_rows


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


_plan = _formatted


def test_monitors_share_one_pruned_scan(spark, sf001):
    df = monitoring.impressions_by_version(spark, sf001)
    text = _formatted(df)
    scans = re.findall(r"Scan parquet", text.split("\n\n")[0])
    assert len(scans) == 1, text
    assert "PushedFilters: [IsNotNull(received_date), GreaterThanOrEqual(received_date" in text
    assert "StringContains(device_type,ANDROID)" in text
    read_schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert not re.search(r"[<,]ts:", read_schema)


def test_single_monitor_pushes_its_day_and_platform(spark, sf001):
    text = _formatted(monitoring.olgil_epic_android(spark, sf001, "2026-09-15"))
    assert "EqualTo(received_date,2026-09-15)" in text
    assert "StringContains(device_type,ANDROID)" in text


def test_unnest_reads_only_needed_columns(spark, sf001):
    text = _formatted(quality.unnest_ab_tests(spark, sf001))
    read_schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "component_events" not in read_schema and not re.search(r"[<,]ts:", read_schema)


@pytest.mark.parametrize("job", [
    monitoring.impressions_by_version, monitoring.monitor_daily_totals, monitoring.check_summary,
    monitoring.approx_impressions_by_version, quality.duplicate_pageviews, quality.version_adoption,
    quality.late_data_impact, quality.hourly_volume_gaps, runs.decode_run_log, runs.redelivered_messages,
    runs.run_latest_state, service.error_alarm_episodes, trends.rolling_baseline_drop,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_duplicate_count_shuffles_no_paths_or_arrays(spark, sf001):
    keys = re.findall(r"hashpartitioning\((.*?)\)", _formatted(quality.duplicate_pageviews(spark, sf001)))
    assert keys and not any(name in key for key in keys for name in ("path#", "ab_tests#", "component_events#"))


def test_redeliveries_window_is_bucketed(spark, sf001):
    text = _formatted(runs.redelivered_messages(spark, sf001))
    assert re.search(r"hashpartitioning\(body#\d+, state#\d+, bucket#\d+", text)


def test_partitioned_table_prunes_partitions(spark, sf001, tmp_path):
    import shutil

    data = tmp_path / "lake"
    data.mkdir()
    spark.read.parquet(f"{sf001}/pageview.parquet").write.partitionBy("received_date").parquet(
        f"{data}/pageview.parquet")
    shutil.copy(f"{sf001}/monitor_checks.parquet", f"{data}/monitor_checks.parquet")
    day = "2026-09-15"
    text = _formatted(monitoring.impressions_by_version(spark, str(data), day, day))
    assert re.search(r"PartitionFilters: \[isnotnull\(received_date#\d+\), \(received_date#\d+ >= 2026-09-15\)", text)
    got = spark_rows(monitoring.impressions_by_version(spark, str(data), day, day))
    assert got == spark_rows(monitoring.impressions_by_version(spark, sf001, day, day))
    one_day = monitoring.olgil_epic_android(spark, str(data), day)
    assert "PartitionFilters: [isnotnull(received_date" in _formatted(one_day)
