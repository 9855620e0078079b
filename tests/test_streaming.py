"""Streaming jobs: many batches, files added between runs, reruns from the checkpoint.

Each stream must end with the rows of its batch counterpart, whatever the batch boundaries.
"""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta

import pytest

from lakewatch.plans import runs, service
from lakewatch.sources import schemas
from lakewatch.streaming import daily_monitor, error_alarm, monitor_counts, run_log_worker
from tests.builders import DAY, pv, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, reference_sql, spark_rows

DAY_START = datetime(2026, 9, 15, 10)
SMALL_TABLES = ("monitor_checks", "custom_monitors")


def _split_copy(spark, src_dir: str, dst_dir: str, parts: int, first_half_only: bool = False) -> None:
    """Copy the tables to ``dst_dir``; streamed tables become folders of ``parts`` files."""
    for name in SMALL_TABLES:
        shutil.copy(f"{src_dir}/{name}.parquet", f"{dst_dir}/{name}.parquet")
    for name in ("pageview", "run_log", "function_errors"):
        df = spark.read.parquet(f"{src_dir}/{name}.parquet")
        # Random split: batches do not follow time or key order.
        pieces = df.randomSplit([1.0] * parts, seed=7)
        chosen = pieces[: parts // 2] if first_half_only else pieces
        for i, piece in enumerate(chosen):
            piece.coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


def _add_rest(spark, src_dir: str, dst_dir: str, parts: int) -> None:
    for name in ("pageview", "run_log", "function_errors"):
        df = spark.read.parquet(f"{src_dir}/{name}.parquet")
        for piece in df.randomSplit([1.0] * parts, seed=7)[parts // 2:]:
            piece.coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def split_dir(spark, sf001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    _split_copy(spark, sf001, d, parts=4)
    return d


def test_error_alarm_stream_equals_batch(spark, split_dir, sf001, tmp_path):
    out = str(tmp_path)
    streamed = error_alarm.error_rate_alarm_stream(spark, split_dir, output_dir=out, max_files_per_trigger=1)
    expected = spark_rows(service.error_rate_alarm(spark, sf001))
    assert_same_rows(spark_rows(streamed), expected, "alarm stream")
    again = error_alarm.error_rate_alarm_stream(spark, split_dir, output_dir=out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(again), expected, "alarm stream rerun")


def test_error_alarm_stream_resumes_with_new_files(spark, sf001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    (tmp_path / "data").mkdir()
    _split_copy(spark, sf001, data, parts=4, first_half_only=True)
    error_alarm.error_rate_alarm_stream(spark, data, output_dir=out, max_files_per_trigger=1)
    _add_rest(spark, sf001, data, parts=4)
    streamed = error_alarm.error_rate_alarm_stream(spark, data, output_dir=out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(streamed), spark_rows(service.error_rate_alarm(spark, sf001)), "resumed alarm")


def test_hourly_counts_stream_matches_sql(spark, split_dir, duck001, tmp_path):
    streamed = monitor_counts.hourly_monitor_counts_stream(spark, split_dir, output_dir=str(tmp_path),
                                                           max_files_per_trigger=1)
    assert_matches_sql(streamed, duck001, reference_sql("hourly_monitor_counts_stream"), "hourly stream")


def test_approx_hourly_stream_within_bound(spark, split_dir, duck001, tmp_path):
    approx = monitor_counts.approx_hourly_monitor_counts_stream(spark, split_dir, output_dir=str(tmp_path),
                                                                max_files_per_trigger=1)
    exact = {(r[0], r[1], r[2]): r[3] for r in duck001.execute(reference_sql("hourly_monitor_counts_stream")).fetchall()}
    got = {(r[0].replace(tzinfo=None), r[1], r[2]): r[3] for r in approx.collect()}
    exact = {(k[0].replace(tzinfo=None), k[1], k[2]): v for k, v in exact.items()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1.0, 0.05 * v) if v < 20 else abs(got[k] - v) <= 0.05 * v, (k, v, got[k])


def test_run_log_stream_worker_equals_batch(spark, split_dir, sf001, tmp_path):
    out = str(tmp_path)
    streamed = run_log_worker.run_log_stream_worker(spark, split_dir, output_dir=f"{out}/s", max_files_per_trigger=1)
    batch = runs.run_log_worker(spark, sf001, output_dir=f"{out}/b")
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "stream worker")
    rerun = run_log_worker.run_log_stream_worker(spark, split_dir, output_dir=f"{out}/s", max_files_per_trigger=1)
    assert_same_rows(spark_rows(rerun), spark_rows(batch), "stream worker rerun")


def test_silent_monitors_fail_once_their_day_has_settled(spark, tmp_path):
    rows = [pv("a", ts=DAY_START), pv("b", received_date=DAY + timedelta(days=3), ts=DAY_START + timedelta(days=3))]
    write_tables(spark, str(tmp_path / "data"), pageview=rows)
    out = str(tmp_path / "out")
    verdicts = daily_monitor.daily_monitor_stream(spark, str(tmp_path / "data"), output_dir=out).collect()
    assert verdicts and {(v.actual, v.is_acceptable) for v in verdicts} == {(0, False)}
    assert DAY in {v.report_date for v in verdicts}
    assert not spark.read.parquet(f"{out}/outbox").isEmpty()


def test_no_alert_is_lost_when_a_report_stops_before_its_alerts(spark, tmp_path, monkeypatch):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")

    def arrive(day: int) -> None:
        """A page view that matches no monitor, so that all of them are silent on its day."""
        row = pv(f"p{day}", received_date=DAY + timedelta(days=day), ts=DAY_START + timedelta(days=day))
        spark.createDataFrame([row], schemas.PAGEVIEW).write.mode("append").parquet(f"{data}/pageview.parquet")

    write_tables(spark, data, pageview=[pv("p0", ts=DAY_START)])
    arrive(3)
    daily_monitor.daily_monitor_stream(spark, data, output_dir=out)
    first = {r.report_date for r in spark.read.parquet(f"{out}/outbox").collect()}
    arrive(7)
    with monkeypatch.context() as stopped:
        stopped.setattr(daily_monitor.outbox, "merge_alerts", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_monitor.daily_monitor_stream(spark, data, output_dir=out)
    for _ in range(2):
        verdicts = daily_monitor.daily_monitor_stream(spark, data, output_dir=out).collect()
        days = [r.report_date for r in spark.read.parquet(f"{out}/outbox").collect()]
        assert set(days) == {v.report_date for v in verdicts} > first
        assert len(days) == 5 * len(set(days))
