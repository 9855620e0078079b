"""The command line lists the jobs and runs one with keyword options."""

from __future__ import annotations

from lakewatch.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"daily_monitoring_run", "monitor_backfill", "olgil_epic_android", "decode_run_log",
            "daily_monitor_stream", "error_rate_alarm", "version_adoption"} <= names
    assert len(names) >= 60


def test_run_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/result"
    code = main(["run", "olgil_epic_android", sf001, "--output", out, "--report_date", "2026-09-15"])
    assert code == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r.report_date.isoformat() for r in rows} == {"2026-09-15"}
    assert main(["run", "no_such_job", sf001]) == 2
