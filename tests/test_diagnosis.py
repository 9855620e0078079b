"""Diagnosis jobs: reference SQL on the test tables, and small cases worked out by hand.

All page views, versions and messages of the small cases are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from lakewatch.plans import diagnosis, monitoring
from tests.builders import DAY, ab, ce, pv, write_tables
from tests.compare import assert_matches_sql, reference_sql, spark_rows
from tests.conftest import data_root_dir, duck_views
from tests.test_runlog_semantics import body

NAMES = ["monitor_funnel", "release_regression", "monitoring_coverage", "failure_diagnosis", "feature_drop_scan"]
EPIC = [ab("epic", True)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, tables):
    folder = f"{data_root_dir()}/{tables}"
    assert_matches_sql(getattr(diagnosis, name)(spark, folder), duck_views(folder), reference_sql(name), name)


def day(n: int):
    return DAY + timedelta(days=n)


def views(n: int, count: int, **fields) -> list:
    return [pv(f"d{n}-{i}", received_date=day(n), **fields) for i in range(count)]


def test_funnel_counts_the_deepest_condition_of_each_page_view(spark, scratch):
    rows = [
        pv("all", ab_tests=[ab("other", False), ab("epic_1", True)]),
        pv("all", browser_version="6.51", ab_tests=None),  # the same page view, less deep
        pv("split", ab_tests=[ab("epic_1", False), ab("other", True)]),
        pv("unnamed", ab_tests=[None, ab(None, True)]),
        pv("null_element", ab_tests=[None]),
        pv("audio", path="/a.mp3", ab_tests=EPIC),
        pv("no_path", path=None, ab_tests=EPIC),
        pv("web", device_type="DESKTOP", ab_tests=EPIC),
        pv(None, ab_tests=EPIC),
    ]
    write_tables(spark, scratch, pageview=rows)
    found = {(r.report_date, r.feature_id, r.platform_id): tuple(r[3:]) for r in diagnosis.monitor_funnel(spark, scratch, DAY, day(1)).collect()}
    assert len(found) == 10
    assert found[DAY, "olgil_epic", "android"] == (6, 4, 3, 2, 1)
    assert found[DAY, "braze_epic", "android"] == (6, 6, 0, 0, 0)
    assert found[day(1), "olgil_epic", "android"] == (0,) * 5


def test_a_release_without_the_feature_is_listed(spark, scratch):
    rows = [pv(f"old{i}", browser_version="6.1", component_events=[ce("APP_EPIC", "VIEW")] if i < 3 else None) for i in range(4)]
    rows += [pv(f"new{i}", browser_version="6.2") for i in range(5)] + [pv("new0", browser_version="6.2"), pv(None, browser_version="6.3")]
    write_tables(spark, scratch, pageview=rows)
    found = diagnosis.release_regression(spark, scratch).where("feature_id = 'braze_epic'").collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("android", "6.1", 4, 3, 0.75, 0.0), ("android", "6.2", 5, 0, 0.0, 0.75), ("android", "6.3", 0, 0, None, 3 / 9)]


def run_log_rows():
    """Messages about the android epic on four days, sent at noon of the day after."""
    noon = datetime(DAY.year, DAY.month, DAY.day, 12)
    states = [["RUNNING", "SUCCEEDED"], ["FAILED"], ["RUNNING", None], []]
    sent = [(n, k, state) for n, day_states in enumerate(states) for k, state in enumerate(day_states)]
    return [(10 * n + k, noon + timedelta(days=n + 1, minutes=k), body(platform="android", qid=f"q{n}"), state) for n, k, state in sent]


def test_coverage_names_the_outcome_of_every_day(spark, scratch):
    write_tables(spark, scratch, run_log=run_log_rows())
    found = diagnosis.monitoring_coverage(spark, scratch, DAY, day(3))
    own = found.where("feature_id = 'olgil_epic' and platform_id = 'android'").orderBy("report_date").collect()
    assert [(r.n_executions, r.outcome) for r in own] == [(1, "checked"), (1, "run_failed"), (1, "unfinished"), (0, "not_started")]
    assert found.count() == 20
    assert diagnosis.monitoring_coverage(spark, scratch).count() == 15


def test_catch_up_runs_missed_days_only_and_once(spark, scratch):
    rows = [row for n in range(4) for row in views(n, 3, ab_tests=EPIC)]
    write_tables(spark, scratch, pageview=rows, run_log=run_log_rows(), monitor_checks=[("olgil_epic", "android", 0, "TotalImpressionsIsGreaterThan", 3)])
    where = {"result_store_path": f"{scratch}/store", "outbox_path": f"{scratch}/box"}
    for _ in range(2):
        found = diagnosis.missed_days_catch_up(spark, scratch, **where)
        own = found.where("platform_id = 'android'").orderBy("report_date").collect()
        assert [(r.report_date, r.actual, r.outcome) for r in own] == [(day(1), 3, "run_failed"), (day(2), 3, "unfinished"), (day(3), 3, "not_started")]
        assert sorted(r.report_date for r in spark.read.parquet(f"{scratch}/box").collect()) == [day(1), day(2), day(3)]
    stored = spark.read.parquet(f"{scratch}/store")
    assert stored.where(f"report_date = '{DAY}' and platform_id = 'android' and feature_id = 'olgil_epic'").isEmpty()
    backfill = monitoring.backfill_verdicts(spark, scratch).where(f"report_date > '{DAY}'")
    assert spark_rows(found.drop("outcome")) == spark_rows(backfill)


def test_failing_monitor_names_the_lost_condition(spark, scratch):
    rows = [row for n in range(7) for row in views(n, 8, ab_tests=EPIC)]
    rows += views(7, 8, ab_tests=[ab("epic", False)])  # nobody completes the test any more
    rows += views(8, 8, ab_tests=None)
    rows += views(9, 8, ab_tests=EPIC)  # all well, so the threshold is wrong
    write_tables(spark, scratch, pageview=rows, monitor_checks=[("olgil_epic", "android", 0, "TotalImpressionsIsGreaterThan", 8)])
    found = {r.report_date: (r.lost_at, r.change) for r in diagnosis.failure_diagnosis(spark, scratch, day(6), day(10)).collect()}
    assert found == {day(6): (None, None), day(7): ("matched", 0.0), day(8): ("with_elements", 0.0), day(9): (None, None), day(10): ("on_platform", 0.0)}


def test_a_platform_without_its_page_views_is_held(spark, scratch):
    rows = [row for n in range(7) for row in views(n, 10, ab_tests=EPIC)] + [pv(f"i{n}", received_date=day(n), device_type="APP_IOS_PHONE") for n in range(8)]
    write_tables(spark, scratch, pageview=rows + views(7, 4, ab_tests=EPIC))
    where = {"as_of": day(8), "result_store_path": f"{scratch}/store", "outbox_path": f"{scratch}/box"}
    for _ in range(2):
        found = {(r.feature_id, r.platform_id): tuple(r)[3:] for r in diagnosis.guarded_daily_run(spark, scratch, **where).collect()}
        assert found["olgil_epic", "android"] == found["braze_epic", "android"] == (4, 10.0, "held", None)
        assert found["olgil_epic", "ios"] == (1, 1.0, "checked", 1)
        kinds = sorted((r.platform_id, r.kind) for r in spark.read.parquet(f"{scratch}/box").collect())
        assert kinds == [("android", "data_incomplete")] + [("ios", "check_failed")] * 3
        assert spark.read.parquet(f"{scratch}/store").where("platform_id = 'android'").isEmpty()
    more = [pv(f"late{i}", received_date=day(7), ab_tests=EPIC) for i in range(3)]
    write_tables(spark, scratch, pageview=rows + views(7, 4, ab_tests=EPIC) + more)
    found = diagnosis.guarded_daily_run(spark, scratch, **where).where("feature_id = 'olgil_epic' and platform_id = 'android'").first()
    assert (found.page_views, found.state, found.n_failed) == (7, "checked", 0)


def test_a_feature_that_vanishes_is_found_on_days_without_rows_too(spark, scratch):
    both = {"ab_tests": [ab("sale", True), ab("sale", True), ab(None, True)], "component_events": [ce("MENU", "OPEN"), ce(None, "OPEN")]}
    rows = [row for n in range(7) for row in views(n, 4, **both)] + views(7, 4, component_events=[ce("MENU", "OPEN")])
    write_tables(spark, scratch, pageview=rows)
    found = diagnosis.feature_drop_scan(spark, scratch, day(7), day(8), min_baseline=3).collect()
    assert sorted(tuple(r) for r in found) == [
        (day(7), "android", "ab_test", "sale", "true", 0, 4.0),
        (day(8), "android", "ab_test", "sale", "true", 0, 24 / 7),
        (day(8), "android", "component", "MENU", "OPEN", 0, 4.0)]
