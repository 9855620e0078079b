"""Edge cases of the monitors, checks and alerts on small hand-built tables."""

from __future__ import annotations

import contextlib
import io
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakewatch.operators import checks as check_ops
from lakewatch.operators import monitors as mon
from lakewatch.operators import profiling
from lakewatch.plans import monitoring
from lakewatch.sources import schemas
from tests.builders import DAY, ab, ce, pv, write_tables

# (actual, expected, percentage_change, text, passes)
SCALAR_CASES = [
    (110, 100, Decimal("0.10"), "10% above the threshold", True),
    (90, 100, Decimal("-0.10"), "10% below the threshold", False),
    (100, 100, Decimal("0.00"), "Threshold was met exactly", False),
    (0, 100, Decimal("-1.00"), "100% below the threshold", False),
    (1004, 1000, Decimal("0.00"), "Threshold was met exactly", True),
    (996, 1000, Decimal("0.00"), "Threshold was met exactly", False),
    (1005, 1000, Decimal("0.00"), "Threshold was met exactly", True),
    (995, 1000, Decimal("-0.01"), "1% below the threshold", False),
    (1125, 1000, Decimal("0.13"), "13% above the threshold", True),
    (875, 1000, Decimal("-0.13"), "13% below the threshold", False),
    (2000, 100, Decimal("19.00"), "1,900% above the threshold", True),
    (5, 0, None, "n/a", True),
]


def test_verdict_scalars(spark):
    df = spark.createDataFrame([(a, e) for a, e, *_ in SCALAR_CASES], "actual long, expected long")
    cols = check_ops.verdict_columns(F.col("actual"), F.col("expected"))
    got = df.select("actual", "expected", cols["percentage_change"], cols["result_information"],
                    cols["is_acceptable"]).collect()
    by_pair = {(r[0], r[1]): r for r in got}
    for actual, expected, change, text, passes in SCALAR_CASES:
        r = by_pair[(actual, expected)]
        assert r[2] == change, (actual, expected, r[2])
        assert r[3] == (f"Actual impressions: {actual} | Expected impressions: {expected} | Percentage: {text}")
        assert r[4] is passes


def _counts(spark, folder, rows, day=DAY):
    write_tables(spark, folder, pageview=rows)
    out = monitoring.impressions_by_version(spark, folder, day, day)
    return {(r.feature_id, r.platform_id, r.browser_version): r.impressions for r in out.collect()}


def test_id_under_two_versions_counts_in_both(spark, scratch):
    epic = [ab("spring_epic", True)]
    rows = [pv("p1", browser_version="6.50", ab_tests=epic), pv("p1", browser_version="6.51", ab_tests=epic),
            pv("p1", browser_version="6.51", ab_tests=epic)]
    counts = _counts(spark, scratch, rows)
    assert counts == {("olgil_epic", "android", "6.50"): 1, ("olgil_epic", "android", "6.51"): 1}
    totals = monitoring.monitor_daily_totals(spark, scratch, DAY, DAY)
    assert {(r.feature_id, r.platform_id): r.total_impressions for r in totals.collect()}[("olgil_epic", "android")] == 2


def test_two_matching_elements_count_once(spark, scratch):
    rows = [pv("p1", ab_tests=[ab("epic_a", True), ab("epic_b", True)])]
    assert _counts(spark, scratch, rows) == {("olgil_epic", "android", "6.50"): 1}


def test_both_conditions_on_the_same_element(spark, scratch):
    rows = [pv("p1", ab_tests=[ab("epic", False), ab("other", True)])]
    assert _counts(spark, scratch, rows) == {}


def test_nulls_and_empty_arrays_never_match(spark, scratch):
    rows = [
        pv("p1", ab_tests=None),
        pv("p2", ab_tests=[]),
        pv("p3", ab_tests=[None]),
        pv("p4", ab_tests=[ab("epic", None)]),
        pv("p5", ab_tests=[ab(None, True)]),
        pv("p6", device_type=None, ab_tests=[ab("epic", True)]),
        pv("p7", component_events=[ce(None, "VIEW")]),
        pv("p8", component_events=[None, ce("APP_EPIC", None)]),
    ]
    assert _counts(spark, scratch, rows) == {}


def test_paths_split_ab_and_component_monitors(spark, scratch):
    both = dict(ab_tests=[ab("epic", True)], component_events=[ce("APP_EPIC", "VIEW")])
    rows = [pv("p1", path=None, **both), pv("p2", path="/a.mp3?x=1", **both), pv("p3", path="/x/y", **both)]
    counts = _counts(spark, scratch, rows)
    assert counts[("olgil_epic", "android", "6.50")] == 1
    assert counts[("braze_epic", "android", "6.50")] == 3


def test_null_version_and_null_ids(spark, scratch):
    epic = [ab("epic", True)]
    rows = [pv("p1", browser_version=None, ab_tests=epic), pv(None, browser_version="7.0", ab_tests=epic),
            pv(None, browser_version="7.0", ab_tests=epic)]
    counts = _counts(spark, scratch, rows)
    assert counts == {("olgil_epic", "android", None): 1, ("olgil_epic", "android", "7.0"): 0}


def test_case_sensitive_matching_and_both_platforms(spark, scratch):
    rows = [
        pv("p1", device_type="android", ab_tests=[ab("epic", True)]),
        pv("p2", ab_tests=[ab("EPIC", True)]),
        pv("p3", device_type="APP_ANDROID_IOS", ab_tests=[ab("epic", True), ab("epic", False)]),
        pv("p4", device_type="APP_ANDROID", component_events=[ce("app_epic", "VIEW"), ce("APP_EPIC", "view")]),
    ]
    counts = _counts(spark, scratch, rows)
    assert counts == {("olgil_epic", "android", "6.50"): 1, ("olgil_epic", "ios", "6.50"): 1}


def test_versions_compared_without_trimming(spark, scratch):
    epic = [ab("epic", True)]
    counts = _counts(spark, scratch, [pv("p1", browser_version="6.50", ab_tests=epic),
                                      pv("p2", browser_version="6.50 ", ab_tests=epic)])
    assert counts == {("olgil_epic", "android", "6.50"): 1, ("olgil_epic", "android", "6.50 "): 1}


def test_totals_are_exact_past_32_bits(spark):
    counts = spark.createDataFrame(
        [(DAY, "olgil_epic", "android", "6.50", 2_000_000_000), (DAY, "olgil_epic", "android", "6.51", 2_000_000_000)],
        "report_date date, feature_id string, platform_id string, browser_version string, impressions long",
    )
    totals = mon.daily_totals(counts, mon.monitor_spine(spark, DAY, DAY))
    got = {(r.feature_id, r.platform_id): r.total_impressions for r in totals.collect()}
    assert got[("olgil_epic", "android")] == 4_000_000_000
    assert got[("braze_epic", "ios")] == 0


@pytest.mark.parametrize("feature,platform,reason", [
    ("no_such", "ios", "unknown_feature"),
    ("olgil_epic", "Android", "unknown_platform"),
    ("olgil_epic", "ios ", "unknown_platform"),
    ("olgil_banner", "android", "unsupported_pair"),
])
def test_ad_hoc_rejects_before_reading(spark, scratch, feature, platform, reason):
    with pytest.raises(ValueError, match=reason):
        monitoring.ad_hoc_monitor_run(spark, f"{scratch}/no_tables_here", feature, platform, DAY)


def test_ad_hoc_equals_daily_run_rows(spark, scratch):
    write_tables(spark, scratch, pageview=[pv("p1", ab_tests=[ab("epic", True)])])
    ad_hoc = monitoring.ad_hoc_monitor_run(spark, scratch, "olgil_epic", "android", DAY).collect()
    daily = monitoring.daily_monitoring_run(spark, scratch, as_of=DAY + timedelta(days=1),
                                            result_store_path=f"{scratch}/s", outbox_path=f"{scratch}/o")
    assert ad_hoc == daily.where("feature_id = 'olgil_epic' AND platform_id = 'android'").collect()


def test_backfill_resumes_a_run_that_stopped_midway(spark, scratch, monkeypatch):
    write_tables(spark, scratch, pageview=[pv("p", ab_tests=[ab("epic", True)])])
    kwargs = dict(result_store_path=f"{scratch}/store", outbox_path=f"{scratch}/box", chunk_days=2)
    seen, store = [], monitoring._store_range

    def stops_at_second(*args):
        seen.append(args[2])
        if len(seen) == 2:
            raise RuntimeError("stopped")
        return store(*args)

    monkeypatch.setattr(monitoring, "_store_range", stops_at_second)
    with pytest.raises(RuntimeError):
        monitoring.monitor_backfill(spark, scratch, DAY, DAY + timedelta(days=3), **kwargs)
    monitoring.monitor_backfill(spark, scratch, DAY, DAY + timedelta(days=3), **kwargs)
    assert seen == [DAY, DAY + timedelta(days=2), DAY + timedelta(days=2)]


def test_recheck_reads_only_the_store(spark, scratch):
    write_tables(spark, scratch, pageview=[pv("p1", ab_tests=[ab("epic", True)])])
    monitoring.result_store_write(spark, scratch, DAY, DAY, result_store_path=f"{scratch}/store")
    checks = spark.read.parquet(f"{scratch}/monitor_checks.parquet")
    verdicts = monitoring.recheck_stored(spark, f"{scratch}/store", checks, DAY, DAY)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        verdicts.explain()
    assert "pageview.parquet" not in buffer.getvalue()
    assert {r.feature_id: r.actual for r in verdicts.where("platform_id = 'android'").collect()} == {
        "olgil_epic": 1, "braze_epic": 0}


def test_production_thresholds_without_a_catalog(spark, scratch):
    write_tables(spark, scratch, pageview=[pv("p1", ab_tests=[ab("epic", True)])], with_checks=False)
    verdicts = monitoring.ad_hoc_monitor_run(spark, scratch, "olgil_epic", "android", DAY).collect()
    assert [(v.check_index, v.actual, v.expected, v.is_acceptable) for v in verdicts] == [(0, 1, 48305, False)]


def test_hourly_gaps_over_a_long_span(spark):
    from datetime import datetime

    from lakewatch.operators import profiling
    from lakewatch.sources import schemas

    # One client clock a year ahead makes a span of 8,761 hours.
    rows = [pv("p1", ts=datetime(2026, 9, 1, 0, 30)), pv("p2", ts=datetime(2027, 9, 1, 0, 10), device_type="APP_IOS")]
    gaps = profiling.hourly_volume_gaps(spark.createDataFrame(rows, schemas.PAGEVIEW))
    summary = gaps.groupBy("platform_id").agg(F.count("*").alias("hours"), F.sum("n_rows").alias("rows"),
                                              F.count_if(~F.col("is_gap")).alias("busy")).collect()
    assert {(r.platform_id, r.hours, r.rows, r.busy) for r in summary} == {
        ("android", 8761, 1, 1), ("ios", 8761, 1, 1)}


def test_ab_test_coverage_drop(spark):
    from lakewatch.operators import profiling
    from lakewatch.sources import schemas

    rows = []
    for offset in range(8):
        day = DAY + timedelta(days=offset)
        with_tests = 1 if offset == 7 else 4  # the last day loses most of its A/B data
        rows += [pv(f"a{offset}-{i}", received_date=day, ab_tests=[ab("x", True)] if i < with_tests else [])
                 for i in range(4)]
    out = {r.received_date: r for r in profiling.ab_test_coverage_drop(
        spark.createDataFrame(rows, schemas.PAGEVIEW)).collect()}
    assert out[DAY].baseline is None and out[DAY].is_drop is False
    last = out[DAY + timedelta(days=7)]
    assert (last.coverage, last.baseline, last.is_drop) == (0.25, 1.0, True)
    assert sum(r.is_drop for r in out.values()) == 1


def test_rows_that_differ_only_in_where_a_null_stands_are_no_copies(spark):
    rows = [
        pv(path=None, device_type="x"), pv(path="x", device_type=None),
        pv(ab_tests=[None, ab("t", True)]), pv(ab_tests=[ab("t", True), None]), pv(ab_tests=[ab("t", True)]),
        pv(ab_tests=[]), pv(ab_tests=None), pv(ab_tests=None),
    ]
    day = profiling.duplicate_pageviews(spark.createDataFrame(rows, schemas.PAGEVIEW)).first()
    assert (day.n_rows, day.n_distinct_ids, day.n_exact_copies, day.n_repeated_ids) == (8, 1, 1, 1)
