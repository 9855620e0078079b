"""Trends, alerts and chosen monitors on a few days of page views, worked out by hand.

The android in-app epic has 4, 4, 0 and 1 page views on four days; everything here is made up for the
tests.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from lakewatch.plans import monitoring, trends
from tests.builders import DAY, ce, pv, write_tables

SEEN = [ce("APP_EPIC", "VIEW")]
CHECK = "TotalImpressionsIsGreaterThan"
D = [DAY + timedelta(days=n) for n in range(4)]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    seen = [(0, 3, "6.1"), (0, 1, "6.2"), (1, 4, "6.2"), (3, 1, None)]
    rows = [pv(f"{d}-{v}-{i}", received_date=D[d], browser_version=v, component_events=SEEN) for d, n, v in seen for i in range(n)]
    rows += [pv(f"i{i}", received_date=D[0], device_type="APP_IOS_PHONE", component_events=SEEN) for i in range(2)]
    checks = [("braze_epic", "android", 0, CHECK, 3), ("braze_epic", "android", 1, CHECK, 0)]
    return write_tables(spark, folder, pageview=rows, monitor_checks=checks)


def own(found):
    """Rows of the android in-app epic without their names, in order."""
    rows = found.where("feature_id = 'braze_epic' and platform_id = 'android'").drop("feature_id", "platform_id").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_totals_and_thresholds_over_time(spark, history):
    assert own(trends.monitor_daily_trend(spark, history)) == [
        (D[0], 4, 0, 4, None), (D[1], 4, 4, 0, 0.0), (D[2], 0, 4, -4, -1.0), (D[3], 1, 0, 1, None)]
    assert own(trends.failure_streaks(spark, history)) == [(D[2], D[3], 2)]
    assert own(trends.alert_history(spark, history)) == [(4, 2, D[2], D[3])]
    assert own(trends.threshold_backtest(spark, history)) == [(0, 3, 4, 2, 0.5, 0, 4), (1, 0, 4, 1, 0.25, 0, 4)]
    assert own(trends.threshold_from_history(spark, history, p=0.5)) == [(4, 1, 0)]
    assert own(trends.threshold_from_history(spark, history, p=0.75)) == [(4, 4, 3)]


def test_shares_of_versions_and_platforms(spark, history):
    assert own(trends.version_share(spark, history)) == [
        (D[0], "6.1", 3, 4, 0.75), (D[0], "6.2", 1, 4, 0.25), (D[1], "6.2", 4, 4, 1.0), (D[3], None, 1, 1, 1.0)]
    assert own(trends.top_versions_per_day(spark, history, k=1)) == [(D[0], 1, "6.1", 3), (D[1], 1, "6.2", 4), (D[3], 1, None, 1)]
    ratios = trends.platform_ratio(spark, history).where("feature_id = 'braze_epic'").orderBy("report_date").collect()
    assert [tuple(r)[2:] for r in ratios] == [(4, 2, 2.0), (4, 0, None), (0, 0, None), (1, 0, None)]


def test_only_chosen_monitors_run(spark, history, scratch):
    where = {"as_of": D[3], "result_store_path": f"{scratch}/store", "outbox_path": f"{scratch}/box"}
    chosen = [("braze_epic", "android"), ("braze_epic", "android"), ("olgil_banner", "android")]
    found = monitoring.selected_monitors_run(spark, history, monitors=chosen, **where)
    assert sorted((r.report_date, r.feature_id, r.check_index, r.actual, r.is_acceptable) for r in found.collect()) == [
        (D[2], "braze_epic", 0, 0, False), (D[2], "braze_epic", 1, 0, False)]
    assert spark.read.parquet(f"{scratch}/store").count() == spark.read.parquet(f"{scratch}/box").count() == 1
    with pytest.raises(ValueError, match="unknown_feature"):
        monitoring.selected_monitors_run(spark, history, monitors=[("none", "ios")], **where)


def test_audit_lists_alerts_that_would_pass_now(spark, history):
    def alert(day, *checks, kind="check_failed"):
        lines = "\n".join(f"{name}: Actual impressions: {was} | Expected impressions: {bar} | Percentage: 1% below the threshold" for name, was, bar in checks)
        return (day, "braze_epic", "android", kind, "s", f"The following checks failed:\n\n{lines}", "email", "android", "r")

    alerts = [alert(D[0], (CHECK, 1, 2), ("Named: with a colon", 1, 3)), alert(D[1], (CHECK, 1, 2), ("Named: with a colon", 1, 4)),
              alert(D[2], (CHECK, 0, 0)), alert(D[3], (CHECK, 0, 0), kind="run_failed")]
    spark.createDataFrame(alerts, monitoring.schemas.ALERTS).write.mode("overwrite").parquet(f"{history}/alert_outbox.parquet")
    assert own(monitoring.alert_outbox_audit(spark, history)) == [(D[0], 3, 1, 4)]
