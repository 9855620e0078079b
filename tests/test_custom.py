"""SQL-text monitors: compile checks, failure isolation and totals (texts made up for the tests)."""

from __future__ import annotations

from lakewatch.plans import custom
from tests.builders import DAY, ab, pv, write_tables
from tests.compare import duck_rows

TEXTS = [
    ("good", "ios", "SELECT browser_version, count(DISTINCT page_view_id) FROM pageview "
                    "WHERE received_date = :day GROUP BY 1", 0),
    ("extra_columns", "ios", "SELECT browser_version, count(*) AS n, max(ts) FROM pageview "
                             "WHERE received_date = :day GROUP BY 1", 5),
    ("no_rows", "ios", "SELECT path, count(*) FROM pageview WHERE received_date = :day AND path = 'none' GROUP BY 1", 0),
    ("null_counts", "ios", "SELECT 'x', CAST(NULL AS INT) FROM pageview WHERE received_date = :day", 0),
    ("bad_syntax", "ios", "SELECT browser_version, count(*) FROM pageview WHERE (received_date = :day GROUP BY 1", 0),
    ("missing_table", "ios", "SELECT path, count(*) FROM pageviews GROUP BY path", 0),
    ("one_column", "ios", "SELECT count(*) FROM pageview", 0),
    ("string_count", "ios", "SELECT path, 'many' FROM pageview", 0),
    ("fails_at_runtime", "ios", "SELECT path, CAST(path AS INT) FROM pageview WHERE received_date = :day", 0),
    ("a_statement", "ios", "DROP TABLE pageview", 0),
]


def test_custom_runs_isolate_failures(spark, scratch):
    rows = [pv("p1", ab_tests=[ab("epic", True)]), pv("p2", browser_version="6.51"), pv("p2", browser_version="6.51"),
            pv("p3", received_date=DAY.replace(day=1))]
    write_tables(spark, scratch, pageview=rows, custom_monitors=TEXTS)
    runs = {r.feature_id: r for r in custom.custom_monitor_run(spark, scratch, DAY).collect()}
    assert {k for k, r in runs.items() if r.state == "FAILED"} == {
        "bad_syntax", "missing_table", "one_column", "string_count", "fails_at_runtime", "a_statement"}
    assert (runs["good"].actual, runs["good"].is_acceptable) == (2, True)
    assert (runs["extra_columns"].actual, runs["extra_columns"].is_acceptable) == (3, False)
    assert (runs["no_rows"].actual, runs["no_rows"].is_acceptable) == (0, False)
    assert runs["null_counts"].actual == 0
    assert all(r.actual is None and r.is_acceptable is None for r in runs.values() if r.state == "FAILED")
    assert spark.read.parquet(f"{scratch}/pageview.parquet").count() == 4


def test_validation_does_not_depend_on_data(spark, scratch):
    write_tables(spark, scratch, pageview=[], custom_monitors=TEXTS)
    valid = {r.feature_id: (r.is_valid, r.n_columns) for r in custom.validate_custom_monitors(spark, scratch).collect()}
    assert valid["good"] == (True, 2)
    assert valid["extra_columns"] == (True, 3)
    assert valid["one_column"] == (False, 1)
    assert valid["string_count"] == (False, 2)
    assert valid["bad_syntax"] == (False, None)
    assert valid["missing_table"] == (False, None)
    assert valid["a_statement"] == (False, None)
    # A cast that fails only on data still compiles.
    assert valid["fails_at_runtime"] == (True, 2)


def test_custom_alerts(spark, scratch):
    write_tables(spark, scratch, pageview=[pv("p1")], custom_monitors=TEXTS[:2] + TEXTS[4:5])
    alerts = custom.custom_monitor_alerts(spark, scratch, DAY, stage="PROD", outbox_path=f"{scratch}/box")
    got = {r.feature_id: r for r in alerts.collect()}
    assert set(got) == {"extra_columns", "bad_syntax"}
    assert got["bad_syntax"].kind == "run_failed"
    assert got["extra_columns"].message == (
        "The following checks failed:\n\nTotalImpressionsIsGreaterThan: Actual impressions: 1 | "
        "Expected impressions: 5 | Percentage: 80% below the threshold")
    custom.custom_monitor_alerts(spark, scratch, DAY, stage="PROD", outbox_path=f"{scratch}/box")
    assert spark.read.parquet(f"{scratch}/box").count() == 2


# DuckDB translations of the valid texts of the sf0.01 catalog, for the last event day.
TRANSLATIONS = {
    "epic_reminder_android": """SELECT browser_version, count(DISTINCT page_view_id) FROM pageview
        WHERE received_date = $day AND device_type LIKE '%ANDROID%'
          AND len(list_filter(ab_tests, lambda x: x.name LIKE '%reminder%')) > 0 GROUP BY 1""",
    "audio_player_ios": """SELECT browser_version, count(DISTINCT page_view_id) FROM pageview
        CROSS JOIN UNNEST(component_events) AS u(c)
        WHERE received_date = $day AND device_type LIKE '%IOS%' AND c.component.type = 'APP_AUDIO_PLAYER'
          AND c.action = 'CLICK' GROUP BY browser_version""",
    "login_wall_web": """SELECT device_type, count(DISTINCT page_view_id) FROM pageview
        WHERE received_date = $day AND device_type IN ('DESKTOP', 'MOBILE_WEB')
          AND len(list_filter(ab_tests, lambda t: t.name = 'login_wall_main')) > 0 GROUP BY device_type""",
    "onboarding_android": """SELECT browser_version, count(DISTINCT page_view_id) FROM pageview
        WHERE received_date = $day AND device_type LIKE '%ANDROID%'
          AND len(list_filter(component_events, lambda c: c.component.type = 'APP_ONBOARDING' AND c.action = 'VIEW')) > 0
        GROUP BY browser_version""",
    "epic_per_device": """SELECT device_type, count(DISTINCT page_view_id) FROM pageview
        WHERE received_date = $day AND len(list_filter(ab_tests, lambda x: x.name LIKE '%epic%' AND x.completed)) > 0
        GROUP BY device_type""",
    "late_arrivals": """SELECT CAST(CAST(timezone('UTC', ts) AS DATE) AS VARCHAR), count(*) FROM pageview
        WHERE received_date = $day AND CAST(timezone('UTC', ts) AS DATE) < received_date GROUP BY 1""",
}


def test_catalog_totals_match_translations(spark, sf001, duck001):
    runs = {r.feature_id: r for r in custom.custom_monitor_run(spark, sf001).collect()}
    day = next(iter(runs.values())).report_date
    for feature_id, sql in TRANSLATIONS.items():
        _, rows = duck_rows(duck001, sql.replace("$day", f"DATE '{day}'"))
        assert runs[feature_id].state == "SUCCEEDED"
        assert runs[feature_id].actual == sum(r[1] or 0 for r in rows), feature_id
    assert {k for k, r in runs.items() if r.state == "FAILED"} == {"banner_click_ios", "front_views_all"}


def test_duplicate_column_names_are_summed_by_position(spark, scratch):
    texts = [("dupes", "ios", "SELECT path AS n, count(*) AS n FROM pageview WHERE received_date = :day GROUP BY path", 0)]
    write_tables(spark, scratch, pageview=[pv("p1"), pv("p2"), pv("p3", path="/b")], custom_monitors=texts)
    run = custom.custom_monitor_run(spark, scratch, DAY).first()
    assert (run.state, run.actual) == ("SUCCEEDED", 3)


def test_no_text_stops_another(spark, scratch):
    count = "SELECT path, count(*) FROM pageview WHERE received_date = :day"
    texts = [
        ("time_column", "ios", "SELECT path, 1, TIME'10:00:00' FROM pageview WHERE received_date = :day", 0),
        ("map_column", "ios", "SELECT path, 1, map(1, path) FROM pageview WHERE received_date = :day", 0),
        ("semicolon_in_literal", "ios", f"{count} GROUP BY path HAVING max(path) <> 'b; -- c'", 0),
        ("both_semicolons", "ios", f"{count} GROUP BY path HAVING max(path) <> 'b; -- c'; -- the end; really\n", 0),
        ("two_queries", "ios", f"{count} GROUP BY path; SELECT 1, 1", 0),
        ("plain", "ios", f"{count} GROUP BY path;", 0),
    ]
    write_tables(spark, scratch, pageview=[pv("p1"), pv("p2")], custom_monitors=texts)
    runs = {r.feature_id: r.actual for r in custom.custom_monitor_run(spark, scratch, DAY).collect()}
    # The session may not support TIME; its monitor then fails alone.
    assert runs.pop("time_column") in (None, 2)
    assert runs == {t[0]: 2 for t in texts[1:]} | {"two_queries": None}


def test_each_monitor_gets_its_whole_list_of_checks(spark, scratch):
    count = "SELECT path, count(*) FROM pageview WHERE received_date = :day GROUP BY path"
    texts = [("seen", "ios", count, 99), ("unchecked", "ios", count, 0), ("broken", "android", "SELECT", 0), ("fine", "ios", count, 99)]
    write_tables(spark, scratch, pageview=[pv("p1"), pv("p2"), pv("p3")], custom_monitors=texts)
    name = "TotalImpressionsIsGreaterThan"
    checks = [("seen", 0, name, 2), ("seen", 1, name, 3), ("seen", 2, name, 6), ("broken", 0, name, 1), ("absent", 0, name, 1), ("fine", 0, name, 0)]
    spark.createDataFrame(checks, "feature_id string, check_index int, check_name string, expected long").write.parquet(
        f"{scratch}/custom_monitor_checks.parquet")
    rows = custom.custom_monitor_checks_run(spark, scratch, DAY, outbox_path=f"{scratch}/box").collect()
    assert sorted((r.feature_id, r.check_index, r.state, r.actual, r.is_acceptable) for r in rows) == [
        ("broken", 0, "FAILED", None, None), ("fine", 0, "SUCCEEDED", 3, True),
        ("seen", 0, "SUCCEEDED", 3, True), ("seen", 1, "SUCCEEDED", 3, False), ("seen", 2, "SUCCEEDED", 3, False)]
    alerts = {r.feature_id: (r.kind, r.message) for r in spark.read.parquet(f"{scratch}/box").collect()}
    assert set(alerts) == {"seen", "broken"}
    assert alerts["broken"][0] == "run_failed"
    assert alerts["seen"] == ("check_failed", "The following checks failed:\n\n"
                              f"{name}: Actual impressions: 3 | Expected impressions: 3 | Percentage: Threshold was met exactly\n"
                              f"{name}: Actual impressions: 3 | Expected impressions: 6 | Percentage: 50% below the threshold")


def test_trial_counts_the_days_that_would_alert(spark, scratch):
    count = "SELECT path, count(*) FROM pageview WHERE received_date = :day GROUP BY path"
    some_days = "SELECT path, CAST(path AS INT) FROM pageview WHERE received_date = :day"
    texts = [("steady", "ios", count, 2), ("broken", "ios", "SELECT", 0), ("fails_on_some_days", "ios", some_days, 0)]
    rows = [pv(f"p{d}-{i}", received_date=DAY.replace(day=d), path="7" if d < 4 else "/a") for d in range(1, 5) for i in range(d)]
    write_tables(spark, scratch, pageview=rows, custom_monitors=texts)
    found = custom.custom_monitor_trial(spark, scratch, DAY.replace(day=1), DAY.replace(day=5), p=0.4)
    assert {r.feature_id: tuple(r)[2:] for r in found.collect()} == {
        "steady": (5, 0, 3, 0, 4, 0),
        "broken": (5, 5, 5, None, None, None),
        "fails_on_some_days": (5, 1, 2, 0, 21, 6),
    }
