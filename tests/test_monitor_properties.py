"""Property tests of the monitors on generated rows (all rows made up for the tests).

A plain-Python model of the monitor rules is the brute-force reference; the shared scan must
also equal the five single-monitor queries, and repeating array elements must change nothing.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakewatch.catalog import MONITORS
from lakewatch.operators import monitors as mon
from lakewatch.sources import schemas
from tests.builders import DAY

TEXT = st.sampled_from(["epic", "EPIC", "my_epic_x", "banner", "top_banner", "other", "", None])
DEVICES = st.sampled_from(["APP_ANDROID_PHONE", "APP_IOS_TABLET", "android", "APP_ANDROID_IOS", "DESKTOP", None])
PATHS = st.sampled_from(["/a", "/a.mp3", "/b?x=.mp3", None])
VERSIONS = st.sampled_from(["6.50", "6.50 ", "6.51", None])
IDS = st.sampled_from(["p1", "p2", "p3", None])
AB = st.one_of(st.none(), st.tuples(TEXT, st.sampled_from([True, False, None])))
CE = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.tuples(st.sampled_from(["APP_EPIC", "app_epic", None]))),
                                    st.sampled_from(["VIEW", "view", None])))
ROW = st.tuples(IDS, st.sampled_from([DAY, DAY.replace(day=14)]), st.none(), PATHS, DEVICES, VERSIONS,
                st.one_of(st.none(), st.lists(AB, max_size=3)), st.one_of(st.none(), st.lists(CE, max_size=3)))


def _contains(value, part):
    return value is not None and part in value


def model(rows):
    """Per (monitor, version): distinct non-NULL ids, computed row by row in Python."""
    out = defaultdict(set)
    for pid, day, _ts, path, device, version, ab_tests, events in rows:
        if day != DAY:
            continue
        for m in MONITORS:
            marker = "ANDROID" if m.platform_id == "android" else "IOS"
            if not _contains(device, marker):
                continue
            if m.exclude_audio and (path is None or ".mp3" in path):
                continue
            if m.ab_test is not None:
                name_part, flag = m.ab_test
                ok = any(e is not None and _contains(e[0], name_part) and e[1] is flag for e in ab_tests or [])
            else:
                ctype, action = m.component
                ok = any(e is not None and e[0] is not None and e[0][0] == ctype and e[1] == action
                         for e in events or [])
            if ok:
                key = (m.feature_id, m.platform_id, version)
                out[key]
                if pid is not None:
                    out[key].add(pid)
    return {k: len(v) for k, v in out.items()}


def _shared(spark, rows):
    df = spark.createDataFrame(rows, schemas.PAGEVIEW)
    return {(r.feature_id, r.platform_id, r.browser_version): r.impressions
            for r in mon.impressions_by_version(df, DAY, DAY).collect()}


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(ROW, max_size=12))
def test_shared_scan_matches_python_model(spark, rows):
    assert _shared(spark, rows) == model(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(ROW, min_size=1, max_size=10))
def test_shared_scan_equals_single_monitors_and_ignores_repeats(spark, rows):
    df = spark.createDataFrame(rows, schemas.PAGEVIEW)
    single = {}
    for m in MONITORS:
        for r in mon.monitor_counts(df, m, DAY).collect():
            single[(r.feature_id, r.platform_id, r.browser_version)] = r.impressions
    assert _shared(spark, rows) == single
    doubled = [r[:6] + (None if r[6] is None else r[6] * 2, None if r[7] is None else r[7] * 2) for r in rows]
    assert _shared(spark, doubled + doubled) == single
