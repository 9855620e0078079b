"""Silence alarm: gaps between matches, late rows, restarts and alerts (rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from lakewatch.sources import schemas
from lakewatch.streaming import silence
from tests.builders import ce, pv

START = datetime(2026, 9, 15)
SEEN = [ce("APP_EPIC", "VIEW")]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds page views at some hours; ``matching`` ones count for the android in-app epic."""

    def add(matching=(), other=()):
        rows = [pv(f"m{h}", ts=at(h), component_events=SEEN) for h in matching] + [pv(f"o{h}", ts=at(h)) for h in other]
        spark.createDataFrame([*rows, pv("no time", ts=None, component_events=SEEN), *rows], schemas.PAGEVIEW).write.mode("append").parquet(
            f"{tmp_path}/data/pageview.parquet")

    return add


def own(found):
    rows = found.where("feature_id = 'braze_epic' and platform_id = 'android'").orderBy("silent_from").collect()
    hours = [[(t.replace(tzinfo=None) - START).total_seconds() / 3600 for t in (r.silent_from, r.silent_until)] for r in rows]
    return [(*h, r.is_open) for h, r in zip(hours, rows, strict=True)]


def test_late_rows_correct_silences_and_each_alerts_once(spark, tmp_path, arrive):
    out = f"{tmp_path}/out"

    def run(now):
        return own(silence.monitor_silence_alarm_stream(spark, f"{tmp_path}/data", now=f"{at(now)}", output_dir=out, max_files_per_trigger=1))

    def alerts():
        return spark.read.parquet(f"{out}/alerts").where("feature_id = 'braze_epic' and platform_id = 'android'").count()

    arrive(matching=[7, 8], other=[0, 12])
    assert run(13) == [(0, 7, False)]
    assert alerts() == 0
    assert run(14) == [(0, 7, False)]  # nothing has arrived, and six hours are over
    assert alerts() == 1
    arrive(matching=[3, 9], other=[20])
    assert run(21) == [(9, 20, True)]
    assert alerts() == 1  # the same silence, which began later than it seemed
    arrive(matching=[20, 22])
    assert run(23) == [(9, 20, False)]
    assert run(29) == [(9, 20, False)]
    assert alerts() == 2


def test_a_monitor_without_matches_is_silent_throughout(spark, tmp_path, arrive):
    arrive(other=[1, 9])
    found = silence.monitor_silence_alarm_stream(spark, f"{tmp_path}/data", output_dir=f"{tmp_path}/out")
    assert found.count() == 5
    assert own(found) == [(1, 9, True)]
