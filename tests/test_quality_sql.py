"""Data-quality jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import quality
from tests.compare import assert_matches_sql, reference_sql

NAMES = [
    "unnest_ab_tests", "unnest_component_events", "late_arrival_profile", "late_data_impact",
    "duplicate_pageviews", "ids_under_many_versions", "array_quality_by_day", "ab_test_inventory",
    "component_event_inventory", "device_platform_map", "audio_path_share", "hourly_volume_gaps",
    "pageview_null_profile", "version_adoption", "version_spelling_variants",
    "ab_test_coverage_drop",
]


@pytest.mark.parametrize("name", NAMES)
def test_quality_job_matches_reference_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(quality, name)(spark, sf001), duck001, reference_sql(name), name)
