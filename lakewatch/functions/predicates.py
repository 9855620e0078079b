"""Row and element predicates of the monitors, as Column expressions.

All string tests are case-sensitive substring or equality tests, as SQL ``LIKE '%x%'`` and
``=``. SQL NULL rules apply: a NULL device, path, array, element or field never matches, because
the predicate evaluates to NULL or false and a filter keeps only true.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring of device_type that puts a row on each platform; a device can match both.
PLATFORM_DEVICE_MARKERS = {"android": "ANDROID", "ios": "IOS"}

# Substring of path that marks an audio file; the A/B monitors leave those rows out.
AUDIO_PATH_MARKER = ".mp3"


def received_on(day: date | Column) -> Column:
    return F.col("received_date") == (day if isinstance(day, Column) else F.lit(day))


def received_between(start: date, end: date) -> Column:
    return F.col("received_date").between(F.lit(start), F.lit(end))


def on_platform(platform_id: str) -> Column:
    return F.col("device_type").contains(PLATFORM_DEVICE_MARKERS[platform_id])


def on_any_platform() -> Column:
    markers = list(PLATFORM_DEVICE_MARKERS.values())
    cond = F.col("device_type").contains(markers[0])
    for marker in markers[1:]:
        cond = cond | F.col("device_type").contains(marker)
    return cond


def is_audio_path() -> Column:
    return F.col("path").contains(AUDIO_PATH_MARKER)


def not_audio_path() -> Column:
    """False for audio paths and NULL (so not kept) for a NULL path."""
    return ~is_audio_path()


def ab_test_element(name_part: str, completed: bool) -> Column:
    """Some ``ab_tests`` element has a name containing ``name_part`` and that completion flag.

    Both conditions are tested on the same element in one ``exists``, which also keeps the
    result free of the duplicates an unnest would make.
    """
    return F.exists(
        "ab_tests",
        lambda e: e["name"].contains(name_part) & (e["completed"] == F.lit(completed)),
    )


def component_event(component_type: str, action: str) -> Column:
    """Some ``component_events`` element has exactly this component type and action."""
    return F.exists(
        "component_events",
        lambda e: (e["component"]["type"] == F.lit(component_type)) & (e["action"] == F.lit(action)),
    )


def has_element(column: str) -> Column:
    """The array holds some element that is not NULL."""
    return F.exists(column, lambda e: e.isNotNull())


def ab_test_named(name_part: str) -> Column:
    """Some ``ab_tests`` element has a name containing ``name_part``."""
    return F.exists("ab_tests", lambda e: e["name"].contains(name_part))


def component_of_type(component_type: str) -> Column:
    """Some ``component_events`` element has exactly this component type."""
    return F.exists("component_events", lambda e: e["component"]["type"] == F.lit(component_type))
