"""The monitor catalog: which (feature, platform) pairs exist and what each one counts.

A monitor selects page views of one platform, optionally outside audio paths, that hold one
matching element in a nested array. Its result is the number of distinct page views per app
version on a day, and the day's total must exceed each threshold of its checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewatch.functions import predicates

# Name of the only kind of check: the day's total must be strictly greater than the threshold.
CHECK_NAME = "TotalImpressionsIsGreaterThan"


@dataclass(frozen=True)
class Monitor:
    feature_id: str
    platform_id: str
    exclude_audio: bool
    ab_test: tuple[str, bool] | None = None  # (name substring, completed flag)
    component: tuple[str, str] | None = None  # (component type, action)

    @property
    def name(self) -> str:
        return f"{self.feature_id}_{self.platform_id}"

    def condition(self) -> Column:
        """Row condition of the monitor (without the day)."""
        cond = predicates.on_platform(self.platform_id)
        if self.exclude_audio:
            cond = cond & predicates.not_audio_path()
        if self.ab_test is not None:
            cond = cond & predicates.ab_test_element(*self.ab_test)
        if self.component is not None:
            cond = cond & predicates.component_event(*self.component)
        return cond

    def steps(self) -> list[Column]:
        """What each step of the monitor asks of a row: platform, path, an element, its name, and its
        state or action. A row that meets all of them meets :meth:`condition`."""
        path = predicates.not_audio_path() if self.exclude_audio else F.lit(True)
        if self.ab_test is not None:
            element = [predicates.has_element("ab_tests"), predicates.ab_test_named(self.ab_test[0]), predicates.ab_test_element(*self.ab_test)]
        else:
            element = [predicates.has_element("component_events"), predicates.component_of_type(self.component[0]),
                       predicates.component_event(*self.component)]
        return [predicates.on_platform(self.platform_id), path, *element]


# The five monitors of the scheduled run, in the order the scheduler submits them.
MONITORS: tuple[Monitor, ...] = (
    Monitor("olgil_epic", "ios", exclude_audio=True, ab_test=("epic", False)),
    Monitor("olgil_epic", "android", exclude_audio=True, ab_test=("epic", True)),
    Monitor("braze_epic", "ios", exclude_audio=False, component=("APP_EPIC", "VIEW")),
    Monitor("braze_epic", "android", exclude_audio=False, component=("APP_EPIC", "VIEW")),
    Monitor("olgil_banner", "ios", exclude_audio=True, ab_test=("banner", False)),
)

KNOWN_FEATURES = ("olgil_epic", "braze_epic", "olgil_banner")
KNOWN_PLATFORMS = ("android", "ios")

# Production thresholds per monitor, one check each; a check catalog table overrides them.
DEFAULT_THRESHOLDS = {
    ("olgil_epic", "android"): 48305,
    ("olgil_epic", "ios"): 185000,
    ("braze_epic", "android"): 162170,
    ("braze_epic", "ios"): 103000,
    ("olgil_banner", "ios"): 17038,
}


def monitor(feature_id: str, platform_id: str) -> Monitor:
    """Look a monitor up by its ids, raising ``ValueError`` with the first reason it is not one."""
    reason = reject_reason(feature_id, platform_id)
    if reason is not None:
        raise ValueError(f"{reason}: no monitor for feature {feature_id!r} on platform {platform_id!r}")
    return next(m for m in MONITORS if (m.feature_id, m.platform_id) == (feature_id, platform_id))


def reject_reason(feature_id: str | None, platform_id: str | None) -> str | None:
    """Driver-side twin of :func:`reject_reason_col`."""
    if feature_id not in KNOWN_FEATURES:
        return "unknown_feature"
    if platform_id not in KNOWN_PLATFORMS:
        return "unknown_platform"
    if not any((m.feature_id, m.platform_id) == (feature_id, platform_id) for m in MONITORS):
        return "unsupported_pair"
    return None


def reject_reason_col(feature: Column | None = None, platform: Column | None = None) -> Column:
    """First reason a (feature, platform) pair is not a monitor, or NULL. Exact comparisons."""
    feature = F.col("feature_id") if feature is None else feature
    platform = F.col("platform_id") if platform is None else platform
    supported = F.lit(False)
    for m in MONITORS:
        supported = supported | ((feature == m.feature_id) & (platform == m.platform_id))
    return (
        F.when(~F.coalesce(feature.isin(*KNOWN_FEATURES), F.lit(False)), F.lit("unknown_feature"))
        .when(~F.coalesce(platform.isin(*KNOWN_PLATFORMS), F.lit(False)), F.lit("unknown_platform"))
        .when(~F.coalesce(supported, F.lit(False)), F.lit("unsupported_pair"))
    )
