"""Why a monitor's total is low: the condition, release or feature that lost the page views.

Each operator makes one pass over the page views. The first shuffle is keyed by the page-view id, so
a busy day or version is spread over all tasks, and everything after it works on small aggregates.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.catalog import MONITORS
from lakewatch.functions import predicates
from lakewatch.operators import monitors as mon
from lakewatch.operators.profiling import platform_tags
from lakewatch.sources.schemas import MONITOR_KEY

FUNNEL = ("on_platform", "on_path", "with_elements", "named", "matched")
BASELINE_DAYS = 7


def funnel(pageview: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct page views left after each condition of every monitor, for each day of the range.

    A page view counts for the deepest condition that one of its rows reached and for all before it,
    so all five counts come from one aggregation. ``total_impressions`` counts a page view once per
    version, as the monitors do. Days without rows have zeros.
    """

    def depth(steps: list[Column]) -> Column:
        """How many conditions hold before the first that does not."""
        return reduce(lambda inner, step: F.when(step, inner + 1).otherwise(0), reversed(steps), F.lit(0))

    reached = F.array(*[F.struct(F.lit(i).alias("monitor_idx"), depth(m.steps()).alias("depth")) for i, m in enumerate(MONITORS)])
    rows = pageview.where(predicates.received_between(start, end) & predicates.on_any_platform() & F.col("page_view_id").isNotNull())
    rows = rows.select(F.col("received_date").alias("report_date"), "page_view_id", "browser_version", F.inline(reached)).where("depth > 0")
    version = F.when(F.col("depth") == len(FUNNEL), F.struct("browser_version"))
    views = rows.groupBy("report_date", "monitor_idx", "page_view_id").agg(F.max("depth").alias("depth"), F.size(F.collect_set(version)).alias("versions"))
    counts = views.groupBy("report_date", "monitor_idx").agg(
        *[F.count_if(F.col("depth") >= n).alias(name) for n, name in enumerate(FUNNEL, 1)], F.sum("versions").alias("total_impressions")
    )
    values = [*FUNNEL, "total_impressions"]
    zeros = mon.monitor_spine(pageview.sparkSession, start, end).select("*", *[F.lit(0).cast("long").alias(v) for v in values])
    return mon.label_monitors(counts).unionByName(zeros).groupBy(*MONITOR_KEY).agg(*[F.sum(v).alias(v) for v in values])


def with_baseline(daily: DataFrame, keys: list[str], values: list[str], start: date, end: date) -> DataFrame:
    """For each day of the range the sums of ``values`` over the seven days before, as ``before_*``.

    Every daily row is added to the seven days that follow it, so a day without rows of its own has
    its baseline too. ``daily`` must reach back seven days before ``start``.
    """
    shifted = daily.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
    today = F.col("ahead") == 0
    sums = [F.sum(F.when(today, F.col(v)).otherwise(0)).alias(v) for v in values]
    before = [F.sum(F.when(~today, F.col(v)).otherwise(0)).alias(f"before_{v}") for v in values]
    shifted = shifted.withColumn("report_date", F.date_add("report_date", F.col("ahead")))
    return shifted.where(F.col("report_date").between(F.lit(start), F.lit(end))).groupBy("report_date", *keys).agg(*sums, *before)


def lost_condition(counts: DataFrame, ratio: float) -> DataFrame:
    """``lost_at``, the first condition whose share of the page views fell below ``ratio`` times its
    share in the seven days before, and ``change``, that quotient; both NULL if there is none.

    ``counts`` has the columns of :data:`FUNNEL` and their sums over the days before. The first
    condition is compared with a seventh of its sum. A change that would divide by zero is skipped.
    """

    def divided(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b)

    changes = [divided(F.col(FUNNEL[0]), F.col(f"before_{FUNNEL[0]}") / F.lit(float(BASELINE_DAYS)))]
    for earlier, name in zip(FUNNEL, FUNNEL[1:], strict=False):
        now, then = divided(F.col(name), F.col(earlier)), divided(F.col(f"before_{name}"), F.col(f"before_{earlier}"))
        changes.append(divided(now, then))
    lost = [F.when(change < ratio, F.struct(F.lit(name).alias("lost_at"), change.alias("change"))) for name, change in zip(FUNNEL, changes, strict=True)]
    return counts.select(*MONITOR_KEY, F.coalesce(*lost).alias("lost")).select(*MONITOR_KEY, "lost.lost_at", "lost.change")


def release_regression(pageview: DataFrame, start: date, end: date) -> DataFrame:
    """Impressions per page view of each monitor and app version, beside the other versions' rate.

    A version without impressions is listed too. One aggregation marks, for each page view, the
    monitors it matched under a version; both counts are read off it.
    """
    marks = reduce(Column.bitwiseOR, [F.when(m.condition(), F.lit(1 << i)).otherwise(F.lit(0)) for i, m in enumerate(MONITORS)])
    rows = pageview.where(predicates.received_between(start, end) & predicates.on_any_platform())
    rows = rows.select("received_date", "browser_version", "page_view_id", marks.alias("marks"), F.explode(platform_tags()).alias("platform_id"))
    views = rows.groupBy("received_date", "platform_id", "browser_version", "page_view_id").agg(F.bit_or("marks").alias("marks"))
    seen = F.col("page_view_id").isNotNull()
    hits = [F.count_if(seen & (F.col("marks").bitwiseAND(1 << i) != 0)) for i in range(len(MONITORS))]
    versions = views.groupBy("platform_id", "browser_version").agg(F.count_if(seen).alias("page_views"), F.array(*hits).alias("hits"))
    monitors = F.array(*[F.struct(F.lit(m.feature_id).alias("feature_id"), F.lit(m.platform_id).alias("of"), F.lit(i).alias("at")) for i, m in enumerate(MONITORS)])
    each = versions.select("*", F.inline(monitors)).where(F.col("of") == F.col("platform_id"))
    each = each.select("feature_id", "platform_id", "browser_version", "page_views", F.get("hits", F.col("at")).alias("impressions"))
    every = Window.partitionBy("feature_id", "platform_id")  # one row a version by now
    others = {c: F.sum(c).over(every) - F.col(c) for c in ("page_views", "impressions")}
    return each.select(
        "*",
        F.when(F.col("page_views") != 0, F.col("impressions") / F.col("page_views")).alias("rate"),
        F.when(others["page_views"] != 0, others["impressions"] / others["page_views"]).alias("other_rate"),
    )


def platform_views(pageview: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct page views per received day and platform."""
    rows = pageview.where(predicates.received_between(start, end) & predicates.on_any_platform())
    rows = rows.select(F.col("received_date").alias("report_date"), "page_view_id", F.explode(platform_tags()).alias("platform_id"))
    return rows.groupBy("report_date", "platform_id").agg(F.count_distinct("page_view_id").alias("page_views"))


def feature_drops(pageview: DataFrame, start: date, end: date, ratio: float, min_baseline: float) -> DataFrame:
    """Days on which an A/B test's or a component's page views fell below ``ratio`` times their mean
    over the seven days before, if that mean is at least ``min_baseline``.

    The features come from the data, text as stored. Elements without a name or detail do not count.
    """

    def features(column: str, kind: str, name, detail) -> Column:
        described = F.transform(column, lambda e: F.struct(F.lit(kind).alias("kind"), name(e).alias("name"), detail(e).alias("detail")))
        named = "array<struct<kind:string,name:string,detail:string>>"
        return F.coalesce(described.cast(named), F.array().cast(named))

    tests = features("ab_tests", "ab_test", lambda e: e["name"], lambda e: e["completed"].cast("string"))
    components = features("component_events", "component", lambda e: e["component"]["type"], lambda e: e["action"])
    known = F.filter(F.array_distinct(F.concat(tests, components)), lambda f: f["name"].isNotNull() & f["detail"].isNotNull())
    rows = pageview.where(predicates.received_between(start - timedelta(days=BASELINE_DAYS), end) & predicates.on_any_platform())
    rows = rows.select(F.col("received_date").alias("report_date"), "page_view_id", F.explode(platform_tags()).alias("platform_id"), known.alias("features"))
    keys = ["platform_id", "kind", "name", "detail"]
    daily = rows.select("report_date", "page_view_id", "platform_id", F.inline("features"))
    daily = daily.groupBy("report_date", *keys).agg(F.count_distinct("page_view_id").alias("page_views"))
    baseline = (F.col("before_page_views") / F.lit(float(BASELINE_DAYS))).alias("baseline")
    found = with_baseline(daily, keys, ["page_views"], start, end).select("report_date", *keys, "page_views", baseline)
    return found.where((F.col("baseline") >= min_baseline) & (F.col("page_views") < ratio * F.col("baseline")))


def coverage(latest: DataFrame, start: date, end: date) -> DataFrame:
    """For each day and monitor of the range the number of its query executions and their outcome.

    ``latest`` has a row per execution (:func:`lakewatch.operators.runlog.latest_state`). One checked
    execution is enough, whatever happened to the others; without executions the day was not started.
    """
    best = F.when(F.col("any_check"), 3).when(F.col("any_alert"), 2).otherwise(1)
    runs = latest.select(*MONITOR_KEY, F.lit(1).alias("n"), best.alias("best"))
    spine = mon.monitor_spine(latest.sparkSession, start, end)
    runs = runs.join(spine, MONITOR_KEY, "left_semi").unionByName(spine.select(*MONITOR_KEY, F.lit(0).alias("n"), F.lit(0).alias("best")))
    outcomes = F.array(*map(F.lit, ("not_started", "unfinished", "run_failed", "checked")))
    grouped = runs.groupBy(*MONITOR_KEY).agg(F.sum("n").alias("n_executions"), F.max("best").alias("best"))
    return grouped.select(*MONITOR_KEY, "n_executions", F.get(outcomes, F.col("best")).alias("outcome"))


def report_span(latest: DataFrame) -> tuple[date, date]:
    """First and last report day of the executions; one day long ago when there are none."""
    first, last = latest.agg(F.min("report_date"), F.max("report_date")).first()
    return (first, last) if first else (date(1970, 1, 1),) * 2
