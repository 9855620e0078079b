"""Data-quality profiles of the page-view table: what the monitors see before they count.

All of these are grouped aggregations with map-side combine; distinct counts are planned as two
aggregations whose first shuffle is keyed by the id, so a hot day, version or test name is spread
over many tasks. Nested arrays are flattened with ``explode``/``posexplode`` only where a
profile is about their elements.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lakewatch.functions import predicates, timeutil

_MICROS_PER_HOUR = 3_600_000_000


def platform_tags() -> Column:
    """Platforms of a row: ``android``, ``ios``, both or none (NULL device is on neither)."""
    return F.array_compact(
        F.array(*[F.when(predicates.on_platform(p), F.lit(p)) for p in predicates.PLATFORM_DEVICE_MARKERS])
    )


def unnest_ab_tests(pageview: DataFrame, start: date, end: date) -> DataFrame:
    """One row per A/B test element of each row received in the range (NULL elements kept)."""
    rows = pageview.where(predicates.received_between(start, end))
    return rows.select(
        "page_view_id", "received_date", "device_type", "browser_version", "path",
        F.posexplode("ab_tests").alias("pos", "e"),
    ).select(
        "page_view_id", "received_date", "device_type", "browser_version", "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.name").alias("test_name"),
        F.col("e.completed").alias("completed"),
    )


def unnest_component_events(pageview: DataFrame, start: date, end: date) -> DataFrame:
    """One row per component event element of each row received in the range."""
    rows = pageview.where(predicates.received_between(start, end))
    return rows.select(
        "page_view_id", "received_date", "device_type", "browser_version",
        F.posexplode("component_events").alias("pos", "e"),
    ).select(
        "page_view_id", "received_date", "device_type", "browser_version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.component.type").alias("component_type"),
        F.col("e.action").alias("action"),
    )


def late_arrival_profile(pageview: DataFrame) -> DataFrame:
    """Rows and distinct ids per received day and days of delay after the UTC event day."""
    lag = F.datediff(F.col("received_date"), timeutil.utc_date(F.col("ts"))).cast("int")
    return pageview.groupBy("received_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("page_view_id").alias("n_ids")
    )


def _null_marked(value: Column, kind: DataType) -> Column:
    """``value`` with a mark for every NULL and the length of every array, which Spark's hash skips."""
    if isinstance(kind, StructType):
        return F.struct(value.isNull(), *(_null_marked(value[f.name], f.dataType) for f in kind.fields))
    if isinstance(kind, ArrayType):
        return F.struct(value.isNull(), F.size(value), F.transform(value, lambda e: _null_marked(e, kind.elementType)))
    return F.struct(value.isNull(), value)


def duplicate_pageviews(pageview: DataFrame) -> DataFrame:
    """Per received day: rows, NULL ids, distinct ids, exact copies and ids seen in several rows.

    Rows of one day and id are told apart by 128 bits of hashes over every column (arrays and structs
    element by element, NULL equals NULL), so that paths and arrays are never shuffled. The per-id and
    per-day counts are then aggregates of that.
    """
    whole = F.struct(*(_null_marked(F.col(f.name), f.dataType) for f in pageview.schema.fields))
    hashed = pageview.select("received_date", "page_view_id", whole.alias("whole")).select(
        "received_date", "page_view_id", F.xxhash64("whole").alias("h1"), F.xxhash64(F.lit(1), "whole").alias("h2")
    )
    distinct_rows = hashed.groupBy("received_date", "page_view_id", "h1", "h2").agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("received_date", "page_view_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    has_id = F.col("page_view_id").isNotNull()
    return per_id.groupBy("received_date").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("rows"))), F.lit(0)).cast("long").alias("n_null_ids"),
        F.count("page_view_id").cast("long").alias("n_distinct_ids"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("n_exact_copies"),
        F.count_if(has_id & (F.col("rows") > 1)).cast("long").alias("n_repeated_ids"),
    )


def ids_under_many_versions(pageview: DataFrame) -> DataFrame:
    """Non-NULL ids whose rows carry two or more versions (NULL counting as one version)."""
    agg = pageview.where(F.col("page_view_id").isNotNull()).groupBy("page_view_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("browser_version") + F.max(F.col("browser_version").isNull().cast("int"))).alias("n_versions"),
        F.min("received_date").alias("first_received"),
        F.max("received_date").alias("last_received"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "page_view_id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
        "first_received", "last_received",
    )


def array_quality_by_day(pageview: DataFrame) -> DataFrame:
    """Per received day and device type: how often each nested array is NULL or empty."""
    def null_elements(name: str) -> Column:
        return F.coalesce(F.array_size(F.filter(name, lambda e: e.isNull())), F.lit(0))

    return pageview.groupBy("received_date", "device_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("ab_tests").isNull()).cast("long").alias("ab_tests_null"),
        F.count_if(F.size("ab_tests") == 0).cast("long").alias("ab_tests_empty"),
        F.count_if(F.col("component_events").isNull()).cast("long").alias("component_events_null"),
        F.count_if(F.size("component_events") == 0).cast("long").alias("component_events_empty"),
        F.sum(null_elements("ab_tests") + null_elements("component_events")).cast("long").alias("null_elements"),
    )


def ab_test_inventory(pageview: DataFrame) -> DataFrame:
    """Per received day and test name: elements, completion flags and distinct page views."""
    elements = pageview.select(
        "received_date", "page_view_id", F.explode(F.filter("ab_tests", lambda e: e.isNotNull())).alias("e")
    )
    completed = F.col("e.completed")
    return elements.groupBy("received_date", F.col("e.name").alias("test_name")).agg(
        F.count(F.lit(1)).cast("long").alias("n_elements"),
        F.count_if(completed == F.lit(True)).cast("long").alias("n_completed"),
        F.count_if(completed == F.lit(False)).cast("long").alias("n_not_completed"),
        F.count_if(completed.isNull()).cast("long").alias("n_completed_null"),
        F.count_distinct("page_view_id").cast("long").alias("n_page_views"),
    )


def component_event_inventory(pageview: DataFrame) -> DataFrame:
    """Per received day, component type and action: elements and distinct page views."""
    elements = pageview.select(
        "received_date", "page_view_id",
        F.explode(F.filter("component_events", lambda e: e.isNotNull())).alias("e"),
    )
    return elements.groupBy(
        "received_date", F.col("e.component.type").alias("component_type"), F.col("e.action").alias("action")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_elements"),
        F.count_distinct("page_view_id").cast("long").alias("n_page_views"),
    )


def device_platform_map(pageview: DataFrame) -> DataFrame:
    """Each device type with the platforms the monitors put it on and its row count."""
    return pageview.groupBy("device_type").agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "device_type",
        F.coalesce(predicates.on_platform("android"), F.lit(False)).alias("is_android"),
        F.coalesce(predicates.on_platform("ios"), F.lit(False)).alias("is_ios"),
        "n_rows",
    )


def audio_path_share(pageview: DataFrame) -> DataFrame:
    """Per received day: rows, rows on audio paths, NULL paths and the audio share."""
    agg = pageview.groupBy("received_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(predicates.is_audio_path()).cast("long").alias("n_audio"),
        F.count_if(F.col("path").isNull()).cast("long").alias("n_null_path"),
    )
    return agg.withColumn("audio_share", (F.col("n_audio") / F.col("n_rows")).cast("double"))


def pageview_null_profile(pageview: DataFrame) -> DataFrame:
    """Per received day: rows and the NULL count of every column."""
    nullable = ["page_view_id", "ts", "path", "device_type", "browser_version", "ab_tests", "component_events"]
    return pageview.groupBy("received_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in nullable],
    )


def hourly_volume_gaps(pageview: DataFrame) -> DataFrame:
    """Rows per platform and UTC event hour from the first to the last hour; empty hours are gaps.

    The first and last hour are one aggregate row; the hour spine between them is generated by
    ``spark.range``, so it is spread over tasks however long the span is (a client clock far in
    the future makes a long span), and the per-hour counts are joined to it.
    """
    spark = pageview.sparkSession
    rows = pageview.where(F.col("ts").isNotNull())
    hour = timeutil.utc_hour(F.col("ts"))
    counts = rows.select(hour.alias("hour"), F.explode(platform_tags()).alias("platform_id")).groupBy(
        "hour", "platform_id"
    ).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    bounds = rows.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
        F.floor(F.unix_micros("lo") / F.lit(_MICROS_PER_HOUR)).alias("lo"),
        F.floor(F.unix_micros("hi") / F.lit(_MICROS_PER_HOUR)).alias("hi"),
    ).first()
    platforms = list(predicates.PLATFORM_DEVICE_MARKERS)
    n_hours = 0 if bounds["lo"] is None else bounds["hi"] - bounds["lo"] + 1
    spine = spark.range(n_hours * len(platforms)).select(
        F.timestamp_micros((F.lit(bounds["lo"] or 0) + F.floor(F.col("id") / len(platforms))) * _MICROS_PER_HOUR)
        .alias("hour"),
        F.element_at(F.array(*[F.lit(p) for p in platforms]), (F.col("id") % len(platforms) + 1).cast("int"))
        .alias("platform_id"),
    )
    return spine.join(counts, ["hour", "platform_id"], "left").select(
        "hour", "platform_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_rows").isNull().alias("is_gap"),
    )


def version_adoption(pageview: DataFrame) -> DataFrame:
    """Per received day, platform and version: distinct page views, their share of the platform's
    distinct page views that day, and the first day the version was seen on the platform.

    The versions of each page view are gathered first. Counting a page view under every version, and
    once under the first of them, gives both distinct counts from one scan.
    """
    tagged = pageview.select(
        "received_date", "browser_version", "page_view_id", F.explode(platform_tags()).alias("platform_id")
    )
    views = tagged.groupBy("received_date", "platform_id", "page_view_id").agg(
        F.collect_set(F.struct("browser_version")).alias("versions")
    )
    each = views.select("received_date", "platform_id", "page_view_id", F.posexplode("versions").alias("n", "version"))
    seen = F.col("page_view_id").isNotNull()
    per_version = each.groupBy("received_date", "platform_id", F.col("version.browser_version").alias("browser_version")).agg(
        F.count_if(seen).cast("long").alias("page_views"), F.count_if(seen & (F.col("n") == 0)).alias("firsts")
    )
    # Versions per platform number in the hundreds, so the windows over the aggregate are small.
    platform_views = F.sum("firsts").over(Window.partitionBy("received_date", "platform_id"))
    first_seen = F.min("received_date").over(Window.partitionBy("platform_id", "browser_version"))
    return per_version.select(
        "received_date", "platform_id", "browser_version", "page_views",
        F.when(platform_views > 0, F.col("page_views") / platform_views).cast("double").alias("share"),
        first_seen.alias("first_seen_date"),
    )


def version_spelling_variants(pageview: DataFrame) -> DataFrame:
    """Versions that differ only in surrounding spaces or letter case.

    Monitors compare versions exactly, so ``'6.50 '`` and ``'6.50'`` are separate groups; this
    lists each normalised version that has several spellings, with the rows of each spelling.
    """
    normalised = F.lower(F.trim(F.col("browser_version")))
    per_spelling = pageview.where(F.col("browser_version").isNotNull()).groupBy(
        normalised.alias("normalised_version"), "browser_version"
    ).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("normalised_version"))
    return per_spelling.withColumn("n_spellings", n_spellings.cast("long")).where(F.col("n_spellings") > 1)


def ab_test_coverage_drop(pageview: DataFrame, ratio: float = 0.5, days: int = 7) -> DataFrame:
    """Per received day and platform: the share of rows that carry A/B test data, and whether it
    fell below ``ratio`` times its mean over the previous ``days`` days.

    A client that stops sending ``ab_tests`` makes every A/B monitor of its platform drop at
    once; this finds such days directly. The baseline averages the shares of the previous days
    that have rows (NULL when there are none, and then no drop is flagged).
    """
    tagged = pageview.select("received_date", "ab_tests", F.explode(platform_tags()).alias("platform_id"))
    per_day = tagged.groupBy("received_date", "platform_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.size("ab_tests") > 0).cast("long").alias("n_with_ab_tests"),
    ).withColumn("coverage", (F.col("n_with_ab_tests") / F.col("n_rows")).cast("double"))
    # One row per platform and day, so each window partition holds a platform's days.
    w = Window.partitionBy("platform_id").orderBy(F.unix_date("received_date")).rangeBetween(-days, -1)
    baseline = F.avg("coverage").over(w)
    return per_day.withColumn("baseline", baseline.cast("double")).withColumn(
        "is_drop", F.coalesce(F.col("coverage") < F.lit(ratio) * F.col("baseline"), F.lit(False))
    )
