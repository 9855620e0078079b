"""Declared schemas of the input tables and of the tables the library writes.

Every reader passes one of these to ``spark.read.schema``: nothing is inferred, the scan reads
only the declared (and, after Catalyst's pruning, only the used) columns and nested fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

AB_TEST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("completed", T.BooleanType()),
    ]
)

COMPONENT_EVENT = T.StructType(
    [
        T.StructField("component", T.StructType([T.StructField("type", T.StringType())])),
        T.StructField("action", T.StringType()),
    ]
)

PAGEVIEW = T.StructType(
    [
        T.StructField("page_view_id", T.StringType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("browser_version", T.StringType()),
        T.StructField("ab_tests", T.ArrayType(AB_TEST)),
        T.StructField("component_events", T.ArrayType(COMPONENT_EVENT)),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

FUNCTION_ERRORS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("component", T.StringType()),
        T.StructField("errors", T.LongType()),
        T.StructField("invocations", T.LongType()),
    ]
)

MONITOR_CHECKS = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("check_index", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.LongType()),
    ]
)

CUSTOM_MONITORS = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("sql_text", T.StringType()),
        T.StructField("expected", T.LongType()),
    ]
)

# Per-version counts as kept in the result store; the first three columns are its partitions.
COUNTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("browser_version", T.StringType()),
        T.StructField("impressions", T.LongType()),
    ]
)

VERDICTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("check_index", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("is_acceptable", T.BooleanType()),
        T.StructField("percentage_change", T.DecimalType(22, 2)),
        T.StructField("result_information", T.StringType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("result_ref", T.StringType()),
    ]
)

MONITOR_KEY = ["report_date", "feature_id", "platform_id"]
ALERT_KEY = MONITOR_KEY + ["kind"]
KEY_DDL = "report_date date, feature_id string, platform_id string"
