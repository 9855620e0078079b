"""JSON codec of run-log messages, as Column expressions over a string column.

A message is ``{"monitoringEvent":{"featureId":F,"platformId":P},"queryExecutionId":Q}``. The
body is parsed once into a VARIANT; a field only counts when its JSON type is string, so a
number where an id belongs (``"featureId": 7``) marks the message malformed instead of being
turned into ``'7'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_PATH = "$[1].monitoringEvent.featureId"
PLATFORM_PATH = "$[1].monitoringEvent.platformId"
QUERY_PATH = "$[1].queryExecutionId"


def _json_string(parsed: Column, path: str) -> tuple[Column, Column]:
    """(value, is a JSON string) of the field at ``path``."""
    field = F.try_variant_get(parsed, path, "variant")
    is_string = F.coalesce(F.schema_of_variant(field) == F.lit("STRING"), F.lit(False))
    return F.try_variant_get(parsed, path, "string"), is_string


def parse_body(body: Column) -> Column:
    """The body as a VARIANT array that also shows whether it is one whole JSON value.

    The parser stops after one value, so the body stands between two copies of its own hash. Only a
    body that is a single value leaves them in first and third place; text that closes the array or
    adds values cannot name the hash of itself.
    """
    mark = F.xxhash64(body).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), mark, F.lit(","), body, F.lit(","), mark, F.lit("]")))


def decode_columns(body: Column) -> dict[str, Column]:
    """Columns feature_id, platform_id, query_execution_id and is_malformed decoded from ``body``."""
    return fields_of(parse_body(body))


def fields_of(parsed: Column) -> dict[str, Column]:
    """The columns of :func:`decode_columns` from a body that :func:`parse_body` has parsed."""
    feature, feature_ok = _json_string(parsed, FEATURE_PATH)
    platform, platform_ok = _json_string(parsed, PLATFORM_PATH)
    query, query_ok = _json_string(parsed, QUERY_PATH)
    marks = [F.try_variant_get(parsed, f"$[{i}]", "long") for i in (0, 2)]
    single = F.coalesce(marks[0] == marks[1], F.lit(False))
    well_formed = feature_ok & platform_ok & query_ok & single
    return {
        "feature_id": F.when(well_formed, feature),
        "platform_id": F.when(well_formed, platform),
        "query_execution_id": F.when(well_formed, query),
        "is_malformed": ~well_formed,
    }


def encode_body(feature_id: Column, platform_id: Column, query_execution_id: Column) -> Column:
    """Canonical message text: fixed key order, no white space, standard JSON escaping."""
    return F.to_json(
        F.struct(
            F.struct(feature_id.alias("featureId"), platform_id.alias("platformId")).alias("monitoringEvent"),
            query_execution_id.alias("queryExecutionId"),
        )
    )
