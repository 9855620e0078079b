"""Order-insensitive comparison of a Spark result with a DuckDB result or with Python rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("lakewatch.plans").joinpath("sql", f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise(df.collect())


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def assert_same_rows(actual: list, expected: list, context: str = "") -> None:
    if actual == expected:
        return
    a, e = set(actual), set(expected)
    only_a = [r for r in actual if r not in e][:5]
    only_e = [r for r in expected if r not in a][:5]
    raise AssertionError(
        f"{context}: {len(actual)} rows vs {len(expected)} expected\n"
        f"only in result: {only_a}\nonly in expected: {only_e}"
    )


def assert_matches_sql(df, con, sql: str, context: str = "") -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"{context}: columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), expected, context)
