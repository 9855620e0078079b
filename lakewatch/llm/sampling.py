"""Bounded samples that cost little to gather, however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def smallest_hashes(rows: DataFrame, column: str, most: int) -> DataFrame:
    """Up to ``most`` distinct rows, those with the smallest hashes of ``column``.

    Rows are counted first. Only those under a bar that leaves about twice as many as wanted are
    sorted, so what the tasks send does not grow with the table.
    """
    place = F.pmod(F.xxhash64(column), F.lit(_STEPS))
    bar = min(_STEPS, 2 * most * _STEPS // max(1, rows.count()))
    return rows.where(place < bar).distinct().orderBy(place, column).limit(most)
