"""Find the few rows of a large table whose key is in a list, before a join moves the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 1 << 28  # 32 MB for every worker; with more keys the answer is "perhaps" more often
_MAP_BITS = 1 << 15  # what one bitmap of Spark's holds


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be in the one column of ``keys``, and rows where it is not.

    Every row is in one of the two. The first holds all true matches, so a join with it gives what a
    join with ``rows`` gives. A null matches a null.
    """
    bits = min(MOST_BITS, BITS_PER_KEY * keys.count() + _MAP_BITS)

    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(bits))

    places = keys.select(place(F.col(keys.columns[0])).alias("place"))
    maps = places.groupBy(F.expr(f"place div {_MAP_BITS}").alias("_map")).agg(
        F.bitmap_construct_agg(F.col("place") % _MAP_BITS).alias("_bits")
    )
    placed = rows.withColumn("_place", place(F.col(column))).withColumn("_map", F.expr(f"_place div {_MAP_BITS}"))
    byte = F.expr(f"cast(conv(hex(substring(_bits, cast(_place % {_MAP_BITS} div 8 as int) + 1, 1)), 16, 10) as int)")
    found = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False))
    marked = placed.join(F.broadcast(maps), "_map", "left").withColumn("_found", found)
    return marked.where("_found").select(rows.columns), marked.where("not _found").select(rows.columns)
