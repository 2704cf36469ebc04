"""Generated rows for smoke jobs: integer ranges, fan-outs and seeded random values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.keys import seeded_long


def range_source(spark: SparkSession, start: int, end: int, slices: int) -> DataFrame:
    """Integers in ``[start, end)`` over ``slices`` partitions; empty when ``end <= start``."""
    if end <= start:
        return spark.range(0, 0, 1, max(1, slices))
    return spark.range(start, end, 1, slices)


def fan_out(rows: DataFrame, n: int = 100, item: str = "item") -> DataFrame:
    """Replace every row with ``n`` rows carrying ``item`` = 1..n.

    An ``n`` below 1 gives no rows (``sequence`` would count down otherwise).
    """
    if n < 1:
        return rows.select("*", F.lit(None).cast("long").alias(item)).where(F.lit(False))
    items = F.sequence(F.lit(1).cast("long"), F.lit(int(n)).cast("long"))
    return rows.select("*", F.explode(items).alias(item))


def random_longs(rows: DataFrame, seed: int, *key: str, alias: str = "value") -> DataFrame:
    """Add a seeded 64-bit random value per row, fixed by the seed and the ``key`` columns."""
    return rows.withColumn(alias, seeded_long(seed, *key))
