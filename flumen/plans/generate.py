"""Smoke jobs: generated ranges, fan-outs and seeded random values.

They exercise a cluster end to end without depending on message content:
a range split into many slices, a 100-fold fan-out, a count and a seeded
random draw. Their size follows the landed files table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.operators import generate as gen
from flumen.sources.files import read_files

FAN_OUT = 100
SLICES = 100
DEFAULT_SEED = 42


def range_source(spark: SparkSession, base_dir: str, slices: int = SLICES) -> DataFrame:
    """Integers 1..N over ``slices`` slices, N being the number of landed files."""
    n = read_files(spark, base_dir).count()
    return gen.range_source(spark, 1, n + 1, slices)


def fan_out(spark: SparkSession, base_dir: str, n: int = FAN_OUT) -> DataFrame:
    """Every landed file (hidden and empty ones included) replaced by items 1..n."""
    return gen.fan_out(read_files(spark, base_dir).select("path"), n)


def fan_out_count(spark: SparkSession, base_dir: str, n: int = FAN_OUT) -> DataFrame:
    """Number of rows after the fan-out: n times the number of landed files."""
    return fan_out(spark, base_dir, n).agg(F.count(F.lit(1)).alias("n"))


def random_longs(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, n: int = FAN_OUT) -> DataFrame:
    """A seeded 64-bit random value for every (path, item) of the fan-out."""
    return gen.random_longs(fan_out(spark, base_dir, n), seed, "path", "item")


def fan_out_sample(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, n: int = FAN_OUT) -> DataFrame:
    """One random value of the fan-out: the one of the smallest (path, item), stable under re-slicing."""
    values = random_longs(spark, base_dir, seed, n)
    return values.orderBy("path", "item").limit(1).select("value")


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
RANGE_SOURCE_SQL = "SELECT range AS id FROM range(1, (SELECT count(*) FROM landed_files) + 1)"

FAN_OUT_SQL = "SELECT path, CAST(i AS BIGINT) AS item FROM landed_files, range(1, 101) AS t(i)"

FAN_OUT_COUNT_SQL = "SELECT count(*) * 100 AS n FROM landed_files"
