"""Micro-batch assignment for stored backlogs and per-batch offset ranges.

A rate-capped reader drains a backlog so that batch k of a topic partition
covers offsets ``[first + k * cap, first + (k + 1) * cap)``, where ``first`` is
the least offset of that partition in the reader's input and ``cap`` is
rate x interval. Gaps in the offsets use up the cap. Assigning batch ids this
way reproduces every capped micro-batch of a replay in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flumen.functions.keys import truncate_micros
from flumen.operators.joins import join_small

PARTITION_KEY = ["topic", "partition"]


def batch_cap(max_rate_per_partition: int, batch_seconds: int) -> int:
    """Offsets one partition may contribute to one batch."""
    return int(max_rate_per_partition) * int(batch_seconds)


def first_offsets(records: DataFrame) -> DataFrame:
    """Least offset of each topic partition: one small row per partition."""
    return records.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("first_offset"))


def with_batch_id(records: DataFrame, cap: int, starts: DataFrame | None = None) -> DataFrame:
    """Add ``batch_id``: the capped batch a record is read in.

    ``starts`` gives each partition's first offset (computed from ``records``
    when omitted). It is a per-partition summary, joined back with a
    size-checked broadcast, so no task ever holds a whole partition.
    """
    starts = first_offsets(records) if starts is None else starts
    joined = join_small(records, starts, on=PARTITION_KEY)
    batch = F.call_function("div", F.col("offset") - F.col("first_offset"), F.lit(int(cap)))
    return joined.withColumn("batch_id", batch.cast("long")).drop("first_offset")


def offset_ranges(batched: DataFrame) -> DataFrame:
    """Per batch and topic partition: ``[from_offset, until_offset)`` and the record count."""
    return batched.groupBy("batch_id", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n"),
    )


def drain_plan(records: DataFrame, cap: int, batch_seconds: int) -> DataFrame:
    """Batches (and seconds at the cap) each topic partition needs to drain its backlog."""
    bounds = records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    batches = (
        F.call_function("div", F.col("last_offset") - F.col("first_offset"), F.lit(int(cap))) + 1
    ).cast("long")
    return bounds.select(
        *PARTITION_KEY,
        "first_offset",
        "last_offset",
        batches.alias("batches"),
        (batches * F.lit(int(batch_seconds))).cast("long").alias("seconds"),
    )


def time_batches(records: DataFrame, interval_micros: int, column: str = "timestamp") -> DataFrame:
    """Add ``batch_start``: the epoch-aligned tumbling window of ``column`` holding the row."""
    return records.withColumn("batch_start", truncate_micros(column, interval_micros))
