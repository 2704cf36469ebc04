"""What happened to records over time: sessions, waits, late hours, skipped offsets, lost lines.

A single device, order, hour or partition can hold a third of all records, so
each operator first reduces such a group to a small table in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flumen.functions.keys import MICROS_PER_HOUR, MICROS_PER_MILLI, MICROS_PER_SECOND, floor_div, hour_start, truncate_micros
from flumen.functions.text import decoded
from flumen.operators.consumers import GROUP_PARTITION, PARTITION_KEY
from flumen.operators.joins import join_small
from flumen.operators.sequence import with_running_max_before
from flumen.operators.words import top_per_group

RECORD_KEY = [*PARTITION_KEY, "offset"]
# Offsets per bucket in which records are matched with skipped ranges.
OFFSET_BUCKET = 100_000


def rising_words(daily: DataFrame, k: int) -> DataFrame:
    """The ``k`` words of each day that gained most occurrences since the day before.

    ``daily`` has ``day`` (a date), ``word`` and ``n``. Ties go by word in UTF-8
    byte order. Each count also stands for the next day's previous one, so the
    two days meet in one aggregate instead of a join.
    """
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("day"), F.col("n"), none.alias("previous_n")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("n"), F.col("n").alias("previous_n")),
    )
    both = daily.select("word", F.explode(roles).alias("r")).groupBy("r.day", "word").agg(F.sum("r.n").alias("n"), F.sum("r.previous_n").alias("previous_n"))
    top = top_per_group(both.where("n > previous_n"), ["day"], k, [(F.col("n") - F.col("previous_n")).desc(), F.col("word")])
    return top.select("day", "rank", "word", "n", "previous_n")


def device_sessions(readings: DataFrame, gap_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Periods in which each device was never silent for more than ``gap_micros``.

    ``readings`` has one row per record with ``key`` and ``timestamp``. Records
    within one window of that length are always in one session, so a device is
    first reduced to one row per window.
    """
    windows = readings.where(F.length("key") > 0).groupBy(decoded("key").alias("device"), truncate_micros("timestamp", gap_micros).alias("window")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("device").orderBy("window")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begun = windows.withColumn("begins", F.coalesce(silence > gap_micros, F.lit(True)).cast("int"))
    return begun.withColumn("session", F.sum("begins").over(order)).groupBy("device", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("readings")
    ).drop("session")


def payment_waits(events: DataFrame) -> DataFrame:
    """Each created order with its first payment at or after that, if any, and the wait in milliseconds.

    ``events`` has ``value`` (the order id up to the first comma, the status after
    the last) and ``timestamp``; repeated events change nothing.
    """
    text = events.select(decoded("value").alias("text"), "timestamp").where(F.col("text").contains(","))
    steps = text.select(F.substring_index("text", ",", 1).alias("order_id"), F.substring_index("text", ",", -1).alias("status"), "timestamp").where("order_id != ''")
    created = steps.where("status = 'created'").groupBy("order_id").agg(F.min("timestamp").alias("created_at"))
    paid = steps.where("status = 'paid'").select("order_id", "timestamp").distinct()
    after = F.when(F.col("timestamp") >= F.col("created_at"), F.col("timestamp"))
    matched = created.join(paid, "order_id", "left").groupBy("order_id", "created_at").agg(F.min(after).alias("paid_at"))
    wait = floor_div(F.unix_micros("paid_at") - F.unix_micros("created_at"), MICROS_PER_MILLI)
    return matched.select("order_id", "created_at", "paid_at", wait.cast("long").alias("wait_ms"))


def hour_completeness(records: DataFrame, appends: DataFrame, percent: int = 99) -> DataFrame:
    """How long each topic's hours of record time kept receiving records.

    ``records`` has the record key and ``timestamp``, ``appends`` the record key
    and ``appended_at``; copies count once. ``ready_at`` is when ``percent`` of
    an hour's records had arrived: the minute is found from counts per minute,
    and only that minute's append times are ordered.
    """
    none = F.lit(None).cast("timestamp")
    both = records.select(*RECORD_KEY, "timestamp", none.alias("appended_at")).union(appends.select(*RECORD_KEY, none, "appended_at"))
    known = both.groupBy(*RECORD_KEY).agg(F.min("timestamp").alias("timestamp"), F.min("appended_at").alias("appended_at")).dropna()

    hour = ["topic", "hour_start"]
    minute = truncate_micros("appended_at", 60 * MICROS_PER_SECOND).alias("minute")
    instants = known.groupBy("topic", hour_start("timestamp").alias("hour_start"), minute, "appended_at").agg(F.count(F.lit(1)).alias("n"))
    late = F.when(F.unix_micros("appended_at") >= F.unix_micros("hour_start") + MICROS_PER_HOUR, F.col("n")).otherwise(0)
    minutes = instants.groupBy(*hour, "minute").agg(F.sum("n").alias("n"), F.sum(late).alias("late"), F.max("appended_at").alias("last"))
    totals = minutes.groupBy(*hour).agg(F.sum("n").alias("records"), F.sum("late").alias("late"), F.max("last").alias("complete_at"))

    def enough(count: Column) -> Column:
        return count * 100 >= F.col("records") * percent

    so_far = F.sum("n").over(Window.partitionBy(*hour).orderBy("minute"))
    reached = minutes.select(*hour, "minute", "n", so_far.alias("so_far")).join(totals, hour).where(enough(F.col("so_far")) & ~enough(F.col("so_far") - F.col("n")))
    inside = instants.join(reached.select(*hour, "minute", "records", "late", "complete_at", (F.col("so_far") - F.col("n")).alias("before")), [*hour, "minute"])
    arrived = F.col("before") + F.sum("n").over(Window.partitionBy(*hour, "minute").orderBy("appended_at"))
    ready = inside.withColumn("arrived", arrived).where(enough(F.col("arrived")))
    return ready.groupBy(*hour, "records", "late", "complete_at").agg(F.min("appended_at").alias("ready_at")).select(*hour, "records", "late", "ready_at", "complete_at")


def skipped_offsets(commits: DataFrame, reads: DataFrame, records: DataFrame) -> DataFrame:
    """Offset ranges that a group's commits passed although none of its batches had read them.

    ``reads`` has the ranges of batches (``from_offset``, ``until_offset``
    excluded). Each unbroken range comes with the number of stored records in
    it and the time of the first commit beyond it.
    """
    reached = commits.groupBy(*GROUP_PARTITION).agg(F.max("committed_offset").alias("reached"))
    ends = reached.select(*GROUP_PARTITION, F.col("reached").alias("from_offset"), F.col("reached").alias("until_offset"))
    ranges = reads.where("until_offset > from_offset").select(*GROUP_PARTITION, "from_offset", "until_offset").unionByName(ends)
    ordered = with_running_max_before(ranges, GROUP_PARTITION, "from_offset", "until_offset", "read_until")
    gaps = ordered.where("read_until < from_offset").join(reached, GROUP_PARTITION)
    gaps = gaps.select(*GROUP_PARTITION, F.col("read_until").alias("skipped_from"), F.least("from_offset", "reached").alias("skipped_until")).where("skipped_from < skipped_until")
    return _passed_at(commits, gaps.join(_records_inside(gaps, records), [*GROUP_PARTITION, "skipped_from"], "left"))


def _records_inside(gaps: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct records in each gap that has any. Both sides meet in buckets of offsets."""
    buckets = F.sequence(floor_div(F.col("skipped_from"), OFFSET_BUCKET), floor_div(F.col("skipped_until") - 1, OFFSET_BUCKET))
    spread = gaps.withColumn("bucket", F.explode(buckets))
    placed = records.select(*RECORD_KEY, floor_div(F.col("offset"), OFFSET_BUCKET).alias("bucket"))
    inside = join_small(placed, spread, [*PARTITION_KEY, "bucket"]).where("offset >= skipped_from and offset < skipped_until")
    return inside.groupBy(*GROUP_PARTITION, "skipped_from").agg(F.count_distinct("offset").alias("records"))


def _passed_at(commits: DataFrame, gaps: DataFrame) -> DataFrame:
    """Adds the earliest commit at or beyond each gap's end, from one timeline of falling offsets."""
    columns = ["skipped_from", "skipped_until", "records"]
    passing = commits.select(*GROUP_PARTITION, *(F.lit(None).cast("long").alias(c) for c in columns), (F.col("committed_offset") * -2).alias("place"), (-F.unix_micros("commit_time")).alias("at"))
    asked = gaps.select(*GROUP_PARTITION, *columns, (F.col("skipped_until") * -2 + 1).alias("place"), F.lit(None).cast("long").alias("at"))
    marked = with_running_max_before(passing.unionByName(asked), GROUP_PARTITION, "place", "at", "passed")
    return marked.where("skipped_from is not null").select(
        *GROUP_PARTITION, "skipped_from", "skipped_until", F.coalesce("records", F.lit(0)).alias("records"), F.timestamp_micros(-F.col("passed")).alias("skipped_at")
    )


def compare_lines(expected: DataFrame, archived: DataFrame) -> DataFrame:
    """Lines that an archive lacks or has too often, by ``hour``; equal lines of an hour match one to one."""
    sides = expected.select("hour", "line", F.lit(1).alias("e"), F.lit(0).alias("a")).union(archived.select("hour", "line", F.lit(0), F.lit(1)))
    lines = sides.groupBy("hour", "line").agg(F.sum("e").alias("e"), F.sum("a").alias("a"))
    return lines.groupBy("hour").agg(
        F.sum("e").alias("expected"), F.sum("a").alias("archived"),
        F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))).alias("missing"), F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))).alias("extra"),
    )
