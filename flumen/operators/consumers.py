"""Consumer groups against broker log bounds: lag, retention loss, regressions, resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flumen.operators.joins import join_small

GROUP_PARTITION = ["group_id", "topic", "partition"]
PARTITION_KEY = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per partition: greatest commit_time, ties by greatest offset."""
    latest = commits.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("c")
    )
    return latest.select(*GROUP_PARTITION, F.col("c.committed_offset").alias("committed_offset"))


def latest_log_end(marks: DataFrame) -> DataFrame:
    """Log end offset of each partition's most recent broker snapshot."""
    latest = marks.groupBy(*PARTITION_KEY).agg(
        F.max(F.struct("observed_at", "log_end_offset")).alias("m")
    )
    return latest.select(*PARTITION_KEY, F.col("m.log_end_offset").alias("log_end_offset"))


def retention_start(marks: DataFrame) -> DataFrame:
    """Greatest known log start offset of each partition (nulls ignored)."""
    return (
        marks.where(F.col("log_start_offset").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(F.max("log_start_offset").alias("log_start_offset"))
    )


def consumer_lag(commits: DataFrame, marks: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the log end; never negative."""
    joined = join_small(latest_commits(commits), latest_log_end(marks), on=PARTITION_KEY)
    lag = F.greatest(F.lit(0).cast("long"), F.col("log_end_offset") - F.col("committed_offset"))
    return joined.select(*GROUP_PARTITION, "committed_offset", "log_end_offset", lag.alias("lag"))


def retention_loss(commits: DataFrame, marks: DataFrame) -> DataFrame:
    """Groups whose latest committed position lies before the retained log start."""
    joined = join_small(latest_commits(commits), retention_start(marks), on=PARTITION_KEY)
    return joined.where(F.col("committed_offset") < F.col("log_start_offset")).select(
        *GROUP_PARTITION,
        "committed_offset",
        "log_start_offset",
        (F.col("log_start_offset") - F.col("committed_offset")).alias("lost"),
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, in (commit_time, offset) order."""
    ordered = commits.select(
        *GROUP_PARTITION,
        "commit_time",
        "committed_offset",
        F.unix_micros("commit_time").alias("t_us"),
    )
    # Commits of one group and partition form a sequence ordered by time, then offset.
    ranked = ordered.withColumn("seq_key", F.struct("t_us", "committed_offset"))
    prev = _previous_commit(ranked)
    return prev.where(F.col("prev_committed_offset") > F.col("committed_offset")).select(
        *GROUP_PARTITION,
        "commit_time",
        F.col("prev_committed_offset").alias("from_offset"),
        F.col("committed_offset").alias("to_offset"),
    )


def _previous_commit(ranked: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    # Commits per group and partition are few (one per finished batch), but a
    # single busy group can still dominate; bucket by day of commit time so no
    # task holds a whole history, then carry the previous day's last commit.
    day_us = 86_400_000_000
    bucketed = ranked.withColumn(
        "__day", F.call_function("div", F.col("t_us") - F.pmod("t_us", F.lit(day_us)), F.lit(day_us))
    )
    w = Window.partitionBy(*GROUP_PARTITION, "__day").orderBy("t_us", "committed_offset")
    inside = bucketed.withColumn("prev_committed_offset", F.lag("committed_offset").over(w)).withColumn(
        "__first", F.row_number().over(w) == 1
    )
    tails = bucketed.groupBy(*GROUP_PARTITION, "__day").agg(
        F.max("seq_key").alias("__tail")
    )
    wb = Window.partitionBy(*GROUP_PARTITION).orderBy("__day")
    before = tails.select(
        *GROUP_PARTITION, "__day", F.lag("__tail").over(wb)["committed_offset"].alias("__before")
    )
    joined = inside.join(before, on=[*GROUP_PARTITION, "__day"], how="left")
    return joined.withColumn(
        "prev_committed_offset",
        F.when(F.col("__first"), F.col("__before")).otherwise(F.col("prev_committed_offset")),
    ).drop("__day", "__first", "__before", "seq_key", "t_us")


def idle_partitions(marks: DataFrame, records: DataFrame) -> DataFrame:
    """Partitions the broker knows that hold no stored records, with their latest log end."""
    busy = records.select(*PARTITION_KEY).distinct()
    known = latest_log_end(marks)
    return known.join(busy, on=PARTITION_KEY, how="left_anti").select(
        *PARTITION_KEY, "log_end_offset"
    )


def resume_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Where a restarted group resumes: its latest committed offset per partition."""
    mine = latest_commits(commits.where(F.col("group_id") == group_id))
    return mine.select(*PARTITION_KEY, F.col("committed_offset").alias("start_offset"))


def records_to_resume(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's resume position.

    A partition without a committed position starts at its first record.
    """
    joined = join_small(records, positions, on=PARTITION_KEY, how="left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.where(keep).drop("start_offset")



def lag_at_commit(commits: DataFrame, marks: DataFrame, bucket_micros: int = 86_400_000_000) -> DataFrame:
    """Each commit with the log end the broker last reported at or before it, and the lag then.

    An as-of join: marks and commits of a partition are put on one timeline
    (marks first at equal times) and every commit takes the latest mark before
    it. The timeline is cut into buckets of ``bucket_micros`` with the latest
    mark carried across buckets, so one busy partition never lands in one task.
    Commits with no earlier mark get nulls.
    """
    from flumen.operators.sequence import with_running_max_before

    mark_rows = marks.select(
        F.lit(None).cast("string").alias("group_id"),
        "topic",
        "partition",
        (F.unix_micros("observed_at") * 2).alias("t"),
        F.lit(None).cast("timestamp").alias("commit_time"),
        F.lit(None).cast("long").alias("committed_offset"),
        F.struct(F.unix_micros("observed_at").alias("at"), F.col("log_end_offset").alias("end")).alias("mark"),
    )
    commit_rows = commits.select(
        "group_id",
        "topic",
        "partition",
        (F.unix_micros("commit_time") * 2 + 1).alias("t"),
        "commit_time",
        "committed_offset",
        F.lit(None).cast("struct<at:bigint,end:bigint>").alias("mark"),
    )
    timeline = mark_rows.unionByName(commit_rows)
    marked = with_running_max_before(
        timeline, group=PARTITION_KEY, order="t", value="mark", alias="last_mark", bucket_size=2 * bucket_micros
    )
    end = F.col("last_mark.end")
    return marked.where(F.col("group_id").isNotNull()).select(
        *GROUP_PARTITION,
        "commit_time",
        "committed_offset",
        end.alias("log_end_offset"),
        F.when(end.isNotNull(), F.greatest(F.lit(0).cast("long"), end - F.col("committed_offset"))).alias("lag"),
    )
