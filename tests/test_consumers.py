"""Consumer-group checks on a few rows whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flumen.operators import audits, consumers

COMMITS = [("g", 50, "10:00"), ("g", 90, "10:30"), ("g", 120, "11:00"), ("g", 90, "11:30"), ("h", 80, "10:00"), ("h", 80, "10:00")]
MARKS = [(60, 100, "09:00"), (95, 150, "12:00"), (None, 140, "11:00")]


def at(column: str):
    return F.concat(F.lit("2026-03-02 "), column, F.lit(":00")).cast("timestamp")


def clock(moment) -> str:
    return moment.strftime("%H:%M")


@pytest.fixture(scope="module")
def commits(spark):
    rows = spark.createDataFrame(COMMITS, "group_id string, committed_offset long, t string")
    return rows.select("group_id", F.lit("feed").alias("topic"), F.lit(0).alias("partition"), "committed_offset", at("t").alias("commit_time"))


@pytest.fixture(scope="module")
def marks(spark):
    rows = spark.createDataFrame(MARKS, "log_start_offset long, log_end_offset long, t string")
    return rows.select(F.lit("feed").alias("topic"), F.lit(0).alias("partition"), "log_start_offset", "log_end_offset", at("t").alias("observed_at"))


def test_lag_is_that_of_the_latest_commit(commits, marks):
    assert {(r.group_id, r.committed_offset, r.lag) for r in consumers.consumer_lag(commits, marks).collect()} == {("g", 90, 60), ("h", 80, 70)}


def test_retention_loss_counts_expired_offsets(commits, marks):
    assert {(r.group_id, r.lost) for r in consumers.retention_loss(commits, marks).collect()} == {("g", 5), ("h", 15)}


def test_only_backward_commits_are_regressions(commits):
    found = consumers.commit_regressions(commits.distinct()).collect()
    assert [(r.group_id, r.from_offset, r.to_offset) for r in found] == [("g", 120, 90)]


def test_skipped_offsets(spark, commits):
    ranges = [(10, 20), (15, 40), (15, 40), (60, 100), (110, 110), (130, 140)]
    reads = spark.createDataFrame(ranges, "from_offset long, until_offset long").select(F.lit("g").alias("group_id"), F.lit("feed").alias("topic"), F.lit(0).alias("partition"), "*")
    records = spark.createDataFrame([(o,) for o in (5, 39, 45, 45, 50, 59, 60, 125)], "offset long").select(F.lit("feed").alias("topic"), F.lit(0).alias("partition"), "offset")
    found = audits.skipped_offsets(commits, reads, records).orderBy("skipped_from").collect()
    assert [(r.group_id, r.skipped_from, r.skipped_until, r.records, clock(r.skipped_at)) for r in found] == [("g", 40, 60, 3, clock_of(spark, "10:30")), ("g", 100, 120, 0, clock_of(spark, "11:00"))]


def clock_of(spark, t: str) -> str:
    """The same moment as Python shows it, whatever the machine's time zone."""
    return clock(spark.range(1).select(at(F.lit(t)).alias("t")).first().t)
