"""Live loads across restarts, growth and new partitions. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flumen.plans.live import live_topic_loads
from flumen.sinks import text as txt
from flumen.sinks.cells import CellTable
from flumen.sources.tables import RECORD_SCHEMA
from flumen.streaming import live

T0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
SETTINGS = "job_name string, job_kind string, topics string, group_id string, batch_seconds int, max_rate_per_partition int, target_table string, family string, qualifier string, row_prefix string"


def test_jobs_go_on_where_they_stopped(spark, tmp_path, work, monkeypatch):
    base, log = str(tmp_path), f"{tmp_path}/topic_records.parquet"
    jobs = [("logs", "topic_to_archive", " a, b,a,", "g1"), ("cells", "topic_to_cells", "a", "g2"), ("seconds", "topic_to_second_cells", "b", None), ("idle", "topic_to_cells", None, "g4"), ("other", "word_count", "a", "g5")]
    spark.createDataFrame([(*j, 2, 10, f"{j[0]}_table", None, None, None) for j in jobs], SETTINGS).write.parquet(f"{base}/job_settings.parquet")

    def arrive(*records):
        rows = [(None, v, t, p, o, T0 + dt.timedelta(seconds=o), 1) for t, p, o, v in records]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(log)

    def state():
        got = live_topic_loads(spark, base, work)
        assert got.columns == ["job_name", "group_id", "topic", "partition", "records", "written", "next_offset"]
        return sorted((r["job_name"], r["topic"], r["partition"], r["records"], r["written"], r["next_offset"]) for r in got.collect())

    arrive(("a", 0, 5, b"one"), ("a", 0, 6, None), ("a", 0, 6, None), ("b", 1, 0, b""))
    first = [("cells", "a", 0, 2, 1, 7), ("logs", "a", 0, 2, 1, 7), ("logs", "b", 1, 1, 1, 1), ("seconds", "b", 1, 1, 1, 1)]
    assert state() == first
    assert state() == first  # nothing new

    # More records, a copy of an old one and a new partition; the jobs stop after their output, before their offsets are saved.
    arrive(("a", 0, 5, b"one"), ("a", 0, 9, b"two"), ("a", 3, 0, b""), ("b", 1, 1, b"three"))
    with monkeypatch.context() as stopped:
        stopped.setattr(live, "write_batch", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            state()
    assert state() == [("cells", "a", 0, 3, 2, 10), ("cells", "a", 3, 1, 0, 1), ("logs", "a", 0, 3, 2, 10), ("logs", "a", 3, 1, 1, 1), ("logs", "b", 1, 2, 2, 2), ("seconds", "b", 1, 2, 2, 2)]
    lines = txt.read_archive(spark, os.path.join(work, "logs", "archive"))
    assert sorted(r["line"] for r in lines.collect()) == ["", "", "one", "three", "two"]
    cells = CellTable(spark, os.path.join(work, "cells", "store"), "cells_table").current()
    assert sorted(r["value"] for r in cells.collect()) == ["one", "two"]
    assert CellTable(spark, os.path.join(work, "seconds", "store"), "seconds_table").current().count() == 2
