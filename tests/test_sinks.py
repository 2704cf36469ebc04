"""Sinks: topic logs with gap-free offsets, line folders, and archive compaction."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flumen.plans import streams
from flumen.sinks import text as txt
from flumen.sinks import topic
from flumen.sinks.cells import CellTable
from flumen.sinks.topic import append_to_log, spread_partition

UTC = dt.timezone.utc


def test_topic_sink_offsets_are_gap_free(spark, sf001, work):
    out = streams.topic_sink(spark, sf001, work=work)
    rows = out.collect()
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r.partition, []).append(r.offset)
    assert set(by_partition) <= {0, 1, 2, 3}
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    from flumen.plans.words import text_dir_source

    lines = Counter(r.value for r in text_dir_source(spark, sf001).collect())
    assert Counter(r.value for r in rows) == lines


def test_appending_continues_each_partition(spark, work):
    log = os.path.join(work, "log")
    msgs = spark.createDataFrame([(i, f"m{i}") for i in range(10)], "i long, value string")
    msgs = msgs.withColumn("partition", spread_partition(2, 1, "i"))
    append_to_log(spark, msgs, log, "t", order=[F.col("i")], batch_id=0)
    again = append_to_log(spark, msgs, log, "t", order=[F.col("i")], batch_id=1)
    per = {}
    for r in again.collect():
        per.setdefault(r.partition, []).append(r.offset)
    for offsets in per.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert again.count() == 20


def test_lines_round_trip(spark, work):
    # Values with every kind of line break, an empty value and a null.
    values = ["a", "b\nc", "", "d\r", "e\r\nf", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    path = os.path.join(work, "lines")
    txt.write_lines(df, path, batch_id=0)
    txt.write_lines(df, path, batch_id=0)  # a replayed batch adds no lines
    got = Counter(r.line for r in txt.read_lines(spark, path).collect())
    assert got == Counter(["a", "b", "c", "", "d", "e", "f"])


def test_compaction_switches_readers_atomically(spark, work):
    t0 = dt.datetime(2026, 3, 3, 10, 5, tzinfo=UTC)
    rows = [(t0, "x"), (t0, "y\nz"), (t0 + dt.timedelta(hours=1), "w")]
    df = spark.createDataFrame(rows, "timestamp timestamp, value string")
    txt.write_archive(txt.archive_rows(df), work, batch_id=0)
    txt.write_archive(txt.archive_rows(df.limit(1)), work, batch_id=1)
    before = Counter(tuple(r) for r in txt.read_archive(spark, work).collect())
    assert txt.compact_archive(spark, work) == ["day=2026-03-03/hour=2026-03-03-10", "day=2026-03-03/hour=2026-03-03-11"]
    after = Counter(tuple(r) for r in txt.read_archive(spark, work).collect())
    assert after == before
    stats = {(r.hour, r.files, r.lines) for r in txt.archive_file_stats(spark, work).collect()}
    assert stats == {("2026-03-03-10", 1, 4), ("2026-03-03-11", 1, 1)}


def test_archive_buckets_by_utc_hour(spark, work):
    rows = [
        (dt.datetime(2024, 1, 1, 23, 59, 59, 999000, tzinfo=UTC), "a"),
        (dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=UTC), "b\nc"),
        (dt.datetime(2024, 1, 2, 0, 0, 1, tzinfo=UTC), ""),
        (dt.datetime(2024, 1, 2, 0, 0, 2, tzinfo=UTC), None),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, value string")
    txt.write_archive(txt.archive_rows(df), work, batch_id=0)
    got = Counter(tuple(r) for r in txt.read_archive(spark, work).collect())
    assert got == Counter(
        [
            ("2024-01-01", "2024-01-01-23", "a"),
            ("2024-01-02", "2024-01-02-00", "b"),
            ("2024-01-02", "2024-01-02-00", "c"),
            ("2024-01-02", "2024-01-02-00", ""),
        ]
    )
    one_day = txt.read_archive(spark, work, day="2024-01-01")
    assert [r.line for r in one_day.collect()] == ["a"]


def test_archive_is_complete_between_compactions(spark, work):
    rows = spark.createDataFrame([("a", dt.datetime(2026, 3, 1, 5, tzinfo=dt.timezone.utc))], "value string, timestamp timestamp")
    for batch_id in range(4):
        txt.write_archive(txt.archive_rows(rows), work, batch_id)
        assert txt.read_archive(spark, work).count() == batch_id + 1
        if batch_id % 2:
            txt.compact_archive(spark, work)
            txt.write_archive(txt.archive_rows(rows), work, batch_id)  # a batch that runs again
            assert [tuple(r)[2:] for r in txt.archive_file_stats(spark, work).collect()] == [(1, batch_id + 1)]


def test_write_order_decides_between_cells(spark, work):
    stored = spark.createDataFrame([("r", "f", "q", b"stored", dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc))], "row_key string, family string, qualifier string, value binary, version timestamp")
    table = CellTable(spark, work, "t", base=stored)
    table.ensure()
    puts = {b: spark.createDataFrame([("r", "f", "q", f"put {b}", 0, b)], "row_key string, family string, qualifier string, value string, partition int, offset long") for b in (0, 1)}
    for batch_id in (0, 1, 0):
        table.put(puts[batch_id], batch_id)
    assert [r["value"] for r in table.current().collect()] == ["put 1"]


def test_an_interrupted_batch_is_not_compacted(spark, work, monkeypatch):
    rows = [("first", 5), ("second", 5), ("third", 6), ("fourth", 7)]
    df = spark.createDataFrame([(v, dt.datetime(2026, 3, 1, h, tzinfo=UTC)) for v, h in rows], "value string, timestamp timestamp")

    def interrupted(*_):
        raise RuntimeError("stopped half-way")

    txt.write_archive(txt.archive_rows(df.where("value = 'first'")), work, 0)
    monkeypatch.setattr(txt, "finish", interrupted)
    with pytest.raises(RuntimeError, match="half-way"):
        txt.write_archive(txt.archive_rows(df.where("value = 'second'")), work, 1)
    monkeypatch.undo()
    assert txt.compact_archive(spark, work) == ["day=2026-03-01/hour=2026-03-01-05"]
    txt.write_archive(txt.archive_rows(df.where("value <> 'first'")), work, 1)
    for _ in range(2):
        assert sorted(r["line"] for r in txt.read_archive(spark, work).collect()) == ["first", "fourth", "second", "third"]
        txt.compact_archive(spark, work)
    txt.write_archive(txt.archive_rows(df.where("value = 'third'")), work, 2)
    assert txt.compact_archive(spark, work) == ["day=2026-03-01/hour=2026-03-01-06"]  # the only hour with new lines
    assert txt.compact_archive(spark, work) == []
    assert {(r["hour"][-2:], r["files"], r["lines"]) for r in txt.archive_file_stats(spark, work).collect()} == {("05", 1, 2), ("06", 1, 2), ("07", 1, 1)}
    assert [r["line"] for r in txt.read_archive(spark, work, day="2026-03-02").collect()] == []


def test_publishing_a_batch_again_adds_nothing(spark, work, monkeypatch):
    log = os.path.join(work, "log")
    batches = [spark.createDataFrame([(i, f"{b}-{i}", i % 2) for i in range(6)], "i long, value string, partition int") for b in range(3)]

    def interrupted(*_):
        raise RuntimeError("stopped half-way")

    append_to_log(spark, batches[0], log, "t", [F.col("i")], 0)
    monkeypatch.setattr(topic, "finish", interrupted)
    with pytest.raises(RuntimeError, match="half-way"):
        append_to_log(spark, batches[1], log, "t", [F.col("i")], 1)
    monkeypatch.undo()
    for batch_id in (1, 1, 2, 2, 0):
        got = append_to_log(spark, batches[batch_id], log, "t", [F.col("i")], batch_id).collect()
    assert sorted(r["value"].decode() for r in got) == [f"{b}-{i}" for b in range(3) for i in range(6)]
    assert sorted((r["partition"], r["offset"]) for r in got) == [(p, o) for p in range(2) for o in range(9)]


def test_merged_cells_read_the_same(spark, work):
    table = CellTable(spark, work, "t")
    table.ensure()
    schema = "row_key string, family string, qualifier string, value string, partition int, offset long"
    want = {}
    for batch_id in range(6):
        puts = [(f"row {i % (batch_id + 2)}", "f", "q", f"{batch_id}-{i}", 0, 10 * batch_id + i) for i in range(5)]
        for _ in range(1 + batch_id % 2):  # a batch that runs again
            table.put(spark.createDataFrame(puts, schema), batch_id)
        want |= {row: value for row, _, _, value, _, _ in puts}
        assert table.merge(least_batches=2) == (batch_id % 2 == 1)
        assert {r["row_key"]: r["value"] for r in table.current().collect()} == want
    assert table.versions().count() == 30
    assert {r["row_key"] for r in table.current(prefix="row 3").collect()} == {"row 3"}
    assert not table.merge()
