"""Cell tables: creation, last-write-wins reads, replays and version summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flumen.operators import cells as cel
from flumen.sinks.cells import CellTable
from flumen.sources.tables import CELL_VERSION_SCHEMA

UTC = dt.timezone.utc
T1 = dt.datetime(2026, 3, 1, tzinfo=UTC)
T2 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def versions(spark):
    rows = [
        ("tbl", "r1", "f", "a", T1, b"old"),
        ("tbl", "r1", "f", "a", T2, b"new"),
        ("tbl", "r1", "f", "a", T2, b"newer"),  # same millisecond: greater bytes win
        ("tbl", "r1", "f", "a", T2, b"newer"),  # exact repeat
        ("tbl", "r1 ", "f", "a", T1, b"space"),  # trailing space: another row
        ("tbl", "r2", "f", "b", T1, b"\xff"),  # made-up invalid bytes
    ]
    return spark.createDataFrame(rows, CELL_VERSION_SCHEMA)


def test_current_cells_and_ties(spark):
    current = {(r.row_key, r.value) for r in cel.current_cells(cel.distinct_versions(versions(spark))).collect()}
    assert current == {("r1", "newer"), ("r1 ", "space"), ("r2", "�")}


def test_as_of_and_summary(spark):
    v = cel.distinct_versions(versions(spark))
    as_of = {(r.row_key, r.value) for r in cel.cells_as_of(v, "2026-03-01T12:00:00Z").collect()}
    assert as_of == {("r1", "old"), ("r1 ", "space"), ("r2", "�")}
    summary = {r.row_key: (r.versions, r.stored, r.tied) for r in cel.version_summary(v).collect()}
    assert summary == {"r1": (2, 3, True), "r1 ": (1, 1, False), "r2": (1, 1, False)}
    counts = cel.table_counts(v).first()
    assert (counts.rows, counts.cells, counts.versions) == (3, 3, 5)


def test_ensure_leaves_existing_table_alone(spark, work):
    table = CellTable(spark, work, "msg_cells")
    assert table.ensure() is True
    puts = spark.createDataFrame(
        [("k1", "f", "v", "x", 0, 1), ("k1", "f", "v", "y", 0, 2), ("k2", "f", "v", "z", 1, 0)],
        "row_key string, family string, qualifier string, value string, partition int, offset long",
    )
    table.put(puts, batch_id=0)
    before = sorted(tuple(r) for r in table.current().select("row_key", "value").collect())
    assert before == [("k1", "y"), ("k2", "z")]
    assert table.ensure() is False
    table.put(puts, batch_id=0)  # a replayed batch changes nothing
    after = sorted(tuple(r) for r in table.current().select("row_key", "value").collect())
    assert after == before
    assert table.versions().count() == 3


def test_new_puts_beat_stored_versions(spark, work):
    base = versions(spark).where("row_key = 'r1'").drop("table_name")
    table = CellTable(spark, work, "tbl", base=base)
    table.ensure()
    puts = spark.createDataFrame(
        [("r1", "f", "a", "put", 0, 0)],
        "row_key string, family string, qualifier string, value string, partition int, offset long",
    )
    table.put(puts, batch_id=0)
    assert [r.value for r in table.current().collect()] == ["put"]
    rows = cel.rows_with_cells(table.current()).collect()
    assert rows[0].cells == {"f:a": "put"}


def test_scan_with_prefix_and_time(spark, work):
    table = CellTable(spark, work, "kv")
    table.ensure()
    puts = spark.createDataFrame(
        [("p-a", "f", "q", "1", 0, 0), ("p-b", "f", "q", "2", 0, 1), ("x-c", "f", "q", "3", 0, 2)],
        "row_key string, family string, qualifier string, value string, partition int, offset long",
    )
    table.put(puts, batch_id=0, version=F.lit(T1))
    rows = {r.row_key: r.cells for r in table.scan(prefix="p-").collect()}
    assert rows == {"p-a": {"f:q": "1"}, "p-b": {"f:q": "2"}}
    assert table.scan(as_of="2026-02-28T00:00:00Z").count() == 0


def test_ensure_table_job_keeps_tables_and_cells(spark, sf001, work):
    from flumen.plans import cells as cell_jobs

    rows = cell_jobs.ensure_table(spark, sf001, store=work).collect()
    assert {r.table_name for r in rows} == {"msg_cells", "sec_cells", "kv_cells"}
    for r in rows:
        assert r.created is True and r.created_again is False
        assert r.cells_before == r.cells_after > 0
