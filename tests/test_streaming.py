"""Checkpointed jobs: restarts, replays, output ownership and running state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flumen.sources.files import text_dir_stream
from flumen.sources.tables import RECORD_SCHEMA
from flumen.streaming import replay
from flumen.streaming import wordcount as wc
from flumen.streaming.checkpoint import CheckpointMismatch, bind_output
from flumen.streaming.replay import CappedReplay, InjectedFailure

UTC = dt.timezone.utc


def _records(spark, values_by_offset, partition=0):
    rows = [
        (None, v.encode(), "t", partition, off, dt.datetime(2026, 3, 1, tzinfo=UTC), 0)
        for off, v in values_by_offset
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_restart_after_a_written_batch_counts_each_batch_once(spark, work):
    # Batch 0 holds "a b a", batch 1 holds "b c" (cap of one offset per batch).
    records = _records(spark, [(0, "a b a"), (1, "b c")])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    shown = {}
    handler = wc.word_count_handler(spark, out, preview_rows=1, show=lambda b, rows: shown.setdefault(b, rows))
    seen = []

    def tracking(df, batch_id):
        seen.append(batch_id)
        handler(df, batch_id)

    with pytest.raises(InjectedFailure):
        CappedReplay(spark, records, ckpt, cap=1).run(tracking, fail_after_batch=1)
    CappedReplay(spark, records, ckpt, cap=1).run(tracking)
    assert seen == [0, 1, 1]
    got = sorted(tuple(r) for r in wc.read_counts(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1)]
    ranges = sorted(tuple(r) for r in wc.read_ranges(spark, out).collect())
    assert ranges == [(0, "t", 0, 0, 1, 1), (1, "t", 0, 1, 2, 1)]
    assert sorted(shown) == [0, 1] and all(len(rows) == 1 for rows in shown.values())


def test_cap_counts_gaps(spark, work):
    records = _records(spark, [(0, "x"), (1, "y"), (5, "z"), (6, "w")])
    ckpt = os.path.join(work, "ckpt")
    seen = []
    ids = CappedReplay(spark, records, ckpt, cap=2).run(
        lambda df, b: seen.append((b, sorted(r.offset for r in df.collect())))
    )
    # Offsets 2-3 are a gap that uses up batch 1's cap, so nothing is left for it to read.
    assert seen == [(0, [0, 1]), (2, [5]), (3, [6])]
    assert ids == [0, 2, 3]
    assert CappedReplay(spark, records, ckpt, cap=2).run(lambda df, b: seen.append(b)) == []


def test_output_refuses_a_second_checkpoint(spark, work):
    out = os.path.join(work, "out")
    bind_output(spark, out, os.path.join(work, "ckpt-a"))
    bind_output(spark, out, os.path.join(work, "ckpt-a"))
    with pytest.raises(CheckpointMismatch):
        bind_output(spark, out, os.path.join(work, "ckpt-b"))


def test_running_totals_survive_a_restart(spark, work):
    records = _records(spark, [(0, "a b"), (1, "a"), (2, "b b")])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    handler = wc.running_totals_handler(spark, out)
    with pytest.raises(InjectedFailure):
        CappedReplay(spark, records, ckpt, cap=1).run(handler, fail_after_batch=1)
    CappedReplay(spark, records, ckpt, cap=1).run(handler)
    got = sorted(tuple(r) for r in wc.read_totals(spark, out).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 2), (2, "b", 3)]


def test_directory_stream_reads_new_files_once(spark, work):
    watched = os.path.join(work, "landing")
    os.makedirs(watched)
    for i, (text, when) in enumerate([("a b a\n", 1_000), ("b c\r\n", 1_001), ("c\n", 5_000)]):
        path = os.path.join(watched, f"f{i}.txt")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (when, when))
    # An upload still in flight is hidden and never read.
    with open(os.path.join(watched, ".f9.txt._COPYING_"), "w") as fh:
        fh.write("zzz\n")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    lines = text_dir_stream(spark, watched, max_files_per_trigger=1)
    wc.directory_word_count(spark, lines, out, ckpt)
    wc.directory_word_count(spark, text_dir_stream(spark, watched, max_files_per_trigger=1), out, ckpt)
    got = {(r.batch_time.timestamp(), r.word): r.n for r in wc.read_directory_counts(spark, out).collect()}
    assert got == {(1000.0, "a"): 2, (1000.0, "b"): 2, (1000.0, "c"): 1, (5000.0, "c"): 1}


def test_event_time_counts_include_late_records(spark, work):
    hour = dt.datetime(2026, 3, 1, 10, tzinfo=UTC)
    rows = [
        (None, b"a b", "t", 0, 0, hour, 0),
        (None, b"a", "t", 0, 1, hour + dt.timedelta(hours=2), 0),
        (None, b"a", "t", 0, 2, hour + dt.timedelta(minutes=5), 0),  # late by two hours
        (None, b"a", "t", 0, 2, hour + dt.timedelta(minutes=5), 0),  # redelivered copy
    ]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    CappedReplay(spark, spark.createDataFrame(rows, RECORD_SCHEMA), ckpt, cap=1).run(wc.window_count_handler(out))
    got = {(r.window_start.hour, r.word): r.n for r in wc.read_window_counts(spark, out).collect()}
    assert got == {(10, "a"): 2, (10, "b"): 1, (12, "a"): 1}
    assert wc.read_window_counts(spark, out).where(F.col("n") < 1).count() == 0


def test_finished_batches_commit_group_offsets(spark, work):
    records = _records(spark, [(0, "a"), (1, "b"), (2, "c")])
    commits = os.path.join(work, "commits")
    CappedReplay(spark, records, os.path.join(work, "ckpt"), cap=2, group_id="g", commits_path=commits).run(
        lambda df, b: None
    )
    schema = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
    got = sorted((r.metadata, r.group_id, r.committed_offset) for r in spark.read.schema(schema).json(commits).collect())
    assert got == [("batch=0", "g", 2), ("batch=1", "g", 3)]


def test_handler_runs_under_structured_streaming(spark, work):
    from flumen.sources.topics import log_stream
    from flumen.streaming.live import start_batches

    log = os.path.join(work, "log")
    for i, (off, text) in enumerate([(0, "a b a"), (1, "b c")]):
        part = _records(spark, [(off, text), (off, text)])  # each file also carries a redelivered copy
        part.coalesce(1).write.mode("append").parquet(log)
        # Distinct modification times keep the files in order.
        for f in os.listdir(log):
            if f.endswith(".parquet") and not f.startswith("."):
                full = os.path.join(log, f)
                if os.path.getmtime(full) > 10_000 + i:
                    os.utime(full, (10_000 + i, 10_000 + i))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = log_stream(spark, log, max_files_per_trigger=1)
    query = start_batches(stream, wc.word_count_handler(spark, out, show=lambda b, r: None), out, ckpt, drain=True)
    query.awaitTermination()
    got = sorted(tuple(r) for r in wc.read_counts(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1)]


def test_running_totals_in_the_state_store(spark, work):
    from flumen.sources.topics import log_stream

    log = os.path.join(work, "log")
    for i, (off, text) in enumerate([(0, "a b"), (1, "a"), (2, "b b")]):
        _records(spark, [(off, text)]).coalesce(1).write.mode("append").parquet(log)
        for f in os.listdir(log):
            full = os.path.join(log, f)
            if f.endswith(".parquet") and os.path.getmtime(full) > 10_000 + i:
                os.utime(full, (10_000 + i, 10_000 + i))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    wc.running_totals_stream(spark, log_stream(spark, log, max_files_per_trigger=1), out, ckpt)
    got = sorted(tuple(r) for r in wc.read_stream_totals(spark, out).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 2), (2, "b", 3)]


def test_batch_ids_read_back_as_long(spark, sf001, work):
    from flumen.plans import streams

    df = streams.topic_word_count(spark, sf001, work=work)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("batch_id", "bigint"),
        ("word", "string"),
        ("n", "bigint"),
    ]


def test_topics_without_records_give_empty_results(spark, sf001, work):
    from flumen.plans import streams

    for job in (streams.multi_output, streams.running_word_totals):
        df = job(spark, sf001, topics=("no-such-topic",), work=os.path.join(work, job.__name__))
        assert df.count() == 0


def test_kafka_source_without_connector_says_so(spark):
    from flumen.sources.topics import kafka_stream

    try:
        kafka_stream(spark, "localhost:1", ["t"], max_offsets_per_trigger=10)
    except RuntimeError as exc:
        assert "connector" in str(exc)
    else:
        # The connector is installed: the stream was only defined, never started.
        pass


def _offsets(seen):
    return lambda df, b: seen.append((b, sorted((r.partition, r.offset) for r in df.collect())))


def test_a_growing_log_is_read_completely(spark, work):
    for name, cap in (("capped", 4), ("uncapped", None)):
        ckpt, seen = os.path.join(work, name), []
        log = _records(spark, [(i, "x") for i in range(3)])
        for more in ([], [(3, "x"), (4, "x")], [(i, "x") for i in range(5, 11)], [(500, "x")]):
            if more:
                log = log.union(_records(spark, more))
            CappedReplay(spark, log, ckpt, cap=cap).run(_offsets(seen))
        log = log.union(_records(spark, [(7, "new"), (8, "new")], partition=1))
        CappedReplay(spark, log, ckpt, cap=cap).run(_offsets(seen))
        assert [b for b, _ in seen] == sorted({b for b, _ in seen})
        read = [o for _, offsets in seen for o in offsets]
        assert sorted(read) == [*((0, i) for i in range(11)), (0, 500), (1, 7), (1, 8)]
        assert cap is None or max(len(offsets) for _, offsets in seen) <= cap


def test_drain_runs_cross_wide_gaps(spark, work):
    records, seen = _records(spark, [(0, "x"), (1, "y"), (500, "z")]), []
    while CappedReplay(spark, records, os.path.join(work, "ckpt"), cap=2).run_once(_offsets(seen)) is not None:
        pass
    assert seen == [(0, [(0, 0), (0, 1)]), (250, [(0, 500)])]


def test_missing_totals_are_an_error(spark, work):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        wc.running_totals_handler(spark, work)(_records(spark, [(0, "a")]), 3)


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("when", ["before", "after"])
@pytest.mark.parametrize("write", range(5))
def test_a_crash_while_planning_leaves_batches_in_order(spark, work, monkeypatch, write, when):
    """Planning writes one file for the plan and one for each of the four batches."""
    log, seen, writes = _records(spark, [(i, "x") for i in range(8)]), [], []
    real = replay.fs.write_text_atomic

    def failing(*args, **kwargs):
        writes.append(args)
        if len(writes) != write + 1:
            return real(*args, **kwargs)
        if when == "after":
            real(*args, **kwargs)
        raise Crash

    monkeypatch.setattr(replay.fs, "write_text_atomic", failing)
    with pytest.raises(Crash):
        CappedReplay(spark, log, work, cap=2).run(_offsets(seen))
    monkeypatch.undo()
    assert seen == []
    log = log.union(_records(spark, [(8, "late")]))
    CappedReplay(spark, log, work, cap=2).run(_offsets(seen))
    assert seen == [(b, [(0, 2 * b), (0, 2 * b + 1)][: 9 - 2 * b]) for b in range(5)]


def test_a_gap_of_a_million_offsets_makes_no_batches(spark, work):
    seen = []
    CappedReplay(spark, _records(spark, [(0, "x"), (1_000_000, "y")]), work, cap=2000).run(_offsets(seen))
    assert seen == [(0, [(0, 0)]), (500, [(0, 1_000_000)])]


def test_running_totals_across_merges_and_restarts(spark, work):
    words = ["a b", "a", "b b", "c", "a c", "d", "a"]
    records, handler = _records(spark, list(enumerate(words))), wc.running_totals_handler(spark, os.path.join(work, "out"), merge_every=2)
    for stop in (1, 4, 5):
        with pytest.raises(InjectedFailure):
            CappedReplay(spark, records, os.path.join(work, "ckpt"), cap=1).run(handler, fail_after_batch=stop)
    CappedReplay(spark, records, os.path.join(work, "ckpt"), cap=1).run(handler)
    want = {(n, w, " ".join(words[: n + 1]).split().count(w)) for n, line in enumerate(words) for w in line.split()}
    got = [tuple(r) for r in wc.read_totals(spark, os.path.join(work, "out")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_lagging_job_takes_many_batches_at_once(spark, work):
    """Outputs, offsets and restarts are those of one batch after another."""
    words = ["a b", "a", "b b", "c", "a c", "d", "a"]
    records = _records(spark, [*enumerate(words), (2, "b b")])
    found = []
    for name, together in (("single", 1), ("together", 4)):
        out, totals, calls = os.path.join(work, name), os.path.join(work, f"{name}-totals"), []
        shown = {}
        count = wc.word_count_handler(spark, out, show=shown.__setitem__)
        add = wc.running_totals_handler(spark, totals, merge_every=2)

        def handler(df, batch_id):
            calls.append(batch_id)
            count(df, batch_id)
            add(df, batch_id)

        def replay():
            return CappedReplay(spark, records, os.path.join(work, f"{name}-ckpt"), cap=1, group_id="g", commits_path=os.path.join(out, "commits"))

        with pytest.raises(InjectedFailure):
            replay().run(handler, fail_after_batch=1, together=together)
        assert replay().run(handler, together=together) == [1, 2, 3, 4, 5, 6]
        assert calls == ([0, 1, 1, 5, 6] if together == 4 else [0, 1, 1, 2, 3, 4, 5, 6])
        commits = spark.read.json(os.path.join(out, "commits")).select("metadata", "partition", "committed_offset")
        tables = [wc.read_counts(spark, out), wc.read_ranges(spark, out), wc.read_totals(spark, totals), commits]
        found.append([sorted(map(tuple, t.collect())) for t in tables] + [{b: sorted(map(tuple, rows)) for b, rows in shown.items()}])
    assert found[0] == found[1]
    assert len(found[0][1]) == len(found[0][3]) == len(shown) == 7
