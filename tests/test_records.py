"""Record operators on small hand-made batches, including nulls, blanks and late records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flumen.functions.keys import day_label, hour_label, render_record, time_offset_key
from flumen.operators import cells as cel
from flumen.operators import records as rec
from flumen.operators.batches import offset_ranges, with_batch_id
from flumen.sources.tables import RECORD_SCHEMA
from flumen.sources.topics import clean_topic_list, distinct_records

UTC = dt.timezone.utc


def ms(n: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(n / 1000, tz=UTC)


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


# One batch on topic t with null keys; values include null, empty and blank.
BATCH = [
    (None, b"a", "t", 0, 0, ms(1000), 0),
    (None, None, "t", 0, 1, ms(1001), 0),
    (None, b"", "t", 0, 2, ms(1002), 0),
    (None, b" ", "t", 0, 3, ms(999), 0),
    (None, b"b", "t", 1, 0, ms(1000), 0),
    (None, b"c", "t", 1, 5, ms(2000), 0),
]


def test_time_offset_cells_last_write_wins(spark):
    df = records(spark, BATCH)
    puts = cel.time_offset_cells(df)
    assert sorted(r.row_key for r in puts.collect()) == ["1000_0", "1000_0", "2000_5", "999_3"]
    current = {r.row_key: r.value for r in cel.last_put_wins(puts).collect()}
    assert current == {"1000_0": "b", "2000_5": "c", "999_3": " "}
    assert sorted(current) == ["1000_0", "2000_5", "999_3"]


def test_offset_ranges_are_taken_before_filtering(spark):
    df = with_batch_id(records(spark, BATCH), cap=2000)
    got = {(r.partition, r.from_offset, r.until_offset, r.n) for r in offset_ranges(df).collect()}
    assert got == {(0, 0, 4, 4), (1, 0, 6, 2)}


def test_render_and_keys(spark):
    df = records(spark, BATCH[:1])
    row = df.select(render_record(), time_offset_key("timestamp", "offset")).first()
    assert row[0] == "ConsumerRecord(topic = t, partition = 0, offset = 0, timestamp = 1000, key = null, value = a)"
    assert row[1] == "1000_0"


def test_labels_are_utc_whatever_the_session_zone(spark):
    rows = [(ms(1704153599999),), (ms(1704153600000),)]  # 2024-01-01 23:59:59.999 and midnight
    df = spark.createDataFrame(rows, "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in df.select(day_label("ts"), hour_label("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("2024-01-01", "2024-01-01-23"), ("2024-01-02", "2024-01-02-00")]


def test_keyed_cells(spark):
    rows = [
        (b"k", b"x", "t", 0, 0, ms(1), 0),
        (b"k", b"y", "t", 0, 1, ms(2), 0),
        (b"", b"z", "t", 0, 2, ms(3), 0),
        (None, b"w", "t", 0, 3, ms(4), 0),
        (b"j", None, "t", 0, 4, ms(5), 0),
    ]
    puts = cel.keyed_cells(records(spark, rows), prefix="p")
    current = {r.row_key: r.value for r in cel.last_put_wins(puts).collect()}
    assert current == {"p-k": "k--|--y", "p-": "--|--z", "pkafka empty message": "0"}


def test_copies_and_retries(spark):
    rows = [
        (b"k", b"v", "t", 0, 10, ms(1), 0),
        (b"k", b"v", "t", 0, 10, ms(1), 0),  # redelivered copy
        (b"k", b"v", "t", 0, 11, ms(1), 0),  # producer retry of offset 10
        (None, None, "t", 0, 13, ms(2), 0),
        (None, None, "t", 0, 14, ms(2), 0),  # retry with null key and value
        (b"k", b"w", "t", 0, 15, ms(2), 0),
    ]
    df = records(spark, rows)
    assert {(r.offset, r.copies) for r in rec.copy_counts(df).collect()} == {(10, 2)}
    retries = {(r.offset, r.previous_offset) for r in rec.retry_copies(distinct_records(df)).collect()}
    assert retries == {(11, 10), (14, 13)}
    gaps = [(r.gap_from, r.gap_until, r.missing) for r in rec.offset_gaps(df).collect()]
    assert gaps == [(12, 13, 1)]


def test_late_records(spark):
    hour = 3_600_000
    rows = [
        (None, b"a", "t", 0, 0, ms(10 * hour), 0),
        (None, b"b", "t", 0, 1, ms(12 * hour), 0),
        (None, b"c", "t", 0, 2, ms(11 * hour - 1), 0),  # 1 h + 1 ms behind the mark
        (None, b"d", "t", 0, 3, ms(11 * hour), 0),  # exactly one hour: not late
    ]
    got = [(r.offset, r.lateness_ms) for r in rec.late_records(records(spark, rows)).collect()]
    assert got == [(2, hour + 1)]


def test_validation_profile(spark):
    rows = [
        (None, None, "t", 0, 0, ms(1), 0),
        (b"k", b"", "t", 0, 1, ms(1), 0),
        (b"k", b" \t", "t", 0, 2, ms(1), 0),
        (b"k", b"a\xff", "t", 0, 3, ms(1), 0),  # made-up malformed bytes
        (b"k", b"x\r\ny", "t", 0, 4, ms(1), 0),
        (b"k", b"plain", "t", 0, 5, ms(1), 0),
    ]
    r = rec.validation_profile(records(spark, rows)).first()
    assert (r.records, r.null_keys, r.null_values, r.empty_values) == (6, 1, 1, 1)
    assert (r.blank_values, r.invalid_values, r.multi_line_values) == (1, 1, 1)


def test_json_fields_keep_json_types(spark):
    texts = [
        '{"device":"d1","seq":7,"kwh":1.5,"volt":230,"status":"ok"}',
        '{"device":1,"seq":1.0,"kwh":"2","volt":true,"status":null}',
        "[1,2]",
        '{"device":"x"',
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    ok, fields = rec.json_object_fields(
        F.col("v"), {"device": "string", "seq": "integer", "kwh": "number", "volt": "number", "status": "string"}
    )
    got = [tuple(r) for r in df.select(ok, *fields).collect()]
    assert got[0] == (True, "d1", 7, 1.5, 230.0, "ok")
    assert got[1] == (True, None, None, None, None, None)
    assert [g[0] for g in got[2:]] == [False, False, False]


def test_topic_lists(spark):
    df = spark.createDataFrame([("word-feed, app-logs,word-feed",), (" ,",), (None,), ("A,a",)], "t string")
    got = [r[0] for r in df.select(clean_topic_list("t")).collect()]
    assert got == [["word-feed", "app-logs"], [], [], ["A", "a"]]


def test_key_partition_spread(spark):
    from flumen.operators.profile import key_partition_spread

    rows = [
        (b"k1", b"a", "t", 0, 0, ms(1), 0),
        (b"k1", b"b", "t", 2, 0, ms(1), 0),  # the same key in a second partition
        (b"k2", b"c", "t", 1, 0, ms(1), 0),
        (b"k2", b"d", "t", 1, 1, ms(1), 0),
        (None, b"e", "t", 3, 0, ms(1), 0),
        (None, b"f", "t", 4, 0, ms(1), 0),
    ]
    got = [tuple(r) for r in key_partition_spread(records(spark, rows)).collect()]
    assert got == [("t", "k1", 2, 2, [0, 2])]


def test_only_a_single_json_object_is_one(spark):
    texts = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1} x': False, '{"a": 1}, {"a": 2}': False, "[1]": False, "1": False, "": False, '{"a": 1': False, '{"a": 1, "a": 2}': True}
    ok, fields = rec.json_object_fields(F.col("t"), {"a": "integer"})
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        got = {r["t"]: (r["ok"], r["a"]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", ok.alias("ok"), *fields).collect()}
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert {t: v[0] for t, v in got.items()} == texts
    assert got['{"a": 1, "a": 2}'][1] == 2
