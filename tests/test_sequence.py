"""Bucketed ordered scans equal the plain per-group answers, across bucket borders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flumen.operators.sequence import with_dense_number, with_previous, with_running_max_before


def _rows(seed=3, groups=3, n=200):
    rng = random.Random(seed)
    out = []
    for g in range(groups):
        offs = sorted(rng.sample(range(0, 5_000), n))
        for o in offs:
            out.append((f"t{g % 2}", g, o, rng.randint(0, 1000)))
    return out


def test_previous_row_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got = with_previous(df, ["topic", "partition"], "offset", ["v"], bucket_size=97)
    got = {(r.topic, r.partition, r.offset): (r.prev_offset, r.prev_v) for r in got.collect()}
    want = {}
    by_group = {}
    for t, p, o, v in rows:
        by_group.setdefault((t, p), []).append((o, v))
    for (t, p), items in by_group.items():
        items.sort()
        prev = (None, None)
        for o, v in items:
            want[(t, p, o)] = prev
            prev = (o, v)
    assert got == want


def test_running_max_before_across_buckets(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got = with_running_max_before(df, ["topic", "partition"], "offset", "v", "high", bucket_size=101)
    got = {(r.topic, r.partition, r.offset): r.high for r in got.collect()}
    want = {}
    by_group = {}
    for t, p, o, v in rows:
        by_group.setdefault((t, p), []).append((o, v))
    for (t, p), items in by_group.items():
        items.sort()
        high = None
        for o, v in items:
            want[(t, p, o)] = high
            high = v if high is None else max(high, v)
    assert got == want


def test_numbers_are_dense_in_large_inputs(spark, work):
    """Several files and millions of rows, so that Spark deals the rows out anew for each use."""
    rows = spark.range(0, 2_000_000, 1, 7).select(F.pmod(F.xxhash64("id"), F.lit(3)).cast("int").alias("g"), "id")
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    numbered = with_dense_number(rows, ["g"], F.floor(F.col("id") / 10_000), [F.col("id")], "n")
    got = numbered.groupBy("g").agg(F.min("n"), F.max("n") + 1, F.count_distinct("n"), F.count("*"), F.corr("n", "id")).collect()
    assert len(got) == 3
    for _, least, end, distinct, count, order in got:
        assert least == 0 and end == distinct == count and order > 0.999
