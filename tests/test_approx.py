"""Sketches and samples stay within their stated error bounds on stored data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flumen.operators.words import approx_top_words as approx_op
from flumen.plans import profiles, records, words
from flumen.sources.topics import distinct_records, read_records


def test_approx_top_words_bounds(spark, sf01):
    tokens = words._topic_words(spark, sf01, ("word-feed",))
    exact = {r.word: r.n for r in tokens.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in approx_op(tokens.repartition(4), 20).collect()}
    assert len(got) == 20
    for w, n in got.items():
        assert abs(n - exact.get(w, 0)) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > twentieth + 0.001 * total:
            assert w in got


def test_value_size_quantiles(spark, sf01):
    recs = distinct_records(read_records(spark, sf01)).where(F.col("value").isNotNull())
    sizes = {}
    for r in recs.select("topic", F.length("value").alias("s")).collect():
        sizes.setdefault(r.topic, []).append(r.s)
    for r in profiles.approx_value_size_quantiles(spark, sf01).collect():
        xs = sorted(sizes[r.topic])
        for q, s in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < s) / len(xs)
            at_most = sum(1 for x in xs if x <= s) / len(xs)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_distinct_keys_within_five_percent(spark, sf01):
    exact = {
        (r.topic, r.day): r.n
        for r in read_records(spark, sf01)
        .groupBy("topic", F.date_format("timestamp", "yyyy-MM-dd").alias("day"))
        .agg(F.count_distinct("key").alias("n"))
        .collect()
    }
    for r in profiles.approx_distinct_keys(spark, sf01).collect():
        assert abs(r.distinct_keys - exact[(r.topic, r.day)]) <= 0.05 * exact[(r.topic, r.day)]


def test_sample_is_seeded_and_sized(spark, sf01):
    n = distinct_records(read_records(spark, sf01)).count()
    a = records.sample_records(spark, sf01, 0.01, seed=7)
    b = records.sample_records(spark, sf01, 0.01, seed=7)
    c = records.sample_records(spark, sf01, 0.01, seed=8)
    size = a.count()
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.count() == a.distinct().count()
