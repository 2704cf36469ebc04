"""Smoke-job generators: exact sizes and seeded values that ignore slicing."""

from __future__ import annotations

from flumen.operators import generate as gen
from flumen.plans import generate


def test_fan_out_and_range(spark, sf001):
    n_files = spark.read.parquet(f"{sf001}/landed_files.parquet").count()
    assert generate.fan_out_count(spark, sf001).first().n == 100 * n_files
    ids = [r.id for r in generate.range_source(spark, sf001, slices=7).collect()]
    assert sorted(ids) == list(range(1, n_files + 1))
    assert gen.range_source(spark, 5, 5, 3).count() == 0
    assert gen.fan_out(spark.range(3), 0).count() == 0
    assert spark.range(1, 101, 1, 100).transform(gen.fan_out).count() == 10_000


def test_random_longs_ignore_slicing(spark, sf001):
    a = {(r.path, r.item): r.value for r in generate.random_longs(spark, sf001, seed=1).collect()}
    base = generate.fan_out(spark, sf001).repartition(13)
    b = {(r.path, r.item): r.value for r in gen.random_longs(base, 1, "path", "item").collect()}
    c = {(r.path, r.item): r.value for r in generate.random_longs(spark, sf001, seed=2).collect()}
    assert a == b
    assert a != c
    assert min(a.values()) < -(2**60) and max(a.values()) > 2**60
    first = generate.fan_out_sample(spark, sf001, seed=1).first().value
    assert first in a.values()
