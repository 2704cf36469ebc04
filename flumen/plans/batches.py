"""Capped micro-batches of the stored backlog, computed in one pass.

The batch a record is read in depends only on its offset and its partition's
first offset, so every capped batch of a replay (ids, ranges, counts) comes
out of a single job with one shuffle, instead of one job per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.keys import MICROS_PER_SECOND
from flumen.functions.text import decoded
from flumen.operators import batches as bat
from flumen.operators.words import count_words, top_per_group, word_rows
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records, job_settings
from flumen.sources.topics import read_records

RECORD_KEY = ["topic", "partition", "offset"]
WORD_COUNT_JOB = "wc-topic"
DEFAULT_CAP = 2_000  # 1,000 records per second per partition x 2-second batches


def _job_cap(spark: SparkSession, base_dir: str, job: str) -> tuple[tuple[str, ...], int]:
    settings = job_settings(spark, base_dir, job)
    return settings.topics, settings.cap or DEFAULT_CAP


def batched_records(spark: SparkSession, base_dir: str, topics, cap: int, columns=None) -> DataFrame:
    """Distinct records of ``topics`` with the capped ``batch_id`` they are read in.

    First offsets come straight from the raw offsets (copies do not change a
    minimum), so the per-partition table costs one narrow scan, not a dedup.
    """
    starts = bat.first_offsets(read_records(spark, base_dir, topics))
    return bat.with_batch_id(distinct_topic_records(spark, base_dir, topics, columns), cap, starts)


def batch_word_counts(spark: SparkSession, base_dir: str, topics, cap: int) -> DataFrame:
    """``batch_id, word, n``: words of each capped batch, counts reset every batch."""
    batched = batched_records(spark, base_dir, topics, cap, columns=["value"])
    words = word_rows(batched.select("batch_id", decoded("value").alias("value")), "value", "batch_id")
    return count_words(words, "batch_id")


def rate_limited_batches(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Batch id of every record under a cap of ``cap`` offsets per partition per batch."""
    batched = batched_records(spark, base_dir, None, cap, columns=[])
    return batched.select(*RECORD_KEY, "batch_id")


def offset_ranges(spark: SparkSession, base_dir: str, job: str = WORD_COUNT_JOB) -> DataFrame:
    """Offset range each topic partition contributed to each capped batch of the word count."""
    topics, cap = _job_cap(spark, base_dir, job)
    return bat.offset_ranges(batched_records(spark, base_dir, topics, cap, columns=[]))


def backlog_drain_batches(spark: SparkSession, base_dir: str, job: str = WORD_COUNT_JOB) -> DataFrame:
    """Capped batches (and seconds) each topic partition of the word count needs to drain."""
    settings = job_settings(spark, base_dir, job)
    records = distinct_topic_records(spark, base_dir, settings.topics, columns=[])
    return bat.drain_plan(records, settings.cap or DEFAULT_CAP, settings.batch_seconds or 2)


def micro_batches(spark: SparkSession, base_dir: str, seconds: int = 2) -> DataFrame:
    """Records per topic in each epoch-aligned ``seconds`` window of record time."""
    records = distinct_topic_records(spark, base_dir, columns=["timestamp"])
    stamped = bat.time_batches(records, seconds * MICROS_PER_SECOND)
    return stamped.groupBy("batch_start", "topic").agg(F.count(F.lit(1)).alias("n"))


def count_by_key(spark: SparkSession, base_dir: str, topics=("meter-readings",), cap: int = DEFAULT_CAP) -> DataFrame:
    """Records per decoded key within each capped batch; null keys form one group."""
    batched = batched_records(spark, base_dir, topics, cap, columns=["key"])
    # Count raw key bytes, then decode only the distinct keys and merge alike ones.
    raw = batched.groupBy("batch_id", "key").agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy("batch_id", decoded("key").alias("key")).agg(F.sum("n").cast("long").alias("n"))


def batch_preview(spark: SparkSession, base_dir: str, job: str = WORD_COUNT_JOB, rows: int = 10) -> DataFrame:
    """At most ``rows`` word-count rows of each capped batch of the word count."""
    topics, cap = _job_cap(spark, base_dir, job)
    counts = batch_word_counts(spark, base_dir, topics, cap)
    shown = top_per_group(counts, ["batch_id"], rows, [F.col("word")])
    return shown.select("batch_id", "word", "n")


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
_P = '"partition"'
_O = '"offset"'


def _batched_sql(topics: tuple[str, ...] | None, cap: int = DEFAULT_CAP) -> str:
    where = "" if topics is None else "WHERE topic IN (" + ", ".join(f"'{t}'" for t in topics) + ")"
    return f"""
recs AS (SELECT DISTINCT * FROM topic_records {where}),
{q.first_offsets_cte()},
batched AS (SELECT recs.*, (recs.{_O} - firsts.first_offset) // {cap} AS batch_id
            FROM recs JOIN firsts USING (topic, {_P}))"""


def batch_word_counts_sql(topics: tuple[str, ...], cap: int = DEFAULT_CAP) -> str:
    """Reference SQL for ``batch_word_counts``."""
    return f"""
WITH {_batched_sql(topics, cap)},
d AS (SELECT batch_id, {q.utf8_repair('"value"')} AS v FROM batched WHERE "value" IS NOT NULL),
w AS (SELECT batch_id, unnest({q.tokens('v')}) AS word FROM d)
SELECT batch_id, word, count(*) AS n FROM w GROUP BY batch_id, word
"""


RATE_LIMITED_BATCHES_SQL = f"""
WITH {_batched_sql(None)}
SELECT topic, {_P}, {_O}, batch_id FROM batched
"""

OFFSET_RANGES_SQL = f"""
WITH {_batched_sql(("word-feed", "app-logs"))}
SELECT batch_id, topic, {_P}, min({_O}) AS from_offset, max({_O}) + 1 AS until_offset, count(*) AS n
FROM batched GROUP BY batch_id, topic, {_P}
"""

BACKLOG_DRAIN_BATCHES_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records WHERE topic IN ('word-feed', 'app-logs')),
b AS (SELECT topic, {_P}, min({_O}) AS first_offset, max({_O}) AS last_offset FROM recs GROUP BY topic, {_P})
SELECT topic, {_P}, first_offset, last_offset,
       (last_offset - first_offset) // 2000 + 1 AS batches, ((last_offset - first_offset) // 2000 + 1) * 2 AS seconds
FROM b
"""

MICRO_BATCHES_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records)
SELECT {q.truncate('"timestamp"', 2_000_000)} AS batch_start, topic, count(*) AS n
FROM recs GROUP BY ALL
"""

COUNT_BY_KEY_SQL = f"""
WITH {_batched_sql(("meter-readings",))}
SELECT batch_id, {q.utf8_repair('"key"')} AS "key", count(*) AS n FROM batched GROUP BY ALL
"""
