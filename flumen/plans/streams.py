"""Streaming jobs: per-batch word counts, archives, line sinks and topic publishing.

Jobs that follow a topic run their per-batch handler through ``CappedReplay``
over the stored backlog, with a checkpoint, so a restart resumes where the job
stopped and no batch is written twice. On a live cluster the same handlers run
under ``writeStream.foreachBatch`` on ``flumen.sources.topics.kafka_stream``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.text import decoded, file_lines
from flumen.operators.batches import offset_ranges
from flumen.plans import sqltext as q
from flumen.plans.batches import batch_word_counts_sql
from flumen.plans.common import job_settings, scratch_dir
from flumen.sinks import text as txt
from flumen.sinks.tables import read_batches, write_batch
from flumen.sinks.topic import append_to_log, spread_partition
from flumen.sources.files import file_line_rows, read_files, visible_files
from flumen.sources.tables import FILE_SCHEMA
from flumen.sources.topics import distinct_records, read_records
from flumen.streaming import wordcount as wc
from flumen.streaming.checkpoint import bind_output
from flumen.streaming.replay import CATCH_UP, CappedReplay, InjectedFailure

WORD_COUNT_JOB = "wc-topic"
ARCHIVE_JOB = "archive-logs"
DEFAULT_CAP = 2_000  # 1,000 records per second per partition x 2-second batches
ARCHIVE_DAY = "2026-03-03"


def _work(spark: SparkSession, job: str, work: str | None) -> tuple[str, str]:
    work = work or scratch_dir(spark, job)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    bind_output(spark, output, checkpoint)
    return output, checkpoint


def topic_word_count(spark: SparkSession, base_dir: str, job: str = WORD_COUNT_JOB, work: str | None = None) -> DataFrame:
    """Word counts of every capped batch of the job's topics, with offset ranges and previews.

    Returns ``batch_id, word, n`` as written by the batches.
    """
    s = job_settings(spark, base_dir, job)
    output, checkpoint = _work(spark, job, work)
    replay = CappedReplay(
        spark,
        read_records(spark, base_dir, s.topics),
        checkpoint,
        cap=s.cap or DEFAULT_CAP,
        group_id=s.group_id,
        commits_path=os.path.join(output, "group_commits"),
    )
    replay.run(wc.word_count_handler(spark, output), together=CATCH_UP)
    return wc.read_counts(spark, output)


def checkpoint_resume(spark: SparkSession, base_dir: str, topics=("app-logs",), cap: int = DEFAULT_CAP, work: str | None = None) -> DataFrame:
    """Stop the word count right after batch 1 is written, restart it from its checkpoint.

    The restarted run replays the uncommitted batch 1 into its own partition and
    goes on; the output equals a run without failure.
    """
    output, checkpoint = _work(spark, "checkpoint-resume", work)
    records = read_records(spark, base_dir, topics)
    handler = wc.word_count_handler(spark, output)
    try:
        CappedReplay(spark, records, checkpoint, cap=cap).run(handler, fail_after_batch=1, together=CATCH_UP)
    except InjectedFailure:
        pass
    bind_output(spark, output, checkpoint)
    CappedReplay(spark, records, checkpoint, cap=cap).run(handler, together=CATCH_UP)
    return wc.read_counts(spark, output)


def multi_output(spark: SparkSession, base_dir: str, topics=("word-feed",), cap: int = DEFAULT_CAP, work: str | None = None) -> DataFrame:
    """Word counts and offset ranges from one read of each batch, summarized per batch."""
    output, checkpoint = _work(spark, "multi-output", work)
    replay = CappedReplay(spark, read_records(spark, base_dir, topics), checkpoint, cap=cap)
    replay.run(wc.word_count_handler(spark, output), together=CATCH_UP)
    ranges = wc.read_ranges(spark, output).groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("partitions")
    )
    tokens = wc.read_counts(spark, output).groupBy("batch_id").agg(F.sum("n").cast("long").alias("tokens"))
    return ranges.join(tokens, on="batch_id", how="left").select(
        "batch_id", "records", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), "partitions"
    )


def drain_until_caught_up(spark: SparkSession, base_dir: str, job: str = WORD_COUNT_JOB, work: str | None = None) -> DataFrame:
    """Run the capped reader again and again, each run resuming from the checkpoint, until a run reads nothing.

    Each run records what it read per topic partition; the result adds the runs up.
    """
    s = job_settings(spark, base_dir, job)
    output, checkpoint = _work(spark, "drain", work)
    records = read_records(spark, base_dir, s.topics)
    ranges_path = os.path.join(output, "ranges")

    def handle(batch: DataFrame, batch_id: int) -> None:
        read = offset_ranges(distinct_records(batch, columns=[]).withColumn("batch_id", F.lit(batch_id).cast("long")))
        write_batch(read.drop("batch_id"), ranges_path, batch_id)

    while CappedReplay(spark, records, checkpoint, cap=s.cap or DEFAULT_CAP).run_once(handle) is not None:
        pass
    ranges = read_batches(spark, ranges_path)
    if ranges is None:
        ranges = spark.createDataFrame([], "topic string, partition int, until_offset long, n long")
    return ranges.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("records"), (F.max("until_offset") - 1).alias("last_offset")
    )


def running_word_totals(spark: SparkSession, base_dir: str, topics=("word-feed",), cap: int = DEFAULT_CAP, work: str | None = None) -> DataFrame:
    """Running count of each word across capped batches, kept as state between batches."""
    output, checkpoint = _work(spark, "running-totals", work)
    CappedReplay(spark, read_records(spark, base_dir, topics), checkpoint, cap=cap).run(
        wc.running_totals_handler(spark, output), together=CATCH_UP
    )
    return wc.read_totals(spark, output)


def event_time_word_counts(spark: SparkSession, base_dir: str, topics=("word-feed",), work: str | None = None) -> DataFrame:
    """Word counts per UTC hour of record time, late records included, kept up to date by every run."""
    output, checkpoint = _work(spark, "event-time-words", work)
    CappedReplay(spark, read_records(spark, base_dir, topics), checkpoint).run(wc.window_count_handler(output))
    return wc.read_window_counts(spark, output)


def archive_handler(root: str):
    """Per batch: message values as text lines in day and hour folders. Runs on a replay or on a live stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = [c for c in batch.columns if c == "batch_id"]
        records = distinct_records(batch, columns=["timestamp", "value", *tag])
        txt.write_archive(txt.archive_rows(records.select("timestamp", decoded("value").alias("value"), *tag)), root, batch_id)

    return handle


def write_topic_archive(spark: SparkSession, base_dir: str, job: str, root: str, checkpoint: str) -> None:
    """Archive the job's topics under ``root`` in capped, checkpointed batches."""
    s = job_settings(spark, base_dir, job)
    replay = CappedReplay(spark, read_records(spark, base_dir, s.topics), checkpoint, cap=s.cap)
    replay.run(archive_handler(root), together=CATCH_UP)


def topic_to_archive(spark: SparkSession, base_dir: str, job: str = ARCHIVE_JOB, work: str | None = None) -> DataFrame:
    """Land message values as text lines in day and hour folders and read the archive back."""
    output, checkpoint = _work(spark, job, work)
    write_topic_archive(spark, base_dir, job, output, checkpoint)
    return txt.read_archive(spark, output)


def directory_word_count(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Word counts of landed files per 2-second window of arrival, from a stream that follows the table of files."""
    output, checkpoint = _work(spark, "directory-words", work)
    # A pattern, as a stream takes folders only and the table can be a single file.
    table = f"{base_dir.rstrip('/')}/landed_files.parque[t]"
    files = spark.readStream.schema(FILE_SCHEMA).option("maxFileAge", "36500d").parquet(table)
    lines = file_line_rows(visible_files(files), "modificationTime").withColumnRenamed("line", "value")
    wc.directory_word_count(spark, lines, output, checkpoint)
    return wc.read_directory_counts(spark, output)


def archive_day_read(spark: SparkSession, base_dir: str, day: str = ARCHIVE_DAY, job: str = ARCHIVE_JOB, work: str | None = None) -> DataFrame:
    """Lines of one day of the archive; only that day's folders are read."""
    output, checkpoint = _work(spark, job, work)
    write_topic_archive(spark, base_dir, job, output, checkpoint)
    return txt.read_archive(spark, output, day=day).select("hour", "line")


def archive_compaction(spark: SparkSession, base_dir: str, job: str = ARCHIVE_JOB, work: str | None = None) -> DataFrame:
    """Rewrite each hour of the archive into one file; report files and lines per hour."""
    output, checkpoint = _work(spark, job, work)
    write_topic_archive(spark, base_dir, job, output, checkpoint)
    txt.compact_archive(spark, output)
    return txt.archive_file_stats(spark, output)


def line_sink(spark: SparkSession, base_dir: str, topics=("app-logs",), work: str | None = None) -> DataFrame:
    """Append message values as UTF-8 lines to a text folder and read them back."""
    output, _ = _work(spark, "line-sink", work)
    records = distinct_records(read_records(spark, base_dir, topics), columns=["value"])
    txt.write_lines(records.select(decoded("value").alias("value")), os.path.join(output, "lines"), batch_id=0)
    return txt.read_lines(spark, os.path.join(output, "lines"))


def hourly_archive(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Archive the lines of landed files by their modification hour and read them back."""
    output, _ = _work(spark, "hourly-archive", work)
    lines = file_line_rows(visible_files(read_files(spark, base_dir)), "modificationTime")
    txt.write_archive(txt.archive_rows(lines, clock="modificationTime", column="line"), output, batch_id=0)
    return txt.read_archive(spark, output)


def topic_sink(spark: SparkSession, base_dir: str, topic: str = "word-lines", partitions: int = 4, seed: int = 7, work: str | None = None) -> DataFrame:
    """Publish the lines of landed files as unkeyed messages to a new topic and read it back."""
    output, _ = _work(spark, "topic-sink", work)
    files = visible_files(read_files(spark, base_dir))
    lines = files.select("path", F.posexplode(file_lines(decoded("content"))).alias("pos", "value"))
    messages = lines.withColumn("partition", spread_partition(partitions, seed, "path", "pos"))
    log = append_to_log(spark, messages, os.path.join(output, "log"), topic, order=[F.col("path"), F.col("pos")], batch_id=0)
    return log.select("partition", "offset", decoded("value").alias("value"))


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
_P = '"partition"'
_O = '"offset"'

TOPIC_WORD_COUNT_SQL = batch_word_counts_sql(("word-feed", "app-logs"))

CHECKPOINT_RESUME_SQL = batch_word_counts_sql(("app-logs",))

MULTI_OUTPUT_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'word-feed'),
{q.first_offsets_cte()},
batched AS (SELECT recs.*, (recs.{_O} - firsts.first_offset) // 2000 AS batch_id
            FROM recs JOIN firsts USING (topic, {_P})),
d AS (SELECT batch_id, topic, {_P}, {q.utf8_repair('"value"')} AS v FROM batched),
t AS (SELECT batch_id, CASE WHEN v IS NULL THEN 0 ELSE len({q.tokens('v')}) END AS k, topic, {_P} FROM d)
SELECT batch_id, count(*) AS records, CAST(sum(k) AS BIGINT) AS tokens,
       count(DISTINCT (topic, {_P})) AS partitions
FROM t GROUP BY batch_id
"""

DRAIN_UNTIL_CAUGHT_UP_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records WHERE topic IN ('word-feed', 'app-logs'))
SELECT topic, {_P}, count(*) AS records, max({_O}) AS last_offset FROM recs GROUP BY topic, {_P}
"""

RUNNING_WORD_TOTALS_SQL = f"""
WITH c AS ({batch_word_counts_sql(("word-feed",))})
SELECT batch_id, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM c
"""

EVENT_TIME_WORD_COUNTS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'word-feed'),
d AS (SELECT {q.truncate('"timestamp"', 3_600_000_000)} AS window_start, {q.utf8_repair('"value"')} AS v
      FROM recs WHERE "value" IS NOT NULL),
w AS (SELECT window_start, unnest({q.tokens('v')}) AS word FROM d)
SELECT window_start, word, count(*) AS n FROM w GROUP BY window_start, word
"""


def _archive_lines_sql(topics: tuple[str, ...]) -> str:
    names = ", ".join(f"'{t}'" for t in topics)
    return f"""
recs AS (SELECT DISTINCT * FROM topic_records WHERE topic IN ({names}) AND "value" IS NOT NULL),
d AS (SELECT {q.day_label('"timestamp"')} AS day, {q.hour_label('"timestamp"')} AS hour,
             {q.utf8_repair('"value"')} AS v FROM recs),
lines AS (SELECT day, hour, unnest({q.value_lines('v')}) AS line FROM d)"""


TOPIC_TO_ARCHIVE_SQL = f"""
WITH {_archive_lines_sql(("app-logs", "audit-trail"))}
SELECT day, hour, line FROM lines
"""

ARCHIVE_DAY_READ_SQL = f"""
WITH {_archive_lines_sql(("app-logs", "audit-trail"))}
SELECT hour, line FROM lines WHERE day = '2026-03-03'
"""

ARCHIVE_COMPACTION_SQL = f"""
WITH {_archive_lines_sql(("app-logs", "audit-trail"))}
SELECT day, hour, CAST(1 AS BIGINT) AS files, count(*) AS lines FROM lines GROUP BY day, hour
"""

LINE_SINK_SQL = f"""
WITH {_archive_lines_sql(("app-logs",))}
SELECT line FROM lines
"""

HOURLY_ARCHIVE_SQL = f"""
WITH f AS (SELECT modificationTime, {q.utf8_repair('content')} AS txt FROM landed_files
           WHERE NOT starts_with(string_split(path, '/')[-1], '.')),
l AS (SELECT modificationTime, unnest({q.file_lines('txt')}) AS line FROM f)
SELECT {q.day_label('modificationTime')} AS day, {q.hour_label('modificationTime')} AS hour, line FROM l
"""

DIRECTORY_WORD_COUNT_SQL = f"""
WITH f AS (SELECT {q.truncate('modificationTime', 2_000_000)} AS batch_time,
                  {q.utf8_repair('content')} AS txt
           FROM landed_files WHERE NOT starts_with(string_split(path, '/')[-1], '.')),
l AS (SELECT batch_time, unnest({q.file_lines('txt')}) AS line FROM f),
w AS (SELECT batch_time, unnest({q.tokens('line')}) AS word FROM l)
SELECT batch_time, word, count(*) AS n FROM w GROUP BY batch_time, word
"""
