"""Word counts over whole topics and over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.text import decoded, file_lines
from flumen.operators.sequence import with_dense_number
from flumen.operators.words import approx_top_words as approx_top_op
from flumen.operators.words import count_words, top_words as top_words_op, word_rows
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records
from flumen.sources.files import file_line_rows, read_files, visible_files

WORD_TOPICS = ("word-feed", "app-logs")
FEED = ("word-feed",)
JOB_START = "2026-03-01T00:00:00Z"  # UTC


def _topic_words(spark: SparkSession, base_dir: str, topics, *keep: str) -> DataFrame:
    records = distinct_topic_records(spark, base_dir, topics, columns=[*keep, "value"])
    return word_rows(records.select(*keep, decoded("value").alias("value")), "value", *keep)


def word_counts_per_topic(spark: SparkSession, base_dir: str, topics=WORD_TOPICS) -> DataFrame:
    """Occurrences of every word in each topic's whole history."""
    return count_words(_topic_words(spark, base_dir, topics, "topic"), "topic")


def top_words(spark: SparkSession, base_dir: str, topics=FEED, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the topics, ties by word bytes."""
    return top_words_op(count_words(_topic_words(spark, base_dir, topics)), k)


def approx_top_words(spark: SparkSession, base_dir: str, topics=FEED, k: int = 20) -> DataFrame:
    """Estimated ``k`` most frequent words with a bounded number of counters per task."""
    return approx_top_op(_topic_words(spark, base_dir, topics), k)


def text_dir_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines of the files landed in the watched directory (uploads in flight skipped)."""
    files = visible_files(read_files(spark, base_dir))
    return file_line_rows(files).select(F.col("line").alias("value"))


def word_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word in each landed file."""
    files = visible_files(read_files(spark, base_dir))
    lines = file_line_rows(files, "path")
    return count_words(word_rows(lines, "line", "path"), "path")


def new_files_only(spark: SparkSession, base_dir: str, start: str = JOB_START) -> DataFrame:
    """Files a directory job started at ``start`` (UTC) must read: modified at or after it."""
    files = visible_files(read_files(spark, base_dir))
    return files.where(F.col("modificationTime") >= F.lit(start).cast("timestamp")).select(
        "path", "modificationTime", "length"
    )


def file_arrival_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files numbered by arrival (modification time, then path bytes), one file per batch."""
    files = visible_files(read_files(spark, base_dir)).select(
        "path",
        "modificationTime",
        F.size(file_lines(decoded("content"))).cast("long").alias("lines"),
    )
    numbered = with_dense_number(files, [], F.date_trunc("hour", "modificationTime"), [F.col("modificationTime"), F.col("path")], "batch_id")
    return numbered.select("path", "batch_id", "lines")


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
def _topic_words_sql(topics: tuple[str, ...], *keep: str) -> str:
    names = ", ".join(f"'{t}'" for t in topics)
    cols = "".join(f"{c}, " for c in keep)
    return f"""
recs AS (SELECT DISTINCT * FROM topic_records WHERE topic IN ({names})),
d AS (SELECT {cols}{q.utf8_repair('"value"')} AS v FROM recs WHERE "value" IS NOT NULL),
w AS (SELECT {cols}unnest({q.tokens('v')}) AS word FROM d)"""


_VISIBLE = "NOT starts_with(string_split(path, '/')[-1], '.')"

WORD_COUNTS_PER_TOPIC_SQL = f"""
WITH {_topic_words_sql(WORD_TOPICS, "topic")}
SELECT topic, word, count(*) AS n FROM w GROUP BY topic, word
"""

TOP_WORDS_SQL = f"""
WITH {_topic_words_sql(FEED)},
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

TEXT_DIR_SOURCE_SQL = f"""
WITH f AS (SELECT {q.utf8_repair('content')} AS txt FROM landed_files WHERE {_VISIBLE})
SELECT unnest({q.file_lines('txt')}) AS "value" FROM f
"""

WORD_COUNTS_PER_FILE_SQL = f"""
WITH f AS (SELECT path, {q.utf8_repair('content')} AS txt FROM landed_files WHERE {_VISIBLE}),
l AS (SELECT path, unnest({q.file_lines('txt')}) AS line FROM f),
w AS (SELECT path, unnest({q.tokens('line')}) AS word FROM l)
SELECT path, word, count(*) AS n FROM w GROUP BY path, word
"""

NEW_FILES_ONLY_SQL = f"""
SELECT path, modificationTime, length FROM landed_files
WHERE {_VISIBLE} AND modificationTime >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

FILE_ARRIVAL_BATCHES_SQL = f"""
WITH f AS (SELECT path, modificationTime, {q.utf8_repair('content')} AS txt FROM landed_files WHERE {_VISIBLE})
SELECT path, row_number() OVER (ORDER BY modificationTime, path) - 1 AS batch_id,
       CAST(len({q.file_lines('txt')}) AS BIGINT) AS lines
FROM f
"""
