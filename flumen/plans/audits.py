"""Jobs that follow stored records over time and find what was late, skipped or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.keys import day_label, hour_label
from flumen.functions.text import decoded, value_lines
from flumen.operators import audits as aud
from flumen.operators.words import count_words, word_rows
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records, read_table
from flumen.sources.files import file_line_rows, visible_files
from flumen.sources.topics import read_records

ARCHIVED_TOPICS = ("app-logs", "audit-trail")


def rising_words(spark: SparkSession, base_dir: str, topics=("word-feed",), k: int = 20) -> DataFrame:
    """For each UTC day the words whose use grew most since the day before."""
    records = distinct_topic_records(spark, base_dir, topics, columns=["timestamp", "value"])
    dated = records.select(day_label("timestamp").cast("date").alias("day"), decoded("value").alias("value"))
    return aud.rising_words(count_words(word_rows(dated, "value", "day"), "day"), k)


def device_sessions(spark: SparkSession, base_dir: str, topics=("meter-readings",)) -> DataFrame:
    """Periods in which each metering device was active, with at most an hour between its readings."""
    return aud.device_sessions(distinct_topic_records(spark, base_dir, topics, columns=["key", "timestamp"]))


def order_payment_waits(spark: SparkSession, base_dir: str, topics=("order-events",)) -> DataFrame:
    """How long each created order waited for its first payment."""
    return aud.payment_waits(read_records(spark, base_dir, topics))


def hour_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each topic's hours of record time had received 99 percent, and all, of their records."""
    return aud.hour_completeness(read_records(spark, base_dir), read_table(spark, base_dir, "record_appends"))


def commit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets that consumer groups committed past without having read them."""
    commits, reads = (read_table(spark, base_dir, name) for name in ("consumer_commits", "batch_reads"))
    return aud.skipped_offsets(commits, reads, read_records(spark, base_dir))


def archive_replay_check(spark: SparkSession, base_dir: str, topics=ARCHIVED_TOPICS) -> DataFrame:
    """Lines that the hourly archive lost or repeated, against the records they came from."""
    records = distinct_topic_records(spark, base_dir, topics, columns=["timestamp", "value"]).where("value is not null")
    expected = records.select(hour_label("timestamp").alias("hour"), F.explode(value_lines(decoded("value"))).alias("line"))
    files = visible_files(read_table(spark, base_dir, "archived_files"))
    files = files.withColumn("hour", F.regexp_extract("path", r"hour=([^/]*)/[^/]*$", 1))
    return aud.compare_lines(expected, file_line_rows(files, "hour"))


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
_P = '"partition"'
_O = '"offset"'
_T = '"timestamp"'

RISING_WORDS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'word-feed' AND "value" IS NOT NULL),
d AS (SELECT CAST({q.day_label(_T)} AS DATE) AS day, {q.utf8_repair('"value"')} AS v FROM recs),
c AS (SELECT day, word, count(*) AS n FROM (SELECT day, unnest({q.tokens('v')}) AS word FROM d) GROUP BY ALL),
g AS (SELECT a.day, a.word, a.n, coalesce(b.n, 0) AS previous_n
      FROM c a LEFT JOIN c b ON b.word = a.word AND b.day = a.day - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n - previous_n DESC, word) AS rank FROM g WHERE n > previous_n)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n, previous_n FROM r WHERE rank <= 20
"""

DEVICE_SESSIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'meter-readings' AND octet_length("key") > 0),
d AS (SELECT {q.utf8_repair('"key"')} AS device, {_T} AS t FROM recs),
l AS (SELECT *, t - lag(t) OVER (PARTITION BY device ORDER BY t) AS silence FROM d),
s AS (SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > INTERVAL 1 HOUR)
                OVER (PARTITION BY device ORDER BY t) AS session FROM l)
SELECT device, min(t) AS session_start, max(t) AS session_end, count(*) AS readings FROM s GROUP BY device, session
"""

ORDER_PAYMENT_WAITS_SQL = f"""
WITH d AS (SELECT string_split({q.utf8_repair('"value"')}, ',') AS parts, {_T} AS t
           FROM topic_records WHERE topic = 'order-events' AND "value" IS NOT NULL),
e AS (SELECT parts[1] AS order_id, parts[-1] AS status, t FROM d WHERE len(parts) > 1 AND parts[1] != ''),
c AS (SELECT order_id, min(t) AS created_at FROM e WHERE status = 'created' GROUP BY order_id),
p AS (SELECT order_id, created_at, (SELECT min(t) FROM e WHERE e.order_id = c.order_id AND status = 'paid' AND t >= created_at) AS paid_at FROM c)
SELECT *, (epoch_us(paid_at) - epoch_us(created_at)) // 1000 AS wait_ms FROM p
"""

HOUR_COMPLETENESS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, {_P}, {_O}, {_T} FROM topic_records),
a AS (SELECT DISTINCT topic, {_P}, {_O}, appended_at FROM record_appends),
j AS (SELECT topic, {q.truncate(_T, 3_600_000_000)} AS hour_start, appended_at FROM r JOIN a USING (topic, {_P}, {_O})),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, hour_start ORDER BY appended_at) AS place,
             count(*) OVER (PARTITION BY topic, hour_start) AS total FROM j)
SELECT topic, hour_start, count(*) AS records, count(*) FILTER (WHERE appended_at >= hour_start + INTERVAL 1 HOUR) AS late,
       min(appended_at) FILTER (WHERE 100 * place >= 99 * total) AS ready_at, max(appended_at) AS complete_at
FROM n GROUP BY topic, hour_start
"""

# Every single offset between the first one read and the last one committed is looked at.
COMMIT_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT group_id, topic, {_P}, from_offset, until_offset FROM batch_reads WHERE until_offset > from_offset),
lo AS (SELECT group_id, topic, {_P}, min(from_offset) AS lo FROM b GROUP BY ALL),
hi AS (SELECT group_id, topic, {_P}, max(committed_offset) AS hi FROM consumer_commits GROUP BY ALL),
o AS (SELECT group_id, topic, {_P}, unnest(range(lo, hi)) AS o FROM lo JOIN hi USING (group_id, topic, {_P})),
s AS (SELECT * FROM o ANTI JOIN b ON o.group_id = b.group_id AND o.topic = b.topic AND o.{_P} = b.{_P}
                                   AND o.o >= b.from_offset AND o.o < b.until_offset),
runs AS (SELECT *, o - row_number() OVER (PARTITION BY group_id, topic, {_P} ORDER BY o) AS run FROM s),
g AS (SELECT group_id, topic, {_P}, min(o) AS skipped_from, max(o) + 1 AS skipped_until FROM runs GROUP BY group_id, topic, {_P}, run)
SELECT group_id, topic, {_P}, skipped_from, skipped_until,
       (SELECT count(DISTINCT t.{_O}) FROM topic_records t WHERE t.topic = g.topic AND t.{_P} = g.{_P}
          AND t.{_O} >= skipped_from AND t.{_O} < skipped_until) AS records,
       (SELECT min(commit_time) FROM consumer_commits c WHERE c.group_id = g.group_id AND c.topic = g.topic
          AND c.{_P} = g.{_P} AND committed_offset >= skipped_until) AS skipped_at
FROM g
"""

ARCHIVE_REPLAY_CHECK_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic IN ('app-logs', 'audit-trail') AND "value" IS NOT NULL),
v AS (SELECT {q.hour_label(_T)} AS hour, {q.utf8_repair('"value"')} AS v FROM recs),
f AS (SELECT regexp_extract(path, 'hour=([^/]*)/[^/]*$', 1) AS hour, {q.utf8_repair('content')} AS v
      FROM archived_files WHERE NOT starts_with(string_split(path, '/')[-1], '.')),
b AS (SELECT hour, unnest({q.value_lines('v')}) AS line, 1 AS e, 0 AS a FROM v
      UNION ALL SELECT hour, unnest({q.file_lines('v')}), 0, 1 FROM f),
c AS (SELECT hour, line, CAST(sum(e) AS BIGINT) AS e, CAST(sum(a) AS BIGINT) AS a FROM b GROUP BY hour, line)
SELECT hour, CAST(sum(e) AS BIGINT) AS expected, CAST(sum(a) AS BIGINT) AS archived,
       CAST(sum(greatest(e - a, 0)) AS BIGINT) AS missing, CAST(sum(greatest(a - e, 0)) AS BIGINT) AS extra
FROM c GROUP BY hour
"""
