"""Topic traffic profiles and consumer-group health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.operators import consumers as con
from flumen.operators import profile as prof
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records, read_table
from flumen.sources.topics import distinct_records, read_records

RESUME_GROUP = "wc-readers"
RESUME_TOPICS = ("word-feed", "app-logs")


def hot_keys(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five keys with most records per topic and their share."""
    return prof.hot_keys(distinct_topic_records(spark, base_dir, columns=["key"]), k)


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    return prof.partition_skew(distinct_topic_records(spark, base_dir, columns=[]))


def topic_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, payload bytes, null values and distinct keys per topic per UTC hour."""
    return prof.hourly_volume(distinct_topic_records(spark, base_dir, columns=["timestamp", "key", "value"]))


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and UTC day (sketches ignore copies)."""
    return prof.approx_distinct_keys(read_records(spark, base_dir))


def approx_value_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value size per topic."""
    return prof.approx_value_size_quantiles(distinct_topic_records(spark, base_dir, columns=["value"]))


def key_partition_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys found in more than one partition of their topic, with the partitions they use."""
    return prof.key_partition_spread(distinct_topic_records(spark, base_dir, columns=["key"]))


def lag_at_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every commit with the log end last reported at or before it, and the lag at that time."""
    return con.lag_at_commit(_commits(spark, base_dir), _marks(spark, base_dir))


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "consumer_commits").distinct()


def _marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "partition_marks").distinct()


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each group's latest commit trails the partition's log end."""
    return con.consumer_lag(_commits(spark, base_dir), _marks(spark, base_dir))


def retention_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose committed position fell behind the retained log start."""
    return con.retention_loss(_commits(spark, base_dir), _marks(spark, base_dir))


def commit_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards in a partition."""
    return con.commit_regressions(_commits(spark, base_dir))


def idle_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known topic partitions without stored records, with their latest log end."""
    records = read_records(spark, base_dir).select("topic", "partition")
    return con.idle_partitions(_marks(spark, base_dir), records)


def resume_from_commits(
    spark: SparkSession, base_dir: str, group_id: str = RESUME_GROUP, topics=RESUME_TOPICS
) -> DataFrame:
    """Records a restarted group must still read, from its committed offsets onward."""
    positions = con.resume_positions(_commits(spark, base_dir), group_id).where(
        F.col("topic").isin(list(topics))
    )
    records = distinct_records(read_records(spark, base_dir, topics), columns=[])
    return con.records_to_resume(records, positions).select("topic", "partition", "offset")


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
_P = '"partition"'
_O = '"offset"'

HOT_KEYS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records),
k AS (SELECT topic, {q.utf8_repair('"key"')} AS "key" FROM recs),
totals AS (SELECT topic, count(*) AS total FROM k GROUP BY topic),
c AS (SELECT topic, "key", count(*) AS n FROM k WHERE "key" IS NOT NULL GROUP BY topic, "key"),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, "key") AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, "key", n, n / total AS share
FROM r JOIN totals USING (topic) WHERE rank <= 5
"""

PARTITION_SKEW_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records),
c AS (SELECT topic, {_P}, count(*) AS n FROM recs GROUP BY topic, {_P})
SELECT topic, {_P}, n, n / sum(n) OVER (PARTITION BY topic) AS share,
       n / (sum(n) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS ratio
FROM c
"""

TOPIC_HOURLY_VOLUME_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records)
SELECT topic, {q.truncate('"timestamp"', 3_600_000_000)} AS hour_start, count(*) AS records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(DISTINCT "key") AS distinct_keys
FROM recs GROUP BY ALL
"""

_LATEST_COMMITS = f"""
commits AS (SELECT DISTINCT * FROM consumer_commits),
lc AS (SELECT group_id, topic, {_P}, committed_offset FROM (
         SELECT *, row_number() OVER (PARTITION BY group_id, topic, {_P}
                                      ORDER BY commit_time DESC, committed_offset DESC) AS rn
         FROM commits) WHERE rn = 1)"""

_LATEST_MARKS = f"""
marks AS (SELECT DISTINCT * FROM partition_marks),
lm AS (SELECT topic, {_P}, log_end_offset FROM (
         SELECT *, row_number() OVER (PARTITION BY topic, {_P}
                                      ORDER BY observed_at DESC, log_end_offset DESC) AS rn
         FROM marks) WHERE rn = 1)"""

CONSUMER_LAG_SQL = f"""
WITH {_LATEST_COMMITS}, {_LATEST_MARKS}
SELECT group_id, topic, {_P}, committed_offset, log_end_offset,
       greatest(0, log_end_offset - committed_offset) AS lag
FROM lc JOIN lm USING (topic, {_P})
"""

RETENTION_LOSS_SQL = f"""
WITH {_LATEST_COMMITS},
rs AS (SELECT topic, {_P}, max(log_start_offset) AS log_start_offset FROM partition_marks
       WHERE log_start_offset IS NOT NULL GROUP BY topic, {_P})
SELECT group_id, topic, {_P}, committed_offset, log_start_offset, log_start_offset - committed_offset AS lost
FROM lc JOIN rs USING (topic, {_P}) WHERE committed_offset < log_start_offset
"""

COMMIT_REGRESSIONS_SQL = f"""
WITH commits AS (SELECT DISTINCT * FROM consumer_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, {_P}
                                            ORDER BY commit_time, committed_offset) AS prev
      FROM commits)
SELECT group_id, topic, {_P}, commit_time, prev AS from_offset, committed_offset AS to_offset
FROM l WHERE prev > committed_offset
"""

IDLE_PARTITIONS_SQL = f"""
WITH {_LATEST_MARKS}
SELECT topic, {_P}, log_end_offset FROM lm
WHERE (topic, {_P}) NOT IN (SELECT DISTINCT topic, {_P} FROM topic_records)
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH {_LATEST_COMMITS},
recs AS (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records WHERE topic IN ('word-feed', 'app-logs')),
starts AS (SELECT topic, {_P}, committed_offset AS start_offset FROM lc WHERE group_id = 'wc-readers')
SELECT r.topic, r.{_P}, r.{_O} FROM recs r LEFT JOIN starts s USING (topic, {_P})
WHERE s.start_offset IS NULL OR r.{_O} >= s.start_offset
"""

KEY_PARTITION_SPREAD_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, {_P}, {_O}, "key" FROM topic_records WHERE "key" IS NOT NULL),
s AS (SELECT topic, "key", count(*) AS records, list_sort(list_distinct(list({_P}))) AS partition_list
      FROM recs GROUP BY topic, "key")
SELECT topic, {q.utf8_repair('"key"')} AS "key", CAST(len(partition_list) AS INTEGER) AS partitions,
       records, partition_list
FROM s WHERE len(partition_list) > 1
"""

LAG_AT_COMMIT_SQL = f"""
WITH commits AS (SELECT DISTINCT * FROM consumer_commits),
marks AS (SELECT DISTINCT * FROM partition_marks),
j AS (SELECT c.group_id, c.topic, c.{_P}, c.commit_time, c.committed_offset, m.log_end_offset,
             row_number() OVER (PARTITION BY c.group_id, c.topic, c.{_P}, c.commit_time, c.committed_offset, c.metadata
                                ORDER BY m.observed_at DESC, m.log_end_offset DESC) AS rn
      FROM commits c LEFT JOIN marks m
        ON m.topic = c.topic AND m.{_P} = c.{_P} AND m.observed_at <= c.commit_time)
SELECT group_id, topic, {_P}, commit_time, committed_offset, log_end_offset,
       CASE WHEN log_end_offset IS NOT NULL THEN greatest(0, log_end_offset - committed_offset) END AS lag
FROM j WHERE rn = 1
"""
