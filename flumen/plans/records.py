"""Jobs over single records of the stored topic backlog.

Each function takes the session and the folder holding the stored tables and
returns a DataFrame. Topic filters are applied at the scan, and copies of a
redelivered record are removed before anything is counted.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.keys import day_label, hour_label, render_record as render_expr
from flumen.functions.keys import second_key as second_key_expr
from flumen.functions.keys import time_offset_key as time_offset_key_expr
from flumen.functions.text import decoded
from flumen.operators import records as rec
from flumen.operators.profile import sample_records as sample_op
from flumen.operators.words import word_rows
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records, job_settings, read_table, scratch_dir
from flumen.sinks import fs
from flumen.sinks.tables import run_together
from flumen.sources.tables import RECORD_SCHEMA
from flumen.sources.topics import distinct_records, job_topic_lists, read_records

RECORD_KEY = ["topic", "partition", "offset"]

# Fields of a meter reading and their JSON types.
METER_FIELDS = {"device": "string", "seq": "integer", "kwh": "number", "volt": "number", "status": "string"}


def record_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's value decoded as UTF-8, invalid bytes replaced."""
    return rec.record_values(distinct_topic_records(spark, base_dir, columns=["value"]))


def non_empty_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose value is present and not empty; values of only spaces stay."""
    return rec.non_empty(distinct_topic_records(spark, base_dir, columns=["value"])).select(*RECORD_KEY)


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct records over all topics."""
    records = read_records(spark, base_dir)
    return records.agg(F.count_distinct(*RECORD_KEY).alias("n"))


def first_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records in log order: topic (UTF-8 bytes), partition, offset.

    Copies of a record share a dense rank, so filtering on ``dense_rank <= n``
    keeps exactly the first ``n`` distinct records. Spark cuts every task to
    those ranks before the single-partition step, so only a few rows move.
    """
    from pyspark.sql import Window

    ranked = read_records(spark, base_dir).select(
        *RECORD_KEY, "value", F.dense_rank().over(Window.orderBy(*RECORD_KEY)).alias("r")
    )
    top = ranked.where(F.col("r") <= n).dropDuplicates(RECORD_KEY)
    return rec.record_values(top)


def time_offset_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row key ``<epoch ms>_<offset>`` of every record."""
    records = distinct_topic_records(spark, base_dir, columns=["timestamp"])
    return records.select(*RECORD_KEY, time_offset_key_expr("timestamp", "offset").alias("row_key"))


def second_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row key = epoch second of the record time (standing in for the wall clock)."""
    records = distinct_topic_records(spark, base_dir, columns=["timestamp"])
    return records.select(*RECORD_KEY, second_key_expr("timestamp").alias("row_key"))


def render_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each whole record rendered as one text value."""
    records = distinct_topic_records(spark, base_dir)
    return records.select(*RECORD_KEY, render_expr().alias("text"))


def day_hour_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive folder labels (UTC day and hour) of every record."""
    records = distinct_topic_records(spark, base_dir, columns=["timestamp"])
    return records.select(
        *RECORD_KEY, day_label("timestamp").alias("day"), hour_label("timestamp").alias("hour")
    )


def tokenize(spark: SparkSession, base_dir: str, topics=("word-feed",)) -> DataFrame:
    """Tokens of each value with their position, split at single spaces."""
    records = distinct_topic_records(spark, base_dir, topics, columns=["value"])
    return word_rows(
        records.select(*RECORD_KEY, decoded("value").alias("value")), "value", *RECORD_KEY, with_pos=True
    ).select(*RECORD_KEY, F.col("pos").cast("int").alias("pos"), "word")


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once and their number of copies."""
    return rec.copy_counts(read_records(spark, base_dir))


def dedup_records(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write each record once (raw columns unchanged) and read the table back.

    New records are appended only when their (topic, partition, offset) is not
    in the table yet, so replaying an input adds no rows.
    """
    target = target or scratch_dir(spark, "dedup-records")
    append_new_records(spark, read_records(spark, base_dir), target)
    return spark.read.schema(RECORD_SCHEMA).parquet(target)


def append_new_records(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Append the records of ``records`` that ``target`` does not hold yet, each once."""
    fresh = distinct_records(records)
    if fs.exists(spark, target):
        held = spark.read.schema(RECORD_SCHEMA).parquet(target).select(*RECORD_KEY)
        fresh = fresh.join(held, on=RECORD_KEY, how="left_anti")
    fresh.select(*RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(target)


def producer_retry_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that repeat the previous record of their partition exactly."""
    return rec.retry_copies(distinct_topic_records(spark, base_dir, columns=["key", "value", "timestamp"]))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records more than an hour behind an earlier record of their partition."""
    return rec.late_records(distinct_topic_records(spark, base_dir, columns=["timestamp"]))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return rec.offset_gaps(read_records(spark, base_dir))


def invalid_utf8_quarantine(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Split records into a clean table and a raw quarantine of undecodable ones.

    Returns the quarantine: records whose key or value is not well-formed UTF-8.
    Both tables are new; an existing table at ``target`` is never replaced.
    """
    target = target or scratch_dir(spark, "utf8-quarantine")
    flagged = rec.utf8_flags(distinct_topic_records(spark, base_dir))
    bad = F.col("bad_key") | F.col("bad_value")
    # One deduplicated, flagged input feeds both tables.
    flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_together(
            lambda: flagged.where(~bad).select(*RECORD_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
                os.path.join(target, "clean")
            ),
            lambda: flagged.where(bad).write.mode("errorifexists").parquet(os.path.join(target, "quarantine")),
        )
    finally:
        flagged.unpersist()
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    return quarantine.select(*RECORD_KEY, "bad_key", "bad_value")


def record_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: missing, empty, blank, undecodable and multi-line value counts."""
    return rec.validation_profile(distinct_topic_records(spark, base_dir, columns=["key", "value"]))


def payload_field_extract(
    spark: SparkSession, base_dir: str, topics=("meter-readings",), target: str | None = None
) -> DataFrame:
    """Typed meter-reading fields from JSON payloads; non-object payloads go to a quarantine.

    Payloads are parsed once: the parsed records feed both the typed table
    (``<target>/fields``, returned) and the raw quarantine (``<target>/quarantine``).
    """
    target = target or scratch_dir(spark, "meter-fields")
    records = distinct_topic_records(spark, base_dir, topics)
    is_object, fields = rec.json_object_fields(decoded("value"), METER_FIELDS)
    parsed = records.select(*RECORD_KEY, "key", "value", "timestamp", is_object.alias("ok"), *fields)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    repeated_names = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(repeated_names)
    spark.conf.set(repeated_names, "true")
    try:
        run_together(
            lambda: parsed.where(F.col("ok")).select(*RECORD_KEY, *METER_FIELDS.keys()).write.mode(
                "errorifexists"
            ).parquet(os.path.join(target, "fields")),
            lambda: parsed.where(~F.col("ok")).select(*RECORD_KEY, "key", "value", "timestamp").write.mode(
                "errorifexists"
            ).parquet(os.path.join(target, "quarantine")),
        )
    finally:
        spark.conf.set(repeated_names, before)
        parsed.unpersist()
    return spark.read.parquet(os.path.join(target, "fields")).select(*RECORD_KEY, *METER_FIELDS.keys())


def compacted_topic_view(spark: SparkSession, base_dir: str, topics=("meter-readings",)) -> DataFrame:
    """Latest value per partition and key, deleted keys left out."""
    records = read_records(spark, base_dir, topics)
    return rec.compacted_view(records).select("partition", "key", "offset", "value")


def topic_source(spark: SparkSession, base_dir: str, job: str = "wc-topic") -> DataFrame:
    """Records of a job's configured topic list, decoded, from the earliest offsets."""
    topics = job_settings(spark, base_dir, job).topics
    records = distinct_topic_records(spark, base_dir, topics)
    return records.select(
        decoded("key").alias("key"),
        decoded("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def parse_topic_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each configured job's topic list as clean topic names."""
    return job_topic_lists(read_table(spark, base_dir, "job_settings"))


def sample_records(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% Bernoulli sample of the distinct records."""
    return sample_op(read_records(spark, base_dir).select(*RECORD_KEY), fraction, seed)




# Reference SQL (DuckDB, stored tables as views) stating what each job returns.

_R = q.DISTINCT_RECORDS
_P = '"partition"'
_O = '"offset"'

RECORD_VALUES_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O}, {q.utf8_repair('"value"')} AS "value" FROM recs
"""

NON_EMPTY_FILTER_SQL = f"""
SELECT DISTINCT topic, {_P}, {_O} FROM topic_records
WHERE "value" IS NOT NULL AND octet_length("value") > 0
"""

COUNT_ROWS_SQL = f"""
SELECT count(*) AS n FROM (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records)
"""

FIRST_ROWS_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O}, {q.utf8_repair('"value"')} AS "value"
FROM recs ORDER BY topic, {_P}, {_O} LIMIT 10
"""

TIME_OFFSET_KEY_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O},
       CAST({q.epoch_ms('"timestamp"')} AS VARCHAR) || '_' || CAST({_O} AS VARCHAR) AS row_key
FROM recs
"""

SECOND_KEY_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O}, CAST(epoch_us("timestamp") // 1000000 AS VARCHAR) AS row_key FROM recs
"""

RENDER_RECORD_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O},
       'ConsumerRecord(topic = ' || topic || ', partition = ' || CAST({_P} AS VARCHAR)
       || ', offset = ' || CAST({_O} AS VARCHAR)
       || ', timestamp = ' || CAST({q.epoch_ms('"timestamp"')} AS VARCHAR)
       || ', key = ' || coalesce({q.utf8_repair('"key"')}, 'null')
       || ', value = ' || coalesce({q.utf8_repair('"value"')}, 'null') || ')' AS text
FROM recs
"""

DAY_HOUR_LABELS_SQL = f"""
WITH {_R}
SELECT topic, {_P}, {_O}, {q.day_label('"timestamp"')} AS day, {q.hour_label('"timestamp"')} AS hour
FROM recs
"""

TOKENIZE_SQL = f"""
WITH {_R},
d AS (SELECT topic, {_P}, {_O}, {q.utf8_repair('"value"')} AS v
      FROM recs WHERE topic = 'word-feed' AND "value" IS NOT NULL),
t AS (SELECT topic, {_P}, {_O}, {q.tokens('v')} AS toks FROM d)
SELECT topic, {_P}, {_O}, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM t
"""

REDELIVERED_RECORDS_SQL = f"""
SELECT topic, {_P}, {_O}, count(*) AS copies FROM topic_records
GROUP BY topic, {_P}, {_O} HAVING count(*) > 1
"""

DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

PRODUCER_RETRY_COPIES_SQL = f"""
WITH {_R},
o AS (SELECT *, lag({_O}) OVER w AS prev_offset, lag("key") OVER w AS pk,
             lag("value") OVER w AS pv, lag("timestamp") OVER w AS pt
      FROM recs WINDOW w AS (PARTITION BY topic, {_P} ORDER BY {_O}))
SELECT topic, {_P}, {_O}, prev_offset AS previous_offset FROM o
WHERE prev_offset IS NOT NULL AND "key" IS NOT DISTINCT FROM pk
  AND "value" IS NOT DISTINCT FROM pv AND "timestamp" IS NOT DISTINCT FROM pt
"""

LATE_RECORDS_SQL = f"""
WITH {_R},
o AS (SELECT topic, {_P}, {_O}, epoch_us("timestamp") AS us,
             max(epoch_us("timestamp")) OVER (PARTITION BY topic, {_P} ORDER BY {_O}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM recs)
SELECT topic, {_P}, {_O}, (high - us) // 1000 AS lateness_ms FROM o WHERE high - us > 3600000000
"""

OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records),
l AS (SELECT *, lag({_O}) OVER (PARTITION BY topic, {_P} ORDER BY {_O}) AS a FROM o)
SELECT topic, {_P}, a + 1 AS gap_from, {_O} AS gap_until, {_O} - a - 1 AS missing
FROM l WHERE {_O} > a + 1
"""

INVALID_UTF8_QUARANTINE_SQL = f"""
WITH {_R},
f AS (SELECT topic, {_P}, {_O}, {q.utf8_invalid('"key"')} AS bad_key,
             {q.utf8_invalid('"value"')} AS bad_value FROM recs)
SELECT * FROM f WHERE bad_key OR bad_value
"""

RECORD_VALIDATION_SQL = f"""
WITH {_R},
d AS (SELECT topic, "key", "value", {q.utf8_repair('"value"')} AS v,
             {q.utf8_invalid('"value"')} AS bad FROM recs)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length("value") = 0) AS empty_values,
       count(*) FILTER (WHERE octet_length("value") > 0 AND regexp_full_match(v, '[ \\t\\r\\n]+')) AS blank_values,
       count(*) FILTER (WHERE bad) AS invalid_values,
       count(*) FILTER (WHERE "value" IS NOT NULL AND NOT bad AND regexp_matches(v, '[\\r\\n]')) AS multi_line_values
FROM d GROUP BY topic
"""

PAYLOAD_FIELD_EXTRACT_SQL = f"""
WITH {_R},
d AS (SELECT topic, {_P}, {_O}, {q.utf8_repair('"value"')} AS txt
      FROM recs WHERE topic = 'meter-readings' AND "value" IS NOT NULL),
j AS (SELECT * FROM d WHERE json_valid(txt) AND json_type(txt) = 'OBJECT')
SELECT topic, {_P}, {_O},
  CASE WHEN json_type(txt, '$.device') = 'VARCHAR' THEN json_extract_string(txt, '$.device') END AS device,
  CASE WHEN json_type(txt, '$.seq') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(txt, '$.seq') AS BIGINT) END AS seq,
  CASE WHEN json_type(txt, '$.kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(txt, '$.kwh') AS DOUBLE) END AS kwh,
  CASE WHEN json_type(txt, '$.volt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(txt, '$.volt') AS DOUBLE) END AS volt,
  CASE WHEN json_type(txt, '$.status') = 'VARCHAR' THEN json_extract_string(txt, '$.status') END AS status
FROM j
"""

COMPACTED_TOPIC_VIEW_SQL = f"""
WITH {_R},
l AS (SELECT *, row_number() OVER (PARTITION BY {_P}, "key" ORDER BY {_O} DESC) AS rn
      FROM recs WHERE topic = 'meter-readings' AND "key" IS NOT NULL)
SELECT {_P}, {q.utf8_repair('"key"')} AS "key", {_O}, {q.utf8_repair('"value"')} AS "value"
FROM l WHERE rn = 1 AND "value" IS NOT NULL
"""

_JOB_TOPICS = """
SELECT DISTINCT job_name, trim(x, ' ') AS topic
FROM job_settings, unnest(string_split(coalesce(topics, ''), ',')) AS u(x)
WHERE trim(x, ' ') <> ''
"""

PARSE_TOPIC_LISTS_SQL = _JOB_TOPICS

TOPIC_SOURCE_SQL = f"""
WITH {_R}, jt AS ({_JOB_TOPICS})
SELECT {q.utf8_repair('"key"')} AS "key", {q.utf8_repair('"value"')} AS "value",
       topic, {_P}, {_O}, "timestamp", timestampType
FROM recs WHERE topic IN (SELECT topic FROM jt WHERE job_name = 'wc-topic')
"""
