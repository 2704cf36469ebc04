"""Topic records: stored backlogs, live Kafka streams and replayable log folders.

All three hand over rows with Spark's Kafka source schema
(key, value, topic, partition, offset, timestamp, timestampType), so every
operator runs unchanged on a backlog table, a file stream or a Kafka stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.sources.tables import RECORD_SCHEMA, read_table

RECORD_KEY = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, base_dir: str, topics: Iterable[str] | None = None) -> DataFrame:
    """The stored topic backlog, optionally narrowed to ``topics`` at the scan."""
    records = read_table(spark, base_dir, "topic_records")
    return subscribe(records, topics) if topics is not None else records


def subscribe(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the listed topics; names match exactly, case included.

    The list becomes an ``IN`` predicate, which Parquet scans push down.
    """
    names = sorted(set(topics))
    return records.where(F.col("topic").isin(names))


def distinct_records(records: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once.

    Copies of a record are identical rows, so removing repeated rows removes
    the copies. Keeping only the record key and ``columns`` (all columns when
    None) before that lets the scan skip the rest, and the row-level distinct
    plans as a hash aggregate. The exchange hashes on whole rows, which spreads
    evenly because offsets are unique within a partition, however skewed the
    message keys are.
    """
    if columns is None:
        return records.distinct()
    wanted = [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
    return records.select(*wanted).distinct()


def clean_topic_list(topics: Column | str) -> Column:
    """A comma-separated topic list as clean names.

    Names are trimmed of spaces, empty names dropped and repeats kept once,
    in first-seen order. A null list gives an empty array.
    """
    raw = F.col(topics) if isinstance(topics, str) else topics
    names = F.transform(F.split(F.coalesce(raw, F.lit("")), ",", -1), lambda n: F.trim(n))
    return F.array_distinct(F.filter(names, lambda n: n != ""))


def job_topic_lists(settings: DataFrame) -> DataFrame:
    """One row per configured job and topic of its list."""
    return settings.select(
        "job_name", F.explode(clean_topic_list("topics")).alias("topic")
    ).dropDuplicates(["job_name", "topic"])


def topics_of_job(settings: DataFrame, job_name: str) -> list[str]:
    """The clean topic list of one job, read from its settings row.

    This is configuration (one row), so it is read on the driver and turned into
    a predicate the scan can push down.
    """
    rows = (
        settings.where(F.col("job_name") == job_name)
        .select(clean_topic_list("topics").alias("topics"))
        .take(1)
    )
    return list(rows[0]["topics"]) if rows else []


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 (U+FFFD for invalid bytes)."""
    from flumen.functions.text import decoded

    return records.select(
        decoded("key").alias("key"),
        decoded("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    max_offsets_per_trigger: int | None = None,
    **kafka_options: str,
) -> DataFrame:
    """A live subscription from the earliest offsets, without auto-commit.

    The Kafka source never commits offsets to the broker; progress lives in the
    query's checkpoint. ``max_offsets_per_trigger`` caps a micro-batch in total,
    so for a per-partition rate use rate x interval x partitions. Extra
    ``kafka.*`` options (for example SASL settings) are passed through.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(sorted(set(topics))))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in kafka_options.items():
        reader = reader.option(key, value)
    try:
        stream = reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(
                "the Spark Kafka connector is not on the classpath; start Spark with "
                "--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>"
            ) from exc
        raise
    return stream.select(*RECORD_SCHEMA.fieldNames())


def log_stream(
    spark: SparkSession,
    log_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """A stream over a folder of Parquet record files, oldest file first.

    ``file_glob`` limits the stream to matching file names, so a folder that
    also holds other tables can still be followed.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", "36500d")  # old records count too
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(log_dir)
