"""Publishing messages to a topic log.

With the Kafka connector present, ``publish_kafka`` hands the rows to the
broker, which assigns offsets. Without a broker, ``append_to_log`` appends
records to a Parquet topic log in the record schema, assigning each partition
gap-free offsets after its current end, the way a broker would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flumen.functions.keys import seeded_long
from flumen.operators.joins import join_small
from flumen.operators.sequence import with_dense_number
from flumen.sinks.generations import finish, last_finished
from flumen.sinks.tables import write_batch
from flumen.sources.tables import RECORD_SCHEMA

# Buckets of messages in each partition, numbered by different tasks.
MESSAGE_BUCKETS = 1024
LOG_TIMESTAMP_TYPE = 1  # offsets and times assigned on append, as log-append time


def publish_kafka(values: DataFrame, topic: str, bootstrap_servers: str, **kafka_options: str) -> None:
    """Write ``value`` (and ``key`` when present) to a Kafka topic. Needs the Kafka connector."""
    cols = [F.col("value").cast("string")]
    if "key" in values.columns:
        cols.insert(0, F.col("key").cast("string"))
    writer = (
        values.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for key, value in kafka_options.items():
        writer = writer.option(key, value)
    writer.save()


def spread_partition(partitions: int, seed: int, *cols: Column | str) -> Column:
    """A partition in ``[0, partitions)`` for unkeyed messages, spread by hashing ``cols``."""
    return F.pmod(seeded_long(seed, *cols), F.lit(int(partitions))).cast("int")


def append_to_log(
    spark: SparkSession,
    messages: DataFrame,
    log_dir: str,
    topic: str,
    order: list[Column],
    batch_id: int,
) -> DataFrame:
    """Append unkeyed ``messages`` (columns ``partition``, ``value`` and the ``order`` keys) to a topic log.

    Offsets of each partition continue from the log's current end without gaps;
    the ``order`` keys tell messages apart and put them into buckets that are
    numbered on their own, so no task sees a whole partition.

    Batches are numbered in the order they are appended. A batch that was appended
    before is not appended again, and one that was interrupted replaces what it
    left behind, so a restarted publisher can simply repeat its last batch. Returns
    the topic's records.
    """
    if batch_id <= last_finished(spark, log_dir):
        return _log(spark, log_dir, topic)
    existing_end = _log_ends(spark, log_dir, topic, batch_id)
    bucket = F.pmod(F.xxhash64(*order), F.lit(MESSAGE_BUCKETS))
    numbered = with_dense_number(messages, ["partition"], bucket, order, "__idx")
    if existing_end is not None:
        numbered = join_small(numbered, existing_end, on=["partition"], how="left")
        base = F.coalesce(F.col("__end"), F.lit(0).cast("long"))
    else:
        base = F.lit(0).cast("long")
    records = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        (base + F.col("__idx")).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(LOG_TIMESTAMP_TYPE).alias("timestampType"),
    )
    write_batch(records, log_dir, batch_id)
    finish(spark, log_dir, batch_id)
    return _log(spark, log_dir, topic)


def _log(spark: SparkSession, log_dir: str, topic: str) -> DataFrame:
    return spark.read.schema(StructType([*RECORD_SCHEMA, StructField("batch_id", LongType())])).parquet(log_dir).where(F.col("topic") == topic)


def _log_ends(spark: SparkSession, log_dir: str, topic: str, batch_id: int) -> DataFrame | None:
    """One past the last offset of each partition, as earlier batches left it."""
    if last_finished(spark, log_dir) < 0:
        return None
    earlier = _log(spark, log_dir, topic).where(F.col("batch_id") < batch_id)
    return earlier.groupBy("partition").agg((F.max("offset") + 1).alias("__end"))
