"""Stored input tables, one Parquet dataset per table name under a base folder.

Schemas are given explicitly so a read never samples files to infer them,
and Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records as a topic source delivers them: Spark's Kafka source schema.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Files of a watched directory as a whole-file reader sees them.
FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

# Stored cell versions of a wide-column store.
CELL_VERSION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Broker snapshots of each topic partition's log bounds.
MARK_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("observed_at", TimestampType()),
        StructField("log_start_offset", LongType()),
        StructField("log_end_offset", LongType()),
    ]
)

# Offsets committed by consumer groups.
COMMIT_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_time", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

# One row per configured job.
JOB_SETTINGS_SCHEMA = StructType(
    [
        StructField("job_name", StringType()),
        StructField("job_kind", StringType()),
        StructField("topics", StringType()),
        StructField("group_id", StringType()),
        StructField("batch_seconds", IntegerType()),
        StructField("max_rate_per_partition", IntegerType()),
        StructField("checkpoint_dir", StringType()),
        StructField("source_dir", StringType()),
        StructField("target_table", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("row_prefix", StringType()),
        StructField("archive_root", StringType()),
    ]
)

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "landed_files": FILE_SCHEMA,
    "wide_cells": CELL_VERSION_SCHEMA,
    "partition_marks": MARK_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
    "job_settings": JOB_SETTINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name``: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
