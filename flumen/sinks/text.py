"""Text sinks: UTF-8 line files, the day-and-hour archive, and archive compaction.

Writers go through Spark's file commit protocol, so a retried task never
leaves its lines twice. Each micro-batch writes its own ``batch_id``
partition with dynamic overwrite, so replaying a batch replaces exactly what
that batch wrote before and adds nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flumen.functions.keys import day_label, hour_label
from flumen.sinks import fs
from flumen.sinks.generations import finish, last_finished, merged, switch

ARCHIVE_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("day", StringType()),
        StructField("hour", StringType()),
        StructField("batch_id", LongType()),
    ]
)

LINES_SCHEMA = StructType([StructField("value", StringType()), StructField("batch_id", LongType())])

LIVE = "live"


def write_lines(values: DataFrame, path: str, batch_id: int, column: str = "value") -> None:
    """Write each non-null value as UTF-8 text followed by a line feed into batch ``batch_id``.

    A value holding line breaks reads back as several lines. Rewriting the same
    batch replaces its earlier files.
    """
    out = values.where(F.col(column).isNotNull()).select(
        F.col(column).alias("value"), F.lit(int(batch_id)).cast("long").alias("batch_id")
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a line folder; breaks at LF, CRLF or CR."""
    return spark.read.schema(LINES_SCHEMA).text(path).select(F.col("value").alias("line"))


def archive_rows(values: DataFrame, clock: str = "timestamp", column: str = "value") -> DataFrame:
    """Values labelled with the UTC day and hour of ``clock``; nulls skipped. A ``batch_id`` is kept."""
    return values.where(F.col(column).isNotNull()).select(
        F.col(column).alias("value"), day_label(clock).alias("day"), hour_label(clock).alias("hour"), *[c for c in values.columns if c == "batch_id"]
    )


def write_archive(labelled: DataFrame, root: str, batch_id: int) -> None:
    """Append one batch to the archive under ``day=<day>/hour=<hour>/batch_id=<id>``.

    Each value becomes one text line. Only the day and hour folders the batch
    touches are written, and a replayed batch overwrites its own folders. Rows
    carrying a ``batch_id`` keep it; ``batch_id`` is then the last of their batches.
    """
    tag = F.col("batch_id") if "batch_id" in labelled.columns else F.lit(int(batch_id))
    rows = labelled.select("value", "day", "hour", tag.cast("long").alias("batch_id"))
    # Group each hour's lines into few tasks so an hour gets few files; adaptive
    # execution still splits an hour that is much larger than the others.
    (
        rows.hint("rebalance", "day", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "hour", "batch_id")
        .text(os.path.join(root, LIVE))
    )
    finish(labelled.sparkSession, root, batch_id)


def _live_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the batches that are not compacted: value, day, hour, batch_id and file."""
    live = os.path.join(root, LIVE)
    if not fs.exists(spark, live):
        return spark.createDataFrame([], "value string, day string, hour string, batch_id long, file string")
    lines = spark.read.schema(ARCHIVE_SCHEMA).text(live)
    return lines.select(*ARCHIVE_SCHEMA.fieldNames(), F.col("_metadata.file_path").alias("file")).where(F.col("batch_id") > merged(spark, root)["last"])


def _compacted_lines(spark: SparkSession, root: str, hours: dict[str, str]) -> DataFrame:
    """Lines of the given compacted hours, each in the folder where its last compaction put it: value, day, hour and file."""
    if not hours:
        return spark.createDataFrame([], "value string, day string, hour string, file string")
    folders = [os.path.join(root, generation, hour) for hour, generation in sorted(hours.items())]
    file = F.col("_metadata.file_path")
    lines = spark.read.option("recursiveFileLookup", "true").text(folders)
    return lines.select("value", F.regexp_extract(file, "/day=([^/]+)/", 1).alias("day"), F.regexp_extract(file, "/hour=([^/]+)/", 1).alias("hour"), file.alias("file"))


def _archive_lines(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    live, hours = _live_lines(spark, root).drop("batch_id"), merged(spark, root).get("hours", {})
    if day is not None:
        live, hours = live.where(F.col("day") == day), {h: g for h, g in hours.items() if h.startswith(f"day={day}/")}
    return live.unionByName(_compacted_lines(spark, root, hours)) if hours else live


def read_archive(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Archived lines with their ``day`` and ``hour``; a ``day`` reads only that day's folders."""
    return _archive_lines(spark, root, day).select("day", "hour", F.col("value").alias("line"))


def compact_archive(spark: SparkSession, root: str) -> list[str]:
    """Rewrite the hours that got lines since the last compaction into a single file each, and switch readers over.

    Only finished batches are folded in: one that was interrupted runs again and is
    folded in next time. The hours' new files go to a new folder. Only when they are
    complete does the archive's pointer file name them, together with the last batch
    they hold. Readers add all later batches, so lines are never missing or doubled,
    also while batches arrive. Returns the hours rewritten, as ``day=<day>/hour=<hour>``.
    """
    last = last_finished(spark, root)
    state = merged(spark, root)
    if last <= state["last"]:
        return []
    hours = state.get("hours", {})
    new = _live_lines(spark, root).where(F.col("batch_id") <= last)
    changed = sorted(f"day={r['day']}/hour={r['hour']}" for r in new.select("day", "hour").distinct().collect())
    generation = f"compacted-{uuid.uuid4().hex[:12]}"
    old = _compacted_lines(spark, root, {h: hours[h] for h in changed if h in hours})
    (
        new.drop("batch_id").unionByName(old)
        .select("value", "day", "hour")
        .repartition("day", "hour")
        .write.partitionBy("day", "hour")
        .text(os.path.join(root, generation))
    )
    switch(spark, root, last=last, hours=hours | dict.fromkeys(changed, generation))
    return changed


def archive_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Number of files and of lines in each hour of the archive."""
    return _archive_lines(spark, root).groupBy("day", "hour").agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("lines"))
