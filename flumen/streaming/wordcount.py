"""Word-count jobs on streams: per batch, per arrival window, per event hour, and running totals.

Per-batch handlers have the ``foreachBatch`` signature, so they run on a
Structured Streaming query (Kafka or files) and on a capped backlog replay
alike. Each handler writes only its own ``batch_id`` partition, so a replayed
batch replaces its earlier output and counts never accumulate across a restart.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.functions.keys import truncate_micros
from flumen.functions.text import decoded
from flumen.operators.batches import offset_ranges
from flumen.operators.words import count_words, top_per_group, word_rows
from flumen.sinks import fs
from flumen.sinks.generations import finish, last_finished, merged, switch
from flumen.sinks.tables import by_batch, run_together, write_batch, write_batches
from flumen.sources.topics import distinct_records
from flumen.streaming.checkpoint import bind_output

PREVIEW_ROWS = 10
TOTALS_SCHEMA = "word string, total long, batch_id long"
# Batches whose totals are looked through before they are merged.
MERGE_EVERY = 20
LOG = logging.getLogger(__name__)


def batch_word_counts(records: DataFrame) -> DataFrame:
    """Word counts of each batch: ``batch_id, word, n``. Copies count once."""
    values = distinct_records(records, columns=["value", "batch_id"]).select("batch_id", decoded("value").alias("value"))
    return count_words(word_rows(values, "value", "batch_id"), "batch_id")


def tag_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of one micro-batch tagged with its id; rows that carry a ``batch_id`` keep it."""
    if "batch_id" in batch.columns:
        return batch
    return batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))


def log_preview(batch_id: int, rows: list) -> None:
    """Print a batch's preview rows, as a console sink does."""
    lines = "\n".join(f"  {r['word']!r}: {r['n']}" for r in rows)
    LOG.info("batch %s, first %s counts:\n%s", batch_id, len(rows), lines)


def word_count_handler(
    spark: SparkSession,
    output: str,
    preview_rows: int = PREVIEW_ROWS,
    show: Callable[[int, list], None] = log_preview,
):
    """Per batch: word counts and offset ranges per topic partition, plus a short preview.

    The batch's distinct records are persisted once and feed both outputs, so
    each batch is read from its source a single time. The counts stay cached
    for the preview, which hands at most ``preview_rows`` rows to ``show``.
    Rows of several batches, told apart by ``batch_id``, give the same outputs as
    one batch after another.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        gathered = by_batch if "batch_id" in batch.columns else lambda rows: rows
        records = distinct_records(tag_batch(batch, batch_id), columns=["value", "batch_id"])
        records.persist(StorageLevel.MEMORY_AND_DISK)
        counts = count_words(
            word_rows(records.select("batch_id", decoded("value").alias("value")), "value", "batch_id"),
            "batch_id",
        )
        counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ranges = offset_ranges(records)
            # Two independent jobs over the same cached records, submitted together.
            run_together(
                lambda: write_batches(gathered(counts), os.path.join(output, "counts")),
                lambda: write_batches(gathered(ranges), os.path.join(output, "ranges")),
            )
            shown = top_per_group(counts, ["batch_id"], preview_rows, [F.col("word")]).collect()
            for b, rows in groupby(sorted(shown, key=itemgetter("batch_id")), itemgetter("batch_id")):
                show(b, list(rows))
        finally:
            counts.unpersist()
            records.unpersist()

    return handle


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` read with ``schema``, or no rows when nothing was written."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """``batch_id, word, n`` written by the per-batch handler."""
    counts = _read_or_empty(spark, os.path.join(output, "counts"), "word string, n long, batch_id long")
    return counts.select(F.col("batch_id").cast("long").alias("batch_id"), "word", "n")


def read_ranges(spark: SparkSession, output: str) -> DataFrame:
    """``batch_id, topic, partition, from_offset, until_offset, n`` written per batch."""
    schema = "topic string, partition int, from_offset long, until_offset long, n long, batch_id long"
    return _read_or_empty(spark, os.path.join(output, "ranges"), schema).select(
        F.col("batch_id").cast("long").alias("batch_id"), "topic", "partition", "from_offset", "until_offset", "n"
    )


def running_totals_handler(spark: SparkSession, output: str, merge_every: int = MERGE_EVERY):
    """Per batch: each word of the batch with its total over all batches so far.

    A batch writes the new totals of its own words only. A word's total is the
    last one written for it, so these rows are the state as well. Every
    ``merge_every`` batches the last totals of all words are merged into one table,
    from which later batches go on. A batch that runs again looks at earlier batches
    only, so nothing counts twice. Several batches at once, told apart by
    ``batch_id``, add up in their order.
    """
    totals = os.path.join(output, "totals")

    def last_totals(before: int) -> DataFrame:
        """The last total of each word in the batches before this one. Missing totals are an error, never an empty history."""
        if before == 0:
            return spark.createDataFrame([], TOTALS_SCHEMA)
        state = merged(spark, output)
        later = spark.read.schema(TOTALS_SCHEMA).parquet(totals).where((F.col("batch_id") > state["last"]) & (F.col("batch_id") < before))
        if "folder" in state:
            later = later.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(state["folder"]))
        return later.groupBy("word").agg(F.max_by("total", "batch_id").alias("total"), F.max("batch_id").alias("batch_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        many = "batch_id" in batch.columns
        first = batch.agg(F.min("batch_id")).first()[0] if many else batch_id
        last = min(last_finished(spark, output), first - 1)
        if last - merged(spark, output)["last"] >= merge_every:
            folder = os.path.join(output, f"merged-{uuid.uuid4().hex[:12]}")
            last_totals(last + 1).write.parquet(folder)
            switch(spark, output, last=last, folder=folder)
        counts = batch_word_counts(tag_batch(batch, batch_id)).join(last_totals(first).select("word", "total"), "word", "left")
        so_far = F.sum("n").over(Window.partitionBy("word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)) if many else F.col("n")
        new = counts.select("word", (so_far + F.coalesce("total", F.lit(0))).cast("long").alias("total"), "batch_id")
        write_batches(by_batch(new) if many else new, totals)
        finish(spark, output, batch_id)

    return handle


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    totals = _read_or_empty(spark, os.path.join(output, "totals"), TOTALS_SCHEMA)
    return totals.select(F.col("batch_id").cast("long").alias("batch_id"), "word", "total")


def directory_word_count(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    batch_seconds: int = 2,
    show: Callable[[int, list], None] = log_preview,
) -> None:
    """Count words of files landing in a directory, per arrival window of ``batch_seconds``.

    ``lines`` is a file stream (see ``flumen.sources.files.text_dir_stream``).
    A file belongs to the epoch-aligned window holding its modification time.
    Each micro-batch writes its counts per window; a window's files may land
    in several micro-batches, so ``read_directory_counts`` adds them up. The
    query drains what is available and stops; run it again to pick up new files.
    """
    bind_output(spark, output, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.select(
            truncate_micros("modificationTime", batch_seconds * 1_000_000).alias("batch_time"),
            "value",
        )
        counts = count_words(word_rows(stamped, "value", "batch_time"), "batch_time")
        counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(counts, os.path.join(output, "counts"), batch_id)
            show(batch_id, counts.limit(PREVIEW_ROWS).collect())
        finally:
            counts.unpersist()

    query = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_directory_counts(spark: SparkSession, output: str) -> DataFrame:
    """``batch_time, word, n`` summed over the micro-batches that carried each window."""
    schema = "batch_time timestamp, word string, n long, batch_id long"
    counts = _read_or_empty(spark, os.path.join(output, "counts"), schema)
    return counts.groupBy("batch_time", "word").agg(F.sum("n").cast("long").alias("n"))


def window_count_handler(output: str, window: str = "1 hour"):
    """Per batch: word counts per window of record time. A late record adds to its window in the batch that brings it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = distinct_records(batch, columns=["timestamp", "value"])
        stamped = records.select(F.window("timestamp", window).start.alias("window_start"), decoded("value").alias("value"))
        write_batch(count_words(word_rows(stamped, "value", "window_start"), "window_start"), output, batch_id)

    return handle


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """``window_start, word, n`` added up over all batches so far."""
    counts = _read_or_empty(spark, output, "window_start timestamp, word string, n long, batch_id long")
    return counts.groupBy("window_start", "word").agg(F.sum("n").cast("long").alias("n"))


def running_totals_stream(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    checkpoint: str,
    drain: bool = True,
) -> None:
    """Running word totals on a live record stream, kept in the streaming state store.

    ``records`` is a record stream; each micro-batch emits, for every word it
    touched, the word's total over all batches so far (update mode), written
    under its ``batch_id``. Copies are dropped by record key first.
    """
    bind_output(spark, output, checkpoint)
    unique = records.dropDuplicates(["topic", "partition", "offset"])
    words = word_rows(unique.select(decoded("value").alias("value")), "value")
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if drain:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def read_stream_totals(spark: SparkSession, output: str) -> DataFrame:
    """``batch_id, word, total`` written by ``running_totals_stream``."""
    return spark.read.parquet(output).select(
        F.col("batch_id").cast("long").alias("batch_id"), "word", F.col("total").cast("long").alias("total")
    )
