"""Running per-batch handlers on live streams with Structured Streaming.

A handler written for ``CappedReplay`` has the ``foreachBatch`` signature, so
the same code serves a Kafka subscription (``flumen.sources.topics.kafka_stream``)
or a folder of record files (``log_stream``). The query's checkpoint keeps
offsets and commits; the output folder is tied to that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flumen.sinks import fs
from flumen.sinks.tables import write_batch
from flumen.sources.topics import distinct_records
from flumen.streaming.checkpoint import bind_output

Handler = Callable[[DataFrame, int], None]

OFFSETS_SCHEMA = "topic string, partition int, records long, written long, next_offset long, batch_id long"


def start_batches(
    stream: DataFrame,
    handler: Handler,
    output: str,
    checkpoint: str,
    interval_seconds: int | None = None,
    drain: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called once per micro-batch.

    ``interval_seconds`` sets a processing-time trigger (the batch interval);
    ``drain`` instead processes what is available now and stops. Rate caps
    come from the source options (``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` for files).
    """
    bind_output(stream.sparkSession, output, checkpoint)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name is not None:
        writer = writer.queryName(name)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval_seconds is not None:
        writer = writer.trigger(processingTime=f"{int(interval_seconds)} seconds")
    return writer.start()


def saved_offsets(spark: SparkSession, path: str) -> DataFrame:
    """What each batch read of each partition, and the offset after it, as ``offset_saving`` stored it."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], OFFSETS_SCHEMA)
    return spark.read.schema(OFFSETS_SCHEMA).parquet(path)


def offset_saving(handler: Handler, landed: Column, path: str) -> Handler:
    """Gives ``handler`` the records of each batch that no earlier batch has read, and saves how far it got.

    A topic partition only grows at its end, so records below the saved offset are
    copies, delivered again. Offsets are saved after the handler has written its
    output: a batch that is interrupted before finds the offsets of the batches
    before it and does the same again. ``landed`` tells which records the handler
    writes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row for each partition.
        before = saved_offsets(batch.sparkSession, path).where(F.col("batch_id") < batch_id)
        before = F.broadcast(before.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))
        new = distinct_records(batch).join(before, ["topic", "partition"], "left").where("next_offset is null or offset >= next_offset")
        new = new.select(*batch.columns).persist()
        try:
            handler(new, batch_id)
            read = new.groupBy("topic", "partition").agg(
                F.count("*").alias("records"), F.count_if(landed).alias("written"), (F.max("offset") + 1).alias("next_offset")
            )
            write_batch(read, path, batch_id)
        finally:
            new.unpersist()

    return handle
