"""The configured loading jobs as live streams, side by side."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.operators import cells as cel
from flumen.plans.cells import MERGE_EVERY
from flumen.plans.common import JobSettings, configured_jobs, scratch_dir
from flumen.plans.streams import archive_handler
from flumen.sinks.cells import CellTable
from flumen.sources.topics import log_stream
from flumen.streaming.live import OFFSETS_SCHEMA, Handler, offset_saving, saved_offsets, start_batches

# Which records each kind of job lands.
LANDED = {
    "topic_to_archive": lambda: F.col("value").isNotNull(),
    "topic_to_cells": lambda: F.col("value").isNotNull() & (F.length("value") > 0),
    "topic_to_second_cells": lambda: F.lit(True),
}


def _writer(spark: SparkSession, job: JobSettings, output: str) -> Handler:
    """What a job does with the records of a batch."""
    if job.job_kind == "topic_to_archive":
        return archive_handler(os.path.join(output, "archive"))
    table = CellTable(spark, os.path.join(output, "store"), job.target_table)
    table.ensure()
    shape, family, qualifier = (cel.time_offset_cells, "f", "v") if job.job_kind == "topic_to_cells" else (cel.second_cells, "f1", "messages")

    def put(records: DataFrame, batch_id: int) -> None:
        table.put(shape(records, job.family or family, job.qualifier or qualifier), batch_id)
        table.merge(MERGE_EVERY)

    return put


def live_topic_loads(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Run all archive and cell-loading jobs as streams of their own until nothing is unread.

    Each job writes its archive or cells, then saves its offsets. Run again on the
    same ``work`` folder, every job goes on from there. Returns what each has read
    and written of each topic partition so far, and where it goes on.
    """
    work = work or scratch_dir(spark, "live-loads")
    jobs = [j for j in configured_jobs(spark, base_dir, F.col("job_kind").isin(*LANDED)) if j.topics]
    # A pattern, as a stream takes folders only and the table can be a single file.
    stream = log_stream(spark, f"{base_dir.rstrip('/')}/topic_records.parque[t]")
    queries = []
    try:
        for job in jobs:
            output = os.path.join(work, job.job_name)
            handler = offset_saving(_writer(spark, job, output), LANDED[job.job_kind](), os.path.join(output, "offsets"))
            records = stream.where(F.col("topic").isin(*job.topics))
            queries.append(start_batches(records, handler, output, os.path.join(work, "checkpoints", job.job_name), drain=True, name=job.job_name))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    report = spark.createDataFrame([], f"job_name string, group_id string, {OFFSETS_SCHEMA}")
    for job in jobs:
        offsets = saved_offsets(spark, os.path.join(work, job.job_name, "offsets"))
        report = report.unionByName(offsets.withColumns({"job_name": F.lit(job.job_name), "group_id": F.lit(job.group_id).cast("string")}))
    return report.groupBy("job_name", "group_id", "topic", "partition").agg(
        F.sum("records").alias("records"), F.sum("written").alias("written"), F.max("next_offset").alias("next_offset")
    )


# Reference SQL (DuckDB, stored tables as views) stating what the job returns.
LIVE_TOPIC_LOADS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM topic_records),
jobs AS (SELECT DISTINCT job_name, job_kind, group_id, trim(unnest(string_split(topics, ',')), ' ') AS topic FROM job_settings
         WHERE job_kind IN ('topic_to_archive', 'topic_to_cells', 'topic_to_second_cells'))
SELECT job_name, group_id, topic, "partition", count(*) AS records,
       count(*) FILTER (job_kind = 'topic_to_second_cells' OR "value" IS NOT NULL
                        AND (job_kind = 'topic_to_archive' OR octet_length("value") > 0)) AS written,
       max("offset") + 1 AS next_offset
FROM jobs JOIN recs USING (topic) GROUP BY job_name, group_id, topic, "partition"
"""
