"""Shared pieces of the jobs: table access, job settings and scratch folders."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.operators.batches import batch_cap
from flumen.session import scratch_dir
from flumen.sources.tables import read_table
from flumen.sources.topics import clean_topic_list, distinct_records, read_records

__all__ = [
    "JobSettings",
    "configured_jobs",
    "distinct_topic_records",
    "job_settings",
    "read_table",
    "scratch_dir",
]


@dataclass(frozen=True)
class JobSettings:
    """One configured job: its topics and batch settings."""

    job_name: str
    job_kind: str
    topics: tuple[str, ...]
    batch_seconds: int | None
    max_rate_per_partition: int | None
    group_id: str | None
    target_table: str | None
    family: str | None
    qualifier: str | None
    row_prefix: str | None

    @property
    def cap(self) -> int | None:
        """Offsets per partition per batch, or None when the job has no rate cap."""
        if self.max_rate_per_partition is None or self.batch_seconds is None:
            return None
        return batch_cap(self.max_rate_per_partition, self.batch_seconds)


def configured_jobs(spark: SparkSession, base_dir: str, which: Column) -> list[JobSettings]:
    """The settings rows that fulfil ``which``, by name (configuration, so they are read on the driver)."""
    settings = read_table(spark, base_dir, "job_settings").where(which)
    names = [f.name for f in fields(JobSettings) if f.name != "topics"]
    rows = settings.select(*names, clean_topic_list("topics").alias("topics")).orderBy("job_name").collect()
    return [JobSettings(**r.asDict() | {"topics": tuple(r["topics"])}) for r in rows]


def job_settings(spark: SparkSession, base_dir: str, job_name: str) -> JobSettings:
    """One job's settings."""
    jobs = configured_jobs(spark, base_dir, F.col("job_name") == job_name)
    if not jobs:
        raise KeyError(f"no job named {job_name!r} in job_settings")
    return jobs[0]


def distinct_topic_records(spark: SparkSession, base_dir: str, topics=None, columns=None) -> DataFrame:
    """Stored records of ``topics`` (all when None), one row per (topic, partition, offset).

    ``columns`` names what the job needs besides the record key (all when None).
    """
    return distinct_records(read_records(spark, base_dir, topics), columns)
