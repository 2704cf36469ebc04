"""Parquet table sinks that stay correct when a batch is written again."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.sinks import fs


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``.

    The batch lands in its own ``batch_id=<k>`` partition with dynamic
    overwrite: a replay of the batch replaces only the files this job wrote
    for that same batch and leaves every other batch alone, so output is
    exactly once per batch.
    """
    write_batches(df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), path, *partition_by)


def write_batches(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows that carry their own ``batch_id``, each batch into its own partition.

    Rows of many batches are best brought together by batch first (``by_batch``).
    """
    (
        df.withColumn("batch_id", F.col("batch_id").cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def by_batch(df: DataFrame) -> DataFrame:
    """Rows of many batches dealt so that a batch gets few files; adaptive execution splits large ones."""
    return df.hint("rebalance", "batch_id")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches written to ``path`` (None when nothing was written yet)."""
    if not fs.exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    batches = reader.parquet(path)
    return batches.withColumn("batch_id", F.col("batch_id").cast("long"))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batch ``batch_id`` wrote to ``path`` (None when it wrote no rows)."""
    part = f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    if not fs.exists(spark, part):
        return None
    return spark.read.parquet(part)


def run_together(*jobs: Callable[[], None]) -> None:
    """Run independent Spark actions from parallel driver threads and wait for all.

    The scheduler runs their tasks side by side, so small per-batch writes
    overlap their fixed start-up costs. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()
