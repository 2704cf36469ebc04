"""Turns raw documents into packed training sequences, in five stages.

Toxic documents go, then near copies, then documents with benchmark passages.
Secrets are masked in what is left, which is then packed. Each stage reads what
the one before has written, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm import decontamination, near_duplicates, packing, secrets, tokens, toxicity
from flumen.llm.common import DOCUMENT_COLUMNS, read_table, row_key
from flumen.session import scratch_dir

#: Similarity, in percent, from which one of two documents is left out.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that score below the limit under a model of all labels."""
    weights = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, weights).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest doc_id, if there is one. Equal rows become one."""
    rows = near_duplicates.near_duplicates(docs, NEAR_COPY_PERCENT)
    group = F.coalesce("component", "row_key")
    first = rows.groupBy(group.alias("group")).agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
    kept = docs.withColumn("row_key", row_key()).join(first.select("row_key"), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without a passage of the benchmark."""
    leaks = decontamination.rows_with_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.withColumn("row_key", row_key()).join(leaks, "row_key", "left_anti").select(*DOCUMENT_COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and masks the secrets in them."""
    found = secrets.mask_secrets(secrets.find_secrets(docs, secrets.train(docs)))
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in a training sequence."""
    return packing.pack(docs, tokens.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
