"""Table access and checkpoints shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.session import checkpoint_root

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that no later step repeats their work."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def row_key() -> Column:
    """Names a row of documents by its id and text; only identical rows share a key."""
    return F.xxhash64("doc_id", "text")


def fold(remainder: int, of: int) -> Column:
    """Whether a document belongs to a fold: the CRC-32 of its id as text leaves this remainder. Rows without an id don't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))
