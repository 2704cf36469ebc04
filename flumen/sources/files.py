"""Files of a watched directory: whole-file rows, their lines, and file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.functions.text import decoded, file_lines, is_hidden_file
from flumen.sources.tables import read_table


def read_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored whole-file view of the watched directory."""
    return read_table(spark, base_dir, "landed_files")


def visible_files(files: DataFrame) -> DataFrame:
    """Drop uploads still in flight (names starting with a dot)."""
    return files.where(~is_hidden_file("path"))


def file_line_rows(files: DataFrame, *keep: str) -> DataFrame:
    """One row per text line of each file, keeping the ``keep`` columns.

    Content is decoded as UTF-8 with U+FFFD for invalid bytes and split at
    CRLF, CR or LF; a final break adds no line and an empty file has none.
    """
    return files.select(*keep, F.explode(file_lines(decoded("content"))).alias("line"))


def text_dir_stream(
    spark: SparkSession,
    directory: str,
    max_files_per_trigger: int | None = None,
    newer_than: str | None = None,
) -> DataFrame:
    """A stream of the lines of files landing in ``directory``.

    Spark's file source skips names starting with ``.`` or ``_`` (uploads in
    flight), reads every other file once, and splits lines at CRLF, CR or LF.
    Lines are repaired to valid UTF-8. Each row carries its file's path and
    modification time. ``newer_than`` (a timestamp string) leaves out files
    modified before it, the way a directory job started at that time does.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(directory).select(
        F.make_valid_utf8(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modificationTime"),
    )
    if newer_than is not None:
        lines = lines.where(F.col("modificationTime") >= F.lit(newer_than).cast("timestamp"))
    return lines
