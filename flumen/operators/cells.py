"""Wide-column cells: shaping puts, last-write-wins views, scans and version summaries.

A cell is (row_key, family, qualifier) inside a table. Every put is kept as a
stored version; readers see the greatest version of each cell, ties broken by
the write order and finally by the greatest value bytes. Reductions to the
current cell are partial aggregates, so a hot row costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flumen.functions.keys import render_record, second_key, time_offset_key
from flumen.functions.text import decoded

CELL = ["row_key", "family", "qualifier"]


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Stored versions with exact repeats removed."""
    return versions.distinct()


def current_cells(versions: DataFrame, group: list[str] | None = None, order: Column | None = None) -> DataFrame:
    """The current value of every cell: ``*group, row_key, family, qualifier, value, version``.

    ``order`` ranks versions of one cell (default: version, then value bytes);
    the greatest wins. ``value`` is decoded as UTF-8 with U+FFFD for invalid bytes.
    """
    keys = [*(group or []), *CELL]
    rank = order if order is not None else F.struct("version", "value")
    reduced = versions.groupBy(*keys).agg(
        F.max_by(F.struct("value", "version"), rank).alias("cur")
    )
    return reduced.select(
        *keys, decoded(F.col("cur.value")).alias("value"), F.col("cur.version").alias("version")
    )


def cells_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """Cells as they stood at ``as_of``: greatest version at or before it.

    Cells with no version by then are absent. The time filter reaches the scan.
    """
    at = F.lit(as_of).cast("timestamp")
    return current_cells(versions.where(F.col("version") <= at))


def rows_with_cells(current: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per row key with ``cells``, a map from ``family:qualifier`` to value."""
    keys = [*(group or []), "row_key"]
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return current.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("cells")
    )


def version_summary(versions: DataFrame) -> DataFrame:
    """Per cell: distinct version times, stored rows, first and last version, and ties at the last.

    Two aggregations: rows per (cell, version) first, then per cell, so even a
    cell with millions of versions reduces inside every task before shuffling.
    """
    keys = ["table_name", *CELL]
    per_version = versions.groupBy(*keys, "version").agg(F.count(F.lit(1)).alias("rows"))
    return per_version.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").cast("long").alias("stored"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        (F.max_by("rows", "version") >= 2).alias("tied"),
    )


def table_counts(versions: DataFrame) -> DataFrame:
    """Per table: distinct row keys, distinct cells and stored versions."""
    return versions.groupBy("table_name").agg(
        F.count_distinct("row_key").alias("rows"),
        F.count_distinct(*CELL).alias("cells"),
        F.count(F.lit(1)).alias("versions"),
    )


def time_offset_cells(records: DataFrame, family: str = "f", qualifier: str = "v") -> DataFrame:
    """One put per non-empty record: row ``<epoch ms>_<offset>``, fixed family and qualifier.

    Keeps the record's topic, partition and offset as its write sequence.
    """
    kept = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    return kept.select(
        time_offset_key("timestamp", "offset").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        decoded("value").alias("value"),
        "topic",
        "partition",
        "offset",
    )


def second_cells(
    records: DataFrame, family: str = "f1", qualifier: str = "messages", clock: Column | None = None
) -> DataFrame:
    """One put per record: row = epoch second of ``clock`` (default the record time), value = rendered record."""
    clock_col = clock if clock is not None else F.col("timestamp")
    return records.select(
        second_key(clock_col).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        render_record().alias("value"),
        "topic",
        "partition",
        "offset",
    )


def keyed_cells(records: DataFrame, prefix: str = "p", family: str = "f", qualifier: str = "q") -> DataFrame:
    """Puts for keyed messages: row ``<prefix>-<key>``, value ``<key>--|--<value>``.

    A null key puts row ``<prefix>kafka empty message`` with value ``0``; a
    keyed record with a null value is skipped. The empty key is kept.
    """
    key = decoded("key")
    value = decoded("value")
    kept = records.where(F.col("key").isNull() | F.col("value").isNotNull())
    row_key = F.when(F.col("key").isNull(), F.lit(f"{prefix}kafka empty message")).otherwise(
        F.concat(F.lit(f"{prefix}-"), key)
    )
    cell_value = F.when(F.col("key").isNull(), F.lit("0")).otherwise(
        F.concat(key, F.lit("--|--"), value)
    )
    return kept.select(
        row_key.alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        cell_value.alias("value"),
        "topic",
        "partition",
        "offset",
    )


def last_put_wins(puts: DataFrame) -> DataFrame:
    """Of puts to one cell, keep the one from the greatest (partition, offset)."""
    reduced = puts.groupBy(*CELL).agg(
        F.max_by("value", F.struct("partition", "offset")).alias("value")
    )
    return reduced.select(*CELL, "value")


def key_collisions(puts: DataFrame) -> DataFrame:
    """Row keys shared by two or more puts, with the winning (greatest) partition and offset."""
    return (
        puts.groupBy("row_key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max(F.struct("partition", "offset")).alias("winner"),
        )
        .where(F.col("records") >= 2)
        .select(
            "row_key",
            "records",
            (F.col("records") - 1).alias("hidden"),
            F.col("winner.partition").alias("winner_partition"),
            F.col("winner.offset").alias("winner_offset"),
        )
    )
