"""A wide-column cell table stored as Parquet, with last-write-wins reads.

Every put is kept as a stored version under ``<root>/<table>/batch_id=<k>``.
A batch is written with dynamic partition overwrite, so replaying it replaces
its own versions and changes nothing else. Readers reduce the versions of each
cell to the newest one by write sequence (partition, offset), so clocks and
replayed batches don't matter. Versions stored without a sequence are older than
every put; among them the greatest version time wins, then the value bytes.

``merge`` moves the versions of finished batches into files sorted by row key, so
reads open few files however many batches there were, and a scan of some rows
skips the files of the others.

Existing versions kept elsewhere (for example an exported store) can be passed
as ``base``; they are read in place, never copied.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from flumen.operators.cells import current_cells, rows_with_cells
from flumen.sinks import fs
from flumen.sinks.generations import finish, last_finished, merged, switch

STORED_CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", BinaryType()),
        StructField("version", TimestampType()),
        StructField("seq_partition", IntegerType()),
        StructField("seq_offset", LongType()),
        StructField("batch_id", LongType()),
    ]
)

TABLE_MARKER = "_table.json"


class CellTable:
    """One wide-column table under a store root."""

    def __init__(self, spark: SparkSession, root: str, name: str, base: DataFrame | None = None):
        self.spark = spark
        self.name = name
        self.path = os.path.join(root, name)
        self.base = base

    def exists(self) -> bool:
        return fs.exists(self.spark, os.path.join(self.path, TABLE_MARKER))

    def ensure(self) -> bool:
        """Create the table when it is missing; leave an existing one untouched.

        Returns True when the table was created by this call.
        """
        if self.exists():
            return False
        fs.mkdirs(self.spark, self.path)
        marker = {"table": self.name, "schema": json.loads(STORED_CELL_SCHEMA.json())}
        fs.write_text_atomic(self.spark, os.path.join(self.path, TABLE_MARKER), json.dumps(marker))
        return True

    def put(self, cells: DataFrame, batch_id: int, version: F.Column | None = None) -> None:
        """Store one batch of puts as new versions.

        ``cells`` has ``row_key, family, qualifier, value`` (text) and the write
        sequence ``partition, offset``; rows carrying a ``batch_id`` keep it.
        Batches are numbered in the order they are written. All puts of a write share ``version`` (default: the time of the write).
        Any failing task fails the batch.
        """
        if not self.exists():
            raise FileNotFoundError(f"cell table {self.name!r} does not exist under {self.path}")
        stamp = version if version is not None else F.current_timestamp()
        tag = F.col("batch_id") if "batch_id" in cells.columns else F.lit(int(batch_id))
        rows = cells.select(
            "row_key",
            "family",
            "qualifier",
            F.col("value").cast("binary").alias("value"),
            stamp.alias("version"),
            F.col("partition").cast("int").alias("seq_partition"),
            F.col("offset").cast("long").alias("seq_offset"),
            tag.cast("long").alias("batch_id"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )
        finish(self.spark, self.path, batch_id)

    def merge(self, least_batches: int = 1) -> bool:
        """Sort the versions of finished batches into common files, once there are ``least_batches`` new ones.

        Readers go over to the new files when they are complete. Returns whether
        there was something to merge.
        """
        last = last_finished(self.spark, self.path)
        if last - merged(self.spark, self.path)["last"] < least_batches:
            return False
        folder = os.path.join(f"{self.path}.merged", uuid.uuid4().hex[:12])
        order = ["row_key", "family", "qualifier", "seq_partition", "seq_offset"]
        rows = self._stored().where(F.col("batch_id") <= last)
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
        switch(self.spark, self.path, last=last, folder=folder)
        return True

    def has_puts(self) -> bool:
        return last_finished(self.spark, self.path) >= 0

    def versions(self) -> DataFrame:
        """Every stored version, including the ``base`` versions."""
        stored = self._stored()
        if self.base is None:
            return stored
        base = self.base.select(
            "row_key",
            "family",
            "qualifier",
            "value",
            "version",
            F.lit(None).cast("int").alias("seq_partition"),
            F.lit(None).cast("long").alias("seq_offset"),
            F.lit(None).cast("long").alias("batch_id"),
        )
        return base.unionByName(stored)

    def _stored(self) -> DataFrame:
        state = merged(self.spark, self.path)
        names = [n for n in fs.list_names(self.spark, self.path) if n.startswith("batch_id=")]
        if not names:
            return self.spark.createDataFrame([], STORED_CELL_SCHEMA)
        new = self.spark.read.schema(STORED_CELL_SCHEMA).parquet(self.path).where(F.col("batch_id") > state["last"])
        return new.unionByName(self.spark.read.schema(STORED_CELL_SCHEMA).parquet(state["folder"])) if "folder" in state else new

    def current(self, as_of: str | None = None, prefix: str | None = None) -> DataFrame:
        """The newest value of every cell: ``row_key, family, qualifier, value, version``.

        ``as_of`` (a timestamp string) shows the table as it stood then;
        ``prefix`` keeps the rows whose key starts with it. Both filters are
        applied to the stored versions, so they reach the Parquet scan.
        """
        versions = self.versions()
        if as_of is not None:
            versions = versions.where(F.col("version") <= F.lit(as_of).cast("timestamp"))
        if prefix is not None:
            versions = versions.where(F.col("row_key").startswith(prefix))
        order = F.struct("seq_partition", "seq_offset", "version", "value")
        return current_cells(versions, order=order)

    def scan(self, as_of: str | None = None, prefix: str | None = None) -> DataFrame:
        """One row per row key with ``cells``, a map from ``family:qualifier`` to value."""
        return rows_with_cells(self.current(as_of=as_of, prefix=prefix))
