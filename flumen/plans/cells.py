"""Wide-column jobs: loading topics into cell tables, scans and version summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.operators import cells as cel
from flumen.operators.batches import offset_ranges
from flumen.plans import sqltext as q
from flumen.plans.common import distinct_topic_records, job_settings, read_table, scratch_dir
from flumen.sinks.cells import CellTable
from flumen.sinks.tables import write_batch
from flumen.sources.topics import distinct_records, read_records
from flumen.streaming.checkpoint import bind_output
from flumen.streaming.replay import CappedReplay

CELL = ["row_key", "family", "qualifier"]
MERGE_EVERY = 20  # batches of puts between merges of a table's files
AS_OF = "2026-03-08T00:00:00Z"  # UTC


def stored_versions(
    spark: SparkSession, base_dir: str, table: str | None = None, distinct: bool = True
) -> DataFrame:
    """Stored cell versions, optionally of one table.

    Exact repeats are removed when ``distinct``; views of the newest value skip
    that shuffle, since a repeat never changes a maximum.
    """
    versions = read_table(spark, base_dir, "wide_cells")
    if table is not None:
        versions = versions.where(F.col("table_name") == table)
    return cel.distinct_versions(versions) if distinct else versions


def cell_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell: versions, stored rows, first and last version, and ties at the last."""
    return cel.version_summary(stored_versions(spark, base_dir))


def cell_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: row keys, cells and stored versions."""
    return cel.table_counts(stored_versions(spark, base_dir))


def cells_as_of(spark: SparkSession, base_dir: str, table: str = "msg_cells", as_of: str = AS_OF) -> DataFrame:
    """Table ``table`` as it stood at ``as_of``."""
    current = cel.cells_as_of(stored_versions(spark, base_dir, table, distinct=False), as_of)
    return current.select(*CELL, "value", "version")


def row_prefix_scan(spark: SparkSession, base_dir: str, table: str = "kv_cells", prefix: str = "p-dev-") -> DataFrame:
    """Current cells of the rows of ``table`` whose key starts with ``prefix`` (bytes, case-sensitive)."""
    versions = stored_versions(spark, base_dir, table, distinct=False).where(F.col("row_key").startswith(prefix))
    return cel.current_cells(versions).select(*CELL, "value")


def row_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of every table with its current cells as a ``family:qualifier`` map."""
    current = cel.current_cells(stored_versions(spark, base_dir, distinct=False), group=["table_name"])
    return cel.rows_with_cells(current, group=["table_name"])


def inspect_table(spark: SparkSession, base_dir: str, job: str = "inspect", rows: int = 10, store: str | None = None) -> DataFrame:
    """Ensure the job's table exists, then show its first rows (key byte order) and its row count."""
    name = job_settings(spark, base_dir, job).target_table or "msg_cells"
    base = stored_versions(spark, base_dir, name, distinct=False)
    table = CellTable(spark, store or scratch_dir(spark, "cell-store"), name, base=base)
    table.ensure()
    current = table.current()
    first = cel.rows_with_cells(current).orderBy("row_key").limit(rows)
    total = current.select(F.count_distinct("row_key")).scalar()
    return first.select("row_key", "cells", total.alias("total_rows"))


def ensure_table(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Create missing cell tables and show that a second call leaves them and their cells unchanged.

    Tables are those of the stored cells, which are read in place, and those the
    jobs write. The first pass creates them; the second pass finds them all. One
    row per table: whether each pass created it and its cell count after each
    pass.
    """
    store = store or scratch_dir(spark, "cell-store")
    versions = stored_versions(spark, base_dir, distinct=False)
    configured = read_table(spark, base_dir, "job_settings").select(F.col("target_table").alias("table_name"))
    # Table names are a handful of catalog entries, read on the driver.
    names = sorted(
        r["table_name"]
        for r in versions.select("table_name").union(configured).where(F.col("table_name").isNotNull()).distinct().collect()
    )
    tables = [CellTable(spark, store, name) for name in names]

    def count_cells() -> dict[str, int]:
        """Current cells of all tables, counted in one scan of the stored cells, and of what was put into the tables."""
        cells = versions.select("table_name", *CELL)
        for table in tables:
            if table.has_puts():
                cells = cells.union(table.versions().select(F.lit(table.name), *CELL))
        return {r["table_name"]: r["count"] for r in cells.distinct().groupBy("table_name").count().collect()}

    created = [table.ensure() for table in tables]
    before = count_cells()
    again = [table.ensure() for table in tables]
    after = count_cells()
    report = [(name, *made, before.get(name, 0), after.get(name, 0)) for name, *made in zip(names, created, again, strict=True)]
    return spark.createDataFrame(
        report, "table_name string, created boolean, created_again boolean, cells_before long, cells_after long"
    )


def cell_upsert(spark: SparkSession, base_dir: str, topics=("meter-readings",), store: str | None = None) -> DataFrame:
    """Merge time-and-offset puts from a topic into stored table msg_cells; the newest write wins."""
    base = stored_versions(spark, base_dir, "msg_cells", distinct=False)
    table = CellTable(spark, store or scratch_dir(spark, "cell-store"), "msg_cells", base=base)
    table.ensure()
    puts = cel.time_offset_cells(distinct_topic_records(spark, base_dir, topics, columns=["timestamp", "value"]))
    table.put(puts, batch_id=0)
    return table.current().select(*CELL, "value")


def keyed_pairs_to_cells(spark: SparkSession, base_dir: str, job: str = "kv-bulk", store: str | None = None) -> DataFrame:
    """Bulk-load keyed messages as prefixed rows; the greatest (partition, offset) wins."""
    s = job_settings(spark, base_dir, job)
    table = CellTable(spark, store or scratch_dir(spark, "cell-store"), s.target_table or "kv_cells")
    table.ensure()
    records = distinct_topic_records(spark, base_dir, s.topics, columns=["key", "value"])
    puts = cel.keyed_cells(records, prefix=s.row_prefix or "p", family=s.family or "f", qualifier=s.qualifier or "q")
    table.put(puts, batch_id=0)
    return table.current().select(*CELL, "value")


def cell_handler(table: CellTable, shape, ranges_path: str):
    """Per batch: puts into ``table``, made of records by ``shape``, and the offsets read. Runs on a replay or on a live stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = distinct_records(batch).persist()
        try:
            table.put(shape(records), batch_id)
            ranges = offset_ranges(records.withColumn("batch_id", F.lit(batch_id).cast("long")))
            write_batch(ranges.drop("batch_id"), ranges_path, batch_id)
        finally:
            records.unpersist()
        table.merge(MERGE_EVERY)

    return handle


def _topic_to_table(spark: SparkSession, base_dir: str, job: str, shape, work: str | None) -> DataFrame:
    s = job_settings(spark, base_dir, job)
    work = work or scratch_dir(spark, job)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    bind_output(spark, output, checkpoint)
    table = CellTable(spark, os.path.join(output, "store"), s.target_table)
    table.ensure()

    handler = cell_handler(table, lambda records: shape(records, s), os.path.join(output, "ranges"))
    CappedReplay(spark, read_records(spark, base_dir, s.topics), checkpoint, cap=s.cap).run(handler)
    return table.current().select(*CELL, "value")


def topic_to_cells(spark: SparkSession, base_dir: str, job: str = "cells-time", work: str | None = None) -> DataFrame:
    """Load each non-empty message into cell f:v keyed by record time and offset."""

    def shape(records: DataFrame, s) -> DataFrame:
        return cel.time_offset_cells(records, family=s.family or "f", qualifier=s.qualifier or "v")

    return _topic_to_table(spark, base_dir, job, shape, work)


def topic_to_second_cells(spark: SparkSession, base_dir: str, job: str = "cells-second", work: str | None = None) -> DataFrame:
    """Store rendered records in cell f1:messages, one row per second of record time."""

    def shape(records: DataFrame, s) -> DataFrame:
        return cel.second_cells(records, family=s.family or "f1", qualifier=s.qualifier or "messages")

    return _topic_to_table(spark, base_dir, job, shape, work)


def to_cells(spark: SparkSession, base_dir: str, topics=("meter-readings",)) -> DataFrame:
    """One cell put per non-empty record, with its write sequence."""
    return cel.time_offset_cells(distinct_topic_records(spark, base_dir, topics, columns=["timestamp", "value"]))


def second_cell_collisions(spark: SparkSession, base_dir: str, topics=("order-events",)) -> DataFrame:
    """Seconds shared by several records, and how many writes a second-keyed table hides."""
    return cel.key_collisions(cel.second_cells(distinct_topic_records(spark, base_dir, topics)))


def time_offset_collisions(spark: SparkSession, base_dir: str, topics=("meter-readings",)) -> DataFrame:
    """Time-and-offset row keys shared by several non-empty records."""
    puts = cel.time_offset_cells(distinct_topic_records(spark, base_dir, topics, columns=["timestamp", "value"]))
    return cel.key_collisions(puts).select("row_key", "records")


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.
_P = '"partition"'
_O = '"offset"'
_CELLS = "cells AS (SELECT DISTINCT * FROM wide_cells)"


def _current_sql(where: str) -> str:
    return f"""
cur AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                       ORDER BY version DESC, "value" DESC) AS rn
          FROM cells WHERE {where}) WHERE rn = 1)"""


CELL_VERSIONS_SQL = f"""
WITH {_CELLS},
m AS (SELECT *, max(version) OVER (PARTITION BY table_name, row_key, family, qualifier) AS mv FROM cells)
SELECT table_name, row_key, family, qualifier, count(DISTINCT version) AS versions, count(*) AS stored,
       min(version) AS first_version, max(version) AS last_version,
       count(*) FILTER (WHERE version = mv) >= 2 AS tied
FROM m GROUP BY table_name, row_key, family, qualifier
"""

CELL_ROW_COUNTS_SQL = f"""
WITH {_CELLS}
SELECT table_name, count(DISTINCT row_key) AS rows,
       count(DISTINCT (row_key, family, qualifier)) AS cells, count(*) AS versions
FROM cells GROUP BY table_name
"""

CELLS_AS_OF_SQL = f"""
WITH {_CELLS}, {_current_sql("table_name = 'msg_cells' AND version <= TIMESTAMPTZ '2026-03-08 00:00:00+00'")}
SELECT row_key, family, qualifier, {q.utf8_repair('"value"')} AS "value", version FROM cur
"""

ROW_PREFIX_SCAN_SQL = f"""
WITH {_CELLS}, {_current_sql("table_name = 'kv_cells' AND starts_with(row_key, 'p-dev-')")}
SELECT row_key, family, qualifier, {q.utf8_repair('"value"')} AS "value" FROM cur
"""

_MS = q.epoch_ms('"timestamp"')

_TIME_OFFSET_PUTS = f"""
recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'meter-readings'),
puts AS (SELECT CAST({_MS} AS VARCHAR) || '_' || CAST({_O} AS VARCHAR) AS row_key, 'f' AS family,
                'v' AS qualifier, {q.utf8_repair('"value"')} AS "value", topic, {_P}, {_O}
         FROM recs WHERE "value" IS NOT NULL AND octet_length("value") > 0)"""


def _winners(source: str) -> str:
    return f"""
SELECT row_key, family, qualifier, "value" FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY {_P} DESC, {_O} DESC) AS rn
  FROM {source}) WHERE rn = 1"""


TO_CELLS_SQL = f"""
WITH {_TIME_OFFSET_PUTS}
SELECT row_key, family, qualifier, "value", topic, {_P}, {_O} FROM puts
"""

TOPIC_TO_CELLS_SQL = f"""
WITH {_TIME_OFFSET_PUTS}
{_winners("puts")}
"""

TIME_OFFSET_COLLISIONS_SQL = f"""
WITH {_TIME_OFFSET_PUTS}
SELECT row_key, count(*) AS records FROM puts GROUP BY row_key HAVING count(*) >= 2
"""

CELL_UPSERT_SQL = f"""
WITH {_CELLS}, {_current_sql("table_name = 'msg_cells'")}, {_TIME_OFFSET_PUTS},
won AS ({_winners("puts")})
SELECT row_key, family, qualifier, "value" FROM won
UNION ALL
SELECT row_key, family, qualifier, {q.utf8_repair('"value"')} AS "value" FROM cur
WHERE (row_key, family, qualifier) NOT IN (SELECT row_key, family, qualifier FROM won)
"""

_SECOND_PUTS = f"""
recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'order-events'),
puts AS (SELECT CAST(epoch_us("timestamp") // 1000000 AS VARCHAR) AS row_key, 'f1' AS family,
                'messages' AS qualifier,
                'ConsumerRecord(topic = ' || topic || ', partition = ' || CAST({_P} AS VARCHAR)
                || ', offset = ' || CAST({_O} AS VARCHAR) || ', timestamp = ' || CAST({_MS} AS VARCHAR)
                || ', key = ' || coalesce({q.utf8_repair('"key"')}, 'null')
                || ', value = ' || coalesce({q.utf8_repair('"value"')}, 'null') || ')' AS "value",
                topic, {_P}, {_O}
         FROM recs)"""

TOPIC_TO_SECOND_CELLS_SQL = f"""
WITH {_SECOND_PUTS}
{_winners("puts")}
"""

SECOND_CELL_COLLISIONS_SQL = f"""
WITH {_SECOND_PUTS},
r AS (SELECT *, count(*) OVER (PARTITION BY row_key) AS records,
             row_number() OVER (PARTITION BY row_key ORDER BY {_P} DESC, {_O} DESC) AS rn FROM puts)
SELECT row_key, records, records - 1 AS hidden, {_P} AS winner_partition, {_O} AS winner_offset
FROM r WHERE rn = 1 AND records >= 2
"""

KEYED_PAIRS_TO_CELLS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'meter-readings'),
d AS (SELECT {q.utf8_repair('"key"')} AS k, {q.utf8_repair('"value"')} AS v, {_P}, {_O} FROM recs
      WHERE "key" IS NULL OR "value" IS NOT NULL),
puts AS (SELECT CASE WHEN k IS NULL THEN 'pkafka empty message' ELSE 'p-' || k END AS row_key,
                'f' AS family, 'q' AS qualifier,
                CASE WHEN k IS NULL THEN '0' ELSE k || '--|--' || v END AS "value", {_P}, {_O}
         FROM d)
{_winners("puts")}
"""
