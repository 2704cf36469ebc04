"""Jobs whose output holds maps or an open choice of rows, checked against DuckDB."""

from __future__ import annotations

from collections import Counter

from flumen.plans import batches, cells, sqltext
from tests.helpers import duckdb_rows, rows_of

CURRENT_CELLS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY version DESC, "value" DESC) AS rn
    FROM wide_cells) WHERE rn = 1)
SELECT table_name, row_key,
       list_sort(list(family || ':' || qualifier || '=' || {sqltext.utf8_repair('"value"')})) AS cells
FROM cur GROUP BY table_name, row_key
"""


def _flatten(rows):
    return Counter(
        (r[0], r[1], tuple(sorted(f"{k}={v}" for k, v in r[2].items()))) for r in rows
    )


def test_row_scan_maps(spark, sf001):
    got = _flatten(cells.row_scan(spark, sf001).collect())
    _, want = duckdb_rows(sf001, CURRENT_CELLS_SQL)
    assert got == Counter((t, k, tuple(c)) for t, k, c in want)


def test_inspect_table_first_rows(spark, sf001, work):
    rows = cells.inspect_table(spark, sf001, store=work).collect()
    _, want = duckdb_rows(sf001, CURRENT_CELLS_SQL + " ORDER BY row_key")
    msg = sorted(((k, tuple(c)) for t, k, c in want.elements() if t == "msg_cells"))
    assert [r.row_key for r in rows] == [k for k, _ in msg[:10]]
    assert {r.total_rows for r in rows} == {len(msg)}
    flat = {r.row_key: tuple(sorted(f"{k}={v}" for k, v in r.cells.items())) for r in rows}
    assert flat == dict(msg[:10])


def test_batch_preview_rows_are_true_counts(spark, sf001):
    preview = rows_of(batches.batch_preview(spark, sf001))
    counts = rows_of(batches.batch_word_counts(spark, sf001, ("word-feed", "app-logs"), 2000))
    assert all(counts[row] == 1 for row in preview)
    per_batch = Counter(b for b, _, _ in counts.elements())
    shown = Counter(b for b, _, _ in preview.elements())
    assert shown == Counter({b: min(10, n) for b, n in per_batch.items()})
