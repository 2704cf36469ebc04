"""Joins against small, derived tables with a checked size.

Per-partition or per-topic summaries (first offsets, latest commits, log
bounds) are tiny next to the records they annotate. They are broadcast only
after their row count is checked against a bound; above it the join stays a
shuffle join, which adaptive execution can still split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven small."""
    small = small.persist()  # counted here and joined later, but computed once
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
