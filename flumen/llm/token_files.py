"""Packed rows of token ids, ready to be written and read as a matrix.

Every task packs the documents it reads, a bounded number of ids at a time, so
nothing is shuffled. Pieces go, longest first, to the row with the least room
that still fits them; a segment tree over the amounts of room finds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import read_table
from flumen.llm.tokens import ID_BYTES, encoder, read_vocabulary

CAPACITY = 4096
#: Ids that a task packs together.
IDS_TOGETHER = 4_000_000


class RoomTree:
    """Open rows by the room they have left; finds the least room that fits in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A row with the least room of at least this length, and that room."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # nothing more to the right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, pieces taken longest first."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(i)
        tree.add(row, room - lengths[i])
    return rows


def _packer(vocabulary: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    width = capacity * ID_BYTES

    def rows_of(pieces: list[tuple]) -> pd.DataFrame:
        out = []
        for row in best_fit([len(p[3]) // ID_BYTES for p in pieces], capacity):
            parts = [pieces[i] for i in row]
            ends = np.cumsum([0] + [len(p[3]) // ID_BYTES for p in parts])
            ids = np.frombuffer(b"".join(p[3] for p in parts).ljust(width, b"\0"), "<u4").astype("<u2")
            out.append((ids.tobytes(), ends.tolist(), ends[:-1].tolist(), [p[0] for p in parts], [p[1] for p in parts], [p[2] for p in parts]))
        return pd.DataFrame(out, columns=["ids", "segment_ends", "position_resets", "doc_ids", "pieces", "starts"])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            doc_ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            for doc_id, ids in zip(doc_ids, encoder(vocabulary).encode(batch["text"]), strict=True):
                waiting += [(doc_id, n, at // ID_BYTES, ids[at : at + width]) for n, at in enumerate(range(0, len(ids), width))]
                size += len(ids) // ID_BYTES
                if size >= IDS_TOGETHER:
                    yield rows_of(waiting)
                    waiting, size = [], 0
        if waiting:
            yield rows_of(waiting)

    return packed


def packed_rows(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of all documents in rows of equal width.

    ``documents`` has doc_id and text; other columns are ignored. Returns
    sequence_id; ids, ``capacity`` little-endian unsigned 16-bit ids, zeros
    after the last segment, so the rows one below another are the id matrix;
    segment_ends, the cumulative segment lengths from 0; position_resets, where
    positions start again from 0; and per segment doc_ids, pieces and starts (the
    document's ids before it). Longer documents are cut, and their pieces in
    order give back all their ids. Null and empty texts have the end id alone;
    repeated rows are packed as often as they stand there.
    """
    schema = "ids binary, segment_ends array<int>, position_resets array<int>, doc_ids array<long>, pieces array<int>, starts array<long>"
    rows = documents.select("doc_id", "text").mapInPandas(_packer(vocabulary, capacity), schema)
    return rows.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def token_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all stored documents in rows of 4096."""
    return packed_rows(read_table(spark, base_dir, "documents"), read_vocabulary())
