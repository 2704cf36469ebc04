"""Removal of long byte strings that occur more than once in a corpus.

A suffix array sorts all suffixes; equal neighbours are repeats. Here suffixes
are ordered only as far as the threshold length, most significant part first,
and a group that can't hold a repeat any more is left out of the next pass:

1. Every window of ``MIN_BYTES`` bytes is filed under its core, the part of
   ``CORE_BYTES`` bytes with the smallest hash. Equal windows have equal cores
   at equal places, and neighbouring windows mostly share one, so one row
   stands for a run of windows. Rows are sorted by core, then by the whole
   stretch that their windows cover. Equal neighbours are repeats as a whole.
   Runs that share only the core with others go on to the next pass.
2. The windows of those runs are sorted one by one.

Copies within a batch of rows are settled before the shuffle, so a passage that
stands in every document reaches the sort once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table, row_key
from flumen.llm.hashing import mix, range_hashes, running_sums, window_hashes

MIN_BYTES = 200
CORE_BYTES = 64
_CORES = MIN_BYTES - CORE_BYTES + 1
_U = np.uint64
_PLACE_BITS = 24

_ROWS = "core long, stretch long, row_key long, place long, known boolean"


def _encoded(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "replace")


def _runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Core hash, stretch hash and place of each run of windows with one core."""
    windows = len(text) - MIN_BYTES + 1
    sums = running_sums(text)
    cores = window_hashes(sums, CORE_BYTES)
    at = np.empty(windows, np.int64)
    piece = (1 << _PLACE_BITS) - _CORES
    for first in range(0, windows, piece):
        count = min(piece, windows - first)
        # The smallest hash of each window, with its place in the low bits: the leftmost wins a tie.
        part = cores[first : first + count + _CORES - 1]
        least = (part & ~_U((1 << _PLACE_BITS) - 1)) | np.arange(len(part), dtype=_U)
        span = 1
        while 2 * span <= _CORES:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:count], least[_CORES - span : _CORES - span + count])
        at[first : first + count] = (least & _U((1 << _PLACE_BITS) - 1)).astype(np.int64) + first
    new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((new[1:], [windows])) - 1
    core = at[new]
    stretch = mix(range_hashes(sums, new, last + MIN_BYTES) + (core - new).astype(_U))
    return cores[core], stretch, new << 8 | (last - new)


def _settled(core: np.ndarray, stretch: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """Rows to sort. Of equal stretches in this batch all but one get a core of their own, as they are known to repeat."""
    _, first, back, count = np.unique(core ^ stretch, return_index=True, return_inverse=True, return_counts=True)
    known = count[back] > 1
    others = known.copy()
    others[first] = False
    core = np.where(others, mix(keys.view(_U) + mix(places.view(_U))), core)
    return pd.DataFrame({"core": core.view(np.int64), "stretch": stretch.view(np.int64), "row_key": keys, "place": places, "known": known})


def _joined(parts: list[tuple[np.ndarray, ...]], keys: list[int]) -> Iterator[pd.DataFrame]:
    if parts:
        core, stretch, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        yield _settled(core, stretch, np.repeat(np.array(keys, np.int64), [len(p[0]) for p in parts]), places.astype(np.int64))


def _first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [_encoded(t) for t in batch["text"]]
        long = [i for i, t in enumerate(texts) if len(t) >= MIN_BYTES]
        yield from _joined([_runs(texts[i]) for i in long], [batch["row_key"].iloc[i] for i in long])


def _starts(places: np.ndarray) -> np.ndarray:
    """Starts of all windows of the runs at these places."""
    first, more = places >> 8, places & 255
    ends = np.cumsum(more + 1)
    return np.arange(ends[-1]) - np.repeat(ends - more - 1, more + 1) + np.repeat(first, more + 1)


def _second_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for text, places in zip(batch["text"], batch["open"], strict=True):
            starts = np.unique(_starts(np.asarray(places, np.int64)))
            hashes = range_hashes(running_sums(_encoded(text)), starts, starts + MIN_BYTES)
            parts.append((hashes, np.zeros_like(hashes), starts << 8))
        yield from _joined(parts, list(batch["row_key"]))


def _sorted(rows: DataFrame) -> DataFrame:
    """Per text the places that repeat, and those that share only their core with others."""
    order = Window.partitionBy("core").orderBy("stretch")
    before, after = F.lag("stretch").over(order), F.lead("stretch").over(order)
    marked = rows.select("row_key", "place", "stretch", "known", before.alias("before"), after.alias("after"))
    repeats = F.expr("known or before <=> stretch or after <=> stretch")
    differs = F.expr("coalesce(before != stretch, false) or coalesce(after != stretch, false)")
    marked = marked.select("row_key", "place", repeats.alias("repeats"), differs.alias("differs")).where("repeats or differs")
    listed = {x: F.collect_list(F.when(F.col(x), F.col("place"))) for x in ("repeats", "differs")}
    return marked.groupBy("row_key").agg(listed["repeats"].alias("repeated"), listed["differs"].alias("open"))


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, runs, windows in zip(batch["text"], batch["runs"], batch["windows"], strict=True):
            data = _encoded(text)
            places = np.concatenate([np.asarray(x, np.int64) for x in (runs, windows) if x is not None and len(x)] or [np.empty(0, np.int64)])
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, places >> 8, 1)
            np.add.at(edges, (places >> 8) + (places & 255) + MIN_BYTES, -1)
            gone = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
            turns = np.flatnonzero(gone[1:] != gone[:-1])
            out.append((turns[::2].tolist(), turns[1::2].tolist(), np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes(), len(data)))
        starts, ends, kept, sizes = zip(*out, strict=True) if out else ((), (), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "starts": starts, "ends": ends, "kept": kept})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cuts every byte covered by a string of ``MIN_BYTES`` bytes that also starts elsewhere.

    ``documents`` has doc_id and text; other columns are ignored. Strings are
    judged on the input, in UTF-8, and never reach across documents. Returns
    doc_id, n_bytes, starts and ends of the removed runs, and kept, the bytes
    that remain. Null and short texts lose nothing. Repeated rows are copies of
    each other and lose everything if they are long enough.
    """
    texts = documents.select(row_key().alias("row_key"), "doc_id", "text")
    runs = checkpointed(_sorted(texts.select("row_key", "text").mapInPandas(_first_pass, _ROWS)))
    # With the same columns as below, so that Spark deals the texts out once for both.
    again = texts.join(runs.where(F.size("open") > 0).select("row_key", "open"), "row_key").select("row_key", "doc_id", "text", "open")
    windows = _sorted(again.mapInPandas(_second_pass, _ROWS))
    found = texts.join(runs.select("row_key", F.col("repeated").alias("runs")), "row_key", "left").join(windows.select("row_key", F.col("repeated").alias("windows")), "row_key", "left")
    return found.select("doc_id", "text", "runs", "windows").mapInPandas(_removed, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each stored document without repeated passages, as counts and a digest."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    gone = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return left.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
