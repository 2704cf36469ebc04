"""Packing of token sequences by a linear program over their lengths.

How full the sequences get depends only on how many pieces there are of each
length, so the plan is made from that histogram, which has at most ``CAPACITY``
rows whatever the size of the corpus:

1. Long pieces, their lengths rounded up to a grid, are covered by patterns of
   lengths that fit one sequence. The linear program over all patterns is solved
   by multiplicative weights: lengths still short of cover become dearer, and a
   knapsack dynamic program finds the dearest pattern.
2. Patterns are used a whole number of times.
3. All other pieces go, longest first, to the fullest sequence they fit.

Sequences with equal contents are planned together. Spark then numbers the
pieces of each length, and the number tells a piece its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table
from flumen.llm.tokens import ID_BYTES, encoder, read_vocabulary

CAPACITY = 4096
#: Lengths in patterns are rounded up to multiples of this.
GRID = 32
#: Shorter pieces aren't part of patterns; they fill gaps.
LONG = CAPACITY // 8
ROUNDS = 3000
LEARNING_RATE = 0.1
#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 50_000


def _dearest(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is in the pattern of the highest total price."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fit = np.searchsorted(sizes, room, "right")
        worth = prices[:fit] + best[room - sizes[:fit]]
        i = int(worth.argmax())
        best[room], chosen[room] = max((best[room - 1], -1), (worth[i], i))
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return pattern


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, at most as often as the demand allows. Sizes rise and fit the capacity."""
    prices, cover = 1.0 / demand, np.zeros(len(sizes))
    use: dict[bytes, float] = defaultdict(float)
    for _ in range(rounds):
        pattern = _dearest(prices, sizes, capacity)
        share = pattern / demand
        step = 1 / share.max()
        use[pattern.tobytes()] += step
        cover += step * share
        prices *= np.exp(-LEARNING_RATE * step * share)
        prices /= prices.max()
    left, out = demand.copy(), []
    for key, times in sorted(use.items(), key=lambda x: (-x[1], x[0])):
        pattern = np.frombuffer(key, np.int64)
        inside = pattern > 0
        n = min(int(times / np.median(cover)), int((left[inside] // pattern[inside]).min()))
        if n > 0:
            left -= n * pattern
            out.append((pattern, n))
    return out


class _Sequences:
    """Groups of sequences with equal contents, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.by_room, self.rooms = capacity, defaultdict(list), 0

    def add(self, count: int, items: tuple, room: int) -> None:
        if count:
            self.by_room[room].append((count, items))
            self.rooms |= 1 << room

    def take(self, length: int) -> tuple[int, tuple, int] | None:
        """The fullest group with room for this length."""
        fit = self.rooms >> length
        if not fit:
            return None
        room = length + (fit & -fit).bit_length() - 1
        count, items = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return count, items, room


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for all pieces, given how many there are of each length from 1 to the capacity.

    Each row serves ``count`` pieces of one length, those numbered from ``first``
    on: they stand at ``offset`` in the sequences from ``sequence`` on, one in each.
    """
    left = dict(counts)
    packed = _Sequences(capacity)
    of_size: dict[int, list[int]] = defaultdict(list)
    for length in sorted(x for x in counts if x >= LONG):
        if -(-length // GRID) * GRID <= capacity:
            of_size[-(-length // GRID)].append(length)
    if of_size:
        sizes = np.array(sorted(of_size))
        demand = np.array([sum(counts[x] for x in of_size[s]) for s in sizes])
        for pattern, times in patterns(sizes, demand, capacity // GRID):
            groups = [(times, (), capacity)]
            for size in np.repeat(sizes, pattern):
                filled = []
                for count, items, room in groups:
                    while count:
                        length = of_size[size][-1]
                        n = min(count, left[length])
                        filled.append((n, (items, length, 1), room - length))
                        left[length] -= n
                        count -= n
                        if not left[length]:
                            of_size[size].pop()
                groups = filled
            for group in groups:
                packed.add(*group)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            count, items, room = packed.take(length) or (-(-n // (capacity // length)), (), capacity)
            each = room // length
            full = min(count, n // each)
            packed.add(full, (items, length, each), room - each * length)
            n -= full * each
            if full < count and n:
                packed.add(1, (items, length, n), room - n * length)
                full, n = full + 1, 0
            packed.add(count - full if items else 0, items, room)
    return _rows(packed)


def _rows(packed: _Sequences) -> pd.DataFrame:
    out, sequence, numbered = [], 0, defaultdict(int)
    for groups in packed.by_room.values():
        for count, items in groups:
            offset = 0
            while items:
                items, length, each = items
                for _ in range(each):
                    out.append((length, numbered[length], count, sequence, offset))
                    numbered[length] += count
                    offset += length
            sequence += count
    return pd.DataFrame(out, columns=["length", "first", "count", "sequence", "offset"], dtype="int64").sort_values(["length", "first"], ignore_index=True)


def _pieces(vocabulary: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(vocabulary).encode(batch["text"]), strict=True):
                for piece, start in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[start : start + capacity * ID_BYTES]
                    rows.append((doc_id, piece, start // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": batch["doc_id"].dtype})

    return cut


def _numbered(pieces: DataFrame, most: int) -> DataFrame:
    """Numbers the pieces of each length from 0. Lengths with many pieces are dealt over several tasks."""
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1 + most // NUMBERED_TOGETHER)).alias("part")
    dealt = pieces.select("*", part)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("number", number).join(sizes, ["length", "part"]).withColumn("number", F.col("before") + F.col("number") - 1).drop("part", "before")


def pack(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs the token ids of every document into as few sequences of at most ``capacity`` ids as it can.

    ``documents`` has doc_id and text; other columns are ignored. Only documents
    longer than a sequence are cut. Returns a row for each piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset. Null and empty texts are
    one piece with the end id alone; repeated rows are packed as often as they
    stand there; an empty table gives an empty result.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = checkpointed(documents.select("doc_id", "text").mapInPandas(_pieces(vocabulary, capacity), schema))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    places = plan(counts, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast({c: places[c].to_numpy() for c in places})
    bits = max(counts.values(), default=1).bit_length()

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        firsts = table["length"] << bits | table["first"]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("number").to_numpy()
            at = np.searchsorted(firsts, length << bits | number, "right") - 1
            yield batch.assign(sequence_id=table["sequence"][at] + number - table["first"][at], offset=table["offset"][at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _numbered(pieces, max(counts.values(), default=1)).select(*columns, "number").mapInPandas(placed, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packs all stored documents into training sequences."""
    return pack(read_table(spark, base_dir, "documents"), read_vocabulary())
