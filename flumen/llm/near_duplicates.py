"""Near-duplicate documents by fast similarity sketches.

A document is the set of its five-word shingles. The sketch fills its
coordinates in rounds: in each round every shingle is hashed into one bin, a
bin keeps the smallest value of the first round that reached it, and from round
``COORDINATES`` on every shingle goes to one fixed bin, so no coordinate stays
empty. Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the agreements concentrate around it.

Documents with equal sets form one class. Classes that agree in a whole band of
coordinates meet in a bucket, and links are confirmed on the full sets:

1. Each bucket picks as hub the class that meets most others in all buckets.
   Every member is compared with its hub: as many comparisons as members.
2. Members that this leaves in different components are compared with each
   other in blocks of bounded size. A block returns a spanning forest of its
   links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table, row_key
from flumen.llm.components import connected_components
from flumen.llm.hashing import mix, shingle_sets

BAND_ROWS = 4
BANDS = 24
COORDINATES = BAND_ROWS * BANDS
#: Two classes are linked if 100 * intersection >= PERCENT * union, unless the caller names another limit.
PERCENT = 85
#: Classes that one task compares with each other at a time.
BLOCK = 256
#: Shingles that a comparison of two blocks lays out at a time.
COLUMNS = 8192

_U = np.uint64


def sketch(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit shingles."""
    filled = np.zeros(coordinates, _U)
    empty = np.ones(coordinates, bool)
    step = max(1, coordinates * 6 // len(shingles))
    for first in range(0, 2 * coordinates, step):
        rounds = np.arange(first, min(first + step, 2 * coordinates), dtype=_U)[:, None]
        hashed = mix(shingles[None, :] + (rounds + _U(1)) * _U(0x9E3779B97F4A7C15))
        bins = np.where(rounds < coordinates, hashed % _U(coordinates), rounds % _U(coordinates)).ravel().astype(np.int64)
        values = ((rounds << _U(48)) | (mix(hashed) >> _U(16))).ravel()
        least = np.full(coordinates, _U(2**64 - 1))
        np.minimum.at(least, bins, values)
        new = empty & (least != _U(2**64 - 1))
        filled[new] = least[new]
        empty &= ~new
        if not empty.any():
            break
    return filled


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    rows = sketch(shingles).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=_U)
    for i in range(BAND_ROWS):
        total = mix(total * _U(0x9E3779B97F4A7C15) + rows[:, i])
    return total.view(np.int64)


def _class_key(shingles: np.ndarray) -> int:
    place = np.arange(1, len(shingles) + 1, dtype=_U)
    return int(mix(np.array([(mix(shingles + place)).sum() + _U(len(shingles))], _U)).view(np.int64)[0])


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = shingle_sets(batch["text"])
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "row_key": batch["row_key"], "n_shingles": [len(s) for s in sets],
            "set_key": pd.array([_class_key(s) if len(s) else None for s in sets], "Int64"),
            "bands": [band_hashes(s) if len(s) else None for s in sets],
        })


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"set_key": batch["set_key"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"])]})


def similar(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left + right - common)


def _linked_to_hub(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["shingles"], batch["hub_shingles"], strict=True):
            a, b = np.frombuffer(a, _U), np.frombuffer(b, _U)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            keep.append(bool(similar(int((b[at] == a).sum()), len(a), len(b), percent)))
        yield batch.loc[keep, ["set_key", "hub"]]


def _linked_in_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of a spanning forest between classes of one pair of blocks that have different components."""
    group = group.drop_duplicates("set_key")
    keys, sets = group["set_key"].to_numpy(), [np.frombuffer(x, _U) for x in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    column = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        cells = np.zeros((len(sets), COLUMNS), np.float32)
        cells[owner[a:b], column[a:b] - first] = 1
        common += cells @ cells.T
    linked = similar(common.astype(np.int64), sizes[:, None], sizes[None, :], percent)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(1)
        if (lower == label).all():
            break
        label = lower
    found = label != np.arange(len(sets))
    return pd.DataFrame({"set_key": keys[found], "hub": keys[label[found]]})


def _meetings(classes: DataFrame) -> DataFrame:
    """Pairs of a class and the hub of a bucket it is in: one row for each, hubs with themselves included."""
    rows = classes.select("set_key", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    rows = checkpointed(rows.join(shared, "band"))
    central = rows.groupBy("set_key").agg(F.sum("met").alias("met_in_all"))
    hubs = rows.select("band", "set_key").join(central, "set_key").groupBy("band").agg(F.max_by("set_key", F.struct("met_in_all", "set_key")).alias("hub"))
    return rows.select("band", "set_key").join(hubs, "band").select("set_key", "hub").distinct()


def _remaining_links(meetings: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between classes that met the same hub but have different components so far."""
    component = F.coalesce("component", "set_key")
    met = meetings.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "hub", component.alias("component"))
    mixed = met.groupBy("hub").agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
    # Two members have been compared already if one of them is the hub.
    mixed = mixed.where("members > 2 and least != most").select("hub", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    dealt = met.join(mixed, "hub").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt.select("set_key", "hub", "block", other.alias("other")).select("set_key", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.join(sets, "set_key").groupBy("hub", "low", "high").applyInPandas(lambda group: _linked_in_block(group, percent), "set_key long, hub long")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Component of near copies for every row of ``documents`` (doc_id, text; other columns are ignored).

    Texts are linked from a similarity of ``percent`` on; the sketches find such pairs from 80 on.
    Words are split at ASCII white space and A-Z is lower-cased. Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the component) and kept
    (doc_id = component_id). Null, empty and blank texts have no shingles, are
    linked with nothing and kept. Repeated rows are copies of each other. Rows
    without a doc_id take part; a component that has no id at all has a null
    component_id and is kept. To tell rows apart without ids, there are also
    row_key and component, which is null for texts without shingles.
    """
    texts = documents.select("doc_id", "text", row_key().alias("row_key"))
    rows = checkpointed(texts.mapInPandas(_sketched, "doc_id long, row_key long, n_shingles long, set_key long, bands array<long>"))
    classes = rows.where("set_key is not null").groupBy("set_key").agg(F.min_by(F.struct("row_key", "bands"), "row_key").alias("first"), F.min("doc_id").alias("least_id"))
    meetings = checkpointed(_meetings(classes.select("set_key", "first.bands")))
    wanted = meetings.select("set_key").distinct().join(classes.select("set_key", "first.row_key"), "set_key")
    sets = texts.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["set_key"]).select("set_key", "text")
    sets = checkpointed(sets.mapInPandas(_with_sets, "set_key long, shingles binary"))
    hub_sets = sets.select(F.col("set_key").alias("hub"), F.col("shingles").alias("hub_shingles"))
    compared = meetings.where("set_key != hub").join(sets, "set_key").join(hub_sets, "hub")
    links = checkpointed(compared.select("set_key", "hub", "shingles", "hub_shingles").mapInPandas(lambda batches: _linked_to_hub(batches, percent), "set_key long, hub long"))
    components = connected_components(links, "set_key", "hub")
    links = links.union(_remaining_links(meetings, sets, components, percent))
    components = connected_components(links, "set_key", "hub").withColumnRenamed("node", "set_key")
    named = classes.select("set_key", "least_id").join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.select("set_key", "component").join(least, "component").select("set_key", "component_id", "component")
    component_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    named = rows.select("doc_id", "row_key", "n_shingles", "set_key").join(named, "set_key", "left").select("doc_id", "n_shingles", component_id.alias("component_id"), "row_key", "component")
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups near copies among all stored documents and keeps one of each group."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
