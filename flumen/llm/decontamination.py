"""Passages of benchmark items inside documents.

An item can start at any word of a document, so one side has to look at every
offset. That is the items' side, as it is small: documents are cut into windows
of ``WINDOW`` words that follow each other, with one more at the end, and items
have a window at every word. Windows are compared by SimHash, the majority vote
of their words' hashes on each of 64 bits. Fingerprints that differ in at most
``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks, so a join on
blocks finds all of them. Each one found says where in the document the item
would stand, and the item is confirmed there by the weighted similarity of all
shingles of five words.

A stretch that is similar enough to an item of ``LEAST_WINDOWED`` words or more
has 13 of its words in a row, or begins or ends the document inside the item: a
change costs shingles on both sides of the comparison, and four at least within
the item. So one window is in it word for word. This does not hold for shorter
items, nor where shingles repeat or weigh less because other items have them.
Those items are looked for by their shingles at every word of the documents: a
stretch can lack no more than a fifth of the item's weight, so it has one of any
shingles that weigh more together. The rarest are taken, as they lead to the
fewest items. An item of fewer than five words is one shingle, and is looked for
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table, row_key

WINDOW = 7
#: The largest number of bits in which fingerprints of like windows differ.
RADIUS = 2
LEAST_WINDOWED = 2 * WINDOW
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Rows of 32 bytes that are sent to every task at most; with more, the join is a shuffle.
BROADCAST_ROWS = 500_000


def _word_hashes(text: str) -> Column:
    """Hashes of the words between ASCII white space, A-Z lower-cased."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _majority(a: Column, b: Column, c: Column) -> Column:
    """The bits that two or more of three numbers have."""
    return a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseXOR(b)))


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each window of seven words: the bits that four or more of them have, counted for all bits at once by binary adders."""
    words = [F.get("window", F.lit(i)).alias(f"w{i}") for i in range(WINDOW)]
    rows = rows.select(*keys, *words)
    w = [F.col(f"w{i}") for i in range(WINDOW)]
    odd = [w[0].bitwiseXOR(w[1]).bitwiseXOR(w[2]).alias("odd0"), w[3].bitwiseXOR(w[4]).bitwiseXOR(w[5]).alias("odd1")]
    rows = rows.select(*keys, "w6", *odd, _majority(*w[:3]).alias("two0"), _majority(*w[3:6]).alias("two1"))
    twos = F.col("two0"), F.col("two1"), _majority(F.col("odd0"), F.col("odd1"), F.col("w6"))
    return rows.select(*keys, _majority(*twos).alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    """One number for each block of bits, with the block's place; the last block takes the bits left over."""
    width = 64 // (RADIUS + 1)
    parts = [F.shiftrightunsigned(fingerprint, i * width) for i in range(RADIUS + 1)]
    parts[:-1] = [part.bitwiseAND(F.lit((1 << width) - 1)) for part in parts[:-1]]
    return F.array(*(part * (RADIUS + 1) + i for i, part in enumerate(parts)))


def _windows(rows: DataFrame, keys: list[str], starts: str) -> DataFrame:
    """Fingerprint and blocks of the windows at these words of the array hashes."""
    windows = F.expr(f"if(size(hashes) < {WINDOW}, array(), transform({starts}, i -> struct(i as at, slice(hashes, i + 1, {WINDOW}) as window)))")
    # Not explode(): Spark would cut all texts twice, first to find out which have any windows.
    rows = rows.select(*keys, F.explode_outer(windows).alias("w")).select(*keys, "w.at", "w.window").where("at is not null")
    return _fingerprints(rows, [*keys, "at"]).select(*keys, "at", "fingerprint", F.explode(_blocks("fingerprint")).alias("block"))


def _places_by_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where items would stand by fingerprints within the radius: row_key, item_key, words and start."""
    index = _windows(items, ["item_key", "words"], f"sequence(0, size(hashes) - {WINDOW})")
    index = checkpointed(index.withColumnsRenamed({"at": "item_at", "fingerprint": "item_fingerprint"}))
    windows = _windows(texts, ["row_key"], f"array_append(sequence(0, size(hashes) - {WINDOW}, {WINDOW}), size(hashes) - {WINDOW})")
    near = windows.join(F.broadcast(index) if index.count() <= BROADCAST_ROWS else index, "block")
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    # Below 0 if the document begins inside the item.
    return near.select("row_key", "item_key", "words", (F.col("at") - F.col("item_at")).alias("start")).distinct()


def _all_shingles(hashes: str) -> Column:
    """The shingles at every word; a text of fewer words is one shingle."""
    return F.expr(f"transform(sequence(1, greatest(size({hashes}) - {SHINGLE_WORDS - 1}, 1)), i -> xxhash64(slice({hashes}, i, {SHINGLE_WORDS})))")


def _shingles(hashes: str) -> Column:
    return F.array_distinct(_all_shingles(hashes))


def _document_shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Every run of so many words in texts (row_key, hashes), and the number of its first word."""
    runs = F.concat(*(F.expr(f"transform(if(size(hashes) < {n}, array(), sequence(1, size(hashes) - {n - 1})), i -> struct(i - 1 as at, xxhash64(slice(hashes, i, {n})) as shingle))") for n in sizes))
    # Not explode(): Spark would cut all texts twice, first to find out which have any shingles.
    return texts.select("row_key", F.explode_outer(runs).alias("run")).select("row_key", "run.*")


def _telling_shingles(items: DataFrame, weights: DataFrame) -> DataFrame:
    """Each item's rarest shingles, as many as no stretch can lack that is like the item, and where they first stand in it."""
    rows = items.select("item_key", "words", F.posexplode("item_shingles").alias("nth", "shingle"), "first_at", (F.size("hashes") <= SHINGLE_WORDS).alias("single")).join(weights, "shingle")
    item = Window.partitionBy("item_key")
    rarer = F.sum("weight").over(item.orderBy(F.desc("weight"))) - F.sum("weight").over(Window.partitionBy("item_key", "weight"))
    rows = rows.withColumn("rarer", rarer).withColumn("whole", F.sum("weight").over(item))
    # The margin is for sums that are rounded differently.
    rows = rows.where(F.col("rarer") <= (1 - LEAST_SIMILARITY + 1e-6) * F.col("whole"))
    return rows.select("item_key", "words", "shingle", "single", F.get("first_at", "nth").alias("item_at"))


def _places_by_shingles(texts: DataFrame, items: DataFrame, weights: DataFrame, sizes: list[int]) -> DataFrame:
    """Where items would stand by any of their telling shingles: row_key, item_key, words and start."""
    index = checkpointed(_telling_shingles(items, weights))
    near = _document_shingles(texts, sizes).join(F.broadcast(index) if index.count() <= BROADCAST_ROWS else index, "shingle")
    start = F.col("at") - F.col("item_at")
    # An item of one shingle is the same wherever it stands.
    return near.groupBy("row_key", "item_key", "words", F.when(~F.col("single"), start).alias("place")).agg(F.min(start).alias("start")).drop("place")


def _alike(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every stretch that is like an item: row_key, doc_id, item_id, start and similarity."""
    rows = documents.select(row_key().alias("row_key"), "doc_id", "text")
    texts = rows.select("row_key", _word_hashes("text").alias("hashes"))
    items = items.select("item_id", _word_hashes("text").alias("hashes")).where(F.size("hashes") > 0).distinct()
    items = items.select("*", F.xxhash64("item_id", "hashes").alias("item_key"), F.size("hashes").alias("words"), _all_shingles("hashes").alias("every"))
    items = items.withColumn("item_shingles", F.array_distinct("every"))
    items = checkpointed(items.withColumn("first_at", F.expr("transform(item_shingles, s -> cast(array_position(every, s) as int) - 1)")))
    weights = items.select(F.explode("item_shingles").alias("shingle")).groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = items.select("item_key", "item_id", F.explode("item_shingles").alias("shingle")).join(weights, "shingle")
    weighted = checkpointed(weighted.groupBy("item_key", "item_id").agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted")))

    plain = (F.col("words") >= LEAST_WINDOWED) & (F.size("every") == F.size("item_shingles")) & F.expr("forall(weighted, s -> s.weight = 1)")
    items = checkpointed(items.join(weighted.drop("item_id"), "item_key").withColumn("plain", plain).drop("weighted", "every"))
    found = _places_by_windows(texts, items.where(F.col("words") >= LEAST_WINDOWED))
    others = items.where("not plain")
    sizes = [r["n"] for r in others.select(F.least("words", F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()]
    if sizes:
        found = found.unionByName(_places_by_shingles(texts, others, weights, sizes))
    found = checkpointed(found.groupBy("row_key").agg(F.collect_set(F.struct("item_key", "words", "start")).alias("places")))

    # Words put in or left out before the part that was found shift the item, in a like stretch by a ninth of its words at most.
    shifted = "flatten(transform(places, p -> transform(sequence(p.start - p.words div 9, p.start + p.words div 9), i -> struct(p.item_key, p.words, cast(i as int) as start))))"
    # Only the stretches leave the row, not a copy of the text for each.
    stretches = F.expr(f"transform(array_distinct({shifted}), p -> struct(p.item_key, greatest(p.start, 0) as start, slice(hashes, greatest(p.start, 0) + 1, greatest(p.words + least(p.start, 0), 0)) as stretch))")
    small = found.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0] <= BROADCAST_ROWS
    placed = rows.join(F.broadcast(found) if small else found, "row_key").select("row_key", "doc_id", _word_hashes("text").alias("hashes"), "places")
    placed = placed.select("row_key", "doc_id", F.explode_outer(stretches).alias("s")).select("row_key", "doc_id", "s.*")
    compared = placed.select("row_key", "doc_id", "item_key", "start", _shingles("stretch").alias("here"))
    small = weighted.agg(F.coalesce(F.sum(F.size("weighted")), F.lit(0))).first()[0] <= BROADCAST_ROWS
    compared = compared.join(F.broadcast(weighted) if small else weighted, "item_key")
    shared = F.expr("aggregate(filter(weighted, s -> array_contains(here, s.shingle)), 0D, (a, s) -> a + s.weight)")
    whole = F.expr("aggregate(weighted, 0D, (a, s) -> a + s.weight) + size(array_except(here, weighted.shingle))")
    return compared.select("row_key", "doc_id", "item_id", "start", (shared / whole).alias("similarity")).where(F.col("similarity") >= LEAST_SIMILARITY)


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Items that stand in documents, with where and how alike.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored. Returns doc_id, item_id, start (the first word's number in the
    document) and similarity: the shared shingles' weight by that of all shingles
    of the item and the stretch it would cover. A shingle that n items have
    weighs 1/n. Each item is returned once for each document, where it is most
    alike. Null and empty texts match nothing; items of up to five words only
    match word for word. Rows without doc_id or item_id, and repeated rows, are
    matched like others and returned once.
    """
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    return _alike(documents, items).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def rows_with_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The row_key of every row of ``documents`` in which an item stands."""
    return _alike(documents, items).select("row_key").distinct()


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finds the stored benchmark's items in all stored documents."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
