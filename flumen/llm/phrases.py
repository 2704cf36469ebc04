"""Phrases whose words stand together more often than their frequencies explain.

Only phrases of at least LEAST occurrences are wanted, and a phrase is no more
frequent than any shorter one in it. Occurrences are therefore added up by hash first:
those of words and pairs of words, then those of longer phrases made of frequent pairs.

The sum of a hash is the count of its phrase, but for other phrases with the same hash.
A part of the texts shows nearly all frequent phrases, one for each hash. The last pass
compares all texts with them, word by word, and hands on only what differs: phrases that
were not seen before, and how much they added to the sum of another. So a phrase that
stands everywhere isn't handed on by every task, and all counts are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table

LONGEST = 5
LEAST = 100
FIRST = 2_000
#: Bytes of text whose words are looked at together.
TEXT_TOGETHER = 1 << 20
#: Hashes, and different phrases, that a task counts before it hands the counts on.
HASHES_TOGETHER = 1 << 21
PHRASES_TOGETHER = 200_000
ROWS_TOGETHER = 20_000
#: Words whose hashes a task remembers.
WORDS_TOGETHER = 200_000
#: Hashes of phrases: one for so many bytes of text, in blocks of 65,536, and at most MOST_BLOCKS, whose bits take 64 MB.
BYTES_FOR_HASH = 2
BLOCK = 1 << 16
MOST_BLOCKS = 1 << 13
#: One text in so many is searched for the frequent phrases, in tasks of so many bytes. At most about MOST_KNOWN phrases are compared with.
TEXTS_FOR_SEARCH = 16
SEARCHED_TOGETHER = 1 << 25
MOST_KNOWN = 1_000_000

#: Parts in which the phrases of a language are ranked before they are ranked together.
SHARES = 64

_BREAK = b"."
#: A-Z in lower case, and one character each for all that separate pieces and words.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


def _parts(texts: Iterable[str]) -> Iterator[bytes]:
    """The texts with a break after each, cut between words into parts of bounded size."""
    waiting, size = [], 0
    for text in texts:
        data, at = text.encode("utf-8", "replace").translate(_LETTERS) + _BREAK, 0
        while at < len(data):
            end = at + TEXT_TOGETHER
            end = min((i for i in (data.find(b" ", end), data.find(_BREAK, end)) if i >= 0), default=len(data))
            waiting.append(data[at:end])
            size += end - at
            at = end
            if size >= TEXT_TOGETHER:
                yield b"".join(waiting)
                waiting, size = [], 0
    yield b"".join(waiting)


def _stretches(texts: Iterable[str]) -> Iterator[tuple[list[bytes], int]]:
    """Words and breaks of the texts, a bounded part at a time, and at how many of them phrases begin.

    The last ones of a part, which lack followers, come again with the next part.
    """
    left: list[bytes] = []
    for part in _parts(texts):
        words = left + part.replace(_BREAK, b" . ").split()
        starts = max(len(words) - LONGEST + 1, 0)
        yield words, starts
        left = words[starts:]
    yield left, len(left)


class _Hashes:
    """Hashes of phrases, alike in every task, and which of them are known to be frequent.

    Phrases of up to two words have one half of the hashes, longer ones the other.
    """

    def __init__(self, blocks: int, frequent: bytes = b""):
        self.half = blocks * BLOCK // 2
        self.bits = np.frombuffer(frequent, np.uint8)
        self.known = {_BREAK: 0}

    def codes(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, 0 for breaks."""
        if len(self.known) > WORDS_TOGETHER:
            self.known = {_BREAK: 0}
        for word in set(words).difference(self.known):
            self.known[word] = zlib.crc32(word) | zlib.adler32(word) << 32 | 1
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))

    def hashed(self, lang: str, codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that begin at the places ``at``."""
        mixed = codes[at]
        for i in range(1, size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[at + i]
        mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(zlib.crc32(lang.encode()) + size)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(20)) % np.uint64(self.half) + np.uint64(self.half if size > 2 else 0)

    def frequent(self, hashes: np.ndarray) -> np.ndarray:
        return (self.bits[hashes >> np.uint64(3)] >> (7 - (hashes & np.uint64(7))).astype(np.uint8) & 1) == 1

    def phrases(self, lang: str, codes: np.ndarray, sizes: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where phrases begin, and their hashes. Those of three words or more are made of frequent pairs."""
        at = np.flatnonzero(codes)
        for size in range(1, sizes.stop):
            if size > 1:
                at = at[:-1][np.diff(at) == 1]
            if size in sizes:
                yield size, at, self.hashed(lang, codes, at, size)
            if size == 2 and sizes.stop > 3:
                at = at[self.frequent(self.hashed(lang, codes, at, size))]


class _Known:
    """Frequent phrases to compare texts with, at most one for each hash."""

    def __init__(self, hashes: Iterable[int] = (), langs: Iterable[str] = (), phrases: Iterable[str] = ()):
        self.hashes = np.fromiter(hashes, np.uint64)
        order = np.argsort(self.hashes)
        self.hashes = self.hashes[order]
        self.langs: dict[str, int] = {}
        self.numbers: dict[bytes, int] = {}
        self.lang = np.fromiter((self.langs.setdefault(lang, len(self.langs)) for lang in langs), np.int32)[order]
        #: The numbers of the words of each phrase, and 0 behind its end.
        self.words = np.zeros((LONGEST, len(order)), np.uint32)
        for i, phrase in enumerate(phrases):
            for k, word in enumerate(phrase.encode().split(b" ")):
                self.words[k, i] = self.numbers.setdefault(word, len(self.numbers) + 1)
        self.words = self.words[:, order]

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, 0 for words in none of the phrases."""
        return np.fromiter((self.numbers.get(word, 0) for word in words), np.uint32, len(words))

    def compared(self, lang: str, numbers: np.ndarray, at: np.ndarray, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases of a text are known ones, and the places of known ones that others share the hash of."""
        if not len(self.hashes):
            return np.zeros(len(at), bool), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        shared = self.hashes[place] == hashes
        same = shared & (self.lang[place] == self.langs.get(lang, -1))
        for k in range(size):
            same &= self.words[k][place] == numbers[at + k]
        if size < LONGEST:
            same &= self.words[size][place] == 0
        return same, place[shared & ~same]

    def named(self, places: Iterable[int]) -> Iterator[tuple[str, bytes]]:
        langs, words = list(self.langs), [b"", *self.numbers]
        for place in places:
            yield langs[self.lang[place]], b" ".join(words[i] for i in self.words[:, place] if i)


def _by_lang(batch: pd.DataFrame) -> Iterator[tuple[str, pd.Series]]:
    for lang, rows in batch.groupby("lang"):
        yield lang, rows["text"]


def _hash_counter(blocks: int, least: int, sizes: range, frequent: bytes = b"") -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts of the hashes of phrases of so many words, by block: places and counts as bytes. What counts have above ``least`` stands apart.

    ``frequent`` has the frequent hashes of pairs, if longer phrases are counted.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes_of = _Hashes(blocks, frequent)
        waiting, size = [], 0

        def handed_on() -> pd.DataFrame:
            hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
            cuts = np.searchsorted(hashes, np.arange(blocks + 1, dtype=np.uint64) * np.uint64(BLOCK))
            places, low, high = hashes.astype("<u2"), np.minimum(counts, least).astype("<u2"), (counts - least).astype("<i4")
            filled = np.flatnonzero(np.diff(cuts))
            parts = [slice(cuts[b], cuts[b + 1]) for b in filled]
            return pd.DataFrame({
                "block": filled,
                "places": [places[part].tobytes() for part in parts],
                "counts": [low[part].tobytes() for part in parts],
                "above": [high[part][high[part] >= 0].tobytes() for part in parts],
            })

        for batch in batches:
            for lang, texts in _by_lang(batch):
                for words, starts in _stretches(texts):
                    for _, at, hashes in hashes_of.phrases(lang, hashes_of.codes(words), sizes):
                        waiting.append(hashes[at < starts])
                        size += len(waiting[-1])
                    if size > HASHES_TOGETHER:
                        yield handed_on()
                        waiting, size = [], 0
        if size:
            yield handed_on()

    return counted


def _frequent_hashes(least: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One bit for each hash of a block, and the frequent hashes with their sums, from rows that come block after block."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, total = None, np.zeros(BLOCK, np.int64)

        def bits() -> pd.DataFrame:
            frequent = np.flatnonzero(total >= least)
            return pd.DataFrame({"block": [block], "bits": [np.packbits(total >= least).tobytes()], "hashes": [frequent + block * BLOCK], "sums": [total[frequent]]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.block != block:
                    if block is not None:
                        yield bits()
                    block, total = row.block, np.zeros(BLOCK, np.int64)
                places, counts = np.frombuffer(row.places, "<u2"), np.frombuffer(row.counts, "<u2")
                total[places] += counts
                total[places[counts == least]] += np.frombuffer(row.above, "<i4")
        if block is not None:
            yield bits()

    return summed


def _phrase_counter(frequent: bytes, blocks: int, known: _Known | None = None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Occurrences of the phrases with frequent hashes, without the known ones; the empty phrase stands for all words.

    Known phrases get what others with their hash add to its sum, as a negative number.
    """
    known = known or _Known()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes_of = _Hashes(blocks, frequent)
        found: defaultdict[str, Counter[tuple[int, bytes]]] = defaultdict(Counter)
        others: Counter[int] = Counter()

        def handed_on() -> Iterator[pd.DataFrame]:
            rows = [(lang, phrase, n, code) for lang, counts in found.items() for (code, phrase), n in counts.items()]
            rows += [(*name, -n, 0) for name, n in zip(known.named(others), others.values())]
            for some in batched(rows, ROWS_TOGETHER):
                langs, names, counts, codes = zip(*some)
                yield pd.DataFrame({"lang": langs, "phrase": [name.decode("utf-8", "replace") for name in names], "n": counts, "hash": codes})
            found.clear()
            others.clear()

        for batch in batches:
            for lang, texts in _by_lang(batch):
                for words, starts in _stretches(texts):
                    codes, numbers, counts = hashes_of.codes(words), known.numbered(words), found[lang]
                    counts[0, b""] += int(np.count_nonzero(codes[:starts]))
                    for size, at, hashes in hashes_of.phrases(lang, codes, range(1, LONGEST + 1)):
                        kept = hashes_of.frequent(hashes) & (at < starts)
                        at, hashes = at[kept], hashes[kept]
                        same, shared = known.compared(lang, numbers, at, size, hashes)
                        others.update(shared.tolist())
                        counts.update((code, b" ".join(words[i : i + size])) for i, code in zip(at[~same].tolist(), hashes[~same].tolist()))
                    if len(others) + sum(map(len, found.values())) > PHRASES_TOGETHER:
                        yield from handed_on()
        yield from handed_on()

    return counted


def _frequent_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to LONGEST words (lang, phrase, size, f) with at least ``least`` occurrences, and all words (lang, n)."""
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = min(max(size // (BYTES_FOR_HASH * BLOCK), 1), MOST_BLOCKS)
    frequent = np.zeros((blocks, BLOCK // 8), np.uint8)
    sums = []
    for sizes in (range(1, 3), range(3, LONGEST + 1)):
        counter = _hash_counter(blocks, least, sizes, frequent.tobytes())
        hashes = rows.mapInPandas(counter, "block int, places binary, counts binary, above binary")
        blockwise = hashes.repartition("block").sortWithinPartitions("block")
        summed = checkpointed(blockwise.mapInPandas(_frequent_hashes(least), "block int, bits binary, hashes array<long>, sums array<long>"))
        for r in summed.select("block", "bits").toLocalIterator():
            frequent[r["block"]] |= np.frombuffer(r["bits"], np.uint8)
        sums.append(summed.select(F.explode(F.arrays_zip("hashes", "sums")).alias("h")).select(F.col("h.hashes").alias("hash"), F.col("h.sums").alias("sum")))
    schema = "lang string, phrase string, n long, hash long"
    searched = rows.where(F.pmod(F.xxhash64("text"), F.lit(TEXTS_FOR_SEARCH)) == 0).repartition(size // (TEXTS_FOR_SEARCH * SEARCHED_TOGETHER) + 1)
    seen = searched.mapInPandas(_phrase_counter(frequent.tobytes(), blocks), schema).where("phrase != ''")
    share = int(np.bitwise_count(frequent).sum(dtype=np.int64)) // MOST_KNOWN + 1
    seen = seen.where(F.col("hash") % share == 0).groupBy("hash").agg(F.max(F.struct("n", "lang", "phrase")).alias("most"))
    seen = checkpointed(seen.join(sums[0].union(sums[1]), "hash").select("hash", "most.lang", "most.phrase", F.col("sum").alias("n")))
    known = _Known(*(column.to_pylist() for column in seen.select("hash", "lang", "phrase").toArrow().columns))
    counts = rows.mapInPandas(_phrase_counter(frequent.tobytes(), blocks, known), schema).select("lang", "phrase", "n")
    counts = counts.union(seen.select("lang", "phrase", "n")).groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    counts = checkpointed(counts.where((F.col("f") >= least) | (F.col("phrase") == "")))
    phrases = counts.where("phrase != ''").select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "f")
    return phrases, counts.where("phrase = ''").select("lang", F.col("f").alias("n"))


def _part(phrase: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(documents: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of two to five words of each language, by how much oftener they occur than their parts suggest.

    ``documents`` has text and lang (null: ``und``); other columns are ignored.
    A-Z count as a-z; phrases don't cross ``.,;:!?`` or line breaks. Returns lang,
    rank, phrase, its occurrences a, l and r, those of its two parts at the cut
    that explains it best, n, all words of the language, and
    score = floor(1000 * a * n / (l * r)).

    A phrase is left out if a longer one that contains it occurs as often, and if
    it occurs fewer than ``least`` times. Null and empty texts have no words;
    repeated rows count as often as they stand there. Ties in the score go to
    the more frequent phrase, then to the first in byte order.
    """
    phrases, totals = _frequent_phrases(documents, least)
    longer = phrases.where("size > 2").select(
        "lang", "f", F.explode(F.expr(f"""flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1),
            i -> array_join(slice(split(phrase, ' '), i, k), ' '))))""")).alias("phrase")
    )
    contained = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    wanted = phrases.where("size > 1").join(contained, ["lang", "phrase"], "left").where("longer is null or longer < f")
    cuts = wanted.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part("phrase", F.lit(1), F.col("k"))).withColumn("right", _part("phrase", F.col("k") + 1, F.col("size") - F.col("k")))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("f"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(totals), "lang")  # one row for each language
    # Whole numbers of 38 digits: the products may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # A language may have most of the phrases: the best of each share of it go on to the common ranking.
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order))
    best = best.withColumn("rank", share).where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the stored documents."""
    return collocations(read_table(spark, base_dir, "documents"))
