"""Scores of texts under a byte model and under word frequencies.

Both are learned from the whole training part of a corpus. Words and byte
contexts are counted in every task and added up by Spark. Neither have a bound,
so both stay distributed: the byte model is grown branch by branch, what the
most frequent words and contexts score is sent to all tasks, and the others are
joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm import context_tree
from flumen.llm.common import checkpointed, fold, read_table, row_key
from flumen.llm.hashing import word_hashes

#: Byte contexts whose scores are sent to all tasks, at most.
FREQUENT_CONTEXTS = 1 << 20
#: Words whose counts are sent to all tasks, at most.
FREQUENT_WORDS = 1 << 18
#: What is counted: words, bytes with their contexts, texts.
WORD, CONTEXT, TEXT = range(3)
#: Bytes that are counted or scored together.
PIECE = 1 << 20
#: Distinct values that a task gathers before it passes their counts on.
GATHERED = 1 << 21
#: Byte contexts from which branches of the model are grown together.
GROWN = 100_000


def _pieces(texts: pd.Series) -> Iterator[list[bytes]]:
    waiting, size = [], 0
    for text in texts:
        waiting.append(b"" if text is None else text.encode("utf-8", "replace").lower())
        size += len(waiting[-1])
        if size >= PIECE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many each text has."""
    words, at = word_hashes(b" ".join(texts))
    return words.view(np.int64), np.diff(np.searchsorted(at, np.cumsum([0] + [len(t) + 1 for t in texts])))


class _Tally:
    """Counts of distinct values, added up a few arrays at a time."""

    def __init__(self, kind: int):
        self.kind, self.parts, self.size = kind, [], 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(np.unique(values, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > GATHERED:
            self.merge()

    def merge(self) -> None:
        values, back = np.unique(np.concatenate([p[0] for p in self.parts]), return_inverse=True)
        self.parts = [(values, np.bincount(back, np.concatenate([p[1] for p in self.parts]), len(values)).astype(np.int64))]
        self.size = len(values)

    def taken(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            self.merge()
            values, counts = self.parts[0]
            self.parts, self.size = [], 0
            for i in range(0, len(values), 200_000):
                yield pd.DataFrame({"kind": self.kind, "value": values[i : i + 200_000], "n": counts[i : i + 200_000]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tallies = [_Tally(WORD), _Tally(CONTEXT)]
    texts = 0
    for batch in batches:
        texts += len(batch)
        for piece in _pieces(batch["text"]):
            tallies[0].add(_words(piece)[0])
            tallies[1].add(context_tree.grams(piece)[0])
        for tally in tallies:
            if tally.size > GATHERED // 2:
                yield from tally.taken()
    for tally in tallies:
        yield from tally.taken()
    if texts:
        yield pd.DataFrame({"kind": [TEXT], "value": [0], "n": [texts]})


def _by_branch(contexts: DataFrame) -> DataFrame:
    """Each branch of the context tree in one task, one after the other."""
    branch = F.shiftright("value", 8).bitwiseAND(F.lit((1 << 8 * context_tree.BRANCH) - 1))
    return contexts.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")


def _whole_branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``_by_branch`` in larger pieces that split no branch."""
    waiting, size, enough = [], 0, GROWN
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= enough:
            rows = pd.concat(waiting, ignore_index=True)
            last = int(np.searchsorted(rows["branch"], rows["branch"].iloc[-1]))
            if last:
                yield rows[:last]
            waiting, size = [rows[last:]], size - last
            enough = max(GROWN, 2 * size)
    if size:
        yield pd.concat(waiting, ignore_index=True)


def _seen(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = rows[rows["n"] > 0]
    return rows["value"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def _branch_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_branches(batches):
        yield pd.DataFrame(dict(zip(("node", "zeros", "ones", "below"), context_tree.branch_sums(*_seen(rows)), strict=True)))


def _in_order(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a bounded number of rows, by the first one in order. They come as Arrow data, never as one object for each row."""
    columns = [c.to_numpy() for c in rows.toArrow().columns]
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def _trunk(contexts: DataFrame) -> context_tree.Trunk:
    sums = _by_branch(contexts).mapInPandas(_branch_sums, "node long, zeros double, ones double, below double")
    return context_tree.grow_trunk(*_in_order(sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))))


def _context_scores(contexts: DataFrame, trunk) -> DataFrame:
    """Scores of the wanted among ``contexts`` (value, n, wanted); those that training has not seen have an n of 0."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_branches(batches):
            wanted = rows.loc[rows["wanted"], "value"].to_numpy(np.int64)
            if len(wanted):
                yield pd.DataFrame({"value": wanted, "score": context_tree.grow_branches(trunk.value, *_seen(rows)).scores(wanted)})

    return _by_branch(contexts).mapInPandas(scored, "value long, score double")


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The least count that at most so many values reach."""
    n, values = _in_order(counts.groupBy("n").agg(F.count("*")))
    fits = n[::-1][np.cumsum(values[::-1]) <= most]
    return int(fits[-1]) if len(fits) else 1 << 62


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted are among the keys, which are in order, and their values; else 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, np.where(known, values[at], 0.0)


def _scorer(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        contexts, context_scores, words, logs = shared.value
        for batch in batches:
            out = []
            for piece in _pieces(batch["text"]):
                gram, begins = context_tree.grams(piece)
                common, by_byte = _found(contexts, context_scores, gram)
                scores, stops = np.add.reduceat(by_byte, begins), np.append(begins[1:], len(gram))
                hashes, sizes = _words(piece)
                known, by_word = _found(words, logs, hashes)
                ends = np.append(0, np.cumsum(sizes))
                total = np.append(0.0, np.cumsum(by_word))
                seen = np.append(0, np.cumsum(known))
                for i, text in enumerate(piece):
                    a, b = ends[i], ends[i + 1]
                    c, d = begins[i], stops[i]
                    out.append((len(text), b - a, seen[b] - seen[a], total[b] - total[a], scores[i], hashes[a:b][~known[a:b]], gram[c:d][~common[c:d]]))
            columns = ["n_bytes", "n_words", "n_frequent", "frequent", "score", "others", "other_contexts"]
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), pd.DataFrame(out, columns=columns)], axis=1)

    return scored


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every text of ``documents`` with what is learned from all of ``training`` (both: doc_id, text).

    A-Z is lower-cased. Tokens are the words between ASCII white space and one
    end. Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under word frequencies with one
    added to each), score (log10 probability of the text's bytes and its end
    under the context tree) and bits_per_byte, the code length that follows.
    Null and empty texts consist of their end. Repeated rows get equal scores.
    Without training texts every bit has probability 1/2.
    """
    spark = documents.sparkSession
    counts = training.select("text").mapInPandas(_counted, "kind int, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts)
    sums = {r["kind"]: (r["n"], r["distinct"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    ends = sums.get(TEXT, (0, 0))[0]
    tokens, distinct = (a + b for a, b in zip(sums.get(WORD, (0, 0)), (ends, int(ends > 0)), strict=True))
    contexts = counts.where(F.col("kind") == CONTEXT).select("value", "n")
    trunk = spark.sparkContext.broadcast(_trunk(contexts))
    context = _in_order(_context_scores(contexts.withColumn("wanted", F.col("n") >= _frequent_from(contexts, FREQUENT_CONTEXTS)), trunk))
    words = counts.where(F.col("kind") == WORD).select("value", "n")
    word, times = _in_order(words.where(F.col("n") >= _frequent_from(words, FREQUENT_WORDS)))
    shared = spark.sparkContext.broadcast((*context, word, np.log10(times + 1)))
    schema = "doc_id long, row_key long, n_bytes long, n_words long, n_frequent long, frequent double, score double, others array<long>, other_contexts array<long>"
    scored = checkpointed(documents.select("doc_id", row_key().alias("row_key"), "text").mapInPandas(_scorer(shared), schema))
    others = scored.where(F.size("others") > 0).dropDuplicates(["row_key"]).select("row_key", F.explode("others").alias("value"))
    others = others.join(words, "value").groupBy("row_key").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare"))
    rare = scored.where(F.size("other_contexts") > 0).dropDuplicates(["row_key"]).select("row_key", F.explode("other_contexts").alias("value"))
    rare = rare.groupBy("row_key", "value").agg(F.count("*").alias("times"))
    asked = rare.select("value").distinct().select("value", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))
    rare_scores = _context_scores(contexts.withColumn("wanted", F.lit(False)).union(asked), trunk)
    rare = rare.join(rare_scores, "value").groupBy("row_key").agg(F.sum(F.col("times") * F.col("score")).alias("rare_score"))
    at_end, each = float(np.log10(ends + 1)), float(np.log10(tokens + distinct + 1))
    n_tokens = F.col("n_words") + 1
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(others, "row_key", "left").join(rare, "row_key", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare", F.lit(0.0)) + at_end - n_tokens * each).alias("base_score"),
        score.alias("score"), (-score / float(np.log10(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all stored documents with what six sevenths of them teach."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(2, 7)
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
