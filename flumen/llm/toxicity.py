"""Toxicity of documents, learned from labels of whole documents.

A label says that a document is toxic, not where. The model scores sentences
and takes a document for toxic if at least one of its sentences is:
P(document) = 1 - product of (1 - P(sentence)), a noisy-or. Training raises the
likelihood of the documents' labels under it, which settles by itself on the
sentences that explain them, so the same scores then locate the offence.

A sentence is known by its words and by the letter groups inside them, which
carry over to inflected and compound words. Every word's weight is a sum over
its letter groups, so scoring looks up each word once.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, fold, read_table

#: Labelled documents that the model is trained on, at most: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 8_000
#: Letter groups in the model, at most: those that tell the labels apart best.
FEATURES = 20_000
LETTERS = range(3, 7)
#: A letter group must stand in so many training documents.
LEAST_DOCUMENTS = 4
STEPS = 300
STEP_SIZE = 0.1
PENALTY = 1e-4
TOXIC_FROM = 0.7

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 500_000
#: Words whose letter groups a task remembers, and letter groups that it counts before it hands the counts on.
_REMEMBERED_WORDS = 20_000
_COUNTED_GROUPS = 500_000


def letter_groups(word: str) -> set[str]:
    marked = f"<{word}>"
    return {marked} | {marked[i : i + n] for n in LETTERS for i in range(len(marked) - n + 1)}


def _sentences(text: str) -> Iterator[set[str]]:
    for sentence in _SENTENCE.finditer(text.lower()):
        yield set(_WORD.findall(sentence[0]))


class _Groups:
    """What a function says of each word, remembered for a bounded number of words."""

    def __init__(self, of_word: Callable[[str], object]):
        self.of_word = of_word
        self.known: dict[str, object] = {}

    def __call__(self, word: str) -> object:
        if word not in self.known:
            if len(self.known) > _REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = self.of_word(word)
        return self.known[word]


def _count_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of each label hold a letter group, for the documents of one task."""
    groups, counts = _Groups(letter_groups), (Counter(), Counter())

    def handed_on() -> pd.DataFrame:
        letters = list(counts[0].keys() | counts[1].keys())
        out = pd.DataFrame({"letters": letters, "clean": [counts[0][g] for g in letters], "toxic": [counts[1][g] for g in letters]})
        for c in counts:
            c.clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(set().union(*map(groups, set().union(*_sentences(text)))))
            if len(counts[0]) + len(counts[1]) > _COUNTED_GROUPS:
                yield handed_on()
    yield handed_on()


def _chosen_groups(sample: DataFrame) -> dict[str, int]:
    """The letter groups whose frequency differs most between the labels, numbered."""
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = (float(max(size.get(label, 0), 1)) for label in (0, 1))
    counts = sample.select("text", "toxic").mapInPandas(_count_groups, "letters string, clean long, toxic long")
    counts = counts.groupBy("letters").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS)
    share = (F.col("clean") + F.col("toxic") + 1) / (clean + toxic + 2)
    score = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic))
    best = counts.select("letters", score.alias("score")).where("score > 3").orderBy(F.desc("score"), "letters").limit(FEATURES)
    return {r["letters"]: n for n, r in enumerate(best.collect())}


def _as_numbers(numbers: dict[str, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each document as the numbers of its sentences' letter groups, and how many each sentence has."""

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Groups(lambda word: [numbers[g] for g in letter_groups(word) if g in numbers])
        for batch in batches:
            for order, text, toxic in zip(batch["order"], batch["text"], batch["toxic"]):
                features, sizes = array("i"), array("i")
                for words in _sentences(text):
                    before = len(features)
                    for word in sorted(words):
                        features.extend(known(word))
                    sizes.append(len(features) - before)
                yield pd.DataFrame({"order": [order], "toxic": [toxic], "features": [features.tobytes()], "sizes": [(sizes or array("i", [0])).tobytes()]})

    return numbered


def train(features: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, groups: int) -> np.ndarray:
    """Weights of the letter groups and, last, the sentences' common offset."""
    owner = np.repeat(np.arange(len(labels)), [len(s) for s in sizes])
    per_sentence, feature = np.concatenate(sizes), np.concatenate(features)
    place = np.repeat(np.arange(len(owner)), per_sentence)
    weights = np.zeros(groups + 1)
    weights[-1] = -5.0
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(place, weights[feature], len(owner))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(owner, np.logaddexp(0, z), len(labels))  # -log of the chance that no sentence is toxic
        pull = np.where(labels == 1, 1 / np.expm1(np.clip(clean, 1e-9, 50)), -1.0)
        towards = p * pull[owner]
        slope = np.append(np.bincount(feature, towards[place], groups), towards.sum()) / len(labels)
        slope[:-1] -= PENALTY * weights[:-1]
        speed, spread = 0.9 * speed + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights += STEP_SIZE * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def fit(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Trains on at most TRAINING_DOCUMENTS labelled documents. The offset has the key ''.

    Tasks choose the letter groups and turn the documents into numbers; only these
    come together in one task for the training itself. Rows of ``labels`` without
    doc_id or toxic don't count; of contradicting ones, toxic wins. Equal
    documents count once. Without labelled documents the result is empty.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id", "text").alias("order"), "text", "toxic")
    rows = checkpointed(rows.dropDuplicates(["order"]))
    within = rows.select("order").orderBy("order").limit(TRAINING_DOCUMENTS)  # one doc_id may have several texts
    sample = rows.join(F.broadcast(within), "order", "left_semi")
    numbers = _chosen_groups(sample)
    names = ["", *numbers]

    def trained(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("order")
        parts = ([np.frombuffer(x, np.int32) for x in group[c]] for c in ("features", "sizes"))
        weights = train(*parts, group["toxic"].to_numpy(np.int64), len(numbers))
        return pd.DataFrame({"letters": names, "weight": np.roll(weights, 1)})

    arrays = sample.mapInPandas(_as_numbers(numbers), "order long, toxic int, features binary, sizes binary")
    return {r["letters"]: r["weight"] for r in arrays.groupBy().applyInPandas(trained, "letters string, weight double").collect()}


def _scorer(weights: dict[str, float]) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    offset = weights.get("", -math.inf)
    known: dict[str, float] = {}

    def weight(word: str) -> float:
        if len(known) > _CACHED_WORDS:
            known.clear()
        known[word] = total = sum(weights.get(g, 0.0) for g in letter_groups(word))
        return total

    def score(text: str) -> tuple[float, list]:
        clean, offences = 0.0, []
        for sentence in _SENTENCE.finditer(text):
            z = offset
            for word in set(_WORD.findall(sentence[0].lower())):
                z += known[word] if word in known else weight(word)
            clean += math.log1p(math.exp(z)) if z < 30 else z
            if z > 0:
                offences.append({"start": sentence.start(), "end": sentence.end(), "score": 1 / (1 + math.exp(-z))})
        return -math.expm1(-clean), offences

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([score(t or "") for t in texts], columns=["score", "offences"])

    return scored


def score_toxicity(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds toxicity (0 to 1) and offences, the sentences likelier toxic than not (start, end, score).

    Only the column text is read. Null and empty texts, and all texts under an
    empty model, score 0. Columns of these names are replaced.
    """
    udf = F.pandas_udf(_scorer(weights), "score double, offences array<struct<start:int,end:int,score:double>>")
    scored = documents.withColumn("toxicity", udf("text"))
    return scored.withColumn("offences", F.col("toxicity.offences")).withColumn("toxicity", F.col("toxicity.score"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all stored documents with a model that has not seen a third of the labels."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(1, 3)
    weights = fit(documents, read_table(spark, base_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, weights)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "offences")
