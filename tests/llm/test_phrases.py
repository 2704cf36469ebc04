"""Phrases against a count of all windows of every length."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from flumen.llm import phrases
from flumen.llm.phrases import collocations, document_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, first):
    total, found = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: f for p, f in found.items() if len(p) > 2 and f >= least}
    contained = Counter()
    for (lang, *words), f in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                contained[part] = max(contained[part], f)
    ranked: dict[str, list] = {}
    for (lang, *words), a in frequent.items():
        if 100 * contained[(lang, *words)] < 100 * a:
            cuts = []
            for k in range(1, len(words)):
                left, right = found[(lang, *words[:k])], found[(lang, *words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1)
    )


def texts() -> list:
    draw = random.Random(3)
    words = "the cat Sat on a mat dog ÉTÉ été 日本 x\xa0y new york city of".split(" ")
    rows = []
    for i in range(300):
        parts = [draw.choice(words) if draw.random() < 0.7 else "New York City council" for _ in range(draw.randint(0, 40))]
        text = "".join(p + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b"]) for p in parts)
        rows.append((text, draw.choice(["en", "en", "fr", None, ""])))
    return [*rows, *rows[:20], (None, "en"), ("", "en"), (" .\n", "fr"), ("far and wide " * 3000, "en"), ("a" * 9000, "en")]


@pytest.mark.parametrize("first", [2000, 3])
def test_same_as_counting_all_windows(spark, monkeypatch, first):
    monkeypatch.setattr(phrases, "TEXT_TOGETHER", 1000)  # texts are cut in the middle of pieces
    rows = texts()
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    got = collocations(df, 20, first)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20, first)


def test_only_frequent_phrases_leave_the_tasks():
    """All pairs of these words are frequent, but hardly any longer phrase is."""
    draw, least, blocks = random.Random(5), 20, 8
    texts = pd.DataFrame({"lang": "en", "text": [" ".join(draw.choices("abcdefghijklmnopqrst", k=2000)) for _ in range(10)]})
    bits = np.zeros((blocks, phrases.BLOCK // 8), np.uint8)
    for sizes in (range(1, 3), range(3, 6)):
        hashes = pd.concat(phrases._hash_counter(blocks, least, sizes, bits.tobytes())(iter([texts])))
        for found in phrases._frequent_hashes(least)(iter([hashes.sort_values("block")])):
            bits[found["block"][0]] |= np.frombuffer(found["bits"][0], np.uint8)
    rows = pd.concat(phrases._phrase_counter(bits.tobytes(), blocks)(iter([texts])))
    assert set("abcdefghijklmnopqrst") < set(rows["phrase"])
    assert len(rows) < 1000  # of 20,000 different ones
    assert rows.set_index("phrase")["n"][""] == 20_000


def test_known_phrases_are_not_handed_on_by_every_task():
    """Their counts are the sums of their hashes without what others with the same hash add."""
    draw, least, blocks = random.Random(7), 20, 1
    tasks = [pd.DataFrame({"lang": "en", "text": [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123", k=6000))]}) for _ in range(6)]
    bits, sums = np.zeros((blocks, phrases.BLOCK // 8), np.uint8), {}
    for sizes in (range(1, 3), range(3, 6)):
        hashes = pd.concat([part for task in tasks for part in phrases._hash_counter(blocks, least, sizes, bits.tobytes())(iter([task]))])
        for found in phrases._frequent_hashes(least)(iter([hashes.sort_values("block")])):
            bits[found["block"][0]] |= np.frombuffer(found["bits"][0], np.uint8)
            sums.update(zip(found["hashes"][0].tolist(), found["sums"][0].tolist()))
    seen = pd.concat(phrases._phrase_counter(bits.tobytes(), blocks)(iter(tasks[:1])))
    seen = seen[(seen["phrase"] != "") & (seen["phrase"].str.count(" ") < 2)].drop_duplicates("hash")
    known = phrases._Known(seen["hash"], seen["lang"], seen["phrase"])
    rows = pd.concat([part for task in tasks for part in phrases._phrase_counter(bits.tobytes(), blocks, known)(iter([task]))])
    short = rows[(rows["phrase"] != "") & (rows["phrase"].str.count(" ") < 2)]
    assert 800 < len(seen) and (short["n"] < 0).any()  # some share a hash
    assert len(short) < len(seen)  # not one row for each phrase and task
    got = Counter(dict(zip(seen["phrase"], map(sums.get, seen["hash"]))))
    for phrase, n in zip(rows["phrase"], rows["n"]):
        got[phrase] += n
    words = [task["text"][0].split() for task in tasks]
    expected = Counter(" ".join(w[i : i + k]) for w in words for k in (1, 2) for i in range(len(w) - k + 1))
    assert {p: n for p, n in expected.items() if n >= least} == {p: n for p, n in got.items() if p and p.count(" ") < 2 and n >= least}


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_stored_documents(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_phrases(spark, sf01).collect())) == brute_force(rows, 100, 2000)
