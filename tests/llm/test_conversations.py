"""Conversation repair against a search over all edits. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from flumen.llm.conversations import repair_conversations, repair_summary

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def brute_force(rows):
    """One conversation's rows (turn, role, text), by trying every edit."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, state, inserted):
        """Cost, letters and messages of what is left."""
        options = []
        if i == len(rows):
            if state in ("", "a"):
                return 0, "", ()
        else:
            _, role, text = rows[i]
            cost, letters, out = best(i + 1, state, 0)
            options.append((4 + cost, "D" + letters, out))
            if faults[i] in (None, "truncated"):
                for initial in NEXT[state]:
                    cost, letters, out = best(i + 1, initial, 0)
                    cost += 3 * (faults[i] == "truncated")
                    if role[:1] == initial:
                        options.append((cost, "K" + letters, ((role, text), *out)))
                    if initial != "s":
                        options.append((cost + 3, "R" + letters, ((NAMES[initial], text), *out)))
        for initial in NEXT[state].replace("s", "") if inserted < 3 else "":
            cost, letters, out = best(i, initial, inserted + 1)
            options.append((3 + cost, "I" + letters, ((NAMES[initial], ""), *out)))
        return min(options, default=(10**9, "", ()))

    for i in range(len(rows), 0, -100):  # keeps the recursion shallow
        for state in NEXT:
            best(i, state, 0)
    cost, audit, out = best(0, "", 0)
    turns = {t for t, _, _ in rows} - {None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


def conversations() -> dict:
    draw = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Fine.", "Is it?", "Yes!", "No. ", "cut off", "cut, too\n", "", " \t", None, "日本。", "été!"]
    made = {n: [(draw.choice([n % 3 and i, i, None, 2 * i]), draw.choice(roles[: 2 + n % 7]), draw.choice(texts) if draw.random() < 0.4 else f"Message {draw.random()}.") for i in range(draw.randint(1, 12))] for n in range(400)}
    made[1000] = [(i, "user", f"Only questions {i}?") for i in range(1501)]
    made[1001] = [(i, draw.choice(["user", "assistant"]), f"Any order {i}" + draw.choice([".", ""])) for i in range(2000)]
    made[1002] = [(i, "system", f"No answer {i}.") for i in range(700)]
    made[1003] = [(i // 3, "user", "Again.") for i in range(900)]
    made[1004] = [(None, "user", f"No turn {i}.") for i in range(300)]
    made[None] = [(0, "user", "Without an id."), (1, "assistant", "Without an id.")]
    return made


@pytest.fixture(params=["true", "false"])
def partitions(spark, request):
    """With and without joining small partitions, so that conversations lie in one or in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_same_as_trying_all_edits(spark, partitions):
    made = conversations()
    rows = [(c, *r, "other") for c, rows in made.items() for r in rows]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in repair_summary(df).collect()}
    assert got.keys() == made.keys()
    assert {c: (got[c], brute_force(rows)) for c, rows in made.items() if got[c] != brute_force(rows)} == {}


def test_repaired_rows(spark):
    rows = [(7, 0, "user", "Hello."), (7, 1, "user", "Anyone?"), (7, 1, "user", "Anyone?"), (7, 3, "assistant", "Yes")]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["turn"], r["fault"], r["edit"], r["role"], r["text"]) for r in got] == [
        (0, None, "K", "user", "Hello."), (None, None, "I", "assistant", ""), (1, None, "K", "user", "Anyone?"), (1, "duplicate", "D", None, None), (3, "truncated", "K", "assistant", "Yes"),
    ]


def test_no_rows(spark):
    assert repair_summary(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
