"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong order.

A repaired conversation is an optional system message and then pairs of user and
assistant messages. The cheapest edits that lead there are found by dynamic
programming: backwards, what each row leaves to pay from every state (nothing
kept yet, after a system, user or assistant message), then forwards along the
cheapest edits.

A long conversation lies in several partitions, which start at the same time. What
a partition's costs do to those before it depends on the costs after it, which it
doesn't know yet, but costs that differ only by a constant lead to the same edits,
and so few different ones exist that a partition follows all of them at once.
Mostly they become one after some rows. For partitions where they don't, further
passes join in the partitions that follow, twice as many each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
#: For a message that is cut off and stays.
TRUNCATED_PRICE = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: By state: initials of the roles that may follow, with the state after them.
_FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ADDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What is left to pay from each state after the last row.
_END = (0, 2 * PRICES[INSERT], PRICES[INSERT], 0)

#: A row as one byte: the place of its role's initial here (3: another role), more for its fault.
_INITIALS = "sua"
_TRUNCATED, _BLANK, _DUPLICATE = 4, 8, 9
_FAULTS = {_BLANK: "blank", _DUPLICATE: "duplicate"}
_LEGAL = {"su", "ua", "au"}

SPACES = " \t\n\x0b\x0c\r"
_KEY = ["conv_id", "turn", "role", "begins", "name", "second_name"]


@cache
def _edits(code: int, after: tuple, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row, each with what it leaves to pay and the state after it, in the order of their letters."""
    edits = [(DELETE, PRICES[DELETE] + after[state], state)]
    if code < _BLANK:
        extra = TRUNCATED_PRICE if code & _TRUNCATED else 0
        for initial, then in _FOLLOWS[state].items():
            if initial == (_INITIALS + "?")[code & 3]:
                edits.append((KEEP, extra + after[then], then))
            elif then != SYSTEM:
                edits.append((RENAME, PRICES[RENAME] + extra + after[then], then))
    return sorted(edits)


@cache
def _before(code: int, after: tuple) -> tuple:
    """What is left to pay from each state before a row, given what is left after it."""
    costs = [min(cost for _, cost, _ in _edits(code, after, state)) for state in range(4)]
    for _ in costs:
        costs = [min(cost, PRICES[INSERT] + costs[_ADDED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _choice(code: int, after: tuple, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a row, of equal ones the first by their letters, and the state after them."""
    costs, letters = _before(code, after), ""
    while True:
        added = (INSERT, PRICES[INSERT] + costs[_ADDED[state]], _ADDED[state])
        edit, _, state = next(e for e in sorted([*_edits(code, after, state), added]) if e[1] == costs[state])
        letters += edit
        if edit != INSERT:
            return letters, state


@cache
def _tables() -> tuple[list[tuple], list[list[int]]]:
    """All costs that can be left at any place, less the smallest, and for each row code which follow which, backwards."""
    known = [_END]
    moves: list[list[int]] = [[] for _ in range(_DUPLICATE + 1)]
    for after in known:
        for code, row in enumerate(moves):
            costs = _before(code, after)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in known:
                known.append(costs)
            row.append(known.index(costs))
    return known, moves


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every conversation in a partition its first row's key and its rows' codes.

    The first and the last one may go on in other partitions. For these, ``then``
    tells which costs before them follow from which costs after them.
    """
    number, moves = TaskContext.get().partitionId(), _tables()[1]

    def followed(codes: bytearray) -> list[int]:
        costs = list(range(len(moves[0])))
        for code in reversed(codes):
            costs = [moves[code][c] for c in costs]
        return costs

    def batch(pieces: list, open_ends: tuple[bool, bool]) -> pa.RecordBatch:
        open_at = {n for n, is_open in zip((0, len(pieces) - 1), open_ends) if is_open}
        columns = [pa.array(c, t) for c, t in zip(zip(*(key for key, _ in pieces)), types)]
        columns += [pa.array([number] * len(pieces), pa.int32()), pa.array([bytes(codes) for _, codes in pieces], pa.binary())]
        columns.append(pa.array([followed(codes) if n in open_at else None for n, (_, codes) in enumerate(pieces)], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, [*_KEY, "piece", "codes", "then"])

    pieces: list[tuple[tuple, bytearray]] = []
    first = True
    for rows in batches:
        types = [rows.schema.field(c).type for c in _KEY]
        for *key, code in zip(*(rows.column(c).to_pylist() for c in [*_KEY, "code"])):
            if not pieces or pieces[-1][0][0] != key[0]:
                pieces.append((tuple(key), bytearray()))
            pieces[-1][1].append(code)
        if len(pieces) > 10_000:
            yield batch(pieces[:-1], (first, False))
            first, pieces = False, pieces[-1:]
    if pieces:
        yield batch(pieces, (first, True))


def _costs_after(pieces: DataFrame) -> DataFrame:
    """For each piece but the last of a conversation (conv_id, piece), the number of the costs after it."""
    conversation = Window.partitionBy("conv_id")
    cut = pieces.where("then is not null").select("conv_id", "piece", "then", F.count("*").over(conversation).alias("n")).where("n > 1")
    spans = checkpointed(cut.select("conv_id", "piece", "then", F.row_number().over(conversation.orderBy(F.desc("piece"))).alias("place")))
    step = 1
    while spans.where((F.col("place") > step) & (F.array_min("then") < F.array_max("then"))).limit(1).count():
        further = spans.select(F.col("conv_id").alias("conv"), (F.col("place") + step).alias("at"), F.col("then").alias("further"))
        joined = spans.join(further, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at")), "left")
        then = F.when(F.col("further").isNull(), F.col("then")).otherwise(F.transform("further", lambda c: F.get("then", c)))
        spans = checkpointed(joined.select("conv_id", "piece", then.alias("then"), "place"))
        step *= 2
    before = F.lag("then").over(conversation.orderBy("place"))
    return spans.select("conv_id", "piece", F.get(before, F.lit(0)).alias("after")).where("after is not null")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the cheapest edits to rows that come in order, the piece that they belong to before them."""
    known, moves = _tables()
    nothing = object()
    conversation, last, state = nothing, None, START
    codes, afters, at = b"", [], 0
    out: list[tuple] = []

    def close() -> None:
        nonlocal state
        while state in (SYSTEM, USER):
            state = _ADDED[state]
            out.append((conversation, None, None, None, INSERT, _ROLES[state], ""))

    def batch() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *[pa.string()] * 5]
        arrays = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "turn", "given_role", "fault", "edit", "role", "text"])

    for rows in batches:
        columns = [rows.column(c).to_pylist() for c in ("conv_id", "turn", "role", "name", "second_name", "codes", "after", "text")]
        for conv, turn, role, name, second, piece, after, text in zip(*columns):
            if piece is not None:
                if conv != conversation:
                    close()
                    conversation, last, state = conv, None, START
                codes, at = piece, 0
                afters = [after]
                for code in reversed(codes[1:]):
                    afters.append(moves[code][afters[-1]])
                afters.reverse()
                continue
            if (turn, name, second) == last:
                out.append((conv, turn, role, "blank" if code == _BLANK else "duplicate", DELETE, None, None))
                continue
            last, code = (turn, name, second), codes[at]
            letters, then = _choice(code, known[afters[at]], state)
            at += 1
            for _ in letters[1:]:
                state = _ADDED[state]
                out.append((conv, None, None, None, INSERT, _ROLES[state], ""))
            state = then
            fault, edit = _FAULTS.get(code) or ("truncated" if code & _TRUNCATED else None), letters[-1]
            kept = (None, None) if edit == DELETE else (role if edit == KEEP else _ROLES[state], text)
            out.append((conv, turn, role, fault, edit, *kept))
        if out:
            yield batch()
    close()
    yield batch()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that turn each conversation into a well-formed one at the lowest price, applied.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    Null roles and texts are taken for one space. Rows are taken by turn (nulls
    first), those of one turn by role and the first characters of their texts. A row is ``blank``, a
    ``duplicate`` of an earlier row's role and text, or ``truncated`` (doesn't end
    in ``.!?``); the first that fits is its fault.

    Returns a row for each row (conv_id, turn, given_role, fault, edit, role,
    text) and each inserted one (without turn and given_role). Edits are K (keep),
    R (another role), D (delete; role and text are null) and I (insert an empty
    message). Blank rows and duplicates are always deleted. Of equally cheap edits
    the first by their letters are taken. A conversation's rows come in order, one
    after another, from one task. Rows with null conv_id are one conversation.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Two hashes stand for a conversation's row with a role and text.
    rows = rows.select("conv_id", "turn", "role", F.substring("text", 1, 16).alias("begins"), F.xxhash64("conv_id", "role", "text").alias("name"), F.xxhash64("text", "role", "conv_id").alias("second_name"), "text")
    facts = rows.select(*_KEY, _code().alias("code")).distinct()
    turns = facts.groupBy("name", "second_name").agg(F.count("*").alias("n"), F.max(F.col("turn").isNull()).alias("unplaced"), F.min("turn").alias("first")).where("n > 1")
    repeated = F.col("n").isNotNull() & F.col("turn").isNotNull() & (F.col("unplaced") | (F.col("turn") > F.col("first")))
    facts = facts.join(turns, ["name", "second_name"], "left").withColumn("code", F.when(repeated & (F.col("code") != _BLANK), _DUPLICATE).otherwise(F.col("code")))
    facts = facts.select(*_KEY, "code").repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)
    key = "conv_id long, turn long, role string, begins string, name long, second_name long"
    pieces = checkpointed(facts.mapInArrow(_pieces, f"{key}, piece int, codes binary, then array<int>"))
    after = _costs_after(pieces).select(F.col("conv_id").alias("conv"), F.col("piece").alias("part"), "after")
    pieces = pieces.join(after, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("piece") == F.col("part")), "left")
    pieces = pieces.select(*_KEY, "codes", F.coalesce("after", F.lit(0)).alias("after"), F.lit(None).cast("string").alias("text"))
    both = pieces.unionByName(rows.withColumn("codes", F.lit(None).cast("binary")).withColumn("after", F.lit(None).cast("int")))
    ordered = both.repartition("conv_id").sortWithinPartitions(*_KEY, F.col("codes").isNull())
    return ordered.mapInArrow(_repaired, "conv_id long, turn long, given_role string, fault string, edit string, role string, text string")


def _code() -> Column:
    text = F.rtrim("text", F.lit(SPACES))
    initial = F.position(F.substring("role", 1, 1), F.lit(_INITIALS))  # counts from 1
    place = F.when((F.col("role") == "") | (initial == 0), len(_INITIALS)).otherwise(initial - 1)
    return F.when(text == "", _BLANK).otherwise(place + F.when(F.right(text, F.lit(1)).isin(*".!?"), 0).otherwise(_TRUNCATED))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    out: list[tuple] = []

    class Conversation:
        def __init__(self, conv_id: int | None):
            self.conv_id, self.turns, self.first, self.last = conv_id, 0, None, None
            self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            self.illegal, self.cost, self.audit, self.before = 0, 0, bytearray(), None
            self.repaired, self.messages = hashlib.sha256(), 0

        def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
            if given is not None:
                self.illegal += self.before is not None and self.before + given[:1] not in _LEGAL
                self.before = given[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault is not None:
                self.faults[fault] += 1
            self.cost += PRICES[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
            self.audit += edit.encode()
            if edit != DELETE:
                self.repaired.update(f"{'\n' if self.messages else ''}{role}:{text}".encode("utf-8", "replace"))
                self.messages += 1

        def row(self) -> tuple:
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest()

    now = None
    for rows in batches:
        for conv_id, *row in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "turn", "given_role", "fault", "edit", "role", "text"))):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    out.append(now.row())
                now = Conversation(conv_id)
            now.add(*row)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(now.row(), types)], names)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair takes.

    Returns conv_id; gaps, the turn numbers missing between its first and last;
    how many rows are blank, duplicate and truncated; illegal, how often a role
    follows one that it can't follow; cost and audit, the price and the letters of
    the edits in order; repaired_sha256, the hash of the repaired ``role:text``
    lines. Arguments as for ``repair_conversations``.

    A hash covers a conversation from its first row to its last, so these pass
    through one task, one at a time.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return repair_conversations(conversations).mapInArrow(_summed, schema)
