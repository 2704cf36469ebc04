"""Building blocks of the DuckDB reference SQL that the tests compare jobs against.

DuckDB refuses to decode invalid UTF-8 rather than repairing it, so the repair
is spelled out with regular expressions over the hex form of the bytes: every
well-formed sequence is marked, every maximal ill-formed subpart becomes one
U+FFFD, which is the substitution rule Spark's ``make_valid_utf8`` follows.
"""

from __future__ import annotations

CONT = "[89AB][0-9A-F]"

# Well-formed UTF-8 sequences, one pattern per lead-byte class (Unicode table 3-7).
_VALID = [
    ("([0-7][0-9A-F])", 1),
    ("(C[2-9A-F]|D[0-9A-F]) (" + CONT + ")", 2),
    ("(E0) ([AB][0-9A-F]) (" + CONT + ")", 3),
    ("(E[1-9A-CEF]) (" + CONT + ") (" + CONT + ")", 3),
    ("(ED) ([89][0-9A-F]) (" + CONT + ")", 3),
    ("(F0) ([9AB][0-9A-F]) (" + CONT + ") (" + CONT + ")", 4),
    ("(F[1-3]) (" + CONT + ") (" + CONT + ") (" + CONT + ")", 4),
    ("(F4) (8[0-9A-F]) (" + CONT + ") (" + CONT + ")", 4),
]

# Truncated sequences that count as one ill-formed subpart, longest first.
_PREFIXES = [
    "F0 [9AB][0-9A-F] " + CONT,
    "F[1-3] " + CONT + " " + CONT,
    "F4 8[0-9A-F] " + CONT,
    "F0 [9AB][0-9A-F]",
    "F[1-3] " + CONT,
    "F4 8[0-9A-F]",
    "E0 [AB][0-9A-F]",
    "E[1-9A-CEF] " + CONT,
    "ED [89][0-9A-F]",
]


def _marked(expr: str) -> str:
    """Hex units `` HH`` with well-formed sequences marked `` vHH``."""
    s = f"regexp_replace(hex({expr}), '(..)', ' \\1', 'g')"
    for pattern, n in _VALID:
        repl = "".join(f" v\\{i}" for i in range(1, n + 1))
        s = f"regexp_replace({s}, ' {pattern}', '{repl}', 'g')"
    return s


def utf8_repair(expr: str) -> str:
    """SQL text: blob ``expr`` decoded as UTF-8, ill-formed subparts replaced by U+FFFD."""
    s = _marked(expr)
    for pattern in _PREFIXES:
        s = f"regexp_replace({s}, ' {pattern}', ' X', 'g')"
    s = f"regexp_replace({s}, ' [0-9A-F]{{2}}', ' X', 'g')"
    s = f"replace(replace(replace({s}, ' v', ''), ' X', 'EFBFBD'), ' ', '')"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE decode(unhex({s})) END"


def utf8_invalid(expr: str) -> str:
    """SQL text: true when blob ``expr`` is present and not well-formed UTF-8."""
    return f"({expr} IS NOT NULL AND regexp_matches({_marked(expr)}, ' [0-9A-F]{{2}}'))"


def tokens(v: str) -> str:
    """SQL text: the space-split tokens of ``v`` (leading/inner empties kept, trailing dropped)."""
    return (
        f"CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({v}, ' '), ' ') END"
    )


def file_lines(v: str) -> str:
    """SQL text: lines of a whole file; a final line break adds no line."""
    parts = f"regexp_split_to_array({v}, '\\r\\n|\\r|\\n')"
    return (
        f"CASE WHEN {parts}[-1] = '' THEN {parts}[1:len({parts}) - 1] ELSE {parts} END"
    )


def value_lines(v: str) -> str:
    """SQL text: lines a value reads back as after being written with a trailing line feed."""
    parts = f"regexp_split_to_array({v} || chr(10), '\\r\\n|\\r|\\n')"
    return f"{parts}[1:len({parts}) - 1]"


def epoch_ms(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000)"


def day_label(ts: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '%Y-%m-%d')"


def hour_label(ts: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '%Y-%m-%d-%H')"


def truncate(ts: str, unit_us: int) -> str:
    """SQL text: ``ts`` truncated to the epoch-aligned window of ``unit_us`` microseconds."""
    return f"({ts} - to_microseconds(epoch_us({ts}) % {unit_us}))"


DISTINCT_RECORDS = "recs AS (SELECT DISTINCT * FROM topic_records)"


def first_offsets_cte(source: str = "recs") -> str:
    return f"firsts AS (SELECT topic, \"partition\", min(\"offset\") AS first_offset FROM {source} GROUP BY ALL)"
