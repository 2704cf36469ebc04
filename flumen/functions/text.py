"""Text column expressions: UTF-8 decoding, word tokens and line splitting.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators recognised by the text reader: CRLF first so it is one break.
LINE_BREAK = r"\r\n|\r|\n"

# Characters that make a value "blank": space, tab, carriage return, line feed.
BLANK_PATTERN = r"\A[ \t\r\n]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded(c: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD.

    Null stays null and empty bytes become the empty string.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def tokens(text: Column | str) -> Column:
    """Split text at each single space the way the JVM's ``String.split(" ")`` does.

    Leading and inner empty pieces are kept, trailing ones dropped; the empty
    string gives one empty token and an all-space string gives none. Case,
    punctuation, tabs and line breaks stay inside the tokens. Spark's own
    ``split`` keeps trailing empty pieces, so the trailing spaces are cut first.
    """
    t = _col(text)
    trimmed = F.rtrim(t)  # Spark's rtrim removes only U+0020
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def file_lines(text: Column | str) -> Column:
    """Lines of a whole file: breaks at CRLF, CR or LF; a final break adds no line.

    An empty file has no lines.
    """
    parts = F.split(_col(text), LINE_BREAK, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def value_lines(text: Column | str) -> Column:
    """Lines a value reads back as after it is written followed by a line feed.

    A value with line breaks gives several lines, an empty value one empty
    line, and a value ending in CR merges with the written LF into one break.
    """
    parts = F.split(F.concat(_col(text), F.lit("\n")), LINE_BREAK, -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def is_blank(text: Column | str) -> Column:
    """At least one character, all of them space, tab, CR or LF."""
    return _col(text).rlike(BLANK_PATTERN)


def has_line_break(text: Column | str) -> Column:
    return _col(text).rlike(r"[\r\n]")


def file_name(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_file(path: Column | str) -> Column:
    """Names starting with a dot are uploads still in flight."""
    return file_name(path).startswith(".")
