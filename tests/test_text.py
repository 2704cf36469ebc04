"""Tokens, lines and UTF-8 handling, checked against plain Python statements of the rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flumen.functions.text import decoded, file_lines, is_blank, is_valid_utf8, tokens, value_lines


def jvm_split_on_space(s: str) -> list[str]:
    """The JVM's String.split(" "): trailing empty pieces removed, "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("你好 世界", ["你好", "世界"]),
    ("line\nbreak here", ["line\nbreak", "here"]),
]


def test_token_table(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES] + [(None,)], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got[:-1] == [want for _, want in TOKEN_CASES]
    assert got[-1] is None
    exploded = df.select(F.explode(tokens("v"))).count()
    assert exploded == sum(len(w) for _, w in TOKEN_CASES)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\n", max_size=6), min_size=1, max_size=30))
def test_tokens_match_jvm_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [jvm_split_on_space(t) for t in texts]


def python_file_lines(s: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", s)
    return parts[:-1] if parts[-1] == "" else parts


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="a \r\n", max_size=6), min_size=1, max_size=20))
def test_file_and_value_lines(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(file_lines("v"), value_lines("v")).collect()
    for t, r in zip(texts, rows):
        assert r[0] == python_file_lines(t)
        # A value written with a trailing LF reads back as the lines of that text.
        assert r[1] == python_file_lines(t + "\n")


def test_empty_file_has_no_lines(spark):
    df = spark.createDataFrame([("",), ("\n",), ("a\r\n",), ("a\rb",)], "v string")
    assert [r[0] for r in df.select(file_lines("v")).collect()] == [[], [""], ["a"], ["a", "b"]]


# Made-up byte strings, several of them deliberately malformed UTF-8.
BYTE_CASES = [
    b"a\xffb",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xe2\x82",
    b"\xe2\x82a",
    b"\xf0\x9f\x98",
    b"\xf4\x90\x80\x80",
    b"ok",
    b"",
    b"caf\xc3\xa9",
    b"e\xcc\x81",
]


def test_decoding_replaces_each_bad_sequence(spark):
    df = spark.createDataFrame([(b,) for b in BYTE_CASES] + [(None,)], "b binary")
    rows = df.select(decoded("b"), is_valid_utf8("b")).collect()
    for b, r in zip(BYTE_CASES, rows):
        assert r[0] == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r[1] == valid
    assert rows[-1][0] is None


@pytest.mark.parametrize(
    "text,blank",
    [(" ", True), ("\t\r\n ", True), ("", False), (" a ", False), (" \u0085", False), ("\u00a0", False)],
)
def test_blank(spark, text, blank):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(is_blank("v")).first()[0] is blank


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=8), min_size=1, max_size=40))
def test_decoding_matches_python_on_random_bytes(spark, blobs):
    # Random bytes, most of them malformed UTF-8 on purpose.
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    rows = df.select(decoded("b"), is_valid_utf8("b")).collect()
    for b, r in zip(blobs, rows):
        assert r[0] == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8")
            assert r[1] is True
        except UnicodeDecodeError:
            assert r[1] is False
