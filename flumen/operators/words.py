"""Word tokens and word counts.

Tokens follow the JVM's ``split(" ")``: text split at single spaces, leading
and inner empty pieces kept, trailing ones dropped; the empty string is one
empty word and an all-space text has none. Counting is a two-phase hash
aggregate: every task counts its own tokens before the shuffle, so a hot word
costs one row per task, not one row per occurrence.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flumen.functions.text import tokens


def word_rows(df: DataFrame, text: str | Column, *keep: str, with_pos: bool = False) -> DataFrame:
    """One row per token of ``text``, keeping the ``keep`` columns. Null text gives no rows."""
    text_col = F.col(text) if isinstance(text, str) else text
    if with_pos:
        return df.select(*keep, F.posexplode(tokens(text_col)).alias("pos", "word"))
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def count_words(words: DataFrame, *by: str) -> DataFrame:
    """Occurrences of each word per ``by`` group: columns ``*by, word, n``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word in UTF-8 byte order: ``rank, word, n``.

    The global limit plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition, so it never sorts all words in one task.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def top_per_group(counts: DataFrame, group: list[str], k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based ``rank``.

    A rank filter over a window lets Spark cut each group to ``k`` rows inside
    every task before the shuffle, so a group with many rows stays cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def approx_top_words(words: DataFrame, k: int, tracked: int = 10_000) -> DataFrame:
    """Estimate the ``k`` most frequent words with at most ``tracked`` counters in each task.

    Memory is bounded whatever the size of the vocabulary; the more words are
    tracked, the smaller the error. Returns ``word, n`` (n as an estimate).
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n"))
