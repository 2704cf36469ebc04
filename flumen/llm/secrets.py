"""Secrets in texts: known patterns, and strings that look random.

Random strings and ordinary identifiers differ in which characters follow which.
Two Markov models, one for each kind, are trained on labelled samples: the values
that the patterns find, and other long words that recur in the same texts. A string
counts as a secret if it is far likelier under the first model.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table


@dataclass(frozen=True)
class Pattern:
    """A kind of secret. ``value`` is the group that must have ``least`` characters."""

    kind: str
    regex: str
    value: int
    least: int


#: Matches are leftmost, don't overlap within a kind, and are dropped if their value is too short.
PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Whole runs: asking for their least length at once finds the same matches.
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KINDS = (*(p.kind for p in PATTERNS), RANDOM)

#: Documents that the models are trained on, at most: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 4_000
_ALPHABET = "A-Za-z0-9+/_=-"
_ALPHABET_SIZE = 67
_LEAST_TRAINED = 8
#: How many sightings of a character the general frequencies outweigh.
_LEANING = 10
LEAST_RANDOM = 16
#: The log-likelihood ratio from which a string counts as random: odds of a million to one, and more.
LEAST_RATIO = 20.0
_CODES = 128
#: Parts of a text that are looked at together: 300 matches with the text between them.
_BLOCK = 900
# Private-use characters: one marks matches, and stands in for itself as the other.
_MARK, _OTHER = "\ue000", "\ue001"
# Not a character of any text: stands for each character of a value before it is masked.
_HIDDEN = "\ufdd0"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: Pattern, number: int) -> Column:
    """Array of (start, kind number, end, value) of all matches, in code points.

    Arrays are copied when they grow, so the parts of a long text are looked at in
    blocks, whose places are then moved by the length of all blocks before.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), pattern.regex, f"{_MARK}$0{_MARK}${pattern.value}{_MARK}")
    kind = "array<struct<start:int,kind:int,end:int,value:string>>"
    begin = F.struct(F.lit(0).alias("part"), F.lit(0).alias("start"), F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        """Parts are text, match, value, text, match, value, ..., text."""
        after = state["at"] + F.when(state["part"] == 2, 0).otherwise(F.length(part))
        span = F.struct(state["start"].alias("start"), F.lit(number).alias("kind"), state["at"].alias("end"), part.alias("value"))
        found = (state["part"] == 2) & (F.length(part) >= pattern.least)
        return F.struct(
            ((state["part"] + 1) % 3).alias("part"), F.when(state["part"] == 1, state["at"]).otherwise(state["start"]).alias("start"),
            after.alias("at"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def in_blocks(parts: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int"))
        return F.transform(blocks, lambda b: F.aggregate(F.slice(parts, b * _BLOCK + 1, F.lit(_BLOCK)), begin, step))

    def joined(blocks: Column) -> Column:
        def moved(block: Column, i: Column) -> Column:
            before = F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda total, b: total + b["at"])
            return _let(before, lambda by: F.transform(block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["value"].alias("value"))))

        return F.flatten(F.transform(blocks, moved))

    return _let(_let(F.split(marked, _MARK), in_blocks), joined)


def _pairs(words: DataFrame) -> DataFrame:
    """Counts of each character after each, as one number; the first follows a blank."""
    code = F.expr(f"transform(sequence(1, length(word)), i -> ascii(substr(concat(' ', word), i, 1)) * {_CODES} + ascii(substr(word, i, 1)))")
    return words.select("label", F.explode(code).alias("pair")).groupBy("pair").agg(F.sum("label").alias("random"), F.sum(1 - F.col("label")).alias("ordinary"))


def _chances(counts: dict[int, int]) -> list[float]:
    """Chance of each character after each. Rare first characters lean on how frequent the second is anywhere."""
    first, second = [0] * _CODES, [0] * _CODES
    for pair, n in counts.items():
        first[pair // _CODES] += n
        second[pair % _CODES] += n
    anywhere = [(n + 1) / (sum(second) + _ALPHABET_SIZE) for n in second]
    return [(counts.get(a * _CODES + b, 0) + _LEANING * anywhere[b]) / (first[a] + _LEANING) for a in range(_CODES) for b in range(_CODES)]


def train(documents: DataFrame) -> Column:
    """Log-likelihood ratios of random to ordinary for each pair of characters, as a constant array.

    Learns from at most TRAINING_DOCUMENTS of ``documents`` (doc_id, text).
    Without samples all ratios are 0.
    """
    chosen = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # Written first, or Spark would search all texts for samples before it picks the chosen ones.
    texts = checkpointed(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rest = F.col("text")
    for pattern in PATTERNS:
        rest = F.regexp_replace(rest, pattern.regex, " ")
    values = F.concat(*(F.transform(_spans(F.col("text"), p, n), lambda s: s["value"]) for n, p in enumerate(PATTERNS)))
    long_words = F.regexp_extract_all(rest, F.lit(f"(?<![{_ALPHABET}])[{_ALPHABET}]{{{_LEAST_TRAINED},}}"), 0)
    samples = texts.select(values.alias("values"), long_words.alias("words"))
    labelled = [samples.select(F.explode(name).alias("word"), F.lit(int(name == "values")).alias("label")) for name in ("values", "words")]
    words = labelled[0].union(labelled[1]).select(F.regexp_replace("word", f"[^{_ALPHABET}]", "").alias("word"), "label").where("word != ''")
    # Identifiers recur. A word seen once could itself be a secret that no pattern knows.
    pairs = _pairs(words.groupBy("word", "label").count().where("label = 1 or count > 1"))
    counts = {r["pair"]: (r["random"], r["ordinary"]) for r in pairs.collect()}  # at most one row for each pair of characters
    random, ordinary = (_chances({pair: n[kind] for pair, n in counts.items()}) for kind in (0, 1))
    table = [round(math.log(a / b), 4) for a, b in zip(random, ordinary, strict=True)]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")


def _random_spans(text: Column, ratios: Column) -> Column:
    pattern = Pattern(RANDOM, f"(?<![{_ALPHABET}])[{_ALPHABET}]{{{LEAST_RANDOM},}}", 0, LEAST_RANDOM)

    def ratio(word: Column) -> Column:
        codes = F.transform(F.split(word, ""), F.ascii)
        return F.aggregate(codes, F.struct(F.lit(32).alias("last"), F.lit(0.0).alias("sum")), lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.get(ratios, s["last"] * _CODES + c)).alias("sum")))["sum"]

    return F.filter(_spans(text, pattern, len(PATTERNS)), lambda s: ratio(s["value"]) >= LEAST_RATIO)


def find_secrets(documents: DataFrame, ratios: Column) -> DataFrame:
    """Adds secrets to ``documents``: an array of start, kind (a number in KINDS), end and value, in order.

    Places are code points of the whole text, ends exclusive. Random strings that
    touch a match of a pattern are left out. Null and empty texts have none. A
    column of that name is replaced; no other column than text is read.
    """
    text = F.coalesce("text", F.lit(""))
    known = documents.withColumn("secrets", F.concat(*(_spans(text, p, n) for n, p in enumerate(PATTERNS))))
    apart = F.filter(_random_spans(text, ratios), lambda r: ~F.exists("secrets", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return known.withColumn("secrets", F.array_sort(F.concat("secrets", apart)))


def mask_secrets(found: DataFrame) -> DataFrame:
    """Replaces the value of every match in ``secrets`` by ``[secret]`` in text, at its own place only.

    Values that overlap become one ``[secret]``. Texts without secrets stay as they are.
    """

    def hidden(text: Column, secret: Column) -> Column:
        """A value ends where its match ends."""
        length = F.length(secret["value"])
        return F.overlay(text, F.repeat(F.lit(_HIDDEN), length), secret["end"] - length + 1, length)

    masked = F.regexp_replace(F.aggregate("secrets", F.col("text"), hidden), f"{_HIDDEN}+", "[secret]")
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in all stored documents, without their values."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, train(documents)).select("doc_id", "secrets")
    counts = [F.expr(f"size(filter(secrets.kind, k -> k = {n}))").cast("long").alias(f"n_{p.kind}") for n, p in enumerate(PATTERNS)]
    base = _listed(F.filter("secrets", lambda s: s["kind"] < len(PATTERNS)))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
