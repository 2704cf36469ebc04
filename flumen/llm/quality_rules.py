"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents whose measure exceeds a cutoff. Labelled documents
show how many good ones a cutoff would reject. All rules of a stratum together may
reject at most ``MOST_REJECTED`` of its good documents, so each has an equal part of
that. A cutoff is admitted only if an exact binomial test shows that it keeps to its
part; the error level is divided by the number of tests, so all admitted cutoffs
keep their promise at once with confidence 1 - ``ERROR``. Equal texts are no
evidence of their own and count once.
Of those, each stratum takes the one that rejects most bad documents, and of
equals the loosest. A stratum with too few labels to prove anything has no rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table

#: Share of a stratum's good documents that its rules may reject together.
MOST_REJECTED = 0.01
#: Chance that any admitted cutoff rejects more.
ERROR = 0.05
#: Cutoffs tried for each rule: a measure may be at most so large.
RULES = {
    "symbols": ("n_symbols / n_words", [i / 20 for i in range(1, 41)]),
    "duplicate_lines": ("n_dup_lines / n_lines", [i / 40 for i in range(1, 40)]),
    "repeated_words": ("n_repeat_words / n_words", [i / 40 for i in range(1, 13)]),
    "word_length": ("word_chars / n_words", [i / 2 for i in range(10, 50)]),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def measure(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words for the whole column text."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACE), "")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = documents.select(
        "*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        F.coalesce(F.length(F.regexp_replace("text", _SPACE, "")), F.lit(0)).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
    )
    windows = F.expr(f"if(size(_words) < {WINDOW}, array(), transform(sequence(1, size(_words) - {WINDOW - 1}), i -> xxhash64(slice(_words, i, {WINDOW}))))")
    second = first.select(
        "*", windows.alias("_windows"), F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    # Equal windows are neighbours once sorted; texts without any are not sorted.
    order = F.expr("if(size(array_distinct(_windows)) = size(_windows), array(), array_sort(transform(_windows, (h, i) -> struct(h, i))))")
    third = second.select("*", order.alias("_order"))
    repeated = F.expr("array_sort(transform(filter(transform(_order, (w, j) -> struct(w.i as i, get(_order, j - 1).h <=> w.h or get(_order, j + 1).h <=> w.h as again)), w -> w.again), w -> w.i))")
    fourth = third.select("*", repeated.alias("_repeated"))
    covered = F.expr(f"transform(_repeated, (p, j) -> cast(least({WINDOW}, coalesce(get(_repeated, j + 1) - p, {WINDOW})) as bigint))")
    return fourth.withColumn("n_repeat_words", _sum(covered)).drop("_words", "_lines", "_windows", "_order", "_repeated")


def _log_factorial(n: Column) -> Column:
    """Stirling's series, exact to about 12 digits after a shift by eight."""
    x = n + 9.0
    shift = F.log(n + 1.0)
    for i in range(2, 9):
        shift = shift + F.log(n + float(i))
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x) - shift


def binomial_tail(rejected: Column, tried: Column, share: float) -> Column:
    """Chance of at most so many rejections if each of the tried is rejected with this chance.

    The terms fall towards zero rejections; those far beyond double precision
    are not summed. Both counts are doubles.
    """
    last = _log_factorial(tried) - _log_factorial(rejected) - _log_factorial(tried - rejected) + rejected * math.log(share) + (tried - rejected) * math.log1p(-share)
    odds = (1 - share) / share
    terms = F.least(rejected, 40 * F.sqrt(tried) + 50).cast("int")
    begin = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def step(state: Column, i: Column) -> Column:
        k = rejected - i + 1
        term = state["term"] * k * odds / (tried - k + 1)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    tail = F.exp(last) * F.aggregate(F.sequence(F.lit(1), F.greatest(terms, F.lit(1))), begin, step)["sum"]
    return F.when(rejected > share * tried, F.lit(1.0)).when(rejected == 0, F.exp(tried * math.log1p(-share))).otherwise(tail)


def choose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Admitted cutoffs by stratum and rule, from measured rows with stratum and good (1 or 0)."""
    tries = F.concat(*(F.expr(f"transform(array({','.join(f'{c}D' for c in cutoffs)}), c -> struct('{rule}' as rule, c as cutoff, coalesce({measured} > c, false) as rejected))") for rule, (measured, cutoffs) in RULES.items()))
    tried = labelled.select("stratum", "good", F.explode(tries).alias("t")).groupBy("stratum", "t.rule", "t.cutoff").agg(
        F.sum("good").cast("double").alias("n_good"),
        F.sum(F.when(F.col("t.rejected"), F.col("good")).otherwise(0)).cast("double").alias("good_rejected"),
        F.sum(F.when(F.col("t.rejected"), 1 - F.col("good")).otherwise(0)).alias("bad_rejected"),
    )
    strata = max(labelled.select("stratum").distinct().count(), 1)
    level = ERROR / (strata * sum(len(c) for _, c in RULES.values()))
    admitted = tried.where("bad_rejected > 0").where(binomial_tail(F.col("good_rejected"), F.col("n_good"), MOST_REJECTED / len(RULES)) <= level)
    return admitted.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("bad_rejected", "cutoff")).alias("cutoff"))


def apply_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judges every row of ``documents`` (doc_id, text, lang) by the base limits and the rules of its language.

    ``labels`` has doc_id and quality; rows without either don't count. Returns
    doc_id, the measures, base_failed and kept. Null and empty texts fail the
    base limits. Rows without a language are a stratum of their own; repeated
    rows are judged alike; without labels only the base limits hold.
    """
    measured = measure(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text", F.xxhash64("text").alias("text_key"))).drop("text")
    measured = checkpointed(measured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(F.when(F.col("quality") > 0, 1).otherwise(0)).alias("good"))
    labelled = measured.where("not base_failed").join(known, "doc_id").groupBy("stratum", "text_key")
    cutoffs = choose_cutoffs(labelled.agg(F.min("good").alias("good"), *(F.first(c).alias(c) for c in MEASURES)))
    limits = cutoffs.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"most_{rule}") for rule in RULES))
    judged = measured.join(limits, "stratum", "left")
    broken = " or ".join(f"coalesce({measured_as} > most_{rule}, false)" for rule, (measured_as, _) in RULES.items())
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, F.expr(f"not base_failed and not (n_words > 0 and ({broken}))").alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judges all stored documents by rules set on the stored labels."""
    return apply_rules(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
