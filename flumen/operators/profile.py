"""Traffic profiles of topics: hot keys, partition skew, volumes, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flumen.functions.keys import MICROS_PER_HOUR, day_label, seeded_uniform, truncate_micros
from flumen.functions.text import decoded
from flumen.operators.words import top_per_group

RECORD_KEY = ["topic", "partition", "offset"]


def hot_keys(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` keys with most records per topic and their share of the topic.

    Keys are decoded; null keys are not ranked but count in the topic total.
    Ranks break ties by key in UTF-8 byte order.
    """
    # Count raw key bytes first and decode only the distinct keys; keys whose
    # bytes decode alike are then merged. One aggregate feeds both the ranking
    # and the topic totals (null keys included).
    raw = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    counts = raw.groupBy("topic", decoded("key").alias("key")).agg(F.sum("n").alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    ranked = counts.where(F.col("key").isNotNull())
    top = top_per_group(ranked, ["topic"], k, [F.col("n").desc(), F.col("key").asc()])
    return top.join(totals, on=["topic"]).select(
        "topic", "rank", "key", "n", (F.col("n") / F.col("total")).alias("share")
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records per topic partition, its share of the topic, and its ratio to the topic mean."""
    per_partition = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic")
    total = F.sum("n").over(w)
    parts = F.count(F.lit(1)).over(w)
    return per_partition.select(
        "topic",
        "partition",
        "n",
        (F.col("n") / total).alias("share"),
        (F.col("n") / (total / parts)).alias("ratio"),
    )


def hourly_volume(records: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records, value bytes, null values and distinct keys."""
    hourly = records.select(
        "topic",
        truncate_micros("timestamp", MICROS_PER_HOUR).alias("hour_start"),
        "key",
        "value",
    )
    return hourly.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys (as bytes) per topic and UTC day.

    HyperLogLog++ sketches are merged across tasks; repeated deliveries do not
    change a sketch, so the input needs no deduplication.
    """
    return records.groupBy("topic", day_label("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")
    )


def approx_value_size_quantiles(
    records: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of value size in bytes per topic; null values are left out."""
    sizes = records.where(F.col("value").isNotNull()).select(
        "topic", F.length("value").cast("long").alias("size")
    )
    q = sizes.groupBy("topic").agg(
        F.percentile_approx("size", list(quantiles), accuracy).alias("q")
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("topic", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def sample_records(records: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A seeded Bernoulli sample: each distinct record kept with probability ``fraction``.

    The draw hashes the seed with the record key, so copies of a record share
    one draw, the sample does not depend on slicing, and the filter runs before
    any shuffle.
    """
    draw = seeded_uniform(seed, *RECORD_KEY)
    return records.where(draw < F.lit(fraction)).select(*RECORD_KEY).distinct()


def key_partition_spread(records: DataFrame) -> DataFrame:
    """Keys of a topic that appear in more than one partition.

    A keyed producer sends every record of a key to one partition, so a key
    found in several partitions points at a changed partition count or a
    custom partitioner. Keys are grouped as bytes and shown decoded.
    """
    from flumen.functions.text import decoded as decode

    spread = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set("partition")).alias("partition_list"),
        )
        .where(F.size("partition_list") > 1)
    )
    return spread.select(
        "topic",
        decode("key").alias("key"),
        F.size("partition_list").alias("partitions"),
        "records",
        "partition_list",
    )
