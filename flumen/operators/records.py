"""Record-level operators: decoding, filters, quality checks and log order.

Inputs are records with Spark's Kafka source schema. Operators that need one
row per record take the output of ``distinct_records`` (copies removed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flumen.functions.text import decoded, has_line_break, is_blank, is_valid_utf8
from flumen.operators.sequence import with_previous, with_running_max_before

RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]
# Offsets that one task orders with their payloads, which can be tens of KB each.
PAYLOAD_BUCKET = 20_000


def record_values(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` with the value decoded (null stays null)."""
    return records.select(*RECORD_KEY, decoded("value").alias("value"))


def non_empty(records: DataFrame) -> DataFrame:
    """Records whose value is present and at least one byte long; blanks stay."""
    return records.where(F.col("value").isNotNull() & (F.length("value") > 0))


def copy_counts(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with the number of delivered copies."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def retry_copies(records: DataFrame) -> DataFrame:
    """Records repeating key, value and timestamp of the previous record of their partition.

    The previous record is the one with the next smaller offset present. Bytes
    are compared exactly and a null equals a null, as producer retries repeat them.
    """
    prev = with_previous(
        records.select(*RECORD_KEY, "key", "value", "timestamp"),
        group=PARTITION_KEY,
        order="offset",
        carry=["key", "value", "timestamp"],
        bucket_size=PAYLOAD_BUCKET,
    )
    same = (
        F.col("key").eqNullSafe(F.col("prev_key"))
        & F.col("value").eqNullSafe(F.col("prev_value"))
        & F.col("timestamp").eqNullSafe(F.col("prev_timestamp"))
    )
    return prev.where(F.col("prev_offset").isNotNull() & same).select(
        *RECORD_KEY, F.col("prev_offset").alias("previous_offset")
    )


def late_records(records: DataFrame, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Records whose timestamp trails the partition's earlier high mark by more than ``max_lag_ms``.

    The high mark of a record is the greatest timestamp among records with
    smaller offsets in the same topic partition.
    """
    micros = records.select(*RECORD_KEY, F.unix_micros("timestamp").alias("ts_us"))
    marked = with_running_max_before(
        micros, group=PARTITION_KEY, order="offset", value="ts_us", alias="high_us"
    )
    lateness = F.col("high_us") - F.col("ts_us")
    return marked.where(lateness > F.lit(max_lag_ms * 1000)).select(
        *RECORD_KEY,
        F.call_function("div", lateness, F.lit(1000)).cast("long").alias("lateness_ms"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Offset ranges missing between consecutive present offsets of each partition."""
    offsets = records.select(*RECORD_KEY).distinct()
    prev = with_previous(offsets, group=PARTITION_KEY, order="offset", carry=[])
    gaps = prev.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        *PARTITION_KEY,
        (F.col("prev_offset") + 1).alias("gap_from"),
        F.col("offset").alias("gap_until"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def utf8_flags(records: DataFrame) -> DataFrame:
    """Add ``bad_key`` and ``bad_value``: present but not well-formed UTF-8."""
    return records.withColumn(
        "bad_key", F.col("key").isNotNull() & ~is_valid_utf8("key")
    ).withColumn("bad_value", F.col("value").isNotNull() & ~is_valid_utf8("value"))


def validation_profile(records: DataFrame) -> DataFrame:
    """Per topic: records and counts of missing, empty, blank, undecodable and multi-line values."""
    value = F.col("value")
    text = value.cast("string")
    valid = is_valid_utf8(value)

    def count_where(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("key").isNull()).alias("null_keys"),
        count_where(value.isNull()).alias("null_values"),
        count_where(F.length(value) == 0).alias("empty_values"),
        count_where((F.length(value) > 0) & is_blank(text)).alias("blank_values"),
        count_where(~valid).alias("invalid_values"),
        count_where(valid & has_line_break(text)).alias("multi_line_values"),
    )


def compacted_view(records: DataFrame) -> DataFrame:
    """The latest value per partition and key, as log compaction keeps it.

    The record with the greatest offset of each (partition, key bytes) wins;
    a null value deletes the key. Null keys are never compacted.
    """
    latest = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value"), "offset").alias("last"))
    )
    return latest.where(F.col("last.value").isNotNull()).select(
        "topic",
        "partition",
        decoded("key").alias("key"),
        F.col("last.offset").alias("offset"),
        decoded(F.col("last.value")).alias("value"),
    )


# JSON types that count as integers and as numbers in a typed field.
_LAST = "end of payload"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def json_object_fields(text: Column, fields: dict[str, str]) -> tuple[Column, list[Column]]:
    """Parse ``text`` as one JSON object and pull typed fields out of it.

    ``fields`` maps a field name to ``string``, ``integer`` or ``number``.
    Returns (is_object, field columns). A missing field, a JSON null or a value
    of another type gives null; names are case-sensitive. A repeated name keeps its
    last value if ``spark.sql.variant.allowDuplicateKeys`` is on, else the text
    doesn't parse. Parsing uses
    Spark's VARIANT type, which keeps the JSON type of every value.
    """
    # In a list with a last item, text after the object or a second one would show.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    v = F.variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "string") == _LAST
    is_object = F.coalesce(alone & text.rlike(r"^\s*\{"), F.lit(False))
    out = []
    for name, kind in fields.items():
        sub = F.variant_get(v, f"$.{name}", "variant")
        t = F.schema_of_variant(sub)
        if kind == "string":
            value = F.when(t == "STRING", F.variant_get(sub, "$", "string"))
        elif kind == "integer":
            value = F.when(t.isin(_INTEGER_TYPES), F.variant_get(sub, "$", "bigint"))
        elif kind == "number":
            numeric = t.isin([*_INTEGER_TYPES, "DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")
            value = F.when(numeric, F.try_variant_get(sub, "$", "double"))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
        out.append(value.alias(name))
    return is_object, out
