"""Row keys, rendered records, time labels and seeded random values.

Every expression here is computed from epoch microseconds, so the results do
not depend on the session time zone: days and hours are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flumen.functions.text import decoded

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def _floor_div_long(a: Column, b: int) -> Column:
    return floor_div(a, b).cast("long")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC, rounded down."""
    return _floor_div_long(F.unix_micros(_col(ts)), MICROS_PER_MILLI)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC, rounded down."""
    return _floor_div_long(F.unix_micros(_col(ts)), MICROS_PER_SECOND)


def truncate_micros(ts: Column | str, unit_micros: int) -> Column:
    """Start of the epoch-aligned window of ``unit_micros`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_div_long(micros, unit_micros) * F.lit(unit_micros))


def hour_start(ts: Column | str) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def day_label(ts: Column | str) -> Column:
    """UTC day as ``yyyy-MM-dd``."""
    days = _floor_div_long(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def hour_label(ts: Column | str) -> Column:
    """UTC hour as ``yyyy-MM-dd-HH`` (24-hour clock, zero padded)."""
    hours = _floor_div_long(F.unix_micros(_col(ts)), MICROS_PER_HOUR)
    hour_of_day = F.pmod(hours, F.lit(24))
    return F.concat(day_label(ts), F.lit("-"), F.lpad(hour_of_day.cast("string"), 2, "0"))


def time_offset_key(ts: Column | str, offset: Column | str) -> Column:
    """Row key ``<epoch ms>_<offset>``, both unpadded decimals."""
    return F.concat(epoch_millis(ts).cast("string"), F.lit("_"), _col(offset).cast("string"))


def second_key(clock: Column | str) -> Column:
    """Row key: the epoch second of ``clock`` as unpadded decimal text."""
    return epoch_seconds(clock).cast("string")


def render_record(
    topic: Column | str = "topic",
    partition: Column | str = "partition",
    offset: Column | str = "offset",
    timestamp: Column | str = "timestamp",
    key: Column | str = "key",
    value: Column | str = "value",
) -> Column:
    """The whole record as one text value, the way a consumer record prints.

    ``key`` and ``value`` are bytes; they are decoded, and an absent one
    prints as the word ``null``. Nothing inside them is escaped.
    """

    def text_or_null(c: Column | str) -> Column:
        return F.coalesce(decoded(c), F.lit("null"))

    return F.concat(
        F.lit("ConsumerRecord(topic = "), _col(topic),
        F.lit(", partition = "), _col(partition).cast("string"),
        F.lit(", offset = "), _col(offset).cast("string"),
        F.lit(", timestamp = "), epoch_millis(timestamp).cast("string"),
        F.lit(", key = "), text_or_null(key),
        F.lit(", value = "), text_or_null(value),
        F.lit(")"),
    )


def seeded_long(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random value per row, fixed by ``seed`` and the row's columns.

    The value depends only on the seed and the given columns, never on how
    rows are sliced into partitions or ordered, and covers the whole signed
    64-bit range.
    """
    return F.xxhash64(F.lit(seed).cast("long"), *[_col(c) for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) per row, fixed by ``seed`` and the row's columns."""
    top53 = F.shiftrightunsigned(seeded_long(seed, *cols), 11)
    return top53.cast("double") / F.lit(float(2**53))
