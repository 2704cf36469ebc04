"""Ordered scans inside very large groups, such as one topic partition's log.

A window over a whole topic partition puts every record of that partition into
one task, and one partition can hold a third of a topic. These helpers cut each
group into buckets of consecutive order values, run the window inside a bucket,
and carry what a bucket needs from earlier buckets through a small per-bucket
table. The result equals the plain window, but no task holds more than one
bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Offsets per bucket: large enough that the per-bucket table stays small,
# small enough that one bucket fits comfortably in a task.
DEFAULT_BUCKET = 1_000_000


def _bucket_of(order: Column, bucket_size: int) -> Column:
    return F.call_function("div", order - F.pmod(order, F.lit(bucket_size)), F.lit(bucket_size))


def with_previous(
    df: DataFrame,
    group: list[str],
    order: str,
    carry: list[str],
    prefix: str = "prev_",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row in ``order`` within ``group``.

    ``order`` must be an integral column with distinct values inside a group.
    The first row of a group gets nulls.
    """
    b = "__bucket"
    cols = [order, *[c for c in carry if c != order]]
    rows = df.withColumn(b, _bucket_of(F.col(order), bucket_size))
    w = Window.partitionBy(*group, b).orderBy(order)
    inside = rows
    for c in cols:
        inside = inside.withColumn(prefix + c, F.lag(c).over(w))
    inside = inside.withColumn("__first", F.row_number().over(w) == 1)

    # Last row of every bucket, then the last row of the nearest earlier bucket.
    tails = rows.groupBy(*group, b).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(order)).alias("__tail")
    )
    wb = Window.partitionBy(*group).orderBy(b)
    before = tails.select(*group, b, F.lag("__tail").over(wb).alias("__before"))

    # ``inside`` is already hash-partitioned on (group, bucket) by its window,
    # so only the small per-bucket table moves for this join.
    joined = inside.join(before, on=[*group, b], how="left")
    out = joined
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("__first"), F.col("__before")[c]).otherwise(F.col(prefix + c)),
        )
    return out.drop(b, "__first", "__before")


def with_running_max_before(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    alias: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``alias``: the greatest ``value`` among rows with a smaller ``order`` in ``group``.

    Null when no earlier row exists.
    """
    b = "__bucket"
    rows = df.withColumn(b, _bucket_of(F.col(order), bucket_size))
    w = Window.partitionBy(*group, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("__inside", F.max(value).over(w))

    maxima = rows.groupBy(*group, b).agg(F.max(value).alias("__bucket_max"))
    wb = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = maxima.select(*group, b, F.max("__bucket_max").over(wb).alias("__before"))

    joined = inside.join(before, on=[*group, b], how="left")
    return joined.withColumn(alias, F.greatest("__inside", "__before")).drop(
        b, "__inside", "__before"
    )


def with_dense_number(df: DataFrame, group: list[str], bucket: Column, order: list[Column], alias: str) -> DataFrame:
    """Add ``alias``: numbers from 0 without gaps inside each ``group``, by bucket, then by ``order``.

    ``bucket`` is computed from a row's own values, so a row is in the same one
    however Spark deals the rows out. Rows are numbered inside a bucket and
    shifted by the sizes of all earlier ones, so no task sorts a whole group.
    ``order`` must be total inside a bucket, and groups and buckets not null.
    """
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    inside = rows.withColumn("__inside", F.row_number().over(Window.partitionBy(*group, b).orderBy(*order)) - 1)
    sizes = rows.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, b, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    joined = inside.join(before, on=[*group, b])
    return joined.withColumn(alias, (F.col("__before") + F.col("__inside")).cast("long")).drop(b, "__inside", "__before")
