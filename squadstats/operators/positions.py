"""Positions and predecessors in row order, without a single-task window.

A window over a whole team (or over all rows) would sort it in one task. Here
rows are cut into buckets of consecutive order values, ``floor(order / width)``;
with unique integer orders a bucket holds at most ``width`` rows, so every
window task is bounded. A small table of bucket counts (or bucket ends) carries
what one bucket needs from the buckets before it.

Both functions are deterministic: they need no sampling and give the same
result when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 17


def _bucket(order: str, width: int):
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out_col: str = "pos",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Adds ``out_col``: the 1-based position of each row within its ``keys``
    group, by ``order`` (an integer column, unique within a group)."""
    keys = list(keys)
    bucketed = df.withColumn("_bucket", _bucket(order, width))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    numbered = bucketed.withColumn("_local", local)
    joined = numbered.join(offsets, [*keys, "_bucket"])
    return joined.withColumn(out_col, (F.col("_before") + F.col("_local")).cast("int")).drop(
        "_bucket", "_before", "_local"
    )


def with_previous(
    df: DataFrame,
    order: str,
    value: str,
    out_col: str = "previous",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Adds ``out_col``: ``value`` of the row just before each row in ``order``
    (an integer column, unique), null for the first row."""
    bucketed = df.withColumn("_bucket", _bucket(order, width))
    inside = F.lag(value).over(Window.partitionBy("_bucket").orderBy(order))
    ends = bucketed.groupBy("_bucket").agg(F.max_by(value, order).alias("_last"))
    # The row before a bucket's first row is the last row of the nearest
    # earlier bucket; the bucket table has one row per bucket.
    carry = ends.select(
        "_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry")
    )
    return (
        bucketed.withColumn("_inside", inside)
        .withColumn("_first_in_bucket", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) == 1)
        .join(carry, "_bucket")
        .withColumn(out_col, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_inside")))
        .drop("_bucket", "_inside", "_first_in_bucket", "_carry")
    )
