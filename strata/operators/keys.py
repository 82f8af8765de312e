"""Dense surrogate keys 1..N in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort order and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
The sorted rows are checkpointed so that the per-partition counts and the final
numbering see the same partitioning, the partition counts (one row per
partition, a bound we choose) are turned into offsets, and each row's key is its
partition offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_keys(df: DataFrame, order: Sequence[Column], key_name: str, num_partitions: int | None = None
               ) -> DataFrame:
    """Number rows 1..N as ``key_name`` following ``order`` (a list of sort expressions).

    Rows equal under ``order`` are numbered in input order. The result is
    checkpointed, so repeated reads return the same keys.
    """
    # Without a given number, adaptive execution merges small ranges.
    count = [] if num_partitions is None else [num_partitions]
    # A pre-shuffle sequence number splits groups of equal rows across range partitions.
    staged = (
        df.withColumn("_seq", F.monotonically_increasing_id())
        .repartitionByRange(*count, *order, F.col("_seq"))
        .sortWithinPartitions(*order, F.col("_seq"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned(F.col("_pos"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    mask = (1 << _POSITION_BITS) - 1
    keyed = staged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(mask)) + 1
    )
    return keyed.select(key_name, *df.columns)
