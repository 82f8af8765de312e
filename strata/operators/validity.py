"""Validity intervals of versioned rows (slowly changing dimension, type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start_end_dates(df: DataFrame, keys: Sequence[str], start: str, order: Sequence[Column | str],
                         end_name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``end_name``: one day before the next version's start within ``keys``; NULL for the last.

    ``order`` lists the expressions that sort the versions of one key, each
    ascending with NULLs first (start first). NULL keys form one group.

    A window partitioned by key alone would sort a key holding a large share of
    the rows in one task. Instead the rows are range-partitioned on
    (keys, order), so a hot key spreads over several partitions; a window over
    (partition, key) finds each row's successor inside its partition, and the
    last row of a key in a partition takes the first row of the next non-empty
    partition when that row has the same key. Those first rows are one per
    partition, a bound we choose, and are broadcast.
    """
    spark = df.sparkSession
    keys = list(keys)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    key_sort = [F.col(k).asc_nulls_first() for k in keys]
    # A pre-shuffle sequence number makes every row distinct in the range order.
    staged = (
        df.withColumn("_seq", F.monotonically_increasing_id())
        .select("*", *order_exprs)
        .repartitionByRange(num_partitions, *key_sort,
                            *[F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_exprs))],
                            F.col("_seq").asc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sort_cols = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_exprs))] + [F.col("_seq").asc()]
    # First row of every non-empty partition (struct ordering puts NULLs first, as the range order does).
    head = F.min(F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          *[F.col(f"_o{i}") for i in range(len(order_exprs))], F.col("_seq"),
                          F.col(start).alias("_start")))
    heads = staged.groupBy("_part").agg(head.alias("_h"))
    following = heads.select("_part", F.lead("_h").over(Window.orderBy("_part")).alias("_next"))

    w = Window.partitionBy("_part", *keys).orderBy(*sort_cols)
    with_local = staged.withColumn("_local_next", F.lead(F.col(start)).over(w)).withColumn(
        "_is_last", F.lead(F.lit(True)).over(w).isNull())
    joined = with_local.join(F.broadcast(following), "_part", "left")
    same_key = reduce(lambda a, b: a & b,
                      [F.col(k).eqNullSafe(F.col(f"_next._k{i}")) for i, k in enumerate(keys)])
    next_start = F.when(F.col("_is_last"), F.when(F.col("_next").isNotNull() & same_key, F.col("_next._start"))
                        ).otherwise(F.col("_local_next"))
    return joined.withColumn(end_name, F.date_sub(next_start, 1)).select(*df.columns, end_name)


def valid_on_join(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str, fact_date: str,
                  start: str, end: str) -> DataFrame:
    """Left-join each fact row to every version of its key valid on the fact's date.

    A version is valid on day d when start <= d and (end is NULL or end >= d).
    The equality on the key drives a hash or sort-merge join; the interval test is
    a residual condition on the few versions of one key, so no pairs beyond a
    key's versions are formed. NULL dates or keys match nothing.
    """
    cond = (
        (facts[fact_key] == versions[version_key])
        & (versions[start] <= facts[fact_date])
        & (versions[end].isNull() | (versions[end] >= facts[fact_date]))
    )
    return facts.join(versions, cond, "left")
