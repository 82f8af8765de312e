"""Newest row per key, as an aggregate rather than a window.

``max(struct(order, row))`` is an ordinary aggregate, so Spark combines it on
the map side before the shuffle: a key holding a third of all rows is reduced
to one row per input partition before it reaches its reducer, where a
``row_number`` window would sort the whole hot group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, tiebreak: Sequence[str] | None = None,
                   drop_null_keys: bool = False) -> DataFrame:
    """Keep one whole row per key: the one with the greatest ``order``.

    Rows whose ``order`` is NULL rank below all others. Ties go to the row with the
    greatest ``tiebreak`` columns (NULL lowest), which defaults to every other
    column, so the choice is deterministic. NULL keys form one group unless
    ``drop_null_keys``.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    tiebreak = list(tiebreak) if tiebreak is not None else rest
    if drop_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    # Every column travels once: those of the tiebreak first, then the others.
    place = {c: f"_c{i}" for i, c in enumerate(dict.fromkeys([*tiebreak, *rest]))}
    ranked = F.struct(
        order.isNotNull().alias("_has_order"),
        order.alias("_order"),
        *[F.col(c).alias(name) for c, name in place.items()],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{place[c]}").alias(c) for c in rest]).select(*df.columns)
