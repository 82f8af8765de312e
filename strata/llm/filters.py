"""A filter of fixed size for 64-bit hashes: it may let others pass, but never stops a member."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter as a power of two: 2 MB however many members there are.
FILTER_BITS = 24


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Filter of the one column of ``hashes``. Spark sets the bits; the driver gets 2 MB at most."""
    bit = F.col(hashes.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).where("word IS NOT NULL").toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_contain(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (members[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _split(rows: DataFrame, members: np.ndarray, inside: bool) -> DataFrame:
    """Rows whose ``doc_id`` may be a member, or those that surely are none."""
    shared = rows.sparkSession.sparkContext.broadcast(members)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_contain(shared.value, ids) == inside))

    return rows.mapInArrow(run, rows.schema)


def only_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` joined with the few documents in ``ids`` on ``doc_id``; the others' texts are not shuffled."""
    return _split(docs, build_filter(ids.select("doc_id")), True).join(ids, "doc_id")


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the few documents in ``ids``; only rows that may be among them are shuffled."""
    members = build_filter(ids.select("doc_id"))
    maybe = _split(docs, members, True).join(ids.select("doc_id"), "doc_id", "left_anti")
    return _split(docs, members, False).unionByName(maybe)
