"""Exact duplicate removal that stays balanced when one text makes up much of the input.

Copies are combined in three steps, and every step groups by the whole content, not by a
digest alone:

1. each task merges the copies it holds (the map-side half of the aggregate);
2. copies meet within (digest, salt), so a text with millions of copies is spread over the
   salts instead of landing in one task;
3. the few salt winners of a text are combined into one winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Find, for every document, the copy that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two texts are copies when
    they are equal after all ASCII white space is deleted; a null text counts as empty. The copy
    with the most code points stays, then the smallest id. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). Rows that repeat an id are counted and kept or dropped together. An empty
    table gives an empty result.
    """
    content = docs.select(
        F.col("doc_id"),
        F.length(F.coalesce(F.col("text"), F.lit(""))).alias("n_points"),
        without_white_space(F.col("text")).alias("content"),
    ).withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))

    within_salt = (
        content.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "content", "salt", "n_points")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    winners = (
        within_salt.groupBy("text_sha256", "content")
        .agg(F.min(F.struct((-F.col("n_points")).alias("shorter"), "first_id")).alias("best"),
             F.sum("copies").alias("group_size"))
        # A second hash of the content tells apart texts that might share a digest.
        .select("text_sha256", F.xxhash64("content").alias("check"),
                F.col("best.first_id").alias("keep_id"), "group_size")
    )
    return (
        content.select("doc_id", "text_sha256", F.xxhash64("content").alias("check"))
        .join(winners, ["text_sha256", "check"])
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of ``docs``, all columns, without the copies that ``exact_duplicates`` drops."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
