"""Text rules: trimming, key splitting and id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_untrimmed(c: Column | str) -> Column:
    """True when the text has a leading or trailing space; NULL is never untrimmed."""
    c = _col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def category_id(prd_key: Column | str) -> Column:
    """Category id of a composite product key: first five characters, '-' read as '_'."""
    return F.translate(F.substring(_col(prd_key), 1, 5), "-", "_")


def product_number(prd_key: Column | str) -> Column:
    """Product number of a composite product key: character 7 onwards (empty if shorter)."""
    return F.substr(_col(prd_key), F.lit(7))


def strip_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading prefix, matched in any letter case."""
    c = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substr(c, F.lit(n + 1))).otherwise(c)


def normalize_customer_number(c: Column | str) -> Column:
    """Customer number for identity matching.

    Upper-cased, every space and '-' removed, then every leading 'NAS' removed;
    an empty result becomes NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.upper(_col(c)), "[ -]", ""), "^(NAS)+", "")
    return F.when(cleaned != "", cleaned)
