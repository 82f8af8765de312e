"""Date text parsing. Unparseable text reads as NULL instead of failing the load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a space and a clock time.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Read yyyy-MM-dd text (outer spaces ignored, an optional time suffix dropped)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_compact_date(c: Column | str) -> Column:
    """Read yyyyMMdd text; '0', a length other than 8 or an impossible day give NULL.

    Trailing spaces are ignored, leading ones are not.
    """
    text = F.rtrim(_col(c))
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def compact_date_text_invalid(c: Column | str, low: int = 19000101, high: int = 20500101) -> Column:
    """True for compact date text that is zero or negative, not 8 long, out of range or impossible.

    The integer reading ignores outer spaces; text that is no integer is invalid.
    NULL is never invalid.
    """
    c = _col(c)
    number = F.trim(c).try_cast("long")
    valid = (
        number.isNotNull()
        & (number > 0)
        & (F.length(F.rtrim(c)) == 8)
        & (number >= low) & (number <= high)
        & parse_compact_date(c).isNotNull()
    )
    return c.isNotNull() & ~valid


def date_text_shown(c: Column | str) -> Column:
    """Date text as reported by checks: NULL where it reads as the integer 0."""
    c = _col(c)
    return F.when(F.coalesce(F.trim(c).try_cast("long") != 0, F.lit(True)), c)
