"""Code decoding: raw codes are trimmed and upper-cased, then looked up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_CODES = {"S": "Single", "M": "Married"}

# CRM gender codes (single letters only).
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}

# ERP gender codes, letters and words.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Product line codes.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes; spelled-out names are not codes and decode as unknown.
COUNTRY_CODES = {
    "US": "United States",
    "USA": "United States",
    "DE": "Germany",
    "FR": "France",
    "UK": "United Kingdom",
    "CA": "Canada",
    "AU": "Australia",
}


def normalize_code(c: Column | str) -> Column:
    """Code as compared: outer spaces removed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def decode(c: Column | str, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Decode a raw code through ``mapping``; unknown codes and NULL give ``default``."""
    code = normalize_code(c)
    result = None
    for raw, value in mapping.items():
        result = (F.when(code == raw, value) if result is None else result.when(code == raw, value))
    return result.otherwise(default) if result is not None else F.lit(default)


def prefer_known(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback likewise, else unknown."""
    primary = F.col(primary) if isinstance(primary, str) else primary
    fallback = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.nullif(primary, F.lit(unknown)), F.nullif(fallback, F.lit(unknown)), F.lit(unknown))
