"""Column-level cleansing rules, all built from Spark's own expressions."""

from strata.functions.amounts import (derive_price, price_needs_repair, repair_sales, sales_needs_repair,
                                      truncating_div)
from strata.functions.codes import (COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES,
                                    PRODUCT_LINE_CODES, decode, prefer_known)
from strata.functions.dates import compact_date_text_invalid, parse_compact_date, parse_iso_date
from strata.functions.text import (category_id, is_untrimmed, normalize_customer_number, product_number,
                                   strip_prefix, trim_spaces)

__all__ = [
    "COUNTRY_CODES", "CRM_GENDER_CODES", "ERP_GENDER_CODES", "MARITAL_CODES", "PRODUCT_LINE_CODES",
    "category_id", "compact_date_text_invalid", "decode", "derive_price", "is_untrimmed",
    "normalize_customer_number", "parse_compact_date", "parse_iso_date", "prefer_known",
    "price_needs_repair", "product_number", "repair_sales", "sales_needs_repair", "strip_prefix",
    "trim_spaces", "truncating_div",
]
