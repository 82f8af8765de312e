"""Sales amount and price repair.

Both rules read the raw sales, quantity and price; apply them in one ``select``
so the price rule never sees a repaired amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_needs_repair(sales, quantity, price) -> Column:
    """Sales is NULL, not positive, or differs from quantity times price (NULL compares as false)."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q.cast("long") * p.cast("long")
    return F.coalesce(s.isNull() | (s <= 0) | (s.cast("long") != expected), F.lit(False))


def price_needs_repair(price) -> Column:
    """Price is NULL or not positive."""
    p = _col(price)
    return F.coalesce(p.isNull() | (p <= 0), F.lit(False))


def repair_sales(sales, quantity, price) -> Column:
    """Repaired sales: quantity times the absolute price when the raw sales is wrong."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    rebuilt = (q.cast("long") * F.abs(p.cast("long"))).try_cast("int")
    return F.when(sales_needs_repair(s, q, p), rebuilt).otherwise(s)


def truncating_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the denominator is 0 or NULL."""
    n = _col(numerator).cast("long")
    d = F.nullif(_col(denominator).cast("long"), F.lit(0))
    # n % d keeps the sign of n, so n - n % d is an exact multiple of d.
    return ((n - n % d) / d).cast("long")


def derive_price(sales, quantity, price) -> Column:
    """Derived price: raw sales divided by quantity, truncated, when the raw price is unusable."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(price_needs_repair(p), truncating_div(s, q).try_cast("int")).otherwise(p)
