"""Data-quality checks. Each returns the offending rows; an empty result means the check passes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import category_id, is_untrimmed, product_number, strip_prefix
from strata.functions.dates import compact_date_text_invalid, date_text_shown
from strata.operators import anti_join, not_in, semi_join
from strata.plans.silver import run_date


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.where((F.col("record_count") > 1) | F.col(key).isNull())


def _long_format(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per input row and column: table_name, column_name, value (one scan of ``df``)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")
    return df.select(cells).select(F.lit(table_name).alias("table_name"), "cell.column_name", "cell.value")


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str], only: Column | None = None) -> DataFrame:
    """Distinct values per column with their row counts (NULL a value of its own).

    Counting is an aggregate combined map-side, so a value held by most rows is
    reduced before the shuffle.
    """
    cells = _long_format(df, table_name, columns)
    if only is not None:
        cells = cells.where(only)
    return cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def untrimmed_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Values with a leading or trailing space, per column, with their row counts."""
    return value_counts(df, table_name, columns, only=is_untrimmed(F.col("value")))


def negative_or_missing(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    return df.where((F.col(column) < 0) | F.col(column).isNull()).select(*keep)


def ends_before_start(df: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    return df.where(F.col(end) < F.col(start)).select(*keep)


def dates_out_of_order(df: DataFrame, first: str, later: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` date is after any of the ``later`` dates (NULL comparisons pass)."""
    cond = None
    for c in later:
        test = F.coalesce(F.col(first) > F.col(c), F.lit(False))
        cond = test if cond is None else cond | test
    return df.where(cond).select(*keep)


def invalid_compact_dates(df: DataFrame, column: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """Raw compact date texts that are zero, malformed, out of range or impossible (0 shown as NULL)."""
    return df.where(compact_date_text_invalid(column, low, high)).select(date_text_shown(column).alias(column))


def dates_outside(df: DataFrame, column: str, low: dt.date, as_of: dt.date | None = None) -> DataFrame:
    """Distinct dates before ``low`` or after the run date."""
    c = F.col(column)
    return df.where((c < F.lit(low)) | (c > run_date(as_of))).select(column).distinct()


def inconsistent_amounts(df: DataFrame, sales: str = "sls_sales", quantity: str = "sls_quantity",
                         price: str = "sls_price") -> DataFrame:
    """Distinct (sales, quantity, price) where sales != quantity * price or any is NULL or not positive."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    bad = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != q.cast("long") * p.cast("long"))
    )
    return df.where(bad).select(sales, quantity, price).distinct()


def with_split_key(raw_products: DataFrame) -> DataFrame:
    """Raw product rows with the derived category id and product number appended."""
    return raw_products.withColumn("cat_id", category_id("prd_key")).withColumn(
        "product_number", product_number("prd_key"))


def orphan_product_categories(raw_products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Raw product rows whose derived category id is NOT IN the raw category ids."""
    return not_in(with_split_key(raw_products), raw_categories, "cat_id", "id")


def products_with_sales(raw_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Raw product rows whose product number appears on some raw order line."""
    return semi_join(with_split_key(raw_products), raw_sales, "product_number", "sls_prd_key")


def orphan_sales_customers(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order lines whose customer id is NOT IN the cleaned customer ids."""
    return not_in(raw_sales, customers, "sls_cust_id", "cst_id")


def orphan_sales_products(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines whose product number is NOT IN the cleaned product numbers."""
    return not_in(raw_sales, products, "sls_prd_key", "prd_key")


def orphan_erp_customers(raw_demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw ERP demographic rows whose stripped id is NOT IN the cleaned customer numbers."""
    stripped = raw_demographics.select("bdate", "gen", strip_prefix("cid", "NAS").alias("cid"))
    return not_in(stripped, customers, "cid", "cst_key")


def orphan_location_customers(raw_locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw ERP location rows whose id matches no cleaned customer number (NULL ids included)."""
    return anti_join(raw_locations.select("cid", "cntry"), customers, "cid", "cst_key")


def unlinked_facts(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Fact rows whose product_key is NULL or matches no product dimension row."""
    return anti_join(fact, products_dim, "product_key", "product_key")


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with their counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.where(F.col("record_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "record_count")


def fanout(side: str, facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact keys matching more than one dimension row: side, key_value, matches, sales_rows."""
    fact_counts = facts.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("sales_rows"))
    dim_counts = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("matches"))
    return fact_counts.join(dim_counts.where(F.col("matches") > 1), "_k").select(
        F.lit(side).alias("side"), F.col("_k").cast("string").alias("key_value"), "matches", "sales_rows")


def current_product_conflicts(products: DataFrame) -> DataFrame:
    """Product numbers with more than one current (open-ended) version, with their category ids."""
    current = products.where(F.col("prd_end_date").isNull() & F.col("prd_key").isNotNull())
    grouped = current.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("current_versions"),
        F.sort_array(F.collect_set("cat_id")).alias("cat_ids"),
    )
    return grouped.where(F.col("current_versions") > 1)


def products_for_keys(df: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    return df if keys is None else df.where(F.col("prd_key").isin(list(keys)))
