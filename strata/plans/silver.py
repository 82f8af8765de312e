"""Raw to cleaned (silver) tables.

Customers and products are the only cleaned tables that shuffle (newest row per
id; validity dating per product key). Sales, demographics, locations and
categories are single projections that stream through without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES,
                              PRODUCT_LINE_CODES, category_id, decode, derive_price, parse_compact_date,
                              parse_iso_date, product_number, repair_sales, strip_prefix, trim_spaces)
from strata.operators import latest_per_key, next_start_end_dates
from strata.schemas import LOAD_TIME_COLUMN


def load_time(loaded_at: dt.datetime | None = None) -> Column:
    """The load's timestamp: a given value (as written, whatever the process's time zone), or the query's local time fixed once per query."""
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")


def run_date(as_of: dt.date | None = None) -> Column:
    """The run date: a given value, or today."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def latest_customer_rows(raw: DataFrame, drop_null_ids: bool = True, within: tuple[str, ...] = ()) -> DataFrame:
    """Newest raw row per cst_id by parsed create date (undated rows lose, ties broken by content).

    ``within`` names columns that follow from the id. Rows already dealt out by them are not dealt out again.
    """
    tiebreak = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
    return latest_per_key(raw, [*within, "cst_id"], parse_iso_date("cst_create_date"), tiebreak,
                          drop_null_keys=drop_null_ids)


def cleaned_customer_columns() -> list[Column]:
    return [
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
    ]


def cleaned_customer_row(loaded_at: dt.datetime | None = None) -> list[Column]:
    """All columns of the cleaned customer table, from a customer's newest raw record."""
    return [F.col("cst_id"), F.col("cst_key"), *cleaned_customer_columns(),
            parse_iso_date("cst_create_date").alias("cst_create_date"), load_time(loaded_at).alias(LOAD_TIME_COLUMN)]


def silver_customers(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One newest row per non-NULL customer id, names trimmed, codes decoded, date typed."""
    return latest_customer_rows(raw).select(*cleaned_customer_row(loaded_at))


def product_version_order() -> list[Column]:
    """Order of the versions of one raw product key (ascending, NULLs first): start, id, then content."""
    return [parse_iso_date("prd_start_date"), F.col("prd_id"), F.col("prd_name"), F.col("prd_cost"),
            F.col("prd_line"), F.col("prd_start_date"), F.col("prd_end_date")]


def with_rebuilt_end_dates(raw: DataFrame, end_name: str = "_end") -> DataFrame:
    """Raw product rows plus the end date rebuilt from the next version of the same raw key."""
    parsed = raw.withColumn("_start", parse_iso_date("prd_start_date"))
    return next_start_end_dates(parsed, ["prd_key"], "_start", product_version_order(), end_name)


def silver_products(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every product row with the key split, cost defaulted, line decoded and validity rebuilt.

    Versions are dated within the raw composite key, before it is split.
    """
    dated = with_rebuilt_end_dates(raw)
    return dated.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_name",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("_start").alias("prd_start_date"),
        F.col("_end").alias("prd_end_date"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def cleaned_sales_columns() -> list[Column]:
    """The nine cleaned sales columns, computed in one projection over raw values."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_ord_num"), F.col("sls_prd_key"), F.col("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        derive_price(s, q, p).alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order line with three dates parsed and sales and price repaired, and the columns ``keep``."""
    return raw.select(*cleaned_sales_columns(), load_time(loaded_at).alias(LOAD_TIME_COLUMN), *keep)


def silver_demographics(raw: DataFrame, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """ERP demographics: NAS prefix stripped, future birth dates nulled, gender words decoded."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") <= run_date(as_of), F.col("bdate")).alias("bdate"),
        decode("gen", ERP_GENDER_CODES).alias("gen"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN), *keep,
    )


def silver_locations(raw: DataFrame, loaded_at: dt.datetime | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """ERP locations: country codes decoded, ids untouched."""
    return raw.select(
        "cid",
        decode("cntry", COUNTRY_CODES).alias("cntry"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN), *keep,
    )


def silver_categories(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Categories copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_time(loaded_at).alias(LOAD_TIME_COLUMN))


def build_silver(raw: dict[str, DataFrame], as_of: dt.date | None = None,
                 loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six cleaned tables from the six raw ones, keyed by raw table name."""
    return {
        "crm_cust_info": silver_customers(raw["crm_cust_info"], loaded_at),
        "crm_prd_info": silver_products(raw["crm_prd_info"], loaded_at),
        "crm_sales_details": silver_sales(raw["crm_sales_details"], loaded_at),
        "erp_cust_az12": silver_demographics(raw["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": silver_locations(raw["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": silver_categories(raw["erp_px_cat_g1v2"], loaded_at),
    }
